"""Finding secrets in texts, with weak candidates linked to their counterparts.

Three kinds are reported wherever they occur: values assigned to a telling name
(``assign``), access identifiers (``access``) and long hexadecimal strings
(``hex``).  Other candidates are weak: a long mixed string may be anything, a
user name or an address is no secret alone.  They are reported only where the
other parts of a credential stand within ``SCOPE`` characters: a ``value`` or a
``login`` near each other, an ``endpoint`` near both.  The parts of a text are
joined by their intervals within its row, so no text is shuffled.

Spans count characters from 0, end exclusive.  Odd input: NULL and empty texts
have no spans; of a weak candidate and another span that overlap, only the other
is reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let

SCOPE = 300
CHUNK = 256  # spans gathered at once
SPANS = "array<struct<start: int, rank: int, end: int>>"
KINDS = ("assign", "access", "hex", "value", "login", "endpoint")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
VALUE = r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}"
LOGIN = r"(?i:user(?:_?name)?|login|client_?id)\x20*[:=]\x20*[A-Za-z0-9_.@-]{3,}"
ENDPOINT = r"(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb)://[A-Za-z0-9.:/_@-]+"


def swept(items: Column, start: Column, advance: Callable[[Column, Column], Column],
          span: Callable[[Column, Column], Column]) -> Column:
    """The spans that ``span(at, item)`` gives, NULL for none, while ``advance(at, item)`` moves ``at`` from item to item.

    Adding to an array copies it, so spans are gathered by chunks and the time stays in proportion to the items.
    """
    def step(seen: Column, item: Column) -> Column:
        return let(span(seen["at"], item), lambda made: F.struct(
            advance(seen["at"], item).alias("at"),
            F.when(made.isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(made))).alias("spans")))

    def chunk(seen: Column, part: Column) -> Column:
        done = F.aggregate(part, F.struct(seen["at"].alias("at"), F.array().cast(SPANS).alias("spans")), step)
        return let(done, lambda done: F.struct(done["at"].alias("at"), F.concat(seen["parts"], F.array(done["spans"])).alias("parts")))

    begin = F.struct(start.alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
    return let(items, lambda items: F.aggregate(chunks(items), begin, chunk, lambda seen: F.flatten(seen["parts"])))


def chunks(items: Column) -> Column:
    """An array cut into arrays of ``CHUNK`` elements; one empty array for an empty one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK))
    return F.transform(starts, lambda first: F.slice(items, first, F.lit(CHUNK)))


def spans_of(text: Column, kind: str, pattern: str, value: int = 0, least: int = 1) -> Column:
    """Spans of all matches whose group ``value`` has ``least`` characters or more.

    What stands between the matches, and the matches, add up to their places.
    """
    def lengths(group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)

    between = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(between.alias("gap"), lengths(0).alias("size"), lengths(value).alias("value"))
    placed = swept(steps, F.lit(0), lambda at, x: at + x["gap"] + F.coalesce(x["size"], F.lit(0)), lambda at, x: F.when(
        x["value"] >= least, F.struct((at + x["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                      (at + x["gap"] + x["size"]).alias("end"))))
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(F.array().cast(SPANS))


def near(spans: Column, others: Column, scope: int = SCOPE, found: bool = True) -> Column:
    """Those spans that have one of the others within ``scope`` characters, or with ``found`` false those that have none.

    In order of place, a span needs only the furthest end of the others that begin before its scope ends.
    """
    def looked_up(spans: Column) -> Column:
        known = F.transform(others, lambda b: F.struct(
            b["start"].alias("place"), F.lit(False).alias("asks"), b["end"].alias("reach"), b.alias("span")))
        asking = F.transform(spans, lambda a: F.struct(
            (a["end"] + scope).alias("place"), F.lit(True).alias("asks"), (a["start"] - scope).alias("reach"), a.alias("span")))
        met = swept(F.sort_array(F.concat(known, asking)), F.lit(-(1 << 30)),
                    lambda end, x: F.when(x["asks"], end).otherwise(F.greatest(end, x["reach"])),
                    lambda end, x: F.when(x["asks"] & ((end >= x["reach"]) == F.lit(found)), x["span"]))
        return F.when(F.size(spans) > 0, met).otherwise(spans)

    return let(spans, looked_up)


def apart(spans: Column, others: Column) -> Column:
    """Those spans that overlap none of the others."""
    return near(spans, others, -1, found=False)


def find_secrets(df: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Add ``secrets``: an array of ``start``, ``rank`` (place in ``KINDS``) and ``end``, in order."""
    content = F.coalesce(F.col(text), F.lit(""))
    parts = F.struct(
        spans_of(content, "assign", ASSIGN, 1, 6).alias("assign"), spans_of(content, "access", ACCESS).alias("access"),
        spans_of(content, "hex", HEX).alias("hex"), spans_of(content, "value", VALUE).alias("value"),
        spans_of(content, "login", LOGIN).alias("login"), spans_of(content, "endpoint", ENDPOINT).alias("endpoint"))

    def linked(found: Column) -> Column:
        base = F.concat(found["assign"], found["access"], found["hex"])
        names, values = F.concat(found["access"], found["login"]), F.concat(base, found["value"])
        weak = [near(found["value"], names), near(found["login"], F.concat(found["assign"], found["hex"], found["value"])),
                near(near(found["endpoint"], names), values)]

        def with_weak(known: Column, rest: list[Column]) -> Column:
            if not rest:
                return F.sort_array(known)
            return let(F.concat(known, apart(rest[0], known)), lambda more: with_weak(more, rest[1:]))

        return let(base, lambda known: with_weak(known, weak))

    return df.withColumn(secrets, let(parts, linked))


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each stretch of spans replaced by ``mask``; the spans are in order."""
    gaps = swept(spans, F.lit(0), lambda at, s: F.greatest(at, s["end"]), lambda at, s: F.when(
        s["start"] >= at, F.struct(at.alias("start"), F.lit(0).alias("rank"), s["start"].alias("end"))))

    def kept(part: Column) -> Column:
        first = part[0]["start"]
        stretch = F.substring(text, first + 1, F.element_at(part, -1)["end"] - first)
        return let(stretch, lambda stretch: F.array_join(F.transform(part, lambda gap: F.concat(
            F.substring(stretch, gap["start"] - first + 1, gap["end"] - gap["start"]), F.lit(mask))), ""))

    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    whole = F.concat(F.array_join(let(gaps, lambda gaps: F.transform(chunks(gaps), kept)), ""),
                     F.substring(text, last + 1, F.length(text)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
