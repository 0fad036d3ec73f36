"""Rendering conversations with a chat template and finding each turn in the output.

The template is a black box: a function from a list of ``{"role", "text"}``
turns to one string.  The operator renders each prefix of a conversation one
turn longer than the last; what the output gains is that turn's span.  Two
more renderings, with one-letter texts in the turn's place, show where within
the span its text lies.  A template that changes earlier output when a turn is
added rewrites history; such a conversation is flagged and has no spans.

``bracket_template`` is the default.  It puts marks around each turn and breaks
up any mark that a text itself contains, in a way that ``unescape`` undoes.

Odd input: NULL texts and roles count as empty; repeated rows stay; rows with
equal ``turn`` are ordered by role and text; a NULL conversation id is one
conversation; no rows give no conversations.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[dict[str, str]]

# Marks of the default template.  Roles other than these three are named in a mark of their own.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
CONTROL = re.compile(r"\\|<</?SYS>>|<</?ROLE|\[/?INST\]|</?s>")

FORMATTED = ("formatted string, rewrites_history boolean, "
             "turns array<struct<start: int, end: int, text_start: int, text_end: int>>")


def escape(text: str) -> str:
    """A backslash after the first character breaks up a mark; a real one is doubled."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def bracket_template(turns: Iterable[dict[str, str]]) -> str:
    out = []
    for turn in turns:
        name = escape(turn["role"]).replace(">", ">\\")
        opening, closing = MARKS.get(turn["role"], (f"<<ROLE {name}>>", "<</ROLE>>"))
        out.append(f"{opening} {escape(turn['text'])} {closing}")
    return "".join(out)


def role_of(span: str) -> str:
    """The role that the marks of one turn's span name."""
    for role, (opening, _) in MARKS.items():
        if span.startswith(opening):
            return role
    return unescape(span[len("<<ROLE "):span.index(">>")].replace(">\\", ">"))


def locate(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, bool, list[tuple[int, int, int, int]]]:
    """The whole output, whether history was rewritten, and per turn the span and its text's span.

    Each turn is rendered after all turns before it, once as it is and twice
    with another letter for its text, which shows where the text stands.
    """
    spans, earlier = [], template([])
    for k, turn in enumerate(turns):
        now = template(turns[:k + 1])
        probes = [template([*turns[:k], {**turn, "text": letter}]) for letter in "ab"]
        if not all(x.startswith(earlier) for x in (now, *probes)):
            return template(turns), True, []
        first, second = (x[len(earlier):] for x in probes)
        opening = next((i for i, (a, b) in enumerate(zip(first, second, strict=False)) if a != b), None)
        if opening is None:
            return template(turns), True, []
        closing = len(first) - opening - 1
        spans.append((len(earlier), len(now), len(earlier) + opening, len(now) - closing))
        earlier = now
    return earlier, False, spans


def format_conversations(rows: DataFrame, template: Callable[[Turns], str] = bracket_template) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``rewrites_history`` and ``turns`` (character spans).

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation
    is one output text, so its turns come together in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    @F.arrow_udf(FORMATTED)
    def rendered(conversations: pa.Array) -> pa.Array:
        located = (locate([{"role": t["role"], "text": t["text"]} for t in turns], template)
                   for turns in conversations.to_pylist())
        names = ("start", "end", "text_start", "text_end")
        return pa.array([{"formatted": whole, "rewrites_history": rewritten,
                          "turns": [dict(zip(names, s, strict=True)) for s in spans]}
                         for whole, rewritten, spans in located], OUTPUT)

    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    return gathered.select("conv_id", rendered("rows").alias("r")).select("conv_id", "r.*")


OUTPUT = pa.struct([
    ("formatted", pa.string()), ("rewrites_history", pa.bool_()),
    ("turns", pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "text_start", "text_end")])))])


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``read``: role and text of each turn, taken from the output of the default template."""

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def read(outputs: pa.Array, turns: pa.Array) -> pa.Array:
        return pa.array([[{"role": role_of(out[t["start"]:t["end"]]), "text": unescape(out[t["text_start"]:t["text_end"]])}
                          for t in spans] for out, spans in zip(outputs.to_pylist(), turns.to_pylist(), strict=True)],
                        pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return formatted.withColumn("read", read("formatted", "turns"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """What a training job can check per conversation, read back from the formatted text.

    ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask,
    which is every assistant turn's text.
    """
    read = read_back(format_conversations(rows))
    every = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter("read", lambda t: t["role"] == "assistant"), lambda t: t["text"])
    return read.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(every, ""), 256).alias("turns_sha256"),
        F.length(F.array_join(loss, "")).cast("long").alias("loss_chars"),
        F.sha2(F.array_join(loss, ""), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
