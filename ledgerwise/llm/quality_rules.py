"""Quality rules learned as a decision list.

Texts are described by a few figures.  From labelled figures, sequential
covering learns rules for poor texts one by one: a rule grows by the threshold
condition that gains most, is pruned on rows kept apart, and takes the rows it
covers with it.  The list becomes one Spark ``when`` chain that can be read,
stored and reviewed.

Learning takes at most ``LABELLED_ROWS`` rows of figures; rules apply to all rows.

Odd input: a NULL or empty text has no words and every figure 0; without
labelled rows, or with labels of one kind only, there are no rules and every
text is kept.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let, words

LABELLED_ROWS = 4_000

# What rules may look at, as expressions over the counts of ``text_counts``.
FIGURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_per_letter": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


class Condition(NamedTuple):
    figure: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return row[self.figure] > self.threshold if self.above else row[self.figure] <= self.threshold


Rule = list[Condition]


def covered_by_repeats(words: Column) -> Column:
    """Number of words in three-word windows that the text has twice or more.

    Each window becomes one number: its hash, rounded to a multiple of the
    number of words, plus its position.  Sorting brings equal windows together,
    and neighbours less than that number apart are compared word by word.
    """

    def count(words: Column) -> Column:
        n = F.size(words).cast("long")

        def numbered(word: Column, i: Column) -> Column:
            return let(F.shiftright(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), 1),
                       lambda h: h - F.pmod(h, n) + i)

        def repeats(windows: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                def word(at: Column, k: int) -> Column:
                    return F.get(words, (F.pmod(at, n) + k).cast("int"))

                return (F.abs(x - y) < n) & (word(x, 0) == word(y, 0)) & (word(x, 1) == word(y, 1)) & (word(x, 2) == word(y, 2))

            return F.filter(windows, lambda x, i: F.coalesce(same(x, F.get(windows, i + 1)), F.lit(False))
                            | F.coalesce(same(x, F.get(windows, i - 1)), F.lit(False)))

        windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), numbered)
        starts = F.sort_array(F.transform(let(F.sort_array(windows), repeats), lambda x: F.pmod(x, n)))
        nothing = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(starts, nothing, lambda seen, at: F.struct(
            (at + 3).alias("end"), (seen["n"] + at + 3 - F.greatest(seen["end"], at)).alias("n")), lambda seen: seen["n"])

    return let(words, count)


def text_counts(text: Column) -> Column:
    """Struct of counts: words, their characters, symbols, marks, capitals, lines, repeated lines and words."""

    def counts(found: Column) -> Column:
        content = F.coalesce(text, F.lit(""))
        lines = F.filter(F.split(content, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            F.regexp_count(content, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(content, F.lit("[!?]")).cast("long").alias("n_marks"),
            F.regexp_count(content, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.size(lines).cast("long").alias("n_lines"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            covered_by_repeats(found).alias("n_repeat_words"))

    return let(words(text), counts)


def with_figures(df: DataFrame, text: str = "text", counts: str = "counts", figures: str = "figures") -> DataFrame:
    """Add the counts of each text and the figures that rules look at."""
    counted = df.withColumn(counts, text_counts(F.col(text)))
    names = [field.name for field in counted.schema[counts].dataType]
    values = []
    for name, sql in FIGURES.items():
        for count in names:
            sql = sql.replace(count, f"`{counts}`.{count}")
        values.append(F.expr(sql).alias(name))
    return counted.withColumn(figures, F.struct(*values))


def grow(poor: list[dict], good: list[dict], most: int = 4) -> Rule:
    """Add the condition with the largest information gain until no good text is covered."""
    rule: Rule = []
    while poor and good and len(rule) < most:
        before = math.log2(len(poor) / (len(poor) + len(good)))
        best: tuple[float, Condition] | None = None
        for figure in FIGURES:
            rows = sorted([(r[figure], 1) for r in poor] + [(r[figure], 0) for r in good])
            p = n = 0
            for (value, label), (following, _) in zip(rows, rows[1:], strict=False):
                p, n = p + label, n + 1 - label
                if value == following:
                    continue
                for above, a, b in ((False, p, n), (True, len(poor) - p, len(good) - n)):
                    gain = a * (math.log2(a / (a + b)) - before) if a else 0.0
                    if gain > 1e-9 and (best is None or gain > best[0]):
                        best = gain, Condition(figure, above, (value + following) / 2)
        if best is None:
            break
        rule.append(best[1])
        poor, good = ([r for r in rows if best[1].holds(r)] for rows in (poor, good))
    return rule


def covers(rule: Rule, row: dict[str, float]) -> bool:
    return all(condition.holds(row) for condition in rule)


def precision(rule: Rule, poor: list[dict], good: list[dict]) -> float:
    p, n = (sum(covers(rule, r) for r in rows) for rows in (poor, good))
    return (p + 0.5) / (p + n + 1)


def learn_rules(rows: list[dict], labels: list[int], least: float = 0.85) -> list[Rule]:
    """Rules for texts with label 0, in the order in which they were found.

    Every third row prunes: last conditions go while the rule gets no less
    precise.  Learning ends when a rule's precision there is below ``least``.
    """
    sides = {part: {label: [r for i, (r, x) in enumerate(zip(rows, labels, strict=True)) if bool(x) == label and (i % 3 == 0) == part]
                    for label in (False, True)} for part in (False, True)}
    rules: list[Rule] = []
    while sides[False][False] and sides[True][False]:
        rule = grow(sides[False][False], sides[False][True])
        held = sides[True][False], sides[True][True]
        while len(rule) > 1 and precision(rule[:-1], *held) >= precision(rule, *held):
            rule.pop()
        if not rule or precision(rule, *held) < least:
            break
        rules.append(rule)
        sides = {part: {label: [r for r in x if not covers(rule, r)] for label, x in side.items()} for part, side in sides.items()}
    return rules


def passes(rules: list[Rule], figures: str = "figures") -> Column:
    """The decision list as one expression: false at the first rule that covers the row."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        covered = F.lit(True)
        for c in rule:
            value = F.col(figures)[c.figure]
            covered = covered & ((value > c.threshold) if c.above else (value <= c.threshold))
        verdict = verdict.when(covered, F.lit(False))
    return verdict.otherwise(F.lit(True))


def learn_from(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 poor)."""
    chosen = (labels.where("quality is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = with_figures(sample).select("doc_id", "quality", "figures").distinct().orderBy("doc_id", "figures").collect()
    return learn_rules([r["figures"].asDict() for r in known], [int(r["quality"] > 0) for r in known])


def judge(df: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Add ``counts``, ``figures``, ``base_failed`` and ``kept``.

    Texts of fewer than 50 words, and those of which more than half the words
    stand in repeated windows, fail before any rule is asked.
    """
    failed = F.expr("counts.n_words < 50 or 100 * counts.n_repeat_words > 50 * counts.n_words")
    return (with_figures(df, text).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & passes(rules)))
