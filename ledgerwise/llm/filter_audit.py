"""What each filter removes in every order in which five filters can run.

Documents are counted by part of the corpus and by the set of filters that they
fail: 32 counts a part, which stand for all its documents.  As a tensor with an
axis for each filter, they give the result of any step of any order: the sum
over one index (passes), the other (fails) or both along each axis.

The last filter fails copies, so it depends on other documents.  Equal texts
agree in all other filters.  So it is enough to count all documents and, apart,
the first document of each text: what is left over are the copies.

Odd input: a NULL text counts as empty; a NULL part counts as the empty string;
of rows that repeat the smallest id of a text, one counts as the first.
Documents without labels are neither good nor toxic; labels that repeat an id
count as one label that has what any of them has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import fresh_work_dir

from .columns import let, words

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
PASSES, FAILS, ALL = (1, 0), (0, 1), (1, 1)
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def word_counts(text: Column) -> Column:
    return let(words(text), lambda found: F.struct(F.size(found).cast("long").alias("all"), F.size(F.array_distinct(found)).cast("long").alias("distinct")))


def failures(text: Column, n_words: Column) -> list[Column]:
    """Whether a text fails each filter but the last: too short, repetitive, shouting, marked up."""
    n_capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [n_words["all"] < 200, 100 * n_words["distinct"] < 50 * n_words["all"],
            100 * n_capitals.cast("long") > 2 * F.length(text).cast("long"), F.regexp_like(text, F.lit(r"[#$%&*|]"))]


def failure_counts(documents: DataFrame, labels: DataFrame, part: str = "source", text: str = "text", id: str = "doc_id") -> DataFrame:
    """Documents by ``part`` and ``failed`` (one bit per filter, the first one highest), of them ``good`` and ``toxic``."""
    judged = (labels.groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic")))
    fails = failures(F.col("content"), F.col("n_words"))
    bits = sum((flag.cast("int") * (1 << (len(fails) - i)) for i, flag in enumerate(fails)), F.lit(0))
    described = (documents.select(F.col(id).alias("_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                                  F.coalesce(F.col(text).cast("string"), F.lit("")).alias("content"))
                 .withColumn("n_words", word_counts(F.col("content")))
                 .select("_id", "part", F.unhex(F.sha2("content", 256)).alias("digest"), bits.alias("failed")).join(judged, "_id", "left")
                 .withColumns({name: F.coalesce(f"_{name}", F.lit(False)).cast("long") for name in ("good", "toxic")}).drop("_good", "_toxic"))
    path = fresh_work_dir(documents.sparkSession, "filter-audit")
    described.write.parquet(path)
    rows = documents.sparkSession.read.parquet(path)

    of_first = F.min(F.struct("_id", "part", "failed", "good", "toxic"))  # a task merges its copies before the shuffle
    first = rows.groupBy("digest").agg(of_first.alias("first")).select("first.*")

    def counts(df: DataFrame, failed: Column, sign: int) -> DataFrame:
        return df.groupBy("part", failed.alias("failed")).agg(
            *(F.sum(value * sign).alias(name) for name, value in (("n", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic")))))

    copy = F.col("failed") + 1
    parted = counts(rows, copy, 1).unionByName(counts(first, copy, -1)).unionByName(counts(first, F.col("failed"), 1))
    return parted.groupBy("part", "failed").agg(*(F.sum(name).alias(name) for name in ("n", "good", "toxic")))


def selections(choose) -> np.ndarray:
    """For each step of each order, what ``choose(place of the filter, step)`` sums over along each filter's axis."""
    return np.array([[choose(order.index(name), step) for name in FILTERS] for order in ORDERS for step in range(len(FILTERS))])


KEPT = selections(lambda place, step: PASSES if place <= step else ALL)
REMOVED = selections(lambda place, step: PASSES if place < step else FAILS if place == step else ALL)
FAILED = selections(lambda place, step: FAILS if place == step else ALL)
FAILED_ALONE = selections(lambda place, step: FAILS if place == step else PASSES)


def contract(counts: np.ndarray, selected: np.ndarray) -> np.ndarray:
    """Sum of the selected counts for each step; ``counts`` has a first axis for kinds of documents."""
    return np.einsum("kabcde,sa,sb,sc,sd,se->ks", counts, *np.moveaxis(selected, 1, 0), optimize=True)


def steps(part: str, counts: np.ndarray) -> pd.DataFrame:
    """All steps of all orders for one part; ``counts`` holds all, good and toxic documents by failed filters."""
    tensor = counts.reshape(3, *[2] * len(FILTERS))
    removed, good, toxic = contract(tensor, REMOVED)
    orders = np.repeat(ORDERS, len(FILTERS))
    of_step = np.array(list("".join(ORDERS)))
    shapley = {name: removed[of_step == name].sum() for name in FILTERS}
    return pd.DataFrame({
        "part": part, "filter_order": orders, "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
        "kept": contract(tensor[:1], KEPT)[0], "removed": removed, "redundant": contract(tensor[:1], FAILED)[0] - removed,
        "unique_fails": contract(tensor[:1], FAILED_ALONE)[0], "good_lost": good, "toxic_lost": toxic,
        "shapley": [shapley[name] for name in of_step]})


def audit(documents: DataFrame, labels: DataFrame, part: str = "source", text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per part, order of the filters and step of it, with the documents kept and lost there."""

    def all_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, cells in zip(batch["part"], batch["cells"], strict=True):
                counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for cell in cells:
                    counts[:, cell["failed"]] = cell["n"], cell["good"], cell["toxic"]
                yield steps(name, counts)

    cells = failure_counts(documents, labels, part, text, id).groupBy("part").agg(
        F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))  # 32 at most
    return cells.mapInPandas(all_steps, RESULT)
