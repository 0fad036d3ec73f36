"""Drawing the documents that look most like a target.

Features are runs of words, hashed into a fixed number of buckets.  A bucket's
gain tells how much commoner it is in the target than in the documents; a
document weighs the sum of its gains.  Adding noise from a Gumbel distribution
to the weights and taking the highest scores draws without replacement, each
document in proportion to the exponential of its weight.

A batch's texts are joined with a separator and searched for words once.  The
words' positions tell their documents, so runs that would reach from one text
into the next are left out before the buckets are counted.

Odd input: a NULL or empty text has no words, no features and weight 0; copies
count as often as they occur; a NULL id draws noise like an empty one.  Without
documents or without a target all gains come from the other side alone.  Added
columns replace columns of their name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import fresh_work_dir

from .words import blocks
from .workers import share

SEPARATOR = b"\n"
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # of a text in lower case


class Features(NamedTuple):
    """Features of a batch of texts."""

    buckets: np.ndarray
    documents: np.ndarray  # place of each feature's text in the batch
    words: np.ndarray  # words of each text


def features(texts: list[bytes], longest: int, buckets: int) -> Features:
    """Buckets of all runs of one to ``longest`` words that lie within one text."""
    found, starts = [], []
    for match in WORD.finditer(SEPARATOR.join(texts).lower()):
        found.append(match.group())
        starts.append(match.start())
    begins = np.cumsum([0, *(len(text) + len(SEPARATOR) for text in texts[:-1])])
    document = np.searchsorted(begins, np.array(starts, np.int64), side="right") - 1
    hashes = list(map(crc32, found))
    all_buckets, all_documents = [np.array(hashes, np.int64) % buckets], [document]
    for more in range(1, longest):
        # The checksum of a longer run goes on from that of the run without its last word.
        hashes = [crc32(b" " + word, before) for word, before in zip(found[more:], hashes, strict=False)]
        within = document[more:] == document[:-more]
        all_buckets.append(np.array(hashes, np.int64)[within] % buckets)
        all_documents.append(document[more:][within])
    return Features(np.concatenate(all_buckets), np.concatenate(all_documents), np.bincount(document, minlength=len(texts)))


def batches_of_features(texts: pa.Array, longest: int, buckets: int) -> Iterator[Features]:
    for block in blocks(texts):
        yield features(block.to_pylist(), longest, buckets)


def bucket_counts(df: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """Features of all texts by bucket; each task hands on one sum per bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batches_of_features(batch.column(0), longest, buckets):
                total += np.bincount(found.buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    sums = df.select(F.col(text).cast("string")).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in sums.collect():  # one row per bucket at most
        total[row["bucket"]] = row["n"]
    return total


class Gains(NamedTuple):
    """What one feature of each bucket adds to a text's weight."""

    values: np.ndarray
    longest: int


def learn_gains(documents: DataFrame, target: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> Gains:
    """Gain per bucket: 1000 times the logarithm of its share in the target over that in the documents, rounded down.

    Each bucket counts one feature more than it has, so that no share is 0.
    """
    have, want = (bucket_counts(df, text, longest, buckets).astype(float) for df in (documents, target))
    ratio = (want + 1) * (have.sum() + buckets) / ((have + 1) * (want.sum() + buckets))
    return Gains(np.floor(1000 * np.log(ratio)).astype(np.int64), longest)


def score(df: DataFrame, gains: Gains, seed: str, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score``, the weight with noise that depends on seed and id only."""
    shared = share(df.sparkSession, (gains.values, gains.longest))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        values, longest = shared.value["data"]
        columns = []
        for found in batches_of_features(texts, longest, len(values)):
            count = partial(np.bincount, found.documents, minlength=len(found.words))
            columns.append((found.words, count(), count(weights=values[found.buckets]).astype(np.int64)))
        joined = [np.concatenate(x) for x in zip(*columns, strict=True)] if columns else [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in joined], ["n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    return (df.withColumn("_weighed", weighed(F.col(text).cast("string")))
            .withColumns({name: F.col(f"_weighed.{name}") for name in ("n_words", "n_features", "weight")})
            .withColumn("score", F.col("weight") + noise).drop("_weighed"))


def rank_highest(scored: DataFrame, percent: int, least_words: int, id: str = "doc_id") -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the highest scores, NULL for documents that are not drawn.

    Of the documents with ``least_words`` words or more, ``percent`` hundredths
    are drawn, rounded down; among equal scores the smaller id comes first.

    The rows are sorted over all tasks and written, each with its place in its
    task, to the shared work folder; adding the sizes of the tasks before gives
    the rank.  Sorting reads its input twice, so that is written first too.
    Drop wide columns such as the text before.
    """
    spark, path = scored.sparkSession, fresh_work_dir(scored.sparkSession, "ranked")
    eligible = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    scored.drop("rank").withColumn("_eligible", eligible).write.parquet(f"{path}-scored")
    (spark.read.parquet(f"{path}-scored").orderBy(F.desc("_eligible"), F.desc("score"), F.col(id))
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    task = F.shiftright("_place", 33)  # the number's upper bits; the lower ones count a task's rows
    sizes = sorted(rows.groupBy(task.alias("task")).agg(F.count("*"), F.count_if("_eligible")).collect())
    drawn = percent * sum(row[2] for row in sizes) // 100
    before, offsets = 0, []
    for number, size, _ in sizes:
        offsets.append((number, before))
        before += size
    offsets = spark.createDataFrame(offsets, "_task long, _before long")  # one row per task of the sort
    rank = F.col("_before") + F.col("_place") - F.shiftleft("_task", 33) + 1
    return (rows.withColumn("_task", task).join(F.broadcast(offsets), "_task")
            .withColumn("rank", F.when(rank <= drawn, rank)).drop("_task", "_before", "_place", "_eligible"))
