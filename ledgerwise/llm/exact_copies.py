"""Finding exact copies of texts, however many there are of one.

Texts are equal when they are the same after lower-casing A-Z; they are
compared by their SHA-256 digests.  Grouping all rows by digest would put the
copies of a very common text into one task.  So each task first summarises its
digests with the Misra-Gries method, which never misses a frequent one.  The
frequent digests are counted exactly and sent to all tasks, which settle their
rows where they lie; only the rest, groups of bounded share, is shuffled.

Odd input: a NULL text counts as empty and equals other empty texts; of rows
that repeat an id one stays; the row with a NULL id stays only where no copy
has an id.  Added columns replace columns of their name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.session import fresh_work_dir

COUNTERS = 10_000  # digests that a summary holds, and at most as many are found frequent
DIGEST = np.dtype("S32")


def summarised(digests: Iterator[np.ndarray], counters: int = COUNTERS) -> tuple[np.ndarray, np.ndarray]:
    """Misra-Gries summary: digests with counts too low by at most one part in ``counters`` of all rows.

    Where a batch leaves more digests than there are counters, all counts go
    down by the largest one that has no counter.
    """
    held, counts = np.zeros(0, DIGEST), np.zeros(0, np.int64)
    for batch in digests:
        new, n = np.unique(batch, return_counts=True)
        held, place = np.unique(np.concatenate([held, new]), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate([counts, n]), minlength=len(held)).astype(np.int64)
        if len(counts) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
            held, counts = held[counts > 0], counts[counts > 0]
    return held, counts


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """All digests (column ``_digest``) that more than two in ``counters`` rows have, and at most ``counters`` in all."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A numpy string drops zero bytes at its end; they are put back below.
        held, counts = summarised((np.array(batch.column(0).to_pylist(), DIGEST) for batch in batches if len(batch)), counters)
        digests = [d.ljust(DIGEST.itemsize, b"\0") for d in held.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(counts)], ["_digest", "n"])

    least = rows.count() / counters
    return (rows.select("_digest").mapInArrow(summary, "_digest binary, n long")
            .groupBy("_digest").agg(F.sum("n").alias("n")).where((F.col("n") > least) & (F.col("n") > 1)).select("_digest"))


def mark_copies(df: DataFrame, text: str = "text", id: str = "doc_id", counters: int = COUNTERS) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to all columns but the text.

    Of equal texts the row with the largest id is kept.  The rows without
    their texts are written to the shared work folder first, so each text is read once.
    """
    spark, path = df.sparkSession, fresh_work_dir(df.sparkSession, "digests")
    lower = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    others = [c for c in df.columns if c not in (text, "keep_id", "group_size", "kept", "text_sha256")]
    (df.withColumn("_digest", F.unhex(F.sha2(lower, 256))).withColumn("_row", F.monotonically_increasing_id())
     .select(*(F.col(f"`{c}`") for c in others), "_digest", "_row").write.parquet(path))
    rows = spark.read.parquet(path)

    order = F.struct(F.col(f"`{id}`").alias("id"), F.col("_row").alias("row"))
    frequent = frequent_digests(rows, counters)
    winners = (rows.join(F.broadcast(frequent), "_digest", "left_semi").groupBy("_digest")
               .agg(F.max(order).alias("_winner"), F.count("*").alias("group_size")))
    winners.write.parquet(f"{path}-frequent")
    winners = spark.read.parquet(f"{path}-frequent")  # ``counters`` rows at most

    settled = rows.join(F.broadcast(winners), "_digest")
    group = Window.partitionBy("_digest")
    rest = (rows.join(F.broadcast(winners), "_digest", "left_anti")
            .withColumn("_winner", F.max(order).over(group)).withColumn("group_size", F.count("*").over(group)))
    return settled.unionByName(rest).select(
        *(F.col(f"`{c}`") for c in others), F.col("_winner.id").alias("keep_id"), "group_size",
        (F.col("_winner.row") == F.col("_row")).alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256"))
