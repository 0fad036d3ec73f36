"""Streaming intake of free-text entries.

Phrases are handled one by one by :func:`ledgerwise.operators.phrases.ingest_entry_phrases`
(no state), and each micro-batch is split three ways: accepted expense rows,
accepted income rows and rejected phrases (the quarantine).  Every output is
written under ``batch_id=<n>`` once (a re-run of a committed batch is
skipped), so with the checkpoint each phrase lands exactly once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.phrases import accepted_entry_rows, ingest_entry_phrases
from ledgerwise.schemas import ENTRY_PHRASES
from ledgerwise.sources.storage import write_once


def _writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            part = f"batch_id={batch_id}"
            write_once(spark, batch, f"{out_path}/outcomes/{part}")
            write_once(spark, accepted_entry_rows(batch, "expense"),
                       f"{out_path}/expense_rows/{part}")
            write_once(spark, accepted_entry_rows(batch, "income"),
                       f"{out_path}/income_rows/{part}")
            write_once(spark, batch.filter(F.col("reject_reason").isNotNull()),
                       f"{out_path}/quarantine/{part}")
        finally:
            batch.unpersist()
    return write


def entry_phrase_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                        max_files: int | None = None):
    reader = spark.readStream.schema(ENTRY_PHRASES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    outcomes = ingest_entry_phrases(reader.parquet(landing))
    return outcomes.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(_writer(out_path)).trigger(availableNow=True).start()


def read_outcomes(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/outcomes").drop("batch_id")
