"""Keeping the clean expense ledger current from daily arrivals.

Arrivals are grouped into batches by the UTC day of ``ingested_at``.  A merge
run cleans every pending day with the ledger rules and appends the rows to
the table's data folder (partitioned by ``ingest_day``), each row stamped
with the run's number; pending days are all merged in one job, since a
day's rows depend only on that day's arrivals.  An append-only progress log
records each run's number and the last merged day, so a restart resumes at
the first unmerged day.

Reading resolves each ``entry_id`` to its row from the latest day and, within
it, the latest run: a new id is inserted, a known one is replaced by the
arriving row.  Re-running a day appends the same rows under a newer run,
which changes nothing in what is read.  Nothing is ever deleted.

Runs are partition folders (``merge_run=<n>/ingest_month=<yyyy-MM>``), so
:func:`compact` can write the resolved ledger as a base snapshot tagged with
the last run it covers; readers then combine that base with the runs after
it only, which the run partitioning prunes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.dates import utc_date
from ledgerwise.operators.ingest import clean_expenses
from ledgerwise.sources.storage import path_exists

PROGRESS = "progress"
BASES = "bases"
DAY = "ingest_day"
MONTH = "ingest_month"
RUN = "merge_run"


def _progress(spark: SparkSession, table: str):
    record = f"{table}/{PROGRESS}"
    if not path_exists(spark, record):
        return None, 0
    row = spark.read.parquet(record).agg(F.max("last_day").alias("d"),
                                         F.max(RUN).alias("r")).first()
    return row["d"], row["r"] or 0


def last_merged_day(spark: SparkSession, table: str):
    """The last merged day recorded for ``table``, or None before the first merge."""
    return _progress(spark, table)[0]


def _append(spark: SparkSession, dated: DataFrame, table: str, run: int, last_day) -> None:
    # Folders per run and arrival month (the day stays a column): a backlog of
    # many days does not explode into one small file per day.  Range
    # partitioning keeps a month in few files and splits a large one by entry_id.
    rows = clean_day_batches(dated).withColumn(RUN, F.lit(run)) \
        .withColumn(MONTH, F.date_format(DAY, "yyyy-MM")) \
        .repartitionByRange(DAY, "entry_id")
    rows.write.mode("append").partitionBy(RUN, MONTH).parquet(f"{table}/data")
    spark.createDataFrame([(run, last_day)], f"{RUN} int, last_day date") \
        .write.mode("append").parquet(f"{table}/{PROGRESS}")


def merge_arrivals(spark: SparkSession, arrivals: DataFrame, table: str,
                   through_day: str | None = None):
    """Merge every day after the recorded last day (up to ``through_day``)
    into ``table``; return the new last merged day."""
    last, run = _progress(spark, table)
    dated = arrivals.withColumn(DAY, utc_date("ingested_at"))
    if last is not None:
        dated = dated.filter(F.col(DAY) > F.lit(last))
    if through_day is not None:
        dated = dated.filter(F.col(DAY) <= F.lit(through_day).cast("date"))
    newest = dated.agg(F.max(DAY).alias("d")).first()["d"]
    if newest is None:
        return last
    _append(spark, dated, table, run + 1, newest)
    return newest


def merge_day(spark: SparkSession, arrivals: DataFrame, table: str, day: str) -> None:
    """(Re-)merge one day's batch; the recorded last day does not move."""
    last, run = _progress(spark, table)
    dated = arrivals.withColumn(DAY, utc_date("ingested_at")) \
        .filter(F.col(DAY) == F.lit(day).cast("date"))
    _append(spark, dated, table, run + 1, last)


def clean_day_batches(dated: DataFrame) -> DataFrame:
    """Clean each day's rows (copies of an entry share their arrival day)."""
    return clean_expenses(dated, keep=(DAY,))


def _latest_base(spark: SparkSession, table: str):
    log = f"{table}/{BASES}"
    if not path_exists(spark, log):
        return None
    return spark.read.parquet(log).agg(F.max(RUN)).first()[0]


def _resolve(rows: DataFrame) -> DataFrame:
    cols = [c for c in rows.columns if c not in ("entry_id", DAY, RUN)]
    latest = rows.groupBy("entry_id").agg(
        F.max_by(F.struct(*cols, F.col(DAY), F.col(RUN)), F.struct(DAY, RUN)).alias("_r"))
    return latest.select("entry_id", *[F.col(f"_r.{c}").alias(c) for c in cols + [DAY, RUN]])


def _resolved(spark: SparkSession, table: str) -> DataFrame:
    data = spark.read.parquet(f"{table}/data").drop(MONTH)
    base_run = _latest_base(spark, table)
    if base_run is not None:
        base = spark.read.parquet(f"{table}/base/{RUN}={base_run}")
        newer = data.filter(F.col(RUN) > F.lit(base_run)).select(*base.columns)
        data = base.unionByName(newer)
    return _resolve(data)


def compact(spark: SparkSession, table: str):
    """Write the resolved ledger as a base snapshot covering every run so far,
    and record it; later reads start from it.  Returns the run it covers."""
    _, run = _progress(spark, table)
    if run == 0 or _latest_base(spark, table) == run:
        return None
    resolved = _resolved(spark, table).filter(F.col(RUN) <= F.lit(run))
    resolved.write.mode("errorifexists").parquet(f"{table}/base/{RUN}={run}")
    spark.createDataFrame([(run,)], f"{RUN} int").write.mode("append") \
        .parquet(f"{table}/{BASES}")
    return run


def current_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The merged ledger: per entry_id the row of its latest day and run."""
    return _resolved(spark, table).select(
        "entry_id", "account_id", "seq", "entry_date", "category_key", "category", "amount",
        "description")
