"""Structured Streaming jobs that keep ledger totals and tables current.

Raw ledger rows arrive as Parquet files in a landing folder, in arrival
(``ingested_at``) order.  Each job:

* reads the folder as a stream with the raw table's explicit schema;
* drops redelivered copies by ``entry_id``, for which the ids seen are kept for good;
* cleans rows with the batch rules of :mod:`ledgerwise.operators.ingest`;
* keeps progress and operator state in a checkpoint, so a restart resumes
  without losing or double counting rows.

Aggregating jobs run in update mode and write each micro-batch's changed
rows to ``<out>/batch_id=<n>`` once (a re-run of a committed batch id is
skipped, so output is idempotent); :func:`read_current` reads the latest
value per key.  Totals are all-time, so the aggregation state has no
watermark: rows whose entry date is months old still update their month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerwise.functions.amounts import lenient_amount
from ledgerwise.functions.dates import month_text, strict_date
from ledgerwise.functions.labels import label_parts
from ledgerwise.operators.market import change_pct
from ledgerwise.schemas import EXPENSE_ENTRIES, INCOME_ENTRIES, PRICE_BARS, SAVINGS_ENTRIES
from ledgerwise.session import DEFAULT_CONF
from ledgerwise.sources.storage import write_once

PARTITIONS, STATE_STORE = "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass"
RAW_SCHEMAS = {"expense": EXPENSE_ENTRIES, "income": INCOME_ENTRIES, "savings": SAVINGS_ENTRIES}
_LABEL = {"expense": "category", "income": "source", "savings": "goal"}
_AMOUNT = {"expense": "amount", "income": "amount", "savings": "deposit"}


def read_landing(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a landing folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def clean_entry_stream(raw: DataFrame, ledger: str) -> DataFrame:
    """Streamed raw rows of one ledger as (ledger, entry_id, account_id, seq,
    entry_date, label_key, label, amount), copies dropped.

    An entry may arrive at any time after others, so the ids seen are kept for
    good: the state grows with the number of entries.
    """
    unique = raw.dropDuplicates(["entry_id"])
    staged = unique.select(
        F.lit(ledger).alias("ledger"), "entry_id", "account_id", "seq",
        strict_date("entry_date").alias("entry_date"),
        label_parts(_LABEL[ledger]).alias("_p"),
        lenient_amount(_AMOUNT[ledger]).alias("amount"))
    return staged.select("ledger", "entry_id", "account_id", "seq", "entry_date",
                         F.col("_p.key").alias("label_key"), F.col("_p.label").alias("label"),
                         "amount")


def start_stream(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state is divided by the cluster's cores and kept in RocksDB.

    Every batch opens each part of each step's state, however few rows arrive, so
    as many parts as large batch jobs have would take most of its time.  The
    settings hold for this query only; one that resumes keeps those of its checkpoint.
    """
    before = {name: spark.conf.get(name) for name in (PARTITIONS, STATE_STORE)}
    try:
        spark.conf.set(PARTITIONS, min(int(before[PARTITIONS]), 2 * spark.sparkContext.defaultParallelism))
        spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _changelog_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.sparkSession, batch, f"{out_path}/batch_id={batch_id}")
    return write


def start_changelog(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start an update-mode query writing changed rows per micro-batch."""
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_changelog_writer(out_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_stream(df.sparkSession, writer)


def read_current(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """Latest value per key from a changelog folder written by :func:`start_changelog`."""
    log = spark.read.parquet(out_path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _all_ledgers(spark, landing: dict[str, str], max_files=None) -> DataFrame:
    streams = [clean_entry_stream(read_landing(spark, landing[k], RAW_SCHEMAS[k], max_files), k)
               for k in ("expense", "income", "savings") if k in landing]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def live_totals(spark: SparkSession, landing: dict[str, str], out_path: str, checkpoint: str,
                max_files: int | None = None):
    """Per (account, ledger, label key) total and distinct entries, all-time."""
    rows = _all_ledgers(spark, landing, max_files)
    totals = rows.groupBy("account_id", "ledger", "label_key").agg(
        F.sum("amount").cast("decimal(38,2)").alias("total"),
        F.count(F.lit(1)).alias("entries"))
    return start_changelog(totals, out_path, checkpoint)


def account_balance_stream(spark: SparkSession, landing: dict[str, str], out_path: str,
                           checkpoint: str, max_files: int | None = None):
    """Per account income, expenses and savings deposits, all-time."""
    rows = _all_ledgers(spark, landing, max_files)

    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("ledger") == kind, F.col("amount"))), F.lit(0)) \
            .cast("decimal(38,2)")
    sums = rows.groupBy("account_id").agg(total("income").alias("income"),
                                          total("expense").alias("expenses"),
                                          total("savings").alias("savings"))
    return start_changelog(sums, out_path, checkpoint)


def finish_balance(current: DataFrame) -> DataFrame:
    balance = (F.col("income") - F.col("expenses") - F.col("savings")).cast("decimal(38,2)")
    return current.select("account_id", "income", "expenses", "savings", balance.alias("balance"),
                          (balance < 0).alias("negative"))


def monthly_cashflow_stream(spark: SparkSession, landing: dict[str, str], out_path: str,
                            checkpoint: str, max_files: int | None = None):
    """Per (account, entry month) income and expenses; late rows update their month."""
    rows = _all_ledgers(spark, {k: v for k, v in landing.items() if k != "savings"}, max_files)
    dated = rows.filter(F.col("entry_date").isNotNull())

    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("ledger") == kind, F.col("amount"))), F.lit(0)) \
            .cast("decimal(38,2)")
    sums = dated.groupBy("account_id", month_text("entry_date").alias("month")).agg(
        total("income").alias("income"), total("expense").alias("expenses"))
    return start_changelog(sums, out_path, checkpoint)


def latest_quotes_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                         max_files: int | None = None):
    """Per ticker, the latest fetch of its latest bar."""
    bars = read_landing(spark, landing, PRICE_BARS, max_files)
    last = bars.groupBy("ticker").agg(
        F.max(F.struct("bar_date", "fetched_at", "open", "close")).alias("_b"))
    flat = last.select("ticker", F.col("_b.bar_date").alias("bar_date"),
                       F.col("_b.open").alias("open"), F.col("_b.close").alias("close"))
    return start_changelog(flat, out_path, checkpoint)


def finish_quotes(current: DataFrame) -> DataFrame:
    """NaN prices become NULL; a NULL close drops the ticker."""
    clean = current.select(
        "ticker", "bar_date", F.when(~F.isnan("open"), F.col("open")).alias("open"),
        F.when(~F.isnan("close"), F.col("close")).alias("close"))
    return clean.filter(F.col("close").isNotNull()) \
        .select("ticker", "bar_date", "close", change_pct().alias("change_pct"))


def ingest_ledger_stream(spark: SparkSession, landing: dict[str, str], out_path: str,
                         checkpoint: str, max_files: int | None = None):
    """Clean rows of the three ledgers appended to ``<out>/<ledger>`` with a
    file sink (exactly once through the checkpoint)."""
    queries = []
    for ledger in ("expense", "income", "savings"):
        if ledger not in landing:
            continue
        rows = clean_entry_stream(read_landing(spark, landing[ledger], RAW_SCHEMAS[ledger],
                                               max_files), ledger)
        queries.append(start_stream(spark, rows.writeStream.format("parquet").outputMode("append")
                                    .option("checkpointLocation", f"{checkpoint}/{ledger}")
                                    .option("path", f"{out_path}/{ledger}")
                                    .trigger(availableNow=True)))
    return queries
