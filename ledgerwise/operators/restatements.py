"""How entries that arrive after a month has ended change its figures.

Each run adds what the days it takes in changed, per account and month, to a
table.  All figures follow from that table, whose rows are few: a month's
totals are the sums of its changes up to a day.  A day that is taken in again
writes the same rows once more, and readers use the latest.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwise.functions.dates import month_text, utc_date
from ledgerwise.sources.storage import path_exists

CHANGES = ("account_id long, month string, changed_on date, entries long, income_change decimal(38,2), "
           "expenses_change decimal(38,2), income_all decimal(38,2), expenses_all decimal(38,2), run int")
KEYS = ["account_id", "month", "changed_on"]


def day_changes(entries: DataFrame) -> DataFrame:
    """Sums of each arrival day's entries per account and month: of the late ones, and of all."""
    late = F.col("changed_on") > F.last_day("entry_date")

    def total(ledger, condition=None):
        wanted = F.col("ledger") == ledger
        return F.coalesce(F.sum(F.when(wanted if condition is None else wanted & condition, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")

    return (entries.where("entry_date is not null").withColumn("changed_on", utc_date("ingested_at"))
            .groupBy("account_id", month_text("entry_date").alias("month"), "changed_on").agg(
                F.count_if(late).alias("entries"), total("income", late).alias("income_change"), total("expense", late).alias("expenses_change"),
                total("income").alias("income_all"), total("expense").alias("expenses_all")))


def take_in_days(spark: SparkSession, entries: DataFrame, table: str, first: datetime.date | None = None,
                 last: datetime.date | None = None) -> None:
    """Add the changes of the arrival days from ``first`` to ``last`` to ``table``.

    Without ``first``, the days after the latest one in the table are taken in.
    Input: rows of (account_id, ledger, entry_date, amount, ingested_at), each entry once.
    """
    run = 0
    if path_exists(spark, table):
        latest = spark.read.schema(CHANGES).parquet(table).agg(F.max("changed_on"), F.max("run")).first()
        first, run = first or (latest[0] and latest[0] + datetime.timedelta(days=1)), (latest[1] or 0) + 1
    day = utc_date("ingested_at")
    wanted = entries if first is None else entries.where(day >= F.lit(first))
    wanted = wanted if last is None else wanted.where(day <= F.lit(last))
    day_changes(wanted).withColumn("run", F.lit(run)).write.mode("append").parquet(table)


def month_restatements(spark: SparkSession, table: str) -> DataFrame:
    """One row per account, month and day on which late entries arrived, with the month's totals up to that day."""
    changes = spark.read.schema(CHANGES).parquet(table)
    values = [c for c in changes.columns if c not in (*KEYS, "run")]
    current = changes.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "run").alias("_v")).select(*KEYS, "_v.*")
    so_far = Window.partitionBy("account_id", "month").orderBy("changed_on").rowsBetween(Window.unboundedPreceding, 0)
    totals = current.withColumns({name: F.sum(f"{name}_all").over(so_far).cast("decimal(38,2)") for name in ("income", "expenses")})
    return totals.where("entries > 0").select(*KEYS, "entries", "income_change", "expenses_change", "income", "expenses")
