"""Bills and income that come every week or every month.

Entries are first summed by label and day.  A label then has at most one row a
day, so the windows over its days stay small however many entries it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEAST_DATES = 4
LABEL = ["account_id", "ledger", "label_key"]


def recurring_entries(entries: DataFrame) -> DataFrame:
    """Series of at least four neighbouring dates with weekly (6-8 days) or monthly (25-34 days) gaps.

    A date may end one series and begin the next.  Input: rows of (account_id,
    ledger, label_key, entry_date, amount); those without date or label are left out.
    """
    days = (entries.where("entry_date is not null and label_key is not null")
            .groupBy(*LABEL, "entry_date").agg(F.sum("amount").alias("_amount")))
    in_order = Window.partitionBy(*LABEL).orderBy("entry_date")
    gap = F.datediff("entry_date", "_from")
    gaps = (days.withColumn("_from", F.lag("entry_date").over(in_order))
            .withColumn("period", F.when(gap.between(6, 8), F.lit("weekly")).when(gap.between(25, 34), F.lit("monthly")))
            .withColumn("_new", (~F.col("period").eqNullSafe(F.lag("period").over(in_order))).cast("int"))
            .withColumn("_series", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    series = gaps.where("period is not null").groupBy(*LABEL, "_series", "period").agg(
        F.min("_from").alias("first_date"), F.max("entry_date").alias("last_date"), (F.count("*") + 1).alias("dates"),
        F.max_by("_amount", "entry_date").cast("decimal(38,2)").alias("last_amount"))
    due = F.when(F.col("period") == "weekly", F.date_add("last_date", 7)).otherwise(F.add_months("last_date", 1))
    return series.where(F.col("dates") >= LEAST_DATES).select(
        *LABEL, "period", "first_date", "last_date", "dates", "last_amount", due.alias("next_date"))
