"""Taking back what a second import of the same files added to a ledger.

An entry belongs to a second import when an equal one with a smaller seq
arrived on an earlier day.  Equal entries of one day are genuine repeats.  It
is enough to know, for each day on which equal entries arrived, the smallest
seq of the days before: there is one row per day, however many entries are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType
from pyspark.sql.window import Window

from ledgerwise.functions.dates import utc_date
from ledgerwise.schemas import CLEAN_EXPENSES

EQUAL = ["account_id", "entry_date", "category_key", "amount", "_description", "_described"]


def mark_double_imports(expenses: DataFrame) -> DataFrame:
    """The clean expense ledger with ``second_import``.

    Entries without date or category, or with amount 0, are never marked:
    their equality proves nothing.  Input: the clean expense ledger with ``ingested_at``.
    """
    rows = expenses.withColumns({"_arrived": utc_date("ingested_at"), "_description": F.coalesce("description", F.lit("")),
                                 "_described": F.col("description").isNotNull()})
    telling = rows.where("entry_date is not null and category_key is not null and amount <> 0")
    days = telling.groupBy(*EQUAL, "_arrived").agg(F.min("seq").alias("_first"))
    before = Window.partitionBy(*EQUAL).orderBy("_arrived").rowsBetween(Window.unboundedPreceding, -1)
    later_days = days.withColumn("_earlier", F.min("_first").over(before)).where("_earlier is not null").drop("_first")
    second = F.coalesce(F.col("_earlier") < F.col("seq"), F.lit(False))
    return rows.join(later_days, [*EQUAL, "_arrived"], "left").select(*CLEAN_EXPENSES.fieldNames(), second.alias("second_import"))


def write_repaired(expenses: DataFrame, path: str) -> None:
    """Write the ledger to the new folder ``path``, entries of second imports apart from the rest."""
    mark_double_imports(expenses).write.partitionBy("second_import").parquet(path)


def read_repaired(spark: SparkSession, path: str, removed: bool = False) -> DataFrame:
    """The repaired ledger that ``write_repaired`` wrote, or the entries that it removed."""
    schema = StructType([*CLEAN_EXPENSES.fields, StructField("second_import", BooleanType())])
    return spark.read.schema(schema).parquet(path).where(F.col("second_import") == removed).drop("second_import")
