"""Writing the five export datasets (detail, savings, category, goal, totals)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.sources.storage import (current_version, next_version, record_version,
                                        versioned_path, write_new)

EXPORT_DATASETS = ("transaction_detail", "savings_detail", "category_summary", "goal_summary",
                   "totals_summary")


def write_report_tables(spark: SparkSession, tables: dict[str, DataFrame], active: DataFrame,
                        out_root: str, fmt: str = "parquet") -> DataFrame:
    """Write each dataset for accounts in ``active`` (accounts with at least
    one clean ledger row, found once for all datasets) as a new version below ``out_root``; once all five
    are written the version becomes current, so a re-run replaces what
    :func:`read_report_table` returns without deleting earlier files.
    Returns one row per (dataset, account_id) with the rows written, read
    back from the written files."""
    root = out_root.rstrip("/")
    version = next_version(spark, root)
    accounts = versioned_path(root, "active_accounts", version)
    write_new(active.select("account_id"), accounts)
    active = spark.read.parquet(accounts)
    counts = []
    for name in EXPORT_DATASETS:
        path = versioned_path(root, name, version)
        rows = tables[name].join(active, "account_id", "left_semi")
        write_new(rows, path, fmt=fmt)
        written = spark.read.format(fmt).load(path)
        counts.append(written.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("dataset"), "account_id", "rows"))
    record_version(spark, root, version)
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def read_report_table(spark: SparkSession, out_root: str, name: str,
                      fmt: str = "parquet") -> DataFrame:
    """The current version of one published dataset."""
    root = out_root.rstrip("/")
    return spark.read.format(fmt).load(versioned_path(root, name, current_version(spark, root)))
