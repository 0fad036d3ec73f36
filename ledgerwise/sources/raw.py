"""Readers of the raw input tables with their explicit schemas.

Each table is one Parquet dataset named after the table below a root folder.
Reading with the declared schema (never inference) keeps the plan stable and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


def expense_entries(spark, root):
    """Raw expense entries as stored by the app."""
    return read_table(spark, root, "expense_entries")


def income_entries(spark, root):
    """Raw income entries."""
    return read_table(spark, root, "income_entries")


def savings_entries(spark, root):
    """Raw savings entries (goal openings and deposits)."""
    return read_table(spark, root, "savings_entries")


def watchlists(spark, root):
    """Saved ticker lists, one row per account that saved one."""
    return read_table(spark, root, "watchlists")


def ledger_requests(spark, root):
    """Maintenance requests in arrival order."""
    return read_table(spark, root, "ledger_requests")


def entry_phrases(spark, root):
    """Free-text entries with the extractor's replies."""
    return read_table(spark, root, "entry_phrases")


def state_documents(spark, root):
    """Saved-state JSON documents uploaded by devices."""
    return read_table(spark, root, "state_documents")


def report_texts(spark, root):
    """Generated report texts in Markdown."""
    return read_table(spark, root, "report_texts")


def price_bars(spark, root):
    """Daily price bars as fetched."""
    return read_table(spark, root, "price_bars")


def instruments(spark, root):
    """Known instruments with long names and market prices."""
    return read_table(spark, root, "instruments")
