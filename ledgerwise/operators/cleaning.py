"""Column-cleaning operators on any DataFrame.

The ledger jobs apply these rules inside their own plans; the operators
here apply the same rules to a caller's DataFrame and column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.amounts import lenient_amount, strict_amount
from ledgerwise.functions.text import grouped_number, money_text, strip_markdown
from ledgerwise.operators.ingest import attach_labels
from ledgerwise.operators.requests import SALARY_KEY


def canonicalize_labels(df: DataFrame, col: str, key_col: str | None = None,
                        label_col: str | None = None) -> DataFrame:
    """Add the canonical key and display label of ``col`` (computed once per
    distinct value and joined back)."""
    key_col = key_col or f"{col}_key"
    label_col = label_col or f"{col}_label"
    rows = df.withColumn("raw_label", F.col(col))
    return attach_labels(rows, key_col, label_col).drop("raw_label")


def coerce_amounts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Lenient reading of amount columns: trimmed plain decimals to cents
    (half-up), anything unreadable 0; negatives stay."""
    for col in cols:
        df = df.withColumn(col, lenient_amount(col))
    return df


def validate_amounts(df: DataFrame, col: str, kind: str) -> DataFrame:
    """Strict reading of typed amounts (a decimal comma is accepted) into
    ``amount`` with ``reject_reason``; ``kind`` 'salary' allows 0, 'goal'
    and 'deposit' need more than 0."""
    checked = strict_amount(col, minimum_inclusive=(kind == "salary"))
    return df.withColumn("_checked", checked) \
        .withColumn("amount", F.col("_checked.amount")) \
        .withColumn("reject_reason", F.col("_checked.reject_reason")).drop("_checked")


def reject_reserved_sources(entries: DataFrame, key_col: str = "label_key",
                            reserved: tuple[str, ...] = (SALARY_KEY,)) -> DataFrame:
    """Mark income entries whose key is reserved (the fixed salary is set only
    by its own request) with reject_reason 'reserved_source'."""
    reason = F.when(F.col(key_col).isin(*reserved), F.lit("reserved_source"))
    if "reject_reason" in entries.columns:
        reason = F.coalesce(F.col("reject_reason"), reason)
    return entries.withColumn("reject_reason", reason)


def clean_report_text(df: DataFrame, col: str, out_col: str | None = None) -> DataFrame:
    """Markdown marks stripped from a text column (five ordered steps)."""
    return df.withColumn(out_col or col, strip_markdown(col))


def format_report_columns(df: DataFrame, money: list[str] = (), pct: list[str] = (),
                          pct_decimals: int = 1) -> DataFrame:
    """Display columns ``<col>_text``: money as 'R$ 1,234.50' (minus sign
    first), percentages with comma thousands, ``pct_decimals`` decimals
    rounded half-up, and '%'."""
    for col in money:
        df = df.withColumn(f"{col}_text", money_text(col))
    for col in pct:
        df = df.withColumn(f"{col}_text",
                           F.concat(grouped_number(F.col(col), pct_decimals), F.lit("%")))
    return df
