"""Date reading and calendar helpers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def strict_date(col: Column | str) -> Column:
    """Text read as a date only when exactly YYYY-MM-DD and a real calendar day."""
    text = _c(col)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def month_text(col: Column | str) -> Column:
    """'yyyy-MM' of a date column."""
    return F.date_format(_c(col), "yyyy-MM")


def utc_date(col: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def strict_date_sql(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({expr} AS DATE) END)")
