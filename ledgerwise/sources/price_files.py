"""Reading daily price bars from files (Parquet or CSV) with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.operators.market import load_price_bars
from ledgerwise.schemas import PRICE_BARS


def read_price_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Bars below ``path`` as (ticker, bar_date, open, close): one bar per
    ticker and day (the latest fetch), NaN prices as NULL."""
    reader = spark.read.schema(PRICE_BARS)
    if fmt == "csv":
        reader = reader.options(header=True, mode="PERMISSIVE")
    return load_price_bars(reader.format(fmt).load(path))
