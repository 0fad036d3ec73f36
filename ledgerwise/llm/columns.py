"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, even where lambdas use it per element."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words between white space; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda word: word != "")
