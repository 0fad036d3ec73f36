"""Which label was probably meant by a misspelt one.

Two labels that differ by one slip become equal when one character or none is
deleted from each.  So labels are joined by the hashes of all their shortened
forms, not compared in pairs; the few that meet are then checked exactly.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST = 5  # characters of a label that may be misspelt
TIMES = 10  # how many times as many entries the intended label has
FACTOR = 0x9E3779B97F4A7C15


def shortened_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the text and of the text without each one of its characters, in linear time."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.multiply.accumulate(np.full(len(codes) + 1, FACTOR, np.uint64))
    before = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers[:-1], dtype=np.uint64)])
    # What follows the deleted character moves one place forward.
    moved = np.concatenate([[np.uint64(0)], np.cumsum(codes[1:] * powers[:-2], dtype=np.uint64)]) if len(codes) else before
    without = before[:-1] + moved[-1] - moved
    return np.unique(np.concatenate([before[-1:], without])).view(np.int64)


def one_slip(a: str, b: str) -> bool:
    """Whether one character was inserted, removed or replaced, or two neighbours were swapped."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    return a[1:] == b or a == b[1:] or a[1:] == b[1:] or (a[:2] == b[1::-1] and len(b) > 1 and a[2:] == b[2:])


@F.pandas_udf(ArrayType(LongType()))
def _shortened(labels: pd.Series) -> pd.Series:
    return labels.map(shortened_hashes)


@F.pandas_udf(BooleanType())
def _one_slip(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([one_slip(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)


def label_corrections(labels: DataFrame) -> DataFrame:
    """Add ``suggested_key`` to each label (ledger, label_key, entries).

    It is the label of the same ledger with most entries, ties by code point,
    among those with ten times the entries or more that differ by one slip.
    Labels of fewer than five characters have none.  Input: one row per ledger and label.
    """
    forms = labels.withColumn("_form", F.explode(_shortened("label_key")))
    misspelt = forms.where(F.length("label_key") >= SHORTEST)
    meant = forms.where(F.col("entries") >= TIMES).select("ledger", "_form", F.col("label_key").alias("_meant"), F.col("entries").alias("_entries"))
    pairs = (misspelt.join(meant, ["ledger", "_form"]).where(F.col("_entries") >= TIMES * F.col("entries"))
             .select("ledger", "label_key", "_meant", "_entries").distinct().where(_one_slip("label_key", "_meant")))
    best = pairs.groupBy("ledger", "label_key").agg(F.min(F.struct(-F.col("_entries"), "_meant"))["_meant"].alias("suggested_key"))
    return labels.join(best, ["ledger", "label_key"], "left").select("ledger", "label_key", "entries", "suggested_key")
