"""Canonical keys and display labels for categories, income sources and goals.

The key folds spelling variants together: Unicode compatibility
decomposition (NFKD, so ligatures split and accents detach), combining marks
dropped, surrounding white space removed, lower-cased; a blank result is NULL.
The display label is the key with its first character upper-cased.

Spark SQL has no Unicode normalisation function, so the key is computed by an
Arrow-batched pandas UDF.  Each batch is factorised first, so Python touches
every distinct label of the batch once; callers that group first (rollups)
only send the distinct labels of the pre-aggregated rows.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


# The UDFs below run in Python workers, which may not have this package on
# their path; their code is shipped with the task instead of imported.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_key(text: str | None) -> str | None:
    """Key of one raw label (plain Python; the UDF and tests share it)."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    unmarked = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    key = unmarked.strip().lower()
    return key or None


def display_label(key: str | None) -> str | None:
    """Key with only its first character upper-cased (not title case)."""
    if key is None:
        return None
    return key[:1].upper() + key[1:]


def _map_distinct(values: pd.Series, fn) -> pd.Series:
    codes, uniques = pd.factorize(values, use_na_sentinel=True)
    if len(uniques) == 0:
        return pd.Series([None] * len(values), index=values.index, dtype=object)
    mapped = np.array([fn(u) for u in uniques] + [None], dtype=object)
    # code -1 (a NULL input) picks the trailing None
    return pd.Series(mapped[codes], index=values.index, dtype=object)


@F.pandas_udf(StringType())
def _label_key_udf(values: pd.Series) -> pd.Series:
    return _map_distinct(values, canonical_key)


@F.pandas_udf(StringType())
def _display_label_udf(values: pd.Series) -> pd.Series:
    return _map_distinct(values, display_label)


@F.pandas_udf(StructType([StructField("key", StringType()), StructField("label", StringType())]))
def _label_parts_udf(values: pd.Series) -> pd.DataFrame:
    keys = _map_distinct(values, canonical_key)
    return pd.DataFrame({"key": keys, "label": _map_distinct(keys, display_label)})


def label_parts(col: Column | str) -> Column:
    """Struct ``(key, label)`` of a raw label column, in one Python pass."""
    return _label_parts_udf(F.col(col) if isinstance(col, str) else col)


def label_key(col: Column | str) -> Column:
    """Canonical key column of a raw label column."""
    return _label_key_udf(F.col(col) if isinstance(col, str) else col)


def label_of_key(col: Column | str) -> Column:
    """Display label column of a key column."""
    return _display_label_udf(F.col(col) if isinstance(col, str) else col)


def with_label(df, raw_col: str, key_col: str, label_col: str):
    """Add the key and the display label of ``raw_col``."""
    parts = "_label_parts"
    return (df.withColumn(parts, label_parts(raw_col))
            .withColumn(key_col, F.col(f"{parts}.key"))
            .withColumn(label_col, F.col(f"{parts}.label"))
            .drop(parts))


# DuckDB expression of the same rule for the SQL checks.  DuckDB's
# strip_accents covers the accented Latin letters; the compatibility
# characters below are rewritten first, as NFKD does.
PY_WHITESPACE_SQL = ("' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || "
                     "chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || "
                     "chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || "
                     "chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || "
                     "chr(8233) || chr(8239) || chr(8287) || chr(12288)")


# Compatibility characters of Portuguese text that NFKD rewrites and DuckDB's
# strip_accents keeps: the Latin ligatures U+FB00-U+FB06, the ordinal
# indicators and the superscript digits, with their NFKD forms.
COMPAT_REPLACEMENTS = [("\ufb00", "ff"), ("\ufb01", "fi"), ("\ufb02", "fl"), ("\ufb03", "ffi"),
                       ("\ufb04", "ffl"), ("\ufb05", "st"), ("\ufb06", "st"), ("\u00aa", "a"),
                       ("\u00ba", "o"), ("\u00b9", "1"), ("\u00b2", "2"), ("\u00b3", "3")]


def label_key_sql(expr: str) -> str:
    """DuckDB SQL text computing the canonical key of ``expr``."""
    text = expr
    for char, plain in COMPAT_REPLACEMENTS:
        text = f"replace({text}, chr({ord(char)}), '{plain}')"
    return f"nullif(lower(trim(strip_accents({text}), {PY_WHITESPACE_SQL})), '')"


def label_of_key_sql(expr: str) -> str:
    """DuckDB SQL text of the display label of key ``expr``."""
    return f"(upper(left({expr}, 1)) || substr({expr}, 2))"
