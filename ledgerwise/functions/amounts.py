"""Reading typed money amounts, leniently (ledgers) or strictly (requests).

All arithmetic is exact: amounts are DECIMAL(18,2), rounded half-up to
cents, so sums never depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.schemas import MONEY

# Characters Python's str.strip() removes, as a Java regex class.
WS_CLASS = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
            "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")
_EDGE_WS = f"^{WS_CLASS}+|{WS_CLASS}+$"

# Plain decimal: optional minus, digits, at most one point.
PLAIN_DECIMAL = r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Strict entry: optional sign of either kind.
SIGNED_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space (the characters Python's strip removes)."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def _to_cents(text: Column) -> Column:
    """Exact decimal text to DECIMAL(18,2), half-up; NULL when out of range."""
    wide = text.try_cast("decimal(38,18)")
    return F.round(wide, 2).try_cast(MONEY)


def lenient_amount(col: Column | str) -> Column:
    """Ledger rule: trimmed plain decimal to cents, anything else 0."""
    text = strip_ws(col)
    value = F.when(text.rlike(PLAIN_DECIMAL), _to_cents(text))
    return F.coalesce(value, F.lit(0).cast(MONEY))


def optional_amount(col: Column | str) -> Column:
    """Like :func:`lenient_amount` but unreadable values stay NULL (targets)."""
    text = strip_ws(col)
    return F.when(text.rlike(PLAIN_DECIMAL), _to_cents(text))


def is_plain_amount(col: Column | str) -> Column:
    """True when the trimmed text is a readable plain decimal."""
    return F.coalesce(strip_ws(col).rlike(PLAIN_DECIMAL), F.lit(False))


def strict_amount(col: Column | str, minimum_inclusive: bool) -> Column:
    """Strict request rule as a struct ``(amount, reject_reason)``.

    NULL or blank gives 'missing'; commas become points; the trimmed text must
    be a signed plain decimal, else 'unparsable'; then the value must be >= 0
    (``minimum_inclusive``, salaries: else 'negative') or > 0 (goals and
    deposits: else 'not_positive').
    """
    raw = _c(col)
    trimmed = strip_ws(raw)
    text = strip_ws(F.translate(raw, ",", "."))
    value = _to_cents(F.regexp_replace(text, r"^\+", ""))
    readable = text.rlike(SIGNED_DECIMAL) & value.isNotNull()
    if minimum_inclusive:
        bad_sign, sign_reason = value < 0, "negative"
    else:
        bad_sign, sign_reason = value <= 0, "not_positive"
    reason = (F.when(raw.isNull() | (trimmed == ""), F.lit("missing"))
              .when(~readable, F.lit("unparsable"))
              .when(bad_sign, F.lit(sign_reason)))
    amount = F.when(reason.isNull(), value)
    return F.struct(amount.alias("amount"), reason.alias("reject_reason"))


def money_sum(col: Column | str) -> Column:
    """Exact sum as DECIMAL(38,2); 0 over no rows."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast("decimal(38,2)")


# DuckDB SQL of the same rules, for the SQL checks.
def strip_ws_sql(expr: str) -> str:
    from ledgerwise.functions.labels import PY_WHITESPACE_SQL
    return f"trim({expr}, {PY_WHITESPACE_SQL})"


def lenient_amount_sql(expr: str) -> str:
    t = strip_ws_sql(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN round(TRY_CAST({t} AS DECIMAL(38,18)), 2)::DECIMAL(18,2) "
            f"ELSE 0::DECIMAL(18,2) END)")


def optional_amount_sql(expr: str) -> str:
    t = strip_ws_sql(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN round(TRY_CAST({t} AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END)")
