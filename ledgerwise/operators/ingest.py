"""Raw ledger rows to clean ledgers.

Rules shared by the three ledgers:

* one row per distinct ``entry_id`` (redelivered copies are identical);
* ``entry_date`` is the text read as a date only when exactly YYYY-MM-DD;
* amounts are trimmed plain decimals rounded half-up to cents, else 0
  (a savings target stays NULL when unreadable);
* labels get a canonical key and display label (:mod:`ledgerwise.functions.labels`),
  computed once per distinct raw label and joined back;
* rows are never dropped for bad values.

De-duplication is a hash distinct over the projected columns, entry_id
among them, so it spreads evenly even when one account owns a large share
of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.amounts import lenient_amount, optional_amount
from ledgerwise.functions.dates import strict_date
from ledgerwise.functions.labels import label_parts
from ledgerwise.sources.storage import write_new


@dataclass(frozen=True)
class LedgerKind:
    """Names of one ledger's columns."""
    name: str          # 'expense', 'income', 'savings'
    raw_label: str     # label column of the raw table
    key: str           # canonical key column of the clean ledger
    label: str         # display label column of the clean ledger
    amount: str        # amount column of the clean ledger


EXPENSE = LedgerKind("expense", "category", "category_key", "category", "amount")
INCOME = LedgerKind("income", "source", "source_key", "source", "amount")
SAVINGS = LedgerKind("savings", "goal", "goal_key", "goal", "deposit")
KINDS = {k.name: k for k in (EXPENSE, INCOME, SAVINGS)}


def distinct_entries(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per entry_id, keeping ``columns`` (entry_id is always kept).

    Redelivered copies are identical in every column, so a hash distinct over
    the projected columns (entry_id among them) is the same as keeping one row
    per entry_id; projecting first keeps the shuffle narrow.
    """
    keep = ["entry_id"] + [c for c in columns if c != "entry_id"]
    return raw.select(*keep).distinct()


def _pick(columns, wanted):
    return [c for c in wanted if columns is None or c in columns or c == "entry_id"]


def typed_expenses(raw: DataFrame, columns: list[str] | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct expense entries with typed date and amount, raw label kept as ``raw_label``.

    ``columns`` (names of the output) limits what is read and shuffled;
    ``keep`` names extra raw columns carried through unchanged.
    """
    return _typed(raw, "category", columns, keep)


def typed_income(raw: DataFrame, columns: list[str] | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    return _typed(raw, "source", columns, keep)


def _typed(raw, label_col, columns, keep=()):
    out = ["entry_id", "account_id", "seq", "entry_date", "raw_label", "amount", "description"]
    out = _pick(columns, out) + list(keep)
    source = {"raw_label": label_col}
    deduped = distinct_entries(raw, [source.get(c, c) for c in out])
    exprs = {
        "entry_date": strict_date("entry_date").alias("entry_date"),
        "raw_label": F.col(label_col).alias("raw_label"),
        "amount": lenient_amount("amount").alias("amount"),
    }
    return deduped.select(*[exprs.get(c, F.col(c)) for c in out])


def typed_savings(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    out = ["entry_id", "account_id", "seq", "goal_id", "entry_date", "raw_label",
           "description", "deposit", "target", "saved_to_date"]
    out = _pick(columns, out)
    deduped = distinct_entries(raw, [{"raw_label": "goal"}.get(c, c) for c in out])
    exprs = {
        "entry_date": strict_date("entry_date").alias("entry_date"),
        "raw_label": F.col("goal").alias("raw_label"),
        "deposit": lenient_amount("deposit").alias("deposit"),
        "target": optional_amount("target").alias("target"),
        "saved_to_date": lenient_amount("saved_to_date").alias("saved_to_date"),
    }
    return deduped.select(*[exprs.get(c, F.col(c)) for c in out])


def attach_labels(rows: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Add key and display label of ``raw_label``; a NULL label gets NULL for both."""
    parts = rows.withColumn("_parts", label_parts("raw_label"))
    return parts.withColumn(key_col, F.col("_parts.key")).withColumn(label_col, F.col("_parts.label")).drop("_parts")


def clean_expenses(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The clean expense ledger (plus the raw columns named in ``keep``)."""
    return (attach_labels(typed_expenses(raw, keep=keep), "category_key", "category")
            .select("entry_id", "account_id", "seq", "entry_date", "category_key",
                    "category", "amount", "description", *keep))


def clean_income(raw: DataFrame) -> DataFrame:
    """The clean income ledger."""
    return (attach_labels(typed_income(raw), "source_key", "source")
            .select("entry_id", "account_id", "seq", "entry_date", "source_key", "source",
                    "amount", "description"))


def clean_savings(raw: DataFrame) -> DataFrame:
    """The clean savings ledger; goals are identified by (account_id, goal_key)."""
    return (attach_labels(typed_savings(raw), "goal_key", "goal")
            .select("entry_id", "account_id", "seq", "goal_id", "entry_date", "goal_key",
                    "goal", "description", "deposit", "target", "saved_to_date"))


def stamp_entries(rows: DataFrame, batch_id: str, order_col: str, as_of: str | None = None) -> DataFrame:
    """Give new rows a deterministic ``entry_id`` (hash of account, batch and
    ``order_col``) and, when ``as_of`` is given, that posting date."""
    entry_id = F.sha2(F.concat_ws("|", F.col("account_id").cast("string"), F.lit(batch_id),
                                  F.col(order_col).cast("string")), 256)
    out = rows.withColumn("entry_id", entry_id)
    if as_of is not None:
        out = out.withColumn("entry_date", F.lit(as_of).cast("date"))
    return out


TYPED = {"expense": typed_expenses, "income": typed_income, "savings": typed_savings}
CLEAN = {"expense": clean_expenses, "income": clean_income, "savings": clean_savings}


def unified_ledger_rows(expenses: DataFrame, income: DataFrame, savings: DataFrame) -> DataFrame:
    """The three clean ledgers stacked as (ledger, entry_id, account_id, seq,
    entry_date, label_key, label, amount); savings contribute their deposit."""
    def view(df, kind: LedgerKind):
        return df.select(F.lit(kind.name).alias("ledger"), "entry_id", "account_id", "seq",
                         "entry_date", F.col(kind.key).alias("label_key"),
                         F.col(kind.label).alias("label"), F.col(kind.amount).alias("amount"))
    return (view(expenses, EXPENSE).unionByName(view(income, INCOME))
            .unionByName(view(savings, SAVINGS)))


def write_clean_ledgers(expenses_raw: DataFrame, income_raw: DataFrame, savings_raw: DataFrame,
                        out_root: str) -> dict[str, str]:
    """Write the three clean ledgers as new Parquet tables below ``out_root``."""
    paths = {}
    for name, raw in (("expense", expenses_raw), ("income", income_raw),
                      ("savings", savings_raw)):
        path = f"{out_root.rstrip('/')}/clean_{name}"
        write_new(CLEAN[name](raw), path)
        paths[name] = path
    return paths
