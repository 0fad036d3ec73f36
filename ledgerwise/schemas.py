"""Explicit schemas of the raw input tables and of the clean ledgers."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DecimalType, DoubleType, LongType,
                               StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(38, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---- raw tables, as the application stores them ------------------------------------------

EXPENSE_ENTRIES = _struct(
    ("entry_id", StringType()), ("account_id", LongType()), ("seq", LongType()),
    ("entry_date", StringType()), ("category", StringType()), ("amount", StringType()),
    ("description", StringType()), ("ingested_at", TimestampType()))

INCOME_ENTRIES = _struct(
    ("entry_id", StringType()), ("account_id", LongType()), ("seq", LongType()),
    ("entry_date", StringType()), ("source", StringType()), ("amount", StringType()),
    ("description", StringType()), ("ingested_at", TimestampType()))

SAVINGS_ENTRIES = _struct(
    ("entry_id", StringType()), ("account_id", LongType()), ("seq", LongType()),
    ("goal_id", StringType()), ("entry_date", StringType()), ("goal", StringType()),
    ("description", StringType()), ("deposit", StringType()), ("target", StringType()),
    ("saved_to_date", StringType()), ("ingested_at", TimestampType()))

WATCHLISTS = _struct(
    ("account_id", LongType()), ("tickers", ArrayType(StringType())),
    ("updated_at", TimestampType()))

LEDGER_REQUESTS = _struct(
    ("request_id", LongType()), ("account_id", LongType()), ("request", StringType()),
    ("label", StringType()), ("amount_text", StringType()), ("requested_at", TimestampType()))

ENTRY_PHRASES = _struct(
    ("phrase_id", LongType()), ("account_id", LongType()), ("kind", StringType()),
    ("phrase", StringType()), ("reply", StringType()), ("received_at", TimestampType()))

STATE_DOCUMENTS = _struct(
    ("document_id", LongType()), ("account_id", LongType()), ("saved_at", TimestampType()),
    ("document", StringType()))

REPORT_TEXTS = _struct(
    ("report_id", LongType()), ("account_id", LongType()), ("generated_at", TimestampType()),
    ("text", StringType()))

PRICE_BARS = _struct(
    ("ticker", StringType()), ("bar_date", DateType()), ("open", DoubleType()),
    ("close", DoubleType()), ("fetched_at", TimestampType()))

INSTRUMENTS = _struct(
    ("ticker", StringType()), ("long_name", StringType()), ("market_price", DoubleType()))

RAW_TABLES = {
    "expense_entries": EXPENSE_ENTRIES,
    "income_entries": INCOME_ENTRIES,
    "savings_entries": SAVINGS_ENTRIES,
    "watchlists": WATCHLISTS,
    "ledger_requests": LEDGER_REQUESTS,
    "entry_phrases": ENTRY_PHRASES,
    "state_documents": STATE_DOCUMENTS,
    "report_texts": REPORT_TEXTS,
    "price_bars": PRICE_BARS,
    "instruments": INSTRUMENTS,
}

# ---- clean ledgers ---------------------------------------------------------------------------

CLEAN_EXPENSES = _struct(
    ("entry_id", StringType()), ("account_id", LongType()), ("seq", LongType()),
    ("entry_date", DateType()), ("category_key", StringType()), ("category", StringType()),
    ("amount", MONEY), ("description", StringType()))

CLEAN_INCOME = _struct(
    ("entry_id", StringType()), ("account_id", LongType()), ("seq", LongType()),
    ("entry_date", DateType()), ("source_key", StringType()), ("source", StringType()),
    ("amount", MONEY), ("description", StringType()))

CLEAN_SAVINGS = _struct(
    ("entry_id", StringType()), ("account_id", LongType()), ("seq", LongType()),
    ("goal_id", StringType()), ("entry_date", DateType()), ("goal_key", StringType()),
    ("goal", StringType()), ("description", StringType()), ("deposit", MONEY),
    ("target", MONEY), ("saved_to_date", MONEY))

# The saved-state document, as one account's devices upload it.  Amounts are
# read as text because the app wrote them either as JSON numbers or strings.
_EXPENSE_RECORD = _struct(
    ("id_unico", StringType()), ("data_lancamento", StringType()),
    ("departamento", StringType()), ("gasto_total", StringType()),
    ("descricao_original", StringType()))
_INCOME_RECORD = _struct(
    ("id_unico", StringType()), ("data_lancamento", StringType()), ("fonte", StringType()),
    ("valor", StringType()), ("descricao_original", StringType()))
_SAVINGS_RECORD = _struct(
    ("id_meta", StringType()), ("id_lancamento", StringType()),
    ("data_lancamento", StringType()), ("meta", StringType()), ("descricao", StringType()),
    ("valor_deposito", StringType()), ("valor_meta_total", StringType()),
    ("valor_atingido", StringType()))
STATE_DOCUMENT = _struct(
    ("gastos_detalhe_bruto", ArrayType(_EXPENSE_RECORD)),
    ("ganhos_detalhe_bruto", ArrayType(_INCOME_RECORD)),
    ("poupancas_detalhe", ArrayType(_SAVINGS_RECORD)),
    ("lista_ativos_acompanhados", StringType()))
