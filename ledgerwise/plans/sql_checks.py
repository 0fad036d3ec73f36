"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant reads the raw tables as views named after them and spells the
query's rules out in plain SQL, independently of the Spark plans; the tests
compare the two.  Queries whose output is partly open (generated ids, model
predictions, free text layout, approximations) have no statement here.
"""

from __future__ import annotations

from ledgerwise.functions.amounts import lenient_amount_sql, optional_amount_sql, strip_ws_sql
from ledgerwise.functions.dates import strict_date_sql
from ledgerwise.functions.labels import label_key_sql, label_of_key_sql

K = label_key_sql
L = label_of_key_sql
A = lenient_amount_sql
D = strict_date_sql

# ---- clean ledgers as common table expressions ------------------------------------------

_EXP = f"""exp AS (
  SELECT entry_id, account_id, seq, {D('entry_date')} AS entry_date,
         {K('category')} AS category_key, {A('amount')} AS amount, description
  FROM (SELECT DISTINCT entry_id, account_id, seq, entry_date, category, amount, description
        FROM expense_entries))"""

_INC = f"""inc AS (
  SELECT entry_id, account_id, seq, {D('entry_date')} AS entry_date,
         {K('source')} AS source_key, {A('amount')} AS amount, description
  FROM (SELECT DISTINCT entry_id, account_id, seq, entry_date, source, amount, description
        FROM income_entries))"""

_SAV = f"""sav AS (
  SELECT entry_id, account_id, seq, goal_id, {D('entry_date')} AS entry_date,
         {K('goal')} AS goal_key, description, {A('deposit')} AS deposit,
         {optional_amount_sql('target')} AS target, {A('saved_to_date')} AS saved_to_date
  FROM (SELECT DISTINCT entry_id, account_id, seq, goal_id, entry_date, goal, description,
               deposit, target, saved_to_date FROM savings_entries))"""

_BY_CAT = f"""by_cat AS (
  SELECT account_id, category_key, {L('category_key')} AS category,
         CAST(sum(amount) AS DECIMAL(38,2)) AS total, CAST(count(*) AS BIGINT) AS entries
  FROM exp GROUP BY account_id, category_key)"""

_BY_SRC = f"""by_src AS (
  SELECT account_id, source_key, {L('source_key')} AS source,
         CAST(sum(amount) AS DECIMAL(38,2)) AS total, CAST(count(*) AS BIGINT) AS entries
  FROM inc GROUP BY account_id, source_key)"""

_BY_GOAL = f"""by_goal AS (
  SELECT account_id, goal_key, {L('goal_key')} AS goal,
         CAST(sum(deposit) AS DECIMAL(38,2)) AS saved,
         CAST(arg_max(target, seq) FILTER (WHERE target IS NOT NULL) AS DECIMAL(18,2)) AS target,
         CAST(count(*) FILTER (WHERE deposit <> 0) AS BIGINT) AS deposits
  FROM sav GROUP BY account_id, goal_key)"""

_PROGRESS = """progress AS (
  SELECT account_id, goal_key, goal, saved, target,
         CASE WHEN target > 0 THEN saved::DOUBLE / target::DOUBLE * 100.0 ELSE 0.0 END
           AS progress,
         CASE WHEN target > 0 AND saved >= target THEN 'completa' ELSE 'progresso' END AS status
  FROM by_goal)"""

_TAGGED = """tagged AS (
  SELECT account_id, 'income' AS kind, amount, entry_date FROM inc
  UNION ALL SELECT account_id, 'expense', amount, entry_date FROM exp
  UNION ALL SELECT account_id, 'savings', deposit, entry_date FROM sav)"""

_BALANCE = """balance AS (
  SELECT account_id,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'income'), 0) AS DECIMAL(38,2)) AS income,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'expense'), 0) AS DECIMAL(38,2))
           AS expenses,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'savings'), 0) AS DECIMAL(38,2))
           AS savings
  FROM tagged GROUP BY account_id)"""

_CASHFLOW = """cashflow AS (
  SELECT account_id, strftime(entry_date, '%Y-%m') AS month,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'income'), 0) AS DECIMAL(38,2)) AS income,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'expense'), 0) AS DECIMAL(38,2))
           AS expenses
  FROM tagged WHERE kind <> 'savings' AND entry_date IS NOT NULL
  GROUP BY account_id, strftime(entry_date, '%Y-%m'))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _more(*ctes: str) -> str:
    """Like :func:`_with`, for a statement that adds CTEs of its own after these."""
    return "WITH " + ",\n".join(ctes) + ",\n"


# ---- ingest -------------------------------------------------------------------------------

INGEST_EXPENSE_LEDGER_SQL = _with(_EXP) + f"""
SELECT entry_id, account_id, seq, entry_date, category_key, {L('category_key')} AS category,
       amount, description FROM exp"""

INGEST_INCOME_LEDGER_SQL = _with(_INC) + f"""
SELECT entry_id, account_id, seq, entry_date, source_key, {L('source_key')} AS source,
       amount, description FROM inc"""

INGEST_SAVINGS_LEDGER_SQL = _with(_SAV) + f"""
SELECT entry_id, account_id, seq, goal_id, entry_date, goal_key, {L('goal_key')} AS goal,
       description, deposit, target, saved_to_date FROM sav"""

CANONICAL_LABELS_SQL = f"""
SELECT raw_label, {K('raw_label')} AS label_key, {L(K('raw_label'))} AS label
FROM (SELECT category AS raw_label FROM expense_entries
      UNION SELECT source FROM income_entries
      UNION SELECT goal FROM savings_entries)
WHERE raw_label IS NOT NULL"""

# ---- rollups ------------------------------------------------------------------------------

EXPENSES_BY_CATEGORY_SQL = _with(_EXP, _BY_CAT) + "SELECT * FROM by_cat"
INCOME_BY_SOURCE_SQL = _with(_INC, _BY_SRC) + "SELECT * FROM by_src"
SAVINGS_BY_GOAL_SQL = _with(_SAV, _BY_GOAL) + "SELECT * FROM by_goal"
GOAL_PROGRESS_SQL = _with(_SAV, _BY_GOAL, _PROGRESS) + "SELECT * FROM progress"

ACCOUNT_BALANCE_SQL = _with(_EXP, _INC, _SAV, _TAGGED, _BALANCE) + """
SELECT account_id, income, expenses, savings,
       CAST(income - expenses - savings AS DECIMAL(38,2)) AS balance,
       income - expenses - savings < 0 AS negative
FROM balance"""

ACCOUNT_BALANCE_IN_PERIOD_SQL = _more(_EXP, _INC, _SAV) + """
tagged AS (
  SELECT account_id, 'income' AS kind, amount, entry_date FROM inc
  UNION ALL SELECT account_id, 'expense', amount, entry_date FROM exp
  UNION ALL SELECT account_id, 'savings', deposit, entry_date FROM sav),
counted AS (SELECT * FROM tagged WHERE entry_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
b AS (
  SELECT account_id,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'income'), 0) AS DECIMAL(38,2)) AS income,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'expense'), 0) AS DECIMAL(38,2))
           AS expenses,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'savings'), 0) AS DECIMAL(38,2))
           AS savings
  FROM counted GROUP BY account_id)
SELECT account_id, income, expenses, savings,
       CAST(income - expenses - savings AS DECIMAL(38,2)) AS balance,
       income - expenses - savings < 0 AS negative
FROM b"""

MONTHLY_CASHFLOW_SQL = _with(_EXP, _INC, _SAV, _TAGGED, _CASHFLOW) + "SELECT * FROM cashflow"

ACCOUNT_MONTH_STATEMENT_SQL = _more(_EXP, _INC, _SAV, _TAGGED) + """
m AS (
  SELECT account_id, strftime(entry_date, '%Y-%m') AS month,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'income'), 0) AS DECIMAL(38,2)) AS income,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'expense'), 0) AS DECIMAL(38,2))
           AS expenses,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'savings'), 0) AS DECIMAL(38,2))
           AS deposits
  FROM tagged WHERE entry_date IS NOT NULL
  GROUP BY account_id, strftime(entry_date, '%Y-%m'))
SELECT account_id, month, income, expenses, deposits,
       CAST(income - expenses - deposits AS DECIMAL(38,2)) AS net,
       CAST(sum(income - expenses - deposits) OVER (PARTITION BY account_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS closing_balance
FROM m"""

COMMITMENT_RISK_SQL = _more(_EXP, _INC) + """
t AS (
  SELECT account_id, 'income' AS kind, amount FROM inc
  UNION ALL SELECT account_id, 'expense', amount FROM exp),
s AS (
  SELECT account_id,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'income'), 0) AS DECIMAL(38,2)) AS income,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'expense'), 0) AS DECIMAL(38,2))
           AS expenses,
         count(*) FILTER (WHERE kind = 'expense') AS n_exp
  FROM t GROUP BY account_id)
SELECT account_id, income, expenses,
       CASE WHEN n_exp = 0 THEN NULL
            WHEN expenses > income * 0.7 THEN 'Alto Risco' ELSE 'Baixo Risco' END AS risk
FROM s"""

INCOME_CONCENTRATION_SQL = _more(_INC, _BY_SRC) + """
r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY total DESC, source ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY account_id) AS n,
         sum(total) OVER (PARTITION BY account_id) AS all_total
  FROM by_src)
SELECT account_id, CAST(n AS BIGINT) AS n_sources, source AS main_source,
       CAST(total AS DECIMAL(38,2)) AS main_total,
       CASE WHEN all_total <> 0 THEN total::DOUBLE / all_total::DOUBLE * 100.0 END AS main_share
FROM r WHERE rn = 1"""

SAVINGS_OVERVIEW_SQL = _more(_SAV, _BY_GOAL, _PROGRESS) + """
o AS (
  SELECT account_id, CAST(count(*) AS BIGINT) AS goals,
         CAST(count(*) FILTER (WHERE status = 'completa') AS BIGINT) AS goals_complete,
         CAST(sum(saved) AS DECIMAL(38,2)) AS total_saved,
         CAST(sum(coalesce(target, 0)) AS DECIMAL(38,2)) AS total_target
  FROM progress GROUP BY account_id)
SELECT *, CASE WHEN total_target > 0
               THEN total_saved::DOUBLE / total_target::DOUBLE * 100.0 ELSE 0.0 END
          AS overall_progress
FROM o"""

MONTHLY_CATEGORY_SPEND_SQL = _with(_EXP) + f"""
SELECT account_id, strftime(entry_date, '%Y-%m') AS month, category_key,
       {L('category_key')} AS category, CAST(sum(amount) AS DECIMAL(38,2)) AS total,
       CAST(count(*) AS BIGINT) AS entries
FROM exp WHERE entry_date IS NOT NULL
GROUP BY account_id, strftime(entry_date, '%Y-%m'), category_key"""

FLEET_CATEGORY_MONTHLY_SQL = _with(_EXP) + f"""
SELECT strftime(entry_date, '%Y-%m') AS month, category_key, {L('category_key')} AS category,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM exp WHERE entry_date IS NOT NULL
GROUP BY strftime(entry_date, '%Y-%m'), category_key"""

# ---- rankings -----------------------------------------------------------------------------

GOAL_RUNNING_TOTAL_SQL = _with(_SAV) + """
SELECT entry_id, account_id, goal_key, seq, deposit,
       CAST(sum(deposit) OVER (PARTITION BY account_id, goal_key ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_saved
FROM sav"""

TOP_EXPENSE_CATEGORIES_SQL = _more(_EXP, _BY_CAT) + """
r AS (SELECT *, row_number() OVER (PARTITION BY account_id
                                   ORDER BY total DESC, category ASC NULLS LAST) AS rk
      FROM by_cat)
SELECT account_id, CAST(rk AS INTEGER) AS rank, category_key, category, total
FROM r WHERE rk <= 5"""

EXPENSE_DISTRIBUTION_SQL = _more(_EXP, _BY_CAT) + """
stats AS (SELECT account_id, count(*) AS n, sum(total) AS grand FROM by_cat GROUP BY account_id),
shown AS (
  SELECT * FROM (
    SELECT account_id, category_key, category, total,
           row_number() OVER (PARTITION BY account_id
                              ORDER BY total DESC, category ASC NULLS LAST) AS rk
    FROM by_cat WHERE total > 0) WHERE rk <= 10),
rows AS (
  SELECT account_id, rk, category_key, category, total AS amount, false AS is_remainder
  FROM shown
  UNION ALL
  SELECT s.account_id, 11, NULL, 'Outros',
         s.grand - coalesce((SELECT sum(total) FROM shown x WHERE x.account_id = s.account_id), 0),
         true
  FROM stats s WHERE s.n > 10)
SELECT r.account_id, CAST(rk AS INTEGER) AS rank, category_key, category,
       CAST(amount AS DECIMAL(38,2)) AS amount, is_remainder,
       CASE WHEN sum(amount) OVER (PARTITION BY r.account_id) <> 0
            THEN amount::DOUBLE / (sum(amount) OVER (PARTITION BY r.account_id))::DOUBLE * 100.0
       END AS share
FROM rows r JOIN stats s ON r.account_id = s.account_id
WHERE s.grand <> 0"""

LAST_N_MONTHS_SQL = _more(_EXP, _INC, _SAV, _TAGGED, _CASHFLOW) + """
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY month DESC) AS rk
      FROM cashflow)
SELECT account_id, CAST(rk AS INTEGER) AS rank, month, income, expenses FROM r WHERE rk <= 12"""

RECENT_INCOME_SQL = _more(_INC) + """
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS rk FROM inc)
SELECT account_id, strftime(entry_date, '%Y-%m') AS month,
       CAST(sum(amount) AS DECIMAL(38,2)) AS income
FROM r WHERE rk <= 3 AND entry_date IS NOT NULL
GROUP BY account_id, strftime(entry_date, '%Y-%m')"""

RANKED_BREAKDOWN_SQL = _more(_EXP, _INC, _BY_CAT, _BY_SRC) + """
b AS (SELECT account_id, 'expense' AS side, category_key AS label_key, category AS label, total
      FROM by_cat
      UNION ALL SELECT account_id, 'income', source_key, source, total FROM by_src)
SELECT account_id, side,
       CAST(row_number() OVER (PARTITION BY account_id, side
                               ORDER BY total DESC, label ASC NULLS LAST) AS INTEGER) AS rank,
       label_key, label, total,
       CAST(sum(total) OVER (PARTITION BY account_id, side) AS DECIMAL(38,2)) AS side_total
FROM b"""

EXPENSE_ATTENTION_POINTS_SQL = _more(_EXP, _INC, _SAV, _TAGGED, _BALANCE, _BY_CAT) + """
r AS (SELECT c.*, b.income,
             row_number() OVER (PARTITION BY c.account_id
                                ORDER BY c.total DESC, c.category ASC NULLS LAST) AS rk
      FROM by_cat c LEFT JOIN balance b ON c.account_id = b.account_id)
SELECT account_id, category_key, category, total,
       CASE WHEN coalesce(income, 0) <> 0 THEN total::DOUBLE / income::DOUBLE * 100.0 END
         AS share_of_income,
       CAST(rk AS INTEGER) AS rank, rk <= 3 AS flagged
FROM r"""

NEAREST_GOAL_SQL = _more(_SAV, _BY_GOAL, _PROGRESS) + """
r AS (SELECT *, row_number() OVER (PARTITION BY account_id
                                   ORDER BY progress DESC, goal ASC NULLS LAST) AS rk
      FROM progress WHERE status = 'progresso')
SELECT account_id, goal_key, goal, progress FROM r WHERE rk = 1"""

# ---- reports --------------------------------------------------------------------------------

LEDGER_OVERVIEW_SQL = _more(_EXP, _INC, _SAV, _BY_CAT, _BY_SRC, _BY_GOAL) + """
rows AS (
  SELECT account_id, 1 AS k, source AS label, 'Ganho' AS kind, total AS amount FROM by_src
  UNION ALL SELECT account_id, 2, category, 'Gasto', -total FROM by_cat
  UNION ALL SELECT account_id, 3, 'Poupança: ' || goal, 'Poupança', -saved FROM by_goal
            WHERE saved > 0)
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY k, label ASC NULLS LAST)
            AS INTEGER) AS position,
       DATE '2025-01-01' AS entry_date, label, kind, CAST(amount AS DECIMAL(38,2)) AS amount
FROM rows"""

TRANSACTION_DETAIL_SQL = _more(_EXP, _INC) + f"""
rows AS (
  SELECT account_id, seq, entry_date, 'Gasto' AS kind, {L('category_key')} AS label,
         -amount AS amount, description FROM exp
  UNION ALL
  SELECT account_id, seq, entry_date, 'Ganho', {L('source_key')}, amount, description FROM inc)
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id
                               ORDER BY entry_date ASC NULLS LAST, kind DESC, seq ASC)
            AS BIGINT) AS position,
       entry_date, kind, coalesce(label, 'N/A') AS label, CAST(amount AS DECIMAL(18,2)) AS amount,
       coalesce(description, 'N/A') AS description
FROM rows"""

SAVINGS_DETAIL_SQL = _with(_SAV) + f"""
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY seq) AS BIGINT) AS position,
       entry_date, coalesce({L('goal_key')}, 'N/A') AS goal,
       coalesce(description, 'N/A') AS description, deposit, target
FROM sav"""

CATEGORY_SUMMARY_SQL = _more(_EXP, _INC, _BY_CAT, _BY_SRC) + """
rows AS (SELECT account_id, 'Ganho' AS kind, source AS label, total FROM by_src
         UNION ALL SELECT account_id, 'Gasto', category, total FROM by_cat)
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id
                               ORDER BY kind DESC, total DESC, label ASC NULLS LAST)
            AS INTEGER) AS position,
       kind, label, total
FROM rows"""

GOAL_SUMMARY_SQL = _with(_SAV, _BY_GOAL, _PROGRESS) + """
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY saved DESC, goal ASC NULLS LAST)
            AS INTEGER) AS position,
       goal, saved, target, progress
FROM progress"""

TOTALS_SUMMARY_SQL = _with(_EXP, _INC, _SAV, _TAGGED, _BALANCE) + """
SELECT account_id, 'Renda Total' AS metric, income AS value FROM balance
UNION ALL SELECT account_id, 'Gastos Totais', expenses FROM balance
UNION ALL SELECT account_id, 'Poupança/Investimento', savings FROM balance
UNION ALL SELECT account_id, 'Saldo (Real)', CAST(income - expenses - savings AS DECIMAL(38,2))
FROM balance"""

# ---- market and watchlists -------------------------------------------------------------------

_BARS = """bars AS (
  SELECT ticker, bar_date,
         CASE WHEN isnan(b.o) THEN NULL ELSE b.o END AS open,
         CASE WHEN isnan(b.c) THEN NULL ELSE b.c END AS close
  FROM (SELECT ticker, bar_date, arg_max(struct_pack(o := open, c := close), fetched_at) AS b
        FROM price_bars GROUP BY ticker, bar_date))"""

_WS = strip_ws_sql("raw")
_WATCH = f"""watch AS (
  SELECT DISTINCT account_id, ticker FROM (
    SELECT account_id,
           CASE WHEN t = '' OR t IS NULL THEN NULL
                WHEN NOT suffix(t, '.SA') AND length(t) < 6 AND regexp_matches(t, '[0-9]')
                  THEN t || '.SA'
                ELSE t END AS ticker
    FROM (SELECT account_id, upper({_WS}) AS t
          FROM (SELECT account_id,
                       unnest(coalesce(tickers, ['PETR4.SA', 'VALE3.SA'])) AS raw
                FROM watchlists)))
  WHERE ticker IS NOT NULL)"""

_CHANGE = ("CASE WHEN open IS NOT NULL AND open <> 0 THEN (close - open) / open * 100.0 "
           "ELSE 0.0 END")

LOAD_PRICE_BARS_SQL = _with(_BARS) + "SELECT * FROM bars"

PRICE_MOVES_SQL = _with(_BARS) + f"""
SELECT ticker, bar_date, close, {_CHANGE} AS change_pct,
       CASE WHEN {_CHANGE} > 0 THEN 'alta' WHEN {_CHANGE} < 0 THEN 'baixa' ELSE 'estavel' END
         AS trend
FROM bars WHERE close IS NOT NULL"""

NORMALIZED_WATCHLISTS_SQL = _with(_WATCH) + "SELECT * FROM watch"

LATEST_QUOTES_SQL = _more(_BARS, _WATCH) + f"""
q AS (SELECT ticker, bar_date, open, close FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS rk
        FROM bars WHERE bar_date <= DATE '2024-12-31') WHERE rk = 1 AND close IS NOT NULL)
SELECT w.account_id, w.ticker, q.bar_date, q.close, {_CHANGE} AS change_pct
FROM watch w JOIN q ON w.ticker = q.ticker"""

PRICE_HISTORY_SQL = _with(_BARS, _WATCH) + """
SELECT b.ticker, b.bar_date, coalesce(i.long_name, replace(b.ticker, '.SA', '')) AS name, b.close
FROM bars b LEFT JOIN instruments i ON b.ticker = i.ticker
WHERE b.ticker IN (SELECT ticker FROM watch)
  AND b.bar_date BETWEEN DATE '2024-06-30' AND DATE '2024-12-31' AND b.close IS NOT NULL"""

WATCHLIST_POPULARITY_SQL = _with(_BARS, _WATCH) + """
SELECT ticker, CAST(count(*) AS BIGINT) AS watchers,
       ticker IN (SELECT ticker FROM instruments) AS known,
       ticker IN (SELECT ticker FROM bars) AS has_bars
FROM watch GROUP BY ticker"""

WATCHLIST_REMOVALS_SQL = _with(_WATCH) + f"""
SELECT w.account_id, w.ticker FROM watch w
WHERE NOT EXISTS (SELECT 1 FROM ledger_requests r
                  WHERE r.request = 'watch_remove' AND r.account_id = w.account_id
                    AND {strip_ws_sql('r.label')} = w.ticker)"""

# ---- requests --------------------------------------------------------------------------------

_STRICT = f"""checked AS (
  SELECT request_id, account_id, request, amount_text,
         replace({strip_ws_sql('amount_text')}, ',', '.') AS t
  FROM ledger_requests WHERE request IN ('set_salary', 'create_goal', 'deposit')),
valued AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                 THEN round(TRY_CAST(ltrim(t, '+') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS v
  FROM checked),
reasoned AS (
  SELECT request_id, account_id, request,
         CASE WHEN amount_text IS NULL OR {strip_ws_sql('amount_text')} = '' THEN 'missing'
              WHEN v IS NULL THEN 'unparsable'
              WHEN request = 'set_salary' AND v < 0 THEN 'negative'
              WHEN request <> 'set_salary' AND v <= 0 THEN 'not_positive' END AS reject_reason,
         v
  FROM valued)"""

STRICT_AMOUNT_CHECK_SQL = _with(_STRICT) + """
SELECT request_id, account_id, request,
       CASE WHEN reject_reason IS NULL THEN v END AS amount, reject_reason
FROM reasoned"""

# ---- quality ---------------------------------------------------------------------------------

LEDGER_QUALITY_REPORT_SQL = f"""
WITH raw AS (
  SELECT 'expense' AS ledger, entry_id, account_id, category AS label, amount AS amt, entry_date
  FROM expense_entries
  UNION ALL SELECT 'income', entry_id, account_id, source, amount, entry_date FROM income_entries
  UNION ALL SELECT 'savings', entry_id, account_id, goal, deposit, entry_date
  FROM savings_entries),
d AS (SELECT ledger, entry_id, account_id, label, amt, entry_date, count(*) AS n
      FROM raw GROUP BY ALL),
f AS (SELECT *, coalesce(regexp_full_match({strip_ws_sql('amt')},
                                           '-?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false) AS ok
      FROM d)
SELECT account_id, ledger, CAST(sum(n) AS BIGINT) AS raw_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS copies,
       CAST(count(*) FILTER (WHERE {D('entry_date')} IS NULL) AS BIGINT) AS bad_date,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS bad_amount,
       CAST(count(*) FILTER (WHERE ok AND {A('amt')} < 0) AS BIGINT) AS negative_amount,
       CAST(count(*) FILTER (WHERE label IS NULL OR {strip_ws_sql('label')} = '') AS BIGINT)
         AS no_label
FROM f GROUP BY account_id, ledger"""

LATE_ENTRIES_SQL = f"""
WITH raw AS (
  SELECT DISTINCT 'expense' AS ledger, entry_id, account_id, entry_date, ingested_at
  FROM expense_entries
  UNION SELECT 'income', entry_id, account_id, entry_date, ingested_at FROM income_entries
  UNION SELECT 'savings', entry_id, account_id, entry_date, ingested_at FROM savings_entries),
d AS (SELECT ledger, account_id, {D('entry_date')} AS d,
             CAST(timezone('UTC', ingested_at) AS DATE) AS arrived FROM raw)
SELECT ledger, account_id, strftime(d, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE arrived - d > 7) AS BIGINT) AS late,
       CAST(max(arrived - d) AS INTEGER) AS max_lag_days
FROM d WHERE d IS NOT NULL GROUP BY ledger, account_id, strftime(d, '%Y-%m')"""

SUSPECTED_DOUBLE_IMPORTS_SQL = _with(_EXP) + """
SELECT account_id, entry_date, category_key, amount, CAST(count(*) AS BIGINT) AS copies,
       list_sort(list(entry_id)) AS entry_ids
FROM exp WHERE entry_date IS NOT NULL AND category_key IS NOT NULL
GROUP BY account_id, entry_date, category_key, amount HAVING count(*) >= 2"""

LABEL_SPELLING_VARIANTS_SQL = f"""
WITH s AS (
  SELECT DISTINCT account_id, 'expense' AS ledger, category AS raw_label FROM expense_entries
  UNION SELECT account_id, 'income', source FROM income_entries
  UNION SELECT account_id, 'savings', goal FROM savings_entries),
k AS (SELECT *, {K('raw_label')} AS label_key FROM s WHERE raw_label IS NOT NULL)
SELECT account_id, ledger, label_key, CAST(count(*) AS BIGINT) AS variants,
       list_sort(list(raw_label)) AS spellings
FROM k WHERE label_key IS NOT NULL GROUP BY account_id, ledger, label_key HAVING count(*) >= 2"""

_RUNNING = """running AS (
  SELECT entry_id, account_id, goal_key, seq, entry_date, saved_to_date,
         CAST(sum(deposit) OVER (PARTITION BY account_id, goal_key ORDER BY seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_saved
  FROM sav)"""

SAVED_TO_DATE_AUDIT_SQL = _with(_SAV, _RUNNING) + """
SELECT entry_id, account_id, goal_key, seq, saved_to_date AS stored,
       running_saved AS recomputed,
       CAST(saved_to_date - running_saved AS DECIMAL(38,2)) AS difference
FROM running WHERE saved_to_date <> running_saved"""

GOAL_COMPLETION_DATES_SQL = _more(_SAV, _BY_GOAL, _RUNNING) + """
firsts AS (
  SELECT r.account_id, r.goal_key, min(r.seq) AS completed_seq
  FROM running r JOIN by_goal g
    ON r.account_id = g.account_id AND r.goal_key IS NOT DISTINCT FROM g.goal_key
  WHERE g.target > 0 AND r.running_saved >= g.target
  GROUP BY r.account_id, r.goal_key)
SELECT g.account_id, g.goal_key, g.target, f.completed_seq, r.entry_date AS completed_on
FROM by_goal g
LEFT JOIN firsts f ON g.account_id = f.account_id AND g.goal_key IS NOT DISTINCT FROM f.goal_key
LEFT JOIN running r ON r.account_id = f.account_id AND r.goal_key IS NOT DISTINCT FROM f.goal_key
                   AND r.seq = f.completed_seq"""

DELETE_LABELS_SQL = _more(_EXP, _INC, _SAV) + f"""
d AS (
  SELECT request_id, account_id,
         CASE request WHEN 'delete_category' THEN 'expense' WHEN 'delete_source' THEN 'income'
                      ELSE 'savings' END AS ledger,
         {K("CASE WHEN request = 'delete_goal' THEN regexp_replace(label, '^Poupança: ', '') "
            "ELSE label END")} AS label_key
  FROM ledger_requests
  WHERE request IN ('delete_category', 'delete_source', 'delete_goal')),
counts AS (
  SELECT account_id, 'expense' AS ledger, category_key AS label_key, count(*) AS n FROM exp
  GROUP BY ALL
  UNION ALL SELECT account_id, 'income', source_key, count(*) FROM inc GROUP BY ALL
  UNION ALL SELECT account_id, 'savings', goal_key, count(*) FROM sav GROUP BY ALL),
firsts AS (SELECT account_id, ledger, label_key, min(request_id) AS first_id FROM d
           WHERE label_key IS NOT NULL GROUP BY ALL)
SELECT d.request_id, d.account_id, d.ledger, d.label_key,
       CAST(CASE WHEN d.request_id = f.first_id THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT)
         AS rows_deleted
FROM d
LEFT JOIN firsts f ON d.account_id = f.account_id AND d.ledger = f.ledger
                  AND d.label_key = f.label_key
LEFT JOIN counts c ON d.account_id = c.account_id AND d.ledger = c.ledger
                  AND d.label_key = c.label_key"""


# ---- display text ------------------------------------------------------------------------------

def _money_sql(expr: str) -> str:
    return (f"('R$ ' || CASE WHEN {expr} < 0 THEN '-' ELSE '' END || "
            f"format('{{:,.2f}}', abs({expr})))")


def _shortest_half_up_sql(expr: str, decimals: int) -> str:
    """A double rounded half-up from its shortest decimal form."""
    return (f"round(CASE WHEN abs({expr}) < 0.0001 THEN 0 "
            f"ELSE CAST(CAST(abs({expr}) AS VARCHAR) AS DECIMAL(38,12)) END, {decimals})")


DISPLAY_AMOUNTS_SQL = _more(_SAV, _BY_GOAL) + f"""
t AS (SELECT account_id, goal_key, saved, target,
             CAST(saved * 100 AS HUGEINT) * 1000 AS a, CAST(target * 100 AS HUGEINT) AS b
      FROM by_goal),
p AS (SELECT *, CASE WHEN target > 0
                     THEN sign(a) * ((2 * abs(a) + b) // (2 * b)) ELSE 0 END AS tenths
      FROM t)
SELECT account_id, goal_key, {_money_sql('saved')} AS saved_text,
       CASE WHEN target IS NOT NULL THEN {_money_sql('target')} END AS target_text,
       CASE WHEN tenths < 0 THEN '-' ELSE '' END
         || format('{{:,}}', CAST(abs(tenths) // 10 AS BIGINT)) || '.'
         || CAST(abs(tenths) % 10 AS VARCHAR) || '%' AS progress_text
FROM p"""

QUOTE_TREND_SQL = _more(_BARS, _WATCH) + f"""
q AS (SELECT ticker, bar_date, open, close FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS rk
        FROM bars WHERE bar_date <= DATE '2024-12-31') WHERE rk = 1 AND close IS NOT NULL),
lq AS (SELECT w.account_id, w.ticker, q.close, {_CHANGE} AS change_pct
       FROM watch w JOIN q ON w.ticker = q.ticker)
SELECT account_id, ticker, replace(ticker, '.SA', '') AS display_ticker,
       CASE WHEN change_pct > 0 THEN 'alta' WHEN change_pct < 0 THEN 'baixa' ELSE 'estavel' END
         AS trend,
       'R$ ' || CASE WHEN close < 0 THEN '-' ELSE '' END
         || format('{{:,.2f}}', {_shortest_half_up_sql('close', 2)}) AS price_text,
       CASE WHEN change_pct < 0 THEN '-' ELSE '' END
         || format('{{:,.2f}}', {_shortest_half_up_sql('change_pct', 2)}) || '%' AS change_text
FROM lq"""

# ---- free-text entries -------------------------------------------------------------------------

_WSC = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

INGEST_ENTRY_PHRASES_SQL = f"""
WITH p AS (
  SELECT phrase_id, account_id, kind, phrase, reply,
         CAST(timezone('UTC', received_at) AS DATE) AS entry_date,
         {strip_ws_sql("regexp_replace(regexp_replace(" + strip_ws_sql("reply")
                       + ", '(?m)^`*csv\\n', '', 'g'), '(?m)`+$', '', 'g')")} AS t
  FROM entry_phrases),
f AS (SELECT *, string_split(t, ',') AS parts FROM p),
g AS (SELECT *, len(parts) = 2 AS two,
             CASE WHEN len(parts) = 2 THEN {strip_ws_sql('parts[1]')} END AS lt,
             CASE WHEN len(parts) = 2 THEN {strip_ws_sql('parts[2]')} END AS amt
      FROM f),
h AS (SELECT *, coalesce(regexp_full_match(amt,
                  '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false) AS readable
      FROM g),
i AS (SELECT *, CASE WHEN readable
                     THEN TRY_CAST(round(TRY_CAST(amt AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))
                END AS amount,
             {K('lt')} AS label_key
      FROM h)
SELECT phrase_id, account_id, kind, entry_date, label_key, {L('label_key')} AS label, amount,
       phrase AS description,
       CASE WHEN reply IS NULL THEN 'no_reply'
            WHEN NOT two THEN 'bad_format'
            WHEN NOT readable OR amount IS NULL THEN 'bad_amount'
            WHEN kind = 'income' AND label_key = 'salario fixo' THEN 'reserved_source'
       END AS reject_reason
FROM i"""

# ---- more requests -----------------------------------------------------------------------------

_NORMAL_LABEL_TICKER = f"""CASE WHEN upper({strip_ws_sql('label')}) = '' OR label IS NULL THEN NULL
     WHEN NOT suffix(upper({strip_ws_sql('label')}), '.SA')
          AND length(upper({strip_ws_sql('label')})) < 6
          AND regexp_matches(upper({strip_ws_sql('label')}), '[0-9]')
       THEN upper({strip_ws_sql('label')}) || '.SA'
     ELSE upper({strip_ws_sql('label')}) END"""

WATCHLIST_ADDITIONS_SQL = _more(_WATCH) + f"""
adds AS (SELECT request_id, account_id, {_NORMAL_LABEL_TICKER} AS ticker
         FROM ledger_requests WHERE request = 'watch_add'),
known AS (SELECT DISTINCT ticker FROM instruments
          WHERE long_name IS NOT NULL OR coalesce(market_price, 0) <> 0),
firsts AS (SELECT account_id, ticker, min(request_id) AS first_id FROM adds
           WHERE ticker IS NOT NULL GROUP BY account_id, ticker)
SELECT a.request_id, a.account_id, a.ticker,
       CASE WHEN a.ticker IS NULL THEN 'blank'
            WHEN EXISTS (SELECT 1 FROM watch w WHERE w.account_id = a.account_id
                                                 AND w.ticker = a.ticker) THEN 'already_listed'
            WHEN a.ticker NOT IN (SELECT ticker FROM known) THEN 'unknown'
            WHEN a.request_id <> f.first_id THEN 'already_listed' END AS reject_reason
FROM adds a LEFT JOIN firsts f ON a.account_id = f.account_id AND a.ticker = f.ticker"""

CREATE_GOALS_SQL = _more(_SAV, _STRICT) + f"""
reqs AS (SELECT r.request_id, r.account_id, r.label, r.requested_at, {K('r.label')} AS goal_key,
                c.v, c.reject_reason AS amount_reason
         FROM ledger_requests r JOIN reasoned c ON r.request_id = c.request_id
         WHERE r.request = 'create_goal'),
existing AS (SELECT DISTINCT account_id, goal_key FROM sav WHERE goal_key IS NOT NULL),
firsts AS (SELECT account_id, goal_key, min(request_id) AS first_id FROM reqs
           WHERE goal_key IS NOT NULL AND amount_reason IS NULL GROUP BY account_id, goal_key),
o AS (SELECT q.*,
             CASE WHEN q.goal_key IS NULL THEN 'empty_name'
                  WHEN EXISTS (SELECT 1 FROM existing e WHERE e.account_id = q.account_id
                                                          AND e.goal_key = q.goal_key)
                    THEN 'duplicate'
                  WHEN q.request_id > f.first_id THEN 'duplicate'
                  ELSE q.amount_reason END AS reason
      FROM reqs q LEFT JOIN firsts f ON q.account_id = f.account_id AND q.goal_key = f.goal_key)
SELECT request_id, account_id, goal_key,
       CASE WHEN reason IS NULL THEN upper(left(label, 1)) || lower(substr(label, 2)) END AS goal,
       CASE WHEN reason IS NULL THEN v END AS target,
       CASE WHEN reason IS NULL THEN 'Meta inicial de R$ ' || format('{{:,.2f}}', v)
            || ' - Criada em ' || strftime(CAST(timezone('UTC', requested_at) AS DATE), '%d/%m/%Y')
       END AS description,
       reason AS reject_reason
FROM o"""

POST_DEPOSITS_SQL = _more(_SAV, _BY_GOAL, _STRICT) + f"""
reqs AS (SELECT r.request_id, r.account_id, {K('r.label')} AS goal_key, c.v,
                c.reject_reason AS amount_reason
         FROM ledger_requests r JOIN reasoned c ON r.request_id = c.request_id
         WHERE r.request = 'deposit'),
latest_id AS (SELECT account_id, goal_key, arg_max(goal_id, seq) AS goal_id FROM sav
              WHERE goal_key IS NOT NULL GROUP BY account_id, goal_key),
j AS (SELECT q.*, g.goal, g.saved, g.target, l.goal_id, g.account_id IS NOT NULL AS known
      FROM reqs q
      LEFT JOIN by_goal g ON q.account_id = g.account_id AND q.goal_key = g.goal_key
      LEFT JOIN latest_id l ON q.account_id = l.account_id AND q.goal_key = l.goal_key),
o AS (SELECT *, coalesce(amount_reason, CASE WHEN NOT known THEN 'unknown_goal' END) AS reason
      FROM j)
SELECT request_id, account_id, goal_key,
       CASE WHEN reason IS NULL THEN goal_id END AS goal_id,
       CASE WHEN reason IS NULL THEN v END AS deposit,
       CASE WHEN reason IS NULL THEN target END AS target,
       CASE WHEN reason IS NULL THEN CAST(saved + sum(v) OVER (
              PARTITION BY account_id, goal_key, reason IS NULL ORDER BY request_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) END
         AS saved_to_date,
       CASE WHEN reason IS NULL
            THEN 'Depósito em ' || goal || ' - R$ ' || format('{{:,.2f}}', v) END AS description,
       reason AS reject_reason
FROM o"""


# ---- saved-state documents ---------------------------------------------------------------------

def _doc_records(ledger: str, key: str, id_field: str, label: str, amount: str,
                 savings: bool) -> str:
    goal_id = "json_extract_string(rec, '$.id_meta')" if savings else "NULL::VARCHAR"
    target = (optional_amount_sql("json_extract_string(rec, '$.valor_meta_total')") if savings
              else "NULL::DECIMAL(18,2)")
    return f"""
  SELECT document_id, account_id, '{ledger}' AS ledger, CAST(pos - 1 AS INTEGER) AS pos,
         json_extract_string(rec, '$.{id_field}') AS entry_id, {goal_id} AS goal_id,
         {D(f"json_extract_string(rec, '$.data_lancamento')")} AS entry_date,
         {K(f"json_extract_string(rec, '$.{label}')")} AS label_key,
         {A(f"json_extract_string(rec, '$.{amount}')")} AS amount, {target} AS target
  FROM (SELECT document_id, account_id, unnest(arr) AS rec, generate_subscripts(arr, 1) AS pos
        FROM (SELECT document_id, account_id,
                     CASE WHEN json_type(document, '$.{key}') = 'ARRAY'
                          THEN json_extract(document, '$.{key}[*]') END AS arr
              FROM docs))"""


_IMPORT = f"""latest AS (
  SELECT document_id, account_id, document FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id
                                 ORDER BY saved_at DESC, document_id DESC) AS rk
    FROM state_documents) WHERE rk = 1),
docs AS (SELECT * FROM latest WHERE json_valid(document) AND json_type(document) = 'OBJECT'),
doc_rows AS ({_doc_records('expense', 'gastos_detalhe_bruto', 'id_unico', 'departamento',
                           'gasto_total', False)}
  UNION ALL {_doc_records('income', 'ganhos_detalhe_bruto', 'id_unico', 'fonte', 'valor',
                          False)}
  UNION ALL {_doc_records('savings', 'poupancas_detalhe', 'id_lancamento', 'meta',
                          'valor_deposito', True)}),
imp AS (SELECT document_id, account_id, ledger, pos, entry_id, goal_id, entry_date, label_key,
               {L('label_key')} AS label, amount, target
        FROM doc_rows)"""

IMPORT_STATE_DOCUMENTS_SQL = _with(_IMPORT) + "SELECT * FROM imp"

RECONCILE_STATE_DOCUMENTS_SQL = _more(_EXP, _INC, _SAV, _IMPORT) + """
accounts AS (SELECT account_id FROM docs),
d AS (SELECT account_id, ledger, entry_id, count(*) AS dn, sum(amount) AS damt FROM imp
      GROUP BY account_id, ledger, entry_id),
l AS (SELECT account_id, ledger, entry_id, count(*) AS ln, sum(amount) AS lamt FROM (
        SELECT account_id, 'expense' AS ledger, entry_id, amount FROM exp
        UNION ALL SELECT account_id, 'income', entry_id, amount FROM inc
        UNION ALL SELECT account_id, 'savings', entry_id, deposit FROM sav)
      WHERE account_id IN (SELECT account_id FROM accounts)
      GROUP BY account_id, ledger, entry_id),
b AS (SELECT coalesce(d.account_id, l.account_id) AS account_id,
             coalesce(d.ledger, l.ledger) AS ledger, dn, damt, ln, lamt
      FROM d FULL JOIN l ON d.account_id = l.account_id AND d.ledger = l.ledger
                         AND d.entry_id = l.entry_id),
p AS (SELECT account_id, ledger, sum(dn) AS doc_rows, sum(damt) AS doc_total,
             sum(ln) AS ledger_rows, sum(lamt) AS ledger_total,
             sum(dn) FILTER (WHERE ln IS NULL) AS only_in_doc,
             sum(ln) FILTER (WHERE dn IS NULL) AS only_in_ledger
      FROM b GROUP BY account_id, ledger),
grid AS (SELECT account_id, unnest(['expense', 'income', 'savings']) AS ledger FROM accounts)
SELECT g.account_id, g.ledger,
       CAST(coalesce(doc_rows, 0) AS BIGINT) AS doc_rows,
       CAST(coalesce(doc_total, 0) AS DECIMAL(38,2)) AS doc_total,
       CAST(coalesce(ledger_rows, 0) AS BIGINT) AS ledger_rows,
       CAST(coalesce(ledger_total, 0) AS DECIMAL(38,2)) AS ledger_total,
       CAST(coalesce(only_in_doc, 0) AS BIGINT) AS only_in_doc,
       CAST(coalesce(only_in_ledger, 0) AS BIGINT) AS only_in_ledger
FROM grid g LEFT JOIN p ON g.account_id = p.account_id AND g.ledger = p.ledger"""


# ---- incremental merge and publishing -------------------------------------------------------

# After all daily batches the merged ledger is exactly the clean ledger.
INCREMENTAL_LEDGER_MERGE_SQL = INGEST_EXPENSE_LEDGER_SQL

PUBLISH_REPORT_TABLES_SQL = _with(_EXP, _INC, _SAV, _BY_CAT, _BY_SRC, _BY_GOAL) + """
SELECT 'transaction_detail' AS dataset, account_id, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT account_id FROM exp UNION ALL SELECT account_id FROM inc) GROUP BY account_id
UNION ALL
SELECT 'savings_detail', account_id, CAST(count(*) AS BIGINT) FROM sav GROUP BY account_id
UNION ALL
SELECT 'category_summary', account_id, CAST(count(*) AS BIGINT)
FROM (SELECT account_id FROM by_cat UNION ALL SELECT account_id FROM by_src) GROUP BY account_id
UNION ALL
SELECT 'goal_summary', account_id, CAST(count(*) AS BIGINT) FROM by_goal GROUP BY account_id
UNION ALL
SELECT 'totals_summary', account_id, CAST(4 AS BIGINT)
FROM (SELECT account_id FROM exp UNION SELECT account_id FROM inc
      UNION SELECT account_id FROM sav)"""

# ---- text profile ----------------------------------------------------------------------------


def _amount_text_sql(expr: str) -> str:
    return (f"('R$ ' || CASE WHEN {expr} < 0 THEN '-' ELSE '' END || "
            f"format('{{:,.2f}}', abs({expr})))")


FINANCIAL_CONTEXT_SQL = _more(_EXP, _INC, _SAV, _TAGGED, _BALANCE, _BY_CAT) + f"""
counts AS (SELECT account_id, count(*) FILTER (WHERE kind = 'expense') AS n_exp,
                  count(*) FILTER (WHERE kind = 'income') AS n_inc
           FROM tagged GROUP BY account_id),
top5 AS (SELECT * FROM (
           SELECT *, row_number() OVER (PARTITION BY account_id
                                        ORDER BY total DESC, category ASC NULLS LAST) AS rk
           FROM by_cat) WHERE rk <= 5),
top_lines AS (SELECT account_id,
                     string_agg('  - ' || coalesce(category, 'N/A') || ': '
                                || {_amount_text_sql('total')} || chr(10), '' ORDER BY rk) AS t
              FROM top5 GROUP BY account_id),
last3 AS (SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS rk
            FROM inc) WHERE rk <= 3 AND entry_date IS NOT NULL),
recent AS (SELECT account_id, strftime(entry_date, '%Y-%m') AS month, sum(amount) AS v
           FROM last3 GROUP BY account_id, strftime(entry_date, '%Y-%m')),
recent_lines AS (SELECT account_id, count(*) AS n,
                        string_agg('  - ' || month || ': ' || {_amount_text_sql('v')} || chr(10),
                                   '' ORDER BY month) AS t
                 FROM recent GROUP BY account_id)
SELECT c.account_id,
       'CONTEXTO FINANCEIRO DO USUÁRIO:' || chr(10)
       || '- Renda Mensal Base Atual: ' || {_amount_text_sql('coalesce(b.income, 0)')} || chr(10)
       || CASE WHEN n_exp > 0 THEN '- Total de Gastos Acumulados: '
               || {_amount_text_sql('b.expenses')} || chr(10)
               || '- Top 5 Gastos por Categoria:' || chr(10) || coalesce(tl.t, '')
          ELSE '' END
       || CASE WHEN n_inc > 0 THEN '- Ganhos Totais Registrados nos Últimos '
               || CAST(coalesce(rl.n, 0) AS VARCHAR) || ' Meses:' || chr(10) || coalesce(rl.t, '')
          ELSE '' END
       || CASE WHEN n_exp > 0 THEN chr(10) || 'AVISO DE PERFIL: O usuário possui uma '
               || CASE WHEN b.expenses > b.income * 0.7
                       THEN 'alta taxa de comprometimento da renda (Alto Risco).'
                       ELSE 'baixa taxa de comprometimento da renda (Baixo Risco).' END
               || chr(10)
          ELSE '' END AS context
FROM counts c
JOIN balance b ON c.account_id = b.account_id
LEFT JOIN top_lines tl ON c.account_id = tl.account_id
LEFT JOIN recent_lines rl ON c.account_id = rl.account_id
WHERE n_exp > 0 OR n_inc > 0"""


REPLACE_FIXED_SALARY_SQL = _more(_INC, _STRICT) + f"""
winners AS (
  SELECT c.account_id, arg_max(c.request_id, c.request_id) AS request_id,
         arg_max(c.v, c.request_id) AS amount, arg_max(r.requested_at, c.request_id) AS at
  FROM reasoned c JOIN ledger_requests r ON c.request_id = r.request_id
  WHERE c.request = 'set_salary' AND c.reject_reason IS NULL
  GROUP BY c.account_id),
last_seq AS (SELECT account_id, max(seq) AS s FROM inc GROUP BY account_id)
SELECT i.account_id, i.seq, i.entry_id, i.entry_date, i.source_key,
       {L('i.source_key')} AS source, i.amount, i.description
FROM inc i
WHERE i.account_id NOT IN (SELECT account_id FROM winners)
   OR i.source_key IS NULL OR i.source_key <> 'salario fixo'
UNION ALL
SELECT w.account_id, coalesce(l.s, 0) + 1,
       'salary-' || CAST(w.account_id AS VARCHAR) || '-' || CAST(w.request_id AS VARCHAR),
       CAST(timezone('UTC', w.at) AS DATE), 'salario fixo', 'Salario fixo',
       CAST(w.amount AS DECIMAL(18,2)), 'Salário Fixo Mensal (Salario fixo)'
FROM winners w LEFT JOIN last_seq l ON w.account_id = l.account_id"""


_PREPOSITION_LIST = ("['de', 'do', 'da', 'dos', 'das', 'no', 'na', 'nos', 'nas', 'em', 'com', "
                     "'para', 'pra']")

EXTRACT_ENTRIES_FROM_PHRASES_SQL = f"""
WITH n AS (
  SELECT phrase_id, account_id, kind, phrase,
         regexp_matches(phrase, '[0-9]') AS has_number,
         regexp_extract(phrase, '(?s)^[^0-9]*([0-9]+)(?:[.,]([0-9]{{1,2}}))?(.*)$', 1) AS whole,
         regexp_extract(phrase, '(?s)^[^0-9]*([0-9]+)(?:[.,]([0-9]{{1,2}}))?(.*)$', 2) AS decimals,
         regexp_extract(phrase, '(?s)^[^0-9]*([0-9]+)(?:[.,]([0-9]{{1,2}}))?(.*)$', 3) AS rest
  FROM entry_phrases),
w AS (SELECT *, string_split_regex(regexp_replace(rest, '^\\s+', ''), '\\s+') AS words FROM n),
p AS (SELECT *, list_position(list_transform(words, lambda x: list_contains({_PREPOSITION_LIST},
                                                                       lower(x))), true) AS idx
      FROM w),
l AS (SELECT *,
             CASE WHEN idx IS NOT NULL THEN {strip_ws_sql(
                 "translate(regexp_replace(rest, '^\\s*(\\S+\\s+){' || "
                 "CAST(idx - 1 AS VARCHAR) || '}\\S+', ''), ',' || chr(10), '  ')")} END AS label_text,
             CASE WHEN decimals <> '' THEN whole || '.' || decimals ELSE whole END AS number
      FROM p),
r AS (SELECT *, CASE WHEN NOT has_number THEN 'no_amount'
                     WHEN idx IS NULL OR label_text = '' THEN 'no_label' END AS reason
      FROM l)
SELECT phrase_id, account_id, kind,
       CASE WHEN reason IS NULL THEN label_text || ',' || number END AS reply,
       CASE WHEN reason IS NULL THEN {K('label_text')} END AS label_key,
       reason AS reject_reason
FROM r"""


def _percent_tenths_sql(saved: str, target: str) -> str:
    a = f"(CAST({saved} * 100 AS HUGEINT) * 1000)"
    b = f"CAST({target} * 100 AS HUGEINT)"
    tenths = (f"(CASE WHEN {target} > 0 THEN sign({a}) * ((2 * abs({a}) + {b}) // (2 * {b})) "
              f"ELSE 0 END)")
    return (f"(CASE WHEN {tenths} < 0 THEN '-' ELSE '' END || "
            f"format('{{:,}}', CAST(abs({tenths}) // 10 AS BIGINT)) || '.' || "
            f"CAST(abs({tenths}) % 10 AS VARCHAR) || '%')")


REPORT_BRIEF_SQL = _more(_EXP, _INC, _SAV, _TAGGED, _BALANCE, _BY_CAT, _BY_SRC, _BY_GOAL,
                         _PROGRESS) + f"""
conc AS (
  SELECT account_id, n, source AS main_source,
         CASE WHEN all_total <> 0 THEN total::DOUBLE / all_total::DOUBLE * 100.0 END AS main_share
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id
                                     ORDER BY total DESC, source ASC NULLS LAST) AS rk,
               count(*) OVER (PARTITION BY account_id) AS n,
               sum(total) OVER (PARTITION BY account_id) AS all_total
        FROM by_src) WHERE rk = 1),
overview AS (
  SELECT account_id,
         CASE WHEN sum(coalesce(target, 0)) > 0
              THEN sum(saved)::DOUBLE / sum(coalesce(target, 0))::DOUBLE * 100.0 ELSE 0.0 END
           AS overall_progress
  FROM progress GROUP BY account_id),
cat_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY total DESC, category ASC NULLS LAST) AS rk
  FROM by_cat),
src_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY total DESC, source ASC NULLS LAST) AS rk
  FROM by_src),
attention AS (
  SELECT account_id, list(coalesce(category, 'N/A') ORDER BY rk) AS labels
  FROM cat_ranked WHERE rk <= 3 GROUP BY account_id),
nearest AS (
  SELECT account_id, goal FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id
                                 ORDER BY progress DESC, goal ASC NULLS LAST) AS rk
    FROM progress WHERE status = 'progresso') WHERE rk = 1),
income_lines AS (
  SELECT account_id, string_agg('- ' || coalesce(source, 'N/A') || ': '
                                || {_money_sql('total')} || chr(10), '' ORDER BY rk) AS t
  FROM src_ranked GROUP BY account_id),
expense_lines AS (
  SELECT account_id, string_agg('- ' || coalesce(category, 'N/A') || ': '
                                || {_money_sql('total')} || chr(10), '' ORDER BY rk) AS t
  FROM cat_ranked GROUP BY account_id),
goal_lines AS (
  SELECT account_id,
         string_agg('- ' || coalesce(goal, 'N/A') || ': ' || {_money_sql('saved')} || ' de '
                    || coalesce({_money_sql('target')}, 'N/A') || ' ('
                    || {_percent_tenths_sql('saved', 'target')} || ')' || chr(10), ''
                    ORDER BY saved DESC, goal ASC NULLS LAST) AS t
  FROM progress GROUP BY account_id),
b AS (
  SELECT account_id, income, expenses, savings,
         CAST(income - expenses - savings AS DECIMAL(38,2)) AS balance
  FROM balance)
SELECT b.account_id, b.balance, CAST(coalesce(conc.n, 0) AS BIGINT) AS n_sources,
       conc.main_source, conc.main_share, overview.overall_progress,
       coalesce(attention.labels, []::VARCHAR[]) AS attention, nearest.goal AS nearest_goal,
       regexp_replace('Saldo: ' || {_money_sql('b.balance')} || chr(10)
         || 'Renda Total: ' || {_money_sql('b.income')} || chr(10)
         || coalesce(il.t, 'Nenhuma fonte de renda foi registrada.' || chr(10))
         || 'Gastos Totais: ' || {_money_sql('b.expenses')} || chr(10)
         || coalesce(el.t, '')
         || 'Metas de Poupança:' || chr(10)
         || coalesce(gl.t, 'Nenhuma meta de poupança registrada.' || chr(10)),
         '\n$', '') AS brief
FROM b
LEFT JOIN conc ON b.account_id = conc.account_id
LEFT JOIN overview ON b.account_id = overview.account_id
LEFT JOIN attention ON b.account_id = attention.account_id
LEFT JOIN nearest ON b.account_id = nearest.account_id
LEFT JOIN income_lines il ON b.account_id = il.account_id
LEFT JOIN expense_lines el ON b.account_id = el.account_id
LEFT JOIN goal_lines gl ON b.account_id = gl.account_id"""


# ---- added queries ---------------------------------------------------------------------------

BUDGET_OVERRUNS_SQL = _more(_EXP) + f"""
spend AS (
  SELECT account_id, strftime(entry_date, '%Y-%m') AS month, category_key,
         {L('category_key')} AS category, CAST(sum(amount) AS DECIMAL(38,2)) AS total,
         year(min(entry_date)) * 12 + month(min(entry_date)) AS m
  FROM exp WHERE entry_date IS NOT NULL
  GROUP BY account_id, strftime(entry_date, '%Y-%m'), category_key),
w AS (
  SELECT *, coalesce(sum(total) OVER (PARTITION BY account_id, category_key ORDER BY m
                                       RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS before
  FROM spend),
f AS (
  SELECT *, CAST((2 * CAST(before * 100 AS HUGEINT) + 3) // 6 AS DECIMAL(38,0)) * 0.01
              AS baseline
  FROM w WHERE before > 0 AND total * 3 > before * 1.5)
SELECT account_id, month, category_key, category, total, CAST(baseline AS DECIMAL(38,2)) AS baseline,
       total::DOUBLE / CAST(baseline AS DECIMAL(38,2))::DOUBLE * 100.0 AS pct_of_baseline
FROM f"""

SAVINGS_PACE_SQL = _more(_SAV, _BY_GOAL) + """
recent AS (
  SELECT account_id, goal_key, sum(deposit) AS r FROM sav
  WHERE entry_date > DATE '2024-06-30' AND entry_date <= DATE '2024-12-31'
  GROUP BY account_id, goal_key),
j AS (
  SELECT g.*, coalesce(r.r, 0) AS recent_sum
  FROM by_goal g LEFT JOIN recent r
    ON g.account_id = r.account_id AND g.goal_key IS NOT DISTINCT FROM r.goal_key),
p AS (
  SELECT *, CAST(sign(recent_sum) * ((2 * abs(CAST(recent_sum * 100 AS HUGEINT)) + 6) // 12)
                 AS DECIMAL(38,0)) * 0.01 AS pace
  FROM j),
n AS (
  SELECT *, CASE WHEN target > 0 AND target - saved <= 0 THEN 0
                 WHEN target > 0 AND recent_sum > 0
                   THEN (CAST((target - saved) * 100 AS HUGEINT) * 6 + CAST(recent_sum * 100 AS HUGEINT) - 1)
                        // CAST(recent_sum * 100 AS HUGEINT) END AS months_needed
  FROM p)
SELECT account_id, goal_key, goal, saved, target, CAST(pace AS DECIMAL(38,2)) AS monthly_pace,
       CAST(months_needed AS BIGINT) AS months_to_target,
       CASE WHEN months_needed < 90000
            THEN strftime(DATE '2024-12-31' + to_months(CAST(months_needed AS INTEGER)), '%Y-%m')
       END AS projected_month
FROM n"""


PEER_SPENDING_COMPARISON_SQL = _more(_EXP) + """
totals AS (
  SELECT account_id, category_key, CAST(sum(amount) AS DECIMAL(38,2)) AS total FROM exp
  WHERE entry_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY account_id, category_key)
SELECT account_id, category_key, total, CAST(count(*) OVER all_accounts AS BIGINT) AS accounts,
       quantile_cont(total::DOUBLE, 0.5) OVER all_accounts AS median_total,
       (rank() OVER (PARTITION BY category_key ORDER BY total) - 1)::DOUBLE
         / nullif(count(*) OVER all_accounts - 1, 0) * 100 AS below_pct
FROM totals WINDOW all_accounts AS (PARTITION BY category_key)"""

UNDO_DOUBLE_IMPORTS_SQL = _more(_EXP) + f"""
arrived AS (SELECT DISTINCT entry_id, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM expense_entries),
e AS (SELECT exp.*, day FROM exp JOIN arrived USING (entry_id))
SELECT entry_id, account_id, seq, entry_date, category_key, {L('category_key')} AS category, amount, description
FROM e WHERE NOT EXISTS (
  SELECT 1 FROM e AS first
  WHERE first.account_id = e.account_id AND first.entry_date = e.entry_date AND first.category_key = e.category_key
    AND first.amount = e.amount AND first.description IS NOT DISTINCT FROM e.description
    AND first.seq < e.seq AND first.day < e.day AND e.amount <> 0)"""


RECURRING_ENTRIES_SQL = _more(_EXP, _INC) + """
days AS (
  SELECT account_id, ledger, label_key, entry_date, sum(amount) AS amount FROM (
    SELECT account_id, 'expense' AS ledger, category_key AS label_key, entry_date, amount FROM exp
    UNION ALL SELECT account_id, 'income', source_key, entry_date, amount FROM inc)
  WHERE entry_date IS NOT NULL AND label_key IS NOT NULL GROUP BY ALL),
gaps AS (
  SELECT *, lag(entry_date) OVER o AS previous, row_number() OVER o AS n,
         CASE WHEN entry_date - lag(entry_date) OVER o BETWEEN 6 AND 8 THEN 'weekly'
              WHEN entry_date - lag(entry_date) OVER o BETWEEN 25 AND 34 THEN 'monthly' END AS period
  FROM days WINDOW o AS (PARTITION BY account_id, ledger, label_key ORDER BY entry_date)),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY account_id, ledger, label_key, period ORDER BY n) AS run FROM gaps)
SELECT account_id, ledger, label_key, period, min(previous) AS first_date, max(entry_date) AS last_date,
       CAST(count(*) + 1 AS BIGINT) AS dates, CAST(arg_max(amount, entry_date) AS DECIMAL(38,2)) AS last_amount,
       CAST(CASE period WHEN 'weekly' THEN max(entry_date) + 7
            ELSE max(entry_date) + INTERVAL 1 MONTH END AS DATE) AS next_date
FROM runs WHERE period IS NOT NULL GROUP BY account_id, ledger, label_key, period, run HAVING count(*) >= 3"""

MONTH_RESTATEMENTS_SQL = _more(_EXP, _INC) + """
arrived AS (
  SELECT DISTINCT entry_id, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, 'e' AS ledger FROM expense_entries
  UNION ALL SELECT DISTINCT entry_id, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE), 'i' FROM income_entries),
e AS (
  SELECT account_id, entry_date, day, 0 AS income, amount AS expenses FROM exp JOIN arrived ON exp.entry_id = arrived.entry_id AND ledger = 'e'
  UNION ALL SELECT account_id, entry_date, day, amount, 0 FROM inc JOIN arrived ON inc.entry_id = arrived.entry_id AND ledger = 'i'),
m AS (SELECT *, strftime(entry_date, '%Y-%m') AS month, day > last_day(entry_date) AS late FROM e WHERE entry_date IS NOT NULL),
d AS (
  SELECT account_id, month, day, count(*) FILTER (late) AS entries, sum(income) FILTER (late) AS ic, sum(expenses) FILTER (late) AS ec,
         sum(income) AS i, sum(expenses) AS x FROM m GROUP BY account_id, month, day),
t AS (SELECT *, sum(i) OVER w AS income, sum(x) OVER w AS expenses FROM d WINDOW w AS (PARTITION BY account_id, month ORDER BY day))
SELECT account_id, month, day AS changed_on, CAST(entries AS BIGINT) AS entries, CAST(ic AS DECIMAL(38,2)) AS income_change,
       CAST(ec AS DECIMAL(38,2)) AS expenses_change, CAST(income AS DECIMAL(38,2)) AS income, CAST(expenses AS DECIMAL(38,2)) AS expenses
FROM t WHERE entries > 0"""

WATCHLIST_RETURNS_SQL = f"""
WITH additions AS ({WATCHLIST_ADDITIONS_SQL}), {_BARS},
a AS (
  SELECT request_id, a.account_id, ticker, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS added_on
  FROM additions a JOIN ledger_requests USING (request_id) WHERE reject_reason IS NULL),
p AS (
  SELECT a.*, (SELECT arg_max(close, bar_date) FROM bars b WHERE b.ticker = a.ticker AND bar_date <= added_on AND close IS NOT NULL) AS start_close,
         (SELECT arg_max(close, bar_date) FROM bars b WHERE b.ticker = a.ticker AND bar_date <= DATE '2024-12-31' AND close IS NOT NULL) AS last_close
  FROM a)
SELECT *, CASE WHEN start_close <> 0 THEN (last_close - start_close) / start_close * 100 END AS return_pct FROM p"""

LABEL_CORRECTIONS_SQL = _more(_EXP, _INC, _SAV) + """
labels AS (
  SELECT ledger, label_key, count(*) AS entries FROM (
    SELECT 'expense' AS ledger, category_key AS label_key FROM exp UNION ALL SELECT 'income', source_key FROM inc
    UNION ALL SELECT 'savings', goal_key FROM sav) WHERE label_key IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT a.ledger, a.label_key, b.label_key AS meant, b.entries FROM labels a JOIN labels b
    ON a.ledger = b.ledger AND b.entries >= 10 * a.entries AND length(a.label_key) >= 5
   AND abs(length(a.label_key) - length(b.label_key)) <= 1 AND damerau_levenshtein(a.label_key, b.label_key) = 1)
SELECT l.ledger, l.label_key, CAST(l.entries AS BIGINT) AS entries,
       (SELECT arg_min(meant, (-p.entries, meant)) FROM pairs p WHERE p.ledger = l.ledger AND p.label_key = l.label_key) AS suggested_key
FROM labels l"""


# Python's white-space class, for RE2 patterns.
_PY_WS_RE2 = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
              "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")

CLEAN_REPORT_TEXTS_SQL = f"""
SELECT report_id, account_id,
  regexp_replace(
    regexp_replace(
      regexp_replace(
        regexp_replace(
          regexp_replace(text, '(?m)^(#+{_PY_WS_RE2}*|---+){_PY_WS_RE2}*', '', 'g'),
          '[*_]', '', 'g'),
        '\\n{{3,}}', chr(10) || chr(10), 'g'),
      '(?m)^[ \\t]+|[ \\t]+$', '', 'g'),
    '^{_PY_WS_RE2}+|{_PY_WS_RE2}+$', '', 'g') AS clean_text
FROM report_texts"""


def sql_statements() -> dict[str, str]:
    """Query name -> reference SQL, for every constant above."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and isinstance(sql, str) and not name.startswith("_")}
