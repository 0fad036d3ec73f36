"""Named queries over a folder of raw tables.

Each function takes ``(spark, root)``, where ``root`` holds the raw tables as
``<name>.parquet``, and returns a lazy DataFrame.  They wire readers,
cleaning and the operators together; no ledger data is gathered on the Spark
driver (only row counts of small tables that decide on a broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.labels import label_key
from ledgerwise.operators import (categorizer, comparison, corrections, forecast, ingest, rankings,
                                  recurring, repair, reports, restatements, rollups)
from ledgerwise.session import fresh_work_dir
from ledgerwise.sources import raw, report_tables

# Fixed run parameters of the report queries.
REPORT_DATE = "2025-01-01"
QUOTE_DATE = "2024-12-31"
PERIOD_FROM = "2024-01-01"
PERIOD_TO = "2024-12-31"
FORECAST_MONTHS = ["2024-12", "2025-01"]  # the first one can be held against what was spent


# ---- typed inputs (de-duplicated, amounts and dates read, raw labels kept) -----------------

_LABEL_TOTALS = ["account_id", "raw_label", "amount"]
_DATED = ["account_id", "entry_date", "amount"]
_GOALS = ["account_id", "seq", "raw_label", "deposit", "target"]


def _expenses(spark, root, columns=None) -> DataFrame:
    return ingest.typed_expenses(raw.expense_entries(spark, root), columns)


def _income(spark, root, columns=None) -> DataFrame:
    return ingest.typed_income(raw.income_entries(spark, root), columns)


def _savings(spark, root, columns=None) -> DataFrame:
    return ingest.typed_savings(raw.savings_entries(spark, root), columns)


# ---- ingest ----------------------------------------------------------------------------

def ingest_expense_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ingest.clean_expenses(raw.expense_entries(spark, root))


def ingest_income_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ingest.clean_income(raw.income_entries(spark, root))


def ingest_savings_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ingest.clean_savings(raw.savings_entries(spark, root))


# ---- rollups ---------------------------------------------------------------------------

def income_by_source(spark, root):
    """Total income and entries per account and source key."""
    return rollups.income_by_source(_income(spark, root, _LABEL_TOTALS))


def expenses_by_category(spark, root):
    """Total spending and entries per account and category key."""
    return rollups.expenses_by_category(_expenses(spark, root, _LABEL_TOTALS))


def savings_by_goal(spark, root):
    """Saved amount, current target and deposits per account and goal key."""
    return rollups.savings_by_goal(_savings(spark, root, _GOALS))


def account_balance(spark, root):
    """All-time income, expenses, savings and balance per account."""
    return rollups.account_balance(_expenses(spark, root, _DATED), _income(spark, root, _DATED),
                                   _savings(spark, root, ["account_id", "entry_date", "deposit"]))


def account_balance_in_period(spark, root):
    """Income, expenses, savings and balance per account over the report year."""
    return rollups.account_balance_in_period(
        _expenses(spark, root, _DATED), _income(spark, root, _DATED),
        _savings(spark, root, ["account_id", "entry_date", "deposit"]), PERIOD_FROM, PERIOD_TO)


def goal_progress(spark, root):
    """Progress and status of every savings goal."""
    return rollups.goal_progress(savings_by_goal(spark, root))


def monthly_cashflow(spark, root):
    """Income and expenses per account and calendar month."""
    return rollups.monthly_cashflow(_expenses(spark, root, _DATED), _income(spark, root, _DATED))


def account_month_statement(spark, root):
    """Monthly statement per account with a running closing balance."""
    return rollups.account_month_statement(
        _expenses(spark, root, _DATED), _income(spark, root, _DATED),
        _savings(spark, root, ["account_id", "entry_date", "deposit"]))


def commitment_risk(spark, root):
    """High-risk flag when all-time expenses exceed 70% of income."""
    return rollups.commitment_risk(_expenses(spark, root, _DATED), _income(spark, root, _DATED))


def income_concentration(spark, root):
    """Number of income sources, the main one and its share."""
    return rollups.income_concentration(income_by_source(spark, root))


def savings_overview(spark, root):
    """Total saved, total targeted and goals completed per account."""
    return rollups.savings_overview(goal_progress(spark, root))


def monthly_category_spend(spark, root):
    """Spending per account, month and category."""
    return rollups.monthly_category_spend(
        _expenses(spark, root, ["account_id", "entry_date", "raw_label", "amount"]))


def fleet_category_monthly(spark, root):
    """Fleet-wide spending, entries and spending accounts per month and category."""
    return rollups.fleet_category_monthly(
        _expenses(spark, root, ["account_id", "entry_date", "raw_label", "amount"]))


def approx_category_spend_quantiles(spark, root):
    """Approximate p50, p90 and p99 of positive entry amounts per category."""
    return rollups.approx_category_spend_quantiles(ingest_expense_ledger(spark, root))


def approx_active_accounts(spark, root):
    """Approximate distinct spending accounts per month and category."""
    return rollups.approx_active_accounts(ingest_expense_ledger(spark, root))


# ---- rankings ----------------------------------------------------------------------------

def goal_running_total(spark, root):
    """Running deposits per goal after each savings row."""
    return rankings.goal_running_total(ingest_savings_ledger(spark, root))


def top_expense_categories(spark, root):
    """Each account's five largest expense categories."""
    return rankings.top_expense_categories(expenses_by_category(spark, root), k=5)


def expense_distribution(spark, root):
    """The spending pie: ten largest positive categories and a remainder."""
    return rankings.expense_distribution(expenses_by_category(spark, root), k=10)


def last_n_months(spark, root):
    """Each account's latest twelve months that have entries."""
    return rankings.last_n_months(monthly_cashflow(spark, root), n=12)


def recent_income(spark, root):
    """Income of each account's last three entries, per month."""
    return rankings.recent_income(
        _income(spark, root, ["account_id", "seq", "entry_date", "amount"]), n=3)


def ranked_breakdown(spark, root):
    """All categories and sources ranked within each side, with side totals."""
    return rankings.ranked_breakdown(expenses_by_category(spark, root),
                                     income_by_source(spark, root))


def expense_attention_points(spark, root):
    """Each category as a share of income; the three largest flagged."""
    return rankings.expense_attention_points(expenses_by_category(spark, root),
                                             account_balance(spark, root), k=3)


def nearest_goal(spark, root):
    """Each account's unfinished goal closest to completion."""
    return rankings.nearest_goal(goal_progress(spark, root))


# ---- reports -----------------------------------------------------------------------------

def ledger_overview(spark, root):
    """The main ledger view: signed rows per source, category and funded goal."""
    return reports.ledger_overview(income_by_source(spark, root), expenses_by_category(spark, root),
                                   savings_by_goal(spark, root), REPORT_DATE)


def transaction_detail(spark, root):
    """Every income and expense entry, signed and numbered per account."""
    return reports.transaction_detail(ingest_expense_ledger(spark, root),
                                      ingest_income_ledger(spark, root))


def savings_detail(spark, root):
    """Every savings row in entry order, numbered per account."""
    return reports.savings_detail(ingest_savings_ledger(spark, root))


def category_summary(spark, root):
    """Sources and categories stacked with unsigned totals."""
    return reports.category_summary(income_by_source(spark, root),
                                    expenses_by_category(spark, root))


def goal_summary(spark, root):
    """Goals with saved, target and progress, largest saved first."""
    return reports.goal_summary(goal_progress(spark, root))


def totals_summary(spark, root):
    """Four headline figures per account as metric rows."""
    return reports.totals_summary(account_balance(spark, root))


def display_amounts(spark, root):
    """Currency and percent display texts of each goal."""
    return reports.display_amounts(goal_progress(spark, root))


def _written(spark, df, path) -> DataFrame:
    """A rollup that several reports draw on, computed once."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def financial_context(spark, root):
    """A plain-text financial profile per account."""
    categories = _written(spark, expenses_by_category(spark, root), fresh_work_dir(spark, "financial-context"))
    income = _income(spark, root, ["account_id", "seq", "entry_date", "amount"])
    totals = rollups.commitment_risk(categories.withColumnRenamed("total", "amount"), income)
    return reports.financial_context(totals, rankings.top_expense_categories(categories, k=5),
                                     rankings.recent_income(income, n=3), totals,
                                     reports.ledger_counts(categories, income))


def report_brief(spark, root):
    """Per-account analysis brief with a text summary."""
    folder = fresh_work_dir(spark, "report-brief")
    categories = _written(spark, expenses_by_category(spark, root), f"{folder}/categories")
    sources = _written(spark, income_by_source(spark, root), f"{folder}/sources")
    progress = _written(spark, goal_progress(spark, root), f"{folder}/goals")
    balance = rollups.account_balance(categories.withColumnRenamed("total", "amount"),
                                      sources.withColumnRenamed("total", "amount"),
                                      progress.withColumnRenamed("saved", "deposit"))
    return reports.report_brief(balance, rollups.income_concentration(sources), rollups.savings_overview(progress),
                                rankings.expense_attention_points(categories, balance, k=3),
                                rankings.nearest_goal(progress), rankings.ranked_breakdown(categories, sources), progress)


# ---- market and watchlists ---------------------------------------------------------------


# ---- maintenance requests -----------------------------------------------------------------


# ---- free-text entries ----------------------------------------------------------------------


def learned_entry_categorizer(spark, root):
    """Categories of expense phrases, learned from the expense ledger."""
    return categorizer.categorizer_job(ingest_expense_ledger(spark, root), raw.entry_phrases(spark, root),
                                       fresh_work_dir(spark, "categorizer"))


# ---- quality and audits ---------------------------------------------------------------------

def _raw_ledgers(spark, root):
    return (raw.expense_entries(spark, root), raw.income_entries(spark, root),
            raw.savings_entries(spark, root))


def canonical_labels(spark, root):
    """Every distinct raw label with its key and display label."""
    exp, inc, sav = _raw_ledgers(spark, root)
    raws = (exp.select(F.col("category").alias("raw_label"))
            .union(inc.select(F.col("source").alias("raw_label")))
            .union(sav.select(F.col("goal").alias("raw_label")))
            .filter(F.col("raw_label").isNotNull()).distinct())
    from ledgerwise.functions.labels import with_label
    return with_label(raws, "raw_label", "label_key", "label")


# ---- saved-state documents ------------------------------------------------------------------


# ---- export -----------------------------------------------------------------------------------

def publish_report_tables(spark, root):
    """Write the five export datasets to a fresh folder; return rows per
    (dataset, account)."""
    balance = _written(spark, account_balance(spark, root), fresh_work_dir(spark, "report-balance"))
    tables = {name: reports.totals_summary(balance) if name == "totals_summary" else globals()[name](spark, root)
              for name in report_tables.EXPORT_DATASETS}
    return report_tables.write_report_tables(spark, tables, balance.select("account_id"),
                                             fresh_work_dir(spark, "report-tables"))


# ---- incremental and nightly jobs --------------------------------------------------------

def incremental_ledger_merge(spark, root):
    """Merge all daily arrival batches into a fresh ledger table and read it
    (``incremental.compact`` folds the runs into a base snapshot when reads
    should no longer scan every run)."""
    from ledgerwise.plans import incremental
    table = fresh_work_dir(spark, "expense-ledger")
    incremental.merge_arrivals(spark, raw.expense_entries(spark, root), table)
    return incremental.current_ledger(spark, table)


def apply_ledger_requests(spark, root):
    from ledgerwise.plans import refresh
    return refresh.apply_ledger_requests(spark, root)


def account_refresh(spark, root):
    from ledgerwise.plans import refresh
    return refresh.account_refresh_job(spark, root, fresh_work_dir(spark, "account-refresh"),
                                       REPORT_DATE, QUOTE_DATE)


# ---- report texts ------------------------------------------------------------------------


def budget_overruns(spark, root):
    """Months of spending above 1.5 times the trailing three-month average."""
    return rankings.budget_overruns(monthly_category_spend(spark, root))


def savings_pace(spark, root):
    """Monthly funding pace of each goal and the month it would reach its target."""
    return rankings.savings_pace(ingest_savings_ledger(spark, root), savings_by_goal(spark, root),
                                 QUOTE_DATE, months=6)


def peer_spending_comparison(spark, root):
    """Each account's spending per category in the report year beside that of all accounts."""
    entries = _expenses(spark, root, [*_LABEL_TOTALS, "entry_date"]).where(F.col("entry_date").between(PERIOD_FROM, PERIOD_TO))
    return comparison.peer_spending_comparison(rollups.expenses_by_category(entries))


def spending_forecast(spark, root):
    """Write next month's expected spending per account and category, and read it."""
    path = fresh_work_dir(spark, "spending-forecast")
    entries = _expenses(spark, root, ["account_id", "entry_date", "raw_label", "amount"]).withColumn("category_key", label_key("raw_label"))
    forecast.spending_forecast(entries, FORECAST_MONTHS).write.parquet(path)
    return spark.read.parquet(path)


def undo_double_imports(spark, root):
    """Write the expense ledger without the entries of second imports, those apart, and read the repaired ledger."""
    path = fresh_work_dir(spark, "repaired-expenses")
    repair.write_repaired(ingest.clean_expenses(raw.expense_entries(spark, root), keep=("ingested_at",)), path)
    return repair.read_repaired(spark, path)


def _all_entries(spark, root, kinds, columns):
    """Typed entries of several ledgers as (ledger, raw_label, amount, ...)."""
    tables = {"expense": raw.expense_entries, "income": raw.income_entries, "savings": raw.savings_entries}
    out = None
    for kind in kinds:
        amount = ingest.KINDS[kind].amount
        rows = ingest.TYPED[kind](tables[kind](spark, root), [amount if c == "amount" else c for c in columns])
        rows = rows.withColumnRenamed(amount, "amount").withColumn("ledger", F.lit(kind))
        out = rows if out is None else out.unionByName(rows)
    return out


def label_corrections(spark, root):
    """The label probably meant by each misspelt category, source or goal."""
    spellings = _all_entries(spark, root, ["expense", "income", "savings"], ["raw_label"]) \
        .groupBy("ledger", "raw_label").agg(F.count("*").alias("n"))
    labels = spellings.select("ledger", label_key("raw_label").alias("label_key"), "n").where("label_key is not null") \
        .groupBy("ledger", "label_key").agg(F.sum("n").alias("entries"))
    return corrections.label_corrections(labels)


def recurring_entries(spark, root):
    """Weekly and monthly series of bills and income, with the next date."""
    days = _all_entries(spark, root, ["expense", "income"], ["account_id", "raw_label", "entry_date", "amount"]) \
        .groupBy("account_id", "ledger", "raw_label", "entry_date").agg(F.sum("amount").alias("amount"))
    return recurring.recurring_entries(days.withColumn("label_key", label_key("raw_label")))


def month_restatements(spark, root):
    """How entries that arrive after a month's end change its income and expenses."""
    table = fresh_work_dir(spark, "month-changes")
    restatements.take_in_days(spark, _arrived_entries(spark, root), table)
    return restatements.month_restatements(spark, table)


def _arrived_entries(spark, root):
    columns = ["account_id", "entry_date", "amount"]
    return ingest.typed_expenses(raw.expense_entries(spark, root), columns, keep=("ingested_at",)).withColumn("ledger", F.lit("expense")) \
        .unionByName(ingest.typed_income(raw.income_entries(spark, root), columns, keep=("ingested_at",)).withColumn("ledger", F.lit("income")))
