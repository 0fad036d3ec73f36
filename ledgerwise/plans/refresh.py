"""End-to-end jobs: apply a day's requests, and the nightly account refresh.

``apply_requests`` applies every request kind to the clean ledgers and the
watchlists in arrival order: a deposit sees only goals that exist when it
arrives, a deletion removes rows that earlier requests of the day added, and
a goal deleted earlier in the day can be created again.

``account_refresh_job`` is the nightly entry point: clean the raw ledgers,
take in free-text entries, apply the requests, write the ledgers and read
them back (cutting the lineage), import and export saved-state documents,
then rebuild and write every rollup, report and quote table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.text import strip_markdown
from ledgerwise.operators import (ingest, market, phrases, rankings, reports, request_day,
                                  requests, rollups, watchlists)
from ledgerwise.sources import raw, state_documents
from ledgerwise.sources.storage import write_new


def apply_requests(expenses: DataFrame, income: DataFrame, savings: DataFrame, watch: DataFrame,
                   reqs: DataFrame, instruments: DataFrame) -> dict[str, DataFrame]:
    """Updated clean ledgers and watchlists, plus one outcome row per request,
    with every request applied in arrival order (see
    :mod:`ledgerwise.operators.request_day`)."""
    return request_day.apply_day(expenses, income, savings, watch, reqs, instruments)


def apply_ledger_requests(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every request of the raw tables below ``root``."""
    out = apply_requests(
        ingest.clean_expenses(raw.expense_entries(spark, root)),
        ingest.clean_income(raw.income_entries(spark, root)),
        ingest.clean_savings(raw.savings_entries(spark, root)),
        watchlists.normalized_watchlists(raw.watchlists(spark, root)),
        raw.ledger_requests(spark, root), raw.instruments(spark, root))
    return out["outcomes"]


def account_refresh_job(spark: SparkSession, root: str, out_root: str, report_date: str,
                        quote_date: str) -> DataFrame:
    """Rebuild and write every table below ``out_root`` (a new folder for each
    run; nothing is overwritten); returns (table, path, rows) read back.

    Steps: clean the raw ledgers; append accepted free-text entries (rejected
    ones go to a quarantine table); apply the day's requests; write ledgers,
    watchlists and request outcomes and read them back; import the latest
    saved-state documents (invalid ones quarantined) and export fresh ones;
    then write every rollup, ranking, report, quote and cleaned report text.
    """
    out_root = out_root.rstrip("/")
    written = {}

    def write(name, df):
        path = f"{out_root}/{name}"
        write_new(df, path)
        written[name] = path
        return spark.read.parquet(path)

    phrase_outcomes = write("phrase_outcomes",
                            phrases.ingest_entry_phrases(raw.entry_phrases(spark, root)))
    write("phrase_quarantine", phrase_outcomes.filter(F.col("reject_reason").isNotNull()))
    expenses = requests.append_rows(ingest.clean_expenses(raw.expense_entries(spark, root)),
                                    phrases.accepted_entry_rows(phrase_outcomes, "expense"),
                                    "phrase_id")
    income = requests.append_rows(ingest.clean_income(raw.income_entries(spark, root)),
                                  phrases.accepted_entry_rows(phrase_outcomes, "income"),
                                  "phrase_id")
    updated = apply_requests(
        expenses, income, ingest.clean_savings(raw.savings_entries(spark, root)),
        watchlists.normalized_watchlists(raw.watchlists(spark, root)),
        raw.ledger_requests(spark, root), raw.instruments(spark, root))
    exp = write("expenses", updated["expenses"])
    inc = write("income", updated["income"])
    sav = write("savings", updated["savings"])
    watch = write("watchlists", updated["watchlists"])
    write("request_outcomes", updated["outcomes"])
    bars = write("price_bars", market.load_price_bars(raw.price_bars(spark, root)))

    documents = raw.state_documents(spark, root)
    document_rows = write("document_rows", state_documents.import_state_documents(documents))
    for ledger, name in (("expense", "expenses"), ("income", "income"), ("savings", "savings")):
        write(f"document_{name}", document_rows.filter(F.col("ledger") == ledger).drop("ledger"))
    write("document_quarantine", state_documents.quarantined_documents(documents))
    write("document_watchlists", state_documents.document_watchlists(documents))
    exported = state_documents.export_state_documents(exp, inc, sav, watch)
    state_documents.write_state_documents(exported, f"{out_root}/state_documents")

    # Written first, since most of the other tables start from them.
    by_cat = write("expenses_by_category", rollups.expenses_by_category(exp))
    by_src = write("income_by_source", rollups.income_by_source(inc))
    by_goal = write("savings_by_goal", rollups.savings_by_goal(sav))
    balance = write("account_balance", rollups.account_balance(exp, inc, sav))
    progress = write("goal_progress", rollups.goal_progress(by_goal))
    cashflow = write("monthly_cashflow", rollups.monthly_cashflow(exp, inc))
    risk = write("commitment_risk", rollups.commitment_risk(exp, inc))
    concentration = write("income_concentration", rollups.income_concentration(by_src))
    savings = write("savings_overview", rollups.savings_overview(progress))
    top = write("top_expense_categories", rankings.top_expense_categories(by_cat))
    recent = write("recent_income", rankings.recent_income(inc, n=3))
    breakdown = write("ranked_breakdown", rankings.ranked_breakdown(by_cat, by_src))
    attention = write("expense_attention_points", rankings.expense_attention_points(by_cat, balance, k=3))
    nearest = write("nearest_goal", rankings.nearest_goal(progress))
    quotes = write("latest_quotes", market.latest_quotes(watch, bars, quote_date))
    instruments = raw.instruments(spark, root)
    last_year = int(report_date[:4]) - 1  # the calendar year before the report
    tables = {
        "account_balance_in_period": rollups.account_balance_in_period(
            exp, inc, sav, f"{last_year}-01-01", f"{last_year}-12-31"),
        "account_month_statement": rollups.account_month_statement(exp, inc, sav),
        "monthly_category_spend": rollups.monthly_category_spend(exp),
        "fleet_category_monthly": rollups.fleet_category_monthly(exp),
        "expense_distribution": rankings.expense_distribution(by_cat),
        "last_n_months": rankings.last_n_months(cashflow),
        "goal_running_total": rankings.goal_running_total(sav),
        "ledger_overview": reports.ledger_overview(by_src, by_cat, by_goal, report_date),
        "transaction_detail": reports.transaction_detail(exp, inc),
        "savings_detail": reports.savings_detail(sav),
        "category_summary": reports.category_summary(by_src, by_cat),
        "goal_summary": reports.goal_summary(progress),
        "totals_summary": reports.totals_summary(balance),
        "display_amounts": reports.display_amounts(progress),
        "financial_context": reports.financial_context(balance, top, recent, risk,
                                                       reports.ledger_counts(exp, inc)),
        "report_brief": reports.report_brief(balance, concentration, savings, attention, nearest,
                                             breakdown, progress),
        "quote_trend": market.quote_trend(quotes),
        "price_moves": market.price_moves(bars),
        "price_history": market.price_history(watch, bars, instruments, quote_date, months=6),
        "watchlist_popularity": market.watchlist_popularity(watch, instruments, bars),
        "clean_report_texts": raw.report_texts(spark, root).select(
            "report_id", "account_id", strip_markdown("text").alias("clean_text")),
    }
    for name, df in tables.items():
        write(name, df)
    counts = [spark.read.parquet(p).select(F.lit(n).alias("table"), F.lit(p).alias("path"))
              .groupBy("table", "path").agg(F.count(F.lit(1)).alias("rows"))
              for n, p in written.items()]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return manifest
