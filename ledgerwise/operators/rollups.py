"""Rollups of the clean ledgers: per label, per account, per month.

Operators accept either a clean ledger (with its key column) or the typed,
de-duplicated rows of :mod:`ledgerwise.operators.ingest` (``typed_*``, with
``raw_label``).  With typed rows they aggregate by the raw label first and
canonicalise only the distinct (group, raw label) pairs, so the Python label
rule sees a tiny fraction of the rows; the second aggregation merges the
spelling variants.  All aggregates are partial (map-side) aggregates, so an
account or label holding a large share of the rows does not concentrate
work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.dates import month_text
from ledgerwise.functions.labels import label_key, label_of_key
from ledgerwise.operators.ingest import EXPENSE, INCOME, SAVINGS, LedgerKind

DEC = "decimal(38,2)"


def _zero():
    return F.lit(0).cast(DEC)


def group_by_label(df: DataFrame, kind: LedgerKind, by: list[str], partial: list,
                   merge: list, key_name: str | None = None,
                   label_name: str | None = None) -> DataFrame:
    """Aggregate ``df`` per ``by`` + label key.

    ``partial`` are aggregate columns over ledger rows; ``merge`` combine
    them across spelling variants (sum of sums, sum of counts, max of maxes).
    The output has ``by``, the key, the display label and the aggregates.
    """
    key_name = key_name or kind.key
    label_name = label_name or kind.label
    if "raw_label" in df.columns:
        pre = df.groupBy(*by, "raw_label").agg(*partial)
        pre = pre.withColumn(key_name, label_key("raw_label"))
        out = pre.groupBy(*by, key_name).agg(*merge)
    else:
        out = df.groupBy(*by, F.col(kind.key).alias(key_name)).agg(*partial)
    return out.withColumn(label_name, label_of_key(key_name))


def _label_totals(df, kind, amount, key_name=None, label_name=None, by=("account_id",)):
    return group_by_label(
        df, kind, list(by),
        [F.sum(amount).alias("total"), F.count(F.lit(1)).alias("entries")],
        [F.sum("total").alias("total"), F.sum("entries").alias("entries")],
        key_name, label_name)


def income_by_source(income: DataFrame) -> DataFrame:
    """Total income and entry count per (account, source key); NULL key is a group."""
    out = _label_totals(income, INCOME, "amount")
    return out.select("account_id", "source_key", "source",
                      F.col("total").cast(DEC).alias("total"), "entries")


def expenses_by_category(expenses: DataFrame) -> DataFrame:
    """Total spending and entry count per (account, category key)."""
    out = _label_totals(expenses, EXPENSE, "amount")
    return out.select("account_id", "category_key", "category",
                      F.col("total").cast(DEC).alias("total"), "entries")


def savings_by_goal(savings: DataFrame) -> DataFrame:
    """Saved amount (sum of deposits), current target and deposit count per goal.

    The target is that of the goal's latest row (largest seq) whose target is
    not NULL; the stored running total is ignored.
    """
    latest_target = F.max(F.when(F.col("target").isNotNull(),
                                 F.struct(F.col("seq"), F.col("target"))))
    out = group_by_label(
        savings, SAVINGS, ["account_id"],
        [F.sum("deposit").alias("saved"), latest_target.alias("latest"),
         F.count_if(F.col("deposit") != 0).alias("deposits")],
        [F.sum("saved").alias("saved"), F.max("latest").alias("latest"),
         F.sum("deposits").alias("deposits")])
    return out.select("account_id", "goal_key", "goal",
                      F.col("saved").cast(DEC).alias("saved"),
                      F.col("latest.target").alias("target"), "deposits")


def ratio_percent(numerator, denominator):
    """numerator / denominator * 100 as a double; NULL when the denominator is 0."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(den != 0, num / den * F.lit(100.0))


def goal_progress(goals: DataFrame) -> DataFrame:
    """Progress toward target (0 unless target > 0, not capped) and status.

    Input: :func:`savings_by_goal`.
    """
    progress = F.when(F.col("target") > 0, ratio_percent(F.col("saved"), F.col("target"))) \
        .otherwise(F.lit(0.0))
    complete = (F.col("target") > 0) & (F.col("saved") >= F.col("target"))
    return goals.select(
        "account_id", "goal_key", "goal", "saved", "target",
        progress.alias("progress"),
        F.when(complete, F.lit("completa")).otherwise(F.lit("progresso")).alias("status"))


def _tagged_amounts(expenses=None, income=None, savings=None, with_date=False):
    parts = []
    for df, kind, col in ((income, "income", "amount"), (expenses, "expense", "amount"),
                          (savings, "savings", "deposit")):
        if df is None:
            continue
        cols = [F.col("account_id"), F.lit(kind).alias("kind"), F.col(col).alias("amount")]
        if with_date:
            cols.append(F.col("entry_date"))
        parts.append(df.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _sum_of(kind):
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), _zero()).cast(DEC)


def _balance_columns(df):
    balance = (F.col("income") - F.col("expenses") - F.col("savings")).cast(DEC)
    return df.withColumn("balance", balance).withColumn("negative", F.col("balance") < 0)


def account_balance(expenses: DataFrame, income: DataFrame, savings: DataFrame) -> DataFrame:
    """All-time income, expenses, savings (deposits) and balance per account."""
    tagged = _tagged_amounts(expenses, income, savings)
    totals = tagged.groupBy("account_id").agg(
        _sum_of("income").alias("income"), _sum_of("expense").alias("expenses"),
        _sum_of("savings").alias("savings"))
    return _balance_columns(totals).select(
        "account_id", "income", "expenses", "savings", "balance", "negative")


def account_balance_in_period(expenses, income, savings, date_from, date_to) -> DataFrame:
    """Like :func:`account_balance` over rows dated in [date_from, date_to]."""
    tagged = _tagged_amounts(expenses, income, savings, with_date=True)
    in_range = tagged.filter(F.col("entry_date").between(F.lit(date_from).cast("date"),
                                                         F.lit(date_to).cast("date")))
    totals = in_range.groupBy("account_id").agg(
        _sum_of("income").alias("income"), _sum_of("expense").alias("expenses"),
        _sum_of("savings").alias("savings"))
    return _balance_columns(totals).select(
        "account_id", "income", "expenses", "savings", "balance", "negative")


def monthly_cashflow(expenses: DataFrame, income: DataFrame) -> DataFrame:
    """Income and expenses per (account, 'yyyy-MM'); undated rows left out;
    months without entries are not added; both columns always present."""
    tagged = _tagged_amounts(expenses, income, with_date=True) \
        .filter(F.col("entry_date").isNotNull())
    return (tagged.groupBy("account_id", month_text("entry_date").alias("month"))
            .agg(_sum_of("income").alias("income"), _sum_of("expense").alias("expenses")))


def account_month_statement(expenses, income, savings) -> DataFrame:
    """Monthly income, expenses, deposits, net flow and running closing balance.

    The running balance is a window over the account's month rows, which are
    already aggregated (one row per month), so the window stays small.
    """
    from pyspark.sql.window import Window
    tagged = _tagged_amounts(expenses, income, savings, with_date=True) \
        .filter(F.col("entry_date").isNotNull())
    monthly = (tagged.groupBy("account_id", month_text("entry_date").alias("month"))
               .agg(_sum_of("income").alias("income"), _sum_of("expense").alias("expenses"),
                    _sum_of("savings").alias("deposits")))
    monthly = monthly.withColumn(
        "net", (F.col("income") - F.col("expenses") - F.col("deposits")).cast(DEC))
    running = Window.partitionBy("account_id").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("closing_balance", F.sum("net").over(running).cast(DEC)) \
        .select("account_id", "month", "income", "expenses", "deposits", "net",
                "closing_balance")


def commitment_risk(expenses: DataFrame, income: DataFrame, threshold: float = 0.7) -> DataFrame:
    """'Alto Risco' when expenses > threshold x income (exact), else 'Baixo Risco';
    NULL without expense rows.  Savings are ignored."""
    tagged = _tagged_amounts(expenses, income)
    totals = tagged.groupBy("account_id").agg(
        _sum_of("income").alias("income"), _sum_of("expense").alias("expenses"),
        F.count_if(F.col("kind") == "expense").alias("_expense_rows"))
    limit = F.col("income") * F.lit(str(threshold)).cast("decimal(10,4)")
    risk = (F.when(F.col("_expense_rows") == 0, F.lit(None).cast("string"))
            .when(F.col("expenses") > limit, F.lit("Alto Risco"))
            .otherwise(F.lit("Baixo Risco")))
    return totals.select("account_id", "income", "expenses", risk.alias("risk"))


def first_by_rank(order: list, value_cols: list[str]):
    """Aggregate picking, per group, the row smallest by ``order`` (a list of
    sort-key columns) and returning ``value_cols`` of it.  Skew-safe: it is a
    plain min over structs, aggregated map-side."""
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in value_cols]
    return F.min(F.struct(*fields))


def income_concentration(sources: DataFrame) -> DataFrame:
    """Number of sources, main source (largest total; ties by label, NULL last),
    its total and share of income.  Input: :func:`income_by_source`."""
    pick = first_by_rank([-F.col("total"), F.col("source").isNull(), F.col("source")],
                         ["source", "total"])
    agg = sources.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_sources"), pick.alias("_main"),
        F.sum("total").cast(DEC).alias("_all"))
    return agg.select(
        "account_id", "n_sources", F.col("_main.source").alias("main_source"),
        F.col("_main.total").cast(DEC).alias("main_total"),
        ratio_percent(F.col("_main.total"), F.col("_all")).alias("main_share"))


def savings_overview(progress: DataFrame) -> DataFrame:
    """Goals, completed goals, total saved and targeted, overall progress.
    Input: :func:`goal_progress`."""
    agg = progress.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("goals"),
        F.count_if(F.col("status") == "completa").alias("goals_complete"),
        F.sum("saved").cast(DEC).alias("total_saved"),
        F.sum(F.coalesce(F.col("target"), F.lit(0))).cast(DEC).alias("total_target"))
    overall = F.when(F.col("total_target") > 0,
                     ratio_percent(F.col("total_saved"), F.col("total_target"))) \
        .otherwise(F.lit(0.0))
    return agg.withColumn("overall_progress", overall)


def monthly_category_spend(expenses: DataFrame) -> DataFrame:
    """Spending per (account, month, category key); undated rows left out."""
    dated = expenses.filter(F.col("entry_date").isNotNull()) \
        .withColumn("month", month_text("entry_date"))
    out = _label_totals(dated, EXPENSE, "amount", by=("account_id", "month"))
    return out.select("account_id", "month", "category_key", "category",
                      F.col("total").cast(DEC).alias("total"), "entries")


def fleet_category_monthly(expenses: DataFrame) -> DataFrame:
    """Fleet-wide spending per (month, category key): total, entries, accounts.

    Distinct accounts are counted exactly: rows are first reduced to one per
    (month, raw label, account) by a partial aggregate, then merged.
    """
    dated = expenses.filter(F.col("entry_date").isNotNull()) \
        .withColumn("month", month_text("entry_date"))
    if "raw_label" in dated.columns:
        per_account = dated.groupBy("month", "raw_label", "account_id").agg(
            F.sum("amount").alias("total"), F.count(F.lit(1)).alias("entries"))
        per_account = per_account.withColumn("category_key", label_key("raw_label"))
    else:
        per_account = dated.groupBy("month", "category_key", "account_id").agg(
            F.sum("amount").alias("total"), F.count(F.lit(1)).alias("entries"))
    per_key_account = per_account.groupBy("month", "category_key", "account_id").agg(
        F.sum("total").alias("total"), F.sum("entries").alias("entries"))
    out = per_key_account.groupBy("month", "category_key").agg(
        F.sum("total").cast(DEC).alias("total"), F.sum("entries").alias("entries"),
        F.count(F.lit(1)).alias("accounts"))
    return out.select("month", "category_key", label_of_key("category_key").alias("category"),
                      "total", "entries", "accounts")


def approx_category_spend_quantiles(expenses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact entry count and approximate p50/p90/p99 of positive amounts per
    category key.  ``percentile_approx`` keeps a mergeable summary per group
    (relative rank error 1/accuracy), so a dominant category stays distributed.
    Input: the clean expense ledger (keys per row)."""
    positive = expenses.filter(F.col("amount") > 0)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = positive.groupBy("category_key").agg(F.count(F.lit(1)).alias("entries"),
                                               q.alias("_q"))
    return out.select("category_key", "entries", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_active_accounts(expenses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct spending accounts per (month, category key) with a
    HyperLogLog++ sketch (relative standard deviation ``rsd``), plus exact entries.
    Input: the clean expense ledger."""
    dated = expenses.filter(F.col("entry_date").isNotNull())
    out = dated.groupBy(month_text("entry_date").alias("month"), "category_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts_estimate"))
    return out.select("month", "category_key", "entries", "accounts_estimate")
