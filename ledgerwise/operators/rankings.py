"""Rankings, top-k lists and running totals per account.

Rankings run on rollup rows (one per account and label or month), so their
per-account windows are small.  Row-level orderings (running totals) use
:mod:`ledgerwise.operators.ordering`, which stays distributed when one
account or goal is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwise.functions.dates import month_text
from ledgerwise.operators.ordering import chunked_running, seq_chunk
from ledgerwise.operators.rollups import DEC, first_by_rank, ratio_percent

NULL_KEY = ""  # canonical keys are never empty, so "" can stand for the NULL key


def goal_running_total(savings: DataFrame) -> DataFrame:
    """Cumulative deposits per (account, goal key) after each ledger row, by seq.
    Input: the clean savings ledger."""
    df = savings.select("entry_id", "account_id", "goal_key", "seq", "deposit") \
        .withColumn("_goal", F.coalesce(F.col("goal_key"), F.lit(NULL_KEY))) \
        .withColumn("_chunk", seq_chunk())
    out = chunked_running(df, ["account_id", "_goal"], ["_chunk"], [F.col("seq")],
                          "running_saved", value=F.col("deposit"))
    return out.select("entry_id", "account_id", "goal_key", "seq", "deposit",
                      F.col("running_saved").cast(DEC).alias("running_saved"))


def _label_order(total_col: str, label_col: str):
    return [F.col(total_col).desc(), F.col(label_col).asc_nulls_last()]


def top_expense_categories(categories: DataFrame, k: int = 5) -> DataFrame:
    """Each account's k largest categories by total (ties by label, NULL last).
    Input: expenses_by_category."""
    w = Window.partitionBy("account_id").orderBy(*_label_order("total", "category"))
    ranked = categories.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("account_id", F.col("rank").cast("int").alias("rank"), "category_key",
                         "category", "total")


def expense_distribution(categories: DataFrame, k: int = 10) -> DataFrame:
    """Spending pie: the k largest positive categories plus an 'Outros'
    remainder (grand total minus those shown) when the account has more than
    k categories of any sign; share of the returned amounts.  Accounts whose
    grand total is 0 return nothing.  Input: expenses_by_category."""
    stats = categories.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_categories"), F.sum("total").alias("grand"))
    w = Window.partitionBy("account_id").orderBy(*_label_order("total", "category"))
    shown = categories.filter(F.col("total") > 0) \
        .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("account_id", "rank", "category_key", "category",
                F.col("total").alias("amount"), F.lit(False).alias("is_remainder"))
    shown_sum = shown.groupBy("account_id").agg(F.sum("amount").alias("shown"))
    remainder = stats.join(shown_sum, "account_id", "left") \
        .filter(F.col("n_categories") > k) \
        .select("account_id", F.lit(k + 1).alias("rank"),
                F.lit(None).cast("string").alias("category_key"),
                F.lit("Outros").alias("category"),
                (F.col("grand") - F.coalesce(F.col("shown"), F.lit(0))).cast(DEC).alias("amount"),
                F.lit(True).alias("is_remainder"))
    rows = shown.unionByName(remainder) \
        .join(stats.filter(F.col("grand") != 0).select("account_id"), "account_id", "left_semi")
    returned = F.sum("amount").over(Window.partitionBy("account_id"))
    return rows.withColumn("share", ratio_percent(F.col("amount"), returned)).select(
        "account_id", F.col("rank").cast("int").alias("rank"), "category_key", "category",
        F.col("amount").cast(DEC).alias("amount"), "is_remainder", "share")


def last_n_months(cashflow: DataFrame, n: int = 12) -> DataFrame:
    """Each account's latest n months that have entries.  Input: monthly_cashflow."""
    w = Window.partitionBy("account_id").orderBy(F.col("month").desc())
    return cashflow.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n) \
        .select("account_id", F.col("rank").cast("int").alias("rank"), "month", "income",
                "expenses")


def recent_income(income: DataFrame, n: int = 3, by: str = "entries") -> DataFrame:
    """Income of each account's last n entries (largest seq), summed per month.

    ``by='months'`` instead keeps the account's n latest dated months.  The
    top-n filter on ``row_number`` is planned as a group limit before the
    shuffle, so each task sends at most n rows per account.
    """
    if by == "months":
        dated = income.filter(F.col("entry_date").isNotNull()) \
            .withColumn("month", month_text("entry_date"))
        monthly = dated.groupBy("account_id", "month").agg(F.sum("amount").alias("income"))
        w = Window.partitionBy("account_id").orderBy(F.col("month").desc())
        return monthly.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n) \
            .select("account_id", "month", F.col("income").cast(DEC).alias("income"))
    w = Window.partitionBy("account_id").orderBy(F.col("seq").desc())
    latest = income.select("account_id", "seq", "entry_date", "amount") \
        .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    dated = latest.filter(F.col("entry_date").isNotNull())
    return dated.groupBy("account_id", month_text("entry_date").alias("month")) \
        .agg(F.sum("amount").cast(DEC).alias("income"))


def ranked_breakdown(categories: DataFrame, sources: DataFrame) -> DataFrame:
    """All categories and sources ranked by total within (account, side), with
    each side's total.  Inputs: expenses_by_category, income_by_source."""
    both = categories.select("account_id", F.lit("expense").alias("side"),
                             F.col("category_key").alias("label_key"),
                             F.col("category").alias("label"), "total") \
        .unionByName(sources.select("account_id", F.lit("income").alias("side"),
                                    F.col("source_key").alias("label_key"),
                                    F.col("source").alias("label"), "total"))
    part = Window.partitionBy("account_id", "side")
    w = part.orderBy(*_label_order("total", "label"))
    return both.select("account_id", "side", F.row_number().over(w).cast("int").alias("rank"),
                       "label_key", "label", "total",
                       F.sum("total").over(part).cast(DEC).alias("side_total"))


def expense_attention_points(categories: DataFrame, balance: DataFrame, k: int = 3) -> DataFrame:
    """Each category as a percentage of the account's income; the k largest
    flagged.  Inputs: expenses_by_category, account_balance (income)."""
    income = balance.select("account_id", "income")
    w = Window.partitionBy("account_id").orderBy(*_label_order("total", "category"))
    joined = categories.join(income, "account_id", "left")
    share = F.when(F.coalesce(F.col("income"), F.lit(0)) != 0,
                   ratio_percent(F.col("total"), F.col("income")))
    ranked = joined.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("account_id", "category_key", "category", "total",
                         share.alias("share_of_income"), "rank",
                         (F.col("rank") <= k).alias("flagged"))


def nearest_goal(progress: DataFrame) -> DataFrame:
    """Per account, the unfinished goal with the highest progress (ties by
    goal, NULL last).  Input: goal_progress."""
    pick = first_by_rank([-F.col("progress"), F.col("goal").isNull(), F.col("goal")],
                         ["goal_key", "goal", "progress"])
    open_goals = progress.filter(F.col("status") == "progresso")
    return open_goals.groupBy("account_id").agg(pick.alias("_g")).select(
        "account_id", F.col("_g.goal_key").alias("goal_key"), F.col("_g.goal").alias("goal"),
        F.col("_g.progress").alias("progress"))


def budget_overruns(monthly_spend: DataFrame, months: int = 3, factor: float = 1.5) -> DataFrame:
    """Months in which an account spent noticeably more than usual on a category.

    For each (account, month, category) of ``monthly_spend`` (the output of
    monthly_category_spend): ``baseline`` is the average spending of the
    ``months`` calendar months before it (months without entries count 0);
    the row is returned when that baseline is above 0 and the month's total
    exceeds ``factor`` times it.  The window runs per (account, category)
    over month rows, which are already aggregated.
    """
    idx = (F.year(F.to_date(F.concat(F.col("month"), F.lit("-01")))) * 12
           + F.month(F.to_date(F.concat(F.col("month"), F.lit("-01")))))
    rows = monthly_spend.withColumn("_m", idx) \
        .withColumn("_key", F.coalesce(F.col("category_key"), F.lit(NULL_KEY)))
    w = Window.partitionBy("account_id", "_key").orderBy("_m").rangeBetween(-months, -1)
    with_base = rows.withColumn("_before", F.coalesce(F.sum("total").over(w), F.lit(0)))
    # Compared exactly (total x months against factor x sum); shown rounded half-up.
    over = F.col("total") * F.lit(months) > F.col("_before") * F.lit(str(factor)).cast(
        "decimal(10,4)")
    flagged = with_base.filter((F.col("_before") > 0) & over).withColumn(
        "baseline", (F.col("_before") / F.lit(months)).cast("decimal(38,2)"))
    return flagged.select("account_id", "month", "category_key", "category", "total", "baseline",
                          ratio_percent(F.col("total"), F.col("baseline")).alias("pct_of_baseline"))


def savings_pace(savings: DataFrame, goals: DataFrame, as_of: str, months: int = 6) -> DataFrame:
    """How fast each goal is being funded and when it would reach its target.

    ``monthly_pace``: deposits dated in the ``months`` calendar months up to
    ``as_of`` (after as_of minus ``months`` months, up to as_of), divided by
    ``months``.  ``months_to_target``: 0 when the goal is already complete,
    else the whole months needed at that pace (NULL without a positive pace
    or target); ``projected_month`` is as_of plus that many months.
    Inputs: the clean savings ledger and savings_by_goal.
    """
    end = F.lit(as_of).cast("date")
    recent = savings.filter((F.col("entry_date") > F.add_months(end, -months))
                            & (F.col("entry_date") <= end)) \
        .withColumn("_g", F.coalesce(F.col("goal_key"), F.lit(NULL_KEY))) \
        .groupBy("account_id", "_g").agg(F.sum("deposit").alias("_recent"))
    base = goals.withColumn("_g", F.coalesce(F.col("goal_key"), F.lit(NULL_KEY)))
    joined = base.join(recent, ["account_id", "_g"], "left")
    pace = (F.coalesce(F.col("_recent"), F.lit(0)) / F.lit(months)).cast(DEC)
    remaining = F.col("target") - F.col("saved")
    # Whole months needed, exactly, from the unrounded pace: ceil(remaining * months / deposits) in cents.
    wanted = (remaining * 100 * months).cast("decimal(38,0)")
    recent_cents = (F.col("_recent") * 100).cast("decimal(38,0)")
    joined = joined.withColumn("_cents", F.nullif(recent_cents, F.lit(0))) \
        .withColumn("_top", (wanted + F.col("_cents") - 1).cast("decimal(38,0)"))
    ceil_months = F.expr("try_cast((_top - _top % _cents) / _cents as long)")
    needed = (F.when((F.col("target") > 0) & (remaining <= 0), F.lit(0))
              .when((F.col("target") > 0) & (F.col("_recent") > 0), ceil_months))
    out = joined.withColumn("monthly_pace", pace).withColumn("months_to_target",
                                                             needed.cast("long"))
    # A date ends with the year 9999; a goal beyond it has a month count but no month.
    within_dates = F.when(F.col("months_to_target") < 90_000, F.col("months_to_target")).cast("int")
    projected = F.date_format(F.add_months(end, within_dates), "yyyy-MM")
    return out.select("account_id", "goal_key", "goal", "saved", "target", "monthly_pace",
                      "months_to_target",
                      F.when(F.col("months_to_target").isNotNull(), projected)
                      .alias("projected_month"))
