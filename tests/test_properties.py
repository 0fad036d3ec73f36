"""Laws the jobs must keep whatever the data: totals add up, partitioning and
other accounts change nothing, plans never pair rows blindly."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerwise.operators import ingest, rankings, rollups
from ledgerwise.plans import queries
from ledgerwise.sources import raw


def test_rollups_add_up_to_balance(spark, odd):
    balance = queries.account_balance(spark, odd)
    cats = queries.expenses_by_category(spark, odd).groupBy("account_id") \
        .agg(F.sum("total").alias("t"))
    srcs = queries.income_by_source(spark, odd).groupBy("account_id") \
        .agg(F.sum("total").alias("t"))
    goals = queries.savings_by_goal(spark, odd).groupBy("account_id") \
        .agg(F.sum("saved").alias("t"))
    b = {r.account_id: r for r in balance.collect()}
    for df, col in ((cats, "expenses"), (srcs, "income"), (goals, "savings")):
        for r in df.collect():
            assert r.t == getattr(b[r.account_id], col)


def test_last_running_total_equals_saved(spark, odd):
    savings = queries.ingest_savings_ledger(spark, odd)
    running = rankings.goal_running_total(savings)
    last = running.groupBy("account_id", "goal_key").agg(
        F.max_by("running_saved", "seq").alias("last"))
    saved = queries.savings_by_goal(spark, odd)
    joined = last.join(saved, [last.account_id == saved.account_id,
                               last.goal_key.eqNullSafe(saved.goal_key)])
    assert joined.filter(F.col("last") != F.col("saved")).count() == 0
    assert joined.count() == saved.count()


def test_monthly_category_spend_adds_up_to_cashflow(spark, odd):
    spend = queries.monthly_category_spend(spark, odd).groupBy("account_id", "month") \
        .agg(F.sum("total").alias("t"))
    flow = queries.monthly_cashflow(spark, odd)
    joined = spend.join(flow, ["account_id", "month"], "full")
    assert joined.filter(F.coalesce(F.col("t"), F.lit(0)) != F.col("expenses")).count() == 0


def test_repartitioning_changes_nothing(spark, tiny):
    table = raw.expense_entries(spark, tiny)
    a = rollups.expenses_by_category(ingest.typed_expenses(table))
    b = rollups.expenses_by_category(ingest.typed_expenses(table.repartition(7, "entry_date")))
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)


def test_one_account_is_independent_of_others(spark, tiny):
    table = raw.expense_entries(spark, tiny)
    account = table.select("account_id").first()[0]
    alone = rollups.expenses_by_category(
        ingest.typed_expenses(table.filter(F.col("account_id") == account)))
    together = rollups.expenses_by_category(ingest.typed_expenses(table)) \
        .filter(F.col("account_id") == account)
    assert sorted(alone.collect(), key=repr) == sorted(together.collect(), key=repr)


def test_positions_are_dense_per_account(spark, odd):
    detail = queries.transaction_detail(spark, odd)
    check = detail.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"),
                                             F.max("position").alias("mx"),
                                             F.countDistinct("position").alias("d"))
    assert check.filter((F.col("n") != F.col("mx")) | (F.col("n") != F.col("d"))).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark, tiny):
    plan = _plan(queries.recent_income(spark, tiny))
    assert "WindowGroupLimit" in plan
