"""Forecasting next month's spending per account and category.

A forecast is a weighted sum of what the group spent in the last month, the
last three, six and twelve.  The weights are those that would have forecast
the months before best, by least squares over all groups.  They follow from a
few sums of products, which Spark adds up exactly, so the same entries always
give the same forecasts.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import fresh_work_dir

SPANS = (1, 3, 6, 12)  # months before the forecast month
PRACTICE = 6  # months that the weights are learned from
FEATURES = [f"last_{n}" for n in SPANS]
CENTS = "decimal(18,0)"


def month_number(month: str) -> int:
    year, of_year = month.split("-")
    return int(year) * 12 + int(of_year) - 1


def spending_before(expenses: DataFrame, months: list[int]) -> DataFrame:
    """Per month and group with earlier entries: sums of the spans before it, and ``actual``, that month's own sum, in cents."""
    at = F.year("entry_date") * 12 + F.month("entry_date") - 1
    monthly = (expenses.where("entry_date is not null").groupBy("account_id", "category_key", at.alias("_at"))
               .agg((F.sum("amount") * 100).try_cast(CENTS).alias("_spent")))
    of_month = monthly.withColumn("_month", F.explode(F.array(*map(F.lit, months)))).where("_at <= _month")

    def spent(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_spent"))), F.lit(0)).try_cast(CENTS)

    ago = F.col("_month") - F.col("_at")
    sums = of_month.groupBy("_month", "account_id", "category_key").agg(
        *(spent(ago.between(1, n)).alias(name) for n, name in zip(SPANS, FEATURES, strict=True)),
        spent(ago == 0).alias("actual"), F.max(ago).alias("_oldest"))
    return sums.where("_oldest > 0").drop("_oldest")


def learn_weights(before: DataFrame, month: int) -> list[float]:
    """Weights of the spans for one month, learned from the months before it.

    Where there is little to learn from, the mean of twelve months holds.
    """
    names = [*FEATURES, "actual"]
    pairs = list(combinations_with_replacement(names, 2))
    sums = before.where(F.col("_month").between(month - PRACTICE, month - 1)).agg(
        *(F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs)).first()
    products = np.zeros((len(names), len(names)))
    for (a, b), value in zip(pairs, sums, strict=True):
        i, j = names.index(a), names.index(b)
        products[i, j] = products[j, i] = float(value or 0)
    usual = np.array([0.0] * (len(SPANS) - 1) + [1 / SPANS[-1]])
    pull = np.eye(len(SPANS)) * (1 + 1e-4 * np.trace(products[:-1, :-1]))
    return np.linalg.solve(products[:-1, :-1] + pull, products[:-1, -1] + pull @ usual).tolist()


def spending_forecast(expenses: DataFrame, months: list[str]) -> DataFrame:
    """Expected spending in each of ``months`` ('yyyy-MM') per account and category with earlier entries.

    A month's forecasts depend on earlier entries only.  The clean expense
    ledger is read once: its sums are kept in a table for the weights and the forecasts.
    """
    numbers = {month: month_number(month) for month in months}
    sums = fresh_work_dir(expenses.sparkSession, "spending-before")
    spending_before(expenses, sorted({n - ago for n in numbers.values() for ago in range(PRACTICE + 1)})).write.parquet(sums)
    before = expenses.sparkSession.read.parquet(sums)
    out = None
    for month, number in numbers.items():
        weights = learn_weights(before, number)
        value = sum((F.col(name).cast("double") * (w / 100) for name, w in zip(FEATURES, weights, strict=True)), F.lit(0.0))
        of_month = before.where(F.col("_month") == number).select(
            F.lit(month).alias("month"), "account_id", "category_key", F.coalesce(value, F.lit(0.0)).alias("forecast"))
        out = of_month if out is None else out.unionByName(of_month)
    return out
