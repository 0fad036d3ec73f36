"""Comparing what accounts spend on the same categories.

A category that every account uses has as many totals as there are accounts,
too many to sort in one task.  So the totals are first counted by value; the
running count over ever larger values, added up in bounded stretches of money,
gives each total's exact rank, and the value in the middle is the median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.ordering import chunked_running
from ledgerwise.operators.rankings import NULL_KEY

STRETCH = 10_000  # money per stretch: a million different totals at most


def peer_spending_comparison(categories: DataFrame) -> DataFrame:
    """Each account's total per category beside those of all accounts.

    ``accounts`` have the category, this one included; ``median_total`` is the
    median of their totals, ``below_pct`` the percentage of the other accounts
    with a smaller total (NULL without others).  Input: expenses_by_category
    over the entries to compare.
    """
    rows = categories.select("account_id", "category_key", F.coalesce("category_key", F.lit(NULL_KEY)).alias("_category"), "total")
    values = (rows.groupBy("_category", "total").agg(F.count("*").alias("_n"))
              .withColumn("_stretch", F.floor(F.col("total") / STRETCH)))
    counted = chunked_running(values, ["_category"], ["_stretch"], [F.col("total")], "_up_to", value=F.col("_n"))
    sizes = values.groupBy("_category").agg(F.sum("_n").alias("accounts"))
    ranked = counted.join(sizes, "_category").withColumn("_below", F.col("_up_to") - F.col("_n"))
    # The two middle ones of an even number are n/2 and n/2 + 1, else both are the one in the middle.
    in_middle = (2 * F.col("_below") < F.col("accounts") + 1) & (2 * F.col("_up_to") >= F.col("accounts"))
    medians = ranked.where(in_middle).groupBy("_category").agg(
        ((F.min("total").cast("double") + F.max("total").cast("double")) / 2).alias("median_total"))
    below_pct = F.col("_below") / F.nullif(F.col("accounts") - 1, F.lit(0)) * 100
    of_value = ranked.join(medians, "_category").select("_category", "total", "accounts", "median_total", below_pct.alias("below_pct"))
    return rows.join(of_value, ["_category", "total"]).select(
        "account_id", "category_key", "total", "accounts", "median_total", "below_pct")
