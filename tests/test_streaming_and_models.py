"""Streaming jobs (stop, restart, equality with batch), quotes and the categoriser."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from ledgerwise.operators import categorizer
from ledgerwise.plans import queries
from ledgerwise.sources import raw
from ledgerwise.streaming import ledger_streams as LS


def _land(df, ts_col, folder, cut):
    """Write rows arriving before ``cut`` as one file, the rest as a second."""
    early = df.filter(F.col(ts_col) < F.lit(cut))
    late = df.filter(F.col(ts_col) >= F.lit(cut))
    early.coalesce(1).write.mode("append").parquet(folder)
    return late


def test_live_totals_survive_restart(spark, tiny, scratch):
    tables = {"expense": raw.expense_entries(spark, tiny), "income": raw.income_entries(spark, tiny),
              "savings": raw.savings_entries(spark, tiny)}
    landing = {k: os.path.join(scratch, "landing", k) for k in tables}
    rest = {k: _land(df, "ingested_at", landing[k], "2024-01-01") for k, df in tables.items()}
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    LS.live_totals(spark, landing, out, ckpt).awaitTermination()
    for k, df in rest.items():
        df.coalesce(1).write.mode("append").parquet(landing[k])
    LS.live_totals(spark, landing, out, ckpt).awaitTermination()
    current = LS.read_current(spark, out, ["account_id", "ledger", "label_key"])
    batch = queries.expenses_by_category(spark, tiny).select(
        "account_id", F.lit("expense").alias("ledger"), F.col("category_key").alias("label_key"),
        "total", "entries") \
        .unionByName(queries.income_by_source(spark, tiny).select(
            "account_id", F.lit("income").alias("ledger"), F.col("source_key").alias("label_key"),
            "total", "entries")) \
        .unionByName(queries.savings_by_goal(spark, tiny).select(
            "account_id", F.lit("savings").alias("ledger"), F.col("goal_key").alias("label_key"),
            F.col("saved").alias("total"), F.lit(None).cast("long").alias("entries")))
    joined = current.join(batch, [current.account_id == batch.account_id,
                                  current.ledger == batch.ledger,
                                  current.label_key.eqNullSafe(batch.label_key)], "full")
    assert joined.filter(current.total.isNull() | batch.total.isNull()
                         | (current.total != batch.total)).count() == 0


def test_cashflow_stream_matches_batch(spark, tiny, scratch):
    tables = {"expense": raw.expense_entries(spark, tiny), "income": raw.income_entries(spark, tiny)}
    landing = {k: os.path.join(scratch, "landing", k) for k in tables}
    for k, df in tables.items():
        rest = _land(df, "ingested_at", landing[k], "2024-06-01")
        rest.coalesce(1).write.mode("append").parquet(landing[k])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    LS.monthly_cashflow_stream(spark, landing, out, ckpt, max_files=1).awaitTermination()
    current = LS.read_current(spark, out, ["account_id", "month"]) \
        .select("account_id", "month", "income", "expenses")
    batch = queries.monthly_cashflow(spark, tiny)
    assert current.exceptAll(batch).count() == 0 and batch.exceptAll(current).count() == 0


def test_categorizer_holds_thousands_of_categories(spark, scratch):
    n = 3000
    names = [f"{a}{b}{c}" for a in "bcdfghjklmnpqrst" for b in "aeiou" for c in ("ba", "ce", "di", "fo", "gu", *(x + y for x in "klmnpr" for y in "aeiou"), "to", "vi", "xa")][:n]
    assert len(set(names)) == n
    # Each category has one description with its own name, made up for the test.
    rows = spark.createDataFrame([(f"gastei com {name}", name) for name in names], "text string, label_key string")
    path = os.path.join(scratch, "model")
    categorizer.save_model(categorizer.train_categorizer(rows), path)
    phrases = spark.createDataFrame([(i, 1, "expense", f"paguei {name}") for i, name in enumerate(names[::100])],
                                    "phrase_id long, account_id long, kind string, phrase string")
    got = {r.phrase_id: r.predicted_key for r in categorizer.predict_categories(categorizer.load_model(path), phrases).collect()}
    # Names that share a hashed term cannot be told apart.
    assert len(got) == 30 and sum(got[i] == name for i, name in enumerate(names[::100])) >= 24


def test_stream_state_is_divided_by_cores_not_by_the_batch_setting(spark, tiny, scratch):
    landing = {"expense": os.path.join(scratch, "landing")}
    raw.expense_entries(spark, tiny).limit(50).write.parquet(landing["expense"])
    setting, ckpt = "spark.sql.shuffle.partitions", os.path.join(scratch, "ckpt")
    before = spark.conf.get(setting)
    most = 2 * spark.sparkContext.defaultParallelism
    try:
        spark.conf.set(setting, most + 9)
        LS.account_balance_stream(spark, landing, os.path.join(scratch, "out"), ckpt).awaitTermination()
        assert spark.conf.get(setting) == str(most + 9)
    finally:
        spark.conf.set(setting, before)
    parts = [name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()]
    assert len(parts) == most
