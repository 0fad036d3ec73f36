"""Inputs as they come: late entries, CSV files of other programs, long phrases, slow savers."""

from __future__ import annotations

import datetime
from decimal import Decimal
from ledgerwise.operators.rankings import savings_pace
from ledgerwise.schemas import EXPENSE_ENTRIES
from ledgerwise.streaming.ledger_streams import clean_entry_stream, read_landing


def test_entries_that_arrive_late_count_and_copies_do_not(spark, scratch):
    def entry(name, day):
        return (name, 1, int(name[1:]), "2024-01-01", "Casa", "10.00", None, datetime.datetime(2024, 1, day))

    schema = ("entry_id string, account_id long, seq long, entry_date string, category string, amount string, "
              "description string, ingested_at timestamp")
    for rows in ([entry("e1", 20), entry("e2", 21)], [entry("e3", 2)], [entry("e1", 20), entry("e4", 22)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = clean_entry_stream(read_landing(spark, f"{scratch}/in", EXPENSE_ENTRIES, 1), "expense")
        (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state")
         .trigger(availableNow=True).start(f"{scratch}/out").awaitTermination())
    seen = spark.read.parquet(f"{scratch}/out").select("entry_id", "amount").collect()
    assert sorted((r.entry_id, r.amount) for r in seen) == [(f"e{k}", Decimal("10.00")) for k in range(1, 5)]


def test_savings_pace_is_not_rounded_before_months_are_counted(spark):
    day = datetime.date(2024, 12, 1)
    savings = spark.createDataFrame(
        [(1, "a", day, Decimal("200.00")), (1, "b", day, Decimal("0.01")), (1, "c", day, Decimal("0.01"))],
        "account_id long, goal_key string, entry_date date, deposit decimal(18,2)")
    goals = spark.createDataFrame(
        [(1, "a", "A", Decimal("200.00"), Decimal("400.00")), (1, "b", "B", Decimal("0.01"), Decimal("0.03")),
         (1, "c", "C", Decimal("0.01"), Decimal("9999999999999.00"))],
        "account_id long, goal_key string, goal string, saved decimal(38,2), target decimal(18,2)")
    got = {r.goal_key: (r.months_to_target, r.projected_month) for r in savings_pace(savings, goals, "2024-12-31").collect()}
    assert got == {"a": (6, "2025-06"), "b": (12, "2025-12"), "c": (5999999999999394, None)}
