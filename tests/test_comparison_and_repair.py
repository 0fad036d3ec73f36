"""Peer comparison, forecasts and the repair of double imports on small ledgers.

All entries are made up for the tests.
"""

from __future__ import annotations

import datetime
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwise.operators import forecast, repair
from ledgerwise.operators.comparison import peer_spending_comparison
from ledgerwise.plans import queries
from ledgerwise.schemas import CLEAN_EXPENSES


def test_worked_example_of_a_comparison(spark):
    rows = [(1, "a", Decimal(10)), (2, "a", Decimal(20)), (3, "a", Decimal(20)), (4, "a", Decimal(50)), (1, None, Decimal(-3))]
    df = spark.createDataFrame(rows, "account_id long, category_key string, total decimal(38,2)")
    got = {(r.account_id, r.category_key): (r.accounts, r.median_total, r.below_pct and round(r.below_pct, 2))
           for r in peer_spending_comparison(df).collect()}
    assert got == {(1, "a"): (4, 20.0, 0.0), (2, "a"): (4, 20.0, 33.33), (3, "a"): (4, 20.0, 33.33), (4, "a"): (4, 20.0, 100.0),
                   (1, None): (1, -3.0, None)}


def test_ranks_and_medians_hold_across_stretches_of_money(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("ab"), Decimal(rng.choice([0, 5, rng.randrange(-9_000_000, 9_000_000)])) / 100 * rng.choice([1, 40]))
            for i in range(501)]
    df = spark.createDataFrame(rows, "account_id long, category_key string, total decimal(38,2)").repartition(5)
    totals = {c: [t for _, k, t in rows if k == c] for c in "ab"}
    for r in peer_spending_comparison(df).collect():
        others = totals[r.category_key]
        assert r.accounts == len(others) and abs(r.median_total - float(statistics.median(others))) < 1e-6
        assert abs(r.below_pct - sum(t < r.total for t in others) / (len(others) - 1) * 100) < 1e-9


def dated(spark, rows):
    """A clean ledger of (account, date, category, amount)."""
    return spark.createDataFrame([(f"e{i}", account, i, date and datetime.date.fromisoformat(date), key, key, Decimal(amount), None)
                                  for i, (account, date, key, amount) in enumerate(rows)], CLEAN_EXPENSES)


def test_forecast_looks_at_earlier_entries_only(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(20), f"2024-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}", rng.choice(["a", "b", None]), rng.randrange(5, 90))
            for _ in range(900)] + [(99, None, "a", 5), (98, "2025-01-03", "a", 5), (97, "2022-05-01", "old", 7)]
    months = ["2024-12", "2025-01"]
    got = {(r.month, r.account_id, r.category_key): r.forecast for r in forecast.spending_forecast(dated(spark, rows), months).collect()}
    assert {(a, k) for m, a, k in got if m == "2024-12"} == {(a, k) for a, d, k, _ in rows if d and d < "2024-12"}
    assert {(a, k) for m, a, k in got if m == "2025-01"} == {(a, k) for a, d, k, _ in rows if d and d < "2025-01"}
    changed = [(a, d, k, n * 1000 if d and d >= "2024-12" else n) for a, d, k, n in rows]
    again = {(r.month, r.account_id, r.category_key): r.forecast for r in forecast.spending_forecast(dated(spark, changed), months).collect()}
    assert all(again[key] == value for key, value in got.items() if key[0] == "2024-12")
    assert forecast.spending_forecast(dated(spark, rows[:0]), months).count() == 0


def test_forecast_reads_the_ledger_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        seen.add(1)
        return key

    ledger = dated(spark, [(i, f"2024-{i:02}-01", "a", 10) for i in range(1, 12)]).withColumn("category_key", counted("category_key"))
    assert forecast.spending_forecast(ledger, ["2024-12", "2025-01"]).count() == 22
    assert seen.value == 11


def test_forecast_beats_last_month(spark, tiny):
    """Against taking the month before: by account in absolute error, by group in squared error."""
    spent = Counter()
    for r in queries.monthly_category_spend(spark, tiny).collect():
        spent[r.month, r.account_id, r.category_key] += float(r.total)
    whole, by_account = Counter(), defaultdict(lambda: [0.0, 0.0])
    for (month, account, _), total in spent.items():
        whole[account] += total * (month == "2024-12")
    squared = [0.0, 0.0]
    for r in queries.spending_forecast(spark, tiny).where("month = '2024-12'").collect():
        known, before = (spent[m, r.account_id, r.category_key] for m in ("2024-12", "2024-11"))
        for i, guess in enumerate((r.forecast, before)):
            by_account[r.account_id][i] += guess
            squared[i] += (guess - known) ** 2
    ours, plain = (sum(abs(guesses[i] - whole[a]) for a, guesses in by_account.items()) for i in (0, 1))
    assert ours < plain and squared[0] < squared[1]


def test_second_imports_go_and_repeats_of_a_day_stay(spark, scratch):
    rng = random.Random(8)
    rows = []
    for seq in range(600):
        account, day = rng.randrange(3), rng.randrange(1, 6)
        date = rng.choice([None, datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)])
        rows.append((f"e{seq}", account, seq, date, rng.choice([None, "a", "b"]), "x", Decimal(rng.choice([0, 1, 2])),
                     rng.choice([None, "", "d"]), datetime.datetime(2024, 2, day, rng.randrange(24))))
    schema = ("entry_id string, account_id long, seq long, entry_date date, category_key string, category string, "
              "amount decimal(18,2), description string, ingested_at timestamp")

    def second(row):
        _, account, seq, date, key, _, amount, description, arrived = row
        return bool(date and key and amount) and any(
            r[1] == account and r[3:5] == (date, key) and r[6:8] == (amount, description) and r[2] < seq and r[8].date() < arrived.date()
            for r in rows)

    repair.write_repaired(spark.createDataFrame(rows, schema).repartition(4), f"{scratch}/ledger")
    kept = repair.read_repaired(spark, f"{scratch}/ledger")
    removed = repair.read_repaired(spark, f"{scratch}/ledger", removed=True)
    assert {r.entry_id for r in removed.collect()} == {r[0] for r in rows if second(r)} != set()
    assert {r.entry_id for r in kept.collect()} == {r[0] for r in rows if not second(r)}
    left = [r for r in rows if not second(r)]
    assert repair.mark_double_imports(spark.createDataFrame(left, schema)).where("second_import").count() == 0
    repair.write_repaired(spark.createDataFrame([], schema), f"{scratch}/empty")
    assert repair.read_repaired(spark, f"{scratch}/empty").count() == 0
