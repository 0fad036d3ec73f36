"""Misspelt labels, recurring entries and month restatements on small made-up tables."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

import numpy as np

from ledgerwise.operators import corrections, restatements
from ledgerwise.operators.recurring import recurring_entries


def slips(word, alphabet):
    """Every text one slip away."""
    halves = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + c + b for a, b in halves for c in alphabet} | {a + b[1:] for a, b in halves if b}
            | {a + c + b[1:] for a, b in halves if b for c in alphabet} | {a + b[1] + b[0] + b[2:] for a, b in halves if len(b) > 1}) - {word}


def test_suggestions_equal_a_search_over_all_slips(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("ab é", k=rng.randrange(1, 8))) for _ in range(400)} | {"mercado", "mercdo", "x" * 3_000, "x" * 2_999})
    entries = {word: rng.choice([1, 2, 9, 30, 300]) for word in words} | {"mercado": 900, "mercdo": 3, "x" * 3_000: 50, "x" * 2_999: 5}
    labels = spark.createDataFrame([("expense", word, n) for word, n in entries.items()] + [("income", "mercado", 1)],
                                   "ledger string, label_key string, entries long").repartition(3)
    got = {(r.ledger, r.label_key): r.suggested_key for r in corrections.label_corrections(labels).collect()}
    expected = {("income", "mercado"): None}
    for word, n in entries.items():
        near = [w for w in (slips(word, "ab ércdox") if len(word) < 100 else {"x" * 3_000, "x" * 2_999} - {word}) if entries.get(w, 0) >= 10 * n]
        expected["expense", word] = min(near, key=lambda w: (-entries[w], w), default=None) if len(word) >= 5 else None
    assert got == expected and got["expense", "mercdo"] == "mercado" and got["expense", "x" * 2_999] == "x" * 3_000


def test_shortened_forms_meet_after_any_slip():
    for word in ("", "a", "ab", "aab", "casa 😀", "mercado"):
        own = corrections.shortened_hashes(word)
        assert len(own) == len({word, *(word[:i] + word[i + 1:] for i in range(len(word)))})
        assert all(np.intersect1d(own, corrections.shortened_hashes(other)).size for other in slips(word, "am "))


def test_series_share_a_date_where_the_period_changes(spark):
    def on(*dates):
        return [datetime.date.fromisoformat(d) for d in dates]

    weekly = on("2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22")
    rows = [(1, "expense", "gym", day, Decimal(5)) for day in weekly + on("2024-02-22", "2024-03-22", "2024-04-22")]
    rows += [(1, "expense", "gym", weekly[-1], Decimal(2)), (1, "expense", "gym", None, Decimal(9)), (1, "expense", None, weekly[0], Decimal(9))]
    rows += [(2, "income", "pay", day, Decimal(7)) for day in on("2023-10-31", "2023-11-30", "2023-12-31", "2024-01-31")]
    rows += [(2, "income", "odd", day, Decimal(7)) for day in on("2024-01-01", "2024-01-08", "2024-01-15", "2024-01-25", "2024-02-01", "2024-02-08")]
    df = spark.createDataFrame(rows, "account_id long, ledger string, label_key string, entry_date date, amount decimal(18,2)")
    assert sorted(tuple(r) for r in recurring_entries(df).collect()) == [
        (1, "expense", "gym", "monthly", *on("2024-01-22", "2024-04-22"), 4, 5, *on("2024-05-22")),
        (1, "expense", "gym", "weekly", *on("2024-01-01", "2024-01-22"), 4, 7, *on("2024-01-29")),
        (2, "income", "pay", "monthly", *on("2023-10-31", "2024-01-31"), 4, 7, *on("2024-02-29"))]


def test_restatements_do_not_depend_on_the_runs(spark, scratch):
    rng = random.Random(5)
    rows = [(rng.randrange(2), rng.choice(["expense", "income"]), datetime.date(2024, rng.randint(1, 3), rng.randint(1, 28)), Decimal(rng.randrange(90)),
             datetime.datetime(2024, rng.randint(3, 5), rng.randint(1, 28), 5)) for _ in range(300)]
    entries = spark.createDataFrame(rows, "account_id long, ledger string, entry_date date, amount decimal(18,2), ingested_at timestamp")

    def figures(table):
        return sorted(tuple(r) for r in restatements.month_restatements(spark, table).collect())

    restatements.take_in_days(spark, entries, f"{scratch}/whole")
    again = datetime.date(2024, 3, 9)
    restatements.take_in_days(spark, entries, f"{scratch}/parts", last=datetime.date(2024, 3, 20))
    restatements.take_in_days(spark, entries, f"{scratch}/parts", first=again, last=again)
    restatements.take_in_days(spark, entries, f"{scratch}/parts")
    restatements.take_in_days(spark, entries, f"{scratch}/parts")
    assert figures(f"{scratch}/whole") == figures(f"{scratch}/parts") != []
    account, month, day, n, *_, income, expenses = figures(f"{scratch}/whole")[-1]
    of_month = [r for r in rows if (r[0], f"{r[2]:%Y-%m}") == (account, month) and r[4].date() <= day]
    assert expenses == sum(r[3] for r in of_month if r[1] == "expense") and income == sum(r[3] for r in of_month if r[1] == "income")
    assert n == sum(r[4].date() == day for r in of_month)
