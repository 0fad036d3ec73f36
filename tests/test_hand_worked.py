"""The one-account case worked out by hand (as_of 2024-03-31)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerwise.operators import ingest, rankings, reports, rollups
from tests import ledgers


@pytest.fixture(scope="module")
def books(spark):
    exp = ingest.typed_expenses(ledgers.expenses(spark))
    inc = ingest.typed_income(ledgers.income(spark))
    sav = ingest.typed_savings(ledgers.savings(spark))
    return exp, inc, sav


def test_balance(books):
    row = rollups.account_balance(*books).first()
    assert (row.income, row.expenses, row.savings, row.balance, row.negative) == \
        (Decimal("5000.00"), Decimal("3440.00"), Decimal("1100.00"), Decimal("460.00"), False)


def test_goal_progress(books):
    _, _, sav = books
    rows = {r.goal: r for r in rollups.goal_progress(rollups.savings_by_goal(sav)).collect()}
    assert (rows["Viagem"].progress, rows["Viagem"].status) == (60.0, "progresso")
    assert (rows["Emergencia"].progress, rows["Emergencia"].status) == (100.0, "completa")
    assert (rows["Carro"].progress, rows["Carro"].status) == (0.0, "progresso")


def test_monthly_cashflow(books):
    exp, inc, _ = books
    got = {r.month: (r.income, r.expenses) for r in rollups.monthly_cashflow(exp, inc).collect()}
    assert got == {"2024-01": (Decimal("4500.00"), Decimal("0.00")),
                   "2024-03": (Decimal("500.00"), Decimal("3440.00"))}


@pytest.mark.parametrize("total,expected", [("3500.00", "Baixo Risco"), ("3500.01", "Alto Risco")])
def test_commitment_risk_boundary(spark, books, total, expected):
    _, inc, _ = books
    exp = ingest.typed_expenses(ledgers.expenses(spark, rows=[("Moradia", total)]))
    assert rollups.commitment_risk(exp, inc).first().risk == expected


def test_risk_without_income_and_without_expenses(spark, books):
    exp, inc, _ = books
    none = inc.limit(0)
    assert rollups.commitment_risk(exp, none).first().risk == "Alto Risco"
    assert rollups.commitment_risk(exp.limit(0), inc).first().risk is None


def test_income_concentration(books):
    _, inc, _ = books
    row = rollups.income_concentration(rollups.income_by_source(inc)).first()
    assert (row.n_sources, row.main_source, row.main_share) == (3, "Salario fixo", 80.0)


def test_running_total(spark, books):
    _, _, sav = books
    clean = ingest.clean_savings(ledgers.savings(spark))
    rows = rankings.goal_running_total(clean).filter("goal_key = 'viagem'").orderBy("seq").collect()
    assert [r.running_saved for r in rows] == [Decimal("0.00"), Decimal("400.00"),
                                                Decimal("600.00")]


def test_top_categories(books):
    exp, _, _ = books
    rows = rankings.top_expense_categories(rollups.expenses_by_category(exp)).orderBy("rank")
    assert [r.category for r in rows.collect()] == ["Moradia", "Alimentacao", "Tecnologia",
                                                     "Educacao", "Lazer"]


def test_distribution(books):
    exp, _, _ = books
    cats = rollups.expenses_by_category(exp)
    ten = rankings.expense_distribution(cats, k=10).collect()
    assert len(ten) == 10 and not any(r.is_remainder for r in ten)
    three = rankings.expense_distribution(cats, k=3).orderBy("rank").collect()
    assert [r.amount for r in three] == [Decimal("1200.00"), Decimal("520.00"),
                                         Decimal("350.00"), Decimal("1370.00")]
    assert three[-1].category == "Outros" and three[-1].is_remainder
    assert three[-1].category_key is None
    assert abs(sum(r.share for r in three) - 100.0) < 1e-9


def test_recent_income(books):
    _, inc, _ = books
    by_rows = {r.month: r.income for r in rankings.recent_income(inc).collect()}
    assert by_rows == {"2024-01": Decimal("500.00"), "2024-03": Decimal("500.00")}
    by_months = {r.month: r.income for r in rankings.recent_income(inc, by="months").collect()}
    assert by_months == {"2024-01": Decimal("4500.00"), "2024-03": Decimal("500.00")}


def test_attention_points(books):
    exp, inc, sav = books
    pts = rankings.expense_attention_points(rollups.expenses_by_category(exp),
                                            rollups.account_balance(exp, inc, sav))
    flagged = {r.category: round(r.share_of_income, 6) for r in pts.collect() if r.flagged}
    assert flagged == {"Moradia": 24.0, "Alimentacao": 10.4, "Tecnologia": 7.0}


def test_nearest_goal(books):
    _, _, sav = books
    row = rankings.nearest_goal(rollups.goal_progress(rollups.savings_by_goal(sav))).first()
    assert row.goal == "Viagem"


def test_ledger_overview(books):
    exp, inc, sav = books
    rows = reports.ledger_overview(rollups.income_by_source(inc), rollups.expenses_by_category(exp),
                                   rollups.savings_by_goal(sav), "2024-03-31") \
        .orderBy("position").collect()
    assert len(rows) == 15
    assert [r.kind for r in rows[:3]] == ["Ganho"] * 3
    assert [r.label for r in rows[-2:]] == ["Poupança: Emergencia", "Poupança: Viagem"]
    assert rows[-1].amount == Decimal("-600.00")


def test_totals_summary(books):
    exp, inc, sav = books
    got = {r.metric: r.value for r in reports.totals_summary(
        rollups.account_balance(exp, inc, sav)).collect()}
    assert got == {"Renda Total": Decimal("5000.00"), "Gastos Totais": Decimal("3440.00"),
                   "Poupança/Investimento": Decimal("1100.00"), "Saldo (Real)": Decimal("460.00")}


def test_accounts_do_not_mix(spark):
    exp = ingest.typed_expenses(ledgers.expenses(spark, account=1).unionByName(
        ledgers.expenses(spark, account=2, rows=[("Moradia", "10")], seq0=50)))
    got = {(r.account_id, r.category): r.total
           for r in rollups.expenses_by_category(exp).collect()}
    assert got[(1, "Moradia")] == Decimal("1200.00") and got[(2, "Moradia")] == Decimal("10.00")


def test_budget_overruns_against_brute_force(spark, odd):
    from ledgerwise.plans import queries
    spend = queries.monthly_category_spend(spark, odd)
    got = {(r.account_id, r.month, r.category_key): r.baseline
           for r in queries.budget_overruns(spark, odd).collect()}
    totals = {(r.account_id, r.month, r.category_key): r.total for r in spend.collect()}
    expected = {}
    for (acc, month, key), total in totals.items():
        y, m = int(month[:4]), int(month[5:])
        prev = []
        for k in (1, 2, 3):
            mm = (y * 12 + m - 1 - k)
            prev.append(totals.get((acc, f"{mm // 12:04d}-{mm % 12 + 1:02d}", key), Decimal(0)))
        before = sum(prev)
        if before > 0 and total * 3 > before * Decimal("1.5"):
            expected[(acc, month, key)] = (before / 3).quantize(Decimal("0.01"),
                                                                rounding="ROUND_HALF_UP")
    assert got == expected


def test_savings_pace_against_brute_force(spark, odd):
    import datetime
    import math
    from ledgerwise.plans import queries
    ledger = queries.ingest_savings_ledger(spark, odd).collect()
    goals = {(r.account_id, r.goal_key): r for r in queries.savings_by_goal(spark, odd).collect()}
    recent = {}
    for r in ledger:
        if r.entry_date and datetime.date(2024, 6, 30) < r.entry_date <= datetime.date(2024, 12, 31):
            key = (r.account_id, r.goal_key)
            recent[key] = recent.get(key, Decimal(0)) + r.deposit
    got = {(r.account_id, r.goal_key): r for r in queries.savings_pace(spark, odd).collect()}
    assert set(got) == set(goals)
    for key, g in goals.items():
        pace = (recent.get(key, Decimal(0)) / 6).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        row = got[key]
        assert row.monthly_pace == pace
        if g.target is not None and g.target > 0 and g.target - g.saved <= 0:
            expected = 0
        elif g.target is not None and g.target > 0 and recent.get(key, 0) > 0:
            expected = math.ceil((g.target - g.saved) * 6 / recent[key])
        else:
            expected = None
        assert row.months_to_target == expected, key
        if expected is not None:
            month = 2024 * 12 + 11 + expected
            assert row.projected_month == f"{month // 12:04d}-{month % 12 + 1:02d}"
