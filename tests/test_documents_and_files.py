"""Saved-state documents, CSV import, report tables and the incremental merge."""

from __future__ import annotations

import datetime
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwise.operators import ingest
from ledgerwise.plans import incremental, queries
from ledgerwise.sources import raw


def test_incremental_merge_equals_full_ingest(spark, tiny, scratch):
    arrivals = raw.expense_entries(spark, tiny)
    table = os.path.join(scratch, "ledger")
    first = incremental.merge_arrivals(spark, arrivals, table, through_day="2024-01-31")
    assert str(first) <= "2024-01-31"
    assert incremental.last_merged_day(spark, table) == first
    final = incremental.merge_arrivals(spark, arrivals, table)
    assert final > first
    expected = ingest.clean_expenses(arrivals)
    current = incremental.current_ledger(spark, table)
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0
    incremental.merge_day(spark, arrivals, table, "2024-01-15")
    assert incremental.merge_arrivals(spark, arrivals, table) == final
    again = incremental.current_ledger(spark, table)
    assert again.exceptAll(expected).count() == 0 and again.count() == expected.count()
    assert incremental.compact(spark, table) is not None
    incremental.merge_day(spark, arrivals, table, "2024-02-01")
    compacted = incremental.current_ledger(spark, table)
    assert compacted.exceptAll(expected).count() == 0 and compacted.count() == expected.count()


def test_publish_report_tables(spark, tiny):
    counts = queries.publish_report_tables(spark, tiny)
    totals = counts.filter("dataset = 'totals_summary'").collect()
    assert totals and all(r.rows == 4 for r in totals)
    detail = {r.account_id: r.rows for r in counts.filter("dataset = 'transaction_detail'")
              .collect()}
    expected = {r.account_id: r["count"] for r in
                queries.transaction_detail(spark, tiny).groupBy("account_id").count().collect()}
    assert detail == expected


def test_publish_rerun_replaces_current_version(spark, tiny, scratch):
    from ledgerwise.sources import report_tables
    tables = {name: getattr(queries, name)(spark, tiny) for name in report_tables.EXPORT_DATASETS}
    active = queries.account_balance(spark, tiny).select("account_id")
    report_tables.write_report_tables(spark, tables, active, scratch)
    one = active.limit(1)
    report_tables.write_report_tables(spark, tables, one, scratch)
    current = report_tables.read_report_table(spark, scratch, "totals_summary")
    assert current.count() == 4
    assert spark.read.parquet(f"{scratch}/totals_summary/version=1").count() > 4


def test_active_accounts_are_found_once(spark, scratch):
    from ledgerwise.sources import report_tables
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(account):
        seen.add(1)
        return account

    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "account_id long, value string")
    active = spark.createDataFrame([(1,), (2,)], "id long").select(counted("id").alias("account_id"))
    counts = report_tables.write_report_tables(spark, dict.fromkeys(report_tables.EXPORT_DATASETS, rows), active, scratch)
    assert sorted(map(tuple, counts.collect())) == sorted((name, a, 1) for name in report_tables.EXPORT_DATASETS for a in (1, 2))
    assert seen.value == 2


def test_new_outputs_never_replace_existing_data(spark, scratch):
    import pytest
    from ledgerwise.sources.storage import write_new, write_once
    df = spark.range(3)
    path = os.path.join(scratch, "t")
    write_new(df, path)
    with pytest.raises(Exception):
        write_new(df, path)
    assert not write_once(spark, spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_approximations_stay_within_bounds(spark, odd):
    ledger = queries.ingest_expense_ledger(spark, odd)
    approx = {r.category_key: r for r in queries.approx_category_spend_quantiles(spark, odd)
              .collect()}
    amounts = {}
    for r in ledger.filter("amount > 0").select("category_key", "amount").collect():
        amounts.setdefault(r.category_key, []).append(float(r.amount))
    assert set(approx) == set(amounts)
    for key, values in amounts.items():
        values.sort()
        n = len(values)
        row = approx[key]
        assert row.entries == n
        assert row.p50 <= row.p90 <= row.p99
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got <= hi, (key, q)
    exact = {(r.month, r.category_key): r.accounts
             for r in queries.fleet_category_monthly(spark, odd).collect()}
    for r in queries.approx_active_accounts(spark, odd).collect():
        true = exact[(r.month, r.category_key)]
        assert abs(r.accounts_estimate - true) <= 0.05 * true
