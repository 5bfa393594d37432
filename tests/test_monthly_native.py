from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows

from sparkrecon import jobs
from sparkrecon.plans import monthly_native as mn


@pytest.mark.parametrize("scale", ["small_root", "mid_root", "odd_root"])
def test_reconcile_monthly_native_matches_sql(spark, scale, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(jobs.reconcile_monthly_native(spark, root), mn.RECONCILE_MONTHLY_NATIVE_SQL, root)


def test_all_differences_matches_sql(spark, small_root):
    assert_same_rows(
        jobs.monthly_native_all_differences(spark, small_root), mn.MONTHLY_NATIVE_ALL_DIFFERENCES_SQL, small_root
    )


def test_run_date_follows_as_of(spark, small_root):
    df = jobs.reconcile_monthly_native(spark, small_root, as_of=dt.date(2025, 5, 21))
    assert {r.run_date for r in df.select("run_date").distinct().collect()} <= {14040231}


def test_golden_monthly_case(spark):
    """Aggregating before aligning keeps each month's own amounts."""
    from decimal import Decimal as D

    line = "line_id long, invoice_no string, company_code int, date_key int, invoice_type int, sale_type int, currency_desc string, net_amount decimal(24,4), real_amount decimal(24,4), loaded_at timestamp_ntz"
    ts = dt.datetime(2025, 6, 1)
    main = spark.createDataFrame(
        [
            (1, "a", 7, 14040105, 2, 2, "USD", D(0), D(1000), ts),
            (2, "a", 7, 14040106, 3, 2, "USD", D(0), D(200), ts),
            (3, "b", 7, 14040201, 2, 2, "USD", D(0), D(500), ts),
        ],
        line,
    )
    sub = spark.createDataFrame([], line)
    ledger = spark.createDataFrame(
        [], "row_no long, table_info string, company_code int, main_date string, currency_desc string, net_amount string, real_amount string"
    )
    sheet = spark.createDataFrame(
        [(1, 7, 14040110, 2, "USD", 0.0, 100.0), (2, 7, 14040111, 2, "USD", 0.0, 50.0)],
        "row_no long, company_code int, main_date int, flag_in_out int, currency_desc string, amount_net double, real_amount double",
    )
    pub = spark.createDataFrame(
        [(1, 140401, 7, D(2000), None), (2, 140402, 7, D(700), None), (3, 140403, 7, D(50), None)],
        "fact_id long, year_month int, company_code int, real_amount decimal(24,4), dollar_rate decimal(18,10)",
    )
    out = mn.monthly_native_anomalies(mn.monthly_native_comparison(main, sub, ledger, sheet, pub), 14040601)
    got = {(r.year_month, r.source_total, r.difference) for r in out.collect()}
    assert got == {(140401, D(950), D(1050)), (140402, D(500), D(200))}


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_source_share_matches_sql(spark, scale, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(jobs.source_share_monthly(spark, root), mn.SOURCE_SHARE_MONTHLY_SQL, root)


def test_stamp_run_date_from_a_date(spark):
    df = mn.stamp_run_date(spark.range(1), dt.date(2025, 3, 21))
    assert df.first().run_date == 14040101


def test_run_day_from_the_session_setting(spark, small_root):
    spark.conf.set(jobs.AS_OF_SETTING, "2025-05-21")
    try:
        assert jobs.resolve_as_of(spark, small_root) == dt.date(2025, 5, 21)
        assert jobs.resolve_as_of(spark, small_root, as_of="2025-03-21") == dt.date(2025, 3, 21)
    finally:
        spark.conf.unset(jobs.AS_OF_SETTING)
    assert jobs.resolve_as_of(spark, small_root) == dt.date(2026, 9, 21)
