from __future__ import annotations

from decimal import Decimal as D
from decimal import localcontext

import pytest
from conftest import assert_same_rows

from sparkrecon import jobs
from sparkrecon.plans import usd

CASES = [
    ("reconcile_monthly_usd", usd.RECONCILE_MONTHLY_USD_SQL),
    ("usd_monthly_all_differences", usd.USD_MONTHLY_ALL_DIFFERENCES_SQL),
    ("usd_sales_total", usd.USD_SALES_TOTAL_SQL),
    ("usd_sales_by_month", usd.USD_SALES_BY_MONTH_SQL),
    ("line_usd_values", usd.LINE_USD_VALUES_SQL),
    ("monthly_export_trend", usd.MONTHLY_EXPORT_TREND_SQL),
    ("top_companies_by_usd", usd.TOP_COMPANIES_BY_USD_SQL),
    ("published_export_usd_monthly", usd.PUBLISHED_EXPORT_USD_MONTHLY_SQL),
    ("published_export_rate_gaps", usd.PUBLISHED_EXPORT_RATE_GAPS_SQL),
    ("rate_gaps", usd.RATE_GAPS_SQL),
    ("rate_sheet_validation", usd.RATE_SHEET_VALIDATION_SQL),
    ("rate_table", usd.RATE_TABLE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_usd_family_matches_sql(spark, small_root, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, small_root), sql, small_root)


@pytest.mark.parametrize("name", [c[0] for c in CASES[:7]] + ["rate_table"])
def test_odd_rate_sheet_with_conflicts_fails_the_job(spark, odd_root, name):
    """The odd tables hold two different rates for one month and currency."""
    with pytest.raises(Exception, match="conflicting USD rates"):
        getattr(jobs, name)(spark, odd_root).collect()


@pytest.mark.parametrize("name,sql", CASES[7:-1], ids=[c[0] for c in CASES[7:-1]])
def test_rate_free_reports_on_odd_rows(spark, odd_root, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_root), sql, odd_root)


def test_conflicting_rates_fail(spark):
    from decimal import Decimal as D

    from sparkrecon.operators.rates import checked_rates

    rates = spark.createDataFrame(
        [(140401, "101", D("1.0")), (140401, "101", D("1.0")), (140401, "102", D("1.1")), (140401, "102", D("1.2"))],
        "year_month int, currency_code string, usd_rate decimal(18,10)",
    )
    assert checked_rates(rates.where("currency_code = '101'")).count() == 1
    with pytest.raises(Exception, match="conflicting USD rates"):
        checked_rates(rates).collect()


def test_golden_usd_total(spark):
    """Inner rate match: unknown labels and unrated months drop out."""
    import datetime as dt
    from decimal import Decimal as D

    ts = dt.datetime(2025, 6, 1)
    line = "line_id long, invoice_no string, company_code int, date_key int, invoice_type int, sale_type int, currency_desc string, net_amount decimal(24,4), real_amount decimal(24,4), loaded_at timestamp_ntz"
    lines = spark.createDataFrame(
        [
            (1, "a", 1, 14040101, 2, 2, "USD", D(0), D(100), ts),
            (2, "a", 1, 14040102, 2, 2, "Euro", D(0), D(200), ts),
            (3, "a", 1, 14040103, 2, 2, "GBP", D(0), D(50), ts),
            (4, "a", 1, 14040201, 2, 2, "USD", D(0), D(70), ts),
        ],
        line,
    )
    rates = spark.createDataFrame(
        [(140401, "101", D("1.0")), (140401, "102", D("1.1"))], "year_month int, currency_code string, usd_rate decimal(18,10)"
    )
    row = usd.usd_sales_total(lines, rates).first()
    assert (row.total_usd, row.total_usd_after) == (D(320), D(220))


def test_usd_values_of_very_large_sums_are_exact(spark):
    amounts = ["123456789012345678901.2345", "-987654321098765432109.8765", "0.0001", "-999999.9999", "1000000.0000"]
    df = spark.createDataFrame([(D(a), D("0.0000238123")) for a in amounts], "real_amount decimal(38,4), usd_rate decimal(18,10)")
    got = [r.v for r in df.select(usd._sum_value().alias("v")).collect()]
    with localcontext() as exact:
        exact.prec = 60
        assert got == [D(a) * D("0.0000238123") for a in amounts]
