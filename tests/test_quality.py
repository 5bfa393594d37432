from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck

from sparkrecon import jobs
from sparkrecon.plans import quality

EXACT = [n for n in quality.QUALITY_SQL if not n.startswith("approx")]


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_quality_reports_match_sql(spark, request, scale, name):
    root = request.getfixturevalue(scale)
    assert_same_rows(getattr(jobs, name)(spark, root), quality.QUALITY_SQL[name], root)


def test_jalali_load_days_match_sql(spark, mid_root):
    assert_same_rows(jobs.jalali_load_days(spark, mid_root), quality.jalali_load_days_sql(), mid_root)


def test_late_line_restatements_match_sql(spark, mid_root):
    cut = dt.datetime(2026, 1, 1)
    assert_same_rows(
        jobs.late_line_restatements(spark, mid_root, cutoff=cut), quality.late_line_restatements_sql("2026-01-01 00:00:00"), mid_root
    )


def test_approx_distinct_within_five_percent(spark, mid_root):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(mid_root).execute(quality.QUALITY_SQL["approx_distinct_invoices_exact"]).fetchall()}
    got = jobs.approx_distinct_invoices(spark, mid_root).collect()
    assert len(got) == len(exact)
    within = 0
    for r in got:
        invoices, lines = exact[(r.company_code, r.year_month)]
        assert r.lines == lines
        within += abs(r.invoices - invoices) <= 0.05 * invoices
    assert within >= 0.95 * len(got)


def test_approx_quantiles_within_one_percent_of_rank(spark, mid_root):
    con = duck(mid_root)
    for r in jobs.approx_amount_quantiles(spark, mid_root).collect():
        n, below_med, upto_med, below_p99, upto_p99 = con.execute(
            "SELECT count(*), count(*) FILTER (WHERE net_amount < ?), count(*) FILTER (WHERE net_amount <= ?),"
            " count(*) FILTER (WHERE net_amount < ?), count(*) FILTER (WHERE net_amount <= ?)"
            " FROM invoice_lines WHERE company_code = ? AND net_amount IS NOT NULL",
            [r.median_net, r.median_net, r.p99_net, r.p99_net, r.company_code],
        ).fetchone()
        assert n == r.lines
        tol = 0.01 * n + 1
        assert below_med - tol <= 0.5 * n <= upto_med + tol
        assert below_p99 - tol <= 0.99 * n <= upto_p99 + tol


def test_exact_median_with_one_hot_group(spark):
    """A group holding most rows and ties still gives the exact lower median."""
    from sparkrecon.operators.quantiles import exact_lower_median

    rows = [(1, float(v % 997)) for v in range(20000)] + [(2, 5.0), (2, 1.0), (2, 3.0), (2, 3.0)] + [(3, None)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r.k: r.median for r in exact_lower_median(df, "k", "v", accuracy=1000).collect()}
    hot = sorted(v for k, v in rows if k == 1)
    assert got == {1: hot[(len(hot) + 1) // 2 - 1], 2: 3.0}
