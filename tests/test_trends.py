"""Start of over-reporting, expected late sales and rolling line sizes."""

from __future__ import annotations

import bisect
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from sparkrecon import jobs
from sparkrecon.plans import trends


@pytest.mark.parametrize("scale", ["small_root", "mid_root", "odd_root"])
@pytest.mark.parametrize("name,sql", [("over_reporting_start", trends.OVER_REPORTING_START_SQL), ("expected_late_sales", trends.EXPECTED_LATE_SALES_SQL)])
def test_reports_match_sql(spark, request, scale, name, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(getattr(jobs, name)(spark, root), sql, root)


def test_start_of_over_reporting_by_hand(spark):
    histories = {1: [0, 10, 0, 500, 700], 2: [500, 0, 0], 3: [900], 4: [0, 90, 90], 5: [-50, 300, -50, 300], 6: [7, 7, 7]}
    rows = [(c, 140401 + i, D(d)) for c, ds in histories.items() for i, d in enumerate(ds)]
    got = trends.over_reporting_start(spark.createDataFrame(rows, "company_code int, year_month int, difference decimal(38,4)")).collect()
    # Company 5 has two equally good splits; the earlier one counts.
    assert {tuple(r) for r in got} == {(1, 140404, 3, 2, 10 / 3, 600.0), (5, 140402, 1, 3, -50.0, 550 / 3)}


def test_late_sales_by_hand(spark):
    """Half of a month's sales come one month late; the newest month should double."""
    lines = [(1, 7, 14040105, "2025-04-05", 100), (2, 7, 14040106, "2025-05-05", 100), (3, 7, 14040205, "2025-05-05", 50), (4, 8, 14040206, "2025-06-05", 50), (5, 7, 14040305, "2025-06-05", 30), (5, 7, 14040305, "2025-06-05", 30), (6, 7, 14040305, "2025-07-05", 30)]
    table = spark.createDataFrame([(i, c, d, 2, 2, D(a), t) for i, c, d, t, a in lines], "line_id long, company_code int, date_key int, invoice_type int, sale_type int, net_amount decimal(24,4), loaded_at string")
    got = trends.expected_late_sales(table.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))).collect()
    assert {tuple(r) for r in got} == {(7, 140401, 200, 1.0, 200.0), (7, 140402, 50, 1.0, 50.0), (8, 140402, 50, 1.0, 50.0), (7, 140403, 30, 2.0, 60.0)}


def assert_sizes(rows, lines):
    by_month = defaultdict(list)
    for company, day, net in lines:
        by_month[company, day // 10000 * 12 + day // 100 % 100 - 1].append(net)
    assert len(rows) == len(by_month)
    for r in rows:
        month = r.year_month // 100 * 12 + r.year_month % 100 - 1
        period = sorted(n for m in range(month - 11, month + 1) for n in by_month.get((r.company_code, m), ()))
        assert r.lines == len(period)
        for value, rank in ((r.median_net, 0.5), (r.p99_net, 0.99)):
            low, high = bisect.bisect_left(period, value), bisect.bisect_right(period, value)
            assert low < high
            slack = max(0.01 * len(period), 1)
            assert low + 1 - slack <= rank * len(period) <= high + slack


def test_sizes_of_twelve_months(spark, mid_root):
    lines = duck(mid_root).execute("SELECT company_code, date_key, net_amount FROM invoice_lines WHERE company_code IS NOT NULL AND date_key IS NOT NULL AND net_amount IS NOT NULL").fetchall()
    assert_sizes(jobs.rolling_line_sizes(spark, mid_root).collect(), lines)
