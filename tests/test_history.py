from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from sparkrecon import jobs
from sparkrecon.functions.jalali import from_jalali_key


def test_current_anomalies_on_the_newest_run_day(spark, mid_root):
    rows = jobs.current_anomalies(spark, mid_root).collect()
    assert rows and {r.run_date for r in rows} == {14050631}


def test_current_anomalies_empty_on_another_day(spark, mid_root):
    assert jobs.current_anomalies(spark, mid_root, as_of=dt.date(2026, 9, 21)).count() == 0


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_flagged_month_lines_match_sql(spark, request, scale):
    from sparkrecon.plans import drilldown

    root = request.getfixturevalue(scale)
    assert_same_rows(jobs.flagged_month_lines(spark, root), drilldown.FLAGGED_MONTH_LINES_SQL, root)


def test_alert_replay_counts_and_staleness(spark, mid_root):
    from conftest import duck

    got = {r.run_date: r for r in jobs.alert_replay(spark, mid_root).collect()}
    con = duck(mid_root)
    want = dict(con.execute(
        "SELECT run_date, count(*) FILTER (WHERE year_month >= 140400) FROM anomaly_history GROUP BY run_date"
    ).fetchall())
    assert {k: r.anomaly_count for k, r in got.items()} == want
    assert all((r.status == "alert") == (r.anomaly_count > 0) for r in got.values())
    newest = max(got)
    assert got[newest].subject.startswith(f"Export reconciliation {newest}")


def test_alert_replay_staleness_is_as_of_each_day(spark):
    import datetime as dt
    from decimal import Decimal as D

    from sparkrecon.plans import alerts

    history = spark.createDataFrame(
        [(14040110, 7, 140401, D(1), D(1), D(1), D(1), D(4), D(500), D(496)), (14040120, 7, 140401, D(1), D(1), D(1), D(1), D(4), D(500), D(496))],
        "run_date int, company_code int, year_month int, sheet_amount decimal(24,4), ledger_amount decimal(24,4), main_amount decimal(24,4), subsidiary_amount decimal(24,4), source_total decimal(24,4), published_total decimal(24,4), difference decimal(24,4)",
    )
    runs = spark.createDataFrame(
        [(1, "sales_integrated_refresh", dt.datetime(2025, 3, 29, 8), "Succeeded"),
         (2, "sales_integrated_refresh", dt.datetime(2025, 4, 8, 8), "Failed"),
         (3, "other", dt.datetime(2025, 4, 9), "Succeeded")],
        "run_id long, job_name string, last_run_ts timestamp_ntz, status string",
    )
    got = {r.run_date: r.body for r in alerts.alert_replay(history, runs).collect()}
    # 14040110 is 2025-03-30 (one day after the first finish); 14040120 is 2025-04-09.
    assert "refreshed 1 days ago" in got[14040110]
    assert "refreshed 1 days ago" in got[14040120]


def test_company_history_stores_a_day_once(spark, small_root, tmp_path):
    base = spark.read.parquet(f"{small_root}/company_history.parquet")
    flagged = jobs.reconcile_company_totals(spark, small_root).count()
    store = str(tmp_path / "store")
    for _ in range(2):
        history = jobs.company_check_history(spark, small_root, as_of="2026-09-22", store=store)
        assert history.count() == base.count() + flagged
    assert history.columns == ["run_date", "company_name", "company_code", "difference"]
    assert history.exceptAll(base).select("run_date").distinct().count() == (1 if flagged else 0)
    stored_day = from_jalali_key(base.agg(F.max("run_date")).first()[0])
    assert jobs.company_check_history(spark, small_root, as_of=stored_day).count() == base.count()
