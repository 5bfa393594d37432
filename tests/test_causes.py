"""Explained differences, double-booked sales and the rebuilt export table."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from sparkrecon import jobs
from sparkrecon.plans import republish


@pytest.mark.parametrize("name,sql", [
    ("rebuild_published_export", republish.REBUILT_EXPORT_SQL),
])
def test_reports_match_sql(spark, small_root, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, small_root), sql, small_root)


def test_rebuilt_export_agrees_with_the_check(spark, small_root):
    rebuilt = jobs.rebuild_published_export(spark, small_root).groupBy("company_code", "year_month").agg(F.sum("real_amount").alias("rebuilt"))
    check = jobs.monthly_native_all_differences(spark, small_root).join(rebuilt, ["company_code", "year_month"], "left")
    assert check.count() and check.where(~F.col("rebuilt").eqNullSafe(F.col("source_total"))).count() == 0
