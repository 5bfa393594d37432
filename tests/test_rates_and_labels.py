"""Carried rates in the USD check, and suggestions for misspelt currency labels."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from conftest import assert_same_rows

from sparkrecon import jobs
from sparkrecon.plans import labels, rate_effect

REPORTS = [("usd_check_rate_effect", rate_effect.USD_CHECK_RATE_EFFECT_SQL), ("currency_label_suggestions", labels.SUGGESTED_LABELS_SQL)]


@pytest.mark.parametrize("scale", ["small_root", "mid_root"])
@pytest.mark.parametrize("name,sql", REPORTS)
def test_reports_match_sql(spark, request, scale, name, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(getattr(jobs, name)(spark, root), sql, root)


def test_rates_are_carried_over_gaps_but_never_back(spark):
    rates = spark.createDataFrame([(140211, "101", D(2)), (140301, "101", None), (140306, "101", D(3)), (140401, "105", D(9))], "year_month int, currency_code string, usd_rate decimal(18,10)")
    wanted = spark.createDataFrame([(m, c) for m in (140210, 140211, 140301, 140312) for c in ("101", "105")], "year_month int, currency_code string")
    got = {(r.year_month, r.currency_code): (r.usd_rate, r.rate_month) for r in rate_effect.carried_rates(wanted, rates).collect()}
    assert got == {
        (140210, "101"): (None, None), (140211, "101"): (2, 140211), (140301, "101"): (2, 140211), (140312, "101"): (3, 140306),
        **{(m, "105"): (None, None) for m in (140210, 140211, 140301, 140312)},
    }


def test_suggestions_by_hand(spark):
    rows = lambda *names: spark.createDataFrame([(n,) for n in names], "currency_desc string")
    got = labels.suggested_labels(rows("usd ", "US", "USD", None, ""), rows("Dirhm", "\tusd"), rows("Dollar", "TX"), rows("دلر", "Dirhm")).collect()
    # Made-up misspellings.
    assert {(r.label, r.suggested_label, r.suggested_code, r.distance, r.rows) for r in got} == {
        ("usd", "USD", "101", 0, 2), ("US", "USD", "101", 1, 1), ("Dirhm", "Dirham", "109", 1, 2), ("Dollar", "dolar", "101", 1, 1), ("دلر", "دلار", "101", 1, 1)}
