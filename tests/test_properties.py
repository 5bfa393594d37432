"""Laws of the alignment and the checks: totals are preserved and results do not depend on layout."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkrecon import jobs
from sparkrecon.operators.relational import align_sources

rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.integers(140401, 140403), st.integers(-10**6, 10**6)),
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(a=rows, b=rows)
def test_alignment_preserves_each_source_total(spark, a, b):
    schema = "company_code int, year_month int, amount decimal(24,4)"

    def per_key(data):
        df = spark.createDataFrame([(c, m, D(v)) for c, m, v in data], schema)
        return df.groupBy("company_code", "year_month").agg(F.sum("amount").alias("amount"))

    aligned = align_sources({"a": per_key(a), "b": per_key(b)}, ["company_code", "year_month"]).collect()
    assert sum(r.a for r in aligned) == sum(v for _, _, v in a)
    assert sum(r.b for r in aligned) == sum(v for _, _, v in b)
    assert len(aligned) == len({(c, m) for c, m, _ in a} | {(c, m) for c, m, _ in b})


def test_result_does_not_depend_on_partitioning(spark, small_root):
    base = sorted(jobs.reconcile_monthly_native(spark, small_root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        again = sorted(jobs.reconcile_monthly_native(spark, small_root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert base == again


def test_flagship_plan_shape(spark, small_root):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.reconcile_monthly_native(spark, small_root).explain("formatted")
    formatted = out.getvalue()
    assert "GreaterThanOrEqual(date_key,14040000)" in formatted
    assert "EqualTo(sale_type,2)" in formatted
    assert "PythonUDF" not in formatted and "ArrowEvalPython" not in formatted and "BatchEvalPython" not in formatted


@pytest.mark.parametrize("name", ["reconcile_company_totals", "reconcile_monthly_usd", "usd_sales_total", "line_usd_values"])
def test_dimension_and_rate_joins_are_broadcast(spark, small_root, name):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(jobs, name)(spark, small_root).explain("simple")
    plan = out.getvalue()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@settings(max_examples=12, deadline=None)
@given(
    data=st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=60),
    hot=st.integers(0, 400),
)
def test_exact_median_equals_brute_force(spark, data, hot):
    from sparkrecon.operators.quantiles import exact_lower_median

    rows = data + [(9, v % 37) for v in range(hot)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r.median for r in exact_lower_median(df, "k", "v", accuracy=50).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        vals = sorted(v for kk, v in rows if kk == k and v is not None)
        if vals:
            want[k] = vals[(len(vals) + 1) // 2 - 1]
    assert got == want


def _reference_amount(text):
    """The amount rule read directly: trim, read Eastern digits, drop commas, match, round half away."""
    import re
    from decimal import ROUND_HALF_UP, Decimal

    if text is None:
        return None
    t = text.strip()
    t = "".join(str(ord(c) - 0x06F0) if "۰" <= c <= "۹" else str(ord(c) - 0x0660) if "٠" <= c <= "٩" else c for c in t)
    t = t.replace(",", "")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    value = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 20 else None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩,.- \t a", max_size=14)), min_size=1, max_size=40))
def test_parse_amount_matches_the_rule(spark, texts):
    from sparkrecon.functions.numbers import parse_amount

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_amount("t").alias("v")).collect()}
    assert got == {i: _reference_amount(t) for i, t in enumerate(texts)}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789./ \t 　x", max_size=12)), min_size=1, max_size=40))
def test_date_key_and_trim_match_the_rule(spark, texts):
    import re

    from sparkrecon.functions.numbers import parse_date_key
    from sparkrecon.functions.text import strip_text

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.k, r.s) for r in df.select("i", parse_date_key("t").alias("k"), strip_text("t").alias("s")).collect()}

    def key(t):
        m = None if t is None else re.fullmatch(r"([0-9]{8})(\.0)?", t.strip())
        return int(m.group(1)) if m else None

    assert got == {i: (key(t), None if t is None else t.strip()) for i, t in enumerate(texts)}
