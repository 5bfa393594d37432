from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from sparkrecon.functions import jalali, numbers, text
from sparkrecon.operators import aggregates as ag
from sparkrecon.operators import relational as rel

LINES = "company_code int, date_key int, invoice_type int, currency_desc string, net_amount decimal(24,4), real_amount decimal(24,4)"


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(
        [
            (1, 14040101, 2, "USD", D("1500000"), D("10")),
            (1, 14040102, 3, "USD", D("1000000"), D("4")),
            (1, 14040201, 7, "ريال", D("900000"), D("1")),
            (2, 14040101, 2, None, D("2500000"), None),
            (None, 14040101, 2, "Euro", None, D("3")),
        ],
        LINES,
    )


def test_scalar_golden_values(spark):
    row = spark.range(1).select(
        jalali.year_month(F.lit(14040231)).alias("ym"),
        jalali.year_month(F.lit(None).cast("int")).alias("ym_null"),
        text.currency_code(F.lit(" Euro ")).alias("raw"),
        text.currency_code(F.lit(" Euro "), trim=True).alias("trimmed"),
        text.currency_code(F.lit("GBP"), default="108").alias("dflt"),
        *[numbers.round_half_away(F.lit(D(v)), 0).alias(f"a{i}") for i, v in enumerate(["2.5", "3.5", "-2.5"])],
        *[numbers.round_half_even(F.lit(D(v)), 0).alias(f"e{i}") for i, v in enumerate(["2.5", "3.5", "-2.5"])],
        *[numbers.truncate_amount(F.lit(D(v))).alias(f"t{i}") for i, v in enumerate(["2.5", "3.5", "-2.5"])],
        numbers.parse_amount_lenient(F.lit("1,234.5 IRR")).alias("p1"),
        numbers.parse_amount_lenient(F.lit("-1,235.5")).alias("p2"),
        numbers.parse_amount_lenient(F.lit("1.2.3")).alias("p3"),
        numbers.parse_amount_lenient(F.lit("n/a")).alias("p4"),
        numbers.parse_amount_lenient(F.lit(None).cast("string")).alias("p5"),
        text.default_if_blank(F.lit(""), "Null").alias("b1"),
        text.default_if_blank(F.lit(None).cast("string"), "Null").alias("b2"),
        jalali.day_offset(F.lit(dt.datetime(2025, 1, 1, 23, 59)), dt.date(2025, 1, 4)).alias("off"),
    ).first()
    assert (row.ym, row.ym_null, row.raw, row.trimmed, row.dflt) == (140402, None, None, "102", "108")
    assert [row.a0, row.a1, row.a2] == [3, 4, -3]
    assert [row.e0, row.e1, row.e2] == [2, 4, -2]
    assert [row.t0, row.t1, row.t2] == [2, 3, -2]
    assert [row.p1, row.p2, row.p3, row.p4, row.p5] == [1234, -1236, 0, 0, 0]
    assert (row.b1, row.b2, row.off) == ("Null", "Null", -3)


def test_jalali_dates(spark):
    days = [dt.date(2025, 3, 20), dt.date(2025, 3, 21), dt.date(2025, 5, 21), dt.date(2025, 9, 23), dt.date(2026, 3, 20)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.k for r in df.select(jalali.jalali_date_key("d").alias("k")).collect()]
    assert got == [14031230, 14040101, 14040231, 14040701, 14041229]


def test_jalali_round_trip_over_decades():
    d = dt.date(1990, 1, 1)
    while d < dt.date(2060, 1, 1):
        assert jalali.from_jalali_key(jalali.to_jalali_key(d)) == d
        d += dt.timedelta(days=13)


def test_parse_amount_strict(spark):
    cases = ["123.45", " 1,234.50 ", "۱۲۳.۴۵", "-7", "n/a", "-", "#VALUE!", "1.2.3", "", None, "1.00005"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.v for r in df.select(numbers.parse_amount("t").alias("v")).collect()]
    assert got == [D("123.45"), D("1234.5"), D("123.45"), D(-7), None, None, None, None, None, None, D("1.0001")]


def test_aggregates(spark, lines):
    net = {r.company_code: r.net for r in ag.net_sales(lines, ["company_code"]).collect()}
    assert net == {1: 1, 2: 3, None: 0}
    pv = {r.company_code: (r.sales, r.returns, r.net) for r in ag.pivot_net(lines, ["company_code"], amount="real_amount").collect()}
    assert pv[1] == (D(10), D(4), D(6)) and pv[2] == (0, 0, 0)
    total = ag.grand_total(lines, "real_amount", F.col("date_key") > 14040101).first()
    assert (total.total, total.total_where) == (D(18), D(5))
    prof = ag.key_profile(lines, "company_code").first()
    assert (prof.row_count, prof.distinct_keys, prof.is_unique) == (5, 2, False)
    assert ag.distinct_values(lines, ["currency_desc"]).count() == 4
    assert ag.latest_key(lines, ["date_key"]).first().date_key == 14040201
    sm = {r.company_code: r.real_amount for r in ag.sum_measures(lines, ["company_code"], ["real_amount"]).collect()}
    assert sm[2] == 0
    roll = {r.year_month: r.amount for r in ag.daily_net_rollup(lines.where("company_code = 1"), ["company_code"]).collect()}
    assert roll == {140401: D(6), 140402: D(0)}


def test_relational(spark, lines):
    assert rel.project_columns(lines, keep=["date_key", "company_code"]).columns == ["date_key", "company_code"]
    assert rel.rename_columns(lines.select("company_code"), ["c"]).columns == ["c"]
    assert rel.filter_equals(lines, invoice_type=2, company_code=1).count() == 1
    assert rel.filter_period(lines, "date_key", 14040101, inclusive=False).count() == 2
    assert rel.filter_not_null(lines, ["company_code", "real_amount"]).count() == 3
    dim = spark.createDataFrame([(1, "one")], "code int, company_name string")
    named = rel.enrich_company(lines, dim, dim_key="code")
    assert named.where("company_name = 'one'").count() == 3 and named.count() == 5
    typed = rel.conform_types(spark.createDataFrame([("12",), ("x",)], "a string"), {"a": "int"})
    assert [r.a for r in typed.collect()] == [12, None]
    top = rel.first_rows(lines, [F.desc("date_key")], 1).first()
    assert top.date_key == 14040201
    runs = spark.createDataFrame([(3,), (1,), (3,), (2,)], "run_date int")
    assert [r.run_date for r in rel.latest_snapshots(runs).collect()] == [3, 2]
    assert rel.latest_run_rows(runs).count() == 2


def test_messages(spark):
    from sparkrecon.functions.messages import html_table, json_payload

    df = spark.createDataFrame([(2, "<b>&'\"")], "k int, name string").unionByName(spark.createDataFrame([(1, "x")], "k int, name string"))
    html = html_table(df, ["k", "name"], ["k"]).first().html
    assert html.index("<td>1</td>") < html.index("<td>2</td>")
    assert "&lt;b&gt;&amp;&#39;&quot;" in html
    payload = spark.range(1).select(json_payload("a@example.org", ["b@example.org"], F.lit("s"), F.lit("b")).alias("p")).first().p
    assert payload == '{"to":"a@example.org","cc":["b@example.org"],"subject":"s","body":"b"}'


def test_jalali_key_to_date_inverts_the_key(spark):
    df = spark.range(0, 30000, 7).select(F.date_add(F.lit("1995-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    back = df.select("d", jalali.jalali_key_to_date(jalali.jalali_date_key("d")).alias("b"))
    assert back.where("d <> b").count() == 0


def test_bounded_broadcast_checks_the_row_count(spark):
    import contextlib
    import io

    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))

    def plan(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("simple")
        return out.getvalue()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = big.join(rel.bounded_broadcast(small, max_rows=10), "k")
        beyond = big.join(rel.bounded_broadcast(small, max_rows=9), "k")
        assert "BroadcastHashJoin" in plan(within)
        assert "BroadcastHashJoin" not in plan(beyond)
        assert within.count() == beyond.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_truncation_of_very_large_amounts(spark):
    row = spark.sql("SELECT 12345678901234567890123.9 AS a, -12345678901234567890123.9 AS b").select(
        numbers.truncate_amount("a").alias("a"), numbers.truncate_amount("b").alias("b")
    ).first()
    assert (int(row.a), int(row.b)) == (12345678901234567890123, -12345678901234567890123)
