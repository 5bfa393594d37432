"""Reports on small tables whose answers are written out by hand."""

from __future__ import annotations

import json
from decimal import Decimal as D

from sparkrecon.operators import relational
from sparkrecon.plans import alerts, quality, usd

LINE = "line_id long, invoice_no string, company_code int, date_key int, invoice_type int, sale_type int, currency_desc string, net_amount decimal(24,4), real_amount decimal(24,4)"


def test_trend_from_month_12_to_month_1(spark):
    sold = [(1, "a", 7, 14031205, 2, 2, "USD", D(1), D(100)), (2, "b", 7, 14040101, 2, 2, "USD", D(1), D(150)), (3, "c", 7, 14040301, 2, 2, "USD", D(1), D(90))]
    rates = spark.createDataFrame([(m, "101", D(1)) for m in (140312, 140401, 140403)], "year_month int, currency_code string, usd_rate decimal(18,10)")
    got = usd.monthly_export_trend(spark.createDataFrame(sold, LINE), rates).collect()
    assert {r.year_month: (r.usd_total, r.prev_usd_total, r.change_ratio) for r in got} == {
        140312: (100, None, None), 140401: (150, 100, 0.5), 140403: (90, None, None)}


def test_documents_count_copies_once_and_shuffle_lines_once(spark):
    lines = [(1, "a", 7, 1, 2, 2, "USD", D(5), None), (1, "a", 7, 1, 2, 2, "USD", D(5), None), (2, "a", 7, 1, 2, 2, "USD", None, None), (3, "b", 7, 1, 2, 2, "USD", D(4), None)]
    main = spark.createDataFrame(lines, LINE)
    documents = quality.invoice_documents(main, main.where("invoice_no = 'b'"))
    assert {(r.source, r.invoice_no): (r.lines, r.distinct_lines, r.net_total, r.double_loaded) for r in documents.collect()} == {
        ("main", "a"): (3, 2, 5, True), ("main", "b"): (1, 1, 4, False), ("subsidiary", "b"): (1, 1, 4, False)}
    plan = quality.invoice_documents(main, main)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_more_lines_make_more_parts_for_documents(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_A_PART", 2)
    main = spark.range(15).selectExpr("id AS line_id", "string(id) AS invoice_no", "CAST(1 AS decimal(24,4)) AS net_amount")
    documents = quality.invoice_documents(main, main)
    assert "invoice_no#" in (plan := documents._jdf.queryExecution().executedPlan().toString()) and ", 15), REPARTITION_BY_NUM" in plan
    assert documents.count() == 30


def test_company_message_lists_rows_in_order_and_matches_its_payload(spark):
    rows = spark.createDataFrame([("B <& Co", 20, 5), (None, 3, 4)], "company_name string, company_code int, difference long")
    fresh = spark.createDataFrame([(2,)], "days_stale int")
    message = alerts.company_alert_outbox(rows, fresh, 14040101).first()
    assert (message.run_date, message.status, message.anomaly_count) == (14040101, "alert", 2)
    assert message.body.index("<td>3</td>") < message.body.index("<td>20</td>") and "<& Co" not in message.body
    sent = json.loads(message.payload)
    assert (sent["subject"], sent["body"]) == (message.subject, message.body)
    assert alerts.company_alert_outbox(rows.limit(0), fresh, 14040101).first().status == "all_clear"
