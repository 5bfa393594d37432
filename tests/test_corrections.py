"""Corrected totals equal a recount of the highest versions, however the changes arrive."""

from __future__ import annotations

import random
from decimal import Decimal as D

import pytest

from sparkrecon.operators import relational
from sparkrecon.streaming import corrections
from sparkrecon.streaming.streams import read_table_stream

SCHEMA = (
    "line_id long, version int, cancelled boolean, company_code int, date_key int, invoice_type int, sale_type int, "
    "currency_desc string, net_amount decimal(24,4), real_amount decimal(24,4)"
)


def recount(changes):
    latest = {}
    for c in changes:
        if c[0] not in latest or c[1] > latest[c[0]][1]:
            latest[c[0]] = c
    totals = {}
    for _, _, cancelled, company, day, kind, sale, label, net, real in latest.values():
        if not cancelled and sale == 2 and company is not None and day is not None:
            amount = (net if label is None else real) or 0
            total, lines = totals.get((company, day // 100), (0, 0))
            totals[company, day // 100] = (total + {2: amount, 3: -amount}.get(kind, 0), lines + 1)
    return totals


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_changes_in_any_order_with_stops(spark, tmp_path, monkeypatch, files_per_batch):
    rng = random.Random(5)
    changes = [
        (i, v, rng.random() < 0.2, rng.choice([1, 2, None]), rng.choice([14040101, 14040205, None]), rng.choice([2, 3, 4]), rng.choice([2, 2, 2, 1, None]), rng.choice([None, "USD"]), D(rng.randrange(99)), rng.choice([None, D(5)]))
        for i in range(60)
        for v in range(1, rng.randrange(2, 5))
    ]
    changes += rng.choices(changes, k=20)
    rng.shuffle(changes)
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")

    def run():
        stream = read_table_stream(spark, feed, spark.read.parquet(feed).schema, files_per_batch=files_per_batch)
        return {(r.company_code, r.year_month): (r.net, r.lines) for r in corrections.corrected_totals(stream, state).collect()}

    for at in range(0, len(changes), 60):
        spark.createDataFrame(changes[at : at + 60], SCHEMA).coalesce(2).write.mode("append").parquet(feed)
        if at == 60:
            # A stop after the versions were written, before the totals were.
            with monkeypatch.context() as m:
                m.setattr(corrections, "_signed", None)
                with pytest.raises(Exception):
                    run()
        assert run() == recount(changes[: at + 60])


def test_no_changes(spark, tmp_path):
    feed = str(tmp_path / "feed")
    spark.createDataFrame([], SCHEMA).write.parquet(feed)
    assert corrections.corrected_totals(read_table_stream(spark, feed, spark.read.parquet(feed).schema), str(tmp_path / "state")).count() == 0


def test_more_lines_make_more_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_A_PART", 20)
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    changes = [(i, 1, False, 1, 14040101, 2, 2, None, D(1), None) for i in range(600)]
    spark.createDataFrame(changes, SCHEMA).coalesce(1).write.parquet(feed)
    setting, coalesce = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting), spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # else so few lines are put together again
    try:
        totals = corrections.corrected_totals(read_table_stream(spark, feed, spark.read.parquet(feed).schema), state).collect()
    finally:
        spark.conf.set(coalesce, before[1])
    assert [tuple(r) for r in totals] == [(1, 140401, D(600), 600)]
    assert len(spark.read.parquet(f"{state}/versions/batch=0").inputFiles()) == 30
    assert spark.conf.get(setting) == before[0]
