"""Comparing tables: every kind of difference, and equal tables in any order."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkrecon.operators import relational
from sparkrecon.operators.table_diff import compare_tables

SCHEMA = "id long, a string, b string, n decimal(10,2)"


@pytest.fixture(scope="module")
def rows():
    return [(7 * i, None if i % 3 else "x", "y" if i % 5 else None, None if i % 4 else i) for i in range(3000)]


def found(old, new, **sizes):
    return {r.id: tuple(r)[1:] for r in compare_tables(old, new, "id", **sizes).collect()}


@pytest.mark.parametrize("sizes", [{}, {"parts": 64, "smallest_part": 8}, {"parts": 16, "smallest_part": 1}, {"parts": 1, "smallest_part": 1}])
def test_differences_are_named(spark, rows, sizes):
    table = lambda data: spark.createDataFrame([(i, a, b, None if n is None else Decimal(n)) for i, a, b, n in data], SCHEMA)
    old = table(rows)
    assert found(old, table(rows[::-1]).repartition(5), **sizes) == {}
    changed = dict(enumerate(rows))
    del changed[10]
    changed[20] = (140, "", *rows[20][2:])  # an empty text for a missing one
    changed[21] = (147, rows[21][2], rows[21][1], rows[21][3])  # two columns changed places
    changed[40] = (280, *rows[40][1:3], 41)
    new = [*changed.values(), rows[30], rows[30], (5, "new", None, None), (-900, "new", None, None), (None, "no key", None, None)]
    assert found(old, table(new), **sizes) == {
        70: ("missing", 1, 0, None), 140: ("altered", 1, 1, "a"), 147: ("altered", 1, 1, "a,b"), 280: ("altered", 1, 1, "n"),
        210: ("copies", 1, 3, None), 5: ("added", 0, 1, None), -900: ("added", 0, 1, None), None: ("added", 0, 1, None)}


def test_empty_tables(spark, rows):
    some = spark.createDataFrame([(1, "a", None, None), (1, "a", None, None)], SCHEMA)
    assert found(some.limit(0), some.limit(0)) == {}
    assert found(some, some.limit(0)) == {1: ("missing", 2, 0, None)}
    assert found(some.limit(0), some) == {1: ("added", 0, 2, None)}


def test_more_differing_rows_make_more_parts(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_A_PART", 10)
    old = spark.range(100).selectExpr("id", "id AS value")
    changes = compare_tables(old, old.withColumn("value", F.col("value") + 1), "id")
    assert ", 20), REPARTITION_BY_NUM" in changes._jdf.queryExecution().executedPlan().toString()
    assert {(r.change, r.altered_columns) for r in changes.collect()} == {("altered", "value")}
