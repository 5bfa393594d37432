"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from sparkrecon.session import local_session

TABLES = (
    "invoice_lines",
    "subsidiary_lines",
    "ledger_rows",
    "sheet_rows",
    "published_sales",
    "published_export",
    "company_dim",
    "usd_rates",
    "currency_names",
    "job_runs",
    "anomaly_history",
    "company_history",
)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="sparkrecon-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, root: str, float_tol: float = 1e-9):
    """The Spark result and the DuckDB answer hold the same multiset of rows."""
    con = duck(root)
    got = sorted(rows_of(spark_df), key=_key)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = sorted([tuple(_norm(v) for v in r) for r in cur.fetchall()], key=_key)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, w)
            else:
                assert a == b, (g, w)
