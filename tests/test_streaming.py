from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from sparkrecon.streaming import upsert
from sparkrecon.sources.invoices import tag_lines

LINE = "line_id long, invoice_no string, company_code int, date_key int, invoice_type int, sale_type int, currency_desc string, net_amount decimal(24,4), real_amount decimal(24,4), loaded_at timestamp_ntz"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE)


def _batch(i: int, late: bool = False):
    day = 14040105 if not late else 14030110
    loaded = dt.datetime(2025, 4, 1) + dt.timedelta(days=i)
    return [
        (i * 10 + 1, f"d{i}", 7, day, 2, 2, "USD", D(100), D(i + 1), loaded),
        (i * 10 + 2, f"d{i}", 7, day, 3, 2, "USD", D(40), D(1), loaded),
        (i * 10 + 1, f"d{i}", 7, day, 2, 2, "USD", D(100), D(i + 1), loaded),
    ]


def test_upsert_is_idempotent_and_keeps_late_lines(spark, tmp_path: Path):
    target, progress = str(tmp_path / "lines"), str(tmp_path / "progress")
    early = tag_lines(_lines(spark, _batch(1)), "main")
    late = tag_lines(_lines(spark, _batch(0, late=True)), "main")
    upsert.apply_batch(spark, early, target, progress, 0)
    upsert.apply_batch(spark, early, target, progress, 0)
    upsert.apply_batch(spark, late, target, progress, 1)
    table = spark.read.parquet(target)
    assert table.count() == 4
    assert table.select("source", "line_id").distinct().count() == 4
    assert upsert.applied_watermark(spark, progress) == dt.datetime(2025, 4, 2)


def test_upsert_keeps_a_days_lines_in_few_files(spark, tmp_path: Path):
    """Small shuffles are left in parts here, as large ones are."""
    lines = spark.range(600).selectExpr(
        "'main' AS source", "id AS line_id", "string(id) AS invoice_no", "1 AS company_code", "14040101 AS date_key", "140401 AS year_month", "2 AS invoice_type", "2 AS sale_type",
        "'USD' AS currency_desc", "CAST(1 AS decimal(24,4)) AS net_amount", "CAST(1 AS decimal(24,4)) AS real_amount", "timestamp_ntz'2025-01-01' + make_dt_interval(id % 3) AS loaded_at",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        upsert.apply_batch(spark, lines, str(tmp_path / "lines"), str(tmp_path / "progress"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "lines").rglob("*.parquet"))) == 3


def test_upsert_goes_on_after_a_hard_stop(spark, tmp_path: Path):
    """A stop in the first batch leaves folders without finished files."""
    target, progress = tmp_path / "lines", tmp_path / "progress"
    for folder in (target, progress / "epoch=0"):
        (folder / "_temporary" / "0").mkdir(parents=True)
    early = tag_lines(_lines(spark, _batch(1)), "main")
    assert upsert.applied_watermark(spark, str(progress)) is None
    upsert.apply_batch(spark, early, str(target), str(progress), 0)
    want = early.select("line_id").distinct().count()
    assert spark.read.parquet(str(target)).count() == want
    assert upsert.applied_watermark(spark, str(progress)) == early.agg(F.max("loaded_at")).first()[0]
