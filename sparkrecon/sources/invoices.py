"""The two invoice systems as one canonical line table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jalali import year_month

INVOICE_COLUMNS = (
    "source",
    "line_id",
    "invoice_no",
    "company_code",
    "date_key",
    "year_month",
    "invoice_type",
    "sale_type",
    "currency_desc",
    "net_amount",
    "real_amount",
    "loaded_at",
)


def tag_lines(lines: DataFrame, source: str) -> DataFrame:
    """Canonical columns with the source system name and the Jalali month."""
    return lines.select(
        F.lit(source).alias("source"),
        "line_id",
        "invoice_no",
        "company_code",
        "date_key",
        year_month("date_key").alias("year_month"),
        "invoice_type",
        "sale_type",
        "currency_desc",
        "net_amount",
        "real_amount",
        "loaded_at",
    )


def from_period(df: DataFrame, start: int, date_col: str = "date_key") -> DataFrame:
    """Rows whose month is at least ``start`` (YYYYMM); NULL dates fail.

    Written as a bound on the stored day key so that it reaches the Parquet scan
    as a pushed filter.
    """
    return df.where(F.col(date_col) >= F.lit(start * 100))


def extract_invoices(main: DataFrame, subsidiary: DataFrame, start: int | None = None) -> DataFrame:
    """Both invoice systems stacked by name, tagged by source, optionally from a period on."""
    parts = []
    for name, lines in (("main", main), ("subsidiary", subsidiary)):
        if start is not None:
            lines = from_period(lines, start)
        parts.append(tag_lines(lines, name))
    return reduce(DataFrame.unionByName, parts)
