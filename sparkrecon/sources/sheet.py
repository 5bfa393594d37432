"""The workbook export (sheet rows) conformed to the canonical line schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ..functions.jalali import year_month
from ..functions.numbers import MONEY, money_from_double
from .workbooks import read_workbooks

# Columns of the workbook export, by header name.
SHEET_WORKBOOK_SCHEMA = StructType(
    [
        StructField("row_no", LongType()),
        StructField("company_code", IntegerType()),
        StructField("main_date", IntegerType()),
        StructField("flag_in_out", IntegerType()),
        StructField("currency_desc", StringType()),
        StructField("amount_net", DoubleType()),
        StructField("real_amount", DoubleType()),
    ]
)

SHEET_COLUMNS = (
    "row_no",
    "company_code",
    "date_key",
    "year_month",
    "sale_type",
    "currency_desc",
    "net_amount",
    "real_amount",
)


def conform_sheet(sheet_rows: DataFrame) -> DataFrame:
    """Canonical names and exact money: workbook floats rounded half away to 4 decimals."""
    return sheet_rows.select(
        "row_no",
        "company_code",
        F.col("main_date").alias("date_key"),
        year_month("main_date").alias("year_month"),
        F.col("flag_in_out").alias("sale_type"),
        "currency_desc",
        money_from_double("amount_net").cast(MONEY).alias("net_amount"),
        money_from_double("real_amount").cast(MONEY).alias("real_amount"),
    )


def export_sheet(sheet: DataFrame, export_flag: int = 2) -> DataFrame:
    """Conformed sheet rows flagged as export."""
    return sheet.where(F.col("sale_type") == export_flag)


def read_sheet_workbooks(spark: SparkSession, path: str, sheet: str | None = None) -> DataFrame:
    """All workbook exports under ``path`` as sheet rows (first or named sheet); empty text is NULL."""
    rows = read_workbooks(spark, path, SHEET_WORKBOOK_SCHEMA, sheet).drop("source_file")
    return rows.withColumn("currency_desc", F.nullif("currency_desc", F.lit("")))
