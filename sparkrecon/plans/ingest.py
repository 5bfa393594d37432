"""Ingest steps: the raw extracts written as typed, canonical tables.

Writes avoid a shuffle: rows are only sorted within each task by the partition
column, so every task streams one file per month it holds and no single task
receives a whole month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.invoices import INVOICE_COLUMNS, extract_invoices
from ..sources.ledger import LEDGER_COLUMNS, ledger_quarantine, parse_ledger, read_ledger_export
from ..sources.sheet import SHEET_COLUMNS, conform_sheet, read_sheet_workbooks


def ingest_invoice_extract(spark: SparkSession, main: DataFrame, subsidiary: DataFrame, out: str, start: int = 140400) -> DataFrame:
    """Both invoice systems from ``start`` on, written as one table partitioned by ``year_month``."""
    lines = extract_invoices(main, subsidiary, start)
    # Rebalancing gathers a month's lines in as few files as their size needs.
    lines.hint("rebalance", "year_month").sortWithinPartitions("year_month").write.mode("overwrite").partitionBy("year_month").parquet(out)
    return spark.read.schema(lines.schema).parquet(out).select(*INVOICE_COLUMNS)


def ingest_ledger_file(spark: SparkSession, ledger_rows: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Typed ledger rows written as a table, and the values that did not parse written beside it."""
    typed = parse_ledger(ledger_rows)
    typed.write.mode("overwrite").parquet(out)
    ledger_quarantine(ledger_rows).write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(typed.schema).parquet(out).select(*LEDGER_COLUMNS)


def ingest_sheet_workbooks(spark: SparkSession, sheet_rows: DataFrame, out: str) -> DataFrame:
    """Workbook rows conformed to the canonical schema and written as a table."""
    conformed = conform_sheet(sheet_rows)
    conformed.write.mode("overwrite").parquet(out)
    return spark.read.schema(conformed.schema).parquet(out).select(*SHEET_COLUMNS)


EXPORT_COLUMNS = ("source", "row_no", "table_info", "company_code", "date_key", "year_month", "sale_type", "currency_desc", "net_amount", "real_amount")


def load_export_files(spark: SparkSession, files: str, out: str) -> DataFrame:
    """The ledger text files and workbooks under ``files`` written as one typed table.

    ``out`` receives the folders ``ledger`` and ``sheet`` with the rows, and
    ``quarantine`` with the ledger values that did not parse. Each file is read
    by one task, since quoted values may hold line breaks.
    """
    ledger = ingest_ledger_file(spark, read_ledger_export(spark, files), f"{out}/ledger", f"{out}/quarantine")
    sheet = ingest_sheet_workbooks(spark, read_sheet_workbooks(spark, files), f"{out}/sheet")
    parts = [rows.withColumn("source", F.lit(source)) for source, rows in (("ledger", ledger), ("sheet", sheet))]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select(*EXPORT_COLUMNS)
