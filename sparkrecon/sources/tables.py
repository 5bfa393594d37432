"""Reading the reconciliation tables from a folder of Parquet files.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``. Readers
are lazy: column pruning and filters reach the scan when the plans run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source systems and their tables.
INVOICE_TABLES = {"main": "invoice_lines", "subsidiary": "subsidiary_lines"}
FACT_TABLES = (
    "invoice_lines",
    "subsidiary_lines",
    "ledger_rows",
    "sheet_rows",
    "published_sales",
    "published_export",
)
# Key column of each fact table.
TABLE_KEYS = {
    "invoice_lines": "line_id",
    "subsidiary_lines": "line_id",
    "ledger_rows": "row_no",
    "sheet_rows": "row_no",
    "published_sales": "fact_id",
    "published_export": "fact_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder as a lazy DataFrame."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
