"""Drill-down from flagged company-months to the source rows behind them.

Investigating an over-reported month starts from the rows each source
contributed. The flagged pairs of the newest stored run are few (bounded by
companies times months), so they are matched to the source rows with a
semi join that Spark broadcasts by size; the line tables are scanned once
each, with the period filter pushed to the scan, and never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jalali import year_month
from ..functions.numbers import WIDE_MONEY, signed_by_type
from ..functions.text import native_amount
from ..operators.relational import latest_run_rows
from ..sources.invoices import from_period
from ..sources.ledger import export_ledger, parse_ledger
from ..sources.sheet import conform_sheet, export_sheet

PAIR = ["company_code", "year_month"]
COLUMNS = ["source", "company_code", "year_month", "row_key", "date_key", "invoice_type", "currency_desc", "amount"]


def flagged_month_lines(
    history: DataFrame,
    invoice_lines: DataFrame,
    subsidiary_lines: DataFrame,
    ledger_rows: DataFrame,
    sheet_rows: DataFrame,
    start: int = 140400,
) -> DataFrame:
    """Every source row of the native check that falls in a company-month flagged by the newest run.

    ``amount`` is what the row adds to its source's monthly total before the
    per-group rounding: signed native amount for the main system, signed real
    amount for the subsidiary, real amount for the ledger and the workbook.
    """
    pairs = latest_run_rows(history).where(F.col("year_month") >= start).select(*PAIR).distinct()
    main = from_period(invoice_lines, start).where(F.col("sale_type") == 2).select(
        F.lit("main").alias("source"), "company_code", year_month("date_key").alias("year_month"),
        F.col("line_id").alias("row_key"), "date_key", "invoice_type", "currency_desc",
        signed_by_type(native_amount("currency_desc", "net_amount", "real_amount"), "invoice_type").alias("amount"),
    )
    sub = from_period(subsidiary_lines, start).select(
        F.lit("subsidiary").alias("source"), "company_code", year_month("date_key").alias("year_month"),
        F.col("line_id").alias("row_key"), "date_key", "invoice_type", "currency_desc",
        signed_by_type("real_amount", "invoice_type").alias("amount"),
    )
    files = [
        df.where(F.col("year_month") >= start).select(
            F.lit(name).alias("source"), "company_code", "year_month", F.col("row_no").alias("row_key"),
            "date_key", F.lit(None).cast("int").alias("invoice_type"), "currency_desc",
            F.coalesce("real_amount", F.lit(0)).alias("amount"),
        )
        for name, df in (
            ("ledger", export_ledger(parse_ledger(ledger_rows))),
            ("sheet", export_sheet(conform_sheet(sheet_rows))),
        )
    ]
    rows = reduce(DataFrame.unionByName, [main, sub, *files]).withColumn("amount", F.col("amount").cast(WIDE_MONEY))
    return rows.join(pairs, PAIR, "left_semi").select(*COLUMNS)


def _sql() -> str:
    from ..sql_fragments import LEDGER_TYPED, RIAL, SHEET_TYPED

    native = f"coalesce(CASE WHEN currency_desc IS NULL OR contains(currency_desc, {RIAL}) THEN net_amount ELSE real_amount END, 0)"
    return f"""
WITH {LEDGER_TYPED.strip()},
{SHEET_TYPED.strip()},
pairs AS (SELECT DISTINCT company_code, year_month FROM anomaly_history
          WHERE run_date = (SELECT max(run_date) FROM anomaly_history) AND year_month >= 140400),
rows AS (
  SELECT 'main' AS source, company_code, date_key // 100 AS year_month, line_id AS row_key, date_key, invoice_type, currency_desc,
         CAST(CASE invoice_type WHEN 2 THEN {native} WHEN 3 THEN -{native} ELSE 0 END AS DECIMAL(38,4)) AS amount
  FROM invoice_lines WHERE sale_type = 2 AND date_key // 100 >= 140400
  UNION ALL
  SELECT 'subsidiary', company_code, date_key // 100, line_id, date_key, invoice_type, currency_desc,
         CAST(CASE invoice_type WHEN 2 THEN coalesce(real_amount, 0) WHEN 3 THEN -coalesce(real_amount, 0) ELSE 0 END AS DECIMAL(38,4))
  FROM subsidiary_lines WHERE date_key // 100 >= 140400
  UNION ALL
  SELECT 'ledger', company_code, year_month, row_no, date_key, NULL, currency_desc, CAST(coalesce(real_amount, 0) AS DECIMAL(38,4))
  FROM ledger_typed WHERE table_info = 'JameMali' AND year_month >= 140400
  UNION ALL
  SELECT 'sheet', company_code, year_month, row_no, date_key, NULL, currency_desc, CAST(coalesce(real_amount, 0) AS DECIMAL(38,4))
  FROM sheet_typed WHERE sale_type = 2 AND year_month >= 140400
)
SELECT r.* FROM rows r JOIN pairs p USING (company_code, year_month)"""


FLAGGED_MONTH_LINES_SQL = _sql()
