"""The published monthly export table rebuilt from the four source systems.

Amounts follow the monthly native check, kept apart by currency, so the rebuilt
table agrees with the check's recomputed totals. Labels are coded after lines
have been summed by label.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jalali import year_month
from ..functions.numbers import WIDE_MONEY, round_half_away, signed_by_type, truncate_amount
from ..functions.text import currency_code
from ..operators.rates import attach_rates, checked_rates
from ..sources.ledger import export_ledger, parse_ledger
from ..sources.sheet import conform_sheet, export_sheet
from ..sql_fragments import RATES_CHECKED, code_of, strip
from .monthly_native import comparison_sql, main_lines, main_partials, subsidiary_lines_of, subsidiary_partials

RIAL_CODE = "108"
COLUMNS = ["year_month", "company_code", "currency_code", "real_amount", "dollar_rate"]


def rebuilt_export(
    invoice_lines: DataFrame, subsidiary_lines: DataFrame, ledger_rows: DataFrame, sheet_rows: DataFrame, usd_rates: DataFrame, start: int = 140400
) -> DataFrame:
    """Native export amount and USD rate per month, company and currency code.

    Main-system labels that map to no currency count as rials; other sources'
    give a NULL code of its own. A missing rate stays NULL, and conflicting
    rates stop the job.
    """
    main = main_partials(main_lines(invoice_lines, start)).select(
        "company_code",
        "year_month",
        currency_code("currency_desc", trim=True, default=RIAL_CODE).alias("currency_code"),
        signed_by_type(truncate_amount("amount"), "invoice_type").alias("amount"),
    )
    subsidiary = subsidiary_partials(subsidiary_lines_of(subsidiary_lines, start)).select(
        "company_code", year_month("date_key").alias("year_month"), currency_code("currency_desc").alias("currency_code"), round_half_away("amount").alias("amount")
    )
    parts = [main, subsidiary]
    for rows in (export_ledger(parse_ledger(ledger_rows)), export_sheet(conform_sheet(sheet_rows))):
        kept = rows.where((F.col("year_month") >= start) & F.col("company_code").isNotNull())
        by_label = kept.groupBy("company_code", "year_month", "currency_desc").agg(F.sum("real_amount").alias("amount"))
        parts.append(by_label.select("company_code", "year_month", currency_code("currency_desc").alias("currency_code"), "amount"))
    stacked = reduce(DataFrame.unionByName, [p.withColumn("amount", F.col("amount").cast(WIDE_MONEY)) for p in parts])
    totals = stacked.groupBy("year_month", "company_code", "currency_code").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(WIDE_MONEY).alias("real_amount")
    )
    return attach_rates(totals, checked_rates(usd_rates)).withColumnRenamed("usd_rate", "dollar_rate").select(*COLUMNS)


# The same table as a DuckDB statement; the tests compare the job with it.
REBUILT_EXPORT_SQL = comparison_sql() + f""",
{RATES_CHECKED.strip()},
parts AS (
  SELECT company_code, year_month, coalesce({code_of(strip('currency_desc'))}, '{RIAL_CODE}') AS currency_code,
         CAST(CASE invoice_type WHEN 2 THEN trunc(amount) WHEN 3 THEN -trunc(amount) ELSE 0 END AS DECIMAL(38,4)) AS amount FROM main_parts
  UNION ALL SELECT company_code, date_key // 100, {code_of('currency_desc')}, CAST(amount AS DECIMAL(38,4)) FROM sub_days
  UNION ALL SELECT company_code, year_month, {code_of('currency_desc')}, real_amount FROM ledger_typed
            WHERE table_info = 'JameMali' AND company_code IS NOT NULL AND year_month >= 140400
  UNION ALL SELECT company_code, year_month, {code_of('currency_desc')}, real_amount FROM sheet_typed
            WHERE sale_type = 2 AND company_code IS NOT NULL AND year_month >= 140400
),
totals AS (
  SELECT year_month, company_code, currency_code, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS real_amount
  FROM parts GROUP BY year_month, company_code, currency_code
)
SELECT year_month, company_code, currency_code, real_amount, usd_rate AS dollar_rate FROM totals LEFT JOIN rates USING (year_month, currency_code)"""
