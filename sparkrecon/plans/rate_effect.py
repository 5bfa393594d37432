"""How much of the USD check's over-reporting comes from months without a rate.

The check values rows without a rate at nothing, which makes the sources look
smaller than the published figures. Here such rows get the rate that their
currency last had, by carrying rates forward over the months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jalali import year_month
from ..functions.numbers import WIDE_USD, signed_by_type
from ..functions.text import currency_code
from ..operators.rates import checked_rates
from ..sources.invoices import from_period
from ..sources.ledger import LEDGER_ORIGIN, export_ledger, parse_ledger
from ..sources.sheet import conform_sheet, export_sheet
from ..sql_fragments import code_of, strip
from .usd import EXACT, KEYS, _sum_value, _usd_comparison_sql

RATE_KEYS = ["year_month", "currency_code"]


def usd_check_rate_effect(
    comparison: DataFrame, invoice_lines: DataFrame, ledger_rows: DataFrame, sheet_rows: DataFrame, usd_rates: DataFrame, start: int = 140300, threshold=10
) -> DataFrame:
    """Per company-month of the USD check with unrated rows: their number and value, and the difference without them.

    ``comparison`` is the USD comparison, unrounded. A row is unrated if its
    label has a code but the rate table has no row for its month. Rows of
    currencies without any earlier rate add nothing.
    """
    rates = checked_rates(usd_rates)
    unrated = _coded_sums(invoice_lines, ledger_rows, sheet_rows, start).join(rates, RATE_KEYS, "left_anti")
    carried = carried_rates(unrated.select(*RATE_KEYS).distinct(), rates)
    value = F.coalesce(_sum_value(), F.lit(0))
    by_month = unrated.join(carried, RATE_KEYS).groupBy(*KEYS).agg(
        F.sum("rows").cast("bigint").alias("unrated_rows"),
        F.min("rate_month").alias("oldest_rate_month"),
        F.sum(value).cast(EXACT).alias("unrated_usd"),
    )
    restated = (F.col("difference") - F.col("unrated_usd")).cast(EXACT)
    rounded = lambda c: F.round(c, 6).cast(WIDE_USD)
    return comparison.select(*KEYS, "difference").join(by_month, KEYS).select(
        *KEYS,
        "unrated_rows",
        "oldest_rate_month",
        rounded(F.col("unrated_usd")).alias("unrated_usd"),
        rounded(F.col("difference")).alias("difference"),
        rounded(restated).alias("restated_difference"),
        (restated > threshold).alias("still_over"),
    )


def carried_rates(wanted: DataFrame, rates: DataFrame) -> DataFrame:
    """Each wanted (year_month, currency_code) with ``usd_rate`` of the latest month up to it that has one, and that ``rate_month``.

    Both tables are merged in order of month, currency by currency; they have one row per month at most.
    """
    known = rates.where("usd_rate IS NOT NULL").select(*RATE_KEYS, "usd_rate", F.col("year_month").alias("rate_month"))
    merged = wanted.select(*RATE_KEYS, F.lit(True).alias("wanted")).unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy("currency_code").orderBy("year_month", F.col("wanted").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    latest = [F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("usd_rate", "rate_month")]
    return merged.select(*RATE_KEYS, "wanted", *latest).where("wanted").drop("wanted")


def _coded_sums(invoice_lines: DataFrame, ledger_rows: DataFrame, sheet_rows: DataFrame, start: int) -> DataFrame:
    """Signed sums of the rows that the USD check converts, by company, month and currency code; labels are coded after summing."""
    main = from_period(invoice_lines, start).where("real_amount IS NOT NULL").withColumn("year_month", year_month("date_key"))
    parts = [
        (main, signed_by_type("real_amount", "invoice_type"), True),
        (export_ledger(parse_ledger(ledger_rows)), F.col("real_amount"), False),
        (export_sheet(conform_sheet(sheet_rows)), F.col("real_amount"), False),
    ]
    sums = [
        rows.where(F.col("company_code").isNotNull() & (F.col("year_month") >= start))
        .groupBy(*KEYS, "currency_desc")
        .agg(F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)").alias("real_amount"), F.count(F.lit(1)).alias("rows"))
        .select(*KEYS, currency_code("currency_desc", trim=trim).alias("currency_code"), "real_amount", "rows")
        for rows, amount, trim in parts
    ]
    return reduce(DataFrame.unionByName, sums).where("currency_code IS NOT NULL")


# The same answers as DuckDB statements; the tests compare the jobs with them.
_UNRATED = """
  SELECT company_code, year_month, {code} AS code, {sign} * coalesce(real_amount, 0) AS amount
  FROM {table} WHERE company_code IS NOT NULL AND year_month >= 140300 AND {kept}"""


USD_CHECK_RATE_EFFECT_SQL = f"""{_usd_comparison_sql()},
rows_used AS ({_UNRATED.format(code=code_of(strip("currency_desc")), sign="CASE invoice_type WHEN 2 THEN 1 WHEN 3 THEN -1 ELSE 0 END",
                               table="(SELECT *, date_key // 100 AS year_month FROM invoice_lines)", kept="real_amount IS NOT NULL")}
  UNION ALL {_UNRATED.format(code=code_of("currency_desc"), sign=1, table="ledger_typed", kept=f"table_info = '{LEDGER_ORIGIN}'")}
  UNION ALL {_UNRATED.format(code=code_of("currency_desc"), sign=1, table="sheet_typed", kept="sale_type = 2")}
),
unrated AS (SELECT * FROM rows_used r WHERE code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM usd_rates u WHERE u.year_month = r.year_month AND u.currency_code = r.code)),
valued AS (
  SELECT r.company_code, r.year_month, count(*) AS unrated_rows, min(u.year_month) AS oldest_rate_month,
         coalesce(sum(CAST(r.amount AS DECIMAL(24,4)) * CAST(u.usd_rate AS DECIMAL(14,10))), 0) AS unrated_usd
  FROM unrated r ASOF LEFT JOIN (SELECT * FROM rates WHERE usd_rate IS NOT NULL) u ON r.code = u.currency_code AND r.year_month >= u.year_month
  GROUP BY r.company_code, r.year_month
)
SELECT company_code, year_month, unrated_rows, oldest_rate_month, CAST(round(unrated_usd, 6) AS DECIMAL(38,6)) AS unrated_usd,
       CAST(round(difference, 6) AS DECIMAL(38,6)) AS difference,
       CAST(round(difference - unrated_usd, 6) AS DECIMAL(38,6)) AS restated_difference, difference - unrated_usd > 10 AS still_over
FROM comparison JOIN valued USING (company_code, year_month)"""
