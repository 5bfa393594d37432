"""Monthly check in native currency (the daily flagship check).

Per company and Jalali month, the published export amount is compared with the
sum of four recomputed sources. Currencies are added unconverted on purpose;
the USD check converts them. Each source is reduced to (company, month) before
anything is joined, so the only wide operations are the per-source partial
aggregations and one small alignment shuffle; the published side joins an
already aggregated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jalali import as_date, to_jalali_key, year_month
from ..functions.numbers import WIDE_MONEY, round_half_away, signed_by_type, truncate_amount
from ..functions.text import native_amount
from ..operators.relational import align_sources, direction, flag_anomalies
from ..sources.invoices import from_period
from ..sources.ledger import export_ledger, parse_ledger
from ..sources.sheet import conform_sheet, export_sheet

KEYS = ["company_code", "year_month"]
SOURCE_COLUMNS = ["sheet_amount", "ledger_amount", "main_amount", "subsidiary_amount"]
HISTORY_COLUMNS = [
    "company_code",
    "year_month",
    "sheet_amount",
    "ledger_amount",
    "main_amount",
    "subsidiary_amount",
    "source_total",
    "published_total",
    "difference",
    "run_date",
]


def main_lines(invoice_lines: DataFrame, start: int) -> DataFrame:
    """Main-system export lines of the period with a company."""
    return from_period(invoice_lines, start).where(
        (F.col("sale_type") == 2) & F.col("company_code").isNotNull()
    )


def main_partials(lines: DataFrame) -> DataFrame:
    """Native amount summed per company, month, raw label and invoice type.

    The label is a grouping key, so whether a group is in rials is decided once
    per group: net and real amounts are summed and the native one is picked
    afterwards, with no per-line text test.
    """
    sums = lines.groupBy(
        "company_code", year_month("date_key").alias("year_month"), "currency_desc", "invoice_type"
    ).agg(F.sum("net_amount").alias("_net"), F.sum("real_amount").alias("_real"))
    return sums.select(
        "company_code", "year_month", "currency_desc", "invoice_type",
        native_amount("currency_desc", "_net", "_real").alias("amount"),
    )


def main_monthly(partials: DataFrame) -> DataFrame:
    """Each label-and-type total truncated toward zero, then sales minus returns per month."""
    whole = F.coalesce(truncate_amount("amount"), F.lit(0))
    return partials.groupBy(*KEYS).agg(
        F.sum(signed_by_type(whole, "invoice_type")).cast(WIDE_MONEY).alias("amount")
    )


def subsidiary_lines_of(subsidiary_lines: DataFrame, start: int) -> DataFrame:
    """Subsidiary lines of the period with a company, of any sale type."""
    return from_period(subsidiary_lines, start).where(F.col("company_code").isNotNull())


def subsidiary_partials(lines: DataFrame) -> DataFrame:
    """Signed real amount per company, day and raw label."""
    return lines.groupBy("company_code", "date_key", "currency_desc").agg(
        F.sum(signed_by_type("real_amount", "invoice_type")).alias("amount")
    )


def subsidiary_monthly(partials: DataFrame) -> DataFrame:
    """Day totals rounded half away to whole units, then summed to the month."""
    return partials.groupBy("company_code", year_month("date_key").alias("year_month")).agg(
        F.sum(round_half_away("amount", 0)).cast(WIDE_MONEY).alias("amount")
    )


def ledger_monthly(ledger_rows: DataFrame, start: int) -> DataFrame:
    """Export-origin ledger real amounts per company and month (returns are negative rows)."""
    rows = export_ledger(parse_ledger(ledger_rows)).where(
        (F.col("year_month") >= start) & F.col("company_code").isNotNull()
    )
    return rows.groupBy(*KEYS).agg(F.sum("real_amount").cast(WIDE_MONEY).alias("amount"))


def sheet_monthly(sheet_rows: DataFrame, start: int) -> DataFrame:
    """Export-flagged workbook real amounts per company and month."""
    rows = export_sheet(conform_sheet(sheet_rows)).where(
        (F.col("year_month") >= start) & F.col("company_code").isNotNull()
    )
    return rows.groupBy(*KEYS).agg(F.sum("real_amount").cast(WIDE_MONEY).alias("amount"))


def published_monthly(published_export: DataFrame, start: int) -> DataFrame:
    """Published export real amounts per company and month."""
    rows = published_export.where(
        (F.col("year_month") >= start) & F.col("company_code").isNotNull()
    )
    return rows.groupBy(*KEYS).agg(
        F.coalesce(F.sum("real_amount"), F.lit(0)).cast(WIDE_MONEY).alias("published_total")
    )


def align_monthly_sources(main: DataFrame, subsidiary: DataFrame, ledger: DataFrame, sheet: DataFrame) -> DataFrame:
    """The four monthly source totals side by side, absent sources 0, with their sum."""
    aligned = align_sources(
        {"sheet_amount": sheet, "ledger_amount": ledger, "main_amount": main, "subsidiary_amount": subsidiary},
        KEYS,
    )
    total = sum((F.col(c) for c in SOURCE_COLUMNS[1:]), F.col(SOURCE_COLUMNS[0]))
    return aligned.withColumn("source_total", total.cast(WIDE_MONEY))


def source_share_monthly(
    invoice_lines: DataFrame,
    subsidiary_lines: DataFrame,
    ledger_rows: DataFrame,
    sheet_rows: DataFrame,
    start: int = 140400,
) -> DataFrame:
    """Each source's share of the recomputed native total per company and month.

    Shares are signed ratios (returns can make a source negative) and NULL when
    the total is 0; ``dominant_source`` is the source with the largest absolute
    amount (ties go to the first of main, subsidiary, ledger, sheet).
    """
    aligned = align_monthly_sources(
        main_monthly(main_partials(main_lines(invoice_lines, start))),
        subsidiary_monthly(subsidiary_partials(subsidiary_lines_of(subsidiary_lines, start))),
        ledger_monthly(ledger_rows, start),
        sheet_monthly(sheet_rows, start),
    )
    names = ["main", "subsidiary", "ledger", "sheet"]
    total = F.col("source_total")

    def share(name: str):
        return F.when(total != 0, F.col(f"{name}_amount").cast("double") / total.cast("double"))

    biggest = F.greatest(*[F.abs(F.col(f"{n}_amount")) for n in names])
    dominant = F.coalesce(*[F.when(F.abs(F.col(f"{n}_amount")) == biggest, F.lit(n)) for n in names])
    return aligned.select(
        *KEYS, "source_total", *[share(n).alias(f"{n}_share") for n in names], dominant.alias("dominant_source")
    )


def compare_monthly(
    main: DataFrame,
    subsidiary: DataFrame,
    ledger: DataFrame,
    sheet: DataFrame,
    published: DataFrame,
) -> DataFrame:
    """Align the four monthly source totals and join the published totals (inner)."""
    return (
        align_monthly_sources(main, subsidiary, ledger, sheet)
        .join(published, KEYS, "inner")
        .withColumn("difference", (F.col("published_total") - F.col("source_total")).cast(WIDE_MONEY))
        .select(*HISTORY_COLUMNS[:-1])
    )


def monthly_native_comparison(
    invoice_lines: DataFrame,
    subsidiary_lines: DataFrame,
    ledger_rows: DataFrame,
    sheet_rows: DataFrame,
    published_export: DataFrame,
    start: int = 140400,
) -> DataFrame:
    """Every compared company-month with its per-source amounts and the signed difference."""
    return compare_monthly(
        main_monthly(main_partials(main_lines(invoice_lines, start))),
        subsidiary_monthly(subsidiary_partials(subsidiary_lines_of(subsidiary_lines, start))),
        ledger_monthly(ledger_rows, start),
        sheet_monthly(sheet_rows, start),
        published_monthly(published_export, start),
    )


def stamp_run_date(df: DataFrame, run_date) -> DataFrame:
    """Add the run's Jalali day (a ``YYYYMMDD`` key, or the run's Gregorian date) to every row."""
    key = to_jalali_key(as_date(run_date)) if not isinstance(run_date, int) else run_date
    return df.withColumn("run_date", F.lit(key).cast("int"))


def monthly_native_anomalies(comparison: DataFrame, run_date: int, threshold=100) -> DataFrame:
    """Over-reported company-months (difference strictly above the threshold), stamped."""
    return stamp_run_date(flag_anomalies(comparison, "difference", threshold), run_date).select(
        *HISTORY_COLUMNS
    )


def with_direction(comparison: DataFrame) -> DataFrame:
    """The comparison with 'over', 'under' or 'equal' for each row."""
    return comparison.withColumn("direction", direction("difference"))


# Reference SQL (DuckDB) for the comparison, used by the tests as an oracle.
def comparison_sql(start: int = 140400) -> str:
    from ..sql_fragments import LEDGER_TYPED, RIAL, SHEET_TYPED

    return f"""
WITH {LEDGER_TYPED.strip()},
{SHEET_TYPED.strip()},
main_parts AS (
  SELECT company_code, date_key // 100 AS year_month, currency_desc, invoice_type,
         sum(CASE WHEN currency_desc IS NULL OR contains(currency_desc, {RIAL})
                  THEN net_amount ELSE real_amount END) AS amount
  FROM invoice_lines
  WHERE sale_type = 2 AND company_code IS NOT NULL AND date_key // 100 >= {start}
  GROUP BY company_code, date_key // 100, currency_desc, invoice_type
),
main AS (
  SELECT company_code, year_month,
         sum(CASE invoice_type WHEN 2 THEN coalesce(trunc(amount), 0)
                               WHEN 3 THEN -coalesce(trunc(amount), 0) ELSE 0 END) AS amount
  FROM main_parts GROUP BY company_code, year_month
),
sub_days AS (
  SELECT company_code, date_key, currency_desc,
         round(sum(CASE invoice_type WHEN 2 THEN coalesce(real_amount, 0)
                                     WHEN 3 THEN -coalesce(real_amount, 0) ELSE 0 END), 0) AS amount
  FROM subsidiary_lines
  WHERE company_code IS NOT NULL AND date_key // 100 >= {start}
  GROUP BY company_code, date_key, currency_desc
),
sub AS (
  SELECT company_code, date_key // 100 AS year_month, sum(amount) AS amount
  FROM sub_days GROUP BY company_code, date_key // 100
),
ledger AS (
  SELECT company_code, year_month, sum(real_amount) AS amount FROM ledger_typed
  WHERE table_info = 'JameMali' AND company_code IS NOT NULL AND year_month >= {start}
  GROUP BY company_code, year_month
),
sheet AS (
  SELECT company_code, year_month, sum(real_amount) AS amount FROM sheet_typed
  WHERE sale_type = 2 AND company_code IS NOT NULL AND year_month >= {start}
  GROUP BY company_code, year_month
),
pub AS (
  SELECT company_code, year_month, coalesce(sum(real_amount), 0) AS published_total
  FROM published_export WHERE company_code IS NOT NULL AND year_month >= {start}
  GROUP BY company_code, year_month
),
keys AS (
  SELECT company_code, year_month FROM main UNION SELECT company_code, year_month FROM sub
  UNION SELECT company_code, year_month FROM ledger UNION SELECT company_code, year_month FROM sheet
),
aligned AS (
  SELECT k.company_code, k.year_month,
         coalesce(sh.amount, 0) AS sheet_amount, coalesce(l.amount, 0) AS ledger_amount,
         coalesce(m.amount, 0) AS main_amount, coalesce(s.amount, 0) AS subsidiary_amount
  FROM keys k
  LEFT JOIN main m USING (company_code, year_month)
  LEFT JOIN sub s USING (company_code, year_month)
  LEFT JOIN ledger l USING (company_code, year_month)
  LEFT JOIN sheet sh USING (company_code, year_month)
),
comparison AS (
  SELECT a.company_code, a.year_month,
         CAST(sheet_amount AS DECIMAL(38,4)) AS sheet_amount,
         CAST(ledger_amount AS DECIMAL(38,4)) AS ledger_amount,
         CAST(main_amount AS DECIMAL(38,4)) AS main_amount,
         CAST(subsidiary_amount AS DECIMAL(38,4)) AS subsidiary_amount,
         CAST(sheet_amount + ledger_amount + main_amount + subsidiary_amount AS DECIMAL(38,4)) AS source_total,
         CAST(p.published_total AS DECIMAL(38,4)) AS published_total,
         CAST(p.published_total - (sheet_amount + ledger_amount + main_amount + subsidiary_amount)
              AS DECIMAL(38,4)) AS difference
  FROM aligned a JOIN pub p USING (company_code, year_month)
)"""


def _reconcile_sql() -> str:
    from ..sql_fragments import RUN_DATE

    return comparison_sql() + f"""
SELECT *, CAST({RUN_DATE} AS INTEGER) AS run_date FROM comparison WHERE difference > 100"""


def _source_share_sql() -> str:
    names = ["main", "subsidiary", "ledger", "sheet"]
    shares = ", ".join(
        f"CASE WHEN t <> 0 THEN CAST({n} AS DOUBLE) / CAST(t AS DOUBLE) END AS {n}_share" for n in names
    )
    big = "greatest(" + ", ".join(f"abs({n})" for n in names) + ")"
    dominant = "CASE " + " ".join(f"WHEN abs({n}) = {big} THEN '{n}'" for n in names) + " END"
    return comparison_sql().replace("comparison AS (", "unused AS (") + f""",
typed AS (
  SELECT company_code, year_month,
         CAST(main_amount AS DECIMAL(38,4)) AS main, CAST(subsidiary_amount AS DECIMAL(38,4)) AS subsidiary,
         CAST(ledger_amount AS DECIMAL(38,4)) AS ledger, CAST(sheet_amount AS DECIMAL(38,4)) AS sheet,
         CAST(sheet_amount + ledger_amount + main_amount + subsidiary_amount AS DECIMAL(38,4)) AS t
  FROM aligned
)
SELECT company_code, year_month, t AS source_total, {shares}, {dominant} AS dominant_source FROM typed"""


def _all_differences_sql() -> str:
    return comparison_sql() + """
SELECT *, CASE WHEN difference > 0 THEN 'over' WHEN difference < 0 THEN 'under' ELSE 'equal' END AS direction
FROM comparison"""


RECONCILE_MONTHLY_NATIVE_SQL = _reconcile_sql()
MONTHLY_NATIVE_ALL_DIFFERENCES_SQL = _all_differences_sql()
SOURCE_SHARE_MONTHLY_SQL = _source_share_sql()
