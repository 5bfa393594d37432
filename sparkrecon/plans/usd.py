"""Checks and reports in US dollars, converted with monthly parity rates.

Rates are a small fixed table: one checked row per (month, currency) joined to
each line by key, which Spark broadcasts by size. Products of amounts and
rates are exact decimals with 14 places; results round half away at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jalali import previous_month, year_month
from ..functions.numbers import WIDE_MONEY, WIDE_USD, signed_by_type
from ..functions.text import currency_code
from ..operators.rates import attach_rates, checked_rates, usd_value
from ..operators.relational import align_sources, bounded_broadcast, direction, flag_anomalies
from ..sources.invoices import from_period
from ..sources.ledger import export_ledger, parse_ledger
from ..sources.sheet import conform_sheet, export_sheet

KEYS = ["company_code", "year_month"]
EXACT = "decimal(38,14)"


def _coded(df: DataFrame, trim: bool) -> DataFrame:
    return df.withColumn("currency_code", currency_code("currency_desc", trim=trim))


def _label_sums(df: DataFrame, keys: list[str], extra: list | None = None) -> DataFrame:
    """Real amounts summed per ``keys`` and raw label before any per-label work.

    A rate is fixed per (month, currency), and the arithmetic is exact, so
    converting each label's sum equals converting each line. Trimming and
    coding labels and joining rates then run on one row per label instead of
    one per line; the line scan only feeds a partial aggregation.
    """
    return df.groupBy(*keys, "currency_desc", *(extra or [])).agg(
        F.sum("real_amount").alias("real_amount"), F.count(F.lit(1)).alias("_lines")
    )


def _sum_value(amount: str = "real_amount", rate: str = "usd_rate"):
    """Exact product of a summed amount and a rate, with all 14 decimals.

    One decimal product would leave room for sums below 10^18 only. Whole
    millions and the rest are therefore multiplied on their own: a rate times a
    million has 4 decimals. Sums may reach 10^24 and products 10^23.
    """
    rate = F.col(rate).cast("decimal(15,10)")
    millions = F.call_function("div", F.col(amount), F.lit(1_000_000)).cast("decimal(20,0)")
    rest = (F.col(amount) % F.lit(1_000_000)).cast("decimal(10,4)")
    high = millions * (rate * F.lit(1_000_000)).cast("decimal(16,4)")
    return (high.cast("decimal(37,14)") + (rest * rate).cast("decimal(37,14)")).cast(EXACT)


def usd_comparison(
    invoice_lines: DataFrame,
    ledger_rows: DataFrame,
    sheet_rows: DataFrame,
    published_export: DataFrame,
    usd_rates: DataFrame,
    start: int = 140300,
) -> DataFrame:
    """Per company and month: USD value of main, ledger and sheet against published (inner match).

    Amounts are exact; a missing rate adds 0. Returns unrounded measures.
    """
    rates = checked_rates(usd_rates)
    keep = F.col("company_code").isNotNull()
    main_lines = from_period(invoice_lines, start).where(keep & F.col("real_amount").isNotNull())
    main = _coded(
        _label_sums(main_lines.withColumn("year_month", year_month("date_key")), KEYS, ["invoice_type"]), trim=True
    )
    ledger_rows_kept = export_ledger(parse_ledger(ledger_rows)).where(keep & (F.col("year_month") >= start))
    sheet_rows_kept = export_sheet(conform_sheet(sheet_rows)).where(keep & (F.col("year_month") >= start))
    ledger = _coded(_label_sums(ledger_rows_kept, KEYS), False)
    sheet = _coded(_label_sums(sheet_rows_kept, KEYS), False)

    def total(df: DataFrame, signed: bool) -> DataFrame:
        value = F.coalesce(_sum_value(), F.lit(0))
        if signed:
            value = signed_by_type(value, "invoice_type")
        return attach_rates(df, rates, "left").groupBy(*KEYS).agg(F.sum(value).cast(EXACT).alias("amount"))

    aligned = align_sources(
        {"sheet_amount": total(sheet, False), "ledger_amount": total(ledger, False), "main_amount": total(main, True)},
        KEYS,
        dtype=EXACT,
    )
    published = (
        published_export.where(keep & (F.col("year_month") >= start))
        .groupBy(*KEYS)
        .agg(F.coalesce(F.sum(usd_value("real_amount", "dollar_rate")), F.lit(0)).cast(EXACT).alias("published_total"))
    )
    return (
        aligned.withColumn(
            "source_total", (F.col("sheet_amount") + F.col("ledger_amount") + F.col("main_amount")).cast(EXACT)
        )
        .join(published, KEYS, "inner")
        .withColumn("difference", (F.col("published_total") - F.col("source_total")).cast(EXACT))
    )


USD_COLUMNS = ["sheet_amount", "ledger_amount", "main_amount", "source_total", "published_total", "difference"]


def round_usd(df: DataFrame) -> DataFrame:
    """Output measures rounded half away to 6 decimals."""
    return df.select(*KEYS, *[F.round(c, 6).cast(WIDE_USD).alias(c) for c in USD_COLUMNS])


def reconcile_monthly_usd(comparison: DataFrame, threshold=10) -> DataFrame:
    """Company-months whose exact USD difference is strictly above the threshold."""
    return round_usd(flag_anomalies(comparison, "difference", threshold))


def usd_all_differences(comparison: DataFrame) -> DataFrame:
    return round_usd(comparison).withColumn("direction", direction("difference"))


def _matched_sales(invoice_lines: DataFrame, usd_rates: DataFrame, after: int | None = None) -> DataFrame:
    """Export label sums (sale type 2) per month with a rate for their month and untrimmed label.

    Labels without a code and months without a rate drop. With ``after``, sums
    are split by whether the day is strictly later.
    """
    lines = invoice_lines.where(F.col("sale_type") == 2).withColumn("year_month", year_month("date_key"))
    extra = [] if after is None else [(F.col("date_key") > after).alias("_after")]
    sums = _coded(_label_sums(lines, ["year_month"], extra), trim=False)
    return attach_rates(sums, checked_rates(usd_rates), "inner")


def usd_sales_total(invoice_lines: DataFrame, usd_rates: DataFrame, after: int = 14040101) -> DataFrame:
    """Export sales in USD over all time and strictly after a day; one row."""
    value = _sum_value()
    sales = _matched_sales(invoice_lines, usd_rates, after)
    return sales.agg(
        F.round(F.coalesce(F.sum(value), F.lit(0)), 4).cast("decimal(38,4)").alias("total_usd"),
        F.round(F.coalesce(F.sum(F.when(F.col("_after"), value)), F.lit(0)), 4)
        .cast("decimal(38,4)")
        .alias("total_usd_after"),
    )


def usd_sales_by_month(invoice_lines: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """The monthly breakdown of :func:`usd_sales_total`."""
    sales = _matched_sales(invoice_lines, usd_rates)
    return sales.groupBy("year_month").agg(
        F.round(F.coalesce(F.sum(_sum_value()), F.lit(0)), 4).cast("decimal(38,4)").alias("total_usd"),
        F.sum("_lines").cast("long").alias("lines"),
    )


def line_usd_values(invoice_lines: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """Every main line with its code, monthly rate and USD value (NULL without a rate).

    Each distinct raw label is trimmed and coded once; the small label table is
    attached to the lines by a size-checked broadcast join, so no text work
    runs per line.
    """
    labels = bounded_broadcast(_coded(invoice_lines.select("currency_desc").distinct(), trim=True))
    lines = invoice_lines.join(labels, "currency_desc", "left").withColumn("year_month", year_month("date_key"))
    return attach_rates(lines, checked_rates(usd_rates), "left").select(
        "line_id",
        "year_month",
        "currency_code",
        "usd_rate",
        F.round(usd_value("real_amount"), 6).cast(WIDE_USD).alias("usd_value"),
    )


def monthly_usd_sales(invoice_lines: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """Main export net sales in USD per company and month (exact), rated labels only."""
    lines = invoice_lines.where(
        (F.col("sale_type") == 2) & F.col("company_code").isNotNull() & F.col("date_key").isNotNull()
    ).withColumn("year_month", year_month("date_key"))
    sums = _coded(_label_sums(lines, KEYS, ["invoice_type"]), trim=True)
    rated = attach_rates(sums, checked_rates(usd_rates), "inner")
    return rated.groupBy(*KEYS).agg(
        F.sum(signed_by_type(_sum_value(), "invoice_type")).cast(EXACT).alias("usd_exact")
    )


def monthly_export_trend(invoice_lines: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """USD totals per company and month beside the previous calendar month's total.

    The previous month is found by an equi-join on the computed key of the month
    before, so the lookup needs no ordering of a company's months.
    """
    monthly = monthly_usd_sales(invoice_lines, usd_rates).select(
        *KEYS, F.round("usd_exact", 6).cast(WIDE_USD).alias("usd_total")
    )
    prev = monthly.select(
        "company_code", F.col("year_month").alias("prev_month"), F.col("usd_total").alias("prev_usd_total")
    )
    joined = monthly.withColumn("prev_month", previous_month("year_month")).join(
        prev, ["company_code", "prev_month"], "left"
    )
    ratio = F.when(
        F.col("prev_usd_total").isNotNull() & (F.col("prev_usd_total") != 0),
        F.col("usd_total").cast("double") / F.col("prev_usd_total").cast("double") - 1,
    )
    return joined.select(*KEYS, "usd_total", "prev_usd_total", ratio.alias("change_ratio"))


def top_companies_by_usd(invoice_lines: DataFrame, usd_rates: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest companies by yearly USD export sales, per Jalali year.

    Ranking runs over one row per (year, company), a table bounded by the
    number of companies, never over lines.
    """
    monthly = monthly_usd_sales(invoice_lines, usd_rates).select(
        *KEYS, F.round("usd_exact", 6).cast(WIDE_USD).alias("usd_total")
    )
    yearly = monthly.groupBy(F.floor(F.col("year_month") / 100).cast("int").alias("year"), "company_code").agg(
        F.sum("usd_total").cast(WIDE_USD).alias("usd_total")
    )
    w = Window.partitionBy("year").orderBy(F.desc("usd_total"), F.asc("company_code"))
    return (
        yearly.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("year", "rank", "company_code", "usd_total")
    )


def published_export_usd_monthly(published_export: DataFrame, start: int = 140300) -> DataFrame:
    """Published export value in USD per company and month from each row's own rate."""
    rows = published_export.where(F.col("year_month") >= start)
    return rows.groupBy(*KEYS).agg(
        F.round(F.coalesce(F.sum(usd_value("real_amount", "dollar_rate")), F.lit(0)), 6).cast(WIDE_USD).alias("usd_total"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("dollar_rate").isNull(), 1)).alias("rows_without_rate"),
    )


def published_export_rate_gaps(published_export: DataFrame) -> DataFrame:
    """Company-months of the published export holding rows without a dollar rate."""
    missing = F.col("dollar_rate").isNull()
    return (
        published_export.groupBy(*KEYS)
        .agg(
            F.count(F.when(missing, 1)).alias("rows_without_rate"),
            F.coalesce(F.sum(F.when(missing, F.col("real_amount"))), F.lit(0)).cast(WIDE_MONEY).alias("real_without_rate"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("rows_without_rate") > 0)
    )


def rate_gaps(
    invoice_lines: DataFrame, ledger_rows: DataFrame, sheet_rows: DataFrame, usd_rates: DataFrame
) -> DataFrame:
    """(month, currency) pairs used by export lines but absent from the rate table."""
    main = _label_sums(
        invoice_lines.where(F.col("date_key").isNotNull()).withColumn("year_month", year_month("date_key")), ["year_month"]
    )
    ledger = _label_sums(export_ledger(parse_ledger(ledger_rows)).where(F.col("date_key").isNotNull()), ["year_month"])
    sheet = _label_sums(export_sheet(conform_sheet(sheet_rows)).where(F.col("date_key").isNotNull()), ["year_month"])
    used = (
        _coded(main, trim=True)
        .unionByName(_coded(ledger, trim=False))
        .unionByName(_coded(sheet, trim=False))
        .where(F.col("currency_code").isNotNull())
        .groupBy("year_month", "currency_code")
        .agg(
            F.sum("_lines").cast("long").alias("lines"),
            F.coalesce(F.sum("real_amount"), F.lit(0)).cast(WIDE_MONEY).alias("real_total"),
        )
    )
    rated = usd_rates.select("year_month", "currency_code").distinct()
    return used.join(rated, ["year_month", "currency_code"], "left_anti")


def rate_sheet_validation(usd_rates: DataFrame, currency_names: DataFrame) -> DataFrame:
    """Per currency and month of the rate sheet's span: missing, repeated or conflicting rates.

    The calendar runs from the least to the greatest month of the sheet, 12
    months a year; it is expanded per currency, so its size follows the number
    of currencies and years, not the data volume.
    """
    lo, hi = usd_rates.agg(F.min("year_month"), F.max("year_month")).first()
    months = [] if lo is None else [
        y * 100 + m for y in range(lo // 100, hi // 100 + 1) for m in range(1, 13) if lo <= y * 100 + m <= hi
    ]
    grid = currency_names.select(
        "currency_code", F.explode(F.array(*[F.lit(m) for m in months]).cast("array<int>")).alias("year_month")
    )
    stats = usd_rates.groupBy("currency_code", "year_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("usd_rate").alias("rates")
    )
    joined = grid.join(stats, ["currency_code", "year_month"], "left")
    issue = (
        F.when(F.col("rows").isNull(), "missing")
        .when(F.col("rates") > 1, "conflict")
        .when(F.col("rows") > 1, "repeated")
    )
    return joined.select(
        "currency_code", "year_month", issue.alias("issue"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    ).where(F.col("issue").isNotNull())


# Reference SQL (DuckDB), used by the tests as oracles.
def _usd_comparison_sql(start: int = 140300) -> str:
    from ..sql_fragments import ALIASES, LEDGER_TYPED, RATES_CHECKED, SHEET_TYPED, strip

    val = "coalesce(CAST(x.real_amount AS DECIMAL(20,4)) * CAST(r.usd_rate AS DECIMAL(17,10)), 0)"
    return f"""
WITH {LEDGER_TYPED.strip()},
{SHEET_TYPED.strip()},
{RATES_CHECKED.strip()},
main_rows AS (
  SELECT company_code, date_key // 100 AS year_month, invoice_type, real_amount, {strip('currency_desc')} AS label
  FROM invoice_lines WHERE company_code IS NOT NULL AND real_amount IS NOT NULL AND date_key // 100 >= {start}
),
main AS (
  SELECT x.company_code, x.year_month,
         sum(CASE x.invoice_type WHEN 2 THEN {val} WHEN 3 THEN -{val} ELSE 0 END) AS amount
  FROM main_rows x LEFT JOIN {ALIASES} ON aliases.label = x.label
  LEFT JOIN rates r ON r.year_month = x.year_month AND r.currency_code = aliases.code
  GROUP BY x.company_code, x.year_month
),
ledger AS (
  SELECT x.company_code, x.year_month, sum({val}) AS amount
  FROM ledger_typed x LEFT JOIN {ALIASES} ON aliases.label = x.currency_desc
  LEFT JOIN rates r ON r.year_month = x.year_month AND r.currency_code = aliases.code
  WHERE x.table_info = 'JameMali' AND x.company_code IS NOT NULL AND x.year_month >= {start}
  GROUP BY x.company_code, x.year_month
),
sheet AS (
  SELECT x.company_code, x.year_month, sum({val}) AS amount
  FROM sheet_typed x LEFT JOIN {ALIASES} ON aliases.label = x.currency_desc
  LEFT JOIN rates r ON r.year_month = x.year_month AND r.currency_code = aliases.code
  WHERE x.sale_type = 2 AND x.company_code IS NOT NULL AND x.year_month >= {start}
  GROUP BY x.company_code, x.year_month
),
pub AS (
  SELECT company_code, year_month,
         coalesce(sum(CAST(real_amount AS DECIMAL(20,4)) * CAST(dollar_rate AS DECIMAL(17,10))), 0) AS published_total
  FROM published_export WHERE company_code IS NOT NULL AND year_month >= {start}
  GROUP BY company_code, year_month
),
stacked AS (
  SELECT company_code, year_month, amount AS sh, 0 AS le, 0 AS ma FROM sheet
  UNION ALL SELECT company_code, year_month, 0, amount, 0 FROM ledger
  UNION ALL SELECT company_code, year_month, 0, 0, amount FROM main
),
aligned AS (
  SELECT company_code, year_month, sum(sh) AS sheet_amount, sum(le) AS ledger_amount, sum(ma) AS main_amount
  FROM stacked GROUP BY company_code, year_month
),
comparison AS (
  SELECT a.*, sheet_amount + ledger_amount + main_amount AS source_total, p.published_total,
         p.published_total - (sheet_amount + ledger_amount + main_amount) AS difference
  FROM aligned a JOIN pub p USING (company_code, year_month)
)"""


_USD_OUT = ", ".join(
    f"CAST(round({c}, 6) AS DECIMAL(38,6)) AS {c}"
    for c in ["sheet_amount", "ledger_amount", "main_amount", "source_total", "published_total", "difference"]
)

RECONCILE_MONTHLY_USD_SQL = _usd_comparison_sql() + f"""
SELECT company_code, year_month, {_USD_OUT} FROM comparison WHERE difference > 10"""

USD_MONTHLY_ALL_DIFFERENCES_SQL = _usd_comparison_sql() + f"""
SELECT company_code, year_month, {_USD_OUT},
       CASE WHEN round(difference, 6) > 0 THEN 'over' WHEN round(difference, 6) < 0 THEN 'under' ELSE 'equal' END AS direction
FROM comparison"""


def _matched_sql() -> str:
    from ..sql_fragments import ALIASES, RATES_CHECKED

    return f"""
WITH {RATES_CHECKED.strip()},
matched AS (
  SELECT x.date_key, x.date_key // 100 AS year_month,
         CAST(x.real_amount AS DECIMAL(20,4)) * CAST(r.usd_rate AS DECIMAL(17,10)) AS value
  FROM invoice_lines x JOIN {ALIASES} ON aliases.label = x.currency_desc
  JOIN rates r ON r.year_month = x.date_key // 100 AND r.currency_code = aliases.code
  WHERE x.sale_type = 2
)"""


USD_SALES_TOTAL_SQL = _matched_sql() + """
SELECT CAST(round(coalesce(sum(value), 0), 4) AS DECIMAL(38,4)) AS total_usd,
       CAST(round(coalesce(sum(CASE WHEN date_key > 14040101 THEN value END), 0), 4) AS DECIMAL(38,4)) AS total_usd_after
FROM matched"""

USD_SALES_BY_MONTH_SQL = _matched_sql() + """
SELECT year_month, CAST(round(coalesce(sum(value), 0), 4) AS DECIMAL(38,4)) AS total_usd, count(*) AS lines
FROM matched GROUP BY year_month"""


def _line_usd_sql() -> str:
    from ..sql_fragments import ALIASES, RATES_CHECKED, strip

    return f"""
WITH {RATES_CHECKED.strip()}
SELECT x.line_id, x.date_key // 100 AS year_month, aliases.code AS currency_code, r.usd_rate,
       CAST(round(CAST(x.real_amount AS DECIMAL(20,4)) * CAST(r.usd_rate AS DECIMAL(17,10)), 6) AS DECIMAL(38,6)) AS usd_value
FROM invoice_lines x LEFT JOIN {ALIASES} ON aliases.label = {strip('x.currency_desc')}
LEFT JOIN rates r ON r.year_month = x.date_key // 100 AND r.currency_code = aliases.code"""


LINE_USD_VALUES_SQL = _line_usd_sql()


def _monthly_usd_sql() -> str:
    from ..sql_fragments import ALIASES, RATES_CHECKED, strip

    val = "CAST(x.real_amount AS DECIMAL(20,4)) * CAST(r.usd_rate AS DECIMAL(17,10))"
    return f"""
WITH {RATES_CHECKED.strip()},
monthly AS (
  SELECT x.company_code, x.date_key // 100 AS year_month,
         CAST(round(sum(CASE x.invoice_type WHEN 2 THEN coalesce({val}, 0) WHEN 3 THEN -coalesce({val}, 0) ELSE 0 END), 6)
              AS DECIMAL(38,6)) AS usd_total
  FROM invoice_lines x JOIN {ALIASES} ON aliases.label = {strip('x.currency_desc')}
  JOIN rates r ON r.year_month = x.date_key // 100 AND r.currency_code = aliases.code
  WHERE x.sale_type = 2 AND x.company_code IS NOT NULL AND x.date_key IS NOT NULL
  GROUP BY x.company_code, x.date_key // 100
)"""


MONTHLY_EXPORT_TREND_SQL = _monthly_usd_sql() + """
SELECT m.company_code, m.year_month, m.usd_total, p.usd_total AS prev_usd_total,
       CASE WHEN p.usd_total <> 0 THEN CAST(m.usd_total AS DOUBLE) / CAST(p.usd_total AS DOUBLE) - 1 END AS change_ratio
FROM monthly m LEFT JOIN monthly p ON p.company_code = m.company_code
 AND p.year_month = CASE WHEN m.year_month % 100 = 1 THEN m.year_month - 89 ELSE m.year_month - 1 END"""

TOP_COMPANIES_BY_USD_SQL = _monthly_usd_sql() + """,
yearly AS (
  SELECT year_month // 100 AS year, company_code, CAST(sum(usd_total) AS DECIMAL(38,6)) AS usd_total
  FROM monthly GROUP BY year_month // 100, company_code
),
ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY usd_total DESC, company_code) AS INTEGER) AS rank,
         company_code, usd_total FROM yearly
)
SELECT year, rank, company_code, usd_total FROM ranked WHERE rank <= 5"""

PUBLISHED_EXPORT_USD_MONTHLY_SQL = """
SELECT company_code, year_month,
       CAST(round(coalesce(sum(CAST(real_amount AS DECIMAL(20,4)) * CAST(dollar_rate AS DECIMAL(17,10))), 0), 6) AS DECIMAL(38,6)) AS usd_total,
       count(*) AS rows, count(*) FILTER (WHERE dollar_rate IS NULL) AS rows_without_rate
FROM published_export WHERE year_month >= 140300 GROUP BY company_code, year_month"""

PUBLISHED_EXPORT_RATE_GAPS_SQL = """
SELECT company_code, year_month, count(*) FILTER (WHERE dollar_rate IS NULL) AS rows_without_rate,
       CAST(coalesce(sum(real_amount) FILTER (WHERE dollar_rate IS NULL), 0) AS DECIMAL(38,4)) AS real_without_rate,
       count(*) AS rows
FROM published_export GROUP BY company_code, year_month HAVING count(*) FILTER (WHERE dollar_rate IS NULL) > 0"""


def _rate_gaps_sql() -> str:
    from ..sql_fragments import ALIASES, LEDGER_TYPED, SHEET_TYPED, strip

    return f"""
WITH {LEDGER_TYPED.strip()},
{SHEET_TYPED.strip()},
used AS (
  SELECT date_key // 100 AS year_month, {strip('currency_desc')} AS label, real_amount FROM invoice_lines WHERE date_key IS NOT NULL
  UNION ALL SELECT year_month, currency_desc, real_amount FROM ledger_typed WHERE table_info = 'JameMali' AND date_key IS NOT NULL
  UNION ALL SELECT year_month, currency_desc, real_amount FROM sheet_typed WHERE sale_type = 2 AND date_key IS NOT NULL
),
coded AS (SELECT u.year_month, aliases.code AS currency_code, u.real_amount FROM used u JOIN {ALIASES} ON aliases.label = u.label)
SELECT year_month, currency_code, count(*) AS lines, CAST(coalesce(sum(real_amount), 0) AS DECIMAL(38,4)) AS real_total
FROM coded c WHERE NOT EXISTS (SELECT 1 FROM usd_rates r WHERE r.year_month = c.year_month AND r.currency_code = c.currency_code)
GROUP BY year_month, currency_code"""


RATE_GAPS_SQL = _rate_gaps_sql()

RATE_SHEET_VALIDATION_SQL = """
WITH b AS (SELECT min(year_month) AS lo, max(year_month) AS hi FROM usd_rates),
months AS (
  SELECT y * 100 + m AS year_month FROM b, range(b.lo // 100, b.hi // 100 + 1) t(y), range(1, 13) u(m)
  WHERE y * 100 + m BETWEEN b.lo AND b.hi
),
grid AS (SELECT c.currency_code, m.year_month FROM currency_names c, months m),
stats AS (SELECT currency_code, year_month, count(*) AS rows, count(DISTINCT usd_rate) AS rates FROM usd_rates GROUP BY ALL),
j AS (
  SELECT g.currency_code, g.year_month,
         CASE WHEN s.rows IS NULL THEN 'missing' WHEN s.rates > 1 THEN 'conflict' WHEN s.rows > 1 THEN 'repeated' END AS issue,
         CAST(coalesce(s.rows, 0) AS BIGINT) AS rows
  FROM grid g LEFT JOIN stats s USING (currency_code, year_month)
)
SELECT * FROM j WHERE issue IS NOT NULL"""

RATE_TABLE_SQL = """
WITH rates AS (
  SELECT year_month, currency_code, min(usd_rate) AS usd_rate FROM usd_rates
  GROUP BY year_month, currency_code HAVING min(usd_rate) = max(usd_rate)
)
SELECT r.year_month, r.currency_code, c.currency_name, r.usd_rate
FROM rates r JOIN currency_names c USING (currency_code)"""
