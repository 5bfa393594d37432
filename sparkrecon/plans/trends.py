"""When over-reporting began, and how much of recent sales is still to arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jalali import jalali_month_key, year_month
from ..functions.numbers import WIDE_MONEY, signed_by_type
from ..sql_fragments import jalali_key
from .monthly_native import comparison_sql

KEYS = ["company_code", "year_month"]
# Leaves room for products with numbers of months.
SUM = "decimal(32,4)"


def over_reporting_start(comparison: DataFrame, threshold: int = 100) -> DataFrame:
    """The month from which each company's published exports began to exceed its sources.

    ``comparison`` is the monthly native comparison. A company's differences are
    split where their running total falls furthest behind its average course
    (cumulative sums of deviations from the mean), at the earliest month if there
    are several. Companies appear if the mean difference after the split is above
    the one before and above ``threshold``. Sums are exact; no company's history
    is longer than the calendar.
    """
    whole, so_far = Window.partitionBy("company_code"), Window.partitionBy("company_code").orderBy("year_month")
    months = comparison.select(*KEYS, F.col("difference").cast(SUM).alias("difference")).select(
        "company_code",
        F.lead("year_month").over(so_far).alias("start_month"),
        F.row_number().over(so_far).alias("k"),
        F.count(F.lit(1)).over(whole).cast("int").alias("n"),
        F.sum("difference").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).cast(SUM).alias("before"),
        F.sum("difference").over(whole).cast(SUM).alias("total"),
    )
    excess = F.col("before") * F.col("n") - F.col("total") * F.col("k")
    split = months.where("k < n").groupBy("company_code").agg(F.min(F.struct(excess.alias("excess"), "k", "n", "start_month", "before", "total")).alias("s")).select("company_code", "s.*")
    after, left = (F.col("total") - F.col("before")).cast(SUM), F.col("n") - F.col("k")
    rises = (after * F.col("k") > F.col("before") * left) & (after > left * F.lit(threshold))
    return split.where(rises).select(
        "company_code",
        "start_month",
        F.col("k").alias("months_before"),
        left.cast("int").alias("months_after"),
        (F.col("before").cast("double") / F.col("k")).alias("mean_before"),
        (after.cast("double") / left).alias("mean_after"),
    )


def expected_late_sales(invoice_lines: DataFrame) -> DataFrame:
    """Per company and month: export sales loaded so far, and what they should grow to once late lines are in.

    Growth comes from how earlier months' totals grew with age (the chain-ladder
    method): from each age to the next, over all months old enough to show it.
    The current month is that of the latest business day; lines loaded after it
    are left out, and copies of a line count once.
    """
    now = invoice_lines.agg(_months(F.max(year_month("date_key")))).first()[0]
    line_month, load_month = year_month("date_key"), jalali_month_key("loaded_at")
    lines = invoice_lines.where((F.col("sale_type") == 2) & F.col("company_code").isNotNull() & F.col("date_key").isNotNull()).select(
        "line_id",
        "company_code",
        line_month.alias("year_month"),
        _months(load_month).alias("loaded"),
        signed_by_type("net_amount", "invoice_type").cast(WIDE_MONEY).alias("amount"),
    ).where(F.col("loaded") <= F.lit(now)).dropDuplicates(["line_id"])
    age = F.greatest(F.col("loaded") - _months(F.col("year_month")), F.lit(0)).alias("age")
    by_age = lines.groupBy(*KEYS, age).agg(F.sum("amount").cast(WIDE_MONEY).alias("amount"))
    loaded = by_age.groupBy(*KEYS).agg(F.sum("amount").cast(WIDE_MONEY).alias("loaded_net"))
    distance = F.lit(now) - _months(F.col("year_month"))
    return loaded.withColumn("distance", distance).join(_growth(by_age, now), "distance").select(
        *KEYS, "loaded_net", "growth", (F.col("loaded_net").cast("double") * F.col("growth")).alias("expected_net")
    )


def _growth(by_age: DataFrame, now: int | None) -> DataFrame:
    """By distance of a month from the current one: the factor by which its total should still grow.

    The triangle of totals by month and age has no more cells than the calendar has pairs of months.
    """
    amounts = by_age.groupBy((F.lit(now) - _months(F.col("year_month"))).alias("distance"), "age").agg(F.sum("amount").cast(WIDE_MONEY).alias("amount"))
    # An amount of some age counts at every age from then on, as long as the month has been that old.
    ages = F.sequence(F.col("age"), F.greatest("distance", "age"))
    totals = amounts.select("distance", "amount", F.col("age").alias("since"), F.explode(ages).alias("age"))
    older = F.when((F.col("age") > F.col("since")) & (F.col("age") <= F.col("distance")), F.col("amount"))
    steps = totals.groupBy((F.col("age") - 1).alias("age")).agg(
        F.sum(F.when(F.col("age") <= F.col("distance"), F.col("amount"))).alias("after"), F.sum(older).alias("before")
    )
    ratio = F.when(F.col("before") != 0, F.col("after").cast("double") / F.col("before").cast("double")).otherwise(1.0)
    # Both lists are merged from the greatest age down, where the product so far is what a month of that distance has ahead.
    ahead = Window.partitionBy(F.lit(0)).orderBy(F.desc("age"), "distance").rowsBetween(Window.unboundedPreceding, 0)
    months = amounts.select("distance", F.col("distance").alias("age"), F.lit(1.0).alias("ratio")).distinct()
    merged = steps.where("age >= 0").select(F.lit(None).cast("int").alias("distance"), "age", ratio.alias("ratio")).unionByName(months)
    return merged.select("distance", F.product("ratio").over(ahead).alias("growth")).where("distance IS NOT NULL")


def _months(month_key: Column) -> Column:
    """Months since year 0 of a YYYYMM key."""
    return (F.floor(month_key / 100) * 12 + month_key % 100).cast("int")


# The same answers as DuckDB statements; the tests compare the jobs with them.
OVER_REPORTING_START_SQL = comparison_sql() + """,
ordered AS (
  SELECT company_code, year_month, CAST(difference AS DECIMAL(30,4)) AS d, row_number() OVER w AS k, count(*) OVER (PARTITION BY company_code) AS n,
         sum(difference) OVER w AS before, sum(difference) OVER (PARTITION BY company_code) AS total, lead(year_month) OVER w AS start_month
  FROM comparison WINDOW w AS (PARTITION BY company_code ORDER BY year_month)
),
split AS (
  SELECT * FROM ordered WHERE k < n
  QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY CAST(before AS DECIMAL(30,4)) * n - CAST(total AS DECIMAL(30,4)) * k, k) = 1
)
SELECT company_code, start_month, CAST(k AS INTEGER) AS months_before, CAST(n - k AS INTEGER) AS months_after,
       CAST(before AS DOUBLE) / k AS mean_before, CAST(total - before AS DOUBLE) / (n - k) AS mean_after
FROM split WHERE CAST(total - before AS DOUBLE) / (n - k) > greatest(CAST(before AS DOUBLE) / k, 100)"""

_MONTHS = "(({0}) // 100 * 12 + ({0}) % 100)"
EXPECTED_LATE_SALES_SQL = f"""
WITH now AS (SELECT {_MONTHS.format("max(date_key // 100)")} AS m FROM invoice_lines),
lines AS (
  SELECT DISTINCT line_id, company_code, date_key // 100 AS year_month, {_MONTHS.format("date_key // 100")} AS month,
         {_MONTHS.format(jalali_key("loaded_at") + " // 100")} AS loaded,
         CASE invoice_type WHEN 2 THEN coalesce(net_amount, 0) WHEN 3 THEN -coalesce(net_amount, 0) ELSE 0 END AS amount
  FROM invoice_lines WHERE sale_type = 2 AND company_code IS NOT NULL AND date_key IS NOT NULL
),
aged AS (SELECT *, greatest(loaded - month, 0) AS age FROM lines, now WHERE loaded <= m),
steps AS (
  SELECT a, coalesce(sum(amount) FILTER (WHERE age <= a + 1) / nullif(CAST(sum(amount) FILTER (WHERE age <= a) AS DOUBLE), 0), 1) AS ratio
  FROM aged, range(0, 600) ages(a) WHERE month <= m - a - 1 GROUP BY a
),
loaded AS (SELECT company_code, year_month, any_value(m - month) AS distance, CAST(sum(amount) AS DECIMAL(38,4)) AS loaded_net FROM aged GROUP BY 1, 2),
grown AS (SELECT l.*, coalesce((SELECT product(ratio) FROM steps WHERE a >= distance), 1) AS growth FROM loaded l)
SELECT company_code, year_month, loaded_net, growth, CAST(loaded_net AS DOUBLE) * growth AS expected_net FROM grown"""
