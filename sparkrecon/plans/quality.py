"""Data-quality and profiling reports over the source and published tables.

These locate why a check flags a company: double-loaded lines, labels that do
not map to a currency, companies missing from the dimension, late lines that
restate closed months, keying errors and skew. All are grouped aggregations
with partial aggregation on every task, so a company holding a large share of
the rows is combined locally before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jalali import jalali_date_key, jalali_month_key, jalali_year, year_month
from ..functions.numbers import WIDE_MONEY, signed_by_type
from ..functions.text import currency_code, native_amount, normalise_name
from ..operators.ordering import with_previous_row
from ..operators.quantiles import exact_lower_median
from ..operators.relational import bounded_broadcast, parts_for
from ..sources.invoices import from_period, tag_lines
from ..sources.ledger import export_ledger, parse_ledger
from ..sources.sheet import conform_sheet, export_sheet
from ..sources.tables import TABLE_KEYS

KEYS = ["company_code", "year_month"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_invoice_lines(main: DataFrame, subsidiary: DataFrame) -> DataFrame:
    """Lines stored more than once per source, with copies and the extra net amount they add."""
    lines = _union([main.select(F.lit("main").alias("source"), "line_id", "net_amount"),
                    subsidiary.select(F.lit("subsidiary").alias("source"), "line_id", "net_amount")])
    per_line = lines.groupBy("source", "line_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("net_amount", ignorenulls=True).alias("net_amount")
    )
    return per_line.where(F.col("copies") > 1).select(
        "source",
        "line_id",
        "copies",
        (F.col("net_amount") * (F.col("copies") - 1)).cast(WIDE_MONEY).alias("extra_net_amount"),
    )


def invoice_documents(main: DataFrame, subsidiary: DataFrame) -> DataFrame:
    """Invoice lines rolled up to documents; copies of a line count once in the net total."""
    lines = _union([
        main.select(F.lit("main").alias("source"), "invoice_no", "line_id", "net_amount"),
        subsidiary.select(F.lit("subsidiary").alias("source"), "invoice_no", "line_id", "net_amount"),
    ])
    # Placed by document, lines are counted and then summed without another shuffle. More lines make more parts, not larger ones.
    parts = parts_for(main.sparkSession, main.count() + subsidiary.count())
    per_line = lines.repartition(parts, "source", "invoice_no").groupBy("source", "invoice_no", "line_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("net_amount", ignorenulls=True).alias("net_amount")
    )
    return per_line.groupBy("source", "invoice_no").agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(WIDE_MONEY).alias("net_total"),
        (F.sum("copies") > F.count(F.lit(1))).alias("double_loaded"),
    )


def source_key_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count beside distinct key and company counts per fact table."""
    # One distinct count at a time: two in one aggregation would copy every row.
    none, frames = F.lit(None).cast("bigint"), []
    for name, df in tables.items():
        table = F.lit(name).alias("table_name")
        keys = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(TABLE_KEYS[name]).alias("distinct_keys"))
        companies = df.agg(F.count_distinct("company_code").alias("distinct_companies"))
        frames += [
            keys.select(table, "*", none.alias("distinct_companies")),
            companies.select(table, none.alias("row_count"), none.alias("distinct_keys"), "*"),
        ]
    counts = _union(frames).groupBy("table_name").agg(*[F.max(c).alias(c) for c in ("row_count", "distinct_keys", "distinct_companies")])
    return counts.withColumn("is_unique", F.col("row_count") == F.col("distinct_keys"))


def _company_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        df.groupBy("company_code").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ])


def unknown_companies(tables: dict[str, DataFrame], company_dim: DataFrame) -> DataFrame:
    """Company codes used by fact rows but missing from the dimension, counted per table."""
    counts = _company_rows(tables).where(F.col("company_code").isNotNull())
    return counts.join(company_dim.select("company_code"), "company_code", "left_anti").select(
        "table_name", "company_code", "rows"
    )


def company_row_share(tables: dict[str, DataFrame]) -> DataFrame:
    """Each company's share of the rows of each fact table (NULL company is a group)."""
    counts = _company_rows(tables)
    totals = counts.groupBy("table_name").agg(F.sum("rows").alias("_all"))
    return counts.join(totals, "table_name").select(
        "table_name", "company_code", "rows", (F.col("rows") / F.col("_all")).cast("double").alias("share")
    )


def _labelled_sources(main, subsidiary, ledger_rows, sheet_rows) -> DataFrame:
    return _union([
        main.select(F.lit("main").alias("source"), "currency_desc"),
        subsidiary.select(F.lit("subsidiary").alias("source"), "currency_desc"),
        ledger_rows.select(F.lit("ledger").alias("source"), "currency_desc"),
        sheet_rows.select(F.lit("sheet").alias("source"), "currency_desc"),
    ])


def currency_label_audit(main, subsidiary, ledger_rows, sheet_rows) -> DataFrame:
    """Each raw label per source with its exact and trimmed currency code."""
    labels = _labelled_sources(main, subsidiary, ledger_rows, sheet_rows)
    return labels.groupBy("source", "currency_desc").agg(F.count(F.lit(1)).alias("rows")).select(
        "source",
        "currency_desc",
        currency_code("currency_desc").alias("exact_code"),
        currency_code("currency_desc", trim=True).alias("trimmed_code"),
        "rows",
    )


def company_dim_name_issues(company_dim: DataFrame) -> DataFrame:
    """Dimension names that differ from their normalised spelling, with how many rows share it."""
    named = company_dim.select("company_code", "company_name", normalise_name("company_name").alias("normalised"))
    shared = named.groupBy("normalised").agg(F.count(F.lit(1)).alias("shared_by"))
    return named.where(F.col("company_name") != F.col("normalised")).join(shared, "normalised").select(
        "company_code", "company_name", "normalised", "shared_by"
    )


LEDGER_CONTENT = ["table_info", "company_code", "main_date", "currency_desc", "net_amount", "real_amount"]


def with_repeats(ledger_rows: DataFrame) -> DataFrame:
    """Ledger lines with ``previous_row_no`` and whether they are ``repeated``: equal to that line in every column."""
    rows = with_previous_row(ledger_rows, "row_no", LEDGER_CONTENT)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"previous_{c}")) for c in LEDGER_CONTENT])
    return rows.select(*ledger_rows.columns, "previous_row_no", (F.col("previous_row_no").isNotNull() & same).alias("repeated"))


def ledger_repeated_lines(ledger_rows: DataFrame) -> DataFrame:
    """Ledger lines repeating every column of the line with the next smaller row number."""
    return with_repeats(ledger_rows).where("repeated").select(
        "row_no", "previous_row_no", "company_code", "main_date", "net_amount"
    )


def ledger_origin_totals(ledger_rows: DataFrame, origin: str = "JameMali") -> DataFrame:
    """Parsed ledger amounts per origin label and month, and whether the origin filter keeps them."""
    typed = parse_ledger(ledger_rows)
    return typed.groupBy("table_info", "year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(WIDE_MONEY).alias("net_total"),
        F.coalesce(F.sum("real_amount"), F.lit(0)).cast(WIDE_MONEY).alias("real_total"),
    ).withColumn("kept", F.col("table_info") == origin)


def _main_export(main: DataFrame) -> DataFrame:
    return main.where(
        (F.col("sale_type") == 2) & F.col("company_code").isNotNull() & F.col("date_key").isNotNull()
    ).withColumn("year_month", year_month("date_key"))


def returns_ratio_monthly(main: DataFrame) -> DataFrame:
    """Returns as a share of sales per company and month, by rial value."""
    t, net = F.col("invoice_type"), F.coalesce(F.col("net_amount"), F.lit(0))
    totals = _main_export(main).groupBy(*KEYS).agg(
        F.sum(F.when(t == 2, net).otherwise(0)).cast(WIDE_MONEY).alias("sales"),
        F.sum(F.when(t == 3, net).otherwise(0)).cast(WIDE_MONEY).alias("returns"),
    )
    return totals.withColumn(
        "returns_ratio",
        F.when(F.col("sales") != 0, F.col("returns").cast("double") / F.col("sales").cast("double")),
    )


def invoice_type_pivot(main: DataFrame, start: int = 140400) -> DataFrame:
    """Native amounts per company and month split into sales, returns and other types."""
    kept = _main_export(from_period(main, start))
    amount = F.coalesce(native_amount("currency_desc", "net_amount", "real_amount"), F.lit(0))
    pivot = (
        kept.withColumn("kind", F.when(F.col("invoice_type") == 2, "sales").when(F.col("invoice_type") == 3, "returns").otherwise("other"))
        .groupBy(*KEYS)
        .pivot("kind", ["sales", "returns", "other"])
        .agg(F.sum(amount))
    )
    zero = F.lit(0).cast(WIDE_MONEY)
    cols = {k: F.coalesce(F.col(k), zero).cast(WIDE_MONEY) for k in ["sales", "returns", "other"]}
    return pivot.select(
        *KEYS, *[c.alias(k) for k, c in cols.items()], (cols["sales"] - cols["returns"]).cast(WIDE_MONEY).alias("net")
    )


def export_sales_by_currency_month(main: DataFrame) -> DataFrame:
    """Main export sales, returns and net per month in each currency's own units.

    Lines are summed per raw label first; labels are trimmed and coded on that
    small table, so no per-line text work is done.
    """
    kept = main.where((F.col("sale_type") == 2) & F.col("date_key").isNotNull())
    t, real = F.col("invoice_type"), F.coalesce(F.col("real_amount"), F.lit(0))
    by_label = kept.groupBy(year_month("date_key").alias("year_month"), "currency_desc").agg(
        F.sum(F.when(t == 2, real).otherwise(0)).alias("sales"),
        F.sum(F.when(t == 3, real).otherwise(0)).alias("returns"),
        F.count(F.lit(1)).alias("lines"),
    )
    totals = by_label.groupBy("year_month", currency_code("currency_desc", trim=True).alias("currency_code")).agg(
        F.sum("sales").cast(WIDE_MONEY).alias("sales"),
        F.sum("returns").cast(WIDE_MONEY).alias("returns"),
        F.sum("lines").cast("long").alias("lines"),
    )
    return totals.select(
        "year_month", "currency_code", "sales", "returns",
        (F.col("sales") - F.col("returns")).cast(WIDE_MONEY).alias("net"), "lines",
    )


def company_currency_mix(main: DataFrame) -> DataFrame:
    """Share of each currency in a company's export sale lines per Jalali year."""
    kept = main.where(
        (F.col("sale_type") == 2) & (F.col("invoice_type") == 2)
        & F.col("company_code").isNotNull() & F.col("date_key").isNotNull()
    )
    by_label = kept.groupBy("company_code", jalali_year("date_key").alias("year"), "currency_desc").agg(
        F.count(F.lit(1)).alias("lines")
    )
    counts = by_label.groupBy(
        "company_code", "year", currency_code("currency_desc", trim=True).alias("currency_code")
    ).agg(F.sum("lines").cast("long").alias("lines"))
    totals = counts.groupBy("company_code", "year").agg(F.sum("lines").alias("_all"))
    return counts.join(totals, ["company_code", "year"]).select(
        "company_code", "year", "currency_code", "lines",
        (F.col("lines") / F.col("_all")).cast("double").alias("line_share"),
    )


def subsidiary_daily_rollup(subsidiary: DataFrame, start: int = 140400) -> DataFrame:
    """Subsidiary amounts rounded per day, company and label, then summed to the month."""
    from .monthly_native import subsidiary_lines_of, subsidiary_monthly, subsidiary_partials

    monthly = subsidiary_monthly(subsidiary_partials(subsidiary_lines_of(subsidiary, start)))
    return monthly.select(*KEYS, F.col("amount").alias("subsidiary_amount"))


def jalali_load_days(main: DataFrame, subsidiary: DataFrame) -> DataFrame:
    """Lines loaded per Jalali load day, and how many belong to an earlier business month."""
    lines = _union([main.select("date_key", "loaded_at"), subsidiary.select("date_key", "loaded_at")])
    day = jalali_date_key("loaded_at")
    return lines.groupBy(day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(year_month("date_key") < F.floor(day / 100), 1)).alias("back_month_lines"),
    )


def _signed_native(lines: DataFrame) -> DataFrame:
    amount = F.coalesce(native_amount("currency_desc", "net_amount", "real_amount"), F.lit(0))
    return lines.withColumn("_signed", signed_by_type(amount, "invoice_type"))


def late_line_restatements(main: DataFrame, cutoff) -> DataFrame:
    """Company-months of closed periods whose export total changed with lines loaded after ``cutoff``."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    lines = _signed_native(_main_export(main))
    late = F.col("loaded_at") > cut
    totals = lines.groupBy(*KEYS).agg(
        F.sum(F.when(~late, F.col("_signed")).otherwise(0)).cast(WIDE_MONEY).alias("total_at_cutoff"),
        F.sum("_signed").cast(WIDE_MONEY).alias("total_final"),
        F.count(F.when(late, 1)).alias("late_lines"),
    )
    return totals.where(
        (F.col("late_lines") > 0) & (F.col("year_month") < jalali_month_key(cut))
    ).select(
        *KEYS, "total_at_cutoff", "total_final", "late_lines",
        (F.col("total_final") - F.col("total_at_cutoff")).cast(WIDE_MONEY).alias("change"),
    )


def outlier_lines(main: DataFrame, factor: int = 20) -> DataFrame:
    """Lines whose net amount exceeds ``factor`` times their company's exact median line."""
    med = bounded_broadcast(
        exact_lower_median(main, "company_code", "net_amount").select(
            "company_code", F.col("median").cast("decimal(24,4)").alias("company_median")
        )
    )
    return (
        main.where(F.col("net_amount").isNotNull())
        .join(med, "company_code")
        .where(F.col("net_amount") > F.col("company_median") * factor)
        .select(
            "line_id", "company_code", "date_key", "net_amount", "company_median",
            (F.col("net_amount").cast("double") / F.col("company_median").cast("double")).alias("ratio"),
        )
    )


def approx_amount_quantiles(main: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of line net amounts per company (rank error 1/accuracy)."""
    kept = main.where(F.col("company_code").isNotNull() & F.col("net_amount").isNotNull())
    q = F.percentile_approx("net_amount", [0.5, 0.99], accuracy)
    return kept.groupBy("company_code").agg(q.alias("_q"), F.count(F.lit(1)).alias("lines")).select(
        "company_code",
        F.col("_q")[0].cast("decimal(24,4)").alias("median_net"),
        F.col("_q")[1].cast("decimal(24,4)").alias("p99_net"),
        "lines",
    )


def approx_distinct_invoices(main: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct invoice documents per company and month (HyperLogLog++)."""
    kept = main.where(F.col("company_code").isNotNull() & F.col("date_key").isNotNull())
    return kept.groupBy("company_code", year_month("date_key").alias("year_month")).agg(
        F.approx_count_distinct("invoice_no", rsd).alias("invoices"), F.count(F.lit(1)).alias("lines")
    )


def company_month_coverage(main, subsidiary, ledger_rows, sheet_rows, published_export, start: int = 140400) -> DataFrame:
    """Which inputs hold rows for each company-month, and whether the month is compared at all."""
    flags = ["in_main", "in_subsidiary", "in_ledger", "in_sheet", "in_published"]
    present = F.col("company_code").isNotNull()
    sources = {
        "in_main": from_period(main, start).where(present & (F.col("sale_type") == 2)).select(
            "company_code", year_month("date_key").alias("year_month")),
        "in_subsidiary": from_period(subsidiary, start).where(present).select(
            "company_code", year_month("date_key").alias("year_month")),
        "in_ledger": export_ledger(parse_ledger(ledger_rows)).where(present & (F.col("year_month") >= start)).select(*KEYS),
        "in_sheet": export_sheet(conform_sheet(sheet_rows)).where(present & (F.col("year_month") >= start)).select(*KEYS),
        "in_published": published_export.where(present & (F.col("year_month") >= start)).select(*KEYS),
    }
    stacked = _union([
        df.select(*KEYS, *[F.lit(f == name).alias(f) for f in flags]) for name, df in sources.items()
    ])
    cov = stacked.groupBy(*KEYS).agg(*[F.max(f).alias(f) for f in flags])
    return cov.withColumn(
        "compared", F.col("in_published") & (F.col("in_main") | F.col("in_subsidiary") | F.col("in_ledger") | F.col("in_sheet"))
    )


UNION_COLUMNS = ["source", "company_code", "date_key", "year_month", "invoice_type", "currency_desc", "net_amount", "real_amount"]


def export_rows_union(main, subsidiary, ledger_rows, sheet_rows, start: int = 140400) -> DataFrame:
    """The export rows of the four source systems stacked by name into one canonical table."""
    inv = [
        tag_lines(from_period(df, start).where(F.col("sale_type") == 2), name).select(*UNION_COLUMNS)
        for name, df in (("main", main), ("subsidiary", subsidiary))
    ]
    ledger = export_ledger(parse_ledger(ledger_rows)).where(F.col("year_month") >= start)
    sheet = export_sheet(conform_sheet(sheet_rows)).where(F.col("year_month") >= start)
    files = [
        df.select(F.lit(name).alias("source"), "company_code", "date_key", "year_month",
                  F.lit(None).cast("int").alias("invoice_type"), "currency_desc", "net_amount", "real_amount")
        for name, df in (("ledger", ledger), ("sheet", sheet))
    ]
    return _union(inv + files)


# Reference SQL (DuckDB), used by the tests as oracles.
def _sql():
    from ..sql_fragments import LEDGER_TYPED, RIAL, SHEET_TYPED, code_of, strip

    native = f"coalesce(CASE WHEN currency_desc IS NULL OR contains(currency_desc, {RIAL}) THEN net_amount ELSE real_amount END, 0)"
    union_tables = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, company_code FROM {t}"
        for t in ("invoice_lines", "subsidiary_lines", "ledger_rows", "sheet_rows", "published_sales", "published_export")
    )
    labels = """SELECT 'main' AS source, currency_desc FROM invoice_lines
  UNION ALL SELECT 'subsidiary', currency_desc FROM subsidiary_lines
  UNION ALL SELECT 'ledger', currency_desc FROM ledger_rows
  UNION ALL SELECT 'sheet', currency_desc FROM sheet_rows"""
    main_export = "FROM invoice_lines WHERE sale_type = 2 AND company_code IS NOT NULL AND date_key IS NOT NULL"
    out = {}
    out["duplicate_invoice_lines"] = """
SELECT source, line_id, count(*) AS copies, CAST(any_value(net_amount) * (count(*) - 1) AS DECIMAL(38,4)) AS extra_net_amount
FROM (SELECT 'main' AS source, line_id, net_amount FROM invoice_lines UNION ALL SELECT 'subsidiary', line_id, net_amount FROM subsidiary_lines)
GROUP BY source, line_id HAVING count(*) > 1"""
    out["invoice_documents"] = """
WITH l AS (SELECT 'main' AS source, invoice_no, line_id, net_amount FROM invoice_lines
           UNION ALL SELECT 'subsidiary', invoice_no, line_id, net_amount FROM subsidiary_lines),
d AS (SELECT source, invoice_no, line_id, count(*) AS copies, any_value(net_amount) AS net FROM l GROUP BY ALL)
SELECT source, invoice_no, CAST(sum(copies) AS BIGINT) AS lines, count(*) AS distinct_lines,
       CAST(coalesce(sum(net), 0) AS DECIMAL(38,4)) AS net_total, sum(copies) > count(*) AS double_loaded
FROM d GROUP BY source, invoice_no"""
    keys = {"invoice_lines": "line_id", "subsidiary_lines": "line_id", "ledger_rows": "row_no", "sheet_rows": "row_no",
            "published_sales": "fact_id", "published_export": "fact_id"}
    out["source_key_profile"] = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT {k}) AS distinct_keys, "
        f"count(DISTINCT company_code) AS distinct_companies, count(*) = count(DISTINCT {k}) AS is_unique FROM {t}"
        for t, k in keys.items()
    )
    out["unknown_companies"] = f"""
SELECT table_name, company_code, count(*) AS rows FROM ({union_tables}) u
WHERE company_code IS NOT NULL AND company_code NOT IN (SELECT company_code FROM company_dim)
GROUP BY table_name, company_code"""
    out["company_row_share"] = f"""
WITH c AS (SELECT table_name, company_code, count(*) AS rows FROM ({union_tables}) u GROUP BY ALL)
SELECT table_name, company_code, rows, CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY table_name) AS share FROM c"""
    out["currency_label_audit"] = f"""
SELECT source, currency_desc, {code_of('l.currency_desc')} AS exact_code, {code_of(strip('l.currency_desc'))} AS trimmed_code, count(*) AS rows
FROM ({labels}) l GROUP BY source, currency_desc"""
    norm = strip("replace(replace(company_name, chr(1610), chr(1740)), chr(1603), chr(1705))")
    out["company_dim_name_issues"] = f"""
WITH n AS (SELECT company_code, company_name, {norm} AS normalised FROM company_dim)
SELECT company_code, company_name, normalised, (SELECT count(*) FROM n m WHERE m.normalised = n.normalised) AS shared_by
FROM n WHERE company_name <> normalised"""
    out["ledger_repeated_lines"] = """
WITH o AS (SELECT *, lag(row_no) OVER (ORDER BY row_no) AS previous_row_no FROM ledger_rows)
SELECT o.row_no, o.previous_row_no, o.company_code, o.main_date, o.net_amount
FROM o JOIN ledger_rows p ON p.row_no = o.previous_row_no
WHERE o.table_info IS NOT DISTINCT FROM p.table_info AND o.company_code IS NOT DISTINCT FROM p.company_code
  AND o.main_date IS NOT DISTINCT FROM p.main_date AND o.currency_desc IS NOT DISTINCT FROM p.currency_desc
  AND o.net_amount IS NOT DISTINCT FROM p.net_amount AND o.real_amount IS NOT DISTINCT FROM p.real_amount"""
    out["ledger_origin_totals"] = f"""
WITH {LEDGER_TYPED.strip()}
SELECT table_info, year_month, count(*) AS rows, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(38,4)) AS net_total,
       CAST(coalesce(sum(real_amount), 0) AS DECIMAL(38,4)) AS real_total, table_info = 'JameMali' AS kept
FROM ledger_typed GROUP BY table_info, year_month"""
    out["returns_ratio_monthly"] = f"""
WITH t AS (SELECT company_code, date_key // 100 AS year_month,
  CAST(sum(CASE WHEN invoice_type = 2 THEN coalesce(net_amount, 0) ELSE 0 END) AS DECIMAL(38,4)) AS sales,
  CAST(sum(CASE WHEN invoice_type = 3 THEN coalesce(net_amount, 0) ELSE 0 END) AS DECIMAL(38,4)) AS returns
  {main_export} GROUP BY ALL)
SELECT *, CASE WHEN sales <> 0 THEN CAST(returns AS DOUBLE) / CAST(sales AS DOUBLE) END AS returns_ratio FROM t"""
    out["invoice_type_pivot"] = f"""
WITH t AS (SELECT company_code, date_key // 100 AS year_month,
  CAST(sum(CASE WHEN invoice_type = 2 THEN {native} ELSE 0 END) AS DECIMAL(38,4)) AS sales,
  CAST(sum(CASE WHEN invoice_type = 3 THEN {native} ELSE 0 END) AS DECIMAL(38,4)) AS returns,
  CAST(sum(CASE WHEN invoice_type NOT IN (2, 3) THEN {native} ELSE 0 END) AS DECIMAL(38,4)) AS other
  {main_export} AND date_key // 100 >= 140400 GROUP BY ALL)
SELECT *, CAST(sales - returns AS DECIMAL(38,4)) AS net FROM t"""
    out["export_sales_by_currency_month"] = f"""
WITH t AS (SELECT date_key // 100 AS year_month, {code_of(strip('x.currency_desc'))} AS currency_code,
  CAST(sum(CASE WHEN invoice_type = 2 THEN coalesce(real_amount, 0) ELSE 0 END) AS DECIMAL(38,4)) AS sales,
  CAST(sum(CASE WHEN invoice_type = 3 THEN coalesce(real_amount, 0) ELSE 0 END) AS DECIMAL(38,4)) AS returns,
  count(*) AS lines
  FROM invoice_lines x WHERE sale_type = 2 AND date_key IS NOT NULL GROUP BY ALL)
SELECT year_month, currency_code, sales, returns, CAST(sales - returns AS DECIMAL(38,4)) AS net, lines FROM t"""
    out["company_currency_mix"] = f"""
WITH t AS (SELECT company_code, CAST(date_key // 10000 AS INTEGER) AS year, {code_of(strip('x.currency_desc'))} AS currency_code, count(*) AS lines
  FROM invoice_lines x WHERE sale_type = 2 AND invoice_type = 2 AND company_code IS NOT NULL AND date_key IS NOT NULL GROUP BY ALL)
SELECT *, CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY company_code, year) AS line_share FROM t"""
    out["subsidiary_daily_rollup"] = """
WITH d AS (SELECT company_code, date_key, currency_desc,
  round(sum(CASE invoice_type WHEN 2 THEN coalesce(real_amount, 0) WHEN 3 THEN -coalesce(real_amount, 0) ELSE 0 END), 0) AS amount
  FROM subsidiary_lines WHERE company_code IS NOT NULL AND date_key // 100 >= 140400 GROUP BY ALL)
SELECT company_code, date_key // 100 AS year_month, CAST(sum(amount) AS DECIMAL(38,4)) AS subsidiary_amount FROM d GROUP BY ALL"""
    out["approx_distinct_invoices_exact"] = """
SELECT company_code, date_key // 100 AS year_month, count(DISTINCT invoice_no) AS invoices, count(*) AS lines
FROM invoice_lines WHERE company_code IS NOT NULL AND date_key IS NOT NULL GROUP BY ALL"""
    out["company_month_coverage"] = f"""
WITH {LEDGER_TYPED.strip()},
{SHEET_TYPED.strip()},
s AS (
  SELECT company_code, date_key // 100 AS year_month, 1 AS m, 0 AS su, 0 AS l, 0 AS sh, 0 AS p FROM invoice_lines
  WHERE sale_type = 2 AND company_code IS NOT NULL AND date_key // 100 >= 140400
  UNION ALL SELECT company_code, date_key // 100, 0, 1, 0, 0, 0 FROM subsidiary_lines WHERE company_code IS NOT NULL AND date_key // 100 >= 140400
  UNION ALL SELECT company_code, year_month, 0, 0, 1, 0, 0 FROM ledger_typed WHERE table_info = 'JameMali' AND company_code IS NOT NULL AND year_month >= 140400
  UNION ALL SELECT company_code, year_month, 0, 0, 0, 1, 0 FROM sheet_typed WHERE sale_type = 2 AND company_code IS NOT NULL AND year_month >= 140400
  UNION ALL SELECT company_code, year_month, 0, 0, 0, 0, 1 FROM published_export WHERE company_code IS NOT NULL AND year_month >= 140400
)
SELECT company_code, year_month, max(m) = 1 AS in_main, max(su) = 1 AS in_subsidiary, max(l) = 1 AS in_ledger,
       max(sh) = 1 AS in_sheet, max(p) = 1 AS in_published, max(p) = 1 AND (max(m) + max(su) + max(l) + max(sh)) > 0 AS compared
FROM s GROUP BY company_code, year_month"""
    out["export_rows_union"] = f"""
WITH {LEDGER_TYPED.strip()},
{SHEET_TYPED.strip()}
SELECT 'main' AS source, company_code, date_key, date_key // 100 AS year_month, invoice_type, currency_desc, net_amount, real_amount
FROM invoice_lines WHERE sale_type = 2 AND date_key // 100 >= 140400
UNION ALL SELECT 'subsidiary', company_code, date_key, date_key // 100, invoice_type, currency_desc, net_amount, real_amount
FROM subsidiary_lines WHERE sale_type = 2 AND date_key // 100 >= 140400
UNION ALL SELECT 'ledger', company_code, date_key, year_month, NULL, currency_desc, CAST(net_amount AS DECIMAL(24,4)), CAST(real_amount AS DECIMAL(24,4))
FROM ledger_typed WHERE table_info = 'JameMali' AND year_month >= 140400
UNION ALL SELECT 'sheet', company_code, date_key, year_month, NULL, currency_desc, CAST(net_amount AS DECIMAL(24,4)), CAST(real_amount AS DECIMAL(24,4))
FROM sheet_typed WHERE sale_type = 2 AND year_month >= 140400"""
    out["outlier_lines"] = """
WITH v AS (SELECT company_code, net_amount, row_number() OVER (PARTITION BY company_code ORDER BY net_amount) AS r,
                  count(*) OVER (PARTITION BY company_code) AS n
           FROM invoice_lines WHERE company_code IS NOT NULL AND net_amount IS NOT NULL),
m AS (SELECT company_code, net_amount AS company_median FROM v WHERE r = (n + 1) // 2)
SELECT x.line_id, x.company_code, x.date_key, x.net_amount, m.company_median,
       CAST(x.net_amount AS DOUBLE) / CAST(m.company_median AS DOUBLE) AS ratio
FROM invoice_lines x JOIN m USING (company_code) WHERE x.net_amount > m.company_median * 20"""
    out["ingest_ledger_file"] = f"""
WITH {LEDGER_TYPED.strip()}
SELECT row_no, table_info, company_code, date_key, year_month, currency_desc,
       CAST(net_amount AS DECIMAL(24,4)) AS net_amount, CAST(real_amount AS DECIMAL(24,4)) AS real_amount FROM ledger_typed"""
    out["ingest_sheet_workbooks"] = f"""
WITH {SHEET_TYPED.strip()}
SELECT row_no, company_code, date_key, year_month, sale_type, currency_desc,
       CAST(net_amount AS DECIMAL(24,4)) AS net_amount, CAST(real_amount AS DECIMAL(24,4)) AS real_amount FROM sheet_typed"""
    out["ingest_invoice_extract"] = """
SELECT 'main' AS source, line_id, invoice_no, company_code, date_key, date_key // 100 AS year_month, invoice_type, sale_type,
       currency_desc, net_amount, real_amount, loaded_at FROM invoice_lines WHERE date_key // 100 >= 140400
UNION ALL SELECT 'subsidiary', line_id, invoice_no, company_code, date_key, date_key // 100, invoice_type, sale_type,
       currency_desc, net_amount, real_amount, loaded_at FROM subsidiary_lines WHERE date_key // 100 >= 140400"""
    return out


QUALITY_SQL = _sql()


def jalali_load_days_sql() -> str:
    from ..sql_fragments import jalali_key

    return f"""
WITH l AS (SELECT date_key, {jalali_key('loaded_at')} AS load_day FROM invoice_lines
           UNION ALL SELECT date_key, {jalali_key('loaded_at')} FROM subsidiary_lines)
SELECT load_day, count(*) AS lines, count(*) FILTER (WHERE date_key // 100 < load_day // 100) AS back_month_lines
FROM l GROUP BY load_day"""


def late_line_restatements_sql(cutoff: str | None = None) -> str:
    """Without a cut-off, the default one: the start of the default run day."""
    from ..sql_fragments import RIAL, RUN_DAY, jalali_key

    cut = f"TIMESTAMP '{cutoff}'" if cutoff else f"CAST({RUN_DAY} AS TIMESTAMP)"
    native = f"coalesce(CASE WHEN currency_desc IS NULL OR contains(currency_desc, {RIAL}) THEN net_amount ELSE real_amount END, 0)"
    signed = f"CASE invoice_type WHEN 2 THEN {native} WHEN 3 THEN -{native} ELSE 0 END"
    return f"""
WITH t AS (SELECT company_code, date_key // 100 AS year_month,
  CAST(sum(CASE WHEN loaded_at <= {cut} THEN {signed} ELSE 0 END) AS DECIMAL(38,4)) AS total_at_cutoff,
  CAST(sum({signed}) AS DECIMAL(38,4)) AS total_final,
  count(*) FILTER (WHERE loaded_at > {cut}) AS late_lines
  FROM invoice_lines WHERE sale_type = 2 AND company_code IS NOT NULL AND date_key IS NOT NULL GROUP BY ALL)
SELECT *, CAST(total_final - total_at_cutoff AS DECIMAL(38,4)) AS change FROM t
WHERE late_lines > 0 AND year_month < {jalali_key(cut)} // 100"""
