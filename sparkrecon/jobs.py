"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the tables it needs from ``root`` (``<root>/<table>.parquet``),
applies its plan with the documented defaults and returns a lazy DataFrame.
Jobs that keep state (history, snapshots, stream progress) write it under the
session's shared checkpoint folder unless a ``store`` folder is given.

Run day: jobs that stamp or compare a run day take ``as_of`` (a date). When it
is omitted the session setting ``spark.sparkrecon.asOf`` is used, and without
that the latest business day present in the main invoice extract, so a rerun
over the same data gives the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.jalali import as_date, from_jalali_key, to_jalali_key
from .operators.rates import rate_table as joined_rates
from .plans import alerts, causes, company, daily, drilldown, freshness, gap_rows, history, ingest, labels, line_sizes, quality, rate_effect, republish, trends, usd
from .plans import monthly_native as mn
from .session import work_folder
from .sources.files import read_csv_table, write_csv
from .sources.store import HistoryStore, VersionedFolders
from .sources.tables import read_table, table_path


AS_OF_SETTING = "spark.sparkrecon.asOf"


def resolve_as_of(spark: SparkSession, root: str, as_of=None) -> dt.date:
    """The run day: the given date, else the session setting ``spark.sparkrecon.asOf``
    (YYYY-MM-DD), else the latest business day of the main extract."""
    if as_of is not None:
        return as_of_date(as_of)
    configured = spark.conf.get(AS_OF_SETTING, None)
    if configured:
        return as_of_date(configured)
    latest = read_table(spark, root, "invoice_lines").agg(F.max("date_key")).first()[0]
    if latest is None:
        raise ValueError("no business day in the main invoice extract; pass as_of")
    return from_jalali_key(int(latest))


def as_of_date(value) -> dt.date:
    return as_date(value)


def run_date_of(day: dt.date) -> int:
    return to_jalali_key(day)


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# Monthly native check


def monthly_native_comparison(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """Every compared company-month of the native check with its per-source amounts (no threshold)."""
    inv, sub, led, sh, pub = _t(
        spark, root, "invoice_lines", "subsidiary_lines", "ledger_rows", "sheet_rows", "published_export"
    )
    return mn.monthly_native_comparison(inv, sub, led, sh, pub, start)


def reconcile_monthly_native(
    spark: SparkSession, root: str, as_of=None, start: int = 140400, threshold=100
) -> DataFrame:
    """Over-reported company-months in native currency, stamped with the run day."""
    day = resolve_as_of(spark, root, as_of)
    comparison = monthly_native_comparison(spark, root, start)
    return mn.monthly_native_anomalies(comparison, run_date_of(day), threshold)


def monthly_native_all_differences(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """Every compared company-month of the native check, both signs, with its direction."""
    return mn.with_direction(monthly_native_comparison(spark, root, start))


# Company check (millions of rials)

_COMPANY_INPUTS = ("invoice_lines", "subsidiary_lines", "ledger_rows", "sheet_rows", "published_sales", "company_dim")


def company_check_all_differences(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """Every company on either side with each side's whole millions and the signed difference."""
    return company.company_check(*_t(spark, root, *_COMPANY_INPUTS), start=start, rounding="half_even")


def reconcile_company_totals(spark: SparkSession, root: str, start: int = 140400, threshold=10) -> DataFrame:
    """Companies whose published export net sales exceed the recomputed ones by more than 10 million rials."""
    check = company.company_check(*_t(spark, root, *_COMPANY_INPUTS), start=start, rounding="half_even")
    return company.reconcile_company_totals(check, threshold)


def reconcile_company_totals_truncated(
    spark: SparkSession, root: str, start: int = 140300, threshold=1000
) -> DataFrame:
    """The long-period variant: from 140300, threshold 1000, file totals truncated toward zero."""
    check = company.company_check(*_t(spark, root, *_COMPANY_INPUTS), start=start, rounding="truncate")
    return company.reconcile_company_totals(check, threshold)


def company_check_by_month(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """The company check per company and month, both signs."""
    return company.company_check_by_month(*_t(spark, root, *_COMPANY_INPUTS[:5]), start=start)


def published_company_totals(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """Published export net sales per company in whole millions of rials, named from the dimension."""
    return company.published_company_totals(*_t(spark, root, "published_sales", "company_dim"), start=start)


def published_sales_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Published export net sales per company and day in whole millions of rials."""
    return company.published_sales_daily_totals(*_t(spark, root, "published_sales"))


def daily_net_export_sales(spark: SparkSession, root: str) -> DataFrame:
    """Main-system export net sales per company and business day in whole millions of rials."""
    return company.daily_net_export_sales(*_t(spark, root, "invoice_lines"))


def daily_source_gaps(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """Company-days whose published net sales in rials differ from the four sources."""
    return company.daily_source_gaps(*_t(spark, root, *_COMPANY_INPUTS[:5]), start=start)


def source_company_totals_export(spark: SparkSession, root: str, start: int = 140400, out: str | None = None) -> DataFrame:
    """Per-source company totals in millions, written as a UTF-8 CSV with a byte-order mark.

    Returns the rows as read back from the written file.
    """

    df = company.source_company_totals(*_t(spark, root, *_COMPANY_INPUTS[:4]), start=start)
    path = out or work_folder(spark, "source-company-totals")
    write_csv(df.repartition(1), path)
    return read_csv_table(spark, path, df.schema)


# USD checks and reports


def usd_monthly_all_differences(spark: SparkSession, root: str, start: int = 140300) -> DataFrame:
    """Every compared company-month of the USD check, both signs, with its direction."""
    inputs = _t(spark, root, "invoice_lines", "ledger_rows", "sheet_rows", "published_export", "usd_rates")
    return usd.usd_all_differences(usd.usd_comparison(*inputs, start=start))


def reconcile_monthly_usd(spark: SparkSession, root: str, start: int = 140300, threshold=10) -> DataFrame:
    """Company-months whose published USD value exceeds the converted sources by more than 10."""
    inputs = _t(spark, root, "invoice_lines", "ledger_rows", "sheet_rows", "published_export", "usd_rates")
    return usd.reconcile_monthly_usd(usd.usd_comparison(*inputs, start=start), threshold)


def usd_sales_total(spark: SparkSession, root: str, after: int = 14040101) -> DataFrame:
    """Export sales in USD over all time and strictly after a day, with monthly rates."""
    return usd.usd_sales_total(*_t(spark, root, "invoice_lines", "usd_rates"), after=after)


def usd_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Export sales in USD per month (the monthly breakdown of the USD total)."""
    return usd.usd_sales_by_month(*_t(spark, root, "invoice_lines", "usd_rates"))


def line_usd_values(spark: SparkSession, root: str) -> DataFrame:
    """Every main invoice line with its currency code, monthly rate and USD value."""
    return usd.line_usd_values(*_t(spark, root, "invoice_lines", "usd_rates"))


def monthly_export_trend(spark: SparkSession, root: str) -> DataFrame:
    """Main export sales in USD per company and month beside the previous month's."""
    return usd.monthly_export_trend(*_t(spark, root, "invoice_lines", "usd_rates"))


def top_companies_by_usd(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The five companies with the largest export sales in USD in each Jalali year."""
    return usd.top_companies_by_usd(*_t(spark, root, "invoice_lines", "usd_rates"), n=n)


def published_export_usd_monthly(spark: SparkSession, root: str, start: int = 140300) -> DataFrame:
    """Published export value in USD per company and month from each row's own rate."""
    return usd.published_export_usd_monthly(*_t(spark, root, "published_export"), start=start)


def published_export_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Published export company-months holding rows without a dollar rate."""
    return usd.published_export_rate_gaps(*_t(spark, root, "published_export"))


def rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Month and currency pairs used by export rows but missing from the rate table."""
    return usd.rate_gaps(*_t(spark, root, "invoice_lines", "ledger_rows", "sheet_rows", "usd_rates"))


def rate_sheet_validation(spark: SparkSession, root: str) -> DataFrame:
    """Missing, repeated and conflicting rates per currency and month of the rate sheet."""
    return usd.rate_sheet_validation(*_t(spark, root, "usd_rates", "currency_names"))


def rate_table(spark: SparkSession, root: str) -> DataFrame:
    """Checked monthly USD rates named by currency."""
    return joined_rates(*_t(spark, root, "usd_rates", "currency_names"))


# Stored history


def open_store(spark: SparkSession, root: str, store: str | None = None):
    """The history store: its own run folders at ``store`` (by default a new folder under the
    checkpoint folder) on top of the folder's ``anomaly_history`` table, read as the runs
    stored before it and never copied or written."""
    folder = store or work_folder(spark, "history-store")
    return HistoryStore(spark, folder, base=table_path(root, "anomaly_history"))


def current_anomalies(spark: SparkSession, root: str, as_of=None, start: int = 140400) -> DataFrame:
    """The newest stored run's anomalies when that run is the run day's, else no rows."""
    day = resolve_as_of(spark, root, as_of)
    return history.current_anomalies(read_table(spark, root, "anomaly_history"), run_date_of(day), start)


def history_latest_keys(spark: SparkSession, root: str) -> DataFrame:
    """The greatest stored run day and its month."""
    return history.history_latest_keys(read_table(spark, root, "anomaly_history"))


def latest_snapshot_pair(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored run day and the one before it."""
    return history.latest_snapshot_pair(read_table(spark, root, "anomaly_history"))


def top_anomalies(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten largest over-reported company-months of the newest stored run."""
    return history.top_anomalies(read_table(spark, root, "anomaly_history"), n)


def anomaly_persistence(spark: SparkSession, root: str) -> DataFrame:
    """How long each company-month has stayed flagged, with its longest unbroken streak."""
    return history.anomaly_persistence(read_table(spark, root, "anomaly_history"))


def history_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stored run: rows, company-months, total difference and rows stored twice."""
    return history.history_run_summary(read_table(spark, root, "anomaly_history"))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Company-months added, cleared or changed between the previous and the newest run."""
    return history.snapshot_diff(read_table(spark, root, "anomaly_history"))


def history_recheck(spark: SparkSession, root: str, start: int = 140400, threshold=100) -> DataFrame:
    """The newest stored anomalies against today's native comparison."""
    return history.history_recheck(
        read_table(spark, root, "anomaly_history"), monthly_native_comparison(spark, root, start), threshold
    )


def anomaly_history_dedup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The history with repeated rows reduced to one, replacing the stored table atomically."""
    return daily.rewrite_deduplicated(open_store(spark, root, store))


# Upstream freshness and messages


def job_freshness(spark: SparkSession, root: str, as_of=None, job_name: str = "sales_integrated_refresh") -> DataFrame:
    """How many days before the run day the upstream refresh job last finished."""
    return freshness.job_freshness(read_table(spark, root, "job_runs"), resolve_as_of(spark, root, as_of), job_name)


def job_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs per upstream job and Jalali month by status, with the last finish time."""
    return freshness.job_run_summary(read_table(spark, root, "job_runs"))


def alert_outbox(spark: SparkSession, root: str, as_of=None, start: int = 140400) -> DataFrame:
    """The one message row for the run day: current anomalies or an all-clear, with staleness."""
    day = resolve_as_of(spark, root, as_of)
    run_date = run_date_of(day)
    current = history.current_anomalies(read_table(spark, root, "anomaly_history"), run_date, start)
    fresh = freshness.job_freshness(read_table(spark, root, "job_runs"), day)
    return alerts.alert_outbox(current, fresh, run_date)


def company_alert_outbox(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The company-level message built from the truncated company check."""
    day = resolve_as_of(spark, root, as_of)
    rows = reconcile_company_totals_truncated(spark, root)
    fresh = freshness.job_freshness(read_table(spark, root, "job_runs"), day)
    return alerts.company_alert_outbox(rows, fresh, run_date_of(day))


# Daily run and its storage steps


def store_anomalies_once(spark: SparkSession, root: str, as_of=None, store: str | None = None) -> DataFrame:
    """Append the run day's native anomalies to the history unless the day is stored."""
    day = resolve_as_of(spark, root, as_of)
    hs = open_store(spark, root, store)
    anomalies = reconcile_monthly_native(spark, root, as_of=day)
    return daily.store_anomalies_once(hs, anomalies, run_date_of(day))


COMPANY_HISTORY_SCHEMA = "run_date int, company_name string, company_code int, difference bigint"


def company_check_history(spark: SparkSession, root: str, as_of=None, store: str | None = None) -> DataFrame:
    """The over-reported companies of every run day, after storing the run day's unless it is stored.

    The folder's ``company_history`` table holds the earlier runs and is only read.
    """
    day = resolve_as_of(spark, root, as_of)
    folder = store or work_folder(spark, "company-history")
    hs = HistoryStore(spark, folder, base=table_path(root, "company_history"), schema=COMPANY_HISTORY_SCHEMA)
    daily.store_anomalies_once(hs, reconcile_company_totals(spark, root), run_date_of(day))
    return hs.read()


def write_daily_snapshot(spark: SparkSession, root: str, as_of=None, snapshots: str | None = None) -> DataFrame:
    """Write the run day's native anomalies as a dated CSV snapshot; return the rows written."""
    day = resolve_as_of(spark, root, as_of)
    folder = snapshots or work_folder(spark, "snapshots")
    return daily.write_daily_snapshot(spark, reconcile_monthly_native(spark, root, as_of=day), folder, run_date_of(day))


def daily_run(
    spark: SparkSession, root: str, as_of=None, store: str | None = None, snapshots: str | None = None
) -> DataFrame:
    """One day end to end; returns the message row."""
    day = resolve_as_of(spark, root, as_of)
    hs = open_store(spark, root, store)
    folder = snapshots or f"{hs.root}/snapshots"
    return daily.daily_run(
        spark, hs, monthly_native_comparison(spark, root), read_table(spark, root, "job_runs"), day, folder
    )


def history_backfill(
    spark: SparkSession, root: str, from_day=None, to_day=None, store: str | None = None
) -> DataFrame:
    """Store every missed run day in a range once; by default from the first stored day to the run day."""
    hs = open_store(spark, root, store)
    last = as_of_date(to_day) if to_day is not None else resolve_as_of(spark, root)
    first = as_of_date(from_day) if from_day is not None else (daily.first_stored_day(hs) or last)
    return daily.history_backfill(hs, monthly_native_comparison(spark, root), first, last)


# Data quality and profiling

_FACTS = ("invoice_lines", "subsidiary_lines", "ledger_rows", "sheet_rows", "published_sales", "published_export")


def _facts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in _FACTS}


def duplicate_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines stored more than once, with copies and the extra net amount."""
    return quality.duplicate_invoice_lines(*_t(spark, root, "invoice_lines", "subsidiary_lines"))


def invoice_documents(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines rolled up to documents, flagging documents loaded more than once."""
    return quality.invoice_documents(*_t(spark, root, "invoice_lines", "subsidiary_lines"))


def source_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count beside distinct key and company counts per fact table."""
    return quality.source_key_profile(_facts(spark, root))


def unknown_companies(spark: SparkSession, root: str) -> DataFrame:
    """Company codes used by fact rows but missing from the company dimension."""
    return quality.unknown_companies(_facts(spark, root), read_table(spark, root, "company_dim"))


def company_row_share(spark: SparkSession, root: str) -> DataFrame:
    """Each company's share of the rows of each fact table."""
    return quality.company_row_share(_facts(spark, root))


def currency_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw currency label per source with the code it maps to, exact and trimmed."""
    return quality.currency_label_audit(*_t(spark, root, *_FACTS[:4]))


def company_dim_name_issues(spark: SparkSession, root: str) -> DataFrame:
    """Company names that differ from their normalised Persian spelling."""
    return quality.company_dim_name_issues(read_table(spark, root, "company_dim"))


def ledger_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines repeating every column of the line before them."""
    return quality.ledger_repeated_lines(read_table(spark, root, "ledger_rows"))


def ledger_origin_totals(spark: SparkSession, root: str) -> DataFrame:
    """Parsed ledger amounts per origin label and month, and whether the origin filter keeps them."""
    return quality.ledger_origin_totals(read_table(spark, root, "ledger_rows"))


def returns_ratio_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Returns as a share of export sales per company and month, by rial value."""
    return quality.returns_ratio_monthly(read_table(spark, root, "invoice_lines"))


def invoice_type_pivot(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """Main export native amounts per company and month split into sales, returns and other."""
    return quality.invoice_type_pivot(read_table(spark, root, "invoice_lines"), start)


def export_sales_by_currency_month(spark: SparkSession, root: str) -> DataFrame:
    """Main export sales, returns and net per month in each currency's own units."""
    return quality.export_sales_by_currency_month(read_table(spark, root, "invoice_lines"))


def company_currency_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each currency in a company's export sale lines per Jalali year."""
    return quality.company_currency_mix(read_table(spark, root, "invoice_lines"))


def subsidiary_daily_rollup(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """Subsidiary amounts rounded per day, company and label, then summed to the month."""
    return quality.subsidiary_daily_rollup(read_table(spark, root, "subsidiary_lines"), start)


def jalali_load_days(spark: SparkSession, root: str) -> DataFrame:
    """Lines loaded per Jalali load day, and how many belong to an earlier business month."""
    return quality.jalali_load_days(*_t(spark, root, "invoice_lines", "subsidiary_lines"))


def late_line_restatements(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Restated closed months; the cut-off defaults to the start of the run day."""
    cut = cutoff if cutoff is not None else dt.datetime.combine(resolve_as_of(spark, root), dt.time())
    return quality.late_line_restatements(read_table(spark, root, "invoice_lines"), cut)


def outlier_lines(spark: SparkSession, root: str, factor: int = 20) -> DataFrame:
    """Main lines whose net amount exceeds 20 times their company's exact median line."""
    return quality.outlier_lines(read_table(spark, root, "invoice_lines"), factor)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of line net amounts per company."""
    return quality.approx_amount_quantiles(read_table(spark, root, "invoice_lines"))


def approx_distinct_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct invoice documents per company and month."""
    return quality.approx_distinct_invoices(read_table(spark, root, "invoice_lines"))


def company_month_coverage(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """Which inputs hold rows for each company-month, and whether it is compared."""
    inputs = _t(spark, root, "invoice_lines", "subsidiary_lines", "ledger_rows", "sheet_rows", "published_export")
    return quality.company_month_coverage(*inputs, start=start)


def export_rows_union(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """The export rows of the four source systems stacked into one canonical table."""
    return quality.export_rows_union(*_t(spark, root, *_FACTS[:4]), start=start)


# Ingest


def ingest_invoice_extract(spark: SparkSession, root: str, start: int = 140400, out: str | None = None) -> DataFrame:
    """Both invoice systems written as one canonical table partitioned by month."""
    main, sub = _t(spark, root, "invoice_lines", "subsidiary_lines")
    return ingest.ingest_invoice_extract(spark, main, sub, out or work_folder(spark, "invoice-extract"), start)


def ingest_ledger_file(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ledger text written as typed rows, with a quarantine of values that do not parse."""
    base = out or work_folder(spark, "ledger")
    return ingest.ingest_ledger_file(spark, read_table(spark, root, "ledger_rows"), f"{base}/typed", f"{base}/quarantine")


def ingest_sheet_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The workbook rows written in the canonical typed schema."""
    return ingest.ingest_sheet_workbooks(spark, read_table(spark, root, "sheet_rows"), out or work_folder(spark, "sheet"))


def load_export_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A folder of delimited ledger files and .xlsx workbooks loaded into one typed table."""
    return ingest.load_export_files(spark, root, out or work_folder(spark, "export-files"))


def flagged_month_lines(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """Source rows behind each company-month flagged by the newest stored run."""
    inputs = _t(spark, root, "anomaly_history", "invoice_lines", "subsidiary_lines", "ledger_rows", "sheet_rows")
    return drilldown.flagged_month_lines(*inputs, start=start)


def source_share_monthly(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """Each source's share of the recomputed native total per company and month, and the dominant source."""
    inputs = _t(spark, root, "invoice_lines", "subsidiary_lines", "ledger_rows", "sheet_rows")
    return mn.source_share_monthly(*inputs, start=start)


def difference_causes(spark: SparkSession, root: str, start: int = 140400, threshold=100) -> DataFrame:
    """How much of each over-reported company-month's difference known data faults account for."""
    inputs = _t(spark, root, "invoice_lines", "subsidiary_lines", "ledger_rows", "job_runs")
    return causes.difference_causes(monthly_native_comparison(spark, root, start), *inputs, threshold=threshold)


def double_booked_sales(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """Export sales recorded in more than one source system, which the checks count twice."""
    return causes.double_booked_sales(*_t(spark, root, *_FACTS[:4]), start=start)


def rebuild_published_export(spark: SparkSession, root: str, start: int = 140400, out: str | None = None) -> DataFrame:
    """The published monthly export table rebuilt from the sources, replacing an earlier rebuild as a whole."""
    rows = republish.rebuilt_export(*_t(spark, root, *_FACTS[:4], "usd_rates"), start=start)
    table = VersionedFolders(spark, out or work_folder(spark, "published-export"), "published-export")
    path = table.new()
    rows.write.parquet(path)
    table.make_current(path)
    return spark.read.schema(rows.schema).parquet(table.current())


def rows_behind_gaps(spark: SparkSession, root: str, start: int = 140400, slack: int = 5) -> DataFrame:
    """The few source rows that account for each company-day's gap between published and recomputed sales."""
    return gap_rows.rows_behind_gaps(daily_source_gaps(spark, root, start), *_t(spark, root, *_FACTS[:4]), slack=slack)


def usd_check_rate_effect(spark: SparkSession, root: str, start: int = 140300, threshold=10) -> DataFrame:
    """How much of the USD check's differences comes from rows without a rate for their month."""
    inputs = _t(spark, root, "invoice_lines", "ledger_rows", "sheet_rows", "published_export", "usd_rates")
    comparison = usd.usd_comparison(*inputs, start=start)
    return rate_effect.usd_check_rate_effect(comparison, *inputs[:3], inputs[4], start=start, threshold=threshold)


def currency_label_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The currency probably meant by each label that the alias map misses."""
    return labels.suggested_labels(*_t(spark, root, *_FACTS[:4]))


def over_reporting_start(spark: SparkSession, root: str, start: int = 140400, threshold: int = 100) -> DataFrame:
    """The month from which each company's published exports began to exceed its sources."""
    return trends.over_reporting_start(monthly_native_comparison(spark, root, start), threshold)


def expected_late_sales(spark: SparkSession, root: str) -> DataFrame:
    """How much of each month's export sales is loaded, and what it should grow to once late lines are in."""
    return trends.expected_late_sales(read_table(spark, root, "invoice_lines"))


def rolling_line_sizes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each company's usual and extreme invoice-line size over twelve months, from stored daily summaries."""
    path = out or work_folder(spark, "daily-line-sizes")
    line_sizes.store_daily_sizes(read_table(spark, root, "invoice_lines"), path)
    return line_sizes.rolling_line_sizes(spark, path)


def alert_replay(spark: SparkSession, root: str, start: int = 140400) -> DataFrame:
    """The daily message for every stored run day, rebuilt from the history and the job log."""
    return alerts.alert_replay(*_t(spark, root, "anomaly_history", "job_runs"), start=start)
