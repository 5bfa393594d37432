"""The outgoing message: one row that is either an alert with a table or an all-clear.

Nothing is sent from here; the row is the outbox, and delivery belongs to
whatever mail service the team uses. The message is built in one global
aggregation: the anomaly rows and the one freshness row are stacked and folded
into a single row, so no join is needed. The HTML table collects the rows of a
single run's anomalies, which are bounded by companies times months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jalali import jalali_date_key, jalali_key_to_date
from ..functions.messages import html_row, json_payload
from .monthly_native import HISTORY_COLUMNS

DEFAULT_TO = "sales-alerts@example.org"


def _header_html(columns: list[str]) -> str:
    return "<tr>" + "".join(f"<th>{c}</th>" for c in columns) + "</tr>"


def compose_messages(
    rows: DataFrame,
    freshness: DataFrame,
    columns: list[str],
    order_by: list[str],
    title: str,
    to: str = DEFAULT_TO,
    cc: list[str] | None = None,
) -> DataFrame:
    """One message row per ``run_date``: the rows to report and that run's ``days_stale``.

    ``rows`` and ``freshness`` both carry ``run_date``; ``freshness`` has one
    row per run to report, so a run without rows still gets an all-clear.
    """
    item_type = f"struct<{','.join(f'{c}:{t}' for c, t in _types(rows, order_by))},html:string>"
    stacked = rows.select(
        F.col("run_date").cast("int").alias("run_date"),
        F.struct(*[F.col(c) for c in order_by], html_row(columns).alias("html")).alias("item"),
        F.lit(1).alias("n"),
        F.lit(None).cast("int").alias("days_stale"),
    ).unionByName(
        freshness.select(
            F.col("run_date").cast("int").alias("run_date"),
            F.lit(None).cast(item_type).alias("item"),
            F.lit(0).alias("n"),
            F.col("days_stale").cast("int").alias("days_stale"),
        )
    )
    folded = stacked.groupBy("run_date").agg(
        F.sum("n").cast("long").alias("anomaly_count"),
        F.max("days_stale").alias("days_stale"),
        F.array_sort(F.collect_list("item")).alias("items"),
    )
    stale = F.coalesce(F.col("days_stale").cast("string"), F.lit("an unknown number of"))
    alert = F.col("anomaly_count") > 0
    status = F.when(alert, F.lit("alert")).otherwise(F.lit("all_clear"))
    subject = F.when(
        alert, F.format_string(f"{title} %d: %d anomalies", F.col("run_date"), F.col("anomaly_count"))
    ).otherwise(F.format_string(f"{title} %d: all clear", F.col("run_date")))
    table = F.concat(
        F.lit("<table>" + _header_html(columns)),
        F.array_join(F.transform("items", lambda x: x["html"]), ""),
        F.lit("</table>"),
    )
    freshness_line = F.concat(F.lit("<p>Upstream data was last refreshed "), stale, F.lit(" days ago.</p>"))
    body = F.when(
        alert,
        F.concat(F.lit("<p>Over-reported rows found.</p>"), freshness_line, table),
    ).otherwise(F.concat(F.lit("<p>No anomalies found.</p>"), freshness_line))
    message = folded.select("run_date", status.alias("status"), "anomaly_count", subject.alias("subject"), body.alias("body"))
    return message.withColumn("payload", json_payload(to, cc or [], F.col("subject"), F.col("body")))


def compose_message(
    rows: DataFrame,
    freshness: DataFrame,
    run_date: int,
    columns: list[str],
    order_by: list[str],
    title: str,
    to: str = DEFAULT_TO,
    cc: list[str] | None = None,
) -> DataFrame:
    """Exactly one message row for ``run_date`` from its rows and the one-row freshness table."""
    day = F.lit(run_date).cast("int").alias("run_date")
    return compose_messages(
        rows.withColumn("run_date", day),
        freshness.select(day, "days_stale"),
        columns,
        order_by,
        title,
        to,
        cc,
    )


def _types(df: DataFrame, cols: list[str]) -> list[tuple[str, str]]:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [(c, fields[c]) for c in cols]


def alert_outbox(anomalies: DataFrame, freshness: DataFrame, run_date: int, **kw) -> DataFrame:
    """The daily message for the monthly native check."""
    return compose_message(
        anomalies,
        freshness,
        run_date,
        HISTORY_COLUMNS,
        ["company_code", "year_month"],
        "Export reconciliation",
        **kw,
    )


def company_alert_outbox(company_rows: DataFrame, freshness: DataFrame, run_date: int, **kw) -> DataFrame:
    """The company-level message for the truncated company check."""
    return compose_message(
        company_rows,
        freshness,
        run_date,
        ["company_name", "company_code", "difference"],
        ["company_code"],
        "Export company check",
        **kw,
    )


def alert_replay(history: DataFrame, job_runs: DataFrame, start: int = 140400, job_name: str = "sales_integrated_refresh") -> DataFrame:
    """The message the daily run sent, or would have sent, on every stored run day.

    A run day reports its own stored rows (from month ``start`` on). Its
    staleness is measured from the job's latest finish on or before that day:
    run days and job finishes are put on one time line and the latest finish
    is carried forward with a window. Job finishes are first reduced to one
    row per day, so the time line is bounded by the calendar, not by the size
    of the job log.
    """
    runs = history.select("run_date").distinct()
    finishes = (
        job_runs.where((F.col("job_name") == job_name) & F.col("last_run_ts").isNotNull())
        .groupBy(jalali_date_key("last_run_ts").alias("day_key"))
        .agg(F.max(F.col("last_run_ts").cast("timestamp_ntz")).alias("ts"))
    )
    timeline = runs.select(
        F.col("run_date").alias("day_key"), F.lit(1).alias("order"), F.lit(None).cast("timestamp_ntz").alias("ts"),
    ).unionByName(finishes.select("day_key", F.lit(0).alias("order"), "ts"))
    upto = Window.orderBy("day_key", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = timeline.withColumn("last_ts", F.max("ts").over(upto)).where(F.col("order") == 1)
    freshness = carried.select(
        F.col("day_key").alias("run_date"),
        F.datediff(jalali_key_to_date("day_key"), F.to_date("last_ts")).alias("days_stale"),
    )
    rows = history.where(F.col("year_month") >= start)
    return compose_messages(rows, freshness, HISTORY_COLUMNS, ["company_code", "year_month"], "Export reconciliation")
