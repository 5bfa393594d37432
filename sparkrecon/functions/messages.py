"""Message formatting as column expressions: escaped HTML tables and JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape_html(c: Column) -> Column:
    """Escape text for HTML: &, <, >, double and single quotes."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def html_row(columns: list[str]) -> Column:
    cells = [
        F.concat(F.lit("<td>"), escape_html(F.coalesce(F.col(c).cast("string"), F.lit(""))), F.lit("</td>"))
        for c in columns
    ]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))


def html_table(df: DataFrame, columns: list[str], order_by: list[str]) -> DataFrame:
    """One row holding ``df`` as an escaped HTML table without an index, ordered by ``order_by``.

    The rows are folded into a single value, so this is for bounded inputs
    such as one run's anomalies.
    """
    items = df.select(F.struct(*[F.col(c) for c in order_by], html_row(columns).alias("html")).alias("item"))
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in columns) + "</tr>"
    return items.agg(
        F.concat(
            F.lit("<table>" + header),
            F.coalesce(F.array_join(F.transform(F.array_sort(F.collect_list("item")), lambda x: x["html"]), ""), F.lit("")),
            F.lit("</table>"),
        ).alias("html")
    )


def json_payload(to: Column | str, cc: list[str], subject: Column, body: Column) -> Column:
    """The outgoing message as JSON: recipient, cc list, subject and body; no credentials."""
    recipient = F.lit(to) if isinstance(to, str) else to
    return F.to_json(
        F.struct(
            recipient.alias("to"),
            F.array(*[F.lit(a) for a in cc]).cast("array<string>").alias("cc"),
            subject.alias("subject"),
            body.alias("body"),
        )
    )
