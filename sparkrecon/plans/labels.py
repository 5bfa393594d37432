"""Suggestions for currency labels that the alias map misses."""

from __future__ import annotations

from functools import reduce
from string import ascii_uppercase as CAPITALS
from string import digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import CURRENCY_ALIASES, strip_text
from ..sql_fragments import strip


def suggested_labels(invoice_lines: DataFrame, subsidiary_lines: DataFrame, ledger_rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The known currency label or labels nearest to each unknown one, with the code they stand for.

    Distance counts inserted, deleted and replaced characters; the case of A to Z
    doesn't matter. A known label is suggested up to a third of its length.
    ``rows`` counts the source rows with the unknown label. Labels are counted
    before any text work, so that is done once for each distinct one.
    """
    sources = [df.groupBy("currency_desc").agg(F.count(F.lit(1)).alias("rows")) for df in (invoice_lines, subsidiary_lines, ledger_rows, sheet_rows)]
    labels = reduce(DataFrame.unionByName, sources).groupBy(strip_text("currency_desc").alias("label")).agg(F.sum("rows").cast("bigint").alias("rows"))
    unknown = labels.where((F.col("label") != "") & ~F.col("label").isin(list(CURRENCY_ALIASES)))
    plain = lambda text: F.translate(text, CAPITALS, CAPITALS.lower())
    near = [
        F.struct(F.levenshtein(plain(F.col("label")), plain(F.lit(known))).alias("distance"), F.lit(known).alias("suggested_label"), F.lit(code).alias("suggested_code"))
        for known, code in CURRENCY_ALIASES.items()
    ]
    fits = F.filter(F.array(*near), lambda n: n["distance"] * 3 <= F.length(n["suggested_label"]))
    nearest = F.filter("fits", lambda n: n["distance"] == F.array_min("fits")["distance"])
    found = unknown.withColumn("fits", fits).select("label", "rows", F.explode(nearest).alias("near"))
    return found.select("label", "near.suggested_label", "near.suggested_code", "near.distance", "rows")


# The same answer as a DuckDB statement; the tests compare the job with it.
# DuckDB counts bytes, so Arabic and Persian letters are first written as one-byte signs that labels don't need.
_LETTERS = "".join(map(chr, range(0x0621, 0x064B))) + "پچژگکی"
_SIGNS = (CAPITALS + digits + "!#$%&()*+,-./:;<=>?@")[: len(_LETTERS)]
_PLAIN = f"translate({{}}, '{CAPITALS}{_LETTERS}', '{CAPITALS.lower()}{_SIGNS}')"
_LABELS = " UNION ALL ".join(f"SELECT currency_desc FROM {t}" for t in ("invoice_lines", "subsidiary_lines", "ledger_rows", "sheet_rows"))
_PAIRS = ", ".join(f"('{label}', '{code}')" for label, code in CURRENCY_ALIASES.items())
SUGGESTED_LABELS_SQL = f"""
WITH labels AS (SELECT {strip('currency_desc')} AS label, count(*) AS "rows" FROM ({_LABELS}) GROUP BY 1),
known(suggested_label, suggested_code) AS (VALUES {_PAIRS}),
fits AS (
  SELECT label, suggested_label, suggested_code, "rows",
         CAST(levenshtein({_PLAIN.format('label')}, {_PLAIN.format('suggested_label')}) AS INTEGER) AS distance
  FROM labels, known WHERE label <> '' AND label NOT IN (SELECT suggested_label FROM known)
)
SELECT label, suggested_label, suggested_code, distance, "rows" FROM fits WHERE 3 * distance <= length(suggested_label)
QUALIFY distance = min(distance) OVER (PARTITION BY label)"""
