"""The delimited-text ledger export, typed.

Dates and amounts arrive as text with thousands commas, Persian digits,
padding and junk. Parsing is a chain of built-in expressions; rows never leave
the JVM. Values that are present but do not parse are kept as NULL in the typed
table and listed, with their raw text, in a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, IntegerType, StringType, StructField, StructType

from ..functions.jalali import year_month
from ..functions.numbers import parse_amount, parse_date_key
from ..functions.text import strip_text
from .files import read_delimited

# The ledger origin that holds the export ledger lines.
LEDGER_ORIGIN = "JameMali"

# The ledger export as text: every value is kept as written until parsed.
LEDGER_TEXT_SCHEMA = StructType(
    [
        StructField("row_no", LongType()),
        StructField("table_info", StringType()),
        StructField("company_code", IntegerType()),
        StructField("main_date", StringType()),
        StructField("currency_desc", StringType()),
        StructField("net_amount", StringType()),
        StructField("real_amount", StringType()),
    ]
)

LEDGER_COLUMNS = (
    "row_no",
    "table_info",
    "company_code",
    "date_key",
    "year_month",
    "currency_desc",
    "net_amount",
    "real_amount",
)


def parse_ledger(ledger_rows: DataFrame) -> DataFrame:
    """One typed row per ledger text row; unparseable values become NULL."""
    date_key = parse_date_key("main_date")
    return ledger_rows.select(
        "row_no",
        "table_info",
        "company_code",
        date_key.alias("date_key"),
        year_month(date_key).alias("year_month"),
        "currency_desc",
        parse_amount("net_amount").alias("net_amount"),
        parse_amount("real_amount").alias("real_amount"),
    )


def ledger_quarantine(ledger_rows: DataFrame) -> DataFrame:
    """Rows whose non-empty date or amount text did not parse, with the raw text.

    One row per rejected value: ``row_no``, ``field`` and ``raw_text``.
    """
    checks = [
        ("main_date", parse_date_key("main_date")),
        ("net_amount", parse_amount("net_amount")),
        ("real_amount", parse_amount("real_amount")),
    ]
    rejected = F.array(
        *[
            F.when(
                (strip_text(name) != "") & parsed.isNull(),
                F.struct(F.lit(name).alias("field"), F.col(name).alias("raw_text")),
            )
            for name, parsed in checks
        ]
    )
    return (
        ledger_rows.select("row_no", F.explode(F.filter(rejected, lambda x: x.isNotNull())).alias("r"))
        .select("row_no", "r.field", "r.raw_text")
    )


def export_ledger(ledger: DataFrame, origin: str = LEDGER_ORIGIN) -> DataFrame:
    """Typed ledger rows of the export origin (exact text match, so padded labels drop)."""
    return ledger.where(F.col("table_info") == origin)


def read_ledger_export(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The delimited ledger exports at ``path``, a file or a folder, as text rows."""
    return read_delimited(spark, path, LEDGER_TEXT_SCHEMA, sep)
