"""Monthly export totals that stay right while lines are corrected, moved or cancelled.

Lines arrive as numbered versions, in any order. For every line the highest
version so far is kept. When a higher one arrives, what the earlier one added to
its company and month is taken back, and the new one is added. Each micro-batch
writes the versions it accepted and its changes to the totals under its own
number, so a batch that is repeated after a stop replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jalali import year_month
from ..functions.numbers import WIDE_MONEY, signed_by_type
from ..functions.text import native_amount
from ..operators.relational import parts_for
from .streams import run_batches

KEYS = ["company_code", "year_month"]
VERSIONS = f"line_id bigint, version int, company_code int, year_month int, amount {WIDE_MONEY}, counted boolean"
CHANGES = f"company_code int, year_month int, net {WIDE_MONEY}, lines bigint"


def corrected_totals(changes: DataFrame, folder: str) -> DataFrame:
    """Net export sales and number of lines per company and month after all changes streamed so far.

    ``changes`` is a stream of invoice lines with a ``version`` and whether it is
    ``cancelled``. Only the highest version of a line counts, if it isn't
    cancelled and is an export line with a company and a day. Late, repeated and
    outdated versions are all allowed. ``folder`` keeps the progress; started
    again with the same folder, the stream goes on where it stopped.
    """
    spark = changes.sparkSession
    for name, schema in (("versions", VERSIONS), ("changes", CHANGES)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}/batch=-1")
    exported = (F.col("sale_type") == 2) & F.col("company_code").isNotNull() & F.col("date_key").isNotNull() & ~F.col("cancelled")
    versions = changes.select(
        "line_id",
        F.col("version").cast("int").alias("version"),
        "company_code",
        year_month("date_key").alias("year_month"),
        signed_by_type(native_amount("currency_desc", "net_amount", "real_amount"), "invoice_type").cast(WIDE_MONEY).alias("amount"),
        F.coalesce(exported, F.lit(False)).alias("counted"),
    )

    def take(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        stored = session.read.schema(f"{VERSIONS}, batch int").parquet(f"{folder}/versions").where(F.col("batch") < number)
        # More lines make more parts, not larger ones. The batch has a session of its own, so the caller's setting stays.
        session.conf.set("spark.sql.shuffle.partitions", parts_for(spark, batch.count() + stored.count()))
        newest = _highest(batch)
        known = _highest(stored.join(newest.select("line_id"), "line_id", "left_semi")).withColumnRenamed("latest", "earlier")
        accepted = newest.join(known, "line_id", "left").where("earlier IS NULL OR latest.version > earlier.version")
        path = f"{folder}/versions/batch={number}"
        accepted.select("line_id", "latest.*", F.col("earlier")).write.mode("overwrite").parquet(path)
        accepted = session.read.schema(f"{VERSIONS}, earlier struct<version:int,company_code:int,year_month:int,amount:{WIDE_MONEY},counted:boolean>").parquet(path)
        moves = _signed(accepted, 1).unionByName(_signed(accepted.select("earlier.*"), -1))
        moves.groupBy(*KEYS).agg(F.sum("net").cast(WIDE_MONEY).alias("net"), F.sum("lines").alias("lines")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    run_batches(versions, take, f"{folder}/progress")
    totals = spark.read.schema(CHANGES).parquet(f"{folder}/changes").groupBy(*KEYS)
    return totals.agg(F.sum("net").cast(WIDE_MONEY).alias("net"), F.sum("lines").cast("bigint").alias("lines")).where("lines > 0")


def _highest(versions: DataFrame) -> DataFrame:
    """The highest version of each line as ``latest``."""
    value = F.struct("version", *KEYS, "amount", "counted")
    return versions.groupBy("line_id").agg(F.max_by(value, "version").alias("latest"))


def _signed(lines: DataFrame, sign: int) -> DataFrame:
    return lines.where("counted").select(*KEYS, (F.col("amount") * sign).cast(WIDE_MONEY).alias("net"), F.lit(sign).cast("bigint").alias("lines"))
