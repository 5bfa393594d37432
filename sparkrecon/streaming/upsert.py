"""Incremental upsert of invoice lines into a clean line table.

A line's copies are exact copies of the whole row, so merging a batch into the
target means inserting the keys the target does not hold yet. Each micro-batch
is reduced to one row per (source, line_id), anti-joined with the target and
appended; applying a batch twice appends nothing the second time, so a replay
after a stop cannot create double rows. Lines are never filtered by load time,
so late lines land whenever they arrive. The greatest ``loaded_at`` applied is
recorded beside the table after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..sources.invoices import INVOICE_COLUMNS
from .streams import run_batches

KEY = ["source", "line_id"]


def _has_rows(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _stored(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The target's rows; a folder that a stop left without finished files has none."""
    return spark.read.schema(StructType([*schema.fields, StructField("load_day", DateType())])).parquet(target)


def apply_batch(spark: SparkSession, batch: DataFrame, target: str, progress: str, epoch: int = 0) -> None:
    """Merge one batch of tagged lines into ``target`` by key and record the load watermark.

    The target is partitioned by load day. Copies of a line share their load
    time, so only the batch's days are searched for its keys: a semi join finds
    the keys already stored and the batch is anti-joined with that small result.
    Each batch records its greatest ``loaded_at`` under ``progress/epoch=<n>``,
    anew if it is applied again; the applied watermark is the greatest of them.
    """
    new = batch.select(*INVOICE_COLUMNS).dropDuplicates(KEY)
    schema = new.schema
    new = new.withColumn("load_day", F.to_date("loaded_at"))
    if _has_rows(spark, target):
        keys = [*KEY, "load_day"]
        stored = _stored(spark, target, schema).select(*keys).join(new.select(*keys), keys, "left_semi")
        new = new.join(stored, keys, "left_anti")
    # Rebalancing gathers a day's lines in as few files as their size needs.
    new.hint("rebalance", "load_day").write.mode("append").partitionBy("load_day").parquet(target)
    batch.agg(F.max("loaded_at").alias("max_loaded_at")).write.mode("overwrite").parquet(f"{progress}/epoch={epoch}")


def applied_watermark(spark: SparkSession, progress: str):
    """The greatest ``loaded_at`` applied so far (NULL before the first batch)."""
    if not _has_rows(spark, progress):
        return None
    schema = "max_loaded_at timestamp_ntz, epoch int"
    return spark.read.schema(schema).parquet(progress).agg(F.max("max_loaded_at")).first()[0]


def upsert_invoice_stream(spark: SparkSession, lines_stream: DataFrame, target: str, state: str) -> DataFrame:
    """Run the upsert stream over all available lines and return the target table."""
    progress = f"{state}/progress"
    run_batches(lines_stream, lambda df, epoch: apply_batch(spark, df, target, progress, epoch), f"{state}/_checkpoints/upsert")
    schema = lines_stream.select(*INVOICE_COLUMNS).schema
    if not _has_rows(spark, target):
        return spark.createDataFrame([], schema)
    return _stored(spark, target, schema).select(*INVOICE_COLUMNS)
