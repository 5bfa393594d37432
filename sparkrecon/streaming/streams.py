"""Structured Streaming building blocks.

Sources are Parquet files landing in a folder. Aggregations keep their state
in the stream's state store and emit the complete result table on every
micro-batch; ``foreachBatch`` overwrites a Parquet table with it. Replaying a
micro-batch after a stop therefore rewrites the same table instead of adding
to it, and progress (source offsets and state) lives in the checkpoint, so a
restart resumes where the stream stopped without counting a line twice.

No watermark is set on purpose: lines that arrive months late still update
their month. State is one row per aggregation key (company, month or day,
label), which grows with the calendar and the companies, not with lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources.tables import read_table, table_path

# Files read at once: a backlog is worked off in steps, and a stop repeats one of them.
FILES_PER_BATCH = 256


def read_table_stream(
    spark: SparkSession, folder: str, schema: StructType, glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files anywhere under ``folder`` whose names match ``glob``, read as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A table as a file stream: its folder of part files, or the single file of that name."""
    schema = read_table(spark, root, name).schema
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return read_table_stream(spark, path, schema, files_per_batch=files_per_batch)
    return read_table_stream(spark, root, schema, glob=f"{name}.parquet", files_per_batch=files_per_batch)


def start_to_table(aggregated: DataFrame, table: str, checkpoint: str):
    """Start a streaming aggregation over all available input that keeps its complete result in ``table``."""

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(write).trigger(availableNow=True).start()


def finish_table(query, aggregated: DataFrame, table: str) -> None:
    """Wait for a query from :func:`start_to_table`; an input without files leaves an empty table."""
    query.awaitTermination()
    if not _exists(aggregated.sparkSession, table):
        aggregated.sparkSession.createDataFrame([], aggregated.schema).write.mode("ignore").parquet(table)


def run_to_table(aggregated: DataFrame, table: str, checkpoint: str) -> None:
    """Run a streaming aggregation over all available input, keeping its complete result in ``table``."""
    finish_table(start_to_table(aggregated, table, checkpoint), aggregated, table)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def run_batches(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a stream over all available input, handing each micro-batch to ``apply``."""
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
