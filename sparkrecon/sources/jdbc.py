"""Database sources and sinks through Spark's JDBC data source.

Reads are split into parallel range queries on a numeric column when bounds
are given, so a large table is not pulled through one connection. Writes are
batched inserts; the anomaly history is small, so it is written from one
partition to keep the append a single commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partitioning: dict | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """A table or view; ``partitioning`` = {column, lowerBound, upperBound, numPartitions} splits the read."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in {**(properties or {}), **(partitioning or {})}.items():
        reader = reader.option(key if key != "column" else "partitionColumn", value)
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """The result of a query run in the database (aggregation pushed to the database by hand)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Insert the rows into ``table`` in one transaction (one partition, batched statements)."""
    writer = df.coalesce(1).write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
