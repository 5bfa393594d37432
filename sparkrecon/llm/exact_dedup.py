"""Exact duplicates found by sorting the corpus by content.

Texts are equal when they are identical after all ASCII blanks are deleted.
Spark's range partitioning samples the texts' beginnings for splitters and cuts
the sorted order into partitions; each is sorted on its own (spilling to disk if
need be), which places equal texts next to each other, and every text is compared
in full with its neighbour. A beginning that more texts share than one partition
should carry is dealt over several parts by document id, and the parts' winners
are compared afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecon.llm.texts import stored, text_of, without_blanks

PREFIX_CHARS = 64


def label_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most characters in the original stays, then
    the smallest doc_id; a null doc_id comes last. Null texts equal empty ones.
    Of rows repeated with one doc_id a single row is kept.
    """
    ranked = _ranked(docs.select("doc_id", "text"), carried=("doc_id",))
    return ranked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns; see ``label_copies`` for which."""
    return _ranked(docs, carried=docs.columns).filter("kept").select("row.*")


def _ranked(docs: DataFrame, carried) -> DataFrame:
    text = text_of("text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crowded = _crowded(docs.select(F.xxhash64(_prefix(text)).alias("beginning")), partitions)
    placed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"),
        F.struct((-F.length(text)).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id")).alias("rank"),
        without_blanks(text).alias("body"),
        _prefix(text).alias("prefix"),
    ).withColumn("beginning", F.xxhash64("prefix"))
    # There are fewer crowded beginnings than partitions, so their table is small.
    placed = placed.join(F.broadcast(crowded), "beginning", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("rank.id"), F.col("parts")))
    placed = placed.repartitionByRange("prefix", "part")

    by_content = Window.partitionBy("prefix", "part").orderBy("body", "rank")
    changes = ~F.col("body").eqNullSafe(F.lag("body").over(by_content))
    runs = placed.withColumn("starts", changes.cast("int")).withColumn(
        "run", F.sum("starts").over(by_content.rowsBetween(Window.unboundedPreceding, 0))
    )
    run = Window.partitionBy("prefix", "part", "run")
    ranked = runs.select(
        "row", "rank", "parts", "prefix", "part", "run", "starts", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256")
    ).select(
        "row",
        "parts",
        "rank",
        "text_sha256",
        (F.col("starts") == 1).alias("leads"),
        F.min("rank").over(run).alias("best"),
        F.count(F.lit(1)).over(run).alias("n"),
    )
    if crowded.isEmpty():
        return ranked.select("row", F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"), F.col("leads").alias("kept"), "text_sha256")

    # Copies dealt over several parts: one leader a part and text is left to compare.
    ranked = stored(ranked, "sorted-texts")
    leaders = ranked.filter("leads AND parts > 1").groupBy("text_sha256")
    merged = leaders.agg(F.min("best").alias("winner"), F.sum("n").alias("total"), F.count(F.lit(1)).alias("found"))
    merged = stored(merged.filter("found > 1").drop("found"), "shared-texts")
    return ranked.join(merged, "text_sha256", "left").select(
        "row",
        F.coalesce("winner", "best")["id"].alias("keep_id"),
        F.coalesce("total", "n").alias("group_size"),
        (F.col("leads") & (F.col("winner").isNull() | F.col("best").eqNullSafe(F.col("winner")))).alias("kept"),
        "text_sha256",
    )


def _prefix(text: Column) -> Column:
    """The first characters of the text without blanks, from as little of it as needed."""
    start = without_blanks(F.substring(text, 1, 4 * PREFIX_CHARS))
    whole = F.substring(without_blanks(text), 1, PREFIX_CHARS)
    return F.when(F.length(start) >= PREFIX_CHARS, F.substring(start, 1, PREFIX_CHARS)).otherwise(whole)


def _crowded(beginnings: DataFrame, partitions: int) -> DataFrame:
    """(beginning, parts) of those that more rows share than an even partition holds."""
    even = max(beginnings.count() / partitions, 1)
    counts = beginnings.groupBy("beginning").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > even)
    return stored(counts.select("beginning", (F.ceil(F.col("n") / even) + 1).cast("int").alias("parts")), "crowded-beginnings")
