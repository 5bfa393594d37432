"""The corpus pipeline: from raw documents to a mixed training order.

Each stage takes (spark, documents, folder of tables) and returns the documents
it keeps with their own columns; the last returns the order in which to read
them. Every stage's result is written before the next one starts, so a restart
or a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.llm import decontamination, exact_dedup, mixing, simhash, toxicity
from sparkrecon.llm.texts import stored
from sparkrecon.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    return docs.filter(toxicity.train(docs, labels).score(F.col("text")) < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The kept documents in training order, each source repeated or thinned to its weight."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
