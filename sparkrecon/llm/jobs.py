"""The corpus operators applied to a folder of tables with their production settings.

Every job takes (spark, folder) and reads ``documents`` (doc_id, text, lang,
source, n_chars), where needed with ``labels`` (doc_id, quality, toxic) or
``benchmark`` (item_id, text). A fixed share of the documents, chosen by a
checksum of the doc_id, is held out from training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.llm import (
    decontamination,
    exact_dedup,
    filter_audit,
    language,
    mixing,
    personal_data,
    quality,
    repeated_spans,
    secret_scan,
    simhash,
    toxicity,
    whitening,
)
from sparkrecon.session import work_folder
from sparkrecon.sources.tables import read_table
from sparkrecon.streaming.streams import table_stream

AUDIT_BATCHES = 4


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to use, how often and in which order, for a mix near to even over the sources."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, whole or with their parts reordered."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, from a model that never saw the held-out ones."""
    docs, held_out = read_table(spark, root, "documents"), _checksum(4) == 2
    model = toxicity.train(docs, _labels(spark, root, "toxic").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, from a model that never saw the held-out ones."""
    docs, held_out = read_table(spark, root, "documents"), _checksum(5) == 0
    model = quality.train(docs, _labels(spark, root, "quality").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the certain finds, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    counts = [_count_of("base", i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    every = F.array_sort(F.concat("base", "added"))
    return found.select("doc_id", *counts, _digest(_written(F.col("base"))).alias("base_sha256"), _written(every).alias("spans"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    cleaned = repeated_spans.drop_repeated_spans(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the finds of known format, and all spans."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    counts = [_count_of("found", kind).alias(f"n_{kind}") for kind in secret_scan.KINDS]
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    known = F.filter("found", lambda s: s["kind"] != secret_scan.ENTROPY)
    return found.select("doc_id", *counts, _digest(written(known)).alias("base_sha256"), written(F.col("found")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out ones."""
    docs, held_out = read_table(spark, root, "documents"), _checksum(4) == 2
    model = language.train(docs, docs.filter(~held_out).select("doc_id", F.col("lang").alias("label")))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    return exact_dedup.label_copies(read_table(spark, root, "documents"))


def filter_order_audit(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """What each filter removes from every source, for every order of the filters.

    The files are worked off in about ``AUDIT_BATCHES`` batches; the same ``state`` folder resumes a stopped run.
    """
    files = len(read_table(spark, root, "documents").inputFiles())
    docs = table_stream(spark, root, "documents", max(1, -(-files // AUDIT_BATCHES)))
    return filter_audit.audit_filters(docs, read_table(spark, root, "labels"), state or work_folder(spark, "filter-audit"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first principal components of every embedding, in standard deviations."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def _checksum(parts: int) -> Column:
    """A part number of each document; null without a doc_id counts as 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def _labels(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, "labels").select("doc_id", F.col(name).alias("label"))


def _count_of(spans: str, kind: int | str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _written(spans: Column) -> Column:
    """Spans of personal data as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in personal_data.KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))
