"""What each filter of a corpus removes, for every order in which the filters could run.

Documents arrive as a stream of files and may come in any order. Which filters
a text fails follows from the text alone, but for one: a document is a copy if
a smaller doc_id has the same text, and that one may arrive later. So for each
text the smallest doc_id so far is kept. When a smaller one arrives, the count of
the earlier one as an original is taken back and it is counted as a copy.

Only counts leave the stream, by part of the corpus and by the set of filters
that fail. They hold all that is needed to work out every order of the filters.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecon.llm.texts import text_of
from sparkrecon.streaming.streams import run_batches

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"
COPY = "E"
COUNTED = ["part", "fails", "good", "toxic"]


def failing(text: Column) -> dict[str, Column]:
    """By letter of each filter on the text alone: whether it fails.

    A: too few words, B: too few distinct words, C: too many capitals, D: unusual symbols.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals.cast("bigint") > MAX_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def audit_filters(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """One row per part (source), order of the filters and step, with document counts.

    ``docs`` is a stream of documents (doc_id, text, source), ``labels`` a table
    (doc_id, quality, toxic). Of the filter that runs at the step: ``removed``
    counts the documents it removes there, ``redundant`` those it would remove
    had an earlier one not done so, ``unique_fails`` those that fail it alone;
    ``good_lost`` and ``toxic_lost`` are the labelled ones among the removed,
    ``kept`` is what is left, and ``shapley`` the sum of ``removed`` over all orders.

    Null texts are empty; a null source is the empty part. Documents without a
    doc_id are never copies and have none. Rows that repeat a doc_id and its text
    are all originals or all copies. A document is good or toxic if any of its labels says so.

    ``folder`` keeps the stream's progress, the smallest doc_ids and the changes
    to the counts of each batch. A run that stopped goes on from there when it is
    started again with the same folder; a batch that is repeated writes the same files.
    """
    spark = docs.sparkSession
    text = text_of("text")
    bits = reduce(Column.__add__, [fails.cast("int") * _bit(letter) for letter, fails in failing(text).items()])
    seen = docs.select(
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_key"),
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        bits.alias("fails"),
    )
    marks = labels.groupBy("doc_id").agg(
        *[F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    originals = f"text_key binary, doc_id {doc_id}, part string, fails int, good boolean, toxic boolean, n bigint"
    changes = "part string, fails int, good boolean, toxic boolean, n bigint"
    for name, schema in (("originals", originals), ("changes", changes), ("arrived", originals)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}/batch=-1")

    def take(batch: DataFrame, number: int) -> None:
        def written(rows: DataFrame, name: str) -> DataFrame:
            path = f"{folder}/{name}/batch={number}"
            rows.write.mode("overwrite").parquet(path)
            return batch.sparkSession.read.schema(rows.schema).parquet(path)

        marked = batch.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
        arrived = written(marked.groupBy("text_key", "doc_id", *COUNTED).agg(F.count(F.lit(1)).alias("n")), "arrived")
        known = batch.sparkSession.read.schema(f"{originals}, batch int").parquet(f"{folder}/originals").filter(F.col("batch") < number).drop("batch")
        new, taken_back = _originals(arrived, known)
        new = written(new, "originals")
        copy = F.col("fails") + F.when(F.col("doc_id").isNotNull(), _bit(COPY)).otherwise(0)
        moves = [(arrived, copy, 1), (new, copy, -1), (new, F.col("fails"), 1), (taken_back, F.col("fails"), -1), (taken_back, copy, 1)]
        moved = [rows.select("part", fails.alias("fails"), "good", "toxic", (F.col("n") * sign).alias("n")) for rows, fails, sign in moves]
        written(reduce(DataFrame.unionByName, moved).groupBy(*COUNTED).agg(F.sum("n").alias("n")), "changes")

    run_batches(seen, take, f"{folder}/progress")
    totals = spark.read.schema(changes).parquet(f"{folder}/changes").groupBy(*COUNTED).agg(F.sum("n").alias("n"))
    return every_order(totals.filter("n <> 0"), [*failing(text), COPY])


def _originals(arrived: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The arrived rows with the smallest doc_id of their text so far, and the known ones that no longer have it."""
    ids = known.select("text_key", "doc_id", F.col("doc_id").alias("before")).unionByName(arrived.select("text_key", "doc_id"), allowMissingColumns=True)
    least = ids.groupBy("text_key").agg(F.min("doc_id").alias("least"), F.min("before").alias("before"))
    new = arrived.join(least.select("text_key", F.col("least").alias("doc_id")), ["text_key", "doc_id"])
    beaten = least.filter(F.col("least") < F.col("before")).select("text_key", F.col("before").alias("doc_id"))
    return new, known.join(beaten, ["text_key", "doc_id"])


def every_order(totals: DataFrame, letters: list[str]) -> DataFrame:
    """The report from counts n of documents by part, failed filters (a sum of bits), good and toxic."""
    steps = [
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(_bit(order[i])).alias("own"), F.lit(sum(map(_bit, order[:i]))).alias("earlier"))
        for order in permutations(letters)
        for i in range(len(order))
    ]
    counts = totals.groupBy("part").agg(F.collect_list(F.struct("fails", "good", "toxic", "n")).alias("counts"))
    rows = counts.select("part", "counts", F.explode(F.array(*steps)).alias("at")).select("part", "counts", "at.*")

    def documents(which) -> Column:
        return F.aggregate(F.filter("counts", which), F.lit(0).cast("bigint"), lambda total, c: total + c["n"])

    fails = lambda c: c["fails"].bitwiseAND(F.col("own")) != 0
    gone = lambda c: c["fails"].bitwiseAND(F.col("earlier")) != 0
    report = rows.select(
        "part",
        "filter_order",
        "step",
        "own",
        documents(lambda c: ~fails(c) & ~gone(c)).alias("kept"),
        documents(lambda c: fails(c) & ~gone(c)).alias("removed"),
        documents(lambda c: fails(c) & gone(c)).alias("redundant"),
        documents(lambda c: c["fails"] == F.col("own")).alias("unique_fails"),
        documents(lambda c: fails(c) & ~gone(c) & c["good"]).alias("good_lost"),
        documents(lambda c: fails(c) & ~gone(c) & c["toxic"]).alias("toxic_lost"),
    )
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def _bit(letter: str) -> int:
    return 1 << (ord(letter) - ord("A"))
