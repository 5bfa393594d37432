"""Passages that an earlier document already holds, removed wherever they come again.

A window is a fixed number of consecutive words. A word goes if any window over
it also occurs in a document with a smaller doc_id. To find such windows without
comparing all of them, each is filed under its anchor: the short run of words
within it that has the least hash. Equal windows have equal anchors, and about
twenty neighbouring windows share one. So documents first exchange one row for
each anchor with a hash of all words its windows cover; only where one anchor
stands in different surroundings are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm.texts import stored, text_bytes

WINDOW_WORDS = 50
ANCHOR_WORDS = 12
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def drop_repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text (the kept words joined by one space).

    Words are runs of characters other than ASCII blanks. Windows are judged on
    the documents as given, not on what is left of them. Null and empty texts
    have no words. Documents without a doc_id are left whole and remove nothing
    elsewhere. A doc_id may be of any type with an order; rows that share one are
    judged each by its own text, and remove nothing from one another.
    """
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    texts = _versions(docs)
    spans = texts.filter("doc_id IS NOT NULL").mapInArrow(_anchored(window_words), f"{key}, {ANCHORED}")
    spans = stored(spans, "anchored-spans")
    groups = spans.groupBy("anchor", "body").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    groups = stored(groups, "anchored-groups")

    # The same surroundings in a later document: every window of the span comes again.
    repeated = groups.filter("last_id > first_id").drop("last_id")
    whole = spans.join(repeated, ["anchor", "body"]).filter("doc_id > first_id")
    whole = whole.select("doc_id", "version", "start", "windows")

    # Different surroundings of one anchor: the first document of each is compared window by window, wherever it holds them.
    shared = groups.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    first = groups.join(shared, "anchor").select("anchor", "body", F.col("first_id").alias("doc_id"))
    open_spans = spans.join(first, ["doc_id", "anchor", "body"])
    asked = open_spans.groupBy("doc_id", "version").agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("spans"))
    windows = texts.join(asked, ["doc_id", "version"]).mapInArrow(_windows(window_words), f"{key}, {WINDOWS}")
    windows = stored(windows, "windows")
    earliest = windows.groupBy("anchor", "body").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    earliest = earliest.filter("last_id > first_id").drop("last_id")
    single = windows.join(earliest, ["anchor", "body"]).filter("doc_id > first_id")
    single = single.select("doc_id", "version", "start", F.lit(1).alias("windows"))

    removed = whole.unionByName(single).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "windows")).alias("removed"))
    cleaned = texts.join(removed, ["doc_id", "version"], "left")
    return cleaned.mapInArrow(_cleaned(window_words), f"{key}, n_words bigint, n_removed bigint, kept_text string")


ANCHORED = "version bigint, anchor bigint, body bigint, start int, windows int"
WINDOWS = "version bigint, anchor bigint, body bigint, start int"


def _versions(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text): the version tells texts of one doc_id apart and is 0 where no other row has the doc_id."""
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_id", F.lit(True).alias("repeated"))
    texts = docs.select("doc_id", text_bytes("text").alias("text")).join(stored(repeated, "repeated-ids"), "doc_id", "left")
    return texts.select("doc_id", F.when(F.col("repeated"), F.xxhash64("text")).otherwise(0).alias("version"), "text")


class RunHashes:
    """Hashes of any runs of words of a text, from sums over its beginnings (modulo 2^64)."""

    def __init__(self, words: list[bytes]):
        codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.unscaled = np.cumprod(np.r_[np.uint64(1), np.full(len(words), INVERSE, np.uint64)])
        powers = np.cumprod(np.r_[np.uint64(1), np.full(max(len(words) - 1, 0), BASE, np.uint64)])[: len(words)]
        self.sums = np.r_[np.uint64(0), np.cumsum(codes * powers)]

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        hashes = (self.sums[starts + lengths] - self.sums[starts]) * self.unscaled[starts]
        return hashes ^ (hashes >> np.uint64(31))


def anchored_spans(words: list[bytes], window_words: int) -> tuple[np.ndarray, ...]:
    """(anchor, body, start, windows) of each stretch of windows that have their anchor in common."""
    if len(words) < window_words:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int32))
    hashes = RunHashes(words)
    size = min(ANCHOR_WORDS, window_words)
    runs = hashes.of(np.arange(len(words) - size + 1), size)
    within = np.lib.stride_tricks.sliding_window_view(runs * np.uint64(BASE), window_words - size + 1)
    least = within.argmin(axis=1) + np.arange(len(within))
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    windows = np.diff(np.r_[starts, len(least)])
    place = (least[starts] - starts).astype(np.uint64)
    body = hashes.of(starts, windows + window_words - 1) * np.uint64(BASE) + (windows.astype(np.uint64) << np.uint64(32)) + place
    return runs[least[starts]].view(np.int64), body.view(np.int64), starts.astype(np.int32), windows.astype(np.int32)


def _anchored(window_words: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchored_spans(text.split(), window_words) for text in batch.column(2).to_pylist()]
            if found:
                owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                columns = [*(c.take(owner) for c in batch.columns[:2]), *(pa.array(np.concatenate(c)) for c in zip(*found))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "anchor", "body", "start", "windows"])

    return of


def _windows(window_words: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, spans) in enumerate(zip(*(c.to_pylist() for c in batch.columns[2:]))):
                hashes = RunHashes(text.split())
                anchors, starts, windows = (np.array([s[k] for s in spans]) for k in ("anchor", "start", "windows"))
                each = np.repeat(starts - np.cumsum(np.r_[0, windows[:-1]]), windows) + np.arange(windows.sum())
                owner = pa.array(np.full(len(each), row))
                columns = [np.repeat(anchors, windows), hashes.of(each, window_words).view(np.int64), each.astype(np.int32)]
                columns = [*(c.take(owner) for c in batch.columns[:2]), *map(pa.array, columns)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "anchor", "body", "start"])

    return of


def _cleaned(window_words: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, spans in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                words = text.split()
                gone = covered(len(words), [(s["start"], s["start"] + s["windows"] + window_words - 1) for s in spans or ()])
                totals.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)] if removed[-1] else words))
            columns = [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    return of


def covered(length: int, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which of so many places lie in any of the spans."""
    edges = np.zeros(length + 1, np.int64)
    for start, end in spans:
        edges[start] += 1
        edges[end] -= 1
    return np.cumsum(edges[:-1]) > 0
