"""Documents that contain benchmark passages, also when their sentences were reordered.

Greedy string tiling: a document and a test item that share a run of words are
covered with tiles, the longest common runs first, none overlapping another. The
share of the item's words under tiles is its coverage. Runs are found with
Karp-Rabin hashes, first as seeds (every run of ``min_words`` words) that single
out the few documents and places worth tiling, then at growing lengths.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sparkrecon.llm.texts import stored, text_of

MIN_WORDS = 5
MIN_COVERAGE = 0.8
BLOCK_CHARS = 8_000_000
# Scripts that are written without spaces count every character as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = 0


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, min_coverage: float = MIN_COVERAGE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """(doc_id, item_id, coverage, matched_words) of every item whose coverage reaches the threshold.

    Words are runs of letters, digits and underscores in lower case, or single
    characters in scripts without spaces. Items of fewer than ``min_words`` words
    match where they occur as a whole; null or empty texts match nothing; repeated documents and items give repeated rows. The items are sent to the
    executors in blocks of about ``block_chars`` characters, each of which reads
    the documents once, so a larger benchmark needs no more memory.
    """
    items = benchmark.select("item_id", text_of("text").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    found = [_leaks_of(docs, items.filter(block == b), min_words, min_coverage) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents in which no item reaches the coverage. Rows that share a doc_id stay or go together."""
    leaks = stored(find_leaks(docs, benchmark, min_words, min_coverage).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def _leaks_of(docs: DataFrame, items: DataFrame, min_words: int, min_coverage: float) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(SeedIndex([(r.item_id, r.text) for r in items.collect()], min_words))
    item_type = to_arrow_type(items.schema["item_id"].dataType)

    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                rows += [(i, *leak) for leak in index.value.leaks(text, min_coverage)]
            at, item, coverage, matched = zip(*rows) if rows else ((), (), (), ())
            columns = [
                batch.column(0).take(pa.array(at, pa.int64())),
                pa.array(item, item_type),
                pa.array(coverage, pa.float64()),
                pa.array(matched, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "coverage", "matched_words"])

    doc_id, item_id = (df.schema[name].dataType.simpleString() for df, name in ((docs, "doc_id"), (items, "item_id")))
    return docs.select("doc_id", text_of("text").alias("text")).mapInArrow(
        leaks, f"doc_id {doc_id}, item_id {item_id}, coverage double, matched_words bigint"
    )


class SeedIndex:
    """The items of one block: their words as numbers and the hashes of their seeds."""

    def __init__(self, items: list[tuple[int, str]], min_words: int):
        self.min_words = min_words
        self.codes: dict[str, int] = {}
        self.items = []
        by_seed: dict[int, set[int]] = defaultdict(set)
        # Items shorter than a seed, by length and hash.
        short: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = WORD.findall(text.lower())
            for word in words:
                self.codes.setdefault(word, xxhash.xxh64_intdigest(word) | 1)
            coded = self.encode(words)
            if 0 < len(words) < min_words:
                short[len(words)][int(run_hashes(coded, len(words))[0])].append((item_id, coded))
            elif words:
                for seed in run_hashes(coded, min_words).tolist():
                    by_seed[seed].add(len(self.items))
                self.items.append((item_id, coded))
        self.by_seed = dict(by_seed)
        self.short = {length: dict(found) for length, found in short.items()}
        self.seeds = np.sort(np.fromiter(self.by_seed, np.uint64, len(self.by_seed)))

    def encode(self, words: list[str]) -> np.ndarray:
        return np.fromiter((self.codes.get(w, UNKNOWN) for w in words), np.uint64, len(words))

    def leaks(self, text: str, min_coverage: float) -> Iterator[tuple[int, float, int]]:
        coded = self.encode(WORD.findall(text.lower()))
        for length, items in self.short.items():
            hashes = run_hashes(coded, length)
            for found in set(hashes[np.isin(hashes, np.fromiter(items, np.uint64, len(items)))].tolist()):
                for item_id, words in items[found]:
                    if any(np.array_equal(coded[at : at + length], words) for at in np.flatnonzero(hashes == found)):
                        yield item_id, 1.0, length
        if len(coded) < self.min_words or not len(self.seeds):
            return
        hashes = run_hashes(coded, self.min_words)
        place = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
        hits = np.flatnonzero(self.seeds[place] == hashes)
        places: dict[int, list[int]] = defaultdict(list)
        for hit in hits.tolist():
            for item in self.by_seed[int(hashes[hit])]:
                places[item].append(hit)
        for item, starts in places.items():
            item_id, words = self.items[item]
            matched = tiled_words(_stretches(coded, starts, self.min_words), words, self.min_words)
            if matched >= min_coverage * len(words):
                yield item_id, matched / len(words), matched


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``length`` words, modulo 2^64."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    hashes = np.zeros(len(words) - length + 1, np.uint64)
    for offset in range(length):
        hashes = hashes * BASE + words[offset : offset + len(hashes)]
    return hashes


def _stretches(coded: np.ndarray, starts: list[int], length: int) -> np.ndarray:
    """The parts of the document under seeds of one item, kept apart by a mark that matches nothing."""
    parts, begin = [], starts[0]
    for here, after in zip(starts, [*starts[1:], None]):
        if after is None or after > here + 1:
            parts += [coded[begin : here + length], np.zeros(1, np.uint64)]
            begin = after
    return np.concatenate(parts)


def tiled_words(text: np.ndarray, item: np.ndarray, min_words: int) -> int:
    """How many words greedy tiling covers, longest common runs first."""
    free_text, free_item = text != UNKNOWN, np.ones(len(item), bool)
    matched = 0
    while tile := longest_run(text, item, free_text, free_item, min_words):
        at, start, length = tile
        free_text[at : at + length] = False
        free_item[start : start + length] = False
        matched += length
    return matched


def longest_run(text, item, free_text, free_item, min_words: int) -> tuple[int, int, int] | None:
    """(place in text, place in item, length) of the longest common run of free words, if long enough.

    A run of some length contains runs of every smaller one, so its length is found by bisection.
    """
    best, low, high = None, min_words, min(int(free_text.sum()), int(free_item.sum()))
    while low <= high:
        length = (low + high + 1) // 2 if best else low
        if found := _common_run(text, item, free_text, free_item, length):
            best, low = (*found, length), length + 1
        else:
            high = length - 1
    return best


def _common_run(text, item, free_text, free_item, length: int) -> tuple[int, int] | None:
    def runs(words, free):
        free_runs = np.flatnonzero(np.convolve(free, np.ones(length, int), "valid") == length) if len(words) >= length else []
        return free_runs, run_hashes(words, length)[free_runs]

    (in_text, text_hashes), (in_item, item_hashes) = runs(text, free_text), runs(item, free_item)
    if not len(in_text) or not len(in_item):
        return None
    place = {h: int(i) for h, i in zip(item_hashes.tolist()[::-1], in_item[::-1])}
    for at in np.flatnonzero(np.isin(text_hashes, item_hashes)):
        here, there = int(in_text[at]), place[int(text_hashes[at])]
        if np.array_equal(text[here : here + length], item[there : there + length]):
            return here, there
    return None
