"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

A fingerprint has 64 bits, each the majority vote of the document's word
shingles. Two fingerprints that differ in at most three bits differ in at most
one bit in one of their halves. The 31-bit Hamming code covers the space of such
a half: every value is within one bit of exactly one codeword, its anchor. Each
fingerprint is sent to all anchors within two bits (one for the covering radius,
one for the difference), so both members of every link meet at the anchor of
either, and only fingerprints that met are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm.components import connected_components
from sparkrecon.llm.texts import stored, text_bytes

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16

HALF_BITS = 31
HALF_MASK = np.uint64((1 << HALF_BITS) - 1)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over links of at most
    ``max_distance`` (0 to 3) differing bits. Null and empty texts have the
    fingerprint zero and are linked like any other; a null doc_id never becomes
    a component_id unless it is alone in its component.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("anchors cover differences of 0 to 3 bits")
    marked = stored(docs.select("doc_id", fingerprint(text_bytes("text"), shingle_words).alias("print")), "fingerprints")
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(_links(prints.select("print"), max_distance))
    prints = prints.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    firsts = prints.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = prints.join(firsts, "root").select("print", "component_id")
    return marked.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without those near to one of a smaller doc_id in the same component.

    Rows that share a doc_id stay or go together; rows without a doc_id stay.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    dropped = stored(found.filter("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def fingerprint(texts: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of UTF-8 text as a signed 64-bit number."""

    def of(values: pa.Array) -> pa.Array:
        return pa.array([simhash(v, shingle_words) for v in values.to_pylist()], pa.int64())

    return F.arrow_udf(of, "bigint")(texts)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of all word shingles' hashes; A-Z count as a-z, no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    total = len(words) - min(shingle_words, len(words)) + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64, total)
    votes = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Enough links (a, b) between different fingerprints to connect all that are near."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, values in _whole_groups(batches):
            a, b = near_pairs(anchors, values, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    placed = prints.select(F.explode(F.arrow_udf(_anchors, "array<bigint>")("print")).alias("anchor"), "print")
    return placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(meet, "a bigint, b bigint")


def _anchors(prints: pa.Array) -> pa.Array:
    values = prints.to_numpy(zero_copy_only=False).view(np.uint64)
    near = np.concatenate([anchors_of(values & HALF_MASK), anchors_of((values >> np.uint64(32)) & HALF_MASK) | np.uint64(1 << 32)], axis=1)
    offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * near.shape[1])
    return pa.ListArray.from_arrays(offsets, pa.array(near.ravel().view(np.int64)))


def syndrome(halves: np.ndarray) -> np.ndarray:
    """The place (1 to 31) of the one bit to flip for the nearest codeword, or 0 at a codeword."""
    places = np.zeros(len(halves), np.uint64)
    for place in range(1, HALF_BITS + 1):
        places ^= ((halves >> np.uint64(place - 1)) & np.uint64(1)) * np.uint64(place)
    return places


def anchors_of(halves: np.ndarray) -> np.ndarray:
    """The 16 codewords within two bits of each half; a codeword stands for itself 16 times.

    Two flipped places whose exclusive or is the syndrome lead to a codeword, and
    so does the syndrome's place alone, written here as a flip of place 0.
    """
    wrong = syndrome(halves)
    first = np.arange(HALF_BITS + 1, dtype=np.uint64)[None, :]
    second = first ^ wrong[:, None]
    bit = lambda place: np.where(place > 0, np.uint64(1) << (np.maximum(place, 1) - np.uint64(1)), np.uint64(0))
    flipped = halves[:, None] ^ bit(first) ^ bit(second)
    once = np.where(wrong[:, None] > 0, first < second, first < np.uint64((HALF_BITS + 1) // 2))
    return flipped[once].reshape(len(halves), (HALF_BITS + 1) // 2)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of rows sorted by anchor, cut where the anchor changes; an anchor's rows take 16 bytes each."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        anchors, values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(anchors):
            continue
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut or (held and held[-1][0][-1] != anchors[-1]):
            held.append((anchors[:cut], values[:cut]))
            yield tuple(np.concatenate(x) for x in zip(*held))
            held = []
        held.append((anchors[cut:], values[cut:]))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def near_pairs(anchors: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, at each anchor, all fingerprints connected by small differences.

    Groups of two are compared at once. In larger ones each fingerprint reached
    looks for those not reached yet, so a group of n gives fewer than n links.
    """
    values = values.view(np.uint64)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(anchors) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(anchors)])
    two = starts[sizes == 2]
    near = (np.bitwise_count(values[two] ^ values[two + 1]) <= max_distance) & (values[two] != values[two + 1])
    a, b = [values[two[near]]], [values[two[near] + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        left = np.unique(values[start : start + size])
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                here = reached.pop()
                close = np.bitwise_count(left ^ here) <= max_distance
                if close.any():
                    found, left = left[close], left[~close]
                    a.append(np.full(len(found), here))
                    b.append(found)
                    reached.extend(found)
    return np.concatenate(a), np.concatenate(b)
