"""Document fingerprints from the phrases that a Lempel-Ziv compressor would learn.

A text is cut into phrases, each the shortest piece that is not in the
dictionary yet and then joins it. Texts with much in common build much the same
dictionaries, even where words were changed or moved. A fingerprint is the
minimum-hash signature of the dictionary: the share of places in which two
fingerprints agree estimates how much of their dictionaries is shared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkrecon.llm.texts import text_of

PLACES = 128
# Each place of a signature is one hex digit of its least hash, so unlike texts agree in one of 16 by chance.
BY_CHANCE = 1 / 16
PART = np.uint64((1 << 64) // PLACES)
STARTS = np.arange(PLACES, dtype=np.uint64) * PART
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def fingerprint(texts: Column) -> Column:
    """The fingerprint of each text: ``PLACES`` hex digits. Null and empty texts have only zeros."""

    def of(batch: pa.Array) -> pa.Array:
        return pa.array([signature(phrases(text)) for text in batch.to_pylist()], pa.string())

    return F.arrow_udf(of, "string")(text_of(texts))


def likeness(a: Column, b: Column) -> Column:
    """About the share of phrases that two fingerprinted texts have in common, from 0 to 1; null if either is null."""

    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        known = [x is not None and y is not None for x, y in zip(left.to_pylist(), right.to_pylist())]
        digits = [np.frombuffer("".join(side.filter(pa.array(known)).to_pylist()).encode(), np.uint8).reshape(-1, PLACES) for side in (left, right)]
        equal = (digits[0] == digits[1]).mean(axis=1)
        found = np.zeros(len(known))
        found[known] = np.clip((equal - BY_CHANCE) / (1 - BY_CHANCE), 0, 1)
        return pa.array(found, pa.float64(), mask=~np.array(known, bool))

    return F.arrow_udf(of, "double")(a, b)


def phrases(text: str) -> list[str]:
    """The dictionary after reading the whole text, in the order in which it was learned."""
    found: dict[str, None] = {}
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in found:
            found[phrase] = None
            phrase = ""
    return list(found)


def signature(found: list[str]) -> str:
    """One hex digit for each of ``PLACES`` equal parts of the hash range: of the least phrase hash in it.

    A part without a phrase borrows from the next one that has some, shifted by
    how far away that is, so that two signatures agree there only if they borrow alike.
    """
    if not found:
        return "0" * PLACES
    hashes = np.sort(phrase_hashes(found))
    least = hashes[np.searchsorted(hashes, STARTS) % len(hashes)]
    digits = (least + (least - STARTS) // PART) % np.uint64(16)
    return digits.astype(np.uint8).tobytes().hex()[1::2]


def phrase_hashes(found: list[str]) -> np.ndarray:
    """A 64-bit hash of each phrase, from sums over the beginnings of all of them in a row (modulo 2^64)."""
    codes = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
    sums = np.cumsum(codes * np.cumprod(np.full(len(codes), BASE)))[ends - 1]
    sums[1:] -= sums[:-1].copy()
    hashes = sums * np.cumprod(np.full(len(codes), INVERSE))[np.r_[0, ends[:-1]]]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * BASE
    return hashes ^ (hashes >> np.uint64(29))
