"""Character n-grams of whole texts as hash buckets, worked out with arrays instead of word by word."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np

SPACE = 32
CHUNK = 1 << 20
# Which characters are letters.
LETTERS = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])
FACTOR = np.uint32(0x9E3779B1)


def letter_codes(text: str) -> np.ndarray:
    """The lower-case text as code points, with one space for each stretch of other characters, and at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = LETTERS[codes]
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    kept[0] = True
    return np.where(letters, codes, SPACE)[kept]


def gram_buckets(codes: np.ndarray, sizes: range, bits: int) -> Iterator[np.ndarray]:
    """The buckets (0 to 2^bits) of all n-grams within words, where a word includes the space on either side.

    Very long texts come in several arrays.
    """
    for start in range(0, len(codes), CHUNK):
        part = codes[start : start + CHUNK + sizes[-1] - 1]
        letters = part != SPACE
        hashes, whole, found = np.zeros(len(part), np.uint32), np.ones(len(part), bool), [np.zeros(0, np.int64)]
        for size in range(1, min(sizes[-1], len(part)) + 1):
            n = min(len(part) - size + 1, CHUNK)
            hashes = (hashes[:n] ^ part[size - 1 :][:n]) * FACTOR
            hashes ^= hashes >> np.uint32(15)
            # All characters but the first and the last are letters; one alone is a letter too.
            whole = letters[:n] if size == 1 else whole[:n] & letters[size - 2 :][:n] if size > 2 else np.ones(n, bool)
            if size in sizes:
                found.append((hashes[whole] * FACTOR >> np.uint32(32 - bits)).astype(np.int64))
        yield np.concatenate(found)


def bag(text: str, sizes: range, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and how often each occurs."""
    parts = [np.unique(ids, return_counts=True) for ids in gram_buckets(letter_codes(text), sizes, bits)]
    if len(parts) < 2:
        return parts[0] if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    ids, at = np.unique(np.concatenate([ids for ids, _ in parts]), return_inverse=True)
    return ids, np.bincount(at, np.concatenate([counts for _, counts in parts])).astype(np.int64)


def mean_row(text: str, sizes: range, bits: int, table: np.ndarray) -> tuple[np.ndarray, int]:
    """The mean of the table's rows over all n-grams of the text, and how many there are."""
    total, n = np.zeros(table.shape[1:]), 0
    for ids in gram_buckets(letter_codes(text), sizes, bits):
        total += table[ids].sum(axis=0, dtype=np.float64)
        n += len(ids)
    return total / max(n, 1), n


def group_sums(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sums of the rows of each of n groups."""
    return np.stack([np.bincount(groups, column, n) for column in values.T], axis=1).astype(np.float32)
