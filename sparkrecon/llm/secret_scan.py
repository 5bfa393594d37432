"""Secrets in text: assigned credentials, access keys, hexadecimal keys and random-looking strings.

Known formats are found by pattern. Beyond them, every long unbroken string is
scanned by a sliding window: the Shannon entropy of the window's characters,
against the greatest possible for the kinds of characters in it, tells random
keys from words. The window's counts are updated by one character in and one out.
Words on an allow list and finds of known format divide a string; what lies between
them is scanned on its own.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkrecon.llm.texts import text_of

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex")
ENTROPY = "entropy"

WINDOW = 20
# Entropy needed within a window, in bits a character, by the kinds of characters in it.
LEAST_BITS = {"hex": 3.0, "letters": 4.1, "mixed": 3.7}
# Placeholders and well-known strings that look random: alphabets, counting, sample values. Each with the letters and digits it is joined to.
ALLOWED = re.compile(
    r"(?i)(?<![a-z0-9])[a-z0-9]*(?:example|placeholder|changeme|your[_-]|abcdefghij|0123456789|1234567890|x{6}|wJalrXUtnFEMI)[a-z0-9]*|[_/-]{3,}"
)
FREE = re.compile(rb"\0{%d,}" % WINDOW)


def secret_spans(texts: Column) -> Column:
    """All spans of a text as an array of (kind, start, end) in code points, ordered by start, then kind.

    Kinds are assign, access, hex and entropy. Of the entropy spans only those
    that overlap no span of a known format are reported. Null and empty texts have none.
    """

    def of(batch: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in batch.to_pylist()], SPANS)

    return F.arrow_udf(of, "array<struct<kind:string,start:bigint,end:bigint>>")(text_of(texts))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    taken = bytearray(len(text))
    for _, start, end in found:
        taken[start:end] = b"\1" * (end - start)
    for m in CANDIDATE.finditer(text):
        for allowed in ALLOWED.finditer(text, *m.span()):
            taken[allowed.start() : allowed.end()] = b"\1" * len(allowed[0])
        for free in FREE.finditer(taken, *m.span()):
            found += [(ENTROPY, free.start() + s, free.start() + e) for s, e in random_stretches(text[free.start() : free.end()])]
    order = {kind: i for i, kind in enumerate((*KINDS, ENTROPY))}
    return sorted(found, key=lambda x: (x[1], order[x[0]], x[2]))


def random_stretches(string: str) -> list[tuple[int, int]]:
    """The stretches of a string covered by windows of high entropy."""
    counts, kinds = Counter(string[:WINDOW]), Counter(map(_kind, string[:WINDOW]))
    weigh = lambda n: n * math.log2(n) if n > 1 else 0.0
    weight = sum(map(weigh, counts.values()))
    stretches: list[tuple[int, int]] = []
    for start in range(len(string) - WINDOW + 1):
        if start:
            for character, step in ((string[start - 1], -1), (string[start + WINDOW - 1], 1)):
                weight -= weigh(counts[character])
                counts[character] += step
                weight += weigh(counts[character])
                kinds[_kind(character)] += step
        if math.log2(WINDOW) - weight / WINDOW >= _least_bits(kinds):
            if stretches and start <= stretches[-1][1]:
                stretches[-1] = (stretches[-1][0], start + WINDOW)
            else:
                stretches.append((start, start + WINDOW))
    return stretches


def _kind(character: str) -> str:
    return "digit" if character.isdigit() else "hex" if character in "abcdefABCDEF" else "upper" if character.isupper() else "lower" if character.islower() else "mark"


def _least_bits(kinds: Counter) -> float:
    """No digits: words run together look random too, so more is asked of them."""
    if not kinds["digit"]:
        return LEAST_BITS["letters"]
    return LEAST_BITS["mixed"] if kinds["upper"] or kinds["lower"] or kinds["mark"] else LEAST_BITS["hex"]
