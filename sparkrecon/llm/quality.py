"""Document quality from passages, by attention-based multiple-instance learning.

Only whole documents are labelled, yet junk often fills just part of one. A
document is therefore a bag of passages. Each passage is encoded, gated attention
learned from the document labels weighs the passages, and the weighted mean of
their encodings is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm.samples import labelled_texts
from sparkrecon.llm.texts import text_of

TRAINING_ROWS = 4000
THRESHOLD = 0.3
PASSAGE_WORDS = 50
HIDDEN, ATTENTION = 12, 6
STEPS = 300
RATE = 0.03
DECAY = 1e-4

# Character classes: 0 space, 1 lower-case letter, 2 other letter, 3 digit, 4 sentence mark, 5 other.
SENTENCE_MARKS = ".,;:'\"()-?"
CLASSES = np.array(
    [
        0 if c.isspace() else 1 if c.islower() else 2 if c.isalpha() else 3 if c.isdigit() else 4 if c in SENTENCE_MARKS else 5
        for c in map(chr, range(1 << 16))
    ],
    np.int64,
)
FEATURES = 11


def passages(text: str) -> np.ndarray:
    """A row of features for each passage of ``PASSAGE_WORDS`` words; an empty text is one passage of zeros."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = CLASSES[np.minimum(codes, len(CLASSES) - 1)]
    inside = kinds > 0
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return np.zeros((1, FEATURES))
    word = np.cumsum(np.bincount(starts, minlength=len(codes)))[inside] - 1
    codes, kinds = codes[inside].astype(np.int64), kinds[inside]
    n = (len(starts) + PASSAGE_WORDS - 1) // PASSAGE_WORDS
    passage = word // PASSAGE_WORDS
    by_kind = np.bincount(passage * 6 + kinds, minlength=6 * n).reshape(n, 6)[:, 1:]
    characters = by_kind.sum(axis=1, keepdims=True)
    words = np.bincount(np.arange(len(starts)) // PASSAGE_WORDS, minlength=n)[:, None]
    # A word's code: the sum of its characters, each scrambled with its place in the word.
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    place = np.arange(len(word)) - first[word]
    hashes = np.add.reduceat((codes * 2654435761 + place * 40503) % 1000003 * (place % 61 + 1), first)
    keys = np.unique((np.arange(len(starts)) // PASSAGE_WORDS) * (1 << 32) + hashes % (1 << 32))
    distinct = np.bincount(keys >> 32, minlength=n)[:, None]
    repeats = np.bincount(np.flatnonzero(hashes[1:] == hashes[:-1]) // PASSAGE_WORDS, minlength=n)[:, None]
    length = characters / words
    spread = np.bincount(np.arange(len(starts)) // PASSAGE_WORDS, np.abs(np.diff(np.r_[first, len(word)]) - 5.0), n)[:, None]
    return np.concatenate(
        [by_kind / characters, distinct / words, repeats / words, np.minimum(length, 40) / 10, spread / words / 10, np.log1p(words) / 4, np.ones((n, 1))], axis=1
    )


class QualityModel:
    """encode: tanh(x E); attention: softmax over passages of (tanh(h V) * sigmoid(h U)) a; score: sigmoid(z c + bias)."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts

    def score(self, texts: Column) -> Column:
        """The probability of good quality; null texts are scored as empty ones."""

        def of(batch: pa.Array) -> pa.Array:
            bags = [passages(t) for t in batch.to_pylist()]
            return pa.array(self.score_bags(bags), pa.float64())

        return F.arrow_udf(of, "double")(text_of(texts))

    def score_bags(self, bags: list[np.ndarray]) -> np.ndarray:
        return forward(self.parts, *_stacked(bags))["score"] if bags else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """A model fitted on at most ``training_rows`` labelled documents (labels: doc_id, label 0 or 1), half of either label."""
    return fit([(t, int(y)) for t, y in labelled_texts(docs, labels, {0: training_rows // 2, 1: training_rows // 2})])


def fit(examples: list[tuple[str, int]], seed: int = 9) -> QualityModel:
    """Encoder, attention and classifier trained together by Adam on whole bags."""
    random = np.random.default_rng(seed)
    shapes = {"E": (FEATURES, HIDDEN), "V": (HIDDEN, ATTENTION), "U": (HIDDEN, ATTENTION), "a": (ATTENTION,), "c": (HIDDEN,), "bias": ()}
    parts = {k: random.normal(0, 0.5, s) if s else np.zeros(()) for k, s in shapes.items()}
    if not examples:
        return QualityModel(parts)
    rows, starts = _stacked([passages(text) for text, _ in examples])
    labels = np.array([y for _, y in examples], float)
    first = {k: np.zeros(s) for k, s in shapes.items()}
    second = {k: np.zeros(s) for k, s in shapes.items()}
    for step in range(1, STEPS + 1):
        for k, slope in slopes(parts, rows, starts, labels).items():
            slope = slope + DECAY * parts[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            parts[k] = parts[k] - RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(parts)


def _stacked(bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(bags), np.cumsum([0, *(len(b) for b in bags[:-1])])


def forward(parts: dict[str, np.ndarray], rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    of = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(rows)]))
    h = np.tanh(rows @ parts["E"])
    t, g = np.tanh(h @ parts["V"]), 1 / (1 + np.exp(-(h @ parts["U"])))
    weight = np.exp(np.clip((t * g) @ parts["a"], -30, 30))
    weight /= np.add.reduceat(weight, starts)[of]
    z = np.add.reduceat(weight[:, None] * h, starts)
    score = 1 / (1 + np.exp(-np.clip(z @ parts["c"] + parts["bias"], -50, 50)))
    return {"of": of, "h": h, "t": t, "g": g, "weight": weight, "z": z, "score": score}


def slopes(parts: dict[str, np.ndarray], rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """The gradient of the mean log loss in every parameter."""
    f = forward(parts, rows, starts)
    error = (f["score"] - labels) / len(labels)
    to_z = error[:, None] * parts["c"]
    # Attention: each passage against its bag's mean.
    gain = (to_z[f["of"]] * f["h"]).sum(axis=1)
    to_logit = f["weight"] * (gain - np.add.reduceat(f["weight"] * gain, starts)[f["of"]])
    gated = to_logit[:, None] * parts["a"]
    to_t, to_g = gated * f["g"] * (1 - f["t"] ** 2), gated * f["t"] * f["g"] * (1 - f["g"])
    to_h = f["weight"][:, None] * to_z[f["of"]] + to_t @ parts["V"].T + to_g @ parts["U"].T
    return {
        "E": rows.T @ (to_h * (1 - f["h"] ** 2)),
        "V": f["h"].T @ to_t,
        "U": f["h"].T @ to_g,
        "a": (f["t"] * f["g"]).T @ to_logit,
        "c": f["z"].T @ error,
        "bias": error.sum(),
    }
