"""Toxicity scores from averaged subword embeddings.

A text is the mean of the embeddings of the character n-grams of its words, and
a linear softmax on that mean gives the score. Embeddings and softmax are
trained together on labelled documents. A misspelt or inflected
insult that was never seen shares most n-grams with one that was.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm.samples import labelled_texts
from sparkrecon.llm.subwords import bag, group_sums
from sparkrecon.llm.texts import text_of

TRAINING_ROWS = 6000
THRESHOLD = 0.3
BUCKET_BITS = 16
GRAMS = range(3, 6)
DIMENSIONS = 4
EPOCHS = 4
BATCH = 64
RATE = 0.15
# Insults are a few words in a hundred: the mean is stretched so that they weigh enough.
STRETCH = 30.0
# So much of every mean is neutral: a few words or one repeated word prove little.
NEUTRAL = 300.0


class ToxicityModel:
    """The trained parameters, folded into one number for each n-gram bucket."""

    def __init__(self, values: np.ndarray, bias: float):
        self.values, self.bias = values.astype(np.float32), bias

    def score(self, texts: Column) -> Column:
        """The probability that a text is toxic; texts without a letter, null ones too, hold no words and get 0."""

        def of(batch: pa.Array) -> pa.Array:
            return pa.array([self.score_text(t) for t in batch.to_pylist()], pa.float64())

        return F.arrow_udf(of, "double")(text_of(texts))

    def score_text(self, text: str) -> float:
        ids, shares = weighted_bag(text)
        if not len(ids):
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(shares @ self.values[ids] + self.bias, -50, 50))))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model fitted on at most ``training_rows`` labelled documents (labels: doc_id, label 0 or 1), up to a third of them toxic.

    Toxic documents are rarer among all labels than in that sample, so the bias
    is moved by the difference in log-odds. Where no document is labelled toxic,
    nothing is known to be, and every score is next to 0.
    """
    wanted = {1: training_rows // 3, 0: training_rows - training_rows // 3}
    examples = [(t, int(y)) for t, y in labelled_texts(docs, labels, wanted)]
    if not any(y for _, y in examples):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), -50.0)
    model = fit(examples)
    toxic, clean = labels.agg(F.sum((F.col("label") == 1).cast("int")), F.sum((F.col("label") == 0).cast("int"))).first()
    if toxic and clean and 0 < sum(y for _, y in examples) < len(examples):
        sampled = sum(y for _, y in examples)
        model.bias += float(np.log(toxic / clean) - np.log(sampled / (len(examples) - sampled)))
    return model


def fit(examples: list[tuple[str, int]], seed: int = 5) -> ToxicityModel:
    """Embeddings and softmax trained jointly by Adagrad on the mean embedding of each text."""
    bags = [weighted_bag(text) for text, _ in examples]
    labels = np.array([y for _, y in examples], np.float32)
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen, seen_softmax, seen_bias = np.full(1 << BUCKET_BITS, 1e-6, np.float32), np.full(softmax.shape, 1e-6, np.float32), np.full(2, 1e-6, np.float32)
    for _ in range(EPOCHS if len(examples) else 0):
        order = random.permutation(len(examples))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            ids = np.concatenate([bags[i][0] for i in chosen])
            shares = np.concatenate([bags[i][1] for i in chosen])[:, None]
            of = np.repeat(np.arange(len(chosen)), [len(bags[i][0]) for i in chosen])
            means = group_sums(of, shares * embeddings[ids], len(chosen))
            logits = means @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors = odds / odds.sum(axis=1, keepdims=True)
            errors[np.arange(len(chosen)), labels[chosen].astype(int)] -= 1
            errors /= len(chosen)
            softmax_step, bias_step = means.T @ errors, errors.sum(axis=0)
            touched, at = np.unique(ids, return_inverse=True)
            steps = group_sums(at, shares * (errors @ softmax.T)[of], len(touched))
            seen[touched] += (steps**2).mean(axis=1)
            embeddings[touched] -= RATE * steps / np.sqrt(seen[touched])[:, None]
            seen_softmax += softmax_step**2
            softmax -= RATE * softmax_step / np.sqrt(seen_softmax)
            seen_bias += bias_step**2
            bias -= RATE * bias_step / np.sqrt(seen_bias)
    return ToxicityModel(embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def weighted_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of a text and each one's part in the mean, which grows with the logarithm of its count."""
    ids, counts = bag(text, GRAMS, BUCKET_BITS)
    weights = np.log1p(counts)
    return ids, (STRETCH * weights / (weights.sum() + NEUTRAL)).astype(np.float32)
