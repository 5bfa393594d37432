"""Language identification by sparse logistic regression on character n-grams.

A text is the TF-IDF vector of the n-grams of its words. A multinomial logistic
regression is trained on it with the follow-the-regularised-leader rule, whose
elastic-net penalties leave most n-grams without a weight, and a temperature
fitted on examples kept aside makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm.samples import labelled_texts
from sparkrecon.llm.subwords import bag, mean_row
from sparkrecon.llm.texts import text_of

ROWS_PER_LANGUAGE = 800
UNDETERMINED = "und"
BUCKET_BITS = 15
GRAMS = range(1, 4)
EPOCHS = 3
RATE, SMOOTHING = 0.5, 1.0
LASSO, RIDGE = 0.02, 0.01
KEPT_ASIDE = 5


class LanguageModel:
    """Languages, and for each n-gram its IDF times its weight in each of them."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float = 1.0):
        self.languages, self.weights, self.bias, self.temperature = languages, weights.astype(np.float32), bias, temperature

    def predict(self, texts: Column) -> Column:
        """A struct (lang, score): the likeliest language and its probability; ``und`` and 0 without any letter."""

        def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                found = [self.predict_text(t) for t in batch.to_pylist()]
                langs, scores = zip(*found) if found else ((), ())
                yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

        return F.arrow_udf(of, "struct<lang string, score double>")(text_of(texts))

    def predict_text(self, text: str) -> tuple[str, float]:
        mean, n = mean_row(text, GRAMS, BUCKET_BITS, self.weights)
        if not n or not self.languages:
            return UNDETERMINED, 0.0
        chances = softmax((mean + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train(docs: DataFrame, labels: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """A model fitted on at most ``rows_per_language`` documents of each label (labels: doc_id, label).

    IDF values are part of the fitted model. Every label is learned, with about half a megabyte for each.
    """
    known = labels.filter("label IS NOT NULL").select("label").distinct()
    return fit(labelled_texts(docs, labels, {r.label: rows_per_language for r in known.collect()}))


def fit(examples: list[tuple[str, str]], seed: int = 3) -> LanguageModel:
    languages = sorted({label for _, label in examples})
    counted = [bag(text, GRAMS, BUCKET_BITS) for text, _ in examples]
    bags = [(ids, counts / max(counts.sum(), 1)) for ids, counts in counted]
    answers = [languages.index(label) for _, label in examples]
    containing = np.bincount(np.concatenate([ids for ids, _ in bags] or [np.zeros(0, np.int64)]), minlength=1 << BUCKET_BITS)
    idf = np.log((1 + len(examples)) / (1 + containing)) + 1
    order = np.random.default_rng(seed).permutation(len(examples))
    aside, used = order[::KEPT_ASIDE], np.delete(order, np.s_[::KEPT_ASIDE])
    leader = Leader(1 << BUCKET_BITS, len(languages))
    for _ in range(EPOCHS):
        for i in used:
            ids, shares = bags[i]
            leader.learn(ids, shares * idf[ids], answers[i])
    weights, bias = leader.weights(np.arange(1 << BUCKET_BITS)), leader.bias
    model = LanguageModel(languages, weights * idf[:, None], bias)
    logits = [(bags[i][1][:, None] * model.weights[bags[i][0]]).sum(axis=0) + bias for i in aside]
    model.temperature = best_temperature(logits, [answers[i] for i in aside])
    return model


class Leader:
    """Follow-the-regularised-leader for a softmax: sums of gradients give the weights in closed form."""

    def __init__(self, features: int, classes: int):
        self.drift = np.zeros((features, classes))
        self.squares = np.zeros((features, classes))
        self.bias = np.zeros(classes)

    def weights(self, ids: np.ndarray) -> np.ndarray:
        drift, squares = self.drift[ids], self.squares[ids]
        shrunk = np.sign(drift) * np.maximum(np.abs(drift) - LASSO, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(squares)) / (RATE * len(self.drift) ** 0.5) + RIDGE)

    def learn(self, ids: np.ndarray, values: np.ndarray, answer: int) -> None:
        weights = self.weights(ids)
        errors = softmax(values @ weights + self.bias)
        errors[answer] -= 1
        steps = values[:, None] * errors
        squares = self.squares[ids]
        grown = (np.sqrt(squares + steps**2) - np.sqrt(squares)) / (RATE * len(self.drift) ** 0.5)
        self.drift[ids] += steps - grown * weights
        self.squares[ids] = squares + steps**2
        self.bias -= 0.01 * errors


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max())
    return odds / odds.sum()


def best_temperature(logits: list[np.ndarray], answers: list[int]) -> float:
    """The temperature between 1/8 and 8 that makes the answers likeliest."""

    def surprise(t: float) -> float:
        return -sum(np.log(max(softmax(x / t)[y], 1e-12)) for x, y in zip(logits, answers))

    return min((2.0 ** (i / 4) for i in range(-12, 13)), key=surprise)
