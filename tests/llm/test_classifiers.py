"""Classifiers trained on small made-up corpora and judged on documents they did not see."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sparkrecon.llm import language, quality, toxicity
from sparkrecon.llm.subwords import bag, letter_codes

WORDS = {
    "en": "the river house under green morning table quiet bread window walking summer".split(),
    "de": "der fluss haus unter grüner morgen tisch stilles brot fenster gehend sommer".split(),
    "fr": "la rivière maison sous verte matinée tableau calme pain fenêtre marchant été".split(),
}
RUDE = ["blockhead", "nitwit", "buffoon"]


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_toxicity_catches_misspelt_insults(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = sentence(rng, WORDS["en"], rng.randrange(20, 80)).split()
        if i % 3 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(RUDE)
        rows.append((i, " ".join(words), int(i % 3 == 0), 0.5))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int, score double")
    model = toxicity.train(docs.drop("label"), docs.select("doc_id", "label").filter("doc_id < 500"))
    asked = docs.filter("doc_id >= 500").select("label", model.score(docs.text).alias("p")).collect()
    assert np.mean([(r.p >= 0.3) == r.label for r in asked]) > 0.95
    unseen = [sentence(rng, WORDS["en"], 30) + " you blockheaad such a nitwits buffoonn" for _ in range(10)]
    assert np.mean([model.score_text(t) for t in unseen]) > 0.5
    edge = spark.createDataFrame([(None,), ("",), ("!!! 123",), ("word " * 300_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in edge.select(model.score(edge.text)).collect())


def test_language_of_unseen_texts(spark):
    rng = random.Random(3)
    langs = list(WORDS)
    rows = [(i, sentence(rng, WORDS[langs[i % 3]], 12), langs[i % 3] if i % 7 else None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(docs, docs.selectExpr("doc_id", "lang AS label").filter("doc_id < 200"))
    found = docs.filter("doc_id >= 200").select("doc_id", model.predict(docs.text).alias("f")).collect()
    assert all(r.f.lang == langs[r.doc_id % 3] and 0 < r.f.score <= 1 for r in found)
    edge = spark.createDataFrame([(None,), ("",), ("12 :-)",), ("\U0001f600 5!",)], "text string")
    assert [tuple(r[0]) for r in edge.select(model.predict(edge.text)).collect()] == [("und", 0.0)] * 4
    untrained = language.train(docs, docs.selectExpr("doc_id", "lang AS label").filter("doc_id < 0"))
    assert untrained.predict_text("some text") == ("und", 0.0)


def test_every_language_is_learned(spark):
    """One made-up language for each of 401 letters."""
    names = {f"l{i}": chr(0x4E00 + i) for i in range(401)}
    rows = [(i, f"{letter * 3} {letter * 2} " * 5, name) for i, (name, letter) in enumerate([*names.items()] * 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    model = language.train(docs.drop("label"), docs.select("doc_id", "label"))
    assert model.languages == sorted(names)


def test_texts_that_are_all_very_long_are_learned_from(spark):
    rng = random.Random(8)
    long = lambda rude: " ".join(rng.choice(RUDE if rude and rng.random() < 0.1 else WORDS["en"]) for _ in range(10_000))
    docs = spark.createDataFrame([(i, long(i % 2), i % 2) for i in range(40)], "doc_id bigint, text string, label int")
    assert docs.filter("length(text) < 50000").count() == 0
    model = toxicity.train(docs.drop("label"), docs.select("doc_id", "label"))
    clean, rude = (np.mean([model.score_text(long(r)[:600]) for _ in range(5)]) for r in (0, 1))
    assert clean < 0.5 < rude and rude - clean > 0.2


def test_quality_finds_junk_in_part_of_a_document(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        parts = [" ".join(rng.choice(WORDS["en"]) + str(rng.randrange(9)) * (rng.random() < 0.1) for _ in range(50)) for _ in range(4)]
        if i % 2:
            parts[rng.randrange(4)] = " ".join(["BUY!!! $$$ ###"] * 17)
        rows.append((i, " ".join(parts), 1 - i % 2))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = quality.train(docs, docs.select("doc_id", "label").filter("doc_id < 300"))
    asked = docs.filter("doc_id >= 300").select("label", model.score(docs.text).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == r.label for r in asked]) > 0.95
    edge = spark.createDataFrame([(None,), ("",), (" \n",), ("w " * 200_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in edge.select(model.score(edge.text)).collect())


def test_quality_slopes_match_finite_differences():
    rng = np.random.default_rng(0)
    parts = dict(quality.fit([], 1).parts)
    rows, starts, labels = rng.normal(size=(9, quality.FEATURES)), np.array([0, 4, 5]), np.array([1.0, 0.0, 1.0])

    def loss(p):
        s = quality.forward(p, rows, starts)["score"]
        return -np.mean(labels * np.log(s) + (1 - labels) * np.log(1 - s))

    for name, slope in quality.slopes(parts, rows, starts, labels).items():
        step = np.zeros(parts[name].shape)
        at = tuple(0 for _ in step.shape)
        step[at] = 1e-6
        rise = (loss({**parts, name: parts[name] + step}) - loss({**parts, name: parts[name] - step})) / 2e-6
        assert rise == pytest.approx(np.asarray(slope)[at], rel=1e-3, abs=1e-7)


def test_grams_stay_within_words():
    grams = lambda text, *sizes: int(bag(text, range(*sizes), 16)[1].sum())
    assert letter_codes("A-b!").tolist() == [32, 97, 32, 98, 32]
    assert letter_codes("\U0001f600 \U00020000").tolist() == [32, 0x20000, 32]
    assert grams("ab cd", 1, 2) == 4 and grams("ab cd", 3, 4) == 4 and grams("", 1, 4) == 0
