"""Phrase dictionaries against a plain reading, and estimated against true likeness."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sparkrecon.llm.phrase_fingerprint import PLACES, fingerprint, likeness, phrase_hashes, phrases


def plain_phrases(text):
    found, start = [], 0
    while start < len(text):
        end = next((e for e in range(start + 1, len(text) + 1) if text[start:e] not in found), None)
        if end is None:
            break
        found.append(text[start:end])
        start = end
    return found


def test_phrases_are_the_shortest_new_pieces():
    assert phrases("aaabbabab") == ["a", "aa", "b", "ba", "bab"]
    rng = random.Random(3)
    for size in (0, 1, 2, 50, 400):
        text = "".join(rng.choice("ab é\U0001f600") for _ in range(size))
        assert phrases(text) == plain_phrases(text)


def test_hashes_depend_on_the_phrase_alone():
    found = phrases("the stone and the river and the old stone house under the seven lights " * 40)
    hashes = dict(zip(found, phrase_hashes(found).tolist()))
    assert len(set(hashes.values())) == len(found)
    assert dict(zip(found[::-1], phrase_hashes(found[::-1]).tolist())) == hashes


def test_likeness_estimates_the_shared_part_of_the_dictionaries(spark):
    rng = random.Random(7)
    write = lambda n: " ".join(rng.choice(["stone", "river", "walks", "under", "seven", "light", "because", "old", "green", "house"]) for _ in range(n))
    pairs = []
    for i in range(60):
        a = write(rng.randrange(20, 400))
        cut = len(a) * rng.randrange(11) // 10
        pairs.append((i, a, a[:cut] + write(500)[: max(len(a) - cut, 0)]))
    pairs += [(60, "", None), (61, None, "words"), (62, "x" * 100_000, "x" * 100_000)]
    prints = spark.createDataFrame(pairs, "doc_id bigint, a string, b string").select("doc_id", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = {r.doc_id: r for r in prints.select("*", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = []
    for i, a, b in pairs:
        x, y = set(phrases(a or "")), set(phrases(b or ""))
        errors.append(abs(got[i].near - (len(x & y) / len(x | y) if x | y else 1.0)))
        assert len(got[i].a) == PLACES and 0 <= got[i].near <= 1
        assert (a or "") != (b or "") or (got[i].a == got[i].b and got[i].near == 1)
    assert sum(errors) / len(errors) < 0.05 and max(errors) < 0.2


def test_nothing_to_compare(spark):
    rows = spark.createDataFrame([(None, "0" * PLACES)], "a string, b string")
    assert rows.select(likeness(F.col("a"), F.col("b")).alias("near")).first().near is None
    assert rows.limit(0).select(fingerprint(F.col("a")), likeness(F.col("a"), F.col("b"))).count() == 0
