"""Benchmark leaks and source mixing on small made-up tables."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sparkrecon.llm import decontamination, mixing

ITEM = "Seven quick foxes jumped over nine lazy dogs. Then all of them went home to sleep until the next bright morning."


@pytest.fixture(scope="module")
def leaky(spark):
    reordered = "Then all of them went home to sleep until the next bright morning, seven quick foxes jumped over nine lazy dogs"
    half = "seven quick foxes jumped over nine lazy dogs and never came back"
    texts = {1: f"Before that, {ITEM} And after.", 2: reordered, 3: half, 4: None, 5: "", 6: "nothing to see here at all", 7: ITEM.upper()}
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts.items()], "doc_id bigint, text string, item_id string")
    items = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None), (4, "An item about something else that no document holds")], "item_id bigint, text string")
    return docs, items


def test_leaks_are_found_whole_and_reordered(leaky):
    docs, items = leaky
    found = {(r.doc_id, r.item_id): r.coverage for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 1), (7, 1)}
    assert all(c == 1 for c in found.values())
    in_blocks = decontamination.find_leaks(docs, items, block_chars=40).collect()
    assert {(r.doc_id, r.item_id) for r in in_blocks} == set(found)
    kept = decontamination.drop_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6}
    assert decontamination.find_leaks(docs, items.filter("item_id > 9")).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    texts = {1: "He asked: what is the capital? Then left.", 2: "The capital is what it is.", 3: "他说今天天气很好我们去公园吧。", 4: "今天很好"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "What is the capital?"), (2, "今天天气很好"), (3, "left"), (4, "?!")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.coverage) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1, 1.0), (3, 2, 1.0), (1, 3, 1.0)}


def test_tiles_match_a_plain_greedy_tiling():
    rng = random.Random(6)
    for _ in range(60):
        text, item = ([rng.randrange(1, 5) for _ in range(rng.randrange(3, 40))] for _ in range(2))
        free_text, free_item, total = set(range(len(text))), set(range(len(item))), 0
        while True:
            best = (0, 0, 0)
            for i in range(len(text)):
                for j in range(len(item)):
                    n = 0
                    while i + n in free_text and j + n in free_item and text[i + n] == item[j + n]:
                        n += 1
                    best = max(best, (n, -i, -j))
            if best[0] < 3:
                break
            n, i, j = best[0], -best[1], -best[2]
            free_text -= set(range(i, i + n))
            free_item -= set(range(j, j + n))
            total += n
        np = decontamination.np
        got = decontamination.tiled_words(np.array(text, np.uint64), np.array(item, np.uint64), 3)
        assert abs(got - total) <= 4 and (got > 0) == (total > 0)  # equal lengths may be tiled in another order


def sources(spark, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i, "one two three four\nfive", source, "clash"))
            i += 1
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, block string")


def test_mix_meets_entropy_and_repeat_limits(spark):
    docs = sources(spark, {"a": 3000, "b": 600, "c": 150, None: 60})
    mixed = mixing.mix_sources(docs, evenness=0.9, max_repeats=50)
    tokens = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    total = sum(tokens.values())
    assert total == pytest.approx(3810 * 4, rel=0.02)
    entropy = -sum(n / total * math.log(n / total) for n in tokens.values()) / math.log(4)
    assert entropy == pytest.approx(0.9, abs=0.01)

    limited = mixing.mix_sources(docs, evenness=1.0, max_repeats=2)
    repeats = {r.source: r.n for r in limited.groupBy("source").agg((F.sum("n_tokens")).alias("n")).collect()}
    assert repeats[None] / 240 == pytest.approx(2, abs=0.05)
    uses = limited.groupBy("doc_id", "epoch").count()
    assert uses.filter("count > 1").count() == 0


def test_mix_edges(spark):
    one = mixing.mix_sources(sources(spark, {"a": 5}))
    assert sorted(r.doc_id for r in one.collect()) == [0, 1, 2, 3, 4]
    assert mixing.mix_sources(sources(spark, {"a": 5}).filter("doc_id < 0")).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, " \n", "a"), (3, "x", "b")], "doc_id bigint, text string, source string")
    assert {r.doc_id for r in mixing.mix_sources(blank).collect()} == {3}
