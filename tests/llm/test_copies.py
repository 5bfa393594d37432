"""Exact duplicates, near-duplicates and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from sparkrecon.llm import exact_dedup, repeated_spans, simhash
from sparkrecon.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, row string, score double, bucket int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1.5, 2) for i, t in rows], SCHEMA)


def prose(rng, n, vocabulary=40):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(4)
    base = [prose(rng, rng.randrange(1, 60)) for _ in range(30)] + ["", None, " \t\n", "x y", "x y", "xy"]
    rows = [(i, rng.choice(base)) for i in range(300)]
    rows = [(i, t.replace(" ", rng.choice([" ", "  ", "\n", "\x0b"])) if t else t) for i, t in rows]
    return rows + [(1000 + i, base[0]) for i in range(400)]


def test_exact_copies_match_brute_force(spark, copies):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for i, t in copies:
        groups.setdefault(norm(t), []).append((-len(t or ""), i))
    want = {i: (min(groups[norm(t)])[1], len(groups[norm(t)]), hashlib.sha256(norm(t).encode()).hexdigest()) for i, t in copies}
    got = exact_dedup.label_copies(table(spark, copies)).collect()
    assert len(got) == len(copies)
    for r in got:
        assert (r.keep_id, r.group_size, r.text_sha256) == want[r.doc_id]
        assert r.kept == (r.doc_id == r.keep_id)


def test_one_row_stays_of_repeated_rows_and_columns_are_kept(spark):
    docs = table(spark, [(1, "a b"), (1, "a b"), (2, "ab"), (None, "a  b"), (None, "c")])
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    # The text with the most characters stays, even without a doc_id.
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [(-1, "a  b"), (-1, "c")]
    assert exact_dedup.drop_copies(table(spark, [(1, "a b")] * 40)).count() == 1


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(8)
    texts = ["", None, "One", "one", "one two"]
    for _ in range(25):
        words = prose(rng, rng.randrange(3, 150), 500).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "Changed"
    rows = list(enumerate(texts))

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 3 and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(table(spark, rows)).collect()}
    assert got == {i: (f"{prints[i]:016x}", component[i]) for i in range(len(texts))}
    assert len(set(component)) < len(texts) - 20
    docs = table(spark, rows)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(component)


def test_fingerprints_three_bits_apart_meet(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(200)]
    near = [v ^ sum(1 << b for b in rng.sample(range(64), 3)) for v in values]
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values + near]
    links = simhash._links(spark.createDataFrame(signed, "print bigint"), 3).collect()
    assert {frozenset((r.a, r.b)) for r in links} == {frozenset((signed[i][0], signed[i + 200][0])) for i in range(200)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 40)}}


@pytest.mark.parametrize("window", [6, 20])
def test_repeated_passages_match_brute_force(spark, window):
    rng = random.Random(window)
    shared = [prose(rng, rng.randrange(window, 4 * window), 300).split() for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "a b")]
    for i in range(3, 90):
        words = prose(rng, rng.randrange(0, 60), 300).split()
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            at, cut = rng.randrange(len(words) + 1), rng.randrange(len(passage) // 2)
            words[at:at] = passage[cut:]
        rows.append((i, "  ".join(words)))
    rows += [(200 + i, rows[50][1]) for i in range(5)]
    # A line that comes many times in one document, and in part in an earlier one.
    line = prose(rng, 2 * window, 300)
    rows += [(300, " ".join(["before", *line.split()[: window + 3], "after"])), (301, " ".join([line] * 8))]
    seen, want = {}, {}
    for i, text in rows:
        words = (text or "").split()
        windows = [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(window)}
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
        seen |= {w: i for w in windows if w not in seen}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_spans.drop_repeated_spans(table(spark, rows), window).collect()}
    assert got == want


def test_passages_of_repeated_and_text_ids(spark):
    first, second = (prose(random.Random(seed), 12, 300) for seed in (1, 2))
    rows = [("a", first), ("a", second), ("a", second), ("b", f"{first} end"), ("b", "short"), ("c", f"{second} {first}"), (None, first)]
    got = repeated_spans.drop_repeated_spans(spark.createDataFrame(rows, "doc_id string, text string"), 12)
    found = sorted((r.doc_id or "", r.n_words, r.n_removed, r.kept_text) for r in got.collect())
    whole = [("a", 12, 0, first), ("a", 12, 0, second), ("a", 12, 0, second), ("", 12, 0, first)]
    assert found == sorted([*whole, ("b", 13, 12, "end"), ("b", 1, 0, "short"), ("c", 24, 24, "")])


def test_copies_plan_does_not_grow_with_the_partitions(spark, copies):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    sizes = []
    try:
        for partitions in (4, 64):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            sizes.append(len(exact_dedup.label_copies(table(spark, copies))._jdf.queryExecution().analyzed().toString()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert abs(sizes[0] - sizes[1]) < 200


def test_empty_tables(spark):
    none = table(spark, [(1, "a")]).filter(F.lit(False))
    assert exact_dedup.label_copies(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_spans.drop_repeated_spans(none).count() == 0
