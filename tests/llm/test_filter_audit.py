"""The report on filter orders against a plain simulation of every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from sparkrecon.llm import filter_audit
from sparkrecon.streaming.streams import read_table_stream

DOCS = "doc_id bigint, text string, source string, good string, fails int"


def failed(text: str, is_copy: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": is_copy,
    }
    return {letter for letter, fails in found.items() if fails}


def simulated(docs, labels) -> dict:
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, mark in labels if mark == 1}
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    rows = [(source or "", failed(text or "", i is not None and first[text or ""] < i), i in good, i in toxic) for i, text, source in docs]
    report, over_all = {}, {}
    for order in permutations("ABCDE"):
        for part in {r[0] for r in rows}:
            every = [r for r in rows if r[0] == part]
            left = every
            for step, own in enumerate(order, 1):
                removed, left = [r for r in left if own in r[1]], [r for r in left if own not in r[1]]
                over_all[part, own] = over_all.get((part, own), 0) + len(removed)
                redundant = sum(own in r[1] for r in every) - len(removed)
                alone = sum(r[1] == {own} for r in every)
                report[part, "".join(order), step] = (len(left), len(removed), redundant, alone, sum(r[2] for r in removed), sum(r[3] for r in removed))
    return {(p, o, s): (*counts, over_all[p, o[s - 1]]) for (p, o, s), counts in report.items()}


def by_step(report) -> dict:
    return {tuple(r)[:3]: tuple(r)[3:] for r in report.collect()}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(12)
    texts = [" ".join(rng.choice(["a", "Bc", f"w{rng.randrange(900)}", "d"]) for _ in range(rng.choice([3, 150, 250]))) + rng.choice(["", " 5%"]) for _ in range(12)]
    docs = [(i, rng.choice([*texts, "", None]), rng.choice(["x", "y", None])) for i in range(90)]
    docs += docs[:4] + [(None, texts[0], "x"), (None, texts[0], "x")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(60)]
    return docs, labels + labels[:5]


def test_smaller_ids_that_arrive_later_take_earlier_counts_back(spark, tmp_path, corpus):
    docs, labels = corpus
    # The largest ids come first, so nearly every batch turns earlier originals into copies.
    late = sorted(docs, key=lambda d: -(d[0] or 0))
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    folder, state = str(tmp_path / "documents"), str(tmp_path / "state")

    def run(files_per_batch):
        stream = read_table_stream(spark, folder, spark.read.parquet(folder).schema, files_per_batch=files_per_batch)
        return by_step(filter_audit.audit_filters(stream, marks, state))

    for at in range(0, len(late), 30):
        rows = [(*d, "clashing", 7) for d in late[at : at + 30]]
        spark.createDataFrame(rows, DOCS).repartition(2).write.mode("append").parquet(folder)
        # Each run goes on where the last one stopped.
        assert run(1) == simulated(late[: at + 30], labels)
    assert run(None) == simulated(docs, labels)


def test_no_documents_give_no_rows(spark, tmp_path):
    folder = str(tmp_path / "documents")
    spark.createDataFrame([], DOCS).write.parquet(folder)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    stream = read_table_stream(spark, folder, spark.read.parquet(folder).schema)
    assert filter_audit.audit_filters(stream, labels, str(tmp_path / "state")).count() == 0
