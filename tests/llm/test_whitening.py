"""Whitened vectors against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from sparkrecon.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, x int, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if e is None else float(e) for e in v], 1, "a") for i, v in enumerate(vectors)], SCHEMA)


def assert_whitened(spark, vectors, components=4):
    got = {(r.vec_id, r.component): r for r in whiten(table(spark, vectors), components).collect()}
    usable = {i: v for i, v in enumerate(vectors) if v is not None and all(e is not None and np.isfinite(e) for e in v)}
    longest = max(map(len, usable.values()))
    steps = {i: np.r_[np.floor(np.float32(v).astype(float) * 256), np.zeros(longest - len(v))].astype(int) for i, v in usable.items()}
    fitted = np.unique(np.array(list(steps.values())), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    covariance = np.cov(fitted.T, bias=True).reshape(longest, longest)
    values, directions = (x[..., ::-1] for x in np.linalg.eigh(covariance))
    found = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(got) == found * len(usable)
    for c in range(found):
        want = np.array([(x - sums / n) @ directions[:, c] / np.sqrt(values[c]) for x in steps.values()])
        have = np.array([got[i, c + 1].whitened for i in steps])
        assert np.allclose(have * np.sign(have @ want), want, atol=1e-8)
    for (i, c), r in got.items():
        assert r.n == n and r.deviation == int(((n * steps[i] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


@pytest.mark.parametrize("dimensions, rank", [(3, 3), (20, 20), (40, 40), (40, 6), (30, 2)])
def test_components_match_a_dense_solution(spark, dimensions, rank):
    rng = np.random.default_rng(dimensions + rank)
    spread = np.linspace(1, 3, rank)
    # Whole steps keep the rank exact.
    vectors = (rng.integers(-40, 40, (200, rank)) * np.round(spread * 4)) @ rng.integers(-2, 3, (rank, dimensions)) / 256
    assert_whitened(spark, [*vectors, *vectors[:50], *[vectors[3]] * 100])


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [*rng.normal(size=(30, 5)), None, [1.0, None, 2.0, 3.0, 4.0], [1.0, float("nan"), 0, 0, 0], [float("inf"), 0, 0, 0, 0], [1.0, 2.0], []]
    assert_whitened(spark, vectors)


def test_vectors_that_do_not_differ_have_no_components(spark):
    for vectors in ([], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        assert whiten(table(spark, vectors)).count() == 0


def test_sums_beyond_64_bits_have_no_deviation(spark):
    got = whiten(table(spark, [[2e7, 1.0], [-2e7, 5.0], [0.0, 2.0]])).collect()
    assert {r.deviation is None for r in got if r.vec_id < 2} == {True} and {r.deviation is None for r in got if r.vec_id == 2} == {False}
