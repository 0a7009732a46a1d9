"""Whitened components against the eigenvectors of the covariance matrix."""

import math

import numpy as np
import pytest

from postscore.llm import whitening


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")


def steps(v):
    return [math.floor(64 * c) + 1_000_000 for c in v]


def test_components_equal_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 3).tolist()
    vectors += vectors[:100]  # repeated vectors count once
    got = whitening.whitened_steps(table(spark, vectors).repartition(5), "vec_id", "embedding", 4).collect()
    fit = np.array(sorted({tuple(steps(v)) for v in vectors}))
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * len(vectors)
    signs = {}
    for r in got:
        x = np.array(steps(vectors[r.vec_id]))
        j = r.component - 1
        value = (x - total / n) @ axes[:, j] / math.sqrt(values[j])
        if abs(value) > 0.1:
            assert signs.setdefault(j, np.sign(value * r.whitened)) == np.sign(value * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-7)
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, total, strict=True)))
        assert r.explained == pytest.approx(values[j] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_directions_of_very_different_spread(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(500, 4)) * [1e6, 1, 1e3, 1e-1]).tolist()
    model = whitening.fit(spark.createDataFrame([(r,) for r in rows], "x array<double>"), 4)
    _, spread, _ = np.linalg.svd(np.array(rows) - np.mean(rows, axis=0))
    assert model.deviations == pytest.approx(spread / math.sqrt(500), rel=1e-6)
    assert model.identity_error < 1e-6


def test_dimensions_that_say_nothing_new_give_no_component(spark):
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(2, 200))
    rows = np.stack([a, b, a + b, np.full(200, 7.0)], axis=1).tolist()
    model = whitening.fit(spark.createDataFrame([(r,) for r in rows], "x array<double>"), 4)
    assert len(model.deviations) == 2
    assert model.identity_error < 1e-9


def test_odd_vectors_are_left_out(spark):
    vectors = [[0, 1], [1, 0], [2, 5], None, [None, 1], [float("nan"), 1], [float("-inf"), 1], [1, 2, 3], []]
    got = whitening.whitened_steps(table(spark, vectors), "vec_id", "embedding", 16).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in range(3) for c in (1, 2)]


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2]] * 5])
def test_without_variance_there_are_no_rows(spark, vectors):
    assert whitening.whitened_steps(table(spark, vectors), "vec_id", "embedding", 16).collect() == []
