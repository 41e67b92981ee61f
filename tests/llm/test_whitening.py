"""Whitening against an eigendecomposition of the exact covariance."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from biocatalog.llm import whitening
from biocatalog.llm.vectors import scaled

SCHEMA = "vec_id bigint, embedding array<float>, n int"


def _whitened(spark, rows, components=16):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return whitening.whiten(scaled(table, "vec_id", 64, 1_000_000), "vec_id", components).collect()


def test_whitened_vectors_equal_those_of_the_exact_covariance(spark):
    random = np.random.default_rng(1)
    points = (random.standard_normal((40, 6)) * [9, 5, 3, 2, 1, 0.5]).astype(np.float32)
    rows = [(i, [float(c) for c in p], i) for i, p in enumerate(points)]
    # A copy that must not weigh more, and vectors that take no part.
    odd = [(100, rows[0][1], 1), (101, None, 1), (102, [None] * 6, 1), (103, [float("nan")] * 6, 1), (104, [float("inf")] * 6, 1), (105, [1.0], 1), (106, [], 1)]
    found = _whitened(spark, rows + odd, 4)
    x = np.floor(64 * points.astype(float)).astype(np.int64) + 1_000_000
    mean = x.mean(0)
    values, axes = np.linalg.eigh(np.cov((x - mean).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert {r.vec_id for r in found} == {*range(40), 100} and len(found) == 41 * 4
    total = [int(s) for s in x.sum(0)]
    for component in range(1, 5):
        own = {r.vec_id: r for r in found if r.component == component}
        expected = (x - mean) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(expected[0] * own[0].whitened)
        assert np.allclose([own[i].whitened * sign for i in range(40)], expected, rtol=1e-9, atol=1e-11)
        assert own[100].whitened == own[0].whitened
        assert own[1].explained == pytest.approx(values[component - 1] / values.sum(), rel=1e-12)
        assert own[2].deviation == sum((40 * int(c) - s) ** 2 for c, s in zip(x[2], total))
        assert own[0].n == 40 and own[0].identity_error < 1e-10


def test_equal_variances_are_all_found(spark):
    """The corners of a cross have the same variance in each direction."""
    corners = [[float(s * (i == j)) for j in range(3)] for i in range(3) for s in (1, -1)]
    found = _whitened(spark, [(i, c, 1) for i, c in enumerate(corners)])
    assert {r.component for r in found} == {1, 2, 3}
    assert all(r.explained == pytest.approx(float(Fraction(1, 3))) and r.identity_error < 1e-12 for r in found)


def test_vectors_without_variance_give_no_rows(spark):
    assert _whitened(spark, []) == []
    assert _whitened(spark, [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)]) == []
    assert {r.component for r in _whitened(spark, [(1, [1.0, 2.0], 1), (2, [1.0, 3.0], 1)])} == {1}


def test_settles_before_all_steps_where_variances_differ():
    random = np.random.default_rng(3)
    rows = random.standard_normal((300, 120)) * np.append(2.0 ** -np.arange(12), np.full(108, 1e-5))
    steps = []

    def product(w):
        steps.append(1)
        return rows.T @ (rows @ w)

    values, axes = whitening.singular_vectors(product, 120, 4, np.linalg.norm(rows))
    _, exact, q = np.linalg.svd(rows)
    assert np.allclose(values, exact[:4], rtol=1e-12)
    assert np.allclose(np.abs((axes * q[:4].T).sum(0)), 1, atol=1e-12)
    assert len(steps) < 120
