"""Whitened vectors against an eigendecomposition in memory."""

from __future__ import annotations

import numpy as np
import pytest

from fleetgrowth.llm.whitening import bidiagonalised, whitened


def table(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [None if e is None else int(e) for e in v]) for k, v in enumerate(vectors)], "vec_id long, vector array<long>")


def check(found, vectors, most):
    """The expected values are worked out before the shift, where doubles are exact enough."""
    distinct = np.unique(vectors, axis=0)
    count, centre = len(distinct), distinct.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1][:most], directions[:, ::-1][:, :most]
    rows = {(r.vec_id, r.component): r for r in found.collect()}
    assert len(rows) == len(vectors) * most
    ours = np.array([[rows[k, c + 1].whitened for c in range(most)] for k in range(len(vectors))])
    theirs = (vectors - centre) @ directions / np.sqrt(values)
    assert np.allclose(ours * np.sign((ours * theirs).sum(axis=0)), theirs, atol=1e-8)
    totals = [sum(int(e) for e in column) for column in distinct.T]
    for (k, c), row in rows.items():
        assert row.n == count and row.identity_error < 1e-9
        assert int(row.deviation) == sum((count * int(e) - t) ** 2 for e, t in zip(vectors[k], totals))
        assert row.explained == pytest.approx(values[c - 1] / distinct.var(axis=0).sum(), rel=1e-9)


@pytest.mark.parametrize("tolerance, shift", [(0.0, 10**6), (1e-13, 0), (0.0, 10**12)])
def test_equals_an_eigendecomposition(spark, tolerance, shift):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 10)) * np.arange(1, 11) * 50).astype(int)
    vectors = np.vstack([vectors, vectors[:40], vectors[:1]])  # copies count once
    check(whitened(table(spark, vectors + shift), components=4, tolerance=tolerance), vectors, 4)


def test_deviations_beyond_64_bits_are_exact(spark):
    vectors = np.array([[0, 0], [10**11, 1], [3, 10**10], [5, 5]])
    found = {r.vec_id: int(r.deviation) for r in whitened(table(spark, vectors), components=1).collect()}
    totals = [int(t) for t in vectors.sum(axis=0)]
    assert found == {k: sum((4 * int(e) - t) ** 2 for e, t in zip(v, totals)) for k, v in enumerate(vectors)}


def test_unusable_vectors_and_directions_without_variance(spark):
    vectors = [[1, 7, 2], [3, 7, 6], [1, 7, 2], None, [None, 1, 1], [1], []]
    found = whitened(table(spark, vectors)).collect()
    assert sorted((r.vec_id, r.component, r.n) for r in found) == [(0, 1, 2), (1, 1, 2), (2, 1, 2)]
    assert whitened(table(spark, [[4, 4]] * 3)).count() == 0
    assert whitened(table(spark, [None])).count() == 0


def test_equal_variances_are_all_found():
    matrix = np.diag([3.0, 3.0, 3.0, 2.0, 0.0])
    values, right = bidiagonalised(lambda y: (float(np.linalg.norm(matrix @ y)), matrix.T @ matrix @ y), 5, 5, 0.0)
    assert np.allclose(values, [3, 3, 3, 2, 0], atol=1e-9)
    assert np.allclose(right.T @ right, np.eye(5), atol=1e-9)
