"""Whitening against a direct computation, and the eigenpairs it rests on."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyline.llm.eigenpairs import count_above, leading_eigenpairs
from tallyline.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, whitened string, x string"


@pytest.mark.parametrize("values", [[3.0, 2.0, 1.0, 0.5, 0.1], [1.0] * 6, [1.0, 1.0, 0.0, 0.0], [0.0, 0.0], [2.0], [1 + 1e-13, 1.0, 1.0], [1.0, 1e-3, 1e-6, 1e-9]])
def test_eigenpairs(values):
    """Also with equal and vanishing eigenvalues, whose vectors are still orthogonal."""
    rng = np.random.default_rng(3)
    q = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    matrix = q * values @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 4)
    want = [v for v in sorted(values, reverse=True) if v > 0][:4]
    assert np.allclose(found, want, atol=1e-14, rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-13)
    assert [count_above(matrix, s) for s in (-0.5, 0.7, 5.0)] == [sum(v > s for v in values) for s in (-0.5, 0.7, 5.0)]


def test_counts_of_matrices_with_an_empty_diagonal():
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    rng = np.random.default_rng(5)
    for n in range(2, 30):
        a = rng.integers(-2, 3, (n, n)) * (1 - np.eye(n))
        a = a + a.T
        assert count_above(a, 0.123) == (np.linalg.eigvalsh(a) > 0.123).sum()


def test_equals_a_direct_computation(spark):
    """With copies of vectors, which count once, and rows that take no part."""
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(200, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 7).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(300)]
    odd = [(1, None), (2, [1.0] * 5 + [None]), (3, [math.nan] * 6), (4, [math.inf] * 6), (5, [1.0, 2.0]), (6, []), (None, vectors[1].tolist())]
    got = whitened_vectors(spark.createDataFrame([(*r, "a", "b") for r in rows + odd], SCHEMA)).collect()

    x = np.floor(vectors.astype(float) * 256).astype(int)
    x = np.unique(x, axis=0)
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, basis = np.linalg.eigh(covariance)
    assert len(got) == 4 * (len(rows) + 1)
    assert {r["vec_id"] for r in got} == {r[0] for r in rows} | {None}
    grid = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v in rows}
    signs = {}
    for r in got:
        point = grid[r["vec_id"] if r["vec_id"] is not None else 1]
        k = -r["component"]
        want = (point - sums / n) @ basis[:, k] / values[k] ** 0.5
        signs.setdefault(k, np.sign(want * r["whitened"]))
        assert r["whitened"] == pytest.approx(signs[k] * want, abs=1e-9)
        assert r["deviation"] == sum(int(d) ** 2 for d in n * point - sums)
        assert r["explained"] == pytest.approx(values[k] / np.trace(covariance), rel=1e-9)
        assert r["n"] == n and r["identity_error"] < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(1, [1e12, 0.0]), (2, [-3e12, 1.0]), (3, [5.0, 2.0])]
    got = {r["vec_id"]: int(r["deviation"]) for r in whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = [[int(c * 256) for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x, strict=True)]
    assert got == {i + 1: sum((3 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in enumerate(x)}


def test_nothing_to_spread(spark):
    same = [(i, [1.0, 2.0], "", "") for i in range(5)]
    for rows in ([], same, [(1, None, "", "")]):
        assert whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect() == []
