"""Whitening against numpy's eigenvalues and plain whole-number sums, on small made-up vectors."""

import numpy as np
import pytest

from postlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n int, whitened string"


def rows_of(values, start=0):
    return [(start + k, v, None, 1, "x") for k, v in enumerate(values)]


@pytest.mark.parametrize("shape", ["plain", "repeated variances", "few dimensions"])
def test_components_equal_plain_version(spark, shape):
    chance = np.random.default_rng(3)
    size = 5 if shape == "few dimensions" else 24
    spread = np.ones(size) if shape == "repeated variances" else np.linspace(2, 0.1, size)
    good = (chance.normal(size=(400, size)) * spread + 3).astype(np.float32)
    good = np.concatenate([good, good[:50]])
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0], []]
    found = whitening.whiten(spark.createDataFrame(rows_of(good.tolist()) + rows_of(odd, 1000), SCHEMA)).toPandas()
    x = np.floor(good.astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    count = min(size, 8)
    assert len(found) == n * count and set(found.n) == {n} and found.identity_error.max() < 1e-9
    deviation = {k: sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for k, row in enumerate(x)}
    assert all(int(d) == deviation[k] for k, d in zip(found.vec_id, found.deviation))
    want = (x - sums / n) @ axes[:, ::-1][:, :count] / np.sqrt(values[::-1][:count])
    grid = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(np.abs(grid), np.abs(want), atol=1e-8)
    np.testing.assert_allclose(found.groupby("component").explained.first(), values[::-1][:count] / values.sum(), rtol=1e-9)


def test_equal_eigenvalues_get_vectors_at_right_angles():
    chance = np.random.default_rng(4)
    q = np.linalg.qr(chance.normal(size=(30, 30)))[0]
    for values in (np.ones(30), np.array([5.0] * 4 + [3.0] * 6 + [1.0] * 20), np.array([2.0] + [0.0] * 29)):
        a = q @ np.diag(values) @ q.T
        diagonal, beside, turn = whitening.tridiagonal(a)
        found = whitening.largest_eigenvalues(diagonal, beside, 8)
        vectors = whitening.eigenvectors(diagonal, beside, found) @ turn.T
        np.testing.assert_allclose(found, values[:8], atol=1e-12)
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(8), atol=1e-12)
        np.testing.assert_allclose(a @ vectors.T, vectors.T * found, atol=1e-12)


def test_vectors_without_variance_give_no_rows(spark):
    for rows in ([], rows_of([[1.0, 2.0]] * 5), rows_of([[1.0, 2.0]]), rows_of([None, []])):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    flat = whitening.whiten(spark.createDataFrame(rows_of([[1.0, 2.0], [2.0, 4.0]]), SCHEMA)).toPandas()
    assert sorted(flat.component) == [1, 1] and flat.explained.iloc[0] == pytest.approx(1)


def test_large_entries_stay_exact(spark):
    values = [[2.0**40, 1.0], [-(2.0**40), 2.0], [2.0**41, 5.0]]
    found = whitening.whiten(spark.createDataFrame(rows_of([*values, [2.0**60, 1.0]]), SCHEMA)).toPandas()
    x = [[int(v * 1024) + 100_000 for v in row] for row in values]
    want = [sum((3 * v - sum(column)) ** 2 for v, column in zip(row, zip(*x))) for row in x]
    assert [int(d) for d in found[found.component == 1].sort_values("vec_id").deviation] == want
