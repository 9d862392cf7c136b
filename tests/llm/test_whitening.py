"""Whitened vectors against numpy's eigenvectors and exact whole numbers."""

import math

import numpy as np
import pytest

from tidemark.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten


def made_up_vectors(n, size):
    rng = np.random.default_rng(3)
    return np.float32(rng.standard_normal((n, size)) @ rng.standard_normal((size, size)) + rng.standard_normal(size) * 9)


def table(spark, vectors, kind="float"):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], f"vec_id long, embedding array<{kind}>, n int")


def test_equals_exact_values_and_numpy(spark):
    vectors = made_up_vectors(150, 7)
    x = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in vectors]
    sums = [sum(column) for column in zip(*x)]
    centred = np.array([[len(x) * c - s for c, s in zip(v, sums)] for v in x]) / len(x)
    covariance = centred.T @ centred / len(x)
    values, components = np.linalg.eigh(covariance)
    expected = centred @ components[:, ::-1] / np.sqrt(values[::-1])
    odd = [None, [], [None] * 7, [float("nan")] * 7, [float("inf")] * 7, [1e300] * 7]
    rows = whiten(table(spark, vectors.tolist() + odd, "double").repartition(5), most=5).collect()
    assert len(rows) == 150 * 5 and {r["n"] for r in rows} == {150}
    got = np.zeros((150, 5))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == sum((150 * c - s) ** 2 for c, s in zip(x[r["vec_id"]], sums))
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-10)
        assert r["identity_error"] < 1e-10
    signs = np.sign((got * expected[:, :5]).sum(0))
    assert np.allclose(got * signs, expected[:, :5], atol=1e-9)


def test_little_variance_large_entries_and_several_lengths(spark):
    line = [[float(i), 2.0 * i, 5.0] for i in range(9)]
    rows = whiten(table(spark, line + [[1.0], [3.0], [3.0]] + [[2.5] * 4] * 2 + [[1e12, i] for i in (-1e12, 1e12)])).collect()
    found = {(r["vec_id"], r["component"]): r for r in rows}
    assert set(found) == {(i, 1) for i in [*range(12), 14, 15]}
    assert np.std([found[i, 1]["whitened"] for i in range(9)]) == pytest.approx(1)
    assert [found[i, 1]["n"] for i in (0, 9, 14)] == [9, 3, 2]
    assert found[10, 1]["whitened"] == found[11, 1]["whitened"] and found[14, 1]["deviation"] is None
    assert found[9, 1]["deviation"] == (3 * 64 - (64 + 192 + 192)) ** 2


def test_factors():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (6, 6), (9, 4), (33, 33), (5, 0)):
        root = rng.standard_normal((size, rank)) * 10.0 ** -np.arange(rank)[None] ** 0.5
        factor = pivoted_cholesky(root @ root.T)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, root @ root.T)
        columns = orthogonal_columns(factor)
        assert np.allclose(columns @ columns.T, root @ root.T)
        assert np.allclose(columns.T @ columns, np.diag((columns**2).sum(0)), atol=1e-12)


def test_no_rows(spark):
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [None, [2.0, 3.0], [1e300]], "double")).collect() == []
