"""Whitening against the eigenvectors that numpy finds."""

import numpy as np
import pytest

from ledgerline.llm.whitening import fit_whitening, leading_components, whiten


@pytest.mark.parametrize("kind", ["random", "identity", "zero", "equal eigenvalues"])
@pytest.mark.parametrize("n", [1, 2, 3, 40])
def test_components_of_one_matrix(n, kind):
    a = np.random.default_rng(n).normal(size=(n, n))
    turned, _ = np.linalg.qr(a)
    few = np.where(np.arange(n) < 5, 3.0, 0.0)
    a = {"random": a @ a.T, "identity": np.eye(n), "zero": np.zeros((n, n)), "equal eigenvalues": turned * few @ turned.T}[kind]
    a = (a + a.T) / 2
    k = min(n, 8)
    values, vectors = leading_components(a, k)
    expected = np.linalg.eigvalsh(a)[::-1][:k]
    scale = max(1, abs(expected[0]))
    assert np.allclose(values, expected, atol=1e-12 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-12)
    assert np.allclose(a @ vectors.T, vectors.T * values, atol=1e-11 * scale)


@pytest.mark.parametrize("kind", ["long", "double"])
def test_whitened_vectors_have_unit_covariance(spark, kind):
    """Far from the origin, where products of uncentred entries would lose most digits."""
    x = np.random.default_rng(3).normal(size=(900, 12)) * np.arange(1, 13) * 100 + 1e7
    x = np.floor(x) if kind == "long" else x
    rows = [(i, [int(v) for v in r] if kind == "long" else r.tolist(), "old") for i, r in enumerate(x)]
    odd = [(1000, None, ""), (1001, [], ""), (1002, [None] * 12, ""), (1003, [1] * 11 if kind == "long" else [1.0] * 11, "")]
    if kind == "double":
        odd += [(1004, [float("nan")] * 12, ""), (1005, [float("inf")] * 12, "")]
    table = spark.createDataFrame(rows + odd, f"id long, x array<{kind}>, whitened string").repartition(5)
    fit = fit_whitening(table, "x", 4)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert fit.n == 900 and np.allclose(fit.variances, values[:4], rtol=1e-9)
    assert np.allclose(fit.explained, values[:4] / values.sum(), rtol=1e-9) and fit.identity_error < 1e-9
    got = {r["id"]: r["whitened"] for r in whiten(table, "x", fit).collect()}
    assert all(got[r[0]] is None for r in odd)
    assert np.allclose(np.cov(np.array([got[i] for i in range(900)]).T, bias=True), np.eye(4), atol=1e-9)


def test_empty_and_constant_tables(spark):
    assert fit_whitening(spark.createDataFrame([], "x array<double>"), "x") is None
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "x array<double>")
    fit = fit_whitening(same, "x")
    assert fit.n == 3 and len(fit.components) == 0
    assert [r["whitened"] for r in whiten(same, "x", fit).collect()] == [[], [], []]
