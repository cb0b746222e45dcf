"""Whitening against a full eigendecomposition."""

import numpy as np
import pytest

from splitlens.llm.eigenpairs import leading_pairs
from splitlens.llm.whitening import fit_whitening


@pytest.mark.parametrize("values", [np.arange(40.0, 0, -1), [5.0] * 4 + [3.0] * 10 + [1.0] * 16, [2.0, 1.0] + [0.0] * 30, 10.0**-np.arange(30), [0.0] * 5, [7.0], np.linspace(9, 1, 300)])
def test_pairs_of_a_known_matrix(values):
    values = np.array(values)
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))
    table = turn @ np.diag(values) @ turn.T
    table = (table + table.T) / 2
    found, axes = leading_pairs(lambda block: table @ block, len(values), 8)
    real = min((values[:8] > 1e-14 * max(values)).sum(), 8)
    np.testing.assert_allclose(found, values[:real], rtol=1e-12, atol=1e-13 * max(values))
    assert np.abs(table @ axes - axes * found).max(initial=0) <= 1e-13 * max(max(values), 1e-300)
    assert np.abs(axes.T @ axes - np.eye(real)).max(initial=0) < 1e-13


def test_whitened_vectors_equal_the_full_decomposition(spark):
    rng = np.random.default_rng(6)
    x = np.floor(rng.normal(size=(2000, 20)) @ rng.normal(size=(20, 20)) * 300) + 100000
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(None, None), (-1, []), (-2, [float("nan")] * 20), (-3, [None] * 20), (-4, [1.0, 2.0]), (-5, [float("inf")] * 20)]
    table = spark.createDataFrame(rows + odd, "whitened int, `a vector` array<double>")
    fit = fit_whitening(table, "a vector", 5)
    assert fit.n == 2000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    np.testing.assert_allclose(fit.values, values[::-1][:5], rtol=1e-12)
    np.testing.assert_allclose(fit.total, values.sum(), rtol=1e-12)
    want = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = {r.row.whitened: r.whitened for r in fit.apply(table, "a vector").collect()}
    assert all(got[i] is None for i in (None, -1, -2, -3, -4, -5)) and len(got) == 2006
    got = np.array([got[i] for i in range(2000)])
    np.testing.assert_allclose(got * np.sign(got[0] * want[0]), want, atol=1e-9)


def test_tables_without_variance(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>")
    fit = fit_whitening(same, "v")
    assert fit.n == 3 and not len(fit.values) and [r.whitened for r in fit.apply(same, "v").collect()] == [[]] * 3
    none = fit_whitening(same.limit(0), "v")
    assert none.n == 0 and [r.whitened for r in none.apply(same, "v").collect()] == [None] * 3
