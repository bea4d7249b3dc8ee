"""Exact whitening against polynomials and eigenvectors computed in other ways."""

from fractions import Fraction

import numpy as np
import pytest

from turnolog.llm import whitening as w


def faddeev_leverrier(a):
    """The characteristic polynomial from traces of powers, in fractions."""
    n = len(a)
    c, m = [Fraction(1)], np.zeros((n, n), object)
    for k in range(1, n + 1):
        m = a @ m + c[-1] * np.eye(n, dtype=int).astype(object)
        c.append(Fraction(-1, k) * sum((a @ m).diagonal()))
    return [int(x) for x in c[::-1]]


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (5, 5), (9, 4), (12, 12)])
def test_polynomial_is_exact(spark, size, rank):
    pick = np.random.default_rng(size)
    part = pick.integers(-10**6, 10**6, (size, rank)).astype(object)
    if size == 12:
        part[3:7] = 0
    a = part @ part.T
    assert w.characteristic_polynomial(spark, a) == faddeev_leverrier(a)


def test_roots_with_repetitions():
    # (x - 7)^3 (x - 2)^2 (x - 1) x
    polynomial = [int(x) for x in np.poly([7, 7, 7, 2, 2, 1, 0])[::-1]]
    assert [w.roots_above(polynomial, t) for t in (-1, 0, 1, 2, 6, 7)] == [7, 6, 5, 3, 3, 0]
    found = [r / 2**w.BITS for r in w.largest_roots(polynomial, 16)]
    assert found == pytest.approx([7, 7, 7, 2, 2, 1], rel=1e-15)


def check(rows, model, error, x, components):
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.astype(object).sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert model.n == n and error < 1e-9
    assert model.explained == pytest.approx((values[::-1] / values.sum())[:components], rel=1e-9)
    for row in rows:
        own = x[row["vec_id"]].astype(object)
        assert row["deviation"] == ((n * own - sums) ** 2).sum()
        direct = ((own - sums / n).astype(float) @ vectors[:, ::-1] / np.sqrt(np.abs(values[::-1])))[:components]
        assert np.abs(row["whitened"]) == pytest.approx(np.abs(direct), rel=1e-6, abs=1e-8)


def test_rows_are_whitened(spark):
    pick = np.random.default_rng(4)
    vectors = pick.normal(0, 1, (300, 20)) * np.linspace(0.3, 3, 20) + 5
    vectors[200:260] = vectors[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0] * 19 + [None], "x"), (902, [float("nan")] * 20, "x"), (903, [float("-inf")] + [0.0] * 19, "x"),
           (904, [], "x"), (905, [1.0, 2.0], "x"), (906, [1e300] * 20, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, Whitened string").repartition(3)
    out, model, error = w.whitened(table)
    found = out.collect()
    assert out.columns == ["vec_id", "embedding", "whitened", "deviation"] and len(found) == 300
    check(found, model, error, np.floor(vectors * 64).astype(int), 16)


def test_few_vectors_and_equal_eigenvalues(spark):
    corners = [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 1.0]]
    out, model, error = w.whitened(spark.createDataFrame(list(enumerate(corners)), "vec_id long, embedding array<float>"))
    assert error < 1e-12 and model.explained == pytest.approx([0.5, 0.5])
    assert all(np.square(r["whitened"]).sum() == pytest.approx(2) for r in out.collect())
    one = spark.createDataFrame([(1, [2.0, 3.0])], "vec_id long, embedding array<float>")
    out, model, _ = w.whitened(one)
    assert [(r["whitened"], r["deviation"]) for r in out.collect()] == [([], 0)] and model.n == 1


def test_huge_entries_and_empty_tables(spark):
    rows = [(0, [1e9, -1e9, 0.5]), (1, [-1e9, 1e9, 7.5]), (2, [5e8, 3e8, 1.0]), (3, [0.0, 0.0, 9.0]), (4, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    _, model, error = w.whitened(table)
    assert len(model.explained) == 3 and error < 1e-6
    out, model, error = w.whitened(table.limit(0))
    assert out.collect() == [] and model is None and error == 0


def test_exact_products():
    pick = np.random.default_rng(1)
    for largest in (3, 10**5, 2**40):
        rows = pick.integers(-largest, largest, (50, 4))
        assert (w.exact_products(rows) == rows.astype(object).T @ rows.astype(object)).all()
