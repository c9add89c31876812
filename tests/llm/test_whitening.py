"""Whitening against numpy's eigenvectors, exact fractions, and matrices with repeated or missing variance."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from ferry.llm import queries, whitening


def _integers(vectors):
    return [[math.floor(c * 256) for c in v] for v in vectors]


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with unequal variances, some of them repeated."""
    rng = np.random.default_rng(3)
    some = (rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) * 0.2).tolist()
    return some + some[:40]


def test_components_equal_numpys_and_deviations_are_exact(spark, vectors, scratch):
    rows = [(i, v, "x", i) for i, v in enumerate(vectors)]
    rows += [(900, None, "x", 0), (901, [None] * 7, "x", 0), (902, [float("nan")] * 7, "x", 0), (903, [float("inf")] + [0.0] * 6, "x", 0), (None, vectors[0], None, 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, n long").repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, scratch).collect()
    assert len(got) == 4 * (len(vectors) + 1)
    unique = np.array(sorted(set(map(tuple, _integers(vectors)))))
    n, mean = len(unique), unique.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(unique.T, bias=True))
    sums = unique.sum(axis=0).tolist()
    signs = {}
    for r in got:
        x = _integers([vectors[r["vec_id"] or 0]])[0]
        assert r["n"] == n and r["deviation"] == sum((n * c - s) ** 2 for c, s in zip(x, sums))
        e, axis = values[-r["component"]], axes[:, -r["component"]]
        want = (x - mean) @ axis / e**0.5
        sign = signs.setdefault(r["component"], 1 if want * r["whitened"] > 0 else -1)
        assert r["whitened"] == pytest.approx(sign * want, abs=1e-8)
        assert r["explained"] == pytest.approx(e / values.sum()) and r["identity_error"] < 1e-12


def _polynomial_by_minors(m):
    """Coefficients of det(t I - m), lowest first, by the Faddeev-LeVerrier recurrence in fractions."""
    d = len(m)
    found, part = [Fraction(1)], np.zeros((d, d), dtype=object)
    for k in range(1, d + 1):
        part = m @ part + found[-1] * np.eye(d, dtype=int)
        found.append(Fraction(-np.trace(m @ part), k))
    return [int(c) for c in reversed(found)]


@pytest.mark.parametrize("seed", range(6))
def test_polynomials_and_roots_are_exact(spark, seed):
    rng = random.Random(seed)
    a = np.array([[rng.randrange(-10**6, 10**6) if rng.random() < 0.6 else 0 for _ in range(5)] for _ in range(rng.choice([3, 5, 8]))], dtype=object)
    m = a.T @ a  # of rank 3 or 5
    polynomial = whitening.characteristic_polynomial(spark, m)
    assert polynomial == _polynomial_by_minors(m)
    roots = whitening.largest_roots(polynomial, int(np.trace(m)), 5)
    assert [float(r) for r in roots] == pytest.approx(np.linalg.eigvalsh(m.astype(float))[::-1].tolist(), rel=1e-6, abs=1e-3 * float(np.trace(m)) / 1e9)


def test_equal_variances_give_orthogonal_components(spark):
    corners = spark.createDataFrame([([s * (i == k) * 10 for i in range(4)],) for k in range(4) for s in (1, -1)], "x array<bigint>")
    fitted = whitening.fit_whitening(corners)
    assert np.allclose(fitted.components.T @ fitted.components, np.eye(4), atol=1e-14)
    assert fitted.variances.tolist() == [25.0] * 4 and fitted.error < 1e-14


def test_odd_vectors_have_defined_results(spark):
    def rows(vectors, kind="double"):
        table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], f"vec_id long, embedding array<{kind}>")
        return whitening.whiten(table).orderBy("vec_id", "component").collect()

    assert rows([]) == [] and rows([None, [None]]) == [] and rows([[], []]) == []
    assert [(r["component"], r["deviation"], r["whitened"], r["explained"]) for r in rows([[1.0, 2.0]] * 3)] == [(1, 0, None, 0.0), (2, 0, None, 0.0)] * 3
    line = rows([[0.0, 0.0], [1.0, 1.0], [2.0]], "float")  # the last one ends in a zero
    assert len(line) == 6 and all(r["n"] == 3 for r in line)
    flat = rows([[0.0, 5.0], [1.0, 5.0]])
    assert [r["whitened"] is None for r in flat] == [False, True] * 2 and abs(flat[0]["whitened"]) == pytest.approx(1)
    large = rows([[1e30, 0.0], [-1e30, 1.0], [3.0, 4.0]])
    assert all(r["deviation"] is None or r["deviation"] >= 0 for r in large) and large[0]["identity_error"] < 1e-4
