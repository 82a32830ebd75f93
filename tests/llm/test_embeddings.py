"""Whitening and clustering of embeddings against brute force, on vectors made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from dockwatch.llm import centroids, exact_spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, units string, cluster string, n int, i int"


def table(spark, vectors):
    """Rows with clashing extra columns filled in."""
    return spark.createDataFrame([(i, v, 1, "x", "y", 2, 3) for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Correlated vectors with repeated rows, a null id, ties and unusable ones."""
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).astype("float32").tolist()
    usable = [*enumerate(rows), (3, rows[3]), (100, rows[4]), (None, rows[5]), (101, [0.0] * 5), (102, [0.0] * 5)]
    odd = [(200, None), (201, []), (202, [1.0] * 4), (203, [1.0, None, 1.0, 1.0, 1.0]), (204, [float("nan")] * 5), (205, [float("inf")] * 5), (206, [3e38] * 5)]
    return usable, odd


def test_polynomial_roots_and_null_spaces_are_exact(spark):
    """A matrix with known eigenvalues, one of them three times and one of them zero."""
    matrix = np.diag([4, 9, 4, 0, 4, 1]).astype(object)
    polynomial = exact_spectrum.characteristic_polynomial(spark, matrix)
    assert polynomial == [round(c) for c in np.poly([9, 4, 4, 4, 1, 0])]
    roots = exact_spectrum.largest_roots(polynomial, 6)
    assert [(float(r.value()), r.multiplicity) for r in roots] == [(9, 1), (4, 3), (1, 1)]
    values, axes = exact_spectrum.principal_axes(spark, matrix, 3)
    assert values == [9, 4, 4] and np.allclose(axes @ axes.T, np.eye(3), atol=1e-15) and np.allclose(axes @ matrix.astype(float), np.array(values)[:, None] * axes)


def test_close_eigenvalues_are_told_apart(spark):
    """Two eigenvalues that differ in the 25th digit: double precision alone would mix their vectors."""
    big = 10**25
    values, axes = exact_spectrum.principal_axes(spark, np.diag([big, big + 1, 5]).astype(object), 3)
    assert np.allclose(np.abs(axes), [[0, 1, 0], [1, 0, 0], [0, 0, 1]], atol=1e-15)


def test_products_of_large_entries_are_exact():
    rows = np.random.default_rng(1).integers(-2**62, 2**62, size=(30, 3))
    assert (whitening.exact_products(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_whitening_equals_brute_force(spark, vectors):
    usable, odd = vectors
    found = whitening.whitened_components(whitening.whiten(table(spark, usable + odd), components=4)).toPandas()
    x = np.array([[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for _, v in usable])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert len(found) == 4 * len(usable) and set(found.n) == {n}
    assert sorted(found.deviation[found.component == 1]) == sorted(((n * x - sums) ** 2).sum(axis=1))
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    for place in range(1, 5):
        mine = found[found.component == place]
        expected = (x - sums / n) @ axes[:, -place] / np.sqrt(values[-place])
        assert np.allclose(np.sort(np.abs(mine.whitened)), np.sort(np.abs(expected)), rtol=1e-8)
        assert np.allclose(mine.explained, values[-place] / np.trace(covariance))
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_no_variance_gives_no_axes(spark, rows):
    assert whitening.whitened_components(whitening.whiten(table(spark, rows))).count() == 0


def test_a_constant_dimension_has_no_axis(spark):
    found = whitening.whiten(table(spark, [(i, [float(i % 7), 5.0, -1.0]) for i in range(20)])).first()
    assert len(found.whitened) == 1 and found.explained == [1.0]


def brute_clusters(usable, k, rounds, scale=1024):
    x = np.array([[int(np.floor(scale * float(c))) for c in v] for _, v in usable])
    drawn = lambda i: (usable[i][0] is None, hashlib.sha256(f"3:{usable[i][0]}".encode()).hexdigest(), x[i].tolist())
    points = x[sorted(range(len(x)), key=drawn)[:k]]
    for step in range(rounds + 1):
        far = ((x[:, None] - points) ** 2).sum(axis=2)
        cluster, distance = far.argmin(axis=1), far.min(axis=1)
        if step < rounds:
            points = np.array([x[cluster == c].sum(axis=0) // max((cluster == c).sum(), 1) if (cluster == c).any() else points[c] for c in range(len(points))])
    name = lambda c: hashlib.sha256(",".join(map(str, points[c].tolist())).encode()).hexdigest()
    return [(i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), name(c)) for (i, _), c, d in zip(usable, cluster, distance)]


@pytest.mark.parametrize("k", [1, 7, 300])
def test_clusters_equal_brute_force(spark, vectors, k):
    """Also with more clusters than vectors, several of them equal and so without members."""
    usable, odd = vectors
    found = centroids.cluster_embeddings(table(spark, usable + odd), clusters=k, rounds=3, dimensions=5)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_clusters(usable, k, 3), key=str)


def test_threshold_walk_finds_the_nearest_and_the_smaller_number_in_a_tie():
    rng = np.random.default_rng(2)
    points, rows = rng.integers(-9, 9, size=(40, 3)), rng.integers(-12, 12, size=(500, 3))
    cluster, distance = centroids.Centroids(points).nearest(rows)
    far = ((rows[:, None] - points) ** 2).sum(axis=2)
    assert (cluster == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_clusters_of_nothing(spark):
    assert centroids.cluster_embeddings(table(spark, [])).count() == 0
    assert centroids.cluster_embeddings(table(spark, [(1, None), (2, [1.0])])).count() == 0
