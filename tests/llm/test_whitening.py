"""Whitened vectors against a dense eigendecomposition. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import whitening

VECTORS = "id bigint, vector array<bigint>, component string"  # a name that clashes with an output
RNG = np.random.default_rng(3)


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS).repartition(3)


def expected(rows, k):
    """Mean, directions and variances from the covariance matrix."""
    x = np.array([v for _, v in rows], float)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1][:k], vectors[:, ::-1][:, :k]


@pytest.mark.parametrize("spread", [np.arange(1, 13), 2.0 ** np.arange(12), np.array([1] * 9 + [90, 200, 4000])])
def test_components_match_a_dense_decomposition(spark, spread):
    rows = [(i, [int(c) for c in RNG.standard_normal(12) * spread * 100 + 100_000]) for i in range(200)]
    x, values, vectors = expected(rows, 3)
    found = whitening.whiten(frame(spark, rows), 3).orderBy("id", "component").collect()
    white = np.array([r.whitened for r in found]).reshape(-1, 3)
    wanted = (x - x.mean(0)) @ vectors / np.sqrt(values)
    signs = np.sign((white * wanted).sum(axis=0))
    assert np.abs(white * signs - wanted).max() < 1e-9
    assert np.allclose([r.explained for r in found[:3]], values / x.var(axis=0).sum(), rtol=1e-10)
    assert found[0].identity_error < 1e-9 and found[0].n == 200
    sums = [sum(v[i] for _, v in rows) for i in range(12)]
    assert {r.id: int(r.deviation) for r in found} == {i: sum((200 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in rows}


def test_directions_of_equal_variance_are_all_found(spark):
    sizes = [900, 900, 900, 500, 500] + list(range(3, 28))
    axes = np.diag(sizes).tolist()
    rows = list(enumerate(axes + [[-c for c in v] for v in axes]))
    found = whitening.whiten(frame(spark, rows), 5)
    variances = [r[0] for r in found.groupBy("component").agg(F.first("explained").alias("e")).orderBy("component").select("e").collect()]
    total = sum(s * s for s in sizes)
    assert np.allclose(variances, [s * s / total for s in sizes[:5]], rtol=1e-10)
    assert found.first().identity_error < 1e-9


def test_odd_vectors(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, [(1, []), (2, [])])).count() == 0
    assert whitening.whiten(frame(spark, [(1, [4, 5]), (2, [4, 5]), (2, [4, 5])])).count() == 0
    rows = [(1, [9, 0]), (1, [9, 0]), (None, [9]), (2, [0, 0]), (3, None), (4, [1, None])]
    found = whitening.whiten(frame(spark, rows), 8).collect()
    assert sorted((r.id or 0, r.component, r.n) for r in found) == [(0, 1, 4), (1, 1, 4), (1, 1, 4), (2, 1, 4)]
    assert {round(abs(r.whitened), 9) for r in found} == {round(3**-0.5, 9), round(3**0.5, 9)}


def test_large_coordinates_keep_an_exact_deviation(spark):
    rows = [(1, [2**40, 7]), (2, [-(2**40), 5]), (3, [1, 1])]
    found = {r.id: int(r.deviation) for r in whitening.whiten(frame(spark, rows), 1).collect()}
    assert found == {i: sum((3 * c - s) ** 2 for c, s in zip(v, (1, 13))) for i, v in rows}


def test_unusable_components_are_quantised_to_null(spark):
    rows = [([0.5, -0.1],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,), ([],)]
    out = spark.createDataFrame(rows, "v array<float>").select(whitening.quantise(F.col("v"), 1024, 10)).collect()
    assert [r[0] for r in out] == [[522, -93], None, None, None, None, []]
