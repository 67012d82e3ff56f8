"""Whitening against covariances from exact fractions, and odd vectors."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstream.llm.whitening import covariances, fit_whitening, identity_error, pair_squares, whiten


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(rows)],
                                 "vec_id bigint, embedding array<double>")


def exact_covariances(steps):
    n = len(steps)
    means = [Fraction(sum(column), n) for column in zip(*steps)]
    apart = [[x - m for x, m in zip(row, means)] for row in steps]
    return [[float(sum(row[i] * row[j] for row in apart) / n) for j in range(len(means))] for i in range(len(means))]


@pytest.fixture(scope="module")
def cloud():
    rng = np.random.default_rng(4)
    return rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) + [0, 1e6, -5, 0, 0, 3]


def test_pairs_of_variances_give_exact_covariances():
    rng = np.random.default_rng(1)
    for top in (5, 1 << 40):
        steps = rng.integers(-top, top, (40, 5))
        left = np.array([int(s) for s in steps.astype(object).sum(axis=0)], object)
        found = covariances(40, left, pair_squares(steps).astype(object))
        assert found.tolist() == exact_covariances(steps.tolist())


def test_whitened_vectors_are_uncorrelated_and_deviations_exact(spark, cloud):
    table = vectors(spark, cloud).repartition(7)
    model = fit_whitening(table)
    assert model.n == 700 and identity_error(table, model) < 1e-6
    steps = np.floor(64 * cloud).astype(np.int64)
    values = np.linalg.eigvalsh(np.array(exact_covariances(steps.tolist())))[::-1]
    assert np.allclose(model.explained, values / values.sum(), rtol=1e-9)
    rows = sorted(whiten(table, model).collect())
    assert np.allclose(np.cov(np.array([r.whitened for r in rows]).T, bias=True), np.eye(6), atol=1e-6)
    sums = [int(s) for s in steps.sum(axis=0)]
    assert [int(r.deviation) for r in rows] == [sum((700 * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in steps]


def test_odd_vectors_take_no_part(spark, cloud):
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [1, 2, 3, 4, 5, float("inf")], *cloud[:50], cloud[3]]
    table = vectors(spark, odd).withColumns({"whitened": F.lit("mine"), "place": F.lit(1)})
    model = fit_whitening(table, components=4)
    out = whiten(table, model).collect()
    assert model.n == len(out) == 51 and {len(r.whitened) for r in out} == {4} and {r.place for r in out} == {1}
    by_id = {r.vec_id: r for r in out}
    assert by_id[9].whitened == by_id[56].whitened


def test_flat_and_missing_directions(spark):
    flat = vectors(spark, [[x, x, 7] for x in range(20)])
    model = fit_whitening(flat)
    assert model.axes.shape == (3, 1) and model.explained.tolist() == [1.0]
    same = vectors(spark, [[1, 2]] * 3)
    assert [list(r.whitened) for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 3
    assert fit_whitening(flat.where("false")) is None and fit_whitening(vectors(spark, [None, []])) is None


def test_huge_entries_stay_exact(spark):
    table = vectors(spark, [[2.0 ** 35, 1], [-(2.0 ** 35), 1], [1e300, 0]])
    rows = {r.vec_id: int(r.deviation) for r in whiten(table, fit_whitening(table)).collect()}
    steps = [[2 ** 41, 64], [-(2 ** 41), 64], [2 ** 44, 0]]
    sums = [sum(c) for c in zip(*steps)]
    assert rows == {i: sum((3 * x - s) ** 2 for x, s in zip(row, sums)) for i, row in enumerate(steps)}
