import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.whitening import covariance, eigenvectors, fit, whole_numbers


def symmetric(values, seed=0):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    return (turn * values) @ turn.T


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e-3, 64), np.geomspace(1e9, 1e-3, 64), np.r_[[5, 5, 5, 2, 2], np.ones(40)],
    np.r_[5 + 1e-7 * np.arange(5), 2 + 1e-9 * np.arange(4), np.linspace(1, 0.1, 20)],
    np.r_[np.linspace(3, 1, 9), np.zeros(9)], np.zeros(4), np.ones(1)],
    ids=["spread", "wide", "tied", "close", "flat", "zero", "single"])
def test_eigenvectors_to_double_precision(values):
    matrix = symmetric(values)
    got, vectors = eigenvectors(matrix)
    size = max(values.max(), 1)
    assert np.abs(got - np.sort(values)[::-1]).max() <= 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * got).max() <= 1e-12 * size


def numbers(spark, rows):
    return spark.createDataFrame([(i, [int(x) for x in r]) for i, r in enumerate(rows)], "vec_id long, x array<long>")


def test_whitened_vectors_against_numpy(spark):
    rnd = np.random.default_rng(3)
    x = np.floor(rnd.normal(size=(400, 9)) @ rnd.normal(size=(9, 9)) * 20) + 1_000_000
    table = numbers(spark, x).repartition(5)
    model = fit(table, "x", components=4)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert (model.n, model.sums) == (400, [int(s) for s in x.sum(axis=0)])
    assert np.allclose(covariance(table, "x", 400, x.mean(axis=0)), centred.T @ centred / len(x), rtol=1e-12)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    got = np.array([r.w for r in table.select(model.apply(F.col("x")).alias("w"), "vec_id").orderBy("vec_id").collect()])
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-10)
    assert model.identity_error < 1e-12
    assert np.allclose(got.T @ got / len(x), np.eye(4), atol=1e-12)


def test_few_or_equal_vectors_have_few_components(spark):
    assert len(fit(numbers(spark, [[5, 7, 1]] * 3), "x").variances) == 0
    line = fit(numbers(spark, [[i, 2 * i, 3] for i in range(9)]), "x")
    assert len(line.variances) == 1 and line.explained == pytest.approx([1.0])
    empty = numbers(spark, [[1]]).limit(0)
    model = fit(empty, "x")
    assert model.n == 0 and empty.select(model.apply(F.col("x"))).collect() == []


def test_grid_refuses_what_is_no_number(spark):
    rows = [([0.5, -0.01],), (None,), ([1.0, None],), ([float("nan"), 1.0],), ([float("inf")],), ([1e30],), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(whole_numbers(F.col("v"))).collect()]
    assert got == [[1_000_032, 999_999], None, None, None, None, None, []]
