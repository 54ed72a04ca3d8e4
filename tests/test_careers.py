"""Ageing and persistence on small boards worked out by hand or with NumPy."""

import random

import numpy as np
import pytest

from panelcast.operators.careers import aging_curve, measure_persistence
from panelcast.spec import BATTER

BOARD = "playerid long, season int, age int, pa long, woba double"


def test_curve_adds_up_yearly_changes(spark):
    rows = [(1, 2020, 26, 100, 0.300), (1, 2021, 27, 300, 0.320), (1, 2022, 28, 100, 0.310), (1, 2023, 29, 100, 0.290),
            (2, 2021, 27, 100, 0.400), (2, 2022, 28, 100, 0.380),  # a second pair at 27
            (3, 2020, 24, 100, 0.300), (3, 2021, 25, 100, 0.330),  # nothing at 25, so no curve at 24
            (4, 2020, 30, 100, 0.300), (4, 2022, 32, 100, 0.330),  # a missed season
            (5, 2020, None, 100, 0.3), (5, 2021, 27, 100, 0.3), (6, 2020, 27, 100, None), (6, 2021, 28, 100, 0.3)]
    got = {r.age: tuple(r)[1:] for r in aging_curve(spark.createDataFrame(rows, BOARD), BATTER).collect()}
    at_27 = (150 * -0.010 + 100 * -0.020) / 250
    assert got == {
        24: (1, pytest.approx(0.03), pytest.approx(0.009), None),
        26: (1, pytest.approx(0.02), pytest.approx(0.003), pytest.approx(-0.02)),
        27: (2, pytest.approx(at_27), 0.0, 0.0),
        28: (1, pytest.approx(-0.02), pytest.approx(-0.003), pytest.approx(at_27))}


def test_persistence_matches_numpy(spark):
    rnd = random.Random(3)
    rows = [(p, s, 25, rnd.randint(50, 600), rnd.choice([None, float("nan"), rnd.gauss(0.3, 0.03), rnd.gauss(0.3, 0.03)]))
            for p in range(60) for s in range(2019, 2023) if rnd.random() < 0.8]
    got = {r.measure: r for r in measure_persistence(spark.createDataFrame(rows, BOARD), ["woba", "pa", "age"], BATTER).collect()}
    seen = {r[:2]: r[2:] for r in rows}
    for name, at in (("woba", 2), ("pa", 1)):
        pairs = [(v[at], *(seen[p, s + 1][i] for i in (at, 2))) for (p, s), v in seen.items() if (p, s + 1) in seen]
        x, y, target = np.array(pairs, float).T
        own, other = ~np.isnan(x + y), ~np.isnan(x + target)
        assert (got[name].n_self, got[name].n_target) == (own.sum(), other.sum())
        assert got[name].self_corr == pytest.approx(np.corrcoef(x[own], y[own])[0, 1])
        assert got[name].target_corr == pytest.approx(np.corrcoef(x[other], target[other])[0, 1])
    assert got["age"].self_corr is None and got["age"].n_self > 3  # everyone is 25


def test_without_pairs(spark):
    one = spark.createDataFrame([(1, 2020, 25, 100, 0.3)], BOARD)
    for frame in (one, one.limit(0)):
        assert aging_curve(frame, BATTER).count() == 0
        assert [tuple(r) for r in measure_persistence(frame, ["woba"], BATTER).collect()] == [("woba", 0, None, 0, None)]
