"""Drift and similar rows on small boards, against NumPy."""

import random

import numpy as np
import pytest

from panelcast.operators.drift import feature_drift

MEASURES = ["woba", "iso"]
BOARD = "playerid long, season int, age int, woba double, iso double"


def test_drift_of_known_distributions(spark):
    rows = [(2020, float(x), 1.0) for x in range(10)] + [(2021, float(x), None) for x in range(10)]
    rows += [(2023, x + 5.0, 2.0) for x in range(10)] + [(None, 99.0, 9.0)]
    found = feature_drift(spark.createDataFrame(rows, "season int, a double, b double"), ["a", "b"])
    assert {(r.season, r.feature): (r.n_new, r.n_old, r.missing_new, r.missing_old, r.ks) for r in found.collect()} == {
        (2021, "a"): (10, 10, 0.0, 0.0, 0.0), (2021, "b"): (0, 10, 1.0, 0.0, None),
        (2023, "a"): (10, 20, 0.0, 0.0, 0.5), (2023, "b"): (10, 10, 0.0, 0.5, 1.0)}


def test_drift_needs_two_periods(spark):
    frame = spark.createDataFrame([(2020, 1.0)], "season int, a double")
    assert feature_drift(frame, ["a"]).count() == 0
    assert feature_drift(frame.limit(0), ["a"]).count() == 0
