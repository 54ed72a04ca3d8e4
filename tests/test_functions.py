"""Scalar column functions on small hand-made rows."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from panelcast.functions import (first_last, innings_to_decimal, last_first_to_first_last, nan_to_null, nfc,
                                 round_half_even, sanitize_column_name, strip_ws)
from panelcast.functions.columns import sanitize_column_expr


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_sanitize_names():
    cases = {"K-BB%": "K_BB_pct", "HR/9": "HR_per_9", "Stuff+": "Stuff_plus", "vFA (pi)": "vFA_pi",
             "1B": "_1B", "woba": "woba", "Barrel%": "Barrel_pct"}
    for raw, clean in cases.items():
        assert sanitize_column_name(raw) == clean


def test_sanitize_expr_matches_python(spark):
    names = ["K-BB%", "HR/9", "Stuff+", "vFA (pi)", "1B", "x y"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.c for r in df.select(sanitize_column_expr("n").alias("c")).collect()]
    assert got == [sanitize_column_name(n) for n in names]


@pytest.mark.parametrize("raw,want", [("Doe, Sam", "Sam Doe"), ("Sam", "Sam"), ("Doe, Jr., Sam", "Doe"),
                                      (None, None), ("Doe, ", " Doe")])
def test_last_first(spark, raw, want):
    assert one(spark, last_first_to_first_last(F.col("n")), raw, "n string") == want


def test_first_last_null_part(spark):
    df = spark.createDataFrame([("Sam", "Doe"), (None, "Doe")], "f string, l string")
    assert [r.x for r in df.select(first_last("f", "l").alias("x")).collect()] == ["Sam Doe", None]


def test_nfc_composes_and_keeps_nulls(spark):
    decomposed = unicodedata.normalize("NFD", "Vugríck")
    df = spark.createDataFrame([(decomposed,), ("Vugríck",), (None,)], "n string")
    got = [r.x for r in df.select(nfc("n").alias("x")).collect()]
    assert got == ["Vugríck", "Vugríck", None]


def test_strip_ws(spark):
    assert one(spark, strip_ws(F.col("n")), "  a b \t", "n string") == "a b"


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (0.3245,), (None,)], "x double")
    got = [r.y for r in df.select(round_half_even("x", 2).alias("y")).collect()]
    assert got[:2] == [1.01, 2.5] and got[3] is None
    assert [r.y for r in df.select(round_half_even("x", 0).alias("y")).collect()][1] == 2.0


def test_innings(spark):
    df = spark.createDataFrame([(82.1,), (98.2,), (16.0,)], "ip double")
    got = [r.x for r in df.select(innings_to_decimal("ip").alias("x")).collect()]
    assert got == pytest.approx([82 + 1 / 3, 98 + 2 / 3, 16.0])


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "x double")
    assert [r.y for r in df.select(nan_to_null("x").alias("y")).collect()] == [None, 1.0, None]
