"""Whole jobs on the smallest tables: planted signals, invariants and second runs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import models as ml
from panelcast.plans import features, models
from panelcast.sources import sinks
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def test_penalty_grid_keeps_a_planted_signal(spark):
    """A small effect, as in batting averages, survives the chosen penalty."""
    rng = np.random.default_rng(1)
    rows = [(i, s, float(a := rng.normal()), float(rng.normal()), 0.03 * float(a) + float(rng.normal(scale=0.01)), 1.0)
            for s in range(2018, 2023) for i in range(60)]
    df = spark.createDataFrame(rows, "playerid long, season int, a double, b double, label double, weight double")
    table, (alpha, l1), by_season = ml.elastic_net_grid(df, ["a", "b"], models.ENET_ALPHAS, models.ENET_L1_RATIOS)
    assert table.count() == 45 and table.agg(F.min("mae")).first()[0] == table.filter(
        (F.col("alpha") == alpha) & (F.col("l1_ratio") == l1)).first()["mae"]
    assert {at: n for at, (n, _) in by_season.items()} == {2020: 60, 2021: 60, 2022: 60}
    stats = ml.impute_scale_fit(df, ["a", "b"])
    vec = ml.linear_vectors(df, stats, ["a", "b"])
    fit = ml.elastic_net(alpha, l1, ml.label_deviation(vec, None)[0]).fit(vec)
    assert fit.coefficients[0] > 0.02


def test_stored_tables_are_replaced_kept_and_appended(spark, tmp_path):
    path = str(tmp_path / "table")
    assert sinks.replace_if_nonempty(spark.range(3), path) == 3
    assert sinks.replace_if_nonempty(spark.range(0), path) == 0
    assert sinks.current_version(spark, path).count() == 3
    assert sinks.replaced_table(spark.range(5), path).count() == 5
    runs = spark.sql("SELECT DATE'2024-01-01' run_date, TIMESTAMP'2024-01-01' run_timestamp, 'm' metric, 1.5D value")
    log = str(tmp_path / "history")
    assert [sinks.history_append(runs, log).count() for _ in range(2)] == [1, 1]
    assert sinks.history_append(runs.withColumn("run_timestamp", F.lit("2025-01-01").cast("timestamp")), log).count() == 2
    merged = sinks.metrics_upsert(runs, runs.withColumn("value", F.lit(0.123456)), ["metric"]).collect()
    assert [r.value for r in merged] == [0.1235]


def test_plans_leave_out_what_a_feature_does_not_need(spark, root):
    plan = features.team_change_flag(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
