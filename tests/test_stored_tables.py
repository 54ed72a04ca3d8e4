"""Tables that later runs continue: landing by season, merging writers, published views, the contest."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.plans import contest
from panelcast.sources import csv_feeds, sinks
from panelcast.spec import BATTER


def test_landing_replaces_only_the_seasons_it_brings(spark, tmp_path):
    path, schema = str(tmp_path / "board"), "playerid long, season int, x double"
    land = lambda *rows: {tuple(r) for r in sinks.land_partitions(spark.createDataFrame(rows, schema), path).collect()}
    assert land((1, 2020, .1), (2, 2020, .2), (1, 2021, .3)) == {(1, 2020, .1), (2, 2020, .2), (1, 2021, .3)}
    held = sinks.landed(spark, path, spark.createDataFrame([], schema).schema)
    assert land((1, 2021, .4), (3, 2022, None)) == {(1, 2020, .1), (2, 2020, .2), (1, 2021, .4), (3, 2022, None)}
    assert {tuple(r) for r in held.collect()} == {(1, 2020, .1), (2, 2020, .2), (1, 2021, .3)}
    assert "PartitionFilters: [isnotnull(season" in sinks.landed(spark, path, held.schema).where(
        "season = 2022")._jdf.queryExecution().toString()


def test_writers_at_the_same_time_lose_nothing(spark, tmp_path):
    path = str(tmp_path / "metrics")

    def add(i):
        new = spark.createDataFrame([(f"m{i}", i + 0.00004)], "metric string, value double")
        return sinks.merge_rows(new, path, lambda old, rows: sinks.metrics_upsert(old, rows, ["metric"]))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, range(4)))
    add(2)
    assert {r.metric: r.value for r in sinks.current_version(spark, path).collect()} == {f"m{i}": float(i) for i in range(4)}
    assert len(sinks.versions(spark, path)) == 5


def test_csv_keeps_texts_and_missing_values(spark, tmp_path):
    rows = [(1, 'a, "quoted"\nline', 0.1), (2, None, None), (3, "", 1e-9), (4, "  Été ", float("nan"))]
    frame = spark.createDataFrame(rows, "id long, name string, x double")
    sinks.write_csv(frame, str(tmp_path / "out"))
    got = sorted(sinks.read_csv(spark, str(tmp_path / "out"), frame.schema).collect())
    assert [r.name for r in got] == [r[1] or None for r in rows]
    assert [r.x for r in got[:3]] == [0.1, None, 1e-9] and np.isnan(got[3].x)


def test_text_in_a_number_column_is_a_missing_value(spark, tmp_path):
    """A made-up delivery with the dashes that some exports use for no value."""
    for feed in ("exit_velo", "expected_stats"):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "2024.csv").write_text("est_woba,player_id,avg_hit_speed\n--,7,88.5\n0.3,x,\n")
    got = csv_feeds.read_csv_feeds(spark, str(tmp_path)).filter("feed = 'exit_velo'").collect()
    assert sorted([(r.player_id, r.avg_hit_speed, r.est_woba) for r in got], key=str) == [(7, 88.5, None), (None, None, 0.3)]


def test_contest_promotes_what_predicts_better(spark, tmp_path, monkeypatch):
    """The label follows one feature until 2021 and its opposite after; champions are loaded, not refitted."""
    monkeypatch.setattr(contest, "model_features", lambda _: ["x"])
    rng = np.random.default_rng(0)
    rows = [(s, float(x), float(x if s < 2021 else -x), None) for s in range(2017, 2024) for x in rng.normal(size=80)]
    frame = spark.createDataFrame(rows, "season int, x double, label double, other double")
    path = str(tmp_path / "runs")
    contest.run_contest(frame, BATTER, str(tmp_path / "models"), path)
    runs = {r.season: r for r in sinks.current_version(spark, path).collect()}
    assert sorted(runs) == [2019, 2020, 2021, 2022, 2023]
    assert runs[2019].champion_mae is None and runs[2019].promoted and all(r.n == 80 for r in runs.values())
    assert runs[2023].promoted and runs[2023].champion == 2023
    for r in runs.values():
        assert r.promoted == (r.champion_mae is None or r.challenger_mae < r.champion_mae)
    changed = frame.withColumn("label", F.when(F.col("season") < 2023, F.col("label")).otherwise(5.0))
    contest.run_contest(changed, BATTER, str(tmp_path / "models"), path)
    again = {r.season: r for r in sinks.current_version(spark, path).collect()}
    assert all(again[s].challenger_mae == runs[s].challenger_mae for s in runs if s < 2023)
    season, model = contest.champion(sinks.current_version(spark, path), "bat", 2023)
    assert season == runs[2022].champion and model.getNumTrees == 30
