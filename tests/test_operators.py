"""Operators on small hand-made panels: the worked cases of each formula."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelcast.operators import evaluate as ev
from panelcast.operators import features as fx
from panelcast.operators import models as ml
from panelcast.operators import reports
from panelcast.operators.baseline import marcel_expr, marcel_from_lagged, marcel_projection, panel_seasons
from panelcast.operators.lags import calendar_lags, row_lags
from panelcast.operators.panel import batter_panel, mix_profile
from panelcast.operators.revisions import current_state, merge_arrivals
from panelcast.spec import BATTER, PITCHER

PANEL = "playerid long, season int, woba double, pa long, age int"


def target_projection(spark, rows, spec=BATTER, target=2024):
    df = spark.createDataFrame(rows, PANEL if spec is BATTER else PANEL.replace("woba", "xfip").replace("pa long", "ip double"))
    proj = marcel_projection(df, spec).filter(F.col("target_season") == target).collect()
    return proj[0][f"marcel_{spec.target}"] if proj else "no row"


def test_marcel_full_history(spark):
    rows = [(1, 2023, .360, 600, 29), (1, 2022, .340, 500, 28), (1, 2021, .300, 400, 27)]
    assert target_projection(spark, rows) == pytest.approx(0.320)


def test_marcel_gap_at_t_minus_2(spark):
    rows = [(1, 2023, .280, 200, 24), (1, 2021, .360, 600, 22)]
    assert target_projection(spark, rows) == pytest.approx(0.326)


def test_marcel_missing_value_gives_null(spark):
    rows = [(1, 2023, None, 500, 27), (1, 2022, .340, 500, 26)]
    assert target_projection(spark, rows) is None


def test_marcel_history_too_old_gives_no_row(spark):
    assert target_projection(spark, [(1, 2020, .350, 500, 30)]) == "no row"


def test_marcel_pitcher(spark):
    rows = [(1, 2023, 3.00, 180.0, 30), (1, 2022, 3.60, 150.0, 29)]
    assert target_projection(spark, rows, PITCHER) == pytest.approx(3.79)


def test_marcel_without_row_at_t_minus_1_defaults_age(spark):
    # Only a row at t-2: weights apply to the existing lag and the age defaults to 28.
    df = spark.createDataFrame([(1,)], "k int")
    present = [F.lit(False), F.lit(True), F.lit(False)]
    target = [F.lit(None).cast("double"), F.lit(.400), F.lit(None).cast("double")]
    exposure = [F.lit(None).cast("double"), F.lit(300.0), F.lit(None).cast("double")]
    row = df.select(marcel_expr(present, target, exposure, F.lit(None).cast("int"), BATTER).alias("m")).first()
    assert row["m"] == pytest.approx(0.335)


def test_marcel_after_a_gap(spark):
    """Player 1 sat out 2023, which player 2 did not; nobody played in 2020, so 2021 is no target."""
    rows = [(1, 2022, .400, 300, 30), (1, 2024, .300, 300, 32), (2, 2023, .300, 300, 25), (2, 2019, .300, 300, 21)]
    df = spark.createDataFrame(rows, PANEL)
    table = {(r.playerid, r.target_season): (r.marcel_woba, r.n_lags) for r in marcel_projection(df, BATTER).collect()}
    assert table[1, 2024] == (pytest.approx(0.335), 1)
    assert {t for _, t in table} == {2020, 2023, 2024, 2025}
    lagged = calendar_lags(df, ["woba", "pa", "age"])
    at_row = {(r.playerid, r.season): r.m for r in marcel_from_lagged(lagged, BATTER, "m", panel_seasons(df, BATTER)).collect()}
    assert at_row == {k: table.get(k, (None,))[0] for k in at_row}
    assert at_row[1, 2024] == pytest.approx(0.335)


def test_lookup_takes_the_smallest_matching_key(spark):
    players = spark.createDataFrame([(3, "Ann Bell", .3), (1, "Bo Bell", .2), (2, None, .1)], "playerid long, player string, m double")
    got = {r.pattern: (r.playerid, r.player, r.m) for r in reports.entity_lookup(players, ["^ANN", "bell$", "^zz", "bell$"]).collect()}
    assert got == {"^ANN": (3, "Ann Bell", .3), "bell$": (1, "Bo Bell", .2)}


def test_calendar_and_row_lags(spark):
    df = spark.createDataFrame([(1, 2020, 1.0, 100, 25), (1, 2022, 2.0, 100, 27), (1, 2023, 3.0, 100, 28)], PANEL)
    cal = calendar_lags(df, ["woba"]).filter("season = 2022").first()
    assert cal["woba_y1"] is None and cal["woba_y2"] == 1.0 and not cal["has_y1"] and cal["has_y2"]
    rl = row_lags(df, {1: ["woba", "season"], 2: ["season"]}).filter("season = 2023").first()
    assert rl["woba_lag1"] == 2.0 and rl["season_lag1"] == 2022 and rl["season_lag2"] == 2020


def test_mix_profile_worked_case(spark):
    rows = [(7, 2024, .5, 20.0, -1.0), (7, 2024, .3, 40.0, 0.5), (7, 2024, .2, None, 2.0)]
    df = spark.createDataFrame(rows, "player_id long, season int, pitch_usage double, whiff_percent double, "
                                     "run_value_per_100 double")
    r = mix_profile(df).first()
    assert r["n_pitch_types"] == 3 and r["primary_usage"] == .5 and r["best_whiff"] == 40.0
    assert r["best_rv100"] == -1.0
    assert r["usage_entropy"] == pytest.approx(1.485475, abs=1e-6)
    assert r["avg_whiff_weighted"] == pytest.approx(22)  # 0.5*20 + 0.3*40


def test_mix_profile_percent_usage_has_zero_entropy(spark):
    df = spark.createDataFrame([(7, 2024, 50.0, None, None), (7, 2024, 30.0, None, None), (7, 2024, 20.0, None, None)],
                               "player_id long, season int, pitch_usage double, whiff_percent double, "
                               "run_value_per_100 double")
    r = mix_profile(df).first()
    assert r["usage_entropy"] == 0.0 and r["avg_whiff_weighted"] == 0


def test_context_class(spark):
    df = spark.createDataFrame([("A", 2020, "a", v, 1.0, 1.0, 1.0) for v in (106.0, 105.0, 95.0, 94.0, None)],
                               "team string, season int, venue string, pf_5yr double, pf_3yr double, "
                               "pf_1yr double, pf_hr_5yr double")
    got = [r.park_type for r in reports.context_class(df).collect()]
    assert sorted(got) == sorted(["hitter_park", "neutral", "neutral", "pitcher_park", "neutral"])


def test_recency_weights(spark):
    df = spark.createDataFrame([(1, 2023), (1, 2024), (1, 2025)], "playerid long, season int")
    got = {r.season: r.weight for r in fx.recency_weights(df).collect()}
    assert got == pytest.approx({2023: 0.7225, 2024: 0.85, 2025: 1.0})


def test_walk_forward_folds(spark):
    df = spark.createDataFrame([(1, s) for s in (2018, 2019, 2020, 2021)], "playerid long, season int")
    folds = ml.walk_forward_folds(df, ["playerid", "season"])
    got = {(r.fold_season, r.season, r.side) for r in folds.collect()}
    assert got == {(2020, 2018, "train"), (2020, 2019, "train"), (2020, 2020, "validation"),
                   (2021, 2018, "train"), (2021, 2019, "train"), (2021, 2020, "train"), (2021, 2021, "validation")}


def test_kfold_depends_on_the_keys_alone(spark):
    df = spark.range(5003).select(F.col("id").alias("playerid"), (2000 + F.col("id") % 7).alias("season"))
    folds = lambda frame, n: {(r.playerid, r.season): r.fold for r in
                              ml.kfold_assign(frame, ["playerid", "season"], rows_per_task=n).collect()}
    whole = folds(df, 100_000)
    assert whole == folds(df.repartition(5).orderBy(F.desc("playerid")), 300)
    sizes = [sum(f == k for f in whole.values()) for k in range(5)]
    assert sum(sizes) == 5003 and max(sizes) - min(sizes) <= 1
    by_season = [sum(f == 0 for (_, s), f in whole.items() if s == x) for x in range(2000, 2007)]
    assert all(90 < n < 200 for n in by_season)


def test_impute_scale_worked_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    stats = ml.impute_scale_fit(df, ["x"])
    assert stats.fill["x"] == 2.5
    assert stats.mean["x"] == pytest.approx(3.7)
    assert stats.std["x"] == pytest.approx(3.218695, abs=1e-6)


def test_impute_scale_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None)], "c double, e double")
    stats = ml.impute_scale_fit(df, ["c", "e"])
    assert stats.std == {"c": 1.0, "e": 1.0} and stats.fill["e"] == 0.0


def test_exact_medians_against_python(spark):
    import random
    rnd = random.Random(3)
    vals = [rnd.gauss(0, 1) for _ in range(2001)] + [None] * 5
    df = spark.createDataFrame([(v, None if v is None else round(v, 1)) for v in vals], "a double, b double")
    got = ml.exact_medians(df, ["a", "b"], accuracy=200)
    for col, idx in (("a", 0), ("b", 1)):
        xs = sorted(v if idx == 0 else round(v, 1) for v in vals if v is not None)
        n = len(xs)
        assert got[col] == pytest.approx((xs[(n - 1) // 2] + xs[n // 2]) / 2)


def test_medians_gather_few_values(spark):
    """Ties are counted, not gathered: a million zeros and ones leave nothing between the bounds."""
    df = spark.range(1_000_000).select((F.col("id") % 2).alias("flag"), (F.col("id") * 7919 % 1_000_003).alias("spread"))
    bands = ml.middle_bands(df, ["flag", "spread"], 100_000, 100_000)
    assert bands["flag"].between == [] and len(bands["spread"].between) < 200
    spread = sorted(i * 7919 % 1_000_003 for i in range(1_000_000))
    want = {"flag": 0.5, "spread": (spread[499_999] + spread[500_000]) / 2}
    assert ml.exact_medians(df, ["flag", "spread"]) == want
    assert {c: ev.exact_median_value(df, c, accuracy=1000, max_band=50) for c in want} == want


def test_interval_worked_case(spark):
    df = spark.createDataFrame([(4.00,)], "forecast double")
    r = ev.with_interval(df, F.lit(0.60), 2).first()
    assert (r.ci_lo80, r.ci_hi80) == (3.23, 4.77)


def test_yearly_mae_and_era_golden(spark):
    yearly = spark.createDataFrame([(2020, 310, .0359, .0371, True, 0.0), (2021, 463, .0293, .0317, True, 0.0),
                                    (2022, 469, .0296, .0330, True, 0.0)],
                                   "year int, n_players long, ml_mae double, marcel_mae double, ml_wins boolean, "
                                   "improvement_pct double")
    r = ev.era_split(yearly, 2023).first()
    assert r.era == "pre_2023" and r.years == [2020, 2021, 2022] and r.n_players_total == 1242
    assert (r.ml_mae_weighted, r.marcel_mae_weighted, r.improvement_pct) == (0.0311, 0.0335, 7.4)
    w = ev.win_summary(yearly).first()
    assert (w.total_years, w.years_won, w.all_won) == (3, 3, True)


def test_outlier_golden(spark):
    rows = spark.createDataFrame([(1, "A", 2022, .472, .3084, .289)],
                                 "playerid long, player string, season int, actual double, pred double, last double")
    r = ev.error_outliers(rows, 30).first()
    assert (r.ml_error, r.marcel_error, r.ml_worse_than_marcel) == (0.1636, 0.183, False)


def test_team_change_and_games_rate(spark):
    schema = "playerid long, season int, team string, g long"
    df = spark.createDataFrame([(1, 2020, "A", 0), (1, 2021, "B", 10), (1, 2022, "B", 5), (2, 2021, "- - -", 0),
                                (2, 2022, "C", 3), (3, 2020, "D", 20), (3, 2021, "D", 10), (3, 2022, "D", 5)], schema)
    lag = calendar_lags(df, ["team", "g"])
    tc = {(r.playerid, r.season): r.team_changed for r in fx.team_changed(lag, BATTER).collect()}
    assert tc[(1, 2022)] == 1 and tc[(1, 2021)] == 0 and tc[(2, 2022)] == 0
    gr = {(r.playerid, r.season): r.g_change_rate for r in fx.games_change_rate(lag).collect()}
    assert gr[(1, 2021)] == 1.0      # G1 = 0 counts as 1; no G2 -> G2 = G1
    assert gr[(1, 2022)] == 1.0      # G1 = 10, G2 = 0 -> G2 = G1
    assert gr[(2, 2022)] == 1.0
    assert gr[(3, 2022)] == 0.5      # 10 / 20
    assert gr[(1, 2020)] is None     # no row at t-1


def test_batter_panel_keeps_row_without_exit_velo(spark):
    board = spark.createDataFrame([(1, 2024, "Sam Doe", 0.3)], "playerid long, season int, player string, woba double")
    ev_ = spark.createDataFrame([], "player_id long, player string, season int, role string, avg_hit_speed double, "
                                    "avg_hit_angle double, brl_percent double, ev95percent double, "
                                    "anglesweetspotpercent double")
    xs = spark.createDataFrame([], "player_id long, player string, season int, role string, est_ba double, "
                                   "est_slg double, est_woba double")
    sp = spark.createDataFrame([(9, "Sam Doe", 2024, "batter", 27.0)],
                               "player_id long, player string, season int, role string, sprint_speed double")
    r = batter_panel(board, ev_, xs, sp, None).first()
    assert r.playerid == 1 and r.sprint_speed is None


def test_revision_merge_is_idempotent_and_order_free(spark, tmp_path):
    t = [dt.datetime(2024, 11, 1), dt.datetime(2025, 2, 1)]
    a = spark.createDataFrame([("bat", 1, 2024, t[0], .300), ("bat", 1, 2024, t[0], .300)],
                              "board string, playerid long, season int, fetched_at timestamp, target double")
    b = spark.createDataFrame([("bat", 1, 2024, t[1], .305), ("bat", 2, 2024, t[0], .280)],
                              "board string, playerid long, season int, fetched_at timestamp, target double")
    p1, p2 = str(tmp_path / "one"), str(tmp_path / "two")
    for batch in (a, b, a, b):
        merge_arrivals(spark, batch, p1)
    for batch in (b, a):
        merge_arrivals(spark, batch, p2)
    s1 = sorted(current_state(spark.read.parquet(p1)).collect())
    s2 = sorted(current_state(spark.read.parquet(p2)).collect())
    assert s1 == s2
    got = {r.playerid: (r.target, r.revisions) for r in s1}
    assert got == {1: (.305, 2), 2: (.280, 1)}


def test_exact_median_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert spark.range(1).select(ev.exact_median(df, "x").alias("m")).first().m is None


def test_exact_medians_large_columns_take_the_narrowing_route(spark):
    import random
    import statistics
    rng = random.Random(3)
    a = [rng.gauss(0, 1) for _ in range(20_000)]
    b = [float(rng.randint(0, 3)) if i % 7 else None for i in range(20_000)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double")
    # A band limit below the expected band size sends both columns to the narrowing median.
    got = ml.exact_medians(df, ["a", "b"], accuracy=1000, max_band=500)
    assert got["a"] == statistics.median(a)
    assert got["b"] == statistics.median([x for x in b if x is not None])
