"""Jobs that follow players from one season to the next, to judge the baseline's age adjustment and
what the tracking measures add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import careers
from panelcast.plans import inputs
from panelcast.plans.inputs import BAT_BOARD_CTE, BOTH_PANELS_CTE, PITCH_BOARD_CTE, with_kind
from panelcast.plans.outlook import BAT_FEATURES, PITCH_FEATURES
from panelcast.plans.sqltext import with_ctes
from panelcast.spec import BATTER, PITCHER


def aging_curve(spark: SparkSession, root: str) -> DataFrame:
    """How batters' wOBA and pitchers' xFIP change with age, beside the baseline's fixed adjustment."""
    bat = careers.aging_curve(inputs.bat_board(spark, root), BATTER)
    pitch = careers.aging_curve(inputs.pitch_board(spark, root), PITCHER)
    return with_kind(bat, "bat").unionByName(with_kind(pitch, "pitch"))


def _ages(kind: str, board: str, target: str, exposure: str, slope: float) -> str:
    """One kind's curve, with the summed ages looked up one by one."""
    weight = f"(2.0 * a.{exposure} * b.{exposure} / (a.{exposure} + b.{exposure}))"
    return f"""
{kind}_ages AS (
  SELECT a.age, count(*) AS n, sum({weight} * (b.{target} - a.{target})) / sum({weight}) AS change
  FROM {board} a JOIN {board} b ON b.playerid = a.playerid AND b.season = a.season + 1
  WHERE a.age IS NOT NULL AND a.{target} IS NOT NULL AND b.{target} IS NOT NULL GROUP BY a.age),
{kind}_curve AS (
  SELECT '{kind}' AS kind, age, n, change, {slope} * (27 - age) AS assumed,
         CASE WHEN age = 27 THEN 0.0
              WHEN (SELECT count(*) FROM {kind}_ages s WHERE s.age >= least(27, o.age) AND s.age < greatest(27, o.age)) = abs(age - 27)
              THEN sign(age - 27) * (SELECT sum(change) FROM {kind}_ages s
                                     WHERE s.age >= least(27, o.age) AND s.age < greatest(27, o.age)) END AS curve
  FROM {kind}_ages o)"""


AGING_CURVE_SQL = with_ctes(
    BAT_BOARD_CTE, PITCH_BOARD_CTE, _ages("bat", "bb", "woba", "pa", 0.003), _ages("pitch", "pb", "xfip", "ip", -0.006),
    select="SELECT * FROM bat_curve UNION ALL SELECT * FROM pitch_curve")


def measure_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Which measures persist from season to season, and which go with next season's result."""
    bat = careers.measure_persistence(inputs.bat_panel(spark, root), BAT_FEATURES, BATTER)
    pitch = careers.measure_persistence(inputs.pitch_panel(spark, root), PITCH_FEATURES, PITCHER)
    return with_kind(bat, "bat").unionByName(with_kind(pitch, "pitch"))


def _persistence(kind: str, panel: str, target: str, measures: list[str]) -> str:
    def corr(x: str, y: str) -> str:
        both = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
        return (f"count(*) {both}, CASE WHEN count(*) {both} >= 3 AND min({x}) {both} < max({x}) {both} "
                f"AND min({y}) {both} < max({y}) {both} THEN corr({x}, {y}) {both} END")

    return "\nUNION ALL ".join(
        f"SELECT '{kind}' AS kind, '{m}' AS measure, {corr(f'a.{m}', f'b.{m}')}, {corr(f'a.{m}', f'b.{target}')} "
        f"FROM {panel} a JOIN {panel} b ON b.playerid = a.playerid AND b.season = a.season + 1" for m in measures)


MEASURE_PERSISTENCE_SQL = with_ctes(
    BOTH_PANELS_CTE.replace("bp AS (", "bp AS MATERIALIZED (").replace("pp AS (", "pp AS MATERIALIZED ("),
    f"found(kind, measure, n_self, self_corr, n_target, target_corr) AS (\n{_persistence('bat', 'bp', 'woba', BAT_FEATURES)}"
    f"\nUNION ALL {_persistence('pitch', 'pp', 'xfip', PITCH_FEATURES)})", select="SELECT * FROM found")
