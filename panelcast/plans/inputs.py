"""Clean inputs shared by the jobs: boards, tracking feeds and the two panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.panel import batter_panel, pitcher_panel
from panelcast.plans.sqltext import clean, innings, last_first, nn, strip
from panelcast.sources.boards import clean_batting_board, clean_pitching_board
from panelcast.sources.tables import read_table
from panelcast.sources.tracking import FEEDS, clean_feed


def bat_board(spark: SparkSession, root: str) -> DataFrame:
    return clean_batting_board(read_table(spark, root, "bat_board"))


def pitch_board(spark: SparkSession, root: str) -> DataFrame:
    return clean_pitching_board(read_table(spark, root, "pitch_board"))


def feed(spark: SparkSession, root: str, name: str, dedupe: bool = True) -> DataFrame:
    return clean_feed(read_table(spark, root, name), name, dedupe)


def feeds(spark: SparkSession, root: str, names: list[str] | None = None,
          dedupe: bool = True) -> dict[str, DataFrame]:
    return {n: feed(spark, root, n, dedupe or n == "pitch_mix") for n in (names or FEEDS)}


def park_index(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "park_index")


def bat_panel(spark: SparkSession, root: str) -> DataFrame:
    """Batter x season panel (every board column plus the satellite measures)."""
    f = feeds(spark, root, ["exit_velo", "expected_stats", "sprint_speed", "bat_tracking"], dedupe=False)
    return batter_panel(bat_board(spark, root), f["exit_velo"], f["expected_stats"],
                        f["sprint_speed"], f["bat_tracking"])


def pitch_panel(spark: SparkSession, root: str) -> DataFrame:
    """Pitcher x season panel (every board column plus satellites and the arsenal profile)."""
    f = feeds(spark, root, ["exit_velo", "expected_stats", "pitch_mix"], dedupe=False)
    return pitcher_panel(pitch_board(spark, root), f["exit_velo"], f["expected_stats"], f["pitch_mix"])


def panel_for(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return bat_panel(spark, root) if kind == "bat" else pitch_panel(spark, root)


def with_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), "*")


# Reference SQL (DuckDB) for the shared inputs -------------------------------------------


_BAT_DOUBLES = ["woba", "xwoba", "k_pct", "bb_pct", "iso", "babip", "obp", "slg", "swstr_pct",
                "hardhit_pct", "contact_pct", "o_swing_pct", "max_ev"]
_PITCH_DOUBLES = ["xfip", "fip", "era", "k_pct", "bb_pct", "hr_per_9", "whip", "babip", "lob_pct",
                  "swstr_pct", "k_minus_bb_pct", "csw_pct", "hardhit_pct", "stuff_plus",
                  "location_plus", "pitching_plus"]

BAT_BOARD_CTE = f"""
bb_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY playerid, season ORDER BY fetched_at DESC) AS _rn
                 FROM bat_board) WHERE _rn = 1),
bb AS (
  SELECT playerid, season, {clean('name')} AS player, {strip('team')} AS team, age, pa, g,
         {', '.join(nn(c) for c in _BAT_DOUBLES)}
  FROM bb_latest WHERE pa >= 50)
"""

PITCH_BOARD_CTE = f"""
pb_latest AS (
  SELECT * REPLACE ({innings('ip')} AS ip) FROM (
    SELECT *, row_number() OVER (PARTITION BY playerid, season ORDER BY fetched_at DESC) AS _rn
    FROM pitch_board) WHERE _rn = 1),
pb AS (
  SELECT playerid, season, {clean('name')} AS player, {strip('team')} AS team, age, g, ip,
         {', '.join(nn(c) for c in _PITCH_DOUBLES)}
  FROM pb_latest WHERE ip >= 30)
"""

FEEDS_CTE = f"""
ev AS (
  SELECT player_id, year::INT AS season, role, attempts,
         {clean("first_name || ' ' || last_name")} AS player,
         {', '.join(nn(c) for c in ['avg_hit_speed', 'avg_hit_angle', 'brl_percent', 'ev95percent', 'anglesweetspotpercent', 'max_hit_speed'])}
  FROM (SELECT DISTINCT * FROM exit_velo) WHERE attempts >= 50),
xs AS (
  SELECT player_id, year::INT AS season, role, pa, {clean(last_first('name'))} AS player,
         {', '.join(nn(c) for c in ['ba', 'est_ba', 'slg', 'est_slg', 'woba', 'est_woba', 'era', 'est_era'])}
  FROM (SELECT DISTINCT * FROM expected_stats) WHERE pa >= 50),
sp AS (
  SELECT player_id, year::INT AS season, 'batter' AS role, {clean(last_first('name'))} AS player,
         {nn('sprint_speed')}, {nn('hp_to_1b')}
  FROM (SELECT DISTINCT * FROM sprint_speed)),
bt AS (
  SELECT player_id, year::INT AS season, 'batter' AS role, {clean(last_first('name'))} AS player,
         {', '.join(nn(c) for c in ['avg_bat_speed', 'swing_length', 'squared_up_rate', 'blast_rate', 'fast_swing_rate', 'swords_rate'])}
  FROM (SELECT DISTINCT * FROM bat_tracking) WHERE year >= 2024),
pm AS (
  SELECT player_id, year::INT AS season, 'pitcher' AS role, pitch_type, pa,
         {clean("first_name || ' ' || last_name")} AS player,
         {nn('pitch_usage')}, {nn('whiff_percent')}, {nn('run_value_per_100')}
  FROM (SELECT DISTINCT * FROM pitch_mix)
  WHERE pa >= 25 AND player_id IS NOT NULL AND year IS NOT NULL)
"""


def _pick(name: str, source: str, cols: list[str], where: str = "") -> str:
    cond = f"WHERE {where} AND player IS NOT NULL" if where else "WHERE player IS NOT NULL"
    return f"""
{name} AS (
  SELECT player, season, {', '.join(cols)} FROM (
    SELECT *, row_number() OVER (PARTITION BY player, season ORDER BY player_id) AS _rn
    FROM {source} {cond}) WHERE _rn = 1)"""


MIX_PROFILE_CTE = """
mixp AS (
  SELECT player_id, season, count(*) AS n_pitch_types, max(pitch_usage) AS primary_usage,
         max(whiff_percent) AS best_whiff,
         CASE WHEN sum(pitch_usage) > 0
              THEN coalesce(sum(pitch_usage * whiff_percent), 0) / sum(pitch_usage) END AS avg_whiff_weighted,
         min(run_value_per_100) AS best_rv100,
         -sum(pitch_usage * log2(least(greatest(pitch_usage, 1e-10), 1.0))) AS usage_entropy,
         min(player) AS player
  FROM pm GROUP BY player_id, season)
"""

BAT_PANEL_CTE = "\n".join([
    BAT_BOARD_CTE.strip() + ",",
    FEEDS_CTE.strip() + ",",
    _pick("ev1", "ev", ["avg_hit_speed", "avg_hit_angle", "brl_percent", "ev95percent",
                        "anglesweetspotpercent"], "role = 'batter'") + ",",
    _pick("xs1", "xs", ["est_ba", "est_slg", "est_woba"], "role = 'batter'") + ",",
    _pick("sp1", "sp", ["sprint_speed"]) + ",",
    _pick("bt1", "bt", ["avg_bat_speed", "swing_length", "squared_up_rate", "blast_rate",
                        "fast_swing_rate", "swords_rate"]) + ",",
    """
bsat AS (
  SELECT e.*, x.est_ba, x.est_slg, x.est_woba, s.sprint_speed, t.avg_bat_speed, t.swing_length,
         t.squared_up_rate, t.blast_rate, t.fast_swing_rate, t.swords_rate
  FROM ev1 e LEFT JOIN xs1 x ON x.player = e.player AND x.season = e.season
             LEFT JOIN sp1 s ON s.player = e.player AND s.season = e.season
             LEFT JOIN bt1 t ON t.player = e.player AND t.season = e.season),
bp AS (
  SELECT b.*, s.* EXCLUDE (player, season)
  FROM bb b LEFT JOIN bsat s ON s.player = b.player AND s.season = b.season)
"""])

_PITCH_PANEL_PARTS = "\n".join([
    MIX_PROFILE_CTE.strip() + ",",
    _pick("pev1", "ev", ["avg_hit_speed", "avg_hit_angle", "brl_percent", "ev95percent"],
          "role = 'pitcher'") + ",",
    _pick("pxs1", "xs", ["est_ba", "est_slg", "est_woba", "est_era"], "role = 'pitcher'") + ",",
    _pick("mix1", "mixp", ["n_pitch_types", "primary_usage", "best_whiff", "avg_whiff_weighted",
                           "best_rv100", "usage_entropy"]) + ",",
    """
psat AS (
  SELECT e.*, x.est_ba, x.est_slg, x.est_woba, x.est_era, m.n_pitch_types, m.primary_usage,
         m.best_whiff, m.avg_whiff_weighted, m.best_rv100, m.usage_entropy
  FROM pev1 e LEFT JOIN pxs1 x ON x.player = e.player AND x.season = e.season
              LEFT JOIN mix1 m ON m.player = e.player AND m.season = e.season),
pp AS (
  SELECT b.*, s.* EXCLUDE (player, season)
  FROM pb b LEFT JOIN psat s ON s.player = b.player AND s.season = b.season)
"""])

PITCH_PANEL_CTE = "\n".join([PITCH_BOARD_CTE.strip() + ",", FEEDS_CTE.strip() + ",", _PITCH_PANEL_PARTS])

# Both panels in one statement (the feed CTEs are shared).
BOTH_PANELS_CTE = "\n".join([BAT_PANEL_CTE.rstrip() + ",", PITCH_BOARD_CTE.strip() + ",", _PITCH_PANEL_PARTS])
