"""Panel jobs: assembly, lags, row selection and descriptive views of the two panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import reports
from panelcast.operators.features import drop_warmup, eval_flag, formula_value, latest_period, recency_weights
from panelcast.operators.lags import calendar_lags, row_lags
from panelcast.operators.panel import BAT_TRACKING, BAT_EXPECTED, SPRINT, mix_profile, one_per_key, role_rows
from panelcast.plans import inputs
from panelcast.plans.inputs import BAT_PANEL_CTE, FEEDS_CTE, MIX_PROFILE_CTE, PITCH_PANEL_CTE
from panelcast.plans.inputs import BAT_BOARD_CTE, PITCH_BOARD_CTE
from panelcast.plans.sqltext import with_ctes
from panelcast.session import run_folder
from panelcast.sources.sinks import land
from panelcast.sources.tables import read_table
from panelcast.spec import BATTER, PITCHER

BAT_PANEL_COLUMNS = ["playerid", "player", "season", "team", "age", "pa", "woba", "xwoba", "k_pct",
                     "bb_pct", "iso", "babip", "avg_hit_speed", "brl_percent", "ev95percent",
                     "est_woba", "sprint_speed", "avg_bat_speed"]
PITCH_PANEL_COLUMNS = ["playerid", "player", "season", "team", "age", "ip", "xfip", "k_pct", "bb_pct",
                       "avg_hit_speed", "est_era", "n_pitch_types", "primary_usage", "usage_entropy",
                       "best_whiff"]


def assemble_batter_panel(spark: SparkSession, root: str) -> DataFrame:
    """Batter x season panel: board rows with exit velocity, expected stats, sprint speed and
    bat tracking attached by (player, season), nested under the exit-velocity row; written by season."""
    return land(inputs.bat_panel(spark, root).select(*BAT_PANEL_COLUMNS), run_folder(spark, "batter_panel"))


ASSEMBLE_BATTER_PANEL_SQL = with_ctes(BAT_PANEL_CTE, select=f"SELECT {', '.join(BAT_PANEL_COLUMNS)} FROM bp")


def assemble_pitcher_panel(spark: SparkSession, root: str) -> DataFrame:
    """Pitcher x season panel: board rows with exit velocity, expected stats and the arsenal
    profile, nested under the exit-velocity row; written by season."""
    return land(inputs.pitch_panel(spark, root).select(*PITCH_PANEL_COLUMNS), run_folder(spark, "pitcher_panel"))


ASSEMBLE_PITCHER_PANEL_SQL = with_ctes(PITCH_PANEL_CTE, select=f"SELECT {', '.join(PITCH_PANEL_COLUMNS)} FROM pp")


def pitch_mix_profile(spark: SparkSession, root: str) -> DataFrame:
    """Arsenal summary per pitcher-season: count, primary usage, whiff, run value, entropy."""
    prof = mix_profile(inputs.feed(spark, root, "pitch_mix"))
    return prof.select(F.col("player_id").cast("bigint"), F.col("season").alias("year"),
                       "n_pitch_types", "primary_usage", "best_whiff", "avg_whiff_weighted",
                       "best_rv100", "usage_entropy")


PITCH_MIX_PROFILE_SQL = with_ctes(FEEDS_CTE, MIX_PROFILE_CTE, select="""
SELECT player_id, season AS year, n_pitch_types, primary_usage, best_whiff, avg_whiff_weighted,
       best_rv100, usage_entropy FROM mixp""")


def calendar_lag_table(spark: SparkSession, root: str) -> DataFrame:
    """Each batter-season's values from exactly one, two and three seasons earlier."""
    lagged = calendar_lags(inputs.bat_panel(spark, root), ["woba", "pa", "team", "age"])
    return lagged.select("playerid", "season", "woba_y1", "woba_y2", "woba_y3", "pa_y1", "pa_y2",
                         "team_y1", "team_y2", "age_y1", "has_y1", "has_y2", "has_y3")


def _self_lags(alias: str = "p", source: str = "bp", lags=(1, 2, 3)) -> str:
    return "\n".join(
        f"LEFT JOIN {source} l{k} ON l{k}.playerid = {alias}.playerid AND l{k}.season = {alias}.season - {k}"
        for k in lags)


CALENDAR_LAGS_SQL = with_ctes(BAT_PANEL_CTE, select=f"""
SELECT p.playerid, p.season, l1.woba AS woba_y1, l2.woba AS woba_y2, l3.woba AS woba_y3,
       l1.pa AS pa_y1, l2.pa AS pa_y2, l1.team AS team_y1, l2.team AS team_y2, l1.age AS age_y1,
       l1.playerid IS NOT NULL AS has_y1, l2.playerid IS NOT NULL AS has_y2,
       l3.playerid IS NOT NULL AS has_y3
FROM bp p {_self_lags()}""")


def row_lag_table(spark: SparkSession, root: str) -> DataFrame:
    """Each qualifying batter-season's previous qualifying rows, gaps skipped."""
    panel = inputs.bat_panel(spark, root).filter(F.col("pa") >= BATTER.min_exposure_rowlag)
    lagged = row_lags(panel, {k: ["season", "woba"] for k in (1, 2, 3)})
    return lagged.select("playerid", "season",
                         *[F.col(f"season_lag{k}").alias(f"prev_season_{k}") for k in (1, 2, 3)],
                         *[F.col(f"woba_lag{k}") for k in (1, 2, 3)])


ROW_LAGS_SQL = with_ctes(BAT_PANEL_CTE, """
q AS (SELECT * FROM bp WHERE pa >= 50),
r AS (SELECT playerid, season, woba, row_number() OVER (PARTITION BY playerid ORDER BY season) AS rn FROM q)
""", select="""
SELECT r.playerid, r.season, r1.season AS prev_season_1, r2.season AS prev_season_2, r3.season AS prev_season_3,
       r1.woba AS woba_lag1, r2.woba AS woba_lag2, r3.woba AS woba_lag3
FROM r LEFT JOIN r r1 ON r1.playerid = r.playerid AND r1.rn = r.rn - 1
       LEFT JOIN r r2 ON r2.playerid = r.playerid AND r2.rn = r.rn - 2
       LEFT JOIN r r3 ON r3.playerid = r.playerid AND r3.rn = r.rn - 3""")


def eligible_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Batter-seasons usable as labels: past the three warm-up seasons, pa >= 100, wOBA present."""
    panel = inputs.bat_panel(spark, root)
    kept = panel.filter((F.col("pa") >= BATTER.min_exposure) & F.col("woba").isNotNull())
    return drop_warmup(kept, panel, BATTER.warmup).select("playerid", "season", "woba", "pa")


WARMUP_SQL = ("(SELECT season FROM (SELECT season, dense_rank() OVER (ORDER BY season) AS r "
              "FROM (SELECT DISTINCT season FROM bp)) WHERE r <= 3)")

ELIGIBLE_TRAINING_ROWS_SQL = with_ctes(BAT_PANEL_CTE, select=f"""
SELECT playerid, season, woba, pa FROM bp
WHERE pa >= 100 AND woba IS NOT NULL AND season NOT IN {WARMUP_SQL}""")


def latest_season_rows(spark: SparkSession, root: str) -> DataFrame:
    """Batter panel rows of the newest season of the whole table."""
    return latest_period(inputs.bat_panel(spark, root)).select("playerid", "player", "season", "team", "woba")


LATEST_SEASON_ROWS_SQL = with_ctes(BAT_PANEL_CTE, select="""
SELECT playerid, player, season, team, woba FROM bp WHERE season = (SELECT max(season) FROM bp)""")


def eval_split_flag(spark: SparkSession, root: str) -> DataFrame:
    """is_eval marks the season before the newest, the warehouse split's evaluation season."""
    panel = inputs.bat_panel(spark, root)
    return eval_flag(panel, panel).select("playerid", "season", "is_eval")


EVAL_SPLIT_FLAG_SQL = with_ctes(BAT_PANEL_CTE, select="""
SELECT playerid, season, season = (SELECT max(season) FROM bp) - 1 AS is_eval FROM bp""")


def recency_weight_table(spark: SparkSession, root: str) -> DataFrame:
    """Sample weight 0.85 ** (newest season - season) per batter-season."""
    return recency_weights(inputs.bat_panel(spark, root), decay=BATTER.decay).select("playerid", "season", "weight")


RECENCY_WEIGHTS_SQL = with_ctes(BAT_PANEL_CTE, select="""
SELECT playerid, season, pow(0.85, (SELECT max(season) FROM bp) - season) AS weight FROM bp""")


def formula_recompose(spark: SparkSession, root: str) -> DataFrame:
    """The target recomposed from its components with the fixed linear formulas."""
    bat = inputs.bat_board(spark, root)
    pit = inputs.pitch_board(spark, root)
    return (bat.select(F.lit("bat").alias("kind"), "playerid", "season",
                       formula_value(bat, BATTER).alias("formula_value"))
            .unionByName(pit.select(F.lit("pitch").alias("kind"), "playerid", "season",
                                    formula_value(pit, PITCHER).alias("formula_value"))))


FORMULA_RECOMPOSE_SQL = with_ctes(BAT_BOARD_CTE, PITCH_BOARD_CTE, select="""
SELECT 'bat' AS kind, playerid, season,
       0.180 + 0.50 * bb_pct + 0.42 * (1.0 - k_pct) * babip + 0.65 * iso AS formula_value FROM bb
UNION ALL
SELECT 'pitch', playerid, season, 3.10 - 13.0 * k_pct + 19.5 * bb_pct + 13.0 * hr_per_9 / 9.0 FROM pb""")


def season_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season: batters, mean plate appearances, and batters having each optional measure."""
    return reports.coverage(inputs.bat_panel(spark, root), {
        "with_xwoba": "xwoba", "with_exit_velo": "avg_hit_speed", "with_sprint": "sprint_speed",
        "with_bat_tracking": "avg_bat_speed"})


SEASON_COVERAGE_SQL = with_ctes(BAT_PANEL_CTE, select="""
SELECT season, count(DISTINCT playerid) AS players, avg(pa) AS mean_pa,
       count(DISTINCT CASE WHEN xwoba IS NOT NULL THEN playerid END) AS with_xwoba,
       count(DISTINCT CASE WHEN avg_hit_speed IS NOT NULL THEN playerid END) AS with_exit_velo,
       count(DISTINCT CASE WHEN sprint_speed IS NOT NULL THEN playerid END) AS with_sprint,
       count(DISTINCT CASE WHEN avg_bat_speed IS NOT NULL THEN playerid END) AS with_bat_tracking
FROM bp GROUP BY season ORDER BY season""")


def pitcher_season_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season: pitchers, mean innings, and pitchers having exit velocity against,
    expected stats, an arsenal profile and pitch-quality grades."""
    return reports.coverage(inputs.pitch_panel(spark, root), {
        "with_exit_velo": "avg_hit_speed", "with_expected": "est_era", "with_arsenal": "n_pitch_types",
        "with_stuff": "stuff_plus"}, exposure="ip")


PITCHER_SEASON_COVERAGE_SQL = with_ctes(PITCH_PANEL_CTE, select="""
SELECT season, count(DISTINCT playerid) AS players, avg(ip) AS mean_ip,
       count(DISTINCT CASE WHEN avg_hit_speed IS NOT NULL THEN playerid END) AS with_exit_velo,
       count(DISTINCT CASE WHEN est_era IS NOT NULL THEN playerid END) AS with_expected,
       count(DISTINCT CASE WHEN n_pitch_types IS NOT NULL THEN playerid END) AS with_arsenal,
       count(DISTINCT CASE WHEN stuff_plus IS NOT NULL THEN playerid END) AS with_stuff
FROM pp GROUP BY season ORDER BY season""")


def batted_ball_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Contact-quality leaderboard: every qualifying exit-velocity batter row with expected
    wOBA, sprint speed, bat speed and the board's wOBA and PA, strongest contact first."""
    f = inputs.feeds(spark, root, ["exit_velo", "expected_stats", "sprint_speed", "bat_tracking"])
    keys = ["player", "season"]
    ev = role_rows(f["exit_velo"], "batter").select("player_id", "player", "season", "avg_hit_speed",
                                                    "brl_percent", "ev95percent")
    out = ev.join(one_per_key(role_rows(f["expected_stats"], "batter"), BAT_EXPECTED), keys, "left")
    out = out.join(one_per_key(f["sprint_speed"], SPRINT), keys, "left")
    out = out.join(one_per_key(f["bat_tracking"], BAT_TRACKING), keys, "left")
    board = one_per_key(inputs.bat_board(spark, root), ["woba", "pa"], tie="playerid")
    out = out.join(board, keys, "left")
    return (out.select(F.col("player_id").cast("bigint"), "player", "season", "avg_hit_speed",
                       "brl_percent", "ev95percent", "est_woba", "sprint_speed", "avg_bat_speed",
                       "woba", "pa")
            .orderBy(F.col("avg_hit_speed").desc_nulls_last(), "player_id", "season"))


BATTED_BALL_LEADERBOARD_SQL = with_ctes(BAT_PANEL_CTE, """
bb1 AS (SELECT player, season, woba, pa FROM (
          SELECT *, row_number() OVER (PARTITION BY player, season ORDER BY playerid) AS _rn
          FROM bb WHERE player IS NOT NULL) WHERE _rn = 1)
""", select="""
SELECT e.player_id, e.player, e.season, e.avg_hit_speed, e.brl_percent, e.ev95percent, x.est_woba,
       s.sprint_speed, t.avg_bat_speed, b.woba, b.pa
FROM ev e LEFT JOIN xs1 x ON x.player = e.player AND x.season = e.season
          LEFT JOIN sp1 s ON s.player = e.player AND s.season = e.season
          LEFT JOIN bt1 t ON t.player = e.player AND t.season = e.season
          LEFT JOIN bb1 b ON b.player = e.player AND b.season = e.season
WHERE e.role = 'batter'
ORDER BY e.avg_hit_speed DESC NULLS LAST, e.player_id, e.season""")


def pitch_mix_class(spark: SparkSession, root: str) -> DataFrame:
    """Pitcher-seasons classed diverse, specialist or balanced from the arsenal profile."""
    return reports.mix_class(inputs.pitch_panel(spark, root))


PITCH_MIX_CLASS_SQL = with_ctes(PITCH_PANEL_CTE, select="""
SELECT playerid, player, season, n_pitch_types, usage_entropy, primary_usage,
       CASE WHEN n_pitch_types >= 5 AND usage_entropy > 1.2 THEN 'diverse'
            WHEN n_pitch_types <= 3 AND primary_usage > 0.6 THEN 'specialist'
            ELSE 'balanced' END AS mix_class
FROM pp WHERE n_pitch_types IS NOT NULL
ORDER BY usage_entropy DESC NULLS LAST, playerid""")


def park_context_class(spark: SparkSession, root: str) -> DataFrame:
    """Team-season parks labelled hitter-friendly, pitcher-friendly or neutral."""
    return reports.context_class(read_table(spark, root, "park_index"))


PARK_CONTEXT_CLASS_SQL = """
WITH p AS (SELECT team, season, venue, CASE WHEN isnan(pf_5yr::VARCHAR::DOUBLE) THEN NULL ELSE pf_5yr END AS pf_5yr
           FROM park_index)
SELECT team, season, venue, pf_5yr,
       CASE WHEN pf_5yr > 105 THEN 'hitter_park' WHEN pf_5yr < 95 THEN 'pitcher_park' ELSE 'neutral' END AS park_type
FROM p ORDER BY season, pf_5yr DESC NULLS LAST, team"""


def batter_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change from the previous panel row and the xwOBA - wOBA luck gap."""
    out = reports.trend(inputs.bat_panel(spark, root),
                        {"woba_yoy": "woba", "xwoba_yoy": "xwoba", "ev_yoy": "avg_hit_speed"},
                        {"luck_factor": ("xwoba", "woba")})
    return (out.select("playerid", "player", "season", "woba", "woba_yoy", "xwoba_yoy", "ev_yoy",
                       "luck_factor").orderBy("season", "playerid"))


_PREV = """prev AS (SELECT *, row_number() OVER (PARTITION BY playerid ORDER BY season) AS rn FROM {src})"""

BATTER_TREND_SQL = with_ctes(BAT_PANEL_CTE, _PREV.format(src="bp"), select="""
SELECT c.playerid, c.player, c.season, c.woba, c.woba - p.woba AS woba_yoy, c.xwoba - p.xwoba AS xwoba_yoy,
       c.avg_hit_speed - p.avg_hit_speed AS ev_yoy, c.xwoba - c.woba AS luck_factor
FROM prev c LEFT JOIN prev p ON p.playerid = c.playerid AND p.rn = c.rn - 1
ORDER BY c.season, c.playerid""")


def pitcher_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year xFIP and K% change and the same-season ERA - FIP gap."""
    out = reports.trend(inputs.pitch_panel(spark, root), {"xfip_yoy": "xfip", "k_pct_yoy": "k_pct"},
                        {"era_fip_gap": ("era", "fip")})
    return out.select("playerid", "player", "season", "xfip", "xfip_yoy", "k_pct_yoy", "era_fip_gap")


PITCHER_TREND_SQL = with_ctes(PITCH_PANEL_CTE, _PREV.format(src="pp"), select="""
SELECT c.playerid, c.player, c.season, c.xfip, c.xfip - p.xfip AS xfip_yoy, c.k_pct - p.k_pct AS k_pct_yoy,
       c.era - c.fip AS era_fip_gap
FROM prev c LEFT JOIN prev p ON p.playerid = c.playerid AND p.rn = c.rn - 1""")
