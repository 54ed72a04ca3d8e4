"""Feature jobs: derived features, park factors and the supervised frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features as fx
from panelcast.operators.lags import calendar_lags, row_lags
from panelcast.plans import inputs
from panelcast.plans.inputs import BAT_PANEL_CTE, BOTH_PANELS_CTE, PITCH_PANEL_CTE
from panelcast.plans.sqltext import nan_null, rhe, with_ctes
from panelcast.session import run_folder
from panelcast.sources.sinks import land
from panelcast.spec import BATTER, PITCHER, PanelSpec


def lagged(spark: SparkSession, root: str, spec: PanelSpec, *cols: str) -> DataFrame:
    """The panel with lags of ``cols`` alone: tables that only other columns need are not read."""
    return calendar_lags(inputs.panel_for(spark, root, spec.kind), list(cols))


def _lag_cte(name: str, src: str, cols: list[str]) -> str:
    sel = ", ".join(f"l{k}.{c} AS {c}_y{k}" for k in (1, 2, 3) for c in cols)
    has = ", ".join(f"l{k}.playerid IS NOT NULL AS has_y{k}" for k in (1, 2, 3))
    joins = "\n".join(f"  LEFT JOIN {src} l{k} ON l{k}.playerid = p.playerid AND l{k}.season = p.season - {k}"
                      for k in (1, 2, 3))
    return f"{name} AS (\n  SELECT p.*, {sel}, {has}\n  FROM {src} p\n{joins})"


BAT_LAGS_CTE = BAT_PANEL_CTE.rstrip() + ",\n" + _lag_cte("bl", "bp", fx.BAT_LAG_COLUMNS)
PITCH_LAGS_CTE = PITCH_PANEL_CTE.rstrip() + ",\n" + _lag_cte("pl", "pp", fx.PITCH_LAG_COLUMNS)
BOTH_LAGS_CTE = (BOTH_PANELS_CTE.rstrip() + ",\n" + _lag_cte("bl", "bp", fx.BAT_LAG_COLUMNS) + ",\n"
                 + _lag_cte("pl", "pp", fx.PITCH_LAG_COLUMNS))


def _marcel_sql(spec: PanelSpec, lags: list[tuple[str, str, str]], age: str) -> str:
    """Reference SQL of the baseline from (present, target, exposure) triples, in the same
    order of operations as the Spark expression."""
    terms_w, terms_t, terms_e = [], [], []
    for c, (p, t, e) in zip(spec.lag_weights, lags):
        terms_w.append(f"(CASE WHEN {p} THEN {c}::DOUBLE ELSE 0.0::DOUBLE END)")
        terms_t.append(f"(CASE WHEN {p} THEN {c}::DOUBLE * {t} ELSE 0.0::DOUBLE END)")
        terms_e.append(f"(CASE WHEN {p} THEN {c}::DOUBLE * {e} ELSE 0.0::DOUBLE END)")
    w, t, e = " + ".join(terms_w), " + ".join(terms_t), " + ".join(terms_e)
    x = f"(({t}) / ({w}))"
    ex = f"(({e}) / ({w}))"
    k = f"{spec.prior_strength}::DOUBLE"
    proj = (f"(({x} * {ex} + {spec.prior_mean}::DOUBLE * {k}) / ({ex} + {k}) "
            f"+ {spec.age_slope}::DOUBLE * ({float(spec.peak_age)}::DOUBLE - coalesce({age}::DOUBLE, {float(spec.default_age)}::DOUBLE)))")
    return f"CASE WHEN ({w}) > 0 THEN {rhe(proj, spec.digits)} END"


def marcel_at_row_sql(spec: PanelSpec) -> str:
    """Baseline for the row's own period from its lags, if any player has a row at t-1."""
    lags = [(f"has_y{k}", f"{spec.target}_y{k}", f"{spec.exposure}_y{k}") for k in (1, 2, 3)]
    panel = "bp" if spec.kind == "bat" else "pp"
    return f"CASE WHEN season - 1 IN (SELECT season FROM {panel}) THEN {_marcel_sql(spec, lags, 'age_y1')} END"


def lag_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Changes between consecutive lagged seasons for each batter-season."""
    out = fx.lag_deltas(lagged(spark, root, BATTER, "woba", *[c for _, c in fx.BAT_DELTAS]), BATTER)
    return out.select("playerid", "season", "woba_delta_1", "woba_delta_2", "xwoba_delta_1",
                      "k_pct_delta_1", "bb_pct_delta_1", "barrel_delta_1", "bat_speed_delta_1")


LAG_DELTAS_SQL = with_ctes(BAT_LAGS_CTE, select="""
SELECT playerid, season, woba_y1 - woba_y2 AS woba_delta_1, woba_y2 - woba_y3 AS woba_delta_2,
       xwoba_y1 - xwoba_y2 AS xwoba_delta_1, k_pct_y1 - k_pct_y2 AS k_pct_delta_1,
       bb_pct_y1 - bb_pct_y2 AS bb_pct_delta_1, brl_percent_y1 - brl_percent_y2 AS barrel_delta_1,
       avg_bat_speed_y1 - avg_bat_speed_y2 AS bat_speed_delta_1
FROM bl""")


def age_exposure_features(spark: SparkSession, root: str) -> DataFrame:
    """Age-curve and playing-time features from each batter's previous season."""
    out = fx.age_exposure_features(lagged(spark, root, BATTER, "age", "pa"), BATTER)
    return out.select("playerid", "season", "age_from_peak", "age_sq", "pa_rate")


AGE_EXPOSURE_FEATURES_SQL = with_ctes(BAT_LAGS_CTE, select="""
SELECT playerid, season, CASE WHEN has_y1 THEN (age_y1 - 27)::INT END AS age_from_peak,
       CASE WHEN has_y1 THEN ((age_y1 - 27) * (age_y1 - 27))::INT END AS age_sq,
       CASE WHEN has_y1 THEN pa_y1 / 650.0 END AS pa_rate
FROM bl""")


def gap_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Luck and interaction features from the previous season, for batters and pitchers."""
    bat = fx.gap_interactions(lagged(spark, root, BATTER, "xwoba", "woba", "age"), BATTER).select(
        F.lit("bat").alias("kind"), "playerid", "season", "xwoba_luck", "age_x_luck",
        F.lit(None).cast("double").alias("fip_era_gap"), F.lit(None).cast("double").alias("age_x_kbb"))
    pit = fx.gap_interactions(lagged(spark, root, PITCHER, "era", "fip", "age", "k_minus_bb_pct"), PITCHER).select(
        F.lit("pitch").alias("kind"), "playerid", "season", F.lit(None).cast("double").alias("xwoba_luck"),
        F.lit(None).cast("double").alias("age_x_luck"), "fip_era_gap", "age_x_kbb")
    return bat.unionByName(pit)


GAP_INTERACTIONS_SQL = with_ctes(BOTH_LAGS_CTE, select="""
SELECT 'bat' AS kind, playerid, season, xwoba_y1 - woba_y1 AS xwoba_luck,
       (age_y1 - 27) * (xwoba_y1 - woba_y1) AS age_x_luck, NULL::DOUBLE AS fip_era_gap, NULL::DOUBLE AS age_x_kbb
FROM bl
UNION ALL
SELECT 'pitch', playerid, season, NULL, NULL, era_y1 - fip_y1, age_y1 * k_minus_bb_pct_y1 FROM pl""")


def team_change_flag(spark: SparkSession, root: str) -> DataFrame:
    """1 when a batter's team one season ago differs from two seasons ago, else 0."""
    return fx.team_changed(lagged(spark, root, BATTER, "team"), BATTER).select("playerid", "season", "team_changed")


TEAM_CHANGE_FLAG_SQL = with_ctes(BAT_LAGS_CTE, select="""
SELECT playerid, season,
       CASE WHEN has_y1 AND has_y2 AND team_y1 IS NOT NULL AND team_y2 IS NOT NULL AND team_y1 <> team_y2
            THEN 1 ELSE 0 END AS team_changed
FROM bl""")


def games_change_rate(spark: SparkSession, root: str) -> DataFrame:
    """Games one season ago over games two seasons ago, per pitcher-season."""
    return fx.games_change_rate(lagged(spark, root, PITCHER, "g")).select("playerid", "season", "g_change_rate")


GAMES_CHANGE_RATE_SQL = with_ctes(PITCH_LAGS_CTE, """
g AS (SELECT playerid, season, has_y1,
             CASE WHEN has_y1 THEN CASE WHEN g_y1 = 0 THEN 1 ELSE g_y1 END END AS g1,
             CASE WHEN has_y2 THEN g_y2 END AS g2raw FROM pl),
g2 AS (SELECT *, CASE WHEN g2raw IS NULL OR g2raw = 0 THEN g1 ELSE g2raw END AS g2 FROM g)
""", select=f"""
SELECT playerid, season, CASE WHEN has_y1 THEN {rhe('g1::DOUBLE / greatest(g2, 1)::DOUBLE', 3)} END AS g_change_rate
FROM g2""")


def park_factor_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Park factor of each batter's previous team in the previous season."""
    out = fx.park_factor_lookup(lagged(spark, root, BATTER, "team"), inputs.park_index(spark, root), BATTER)
    return out.select("playerid", "season", "team_y1", "park_factor")


_PARK = f"park AS (SELECT team, season, {nan_null('pf_5yr')} AS pf FROM park_index)"

PARK_FACTOR_LOOKUP_SQL = with_ctes(BAT_LAGS_CTE, _PARK, select="""
SELECT b.playerid, b.season, CASE WHEN b.has_y1 THEN trim(b.team_y1) END AS team_y1, k.pf AS park_factor
FROM bl b LEFT JOIN park k ON k.team = CASE WHEN b.has_y1 THEN trim(b.team_y1) END AND k.season = b.season - 1""")


def park_factor_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Park factor with fallbacks: dated factor, else the team's long-run factor, else 100."""
    frame = lagged(spark, root, BATTER, "team").filter(F.col("has_y1"))
    out = fx.park_factor_fallback(frame, inputs.park_index(spark, root), BATTER)
    return out.select("playerid", "season", "park_factor")


PARK_FACTOR_FALLBACK_SQL = with_ctes(BAT_LAGS_CTE, _PARK, """
tm AS (SELECT team, avg(CASE WHEN pf <> 0 THEN pf END) AS pm FROM park GROUP BY team)
""", select="""
SELECT b.playerid, b.season, coalesce(CASE WHEN k.pf <> 0 THEN k.pf END, t.pm, 100.0) AS park_factor
FROM bl b LEFT JOIN park k ON k.team = trim(b.team_y1) AND k.season = b.season - 1
          LEFT JOIN tm t ON t.team = trim(b.team_y1)
WHERE b.has_y1""")


def training_frame(spark: SparkSession, root: str, spec: PanelSpec) -> DataFrame:
    panel = inputs.panel_for(spark, root, spec.kind)
    return fx.training_frame(panel, inputs.park_index(spark, root), spec)


def training_frame_batters(spark: SparkSession, root: str) -> DataFrame:
    """Supervised batter frame (lags, deltas, age and exposure, team change, park factor,
    baseline, label) for every eligible batter-season, written by season for the model jobs."""
    frame = training_frame(spark, root, BATTER).select(
        "playerid", "season", "label", "woba_y1", "woba_y2", "woba_y3", "woba_delta_1", "age_from_peak",
        "pa_rate", "xwoba_luck", "team_changed", "park_factor", "marcel_woba")
    return land(frame, run_folder(spark, "training_frame_batters"))


def _frame_sql(spec: PanelSpec, lag_cte: str, src: str, select: str) -> str:
    mx = marcel_at_row_sql(spec)
    return with_ctes(lag_cte, _PARK, f"""
m AS (SELECT playerid, season, {mx} AS mx FROM {src}),
f AS (SELECT b.*, m.mx AS marcel_{spec.target}, k.pf AS park_factor,
             CASE WHEN has_y1 AND has_y2 AND team_y1 IS NOT NULL AND team_y2 IS NOT NULL AND team_y1 <> team_y2
                  THEN 1 ELSE 0 END AS team_changed
      FROM {src} b JOIN m USING (playerid, season)
      LEFT JOIN park k ON k.team = CASE WHEN b.has_y1 THEN trim(b.team_y1) END AND k.season = b.season - 1),
w AS (SELECT season FROM (SELECT season, dense_rank() OVER (ORDER BY season) AS r
                           FROM (SELECT DISTINCT season FROM {src})) WHERE r <= {spec.warmup})
""", select=select)


TRAINING_FRAME_BATTERS_SQL = _frame_sql(BATTER, BAT_LAGS_CTE, "bl", """
SELECT playerid, season, woba AS label, woba_y1, woba_y2, woba_y3, woba_y1 - woba_y2 AS woba_delta_1,
       CASE WHEN has_y1 THEN (age_y1 - 27)::INT END AS age_from_peak,
       CASE WHEN has_y1 THEN pa_y1 / 650.0 END AS pa_rate, xwoba_y1 - woba_y1 AS xwoba_luck,
       team_changed, park_factor, marcel_woba
FROM f WHERE pa >= 100 AND woba IS NOT NULL AND season NOT IN (SELECT season FROM w)""")


def training_frame_pitchers(spark: SparkSession, root: str) -> DataFrame:
    """Supervised pitcher frame for every eligible pitcher-season (ip >= 30, xFIP present),
    written by season for the model jobs."""
    frame = training_frame(spark, root, PITCHER).select(
        "playerid", "season", "label", "xfip_y1", "xfip_y2", "ip_rate", "fip_era_gap", "team_changed",
        "park_factor", "marcel_xfip")
    return land(frame, run_folder(spark, "training_frame_pitchers"))


TRAINING_FRAME_PITCHERS_SQL = _frame_sql(PITCHER, PITCH_LAGS_CTE, "pl", """
SELECT playerid, season, xfip AS label, xfip_y1, xfip_y2, CASE WHEN has_y1 THEN ip_y1 / 200.0 END AS ip_rate,
       era_y1 - fip_y1 AS fip_era_gap, team_changed, park_factor, marcel_xfip
FROM f WHERE ip >= 30 AND xfip IS NOT NULL AND season NOT IN (SELECT season FROM w)""")


# Pitcher columns whose change from row to row is a feature.
ARSENAL = ["k_minus_bb_pct", "best_whiff", "usage_entropy"]


def rowlag_frame(panel: DataFrame, spec: PanelSpec = BATTER) -> DataFrame:
    """Warehouse-style frame: exposure filter first, then previous-row lags, then rows with a
    lag-1 target, flagged for the evaluation season of the unfiltered panel."""
    t = spec.target
    kept = panel.filter(F.col(spec.exposure) >= spec.min_exposure_rowlag)
    lag_cols = {1: [t, "k_pct", "bb_pct", "iso", "babip", "xwoba", "age", "team", spec.exposure, "g",
                    "era", "fip", *ARSENAL],
                2: [t, "k_pct", "bb_pct", "xwoba", "team", spec.exposure, "g", *ARSENAL], 3: [t]}
    lag_cols = {k: [c for c in v if c in panel.columns] for k, v in lag_cols.items()}
    out = row_lags(kept, lag_cols, spec.entity, spec.period)
    out = out.filter(F.col(f"{t}_lag1").isNotNull())
    out = out.withColumn(f"{t}_delta_1", F.col(f"{t}_lag1") - F.col(f"{t}_lag2"))
    return fx.eval_flag(out, panel, spec.period).withColumn("label", F.col(t))


def training_frame_rowlag(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-style batter frame with previous-row lags and the evaluation flag."""
    out = rowlag_frame(inputs.bat_panel(spark, root))
    return out.select("playerid", "season", "label", "woba_lag1", "woba_lag2", "woba_lag3",
                      "woba_delta_1", "is_eval")


TRAINING_FRAME_ROWLAG_SQL = with_ctes(BAT_PANEL_CTE, """
q AS (SELECT *, row_number() OVER (PARTITION BY playerid ORDER BY season) AS rn FROM bp WHERE pa >= 50),
r AS (SELECT q.playerid, q.season, q.woba, a.woba AS woba_lag1, b.woba AS woba_lag2, c.woba AS woba_lag3
      FROM q LEFT JOIN q a ON a.playerid = q.playerid AND a.rn = q.rn - 1
             LEFT JOIN q b ON b.playerid = q.playerid AND b.rn = q.rn - 2
             LEFT JOIN q c ON c.playerid = q.playerid AND c.rn = q.rn - 3)
""", select="""
SELECT playerid, season, woba AS label, woba_lag1, woba_lag2, woba_lag3, woba_lag1 - woba_lag2 AS woba_delta_1,
       season = (SELECT max(season) FROM bp) - 1 AS is_eval
FROM r WHERE woba_lag1 IS NOT NULL""")


def training_frame_rowlag_pitchers(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse's pitcher training view ``v_train_pitchers``: innings filter first, then the
    previous rows' values, changes of the arsenal and the evaluation flag."""
    frame = rowlag_frame(inputs.pitch_panel(spark, root), PITCHER)
    lag = lambda c, k=1: F.col(f"{c}_lag{k}")
    changed = F.coalesce(lag("team") != lag("team", 2), F.lit(False)).cast("int")
    view = frame.select(
        "playerid", "season", "label", "xfip_lag1", "xfip_lag2", "xfip_lag3", "xfip_delta_1",
        (lag("k_minus_bb_pct") - lag("k_minus_bb_pct", 2)).alias("k_minus_bb_delta_1"),
        (lag("best_whiff") - lag("best_whiff", 2)).alias("whiff_delta_1"),
        (lag("usage_entropy") - lag("usage_entropy", 2)).alias("usage_entropy_delta_1"),
        (lag("age") - PITCHER.peak_age).cast("int").alias("age_from_peak"), (lag("ip") / PITCHER.full_exposure).alias("ip_rate"),
        (lag("era") - lag("fip")).alias("fip_era_gap"), (lag("age") * lag("k_minus_bb_pct")).alias("age_x_kbb"),
        changed.alias("team_changed"), "is_eval")
    view.createOrReplaceTempView("v_train_pitchers")
    return view


TRAINING_FRAME_ROWLAG_PITCHERS_SQL = with_ctes(PITCH_PANEL_CTE, """
q AS (SELECT *, row_number() OVER (PARTITION BY playerid ORDER BY season) AS rn FROM pp WHERE ip >= 30)
""", select="""
SELECT q.playerid, q.season, q.xfip AS label, a.xfip AS xfip_lag1, b.xfip AS xfip_lag2, c.xfip AS xfip_lag3,
       a.xfip - b.xfip AS xfip_delta_1, a.k_minus_bb_pct - b.k_minus_bb_pct AS k_minus_bb_delta_1,
       a.best_whiff - b.best_whiff AS whiff_delta_1, a.usage_entropy - b.usage_entropy AS usage_entropy_delta_1,
       a.age - 27 AS age_from_peak, a.ip / 200 AS ip_rate, a.era - a.fip AS fip_era_gap,
       a.age * a.k_minus_bb_pct AS age_x_kbb, coalesce(a.team <> b.team, false)::INT AS team_changed,
       q.season = (SELECT max(season) FROM pp) - 1 AS is_eval
FROM q JOIN q a ON a.playerid = q.playerid AND a.rn = q.rn - 1
       LEFT JOIN q b ON b.playerid = q.playerid AND b.rn = q.rn - 2
       LEFT JOIN q c ON c.playerid = q.playerid AND c.rn = q.rn - 3
WHERE a.xfip IS NOT NULL""")


def scoring_frame(spark: SparkSession, root: str) -> DataFrame:
    """Next-season feature rows for every batter present in the newest season."""
    out = fx.scoring_frame(inputs.bat_panel(spark, root), inputs.park_index(spark, root), BATTER)
    return out.select("playerid", "pred_year", "woba_y1", "woba_y2", "age_from_peak", "park_factor",
                      "marcel_woba")


SCORING_FRAME_SQL = with_ctes(BAT_PANEL_CTE, _PARK, """
m AS (SELECT max(season) AS m FROM bp),
cur AS (SELECT p.*, l1.playerid IS NOT NULL AS h2, l2.playerid IS NOT NULL AS h3,
               l1.woba AS woba2, l1.pa AS pa2, l2.woba AS woba3, l2.pa AS pa3
        FROM bp p LEFT JOIN bp l1 ON l1.playerid = p.playerid AND l1.season = p.season - 1
                  LEFT JOIN bp l2 ON l2.playerid = p.playerid AND l2.season = p.season - 2
        WHERE p.season = (SELECT m FROM m))
""", select=f"""
SELECT c.playerid, c.season + 1 AS pred_year, c.woba AS woba_y1, c.woba2 AS woba_y2,
       (c.age - 27)::INT AS age_from_peak, k.pf AS park_factor,
       coalesce({_marcel_sql(BATTER, [('true', 'c.woba', 'c.pa'), ('c.h2', 'c.woba2', 'c.pa2'), ('c.h3', 'c.woba3', 'c.pa3')], 'c.age')}, 0.320) AS marcel_woba
FROM cur c LEFT JOIN park k ON k.team = trim(c.team) AND k.season = c.season""")
