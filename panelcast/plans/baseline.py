"""Baseline jobs: the shrinkage projection, next-season forecasts, rankings and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import evaluate as ev
from panelcast.operators import reports
from panelcast.operators.baseline import marcel_after_rows, marcel_from_lagged, marcel_projection, panel_seasons
from panelcast.operators.features import drop_warmup
from panelcast.operators.lags import calendar_lags
from panelcast.plans import inputs
from panelcast.plans.features import BAT_LAGS_CTE, BOTH_LAGS_CTE, PITCH_LAGS_CTE, _marcel_sql, marcel_at_row_sql
from panelcast.plans.inputs import BAT_PANEL_CTE, BOTH_PANELS_CTE, PITCH_PANEL_CTE
from panelcast.functions import round_half_even
from panelcast.plans.sqltext import clean, innings, nan_null, rhe, with_ctes
from panelcast.session import job_folder
from panelcast.sources.sinks import replaced_table
from panelcast.sources.spring import spring_batting, spring_pitching
from panelcast.sources.tables import read_table
from panelcast.spec import BATTER, PITCHER, PanelSpec

# Cut season between the two eras of the backtest, and the strict holdout season.
ERA_CUT = 2023
HOLDOUT = 2025
# Name patterns answered by the lookup job when none are given.
DEFAULT_PATTERNS = ["^b", "ai", "ck$", "jr\\.", "^zz"]


def marcel_table(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    return marcel_projection(panel, spec).withColumn("n_lags", F.col("n_lags").cast("int"))


def marcel_batter_projection(spark: SparkSession, root: str) -> DataFrame:
    """Shrinkage projection of each batter's wOBA for every season with a row in the three before."""
    return marcel_table(inputs.bat_panel(spark, root), BATTER)


def _marcel_targets_sql(spec: PanelSpec, src: str) -> str:
    """Every player and season t after a panel season with one of the player's rows at t-1 to t-3."""
    t, e = spec.target, spec.exposure
    lags = [(f"l{k}.playerid IS NOT NULL", f"l{k}.{t}", f"l{k}.{e}") for k in (1, 2, 3)]
    joins = "\n".join(f"LEFT JOIN {src} l{k} ON l{k}.playerid = q.playerid AND l{k}.season = q.t - {k}" for k in (1, 2, 3))
    return f"""
SELECT q.playerid, q.t AS target_season, {_marcel_sql(spec, lags, 'l1.age')} AS marcel_{t},
       ({' + '.join(f'(l{k}.playerid IS NOT NULL)::INT' for k in (1, 2, 3))})::INT AS n_lags
FROM (SELECT DISTINCT p.playerid, s.t FROM {src} p JOIN (SELECT DISTINCT season + 1 AS t FROM {src}) s
      ON p.season BETWEEN s.t - 3 AND s.t - 1) q
{joins}"""


def _marcel_after_rows_sql(spec: PanelSpec, src: str) -> str:
    """For every row, the projection for the season after it."""
    t, e = spec.target, spec.exposure
    lags = [("true", f"p.{t}", f"p.{e}"), ("l1.playerid IS NOT NULL", f"l1.{t}", f"l1.{e}"),
            ("l2.playerid IS NOT NULL", f"l2.{t}", f"l2.{e}")]
    return f"""
SELECT p.playerid, p.season + 1 AS target_season, {_marcel_sql(spec, lags, 'p.age')} AS marcel_{t},
       p.player, p.team, p.age, p.season, p.{t} AS value_last
FROM {src} p LEFT JOIN {src} l1 ON l1.playerid = p.playerid AND l1.season = p.season - 1
             LEFT JOIN {src} l2 ON l2.playerid = p.playerid AND l2.season = p.season - 2"""


MARCEL_BATTER_PROJECTION_SQL = with_ctes(BAT_PANEL_CTE, f"mb AS ({_marcel_targets_sql(BATTER, 'bp')})",
                                         select="SELECT playerid, target_season, marcel_woba, n_lags FROM mb")


def marcel_pitcher_projection(spark: SparkSession, root: str) -> DataFrame:
    """Shrinkage projection of each pitcher's xFIP for every season with a row in the three before."""
    return marcel_table(inputs.pitch_panel(spark, root), PITCHER)


MARCEL_PITCHER_PROJECTION_SQL = with_ctes(PITCH_PANEL_CTE, f"mp AS ({_marcel_targets_sql(PITCHER, 'pp')})",
                                          select="SELECT playerid, target_season, marcel_xfip, n_lags FROM mp")


def forecast_table(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Next-period baseline forecast for every entity present in the newest period M.

    Only periods M-2..M feed a target of M+1, so older rows are filtered out
    before the window shuffle.
    """
    newest = panel.select(F.max(spec.period)).scalar()
    recent = panel.filter(F.col(spec.period) >= newest - 2)
    proj = marcel_after_rows(recent, spec, keep=[spec.name, spec.group, spec.target])
    current = proj.filter(F.col(spec.period) == newest)
    forecast = F.coalesce(F.col(f"marcel_{spec.target}"), F.lit(spec.prior_mean))
    return current.select(F.lit(spec.kind).alias("kind"), spec.entity, spec.name, spec.group, spec.age,
                          F.col(spec.period).alias("season_last"), F.col("target_season").alias("pred_year"),
                          forecast.alias("forecast"), F.col(spec.target).alias("value_last"))


def bat_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return forecast_table(inputs.bat_panel(spark, root), BATTER)


def pitch_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return forecast_table(inputs.pitch_panel(spark, root), PITCHER)


def next_season_baseline_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-season baseline forecasts for every current batter and pitcher, written as the newest
    version of the forecast table."""
    both = bat_forecasts(spark, root).unionByName(pitch_forecasts(spark, root))
    return replaced_table(both, job_folder(spark, "baseline_forecasts", root)).orderBy("kind", "forecast", "playerid")


def _forecast_sql(spec: PanelSpec, src: str) -> str:
    return f"""
SELECT '{spec.kind}' AS kind, playerid, player, team, age, season AS season_last, target_season AS pred_year,
       coalesce(marcel_{spec.target}, {spec.prior_mean}::DOUBLE) AS forecast, value_last
FROM ({_marcel_after_rows_sql(spec, src)}) WHERE season = (SELECT max(season) FROM {src})"""


FORECASTS_CTE = f"fb AS ({_forecast_sql(BATTER, 'bp')}),\nfp AS ({_forecast_sql(PITCHER, 'pp')})"
BAT_FORECAST_CTE = f"fb AS ({_forecast_sql(BATTER, 'bp')})"

NEXT_SEASON_BASELINE_FORECAST_SQL = with_ctes(BOTH_PANELS_CTE, FORECASTS_CTE, select="""
SELECT * FROM (SELECT * FROM fb UNION ALL SELECT * FROM fp) ORDER BY kind, forecast, playerid""")


def top_projected_batters(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest next-season batter forecasts with the change from last season."""
    return reports.rankings(bat_forecasts(spark, root), BATTER, 20)


def _top_sql(spec: PanelSpec, cte: str, top: int) -> str:
    direction = "DESC" if spec.higher_is_better else "ASC"
    return f"""
SELECT (row_number() OVER (ORDER BY forecast {direction} NULLS LAST, playerid))::INT AS rank, playerid, player,
       forecast, value_last, {rhe('forecast - value_last', spec.digits)} AS delta
FROM {cte} ORDER BY forecast {direction} NULLS LAST, playerid LIMIT {top}"""


TOP_PROJECTED_BATTERS_SQL = with_ctes(BAT_PANEL_CTE, BAT_FORECAST_CTE, select=_top_sql(BATTER, "fb", 20))


def top_projected_pitchers(spark: SparkSession, root: str) -> DataFrame:
    """The 20 lowest next-season pitcher xFIP forecasts with the change from last season."""
    return reports.rankings(pitch_forecasts(spark, root), PITCHER, 20)


TOP_PROJECTED_PITCHERS_SQL = with_ctes(PITCH_PANEL_CTE, f"fp AS ({_forecast_sql(PITCHER, 'pp')})",
                                       select=_top_sql(PITCHER, "fp", 20))


def baseline_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Among the top 50 projected batters, the 10 whose forecast moves most from last season."""
    return reports.top_divergence(bat_forecasts(spark, root), BATTER, 50, 10)


BASELINE_DIVERGENCE_SQL = with_ctes(BAT_PANEL_CTE, BAT_FORECAST_CTE, """
t AS (SELECT * FROM fb ORDER BY forecast DESC NULLS LAST, playerid LIMIT 50)
""", select="""
SELECT playerid, player, forecast, value_last, abs(forecast - value_last) AS abs_diff
FROM t ORDER BY abs_diff DESC NULLS LAST, playerid LIMIT 10""")


# Evaluation of the batter baseline --------------------------------------------------------

def bat_eval_frame(spark: SparkSession, root: str) -> DataFrame:
    """Batter panel rows with their baseline for their own season and last season's value."""
    return eval_frame(spark, root, BATTER)


def eval_frame(spark: SparkSession, root: str, spec: PanelSpec) -> DataFrame:
    """Panel rows of either preset with their baseline for their own season."""
    panel = inputs.panel_for(spark, root, spec.kind)
    lagged = calendar_lags(panel, [spec.target, spec.exposure, spec.age])
    return marcel_from_lagged(lagged, spec, f"marcel_{spec.target}", panel_seasons(panel, spec))


def bat_eval_rows(spark: SparkSession, root: str) -> DataFrame:
    return ev.evaluation_rows(bat_eval_frame(spark, root), BATTER)


EVAL_ROWS_CTE = f"""
evf AS (SELECT *, {marcel_at_row_sql(BATTER)} AS marcel_woba FROM bl),
evr AS (SELECT playerid, player, season, woba AS actual, marcel_woba AS pred, woba_y1 AS last FROM evf
        WHERE pa >= 100 AND woba IS NOT NULL AND marcel_woba IS NOT NULL)"""

YEARLY_CTE = f"""
yr0 AS (SELECT season::INT AS year, count(*) AS n_players, avg(abs(actual - pred)) AS ml,
               avg(abs(actual - last)) AS mk FROM evr GROUP BY season),
yr AS (SELECT year, n_players, {rhe('ml', 4)} AS ml_mae, {rhe('mk', 4)} AS marcel_mae, ml < mk AS ml_wins,
              {rhe('100.0 * (mk - ml) / mk', 1)} AS improvement_pct FROM yr0)"""


def baseline_yearly_mae(spark: SparkSession, root: str) -> DataFrame:
    """Per season: error of the baseline against the last-season value benchmark."""
    return ev.yearly_mae(bat_eval_rows(spark, root)).orderBy("year")


BASELINE_YEARLY_MAE_SQL = with_ctes(BAT_LAGS_CTE, EVAL_ROWS_CTE, YEARLY_CTE, select="SELECT * FROM yr ORDER BY year")


def era_split(spark: SparkSession, root: str) -> DataFrame:
    """The yearly error table split at the era cut into two n-weighted eras."""
    return ev.era_split(baseline_yearly_mae(spark, root), ERA_CUT)


ERA_SPLIT_SQL = with_ctes(BAT_LAGS_CTE, EVAL_ROWS_CTE, YEARLY_CTE, f"""
e AS (SELECT CASE WHEN year < {ERA_CUT} THEN 'pre_{ERA_CUT}' ELSE 'post_{ERA_CUT}' END AS era,
             list(year ORDER BY year) AS years, sum(n_players) AS n_players_total,
             sum(n_players * ml_mae) / sum(n_players) AS ml, sum(n_players * marcel_mae) / sum(n_players) AS mk,
             bool_and(coalesce(ml_wins, false)) AS ml_wins_all_years
      FROM yr GROUP BY 1)
""", select=f"""
SELECT era, years, n_players_total, {rhe('ml', 4)} AS ml_mae_weighted, {rhe('mk', 4)} AS marcel_mae_weighted,
       ml_wins_all_years, {rhe('100.0 * (mk - ml) / mk', 1)} AS improvement_pct FROM e""")


def win_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many seasons the baseline beat the last-value benchmark."""
    return ev.win_summary(baseline_yearly_mae(spark, root))


WIN_SUMMARY_SQL = with_ctes(BAT_LAGS_CTE, EVAL_ROWS_CTE, YEARLY_CTE, select="""
SELECT count(*) AS total_years, count(*) FILTER (WHERE ml_wins) AS years_won,
       count(*) = count(*) FILTER (WHERE ml_wins) AS all_won FROM yr""")


def pooled_mae(spark: SparkSession, root: str) -> DataFrame:
    """One pooled baseline error over every eligible batter-season (missing baseline = prior)."""
    frame = bat_eval_frame(spark, root)
    rows = drop_warmup(frame.filter((F.col("pa") >= BATTER.min_exposure) & F.col("woba").isNotNull()),
                       frame, BATTER.warmup)
    return ev.pooled_mae(rows, BATTER, "marcel_woba")


POOLED_MAE_SQL = with_ctes(BAT_LAGS_CTE, f"evf AS (SELECT *, {marcel_at_row_sql(BATTER)} AS marcel_woba FROM bl)",
                           select="""
SELECT count(*) AS n, avg(abs(woba - coalesce(marcel_woba, 0.320))) AS baseline_mae FROM evf
WHERE pa >= 100 AND woba IS NOT NULL AND season NOT IN (
  SELECT season FROM (SELECT season, dense_rank() OVER (ORDER BY season) AS r FROM (SELECT DISTINCT season FROM bp))
  WHERE r <= 3)""")


def holdout_baseline_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Yearly baseline errors with the strict holdout season marked."""
    return baseline_yearly_mae(spark, root).withColumn("is_true_holdout", F.col("year") == HOLDOUT)


HOLDOUT_BASELINE_BACKTEST_SQL = with_ctes(BAT_LAGS_CTE, EVAL_ROWS_CTE, YEARLY_CTE,
                                          select=f"SELECT *, year = {HOLDOUT} AS is_true_holdout FROM yr ORDER BY year")


def baseline_error_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The 30 batter-seasons the baseline missed most, with the last-value error beside them."""
    out = ev.error_outliers(bat_eval_rows(spark, root), 30)
    return out.select("player", "season", "actual", "ml_pred", "marcel_pred", "ml_error", "ml_abs_error",
                      "marcel_error", "marcel_abs_error", "ml_worse_than_marcel")


BASELINE_ERROR_OUTLIERS_SQL = with_ctes(BAT_LAGS_CTE, EVAL_ROWS_CTE, select=f"""
SELECT player, season, {rhe('actual', 4)} AS actual, {rhe('pred', 4)} AS ml_pred, {rhe('last', 4)} AS marcel_pred,
       {rhe('actual - pred', 4)} AS ml_error, {rhe('abs(actual - pred)', 4)} AS ml_abs_error,
       {rhe('actual - last', 4)} AS marcel_error, {rhe('abs(actual - last)', 4)} AS marcel_abs_error,
       coalesce(abs(actual - pred) > abs(actual - last), false) AS ml_worse_than_marcel
FROM evr ORDER BY ml_abs_error DESC NULLS LAST, playerid, season LIMIT 30""")


def bat_intervals(spark: SparkSession, root: str) -> DataFrame:
    sigma = ev.residual_sigma(bat_eval_rows(spark, root))
    return ev.with_interval(bat_forecasts(spark, root), sigma, BATTER.digits)


def baseline_interval(spark: SparkSession, root: str) -> DataFrame:
    """80% interval around each batter's next-season baseline from the baseline's own errors."""
    return bat_intervals(spark, root).select("playerid", "forecast", "sigma", "ci_lo80", "ci_hi80")


INTERVAL_CTE = f"""
sg AS (SELECT stddev_pop(actual - pred) AS sigma FROM evr),
iv AS (SELECT fb.playerid, fb.forecast, sg.sigma, {rhe('fb.forecast - 1.2815515655 * sg.sigma', 3)} AS ci_lo80,
              {rhe('fb.forecast + 1.2815515655 * sg.sigma', 3)} AS ci_hi80 FROM fb, sg)"""

BASELINE_INTERVAL_SQL = with_ctes(BAT_LAGS_CTE, EVAL_ROWS_CTE, BAT_FORECAST_CTE, INTERVAL_CTE,
                                  select="SELECT * FROM iv")


def interval_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """First 30 of the top 50 projected batters with a complete interval, and bound distances."""
    return reports.interval_leaderboard(bat_forecasts(spark, root), bat_intervals(spark, root), BATTER)


INTERVAL_LEADERBOARD_SQL = with_ctes(BAT_LAGS_CTE, EVAL_ROWS_CTE, BAT_FORECAST_CTE, INTERVAL_CTE, """
t AS (SELECT playerid, forecast, row_number() OVER (ORDER BY forecast DESC NULLS LAST, playerid) AS r FROM fb)
""", select="""
SELECT t.playerid, t.forecast, iv.ci_lo80, iv.ci_hi80, greatest(t.forecast - iv.ci_lo80, 0.0) AS down,
       greatest(iv.ci_hi80 - t.forecast, 0.0) AS up
FROM t JOIN iv USING (playerid) WHERE t.r <= 50 AND iv.ci_lo80 IS NOT NULL AND iv.ci_hi80 IS NOT NULL
ORDER BY t.r LIMIT 30""")


# The same reports for pitchers (xFIP, lower is better) --------------------------------------

def pitcher_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Among the 50 lowest projected pitcher xFIPs, the 10 that move most from last season."""
    return reports.top_divergence(pitch_forecasts(spark, root), PITCHER, 50, 10)


PITCH_FORECAST_CTE = f"fp AS ({_forecast_sql(PITCHER, 'pp')})"

PITCHER_DIVERGENCE_SQL = with_ctes(PITCH_PANEL_CTE, PITCH_FORECAST_CTE, """
t AS (SELECT * FROM fp ORDER BY forecast ASC NULLS LAST, playerid LIMIT 50)
""", select="""
SELECT playerid, player, forecast, value_last, abs(forecast - value_last) AS abs_diff
FROM t ORDER BY abs_diff DESC NULLS LAST, playerid LIMIT 10""")


def pitch_intervals(spark: SparkSession, root: str) -> DataFrame:
    sigma = ev.residual_sigma(ev.evaluation_rows(eval_frame(spark, root, PITCHER), PITCHER))
    return ev.with_interval(pitch_forecasts(spark, root), sigma, PITCHER.digits)


def pitcher_interval(spark: SparkSession, root: str) -> DataFrame:
    """80% interval around each pitcher's next-season baseline xFIP from the baseline's own
    errors over every evaluation row, rounded to two digits."""
    return pitch_intervals(spark, root).select("playerid", "forecast", "sigma", "ci_lo80", "ci_hi80")


PITCH_INTERVAL_CTE = f"""
pevf AS (SELECT *, {marcel_at_row_sql(PITCHER)} AS marcel_xfip FROM pl),
pevr AS (SELECT xfip AS actual, marcel_xfip AS pred FROM pevf
         WHERE ip >= {PITCHER.min_exposure} AND xfip IS NOT NULL AND marcel_xfip IS NOT NULL),
psg AS (SELECT stddev_pop(actual - pred) AS sigma FROM pevr),
piv AS (SELECT fp.playerid, fp.forecast, psg.sigma, {rhe('fp.forecast - 1.2815515655 * psg.sigma', 2)} AS ci_lo80,
               {rhe('fp.forecast + 1.2815515655 * psg.sigma', 2)} AS ci_hi80 FROM fp, psg)"""

PITCHER_INTERVAL_SQL = with_ctes(PITCH_LAGS_CTE, PITCH_FORECAST_CTE, PITCH_INTERVAL_CTE, select="SELECT * FROM piv")


def pitcher_interval_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """First 30 of the 50 lowest projected pitcher xFIPs with a complete interval, and bound
    distances."""
    return reports.interval_leaderboard(pitch_forecasts(spark, root), pitch_intervals(spark, root), PITCHER)


PITCHER_INTERVAL_LEADERBOARD_SQL = with_ctes(PITCH_LAGS_CTE, PITCH_FORECAST_CTE, PITCH_INTERVAL_CTE, """
t AS (SELECT playerid, forecast, row_number() OVER (ORDER BY forecast ASC NULLS LAST, playerid) AS r FROM fp)
""", select="""
SELECT t.playerid, t.forecast, piv.ci_lo80, piv.ci_hi80, greatest(t.forecast - piv.ci_lo80, 0.0) AS down,
       greatest(piv.ci_hi80 - t.forecast, 0.0) AS up
FROM t JOIN piv USING (playerid) WHERE t.r <= 50 AND piv.ci_lo80 IS NOT NULL AND piv.ci_hi80 IS NOT NULL
ORDER BY t.r LIMIT 30""")


def baseline_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, MSE, MSLE, median error, R^2 and explained variance of the baseline in the
    evaluation season (the season before the newest)."""
    return eval_season_metrics(eval_frame(spark, root, BATTER), BATTER)


def eval_season_metrics(frame: DataFrame, spec: PanelSpec) -> DataFrame:
    newest = frame.select(F.max(spec.period)).scalar()
    rows = ev.evaluation_rows(frame, spec).filter(F.col(spec.period) == newest - 1)
    # One season's errors: written once, then read by the metrics and the median passes.
    rows = rows.select("actual", "pred", F.abs(F.col("actual") - F.col("pred")).alias("_abs_err"))
    rows = rows.checkpoint(eager=True)
    return ev.regression_metrics(rows, ev.exact_median(rows, "_abs_err"))


BASELINE_REGRESSION_METRICS_SQL = with_ctes(BAT_LAGS_CTE, EVAL_ROWS_CTE, """
r AS (SELECT * FROM evr WHERE season = (SELECT max(season) FROM bp) - 1)
""", select="""
SELECT count(*) AS n, avg(abs(actual - pred)) AS mae, avg((actual - pred) * (actual - pred)) AS mse,
       avg(pow(ln(1 + actual) - ln(1 + pred), 2)) AS msle, median(abs(actual - pred)) AS median_ae,
       1 - sum((actual - pred) * (actual - pred)) / (var_pop(actual) * count(*)) AS r2,
       1 - var_pop(actual - pred) / var_pop(actual) AS explained_variance
FROM r""")


def pitcher_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, MSE, MSLE, median error, R^2 and explained variance of the pitcher baseline (xFIP)
    in the evaluation season (the season before the newest)."""
    return eval_season_metrics(eval_frame(spark, root, PITCHER), PITCHER)


PITCHER_REGRESSION_METRICS_SQL = with_ctes(PITCH_LAGS_CTE, f"""
pevf AS (SELECT *, {marcel_at_row_sql(PITCHER)} AS marcel_xfip FROM pl),
r AS (SELECT xfip AS actual, marcel_xfip AS pred FROM pevf
      WHERE ip >= {PITCHER.min_exposure} AND xfip IS NOT NULL AND marcel_xfip IS NOT NULL
        AND season = (SELECT max(season) FROM pp) - 1)
""", select="""
SELECT count(*) AS n, avg(abs(actual - pred)) AS mae, avg((actual - pred) * (actual - pred)) AS mse,
       avg(pow(ln(1 + actual) - ln(1 + pred), 2)) AS msle, median(abs(actual - pred)) AS median_ae,
       1 - sum((actual - pred) * (actual - pred)) / (var_pop(actual) * count(*)) AS r2,
       1 - var_pop(actual - pred) / var_pop(actual) AS explained_variance
FROM r""")


def lookup(spark: SparkSession, root: str, spec: PanelSpec, patterns: list[str]) -> DataFrame:
    """Per pattern, the first matching player among those with a projection for next season."""
    panel = inputs.panel_for(spark, root, spec.kind)
    newest = panel.select(F.max(spec.period)).scalar()
    recent = panel.filter(F.col(spec.period) >= newest - 2)
    proj = marcel_projection(recent, spec, latest=[spec.name, spec.target]).filter(F.col("target_season") == newest + 1)
    cands = proj.select(spec.entity, spec.name, f"marcel_{spec.target}", F.col(spec.target).alias(f"{spec.target}_last"))
    return reports.entity_lookup(cands, patterns)


def player_lookup(spark: SparkSession, root: str, patterns: list[str] | None = None) -> DataFrame:
    """Answer name patterns with the first matching batter's latest baseline projection, and the
    wOBA of the batter's latest season."""
    return lookup(spark, root, BATTER, patterns or DEFAULT_PATTERNS)


def _latest_sql(src: str) -> str:
    return f"SELECT * FROM {src} QUALIFY row_number() OVER (PARTITION BY playerid ORDER BY season DESC) = 1"


_PATTERN_VALUES = ", ".join("('" + p.replace("'", "''") + "')" for p in DEFAULT_PATTERNS)
PLAYER_LOOKUP_SQL = with_ctes(BAT_PANEL_CTE, f"mb AS ({_marcel_targets_sql(BATTER, 'bp')})", f"""
c AS (SELECT playerid, l.player, marcel_woba, l.woba AS woba_last FROM mb JOIN ({_latest_sql('bp')}) l USING (playerid)
      WHERE target_season = (SELECT max(target_season) FROM mb)),
pat AS (SELECT * FROM (VALUES {_PATTERN_VALUES}) AS t(pattern)),
m AS (SELECT pat.pattern, c.*, row_number() OVER (PARTITION BY pat.pattern ORDER BY c.playerid) AS rn
      FROM pat JOIN c ON regexp_matches(lower(c.player), pat.pattern, 'i'))
""", select="SELECT pattern, playerid, player, marcel_woba, woba_last FROM m WHERE rn = 1")


def pitcher_lookup(spark: SparkSession, root: str, patterns: list[str] | None = None) -> DataFrame:
    """Answer name patterns with the first matching pitcher's latest baseline xFIP projection and
    latest xFIP (smallest playerid among the matches)."""
    return lookup(spark, root, PITCHER, patterns or DEFAULT_PATTERNS)


PITCHER_LOOKUP_SQL = with_ctes(PITCH_PANEL_CTE, f"mp AS ({_marcel_targets_sql(PITCHER, 'pp')})", f"""
c AS (SELECT playerid, l.player, marcel_xfip, l.xfip AS xfip_last FROM mp JOIN ({_latest_sql('pp')}) l USING (playerid)
      WHERE target_season = (SELECT max(target_season) FROM mp)),
pat AS (SELECT * FROM (VALUES {_PATTERN_VALUES}) AS t(pattern)),
m AS (SELECT pat.pattern, c.*, row_number() OVER (PARTITION BY pat.pattern ORDER BY c.playerid) AS rn
      FROM pat JOIN c ON regexp_matches(lower(c.player), pat.pattern, 'i'))
""", select="SELECT pattern, playerid, player, marcel_xfip, xfip_last FROM m WHERE rn = 1")


def spring_live_errors(spark: SparkSession, root: str) -> DataFrame:
    """Spring batting so far against each player's baseline forecast and last-season value."""
    spring = spring_batting(read_table(spark, root, "spring_bat")).select(
        "player", "pa", F.col("woba").alias("spring_woba"))
    fc = bat_forecasts(spark, root).select("player", "playerid", "forecast", "value_last")
    joined = spring.join(fc, "player", "inner")
    return (joined.select("player", "playerid", "pa", "spring_woba", "forecast", "value_last",
                          round_half_even(F.col("spring_woba") - F.col("forecast"), 3).alias("err_model"),
                          round_half_even(F.col("spring_woba") - F.col("value_last"), 3).alias("err_last"))
            .orderBy(F.col("pa").desc(), "player", "playerid"))


SPRING_ERRORS_CTE = f"""
sb AS (SELECT {clean('name')} AS player, pa,
              CASE WHEN isnan(woba::VARCHAR::DOUBLE) THEN NULL ELSE woba END AS spring_woba
       FROM spring_bat WHERE snapshot_date = (SELECT max(snapshot_date) FROM spring_bat) AND pa >= 5),
se AS (SELECT sb.player, fb.playerid, sb.pa, sb.spring_woba, fb.forecast, fb.value_last,
              {rhe('sb.spring_woba - fb.forecast', 3)} AS err_model, {rhe('sb.spring_woba - fb.value_last', 3)} AS err_last
       FROM sb JOIN fb ON fb.player = sb.player)"""

SPRING_LIVE_ERRORS_SQL = with_ctes(BAT_PANEL_CTE, BAT_FORECAST_CTE, SPRING_ERRORS_CTE,
                                   select="SELECT * FROM se ORDER BY pa DESC, player, playerid")


def spring_live_mae(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute spring error of the forecast and of last season's value, and the edge."""
    errs = spring_live_errors(spark, root)
    return errs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs("err_model")).alias("mae_model"),
                    F.avg(F.abs("err_last")).alias("mae_last")).withColumn(
        "edge", F.col("mae_last") - F.col("mae_model"))


SPRING_LIVE_MAE_SQL = with_ctes(BAT_PANEL_CTE, BAT_FORECAST_CTE, SPRING_ERRORS_CTE, select="""
SELECT count(*) AS n, avg(abs(err_model)) AS mae_model, avg(abs(err_last)) AS mae_last,
       avg(abs(err_last)) - avg(abs(err_model)) AS edge FROM se""")


def spring_pitching_live_errors(spark: SparkSession, root: str) -> DataFrame:
    """Spring pitching so far (latest snapshot, at least two innings) against each pitcher's
    baseline xFIP forecast and last-season value, matched by name; most innings first."""
    spring = spring_pitching(read_table(spark, root, "spring_pit")).select(
        "player", "ip", F.col("xfip").alias("spring_xfip"))
    fc = pitch_forecasts(spark, root).select("player", "playerid", "forecast", "value_last")
    joined = spring.join(fc, "player", "inner")
    return (joined.select("player", "playerid", "ip", "spring_xfip", "forecast", "value_last",
                          round_half_even(F.col("spring_xfip") - F.col("forecast"), 3).alias("err_model"),
                          round_half_even(F.col("spring_xfip") - F.col("value_last"), 3).alias("err_last"))
            .orderBy(F.col("ip").desc(), "player", "playerid"))


SPRING_PITCHING_ERRORS_CTE = f"""
fp AS ({_forecast_sql(PITCHER, 'pp')}),
spw AS (SELECT {clean('name')} AS player, {innings('ip')} AS ip, {nan_null('xfip')} AS spring_xfip
        FROM spring_pit WHERE snapshot_date = (SELECT max(snapshot_date) FROM spring_pit)),
spe AS (SELECT s.player, fp.playerid, s.ip, s.spring_xfip, fp.forecast, fp.value_last,
               {rhe('s.spring_xfip - fp.forecast', 3)} AS err_model, {rhe('s.spring_xfip - fp.value_last', 3)} AS err_last
        FROM spw s JOIN fp ON fp.player = s.player WHERE s.ip >= 2)"""

SPRING_PITCHING_LIVE_ERRORS_SQL = with_ctes(PITCH_PANEL_CTE, SPRING_PITCHING_ERRORS_CTE,
                                            select="SELECT * FROM spe ORDER BY ip DESC, player, playerid")


def spring_pitching_live_mae(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute spring xFIP error of the forecast and of last season's value, and the
    edge of the forecast over last season's value (positive when the forecast is closer)."""
    errs = spring_pitching_live_errors(spark, root)
    return errs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs("err_model")).alias("mae_model"),
                    F.avg(F.abs("err_last")).alias("mae_last")).withColumn(
        "edge", F.col("mae_last") - F.col("mae_model"))


SPRING_PITCHING_LIVE_MAE_SQL = with_ctes(PITCH_PANEL_CTE, SPRING_PITCHING_ERRORS_CTE, select="""
SELECT count(*) AS n, avg(abs(err_model)) AS mae_model, avg(abs(err_last)) AS mae_last,
       avg(abs(err_last)) - avg(abs(err_model)) AS edge FROM spe""")


def interval_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per preset, how often the baseline's 80% interval holds the actual value of the newest
    season, with the deviation taken from earlier seasons only: a check that the published
    intervals are neither too narrow nor too wide."""
    parts = []
    for spec in (BATTER, PITCHER):
        frame = eval_frame(spark, root, spec)
        holdout = frame.select(F.max(spec.period)).scalar()
        rows = ev.evaluation_rows(frame, spec)
        parts.append(ev.interval_calibration(rows, holdout, spec.period).select(
            F.lit(spec.target).alias("target"), holdout.alias("holdout_season"), F.lit(0.8).alias("nominal"),
            "*"))
    return parts[0].unionByName(parts[1])


def _calibration_sql(spec: PanelSpec, lags: str, panel: str) -> str:
    t, n = spec.target, spec.kind
    return f"""
{n}_ev AS (SELECT season, {t} AS actual, {marcel_at_row_sql(spec)} AS pred FROM {lags}
           WHERE {spec.exposure} >= {spec.min_exposure} AND {t} IS NOT NULL),
{n}_h AS (SELECT max(season) AS h FROM {panel}),
{n}_s AS (SELECT stddev_pop(actual - pred) AS sigma FROM {n}_ev WHERE pred IS NOT NULL
          AND season < (SELECT h FROM {n}_h)),
{n}_c AS (SELECT '{t}' AS target, (SELECT h FROM {n}_h) AS holdout_season, 0.8 AS nominal, count(*) AS n,
                 (SELECT sigma FROM {n}_s) AS sigma,
                 avg(CASE WHEN abs(actual - pred) <= 1.2815515655 * (SELECT sigma FROM {n}_s) THEN 1.0 ELSE 0.0 END) AS coverage,
                 avg(CASE WHEN actual - pred < -(1.2815515655 * (SELECT sigma FROM {n}_s)) THEN 1.0 ELSE 0.0 END) AS below_share,
                 avg(CASE WHEN actual - pred > 1.2815515655 * (SELECT sigma FROM {n}_s) THEN 1.0 ELSE 0.0 END) AS above_share
          FROM {n}_ev WHERE pred IS NOT NULL AND season = (SELECT h FROM {n}_h))"""


INTERVAL_CALIBRATION_SQL = with_ctes(BOTH_LAGS_CTE, _calibration_sql(BATTER, "bl", "bp"),
                                     _calibration_sql(PITCHER, "pl", "pp"),
                                     select="SELECT * FROM bat_c UNION ALL SELECT * FROM pitch_c")
