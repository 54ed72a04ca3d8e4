"""Model jobs: walk-forward folds, boosted trees, the residual elastic net and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import round_half_even
from panelcast.operators import features as fx
from panelcast.operators import evaluate as ev
from panelcast.operators import models as ml
from panelcast.operators.evaluate import Z80
from panelcast.plans import inputs
from panelcast.session import run_folder
from panelcast.spec import BATTER, PITCHER, PanelSpec

BAT_MODEL_FEATURES = [
    "woba_y1", "woba_y2", "woba_y3", "pa_y1", "pa_y2", "xwoba_y1", "k_pct_y1", "bb_pct_y1", "iso_y1",
    "babip_y1", "brl_percent_y1", "avg_hit_speed_y1", "sprint_speed_y1", "est_woba_y1", "avg_bat_speed_y1",
    "woba_delta_1", "woba_delta_2", "xwoba_delta_1", "k_pct_delta_1", "bb_pct_delta_1", "barrel_delta_1",
    "bat_speed_delta_1", "age_from_peak", "age_sq", "pa_rate", "xwoba_luck", "age_x_luck", "team_changed",
    "park_factor", "marcel_woba"]
PITCH_MODEL_FEATURES = [
    "xfip_y1", "xfip_y2", "xfip_y3", "ip_y1", "ip_y2", "era_y1", "fip_y1", "k_pct_y1", "bb_pct_y1",
    "hr_per_9_y1", "k_minus_bb_pct_y1", "best_whiff_y1", "usage_entropy_y1", "est_era_y1",
    "avg_hit_speed_y1", "xfip_delta_1", "xfip_delta_2", "k_pct_delta_1", "bb_pct_delta_1", "k_bb_delta_1",
    "whiff_delta_1", "entropy_delta_1", "age_from_peak", "age_sq", "ip_rate", "fip_era_gap", "age_x_kbb",
    "team_changed", "g_change_rate", "park_factor", "marcel_xfip"]

# Folds choose their number of trees by themselves, so max_iter is only an upper bound.
DEFAULT_TREES = ml.TreeParams(max_iter=100, max_depth=3, step_size=0.15, min_instances=10, subsampling=0.8)
SEARCH_SPACE = {"step_size": (0.1, 0.3, "log"), "max_depth": (2, 3, "int"), "min_instances": (10, 50, "int"),
                "subsampling": (0.5, 1.0), "max_iter": (100, 100, "int")}
# Settings of the yearly contest, fixed so that a season's result depends on its rows alone.
CONTEST_TREES = ml.TreeParams(max_iter=30, max_depth=3, step_size=0.15, min_instances=10, subsampling=0.8)
# Settings tried for each model of the weekly jobs, and by the search on its own.
TRIALS = 3
SEARCH_TRIALS = 12
# Penalty grid of the residual model: strength alpha, and the L1 share of the penalty.
ENET_ALPHAS = [0.05, 0.1, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0]
ENET_L1_RATIOS = [0.0, 0.15, 0.5, 0.85, 1.0]
# The residual model learns from seasons whose previous season is at least this one.
RESIDUAL_FIRST_PRIOR = 2020
MIN_COMPONENT_ROWS = 50
BAT_COMPONENTS = ["k_pct", "bb_pct", "babip", "iso"]
PITCH_COMPONENTS = ["k_pct", "bb_pct", "hr_per_9"]


def model_features(spec: PanelSpec) -> list[str]:
    return BAT_MODEL_FEATURES if spec.kind == "bat" else PITCH_MODEL_FEATURES


def model_frame(spark: SparkSession, root: str, spec: PanelSpec) -> DataFrame:
    """The training frame with recency weights, checkpointed for the repeated fits."""
    panel = inputs.panel_for(spark, root, spec.kind)
    frame = fx.training_frame(panel, inputs.park_index(spark, root), spec)
    return ml.reliable(ml.with_recency(frame, spec.period, spec.decay))


# Folds --------------------------------------------------------------------------------

def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    """Expanding-window folds over the batter training frame: train on earlier seasons,
    validate on the fold season, from the third season on."""
    frame = fx.training_frame(inputs.bat_panel(spark, root), inputs.park_index(spark, root), BATTER)
    return ml.walk_forward_folds(frame, ["playerid", "season"], "season", 2)


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    """Five shuffled folds over the batter training frame, a deterministic hash of the key."""
    frame = fx.training_frame(inputs.bat_panel(spark, root), inputs.park_index(spark, root), BATTER)
    return ml.kfold_assign(frame, ["playerid", "season"], 5, 42)


IMPUTE_FEATURES = ["woba_y1", "woba_y2", "pa_rate", "park_factor"]
IMPUTE_TRAIN_BEFORE = 2023


def impute_scale(spark: SparkSession, root: str) -> DataFrame:
    """Median-fill and standardise four features with statistics of seasons before 2023 only."""
    frame = fx.training_frame(inputs.bat_panel(spark, root), inputs.park_index(spark, root), BATTER)
    frame = frame.select("playerid", "season", *IMPUTE_FEATURES).persist()
    stats = ml.impute_scale_fit(frame.filter(F.col("season") < IMPUTE_TRAIN_BEFORE), IMPUTE_FEATURES)
    z = frame.select("playerid", "season", *[e.alias(c) for c, e in
                                             ml.impute_scale_columns(stats, IMPUTE_FEATURES).items()])
    stacked = ", ".join(f"'{c}', `{c}`" for c in IMPUTE_FEATURES)
    return z.select("playerid", "season",
                    F.expr(f"stack({len(IMPUTE_FEATURES)}, {stacked}) AS (feature, z)"))


RIDGE_TERMS = ["k_pct", "bb_pct", "babip", "iso"]


def recompose_weights(board: DataFrame, terms: list[str], target: str) -> dict[str, float]:
    """Ridge weights (penalty 1 on unscaled inputs, free intercept) of ``target`` on its
    components, fitted on every board row that has all of them; key ``intercept`` included."""
    from pyspark.ml.feature import VectorAssembler

    rows = board.select(*terms, F.col(target).alias("label")).dropna()
    vec = VectorAssembler(inputCols=terms, outputCol="features").transform(rows).select("features", "label")
    vec = vec.persist()
    sigma, n = ml.label_deviation(vec, None)
    model = ml.ridge(1.0, sigma, n).fit(vec)
    vec.unpersist()
    return {**dict(ml.coefficients(model, terms)), "intercept": float(model.intercept)}


def ridge_recompose(spark: SparkSession, root: str) -> DataFrame:
    """Ridge weights (penalty 1 on unscaled inputs, free intercept) recomposing wOBA from its
    strikeout, walk, BABIP and power components."""
    weights = recompose_weights(inputs.bat_board(spark, root), RIDGE_TERMS, "woba")
    return spark.createDataFrame(list(weights.items()), "term string, coef double")


# Boosted trees -------------------------------------------------------------------------

def _oof_table(res: ml.OofResult, frame: DataFrame, spec: PanelSpec, model_name: str, path: str | None) -> DataFrame:
    labels = frame.select(spec.entity, spec.period, "label", f"marcel_{spec.target}")
    out = res.oof.join(labels, [spec.entity, spec.period], "inner")
    return out.select(F.lit(model_name).alias("model"), spec.entity, spec.period, "label",
                      F.col("prediction").alias("oof_prediction"), f"marcel_{spec.target}",
                      F.lit(res.mae).cast("double").alias("pooled_mae"),
                      F.lit(path).cast("string").alias("refit_path"))


def boosted_oof(spark: SparkSession, root: str, spec: PanelSpec, loss: str = "squared",
                params: ml.TreeParams = DEFAULT_TREES) -> DataFrame:
    frame = model_frame(spark, root, spec)
    res = ml.boosted_oof(frame, model_features(spec), [spec.entity, spec.period], params, spec.period, loss=loss)
    path = None
    if res.model is not None:
        path = f"{run_folder(spark, f'boosted_{spec.kind}_{loss}')}/model"
        res.model.save(spark, path)
    name = ("gbt" if loss == "squared" else "gbt_abs") + f"_{spec.target}"
    return _oof_table(res, frame, spec, name, path)


def boosted_oof_batters(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward out-of-fold wOBA predictions of squared-loss boosted trees with recency
    weights, the pooled error, and the saved refit on every row."""
    return boosted_oof(spark, root, BATTER)


def boosted_oof_pitchers(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward out-of-fold xFIP predictions of boosted trees, pooled error and refit."""
    return boosted_oof(spark, root, PITCHER)


def boosted_oof_absolute(spark: SparkSession, root: str) -> DataFrame:
    """A second boosted wOBA model with absolute-error loss on a standardised label, same folds
    and weights."""
    return boosted_oof(spark, root, BATTER, loss="absolute")


def tune_boosted(spark: SparkSession, root: str, trials: int = SEARCH_TRIALS) -> DataFrame:
    """Seeded search over boosted-tree settings by walk-forward MAE, in which poor settings drop
    out after one or two seasons; one row per trial."""
    frame = model_frame(spark, root, BATTER)
    return ml.tune(frame, BAT_MODEL_FEATURES, ["playerid", "season"], SEARCH_SPACE, trials, 42, refit=False)[0]


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most important features of a boosted wOBA fit on every training row."""
    frame = model_frame(spark, root, BATTER)
    fit = ml.boosted_oof(frame, BAT_MODEL_FEATURES, ["playerid", "season"], DEFAULT_TREES)
    top = ml.importances(fit.model, BAT_MODEL_FEATURES, 20) if fit.model else []
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(top)],
                                 "rank int, feature string, importance double")


def component_models(spark: SparkSession, root: str) -> DataFrame:
    """One tuned boosted model per wOBA component on the shared features; a component with fewer
    than 50 labelled rows is skipped.  One row per component with its pooled error."""
    spec = BATTER
    frame = model_frame(spark, root, spec)

    labelled = frame.agg(*[F.count(c).alias(c) for c in BAT_COMPONENTS]).first().asDict()
    targets = [ml.Target(c) for c, n in labelled.items() if n >= MIN_COMPONENT_ROWS]
    tuned = ml.tune_all(frame, BAT_MODEL_FEATURES, ["playerid", "season"], SEARCH_SPACE, TRIALS, targets) if targets else []
    fitted = {t.label: (fit.mae, best.max_iter, "fitted") for t, (_, fit, best) in zip(targets, tuned)}
    return spark.createDataFrame(
        [(c, n, *fitted.get(c, (None, None, "skipped"))) for c, n in labelled.items()], "component string, labelled_rows bigint, pooled_mae double, trees int, status string")


# Residual elastic net -----------------------------------------------------------------

def residual_columns(spec: PanelSpec) -> list[str]:
    if spec.kind == "bat":
        lag1 = ["woba", "xwoba", "k_pct", "bb_pct", "iso", "babip", "brl_percent", "avg_hit_speed",
                "sprint_speed", "est_woba"]
        extra = ["age_from_peak", "age_sq", "pa_rate", "luck", "park_factor", "team_changed", "oof_delta", "abs_delta"]
    else:
        lag1 = ["xfip", "era", "fip", "k_pct", "bb_pct", "hr_per_9", "k_minus_bb_pct", "best_whiff",
                "usage_entropy", "est_era"]
        extra = ["age_from_peak", "age_sq", "ip_rate", "park_factor", "team_changed", "g_change_rate",
                 "oof_delta", "abs_delta"]
    return [*[f"{c}_y1" for c in lag1], *extra]


def residual_features(lagged: DataFrame, park_index: DataFrame, model_preds: DataFrame,
                      spec: PanelSpec, base_fallback: bool = False) -> DataFrame:
    """Residual-model features of lagged rows that have a row at t-1.

    Age and exposure default to 28 and 0 when the previous row lacks them; the park factor
    falls back to the team's long-run factor, then 100; ``oof_delta`` and ``abs_delta`` are the
    predictions of the two boosted models for the row's period minus the baseline (out-of-fold in
    training, the models' forecasts when scoring), NULL where there are none.
    """
    base = f"marcel_{spec.target}"
    framed = fx.feature_columns(lagged.filter(F.col("has_y1")), spec)
    if base_fallback:
        framed = framed.withColumn(base, F.coalesce(F.col(base), F.lit(spec.prior_mean)))
    framed = fx.park_factor_fallback(framed, park_index, spec)
    age1 = F.coalesce(F.col(f"{spec.age}_y1"), F.lit(spec.default_age))
    expo1 = F.coalesce(F.col(f"{spec.exposure}_y1").cast("double"), F.lit(0.0))
    cols = {"age_from_peak": age1 - F.lit(spec.peak_age),
            "age_sq": (age1 - F.lit(spec.peak_age)) * (age1 - F.lit(spec.peak_age)),
            spec.exposure_rate_name: expo1 / F.lit(float(spec.full_exposure))}
    if spec.kind == "bat":
        cols["luck"] = F.col("est_woba_y1") - F.col("woba_y1")
    framed = framed.withColumns(cols)
    keys = [spec.entity, spec.period]
    preds = model_preds.select(*keys, F.col("oof_prediction").alias("_oof"), F.col("abs_prediction").alias("_abs"))
    framed = framed.join(preds, keys, "left")
    return framed.withColumns({"oof_delta": F.col("_oof") - F.col(base), "abs_delta": F.col("_abs") - F.col(base)}).drop("_oof", "_abs")


def stacked_predictions(squared: DataFrame, absolute: DataFrame, spec: PanelSpec) -> DataFrame:
    """Out-of-fold predictions of both boosted models, side by side."""
    keys = [spec.entity, spec.period]
    return squared.select(*keys, F.col("prediction").alias("oof_prediction")).join(
        absolute.select(*keys, F.col("prediction").alias("abs_prediction")), keys)


def residual_frame_from(lagged: DataFrame, park_index: DataFrame, oof: DataFrame, spec: PanelSpec,
                        first_prior: int = RESIDUAL_FIRST_PRIOR) -> DataFrame:
    """Rows with a label and a row at t-1 (t-1 >= ``first_prior``); label = actual - baseline."""
    base = f"marcel_{spec.target}"
    recent = lagged.filter(F.col(spec.period) - 1 >= first_prior)
    framed = residual_features(recent, park_index, oof, spec)
    framed = framed.filter(F.col(spec.target).isNotNull() & F.col(base).isNotNull())
    framed = framed.withColumn("label", F.col(spec.target) - F.col(base))
    return ml.with_recency(framed, spec.period, spec.decay)


def residual_inputs(spark: SparkSession, root: str, spec: PanelSpec) -> DataFrame:
    frame, keys = model_frame(spark, root, spec), [spec.entity, spec.period]
    squared, absolute = ml.oof_by_loss(frame, model_features(spec), keys, DEFAULT_TREES, ["squared", "absolute"], spec.period)
    lagged = fx.lagged_panel(inputs.panel_for(spark, root, spec.kind), spec)
    return ml.reliable(residual_frame_from(lagged, inputs.park_index(spark, root),
                                           stacked_predictions(squared, absolute, spec), spec))


def residual_frame(spark: SparkSession, root: str) -> DataFrame:
    """Recent batter-seasons labelled actual - baseline with previous-season features, fallback
    park factor and the boosted models' out-of-fold deltas."""
    frame = residual_inputs(spark, root, BATTER)
    return frame.select("playerid", "season", "label", "marcel_woba", "weight", *residual_columns(BATTER))


def elastic_net_grid(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward unweighted MAE of the residual model over the 9 x 5 penalty grid, with the
    chosen point flagged."""
    frame = residual_inputs(spark, root, BATTER)
    table, (a, r), _ = ml.elastic_net_grid(frame, residual_columns(BATTER), ENET_ALPHAS, ENET_L1_RATIOS)
    return table.withColumn("chosen", (F.col("alpha") == a) & (F.col("l1_ratio") == r))


def fit_residual(frame: DataFrame, spec: PanelSpec, alpha: float, l1: float):
    """Scaling fitted unweighted on the rows, the elastic net fitted with recency weights, and
    the unweighted population deviation of the in-sample residuals."""
    feats = residual_columns(spec)
    stats = ml.impute_scale_fit(frame, feats)
    vec = ml.reliable(ml.linear_vectors(frame, stats, feats))
    sigma_y, _ = ml.label_deviation(vec, "weight")
    model = ml.elastic_net(alpha, l1, sigma_y, "weight").fit(vec)
    scored = model.transform(vec)
    sigma = scored.agg(F.stddev_pop(F.col("label") - F.col("prediction"))).first()[0]
    return model, stats, float(sigma or 0.0), scored


def chosen_penalty(frame: DataFrame, spec: PanelSpec) -> tuple[float, float]:
    """The grid's (alpha, L1 share) with the least walk-forward error on ``frame``."""
    return ml.elastic_net_grid(frame, residual_columns(spec), ENET_ALPHAS, ENET_L1_RATIOS, spec.period)[1]


def residual_model(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net fit on the residual frame with recency weights and the penalty that the grid
    chooses: per row the predicted delta, the corrected forecast and the in-sample residual
    deviation."""
    spec = BATTER
    frame = residual_inputs(spark, root, spec)
    model, stats, sigma, scored = fit_residual(frame, spec, *chosen_penalty(frame, spec))
    return scored.select("playerid", "season", "label", F.col("prediction").alias("delta"),
                         (F.col("marcel_woba") + F.col("prediction")).alias("forecast"),
                         F.lit(sigma).alias("sigma"))


def residual_calibration(spark: SparkSession, root: str, spec: PanelSpec) -> DataFrame:
    """Coverage of the residual model's 80% interval on the newest season of its frame.

    Penalty, scaling, elastic net and in-sample deviation come from earlier seasons only;
    every row is then scored, so the deviation of (label - delta) before the holdout is the
    model's own sigma and the holdout rows give the coverage. The boosted deltas in the
    frame are walk-forward out-of-fold, so no holdout label reaches the fit.
    """
    frame = residual_inputs(spark, root, spec)
    holdout = frame.agg(F.max(spec.period)).first()[0]
    if holdout is None:
        empty = "target string, holdout_season int, nominal double, n bigint, sigma double, " \
                "coverage double, below_share double, above_share double"
        return spark.createDataFrame([], empty)
    earlier = frame.filter(F.col(spec.period) < holdout)
    model, stats, _, _ = fit_residual(earlier, spec, *chosen_penalty(earlier, spec))
    scored = model.transform(ml.linear_vectors(frame, stats, residual_columns(spec)))
    rows = scored.select(spec.period, F.col("label").alias("actual"), F.col("prediction").alias("pred"))
    return ev.interval_calibration(rows, F.lit(holdout), spec.period).select(
        F.lit(spec.target).alias("target"), F.lit(holdout).cast("int").alias("holdout_season"),
        F.lit(0.8).alias("nominal"), "*")


def residual_interval_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per preset, the share of newest-season actuals inside the residual model's 80% interval
    when the model is fitted on earlier seasons, with the shares below and above."""
    batters, pitchers = ml.parallel_map(lambda spec: residual_calibration(spark, root, spec), [BATTER, PITCHER])
    return batters.unionByName(pitchers)


def coefficient_table(spark: SparkSession, root: str, spec: PanelSpec) -> DataFrame:
    """Per feature of the residual model: coefficient, mean and deviation, 4 digits."""
    frame = residual_inputs(spark, root, spec)
    model, stats, _, _ = fit_residual(frame, spec, *chosen_penalty(frame, spec))
    rows = [(f, c, stats.mean[f], stats.std[f]) for f, c in ml.coefficients(model, residual_columns(spec))]
    df = spark.createDataFrame(rows, "feature string, coef double, mean double, std double")
    return df.select("feature", *[round_half_even(c, 4).alias(c) for c in ("coef", "mean", "std")])


def coefficient_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: coefficient, fill-and-scale mean and deviation (4 digits), ranked by |coef|."""
    return coefficient_table(spark, root, BATTER).orderBy(F.abs("coef").desc(), "feature")


def interval_columns(forecast: str, sigma: float, digits: int) -> dict:
    return {"ci_lo80": round_half_even(F.col(forecast) - F.lit(Z80 * sigma), digits),
            "ci_hi80": round_half_even(F.col(forecast) + F.lit(Z80 * sigma), digits)}

