"""Checks of the baseline's constants: a search over them, and replays of past forecasts."""

from __future__ import annotations

from dataclasses import replace
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions import innings_to_decimal, nan_to_null
from panelcast.operators.baseline import marcel_expr, marcel_from_lagged, panel_seasons
from panelcast.operators.features import drop_warmup
from panelcast.operators.lags import calendar_lags
from panelcast.plans import inputs
from panelcast.sources.boards import BAT_MIN_PA, PITCH_MIN_IP
from panelcast.sources.tables import read_table
from panelcast.spec import BATTER, PITCHER, PanelSpec

# Strengths of the prior that the search tries; pitchers' innings take a fifth of them.
STRENGTHS = [20, 50, 100, 200, 500, 1000, 1200, 1500, 2000]
SETTING = "w2 int, w3 int, strength int"


def _board(spark: SparkSession, root: str, spec: PanelSpec) -> DataFrame:
    return inputs.bat_board(spark, root) if spec.kind == "bat" else inputs.pitch_board(spark, root)


def _scored(frame: DataFrame, spec: PanelSpec) -> DataFrame:
    return frame.filter((F.col(spec.exposure) >= spec.min_exposure) & F.col(spec.target).isNotNull())


def settings(spec: PanelSpec) -> list[tuple[int, int, int]]:
    """(w2, w3, strength): weights of the second and third lag, never above the one before."""
    share = 1 if spec.kind == "bat" else 5
    return [(a, b, k // share) for a in range(1, 6) for b in range(1, a + 1) for k in STRENGTHS]


def setting_errors(board: DataFrame, spec: PanelSpec, tried: list[tuple[int, int, int]]) -> DataFrame:
    """|actual - projection| of every scored board row under each of ``tried``; ``is_holdout`` marks
    the newest season.  Rows: entity, period, w2, w3, strength, error, is_holdout."""
    lagged = calendar_lags(board, [spec.target, spec.exposure, spec.age])
    rows = drop_warmup(_scored(lagged, spec), board, spec.warmup, spec.period)
    each = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(("w2", "w3", "strength"), s)]) for s in tried])
    rows = rows.select("*", F.inline(each))
    free = replace(spec, lag_weights=(5.0, F.col("w2").cast("double"), F.col("w3").cast("double")),
                   prior_strength=F.col("strength").cast("double"), digits=None)
    projected = marcel_from_lagged(rows, free, "projection", panel_seasons(board, spec))
    newest = board.select(F.max(spec.period)).scalar()
    return projected.filter(F.col("projection").isNotNull()).select(
        spec.entity, spec.period, "w2", "w3", "strength", F.abs(F.col(spec.target) - F.col("projection")).alias("error"),
        (F.col(spec.period) == newest).alias("is_holdout"))


def search(board: DataFrame, spec: PanelSpec) -> DataFrame:
    """Mean errors of every setting before the newest season and in it; the first decides."""
    tried = settings(spec)
    before, at = F.when(~F.col("is_holdout"), F.col("error")), F.when(F.col("is_holdout"), F.col("error"))
    found = setting_errors(board, spec, tried).groupBy("w2", "w3", "strength").agg(
        F.count(before).alias("n_tune"), F.avg(before).alias("tune_mae"),
        F.count(at).alias("n_holdout"), F.avg(at).alias("holdout_mae"))
    table = board.sparkSession.createDataFrame(tried, SETTING).join(found, ["w2", "w3", "strength"], "left")
    place = F.row_number().over(
        Window.partitionBy(F.lit(spec.kind)).orderBy(F.col("tune_mae").asc_nulls_last(), "strength", "w2", "w3"))
    return table.select(
        F.lit(spec.kind).alias("kind"), "w2", "w3", "strength", F.coalesce("n_tune", F.lit(0)).alias("n_tune"), "tune_mae",
        F.coalesce("n_holdout", F.lit(0)).alias("n_holdout"), "holdout_mae", (place == 1).alias("chosen"))


def tune_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the baseline under other lag weights and prior strengths: the setting with the
    least error in earlier seasons is chosen, and the newest season confirms it or not."""
    return search(_board(spark, root, BATTER), BATTER).unionByName(search(_board(spark, root, PITCHER), PITCHER))


# Distribution function of the Poisson law with mean 1.
POISSON = list(accumulate(exp(-1) / factorial(k) for k in range(14)))


def gain_interval(gains: DataFrame, keys: list[str], resamples: int = 1000, seed: int = 42) -> DataFrame:
    """n, mean of ``d`` and the 95 % interval of that mean over resamples; one row, none for no rows.

    Each row takes part in each resample as often as a Poisson draw says, which stands for drawing
    with replacement without gathering the rows.  The draw hashes the row's keys, so neither order
    nor partitions matter.
    """
    drawn = gains.select("d", *keys, F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample"))
    u = F.pmod(F.xxhash64(*keys, "resample", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    times = sum((F.when(u >= share, 1).otherwise(0) for share in POISSON), F.lit(0))
    means = drawn.groupBy("resample").agg(F.try_divide(F.sum(F.col("d") * times), F.sum(times)).alias("mean"))
    bounds = means.select(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975)))).scalar()
    whole = gains.agg(F.count(F.lit(1)).alias("n"), F.avg("d").alias("gain")).filter("n > 0")
    return whole.select("n", "gain", bounds[0].alias("ci_lo"), bounds[1].alias("ci_hi"))


def baseline_gain_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether the chosen constants beat the shipped ones on the newest season by more than chance:
    the mean gain per row and its resampled 95 % interval."""
    out = []
    for spec in (BATTER, PITCHER):
        board = _board(spark, root, spec)
        chosen = tuple(search(board, spec).filter("chosen").select("w2", "w3", "strength").first())
        own = (int(spec.lag_weights[1]), int(spec.lag_weights[2]), int(spec.prior_strength))
        is_chosen = F.array(*[F.lit(x) for x in chosen]) == F.array("w2", "w3", "strength")
        is_own = F.array(*[F.lit(x) for x in own]) == F.array("w2", "w3", "strength")
        keys = [spec.entity, spec.period]
        gains = (
            setting_errors(board, spec, list({chosen, own})).filter("is_holdout").groupBy(*keys)
            .agg((F.max(F.when(is_own, F.col("error"))) - F.max(F.when(is_chosen, F.col("error")))).alias("d")))
        row = gain_interval(gains.checkpoint(eager=True), keys)
        out.append(row.select(F.lit(spec.kind).alias("kind"), *[F.lit(x).alias(n) for n, x in zip(("w2", "w3", "strength"), chosen)],
                              "*", (F.col("ci_lo") > 0).alias("better")))
    return out[0].unionByName(out[1])


def replayed_projections(raw: DataFrame, spec: PanelSpec) -> DataFrame:
    """Projections for every target season from a raw board, as ``known`` before that season began
    and as ``revised`` since.  ``raw``: entity, period, age, target, exposure and fetched_at."""
    ent, per = spec.entity, spec.period
    least = BAT_MIN_PA if spec.kind == "bat" else PITCH_MIN_IP
    row = F.struct(F.col(spec.target).alias("t"), F.col(spec.exposure).alias("e"), F.col(spec.age).alias("age"))
    handed = raw.select(ent, per, "fetched_at", row.alias("row"), F.explode(F.array(*map(F.lit, (1, 2, 3)))).alias("k"))
    start = F.make_timestamp(F.col(per) + F.col("k"), *[F.lit(x) for x in (1, 1, 0, 0, 0)], F.lit("UTC"))
    latest = handed.groupBy(ent, per, "k").agg(
        F.max_by("row", "fetched_at").alias("revised"),
        F.max_by("row", F.when(F.col("fetched_at") < start, F.col("fetched_at"))).alias("known"))
    versions = ("known", "revised")
    lags = latest.groupBy(ent, (F.col(per) + F.col("k")).alias(per)).agg(*[
        F.max(F.when((F.col("k") == k) & (F.col(f"{v}.e") >= least), F.col(v))).alias(f"{v}{k}")
        for v in versions for k in (1, 2, 3)])
    out = []
    for v in versions:
        is_target = F.array_contains(lags.select(F.collect_set(F.when(F.col(f"{v}1").isNotNull(), F.col(per)))).scalar(), F.col(per))
        cols = [F.col(f"{v}{k}") for k in (1, 2, 3)]
        projection = marcel_expr([c.isNotNull() for c in cols], [c["t"] for c in cols], [c["e"] for c in cols],
                                 F.col(f"{v}1.age"), replace(spec, digits=None))
        out.append(F.when(is_target, projection).alias(v))
    return lags.select(ent, per, *out)


def forecast_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Errors of each season's baseline forecasts with the data known when it began, and with all
    revisions since: the difference is what a backtest on revised data hides."""
    parts = []
    for spec in (BATTER, PITCHER):
        raw = read_table(spark, root, f"{spec.kind}_board").withColumn(spec.target, nan_to_null(spec.target))
        if spec.kind == "pitch":
            raw = raw.withColumn("ip", innings_to_decimal("ip"))
        actual = _scored(_board(spark, root, spec), spec).select(spec.entity, spec.period, spec.target)
        both = actual.join(replayed_projections(raw, spec), [spec.entity, spec.period]).filter("known IS NOT NULL AND revised IS NOT NULL")
        error = lambda c: F.avg(F.abs(F.col(spec.target) - F.col(c)))
        parts.append(both.groupBy(spec.period).agg(
            F.count(F.lit(1)).alias("n"), error("known").alias("mae_known"), error("revised").alias("mae_revised"),
            F.count_if(F.abs(F.col("known") - F.col("revised")) > 1e-9).alias("changed"),
        ).select(F.lit(spec.kind).alias("kind"), "*"))
    return parts[0].unionByName(parts[1])
