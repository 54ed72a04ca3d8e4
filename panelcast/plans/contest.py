"""The model contest: every season a new fit meets the stored champion on a season neither has seen."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features as fx
from panelcast.operators import models as ml
from panelcast.operators.boosting import BoostedTrees, Fit, boost
from panelcast.plans import inputs
from panelcast.plans.models import CONTEST_TREES, model_features
from panelcast.session import job_folder
from panelcast.sources.sinks import current_version, merge_rows, replaced_table
from panelcast.spec import BATTER, PITCHER, PanelSpec

# One row per run; ``model`` is where its challenger lies.
RUNS = ("kind string, season int, n bigint, challenger_mae double, champion_mae double, promoted boolean, "
        "champion int, model string")


def stored_runs(spark: SparkSession, root: str) -> DataFrame | None:
    return current_version(spark, job_folder(spark, "contest_runs", root))


def champion(runs: DataFrame, kind: str, before: int | None = None) -> tuple[int, BoostedTrees] | None:
    """The champion after the last stored run of ``kind`` (before the season ``before``): its
    season and the stored model, loaded without a fit."""
    of_kind = runs.filter(F.col("kind") == kind)
    earlier = of_kind if before is None else of_kind.filter(F.col("season") < before)
    last = earlier.orderBy(F.desc("season")).first()
    if last is None:
        return None
    path = of_kind.filter(F.col("season") == last["champion"]).first()["model"]
    return last["champion"], BoostedTrees.load(runs.sparkSession, path)


def run_contest(frame: DataFrame, spec: PanelSpec, folder: str, runs_path: str) -> None:
    """One run per season from the third on, each stored before the next begins.

    The challenger learns from all rows before the season; whichever predicts the season with less
    error is champion, a tie leaves it.  A repeated run replaces its own row; its challenger is
    saved under a name of its own, so a model that is in use is never overwritten.
    """
    spark, feats = frame.sparkSession, model_features(spec)
    data = ml.with_recency(ml.tree_vectors(frame, feats).select(spec.period, "label", "features").checkpoint(), spec.period, spec.decay)
    seasons = ml.fold_periods(data, spec.period)

    def error(model, rows):
        # Decimals add up to the same in any order, so equal rows and models always have equal errors.
        missed = F.abs(F.col("label") - F.col("prediction")).cast("decimal(38,18)")
        return model.transform(rows).agg(F.count(F.lit(1)), F.avg(missed).cast("double")).first()

    all_trees = lambda errors, _: (len(errors), False)
    fits = [Fit(at, CONTEST_TREES) for at in seasons]
    challengers = boost(data.withColumnRenamed(spec.period, "period"), fits, all_trees) if fits else []
    for at, challenger in zip(seasons, challengers):
        path = f"{folder}/{spec.kind}-{at}-{uuid.uuid4().hex}"
        challenger.save(spark, path)
        rows, stored = data.filter(F.col(spec.period) == at), current_version(spark, runs_path)
        held = champion(stored, spec.kind, at) if stored is not None else None
        n, mae = error(challenger, rows)
        held_mae = error(held[1], rows)[1] if held else None
        promoted = held is None or mae < held_mae
        run = spark.createDataFrame([(spec.kind, at, n, mae, held_mae, promoted, at if promoted else held[0], path)], RUNS)
        merge_rows(run, runs_path, lambda old, new: old.join(new, ["kind", "season"], "left_anti").select(*old.columns).unionByName(new))


def forecast_with_champion(spark: SparkSession, root: str, spec: PanelSpec) -> DataFrame:
    """Next season's forecast of every current player by the stored champion; nothing is fitted."""
    season, model = champion(stored_runs(spark, root), spec.kind)
    rows = fx.scoring_frame(inputs.panel_for(spark, root, spec.kind), inputs.park_index(spark, root), spec)
    return ml.tree_predict(model, rows, model_features(spec)).select(
        F.lit(spec.kind).alias("kind"), spec.entity, spec.name, "pred_year", F.col("prediction").alias("forecast"),
        F.lit(season).alias("champion"))


def challenger_trial(spark: SparkSession, root: str) -> DataFrame:
    """The contest of boosted models for batters and pitchers, season by season: errors of the new
    model and of the stored champion on that season, and who is champion after it.  The last
    champions' forecasts of next season are stored beside."""
    path = job_folder(spark, "contest_runs", root)
    for spec in (BATTER, PITCHER):
        frame = fx.training_frame(inputs.panel_for(spark, root, spec.kind), inputs.park_index(spark, root), spec)
        run_contest(frame, spec, job_folder(spark, "contest_models", root), path)
    forecasts = reduce(DataFrame.unionByName, [forecast_with_champion(spark, root, spec) for spec in (BATTER, PITCHER)])
    replaced_table(forecasts, job_folder(spark, "champion_forecasts", root))
    return current_version(spark, path).drop("model").orderBy("kind", "season")
