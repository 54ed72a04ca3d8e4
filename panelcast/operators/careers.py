"""What a season says about the same entity's next one: ageing, and how far measures persist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import nan_to_null
from panelcast.spec import PanelSpec


def _next_row(spec: PanelSpec, *names: str) -> Column:
    """The named columns of the entity's row exactly one period later; NULL without one."""
    one_later = Window.partitionBy(spec.entity).orderBy(spec.period).rangeBetween(1, 1)
    return F.first(F.struct(*names)).over(one_later)


def aging_curve(board: DataFrame, spec: PanelSpec) -> DataFrame:
    """How the target changes in the year after each age.

    Columns: age, n (pairs of successive periods), change (mean change of the target, each pair
    weighted by the harmonic mean of its exposures), assumed (the baseline's age adjustment) and
    curve (expected target at this age minus that at the peak age).  ``curve`` adds up the yearly
    changes between the two ages and is NULL where one of these has no pairs.  Pairs without a
    target on either side or without the earlier age are left out; ``board`` has one row per
    entity and period.
    """
    later = board.select(F.col(spec.age).cast("int").alias("age"), F.col(spec.target).alias("before"),
                         F.col(spec.exposure).alias("first"), _next_row(spec, spec.target, spec.exposure).alias("next"))
    after, second = F.col(f"next.{spec.target}"), F.col(f"next.{spec.exposure}")
    weight = F.try_divide(2 * F.col("first") * second, F.col("first") + second)
    pairs = later.where(F.col("age").isNotNull() & F.col("before").isNotNull() & after.isNotNull())
    ages = pairs.groupBy("age").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.sum(weight * (after - F.col("before"))), F.sum(weight)).alias("change"))

    # One row per age is left here, so a single sorted partition holds them all.
    peak, by_age = spec.peak_age, Window.partitionBy(F.lit(0)).orderBy("age")
    since_peak = F.when(F.col("age") >= peak, F.col("change"))
    until_peak = F.when(F.col("age") < peak, F.col("change"))
    earlier = by_age.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_age.rowsBetween(0, Window.unboundedFollowing)
    curve = (F.when(F.col("age") == peak, F.lit(0.0))
             .when((F.col("age") > peak) & (F.count(since_peak).over(earlier) == F.col("age") - peak), F.sum(since_peak).over(earlier))
             .when((F.col("age") < peak) & (F.count(until_peak).over(onward) == peak - F.col("age")), -F.sum(until_peak).over(onward)))
    return ages.select("age", "n", "change", (F.lit(spec.age_slope) * (peak - F.col("age"))).alias("assumed"), curve.alias("curve"))


def measure_persistence(panel: DataFrame, measures: list[str], spec: PanelSpec) -> DataFrame:
    """Per measure, how it goes with itself and with the target one period later.

    Columns: measure, n_self and self_corr (pairs of successive periods that have the measure in
    both, and its correlation between them), n_target and target_corr (pairs with the measure in
    the earlier and the target in the later period).  A correlation is NULL with fewer than three
    pairs or where a side never varies.  Every measure gets a row, also without any pairs; NaN
    counts as missing.

    Each task adds up its own pairs, so only one row per measure and task is shuffled after the
    rows of an entity have met.
    """
    value = lambda c: nan_to_null(F.col(c).cast("double"))
    clean = panel.select(spec.entity, spec.period, *[value(c).alias(f"_{i}") for i, c in enumerate(measures)],
                         value(spec.target).alias("_target"))
    held = [f"_{i}" for i in range(len(measures))]
    pairs = clean.select(*held, _next_row(spec, *held, "_target").alias("next")).where(F.col("next").isNotNull())
    long = pairs.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(h).alias("x"), F.col(f"next.{h}").alias("y"), F.col("next._target").alias("target"))
        for c, h in zip(measures, held)])).alias("pair")).select("pair.*")

    def together(other: str) -> tuple[Column, Column]:
        both = F.col("x").isNotNull() & F.col(other).isNotNull()
        x, y = F.when(both, F.col("x")), F.when(both, F.col(other))
        varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & (F.count(x) >= 3)
        corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))  # corr() fails on a constant side
        return F.count(x), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))

    (n_self, self_corr), (n_target, target_corr) = together("y"), together("target")
    found = long.groupBy("measure").agg(n_self.alias("n_self"), self_corr.alias("self_corr"),
                                        n_target.alias("n_target"), target_corr.alias("target_corr"))
    every = panel.sparkSession.createDataFrame([(c,) for c in measures], "measure string")
    return every.join(found, "measure", "left").fillna(0, ["n_self", "n_target"])
