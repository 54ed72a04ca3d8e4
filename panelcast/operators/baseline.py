"""The shrinkage ("Marcel") baseline.

For a target period t, over the lags k in 1..3 whose row exists, with weights
c = 5, 4, 3::

    x    = sum c_k * target_k   / sum c_k
    e    = sum c_k * exposure_k / sum c_k
    age  = age at t-1, or the default age when that is missing
    proj = round((x*e + mu*K) / (e + K) + s*(peak - age), digits)

No lag row gives no projection; a lag row whose target is missing makes the
projection missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import round_half_even
from panelcast.spec import PanelSpec


def marcel_expr(present: list[Column], target: list[Column], exposure: list[Column], age: Column,
                spec: PanelSpec) -> Column:
    """The projection from up to three lag rows, given their presence flags and values.

    Weights and prior strength of ``spec`` may be columns; without ``digits`` it is not rounded.
    """
    weights = spec.lag_weights
    wsum = None
    tsum = None
    esum = None
    for c, p, t, e in zip(weights, present, target, exposure):
        wk = F.when(p, F.lit(c)).otherwise(F.lit(0.0))
        tk = F.when(p, F.lit(c) * t).otherwise(F.lit(0.0))
        ek = F.when(p, F.lit(c) * e).otherwise(F.lit(0.0))
        wsum = wk if wsum is None else wsum + wk
        tsum = tk if tsum is None else tsum + tk
        esum = ek if esum is None else esum + ek
    x = F.try_divide(tsum, wsum)
    e = F.try_divide(esum, wsum)
    k = F.lit(spec.prior_strength)
    age_used = F.coalesce(age.cast("double"), F.lit(float(spec.default_age)))
    proj = (F.try_divide(x * e + F.lit(spec.prior_mean) * k, e + k)
            + F.lit(spec.age_slope) * (F.lit(float(spec.peak_age)) - age_used))
    return F.when(wsum > 0, proj if spec.digits is None else round_half_even(proj, spec.digits))


def lag_count(present: list[Column]) -> Column:
    out = None
    for p in present:
        term = F.when(p, F.lit(1)).otherwise(F.lit(0))
        out = term if out is None else out + term
    return out


def panel_seasons(panel: DataFrame, spec: PanelSpec) -> Column:
    """The distinct periods of the whole panel, as one array."""
    return panel.select(F.collect_set(spec.period)).scalar()


def marcel_from_lagged(frame: DataFrame, spec: PanelSpec, out_col: str, seasons: Column | None = None) -> DataFrame:
    """Projection for each frame row's own period from its calendar lags ``_y1.._y3``.

    Targets are the periods that follow one of ``seasons``, whoever has a row there; without
    ``seasons`` only rows with a row of their own at t-1 get a projection.
    """
    present = [F.col(f"has_y{k}") for k in (1, 2, 3)]
    target = [F.col(f"{spec.target}_y{k}") for k in (1, 2, 3)]
    exposure = [F.col(f"{spec.exposure}_y{k}") for k in (1, 2, 3)]
    proj = marcel_expr(present, target, exposure, F.col(f"{spec.age}_y1"), spec)
    is_target = F.col("has_y1")
    if seasons is not None:
        is_target = is_target | F.array_contains(seasons, F.col(spec.period) - 1)
    return frame.withColumn(out_col, F.when(is_target, proj))


def marcel_projection(panel: DataFrame, spec: PanelSpec, latest: list[str] | None = None) -> DataFrame:
    """Projection for every season t that follows a season of the panel.

    An entity needs any row at t-1 to t-3, not one at t-1.  Each row is handed to its three
    targets and grouped there.  Output: (entity, target_season, marcel_<target>, n_lags) plus
    ``latest`` columns from the entity's newest row before t.
    """
    ent, per = spec.entity, spec.period
    latest = latest or []
    row = F.struct(F.col(spec.target).alias("t"), F.col(spec.exposure).alias("e"), F.col(spec.age).alias("age"))
    handed = panel.select(ent, per, row.alias("_row"), F.struct(F.lit(0), *latest).alias("_latest"),
                          F.explode(F.array(*[F.lit(k) for k in (1, 2, 3)])).alias("_k"))
    grouped = (
        handed.groupBy(ent, (F.col(per) + F.col("_k")).alias("target_season"))
        .agg(*[F.max(F.when(F.col("_k") == k, F.col("_row"))).alias(f"_l{k}") for k in (1, 2, 3)],
             F.max_by("_latest", per).alias("_latest"))
        .filter(F.array_contains(panel_seasons(panel, spec), F.col("target_season") - 1)))
    present = [F.col(f"_l{k}").isNotNull() for k in (1, 2, 3)]
    target = [F.col(f"_l{k}.t") for k in (1, 2, 3)]
    exposure = [F.col(f"_l{k}.e") for k in (1, 2, 3)]
    return grouped.select(
        ent, "target_season",
        marcel_expr(present, target, exposure, F.col("_l1.age"), spec).alias(f"marcel_{spec.target}"),
        lag_count(present).alias("n_lags"), *[F.col(f"_latest.{c}") for c in latest])


def marcel_after_rows(panel: DataFrame, spec: PanelSpec, keep: list[str] | None = None) -> DataFrame:
    """For every panel row at s, the projection for s + 1 with ``keep`` columns of that row.

    The lags of target s + 1 are the row itself and the rows at s - 1 and s - 2, so one window
    pass gives them all.
    """
    ent, per = spec.entity, spec.period
    keep = [c for c in (keep or []) if c not in (ent, per, spec.age)]
    w = Window.partitionBy(ent).orderBy(per)
    row = F.struct(F.col(spec.target).alias("t"), F.col(spec.exposure).alias("e"))
    lagged = panel.select(
        ent, per, spec.age, *keep, row.alias("_l1"),
        F.first(row, ignorenulls=True).over(w.rangeBetween(-1, -1)).alias("_l2"),
        F.first(row, ignorenulls=True).over(w.rangeBetween(-2, -2)).alias("_l3"))
    present = [F.col(f"_l{k}").isNotNull() for k in (1, 2, 3)]
    target = [F.col(f"_l{k}.t") for k in (1, 2, 3)]
    exposure = [F.col(f"_l{k}.e") for k in (1, 2, 3)]
    return lagged.select(
        F.col(ent), (F.col(per) + 1).alias("target_season"),
        marcel_expr(present, target, exposure, F.col(spec.age), spec).alias(f"marcel_{spec.target}"),
        *[F.col(c) for c in keep], F.col(per), F.col(spec.age))
