"""Derived features and the supervised frames built from a lagged panel.

All features of a target period t come from the rows at t-1, t-2 and t-3, so
nothing at t or later leaks into them.  The frames are one window pass
(:func:`panelcast.operators.lags.calendar_lags`), one dimension lookup and
column arithmetic in a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import nan_to_null, round_half_even
from panelcast.operators.baseline import marcel_from_lagged, panel_seasons
from panelcast.operators.lags import calendar_lags
from panelcast.spec import BATTER, PanelSpec

# Columns carried through the calendar lags, per preset.
BAT_LAG_COLUMNS = ["woba", "pa", "g", "team", "age", "xwoba", "k_pct", "bb_pct", "iso", "babip",
                   "brl_percent", "avg_bat_speed", "est_woba", "avg_hit_speed", "sprint_speed"]
PITCH_LAG_COLUMNS = ["xfip", "ip", "g", "team", "age", "era", "fip", "k_pct", "bb_pct", "hr_per_9",
                     "k_minus_bb_pct", "best_whiff", "usage_entropy", "est_era", "avg_hit_speed"]

# Lag-1 minus lag-2 changes: (output name, lagged column), per preset.
BAT_DELTAS = [("xwoba_delta_1", "xwoba"), ("k_pct_delta_1", "k_pct"), ("bb_pct_delta_1", "bb_pct"),
              ("barrel_delta_1", "brl_percent"), ("bat_speed_delta_1", "avg_bat_speed")]
PITCH_DELTAS = [("k_pct_delta_1", "k_pct"), ("bb_pct_delta_1", "bb_pct"),
                ("k_bb_delta_1", "k_minus_bb_pct"), ("whiff_delta_1", "best_whiff"),
                ("entropy_delta_1", "usage_entropy")]

# The board's placeholder for a player who changed team within a season.
MULTI_TEAM = "- - -"
NEUTRAL_PARK = 100.0


def lag_columns(spec: PanelSpec) -> list[str]:
    return BAT_LAG_COLUMNS if spec.kind == "bat" else PITCH_LAG_COLUMNS


def lagged_panel(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    cols = [c for c in lag_columns(spec) if c in panel.columns]
    return calendar_lags(panel, cols, (1, 2, 3), spec.entity, spec.period)


def y(c: str, k: int) -> Column:
    return F.col(f"{c}_y{k}")


def lag_deltas(frame: DataFrame, spec: PanelSpec) -> DataFrame:
    """``*_delta_1`` = y1 - y2 for the preset's measures; the target also gets ``_delta_2``."""
    t = spec.target
    cols = {f"{t}_delta_1": y(t, 1) - y(t, 2), f"{t}_delta_2": y(t, 2) - y(t, 3)}
    for name, c in (BAT_DELTAS if spec.kind == "bat" else PITCH_DELTAS):
        if f"{c}_y1" in frame.columns:
            cols[name] = y(c, 1) - y(c, 2)
    return frame.withColumns(cols)


def age_exposure_features(frame: DataFrame, spec: PanelSpec) -> DataFrame:
    """From the row at t-1: age_from_peak, age_sq and exposure / full-season exposure."""
    has1 = F.col("has_y1")
    from_peak = (y(spec.age, 1) - F.lit(spec.peak_age)).cast("int")
    return frame.withColumns({
        "age_from_peak": F.when(has1, from_peak),
        "age_sq": F.when(has1, (from_peak * from_peak).cast("int")),
        spec.exposure_rate_name: F.when(has1, y(spec.exposure, 1) / F.lit(float(spec.full_exposure))),
    })


def gap_interactions(frame: DataFrame, spec: PanelSpec) -> DataFrame:
    """Batters: xwOBA - wOBA luck and its age interaction.  Pitchers: ERA - FIP and age x K-BB%."""
    if spec.kind == "bat":
        luck = y("xwoba", 1) - y("woba", 1)
        return frame.withColumns({"xwoba_luck": luck,
                                  "age_x_luck": (y("age", 1) - F.lit(spec.peak_age)) * luck})
    return frame.withColumns({"fip_era_gap": y("era", 1) - y("fip", 1),
                              "age_x_kbb": y("age", 1) * y("k_minus_bb_pct", 1)})


def team_changed(frame: DataFrame, spec: PanelSpec) -> DataFrame:
    """1 when rows exist at t-1 and t-2 with non-NULL teams that differ, else 0."""
    g1, g2 = y(spec.group, 1), y(spec.group, 2)
    changed = F.col("has_y1") & F.col("has_y2") & g1.isNotNull() & g2.isNotNull() & (g1 != g2)
    return frame.withColumn("team_changed", F.when(changed, F.lit(1)).otherwise(F.lit(0)))


def games_change_rate(frame: DataFrame) -> DataFrame:
    """round(G1 / max(G2, 1), 3): a zero G1 counts as 1; a zero or missing G2 becomes G1."""
    g1 = F.when(F.col("has_y1"), y("g", 1))
    g1 = F.when(g1 == 0, F.lit(1)).otherwise(g1)
    g2 = F.when(F.col("has_y2"), y("g", 2))
    g2 = F.when(g2.isNull() | (g2 == 0), g1).otherwise(g2)
    rate = round_half_even(g1.cast("double") / F.greatest(g2, F.lit(1)).cast("double"), 3)
    return frame.withColumn("g_change_rate", F.when(F.col("has_y1"), rate))


def recency_weights(frame: DataFrame, period: str = "season", decay: float = 0.85,
                    newest: Column | None = None) -> DataFrame:
    """``decay ** (M - period)`` with M the newest period of the whole frame."""
    if newest is None:
        newest = frame.select(F.max(period)).scalar()
    return frame.withColumn("weight", F.pow(F.lit(decay), (newest - F.col(period)).cast("double")))


def formula_value(df: DataFrame, spec: PanelSpec) -> Column:
    """The fixed linear recomposition of the target from its components."""
    if spec.kind == "bat":
        return (F.lit(0.180) + F.lit(0.50) * F.col("bb_pct")
                + F.lit(0.42) * (F.lit(1.0) - F.col("k_pct")) * F.col("babip")
                + F.lit(0.65) * F.col("iso"))
    return (F.lit(3.10) - F.lit(13.0) * F.col("k_pct") + F.lit(19.5) * F.col("bb_pct")
            + F.lit(13.0) * F.col("hr_per_9") / F.lit(9.0))


# Park factors ---------------------------------------------------------------------------

# A team x season dimension; above this many rows it is joined with a shuffle instead.
DIMENSION_BROADCAST_ROWS = 200_000


def checked_broadcast(dim: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``dim`` only when it is proven small; otherwise leave the join to the planner
    (a sort-merge join, with adaptive skew splitting for hot keys)."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def park_dimension(park_index: DataFrame) -> DataFrame:
    return park_index.select(F.col("team").alias("_pteam"), F.col("season").alias("_pseason"),
                             nan_to_null("pf_5yr").alias("_pf"))


def park_factor_lookup(frame: DataFrame, park_index: DataFrame, spec: PanelSpec = BATTER,
                       out: str = "park_factor") -> DataFrame:
    """pf_5yr of the team at t-1 in season t-1; NULL without that row or park row."""
    dim = checked_broadcast(park_dimension(park_index))
    team1 = F.when(F.col("has_y1"), F.trim(y(spec.group, 1)))
    keyed = frame.withColumn("team_y1", team1)
    cond = (keyed["team_y1"] == dim["_pteam"]) & ((keyed[spec.period] - 1) == dim["_pseason"])
    joined = keyed.join(dim, cond, "left")
    return joined.withColumn(out, F.col("_pf")).drop("_pteam", "_pseason", "_pf")


def park_factor_fallback(frame: DataFrame, park_index: DataFrame, spec: PanelSpec = BATTER,
                         out: str = "park_factor") -> DataFrame:
    """Dated factor if non-NULL and non-zero, else the team's mean non-zero factor, else 100."""
    dim = park_dimension(park_index)
    team_mean = (dim.groupBy("_pteam")
                 .agg(F.avg(F.when(F.col("_pf") != 0, F.col("_pf"))).alias("_pmean"))
                 .withColumnRenamed("_pteam", "_mteam"))
    dated = checked_broadcast(dim)
    team1 = F.when(F.col("has_y1"), F.trim(y(spec.group, 1)))
    keyed = frame.withColumn("_team1", team1)
    joined = keyed.join(dated, (keyed["_team1"] == dated["_pteam"])
                        & ((keyed[spec.period] - 1) == dated["_pseason"]), "left")
    mean_dim = checked_broadcast(team_mean)
    joined = joined.join(mean_dim, joined["_team1"] == mean_dim["_mteam"], "left")
    factor = F.coalesce(F.when(F.col("_pf") != 0, F.col("_pf")), F.col("_pmean"), F.lit(NEUTRAL_PARK))
    return (joined.withColumn(out, factor)
            .drop("_team1", "_pteam", "_pseason", "_pf", "_mteam", "_pmean"))


# Row selection -----------------------------------------------------------------------

def warmup_periods(panel: DataFrame, warmup: int, period: str = "season") -> DataFrame:
    """The first ``warmup`` distinct periods of the table (a tiny frame)."""
    return panel.select(period).distinct().orderBy(period).limit(warmup)


def drop_warmup(frame: DataFrame, panel: DataFrame, warmup: int, period: str = "season") -> DataFrame:
    return frame.join(F.broadcast(warmup_periods(panel, warmup, period)), period, "left_anti")


def eligible_rows(frame: DataFrame, panel: DataFrame, spec: PanelSpec, warmup: int | None = None,
                  label: str | None = None) -> DataFrame:
    """Drop the first ``warmup`` distinct panel periods, rows under the minimum exposure and
    rows without a label."""
    label = label or spec.target
    kept = frame.filter((F.col(spec.exposure) >= spec.min_exposure) & F.col(label).isNotNull())
    return drop_warmup(kept, panel, spec.warmup if warmup is None else warmup, spec.period)


def latest_period(panel: DataFrame, period: str = "season") -> DataFrame:
    """Rows of the table-wide newest period (not each entity's last row)."""
    return panel.filter(F.col(period) == panel.select(F.max(period)).scalar())


def eval_flag(frame: DataFrame, panel: DataFrame, period: str = "season") -> DataFrame:
    """``is_eval``: period equals the newest period of the unfiltered panel minus one."""
    newest = panel.select(F.max(period)).scalar()
    return frame.withColumn("is_eval", F.col(period) == newest - 1)


# Frames ------------------------------------------------------------------------------

def feature_columns(frame: DataFrame, spec: PanelSpec, seasons: Column | None = None) -> DataFrame:
    """Every derived feature of a lagged frame, and the baseline for the row's period (see
    :func:`panelcast.operators.baseline.marcel_from_lagged` for ``seasons``)."""
    out = lag_deltas(frame, spec)
    out = age_exposure_features(out, spec)
    out = gap_interactions(out, spec)
    out = team_changed(out, spec)
    if spec.kind == "pitch":
        out = games_change_rate(out)
    return marcel_from_lagged(out, spec, f"marcel_{spec.target}", seasons)


def training_frame(panel: DataFrame, park_index: DataFrame, spec: PanelSpec) -> DataFrame:
    """Supervised frame: lags, features, park factor, baseline and label, *then* eligibility.

    Entities without history stay, with NULL lags and a NULL baseline.
    """
    lagged = lagged_panel(panel, spec)
    framed = park_factor_lookup(feature_columns(lagged, spec, panel_seasons(panel, spec)), park_index, spec)
    framed = framed.withColumn("label", F.col(spec.target))
    return eligible_rows(framed, panel, spec)


def next_period_lags(lagged: DataFrame, cols: list[str], spec: PanelSpec) -> DataFrame:
    """Re-express a lagged row at period M as the lags of target M + 1."""
    shifted = {}
    for c in cols:
        shifted[f"{c}_y3"] = F.col(f"{c}_y2")
        shifted[f"{c}_y2"] = F.col(f"{c}_y1")
        shifted[f"{c}_y1"] = F.col(c)
    shifted["has_y3"] = F.col("has_y2")
    shifted["has_y2"] = F.col("has_y1")
    shifted["has_y1"] = F.lit(True)
    out = lagged.withColumns(shifted)
    return out.withColumn(spec.period, F.col(spec.period) + 1)


def next_period_lagged(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Lag columns for period M + 1, one row per entity present at the newest period M;
    ``team``, ``age`` and the other current values of the row at M are kept as ``*_now``."""
    cols = [c for c in lag_columns(spec) if c in panel.columns]
    newest_period = panel.select(F.max(spec.period)).scalar()
    recent = panel.filter(F.col(spec.period) >= newest_period - 2)
    lagged = calendar_lags(recent, cols, (1, 2), spec.entity, spec.period)
    current = lagged.filter(F.col(spec.period) == newest_period).select(
        spec.entity, spec.name, spec.period, *[F.col(c) for c in cols],
        *[F.col(c).alias(f"{c}_now") for c in (spec.group, spec.age, spec.target)],
        *[F.col(f"{c}_y{k}") for c in cols for k in (1, 2)], "has_y1", "has_y2")
    return next_period_lags(current, cols, spec).drop(*cols)


def scoring_frame(panel: DataFrame, park_index: DataFrame, spec: PanelSpec) -> DataFrame:
    """Feature rows for period M + 1, one per entity present at the newest period M.

    The same feature expressions as :func:`training_frame` (no exposure filter);
    the baseline falls back to the prior mean when it is missing.
    """
    return scoring_features(next_period_lagged(panel, spec), park_index, spec)


def scoring_features(nxt: DataFrame, park_index: DataFrame, spec: PanelSpec) -> DataFrame:
    """:func:`scoring_frame` from the lags of :func:`next_period_lagged`, for those who have stored them."""
    framed = park_factor_lookup(feature_columns(nxt, spec), park_index, spec)
    base = f"marcel_{spec.target}"
    return (framed.withColumn(base, F.coalesce(F.col(base), F.lit(spec.prior_mean)))
            .withColumn("pred_year", F.col(spec.period)))
