"""Panel assembly: the board joined with its tracking satellites on (player, season).

The tracking provider's ids do not match the board's, so the feeds link by
normalised name and season.  Satellites are first reduced to one row per
(player, season) -- the smallest ``player_id`` -- so that a base row never
multiplies.  The nesting of the left joins is part of the semantics: every
satellite value is NULL when the player-season has no exit-velocity row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PANEL_KEYS = ["player", "season"]

BAT_EXIT_VELO = ["avg_hit_speed", "avg_hit_angle", "brl_percent", "ev95percent", "anglesweetspotpercent"]
PITCH_EXIT_VELO = ["avg_hit_speed", "avg_hit_angle", "brl_percent", "ev95percent"]
BAT_EXPECTED = ["est_ba", "est_slg", "est_woba"]
PITCH_EXPECTED = ["est_ba", "est_slg", "est_woba", "est_era"]
SPRINT = ["sprint_speed"]
BAT_TRACKING = ["avg_bat_speed", "swing_length", "squared_up_rate", "blast_rate", "fast_swing_rate",
                "swords_rate"]
MIX_PROFILE = ["n_pitch_types", "primary_usage", "best_whiff", "avg_whiff_weighted", "best_rv100",
               "usage_entropy"]


def one_per_key(df: DataFrame, cols: list[str], keys: list[str] = PANEL_KEYS,
                tie: str = "player_id") -> DataFrame:
    """One row per key with the given columns, taken from the row with the smallest ``tie``."""
    picked = (df.filter(F.col("player").isNotNull())
              .groupBy(*keys)
              .agg(F.min_by(F.struct(*cols), F.col(tie)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def role_rows(df: DataFrame, role: str) -> DataFrame:
    return df.filter(F.col("role") == role)


def batter_satellites(exit_velo: DataFrame, expected: DataFrame, sprint: DataFrame,
                      tracking: DataFrame | None) -> DataFrame:
    """exit velocity LEFT JOIN expected LEFT JOIN sprint LEFT JOIN bat tracking."""
    sat = one_per_key(role_rows(exit_velo, "batter"), BAT_EXIT_VELO)
    sat = sat.join(one_per_key(role_rows(expected, "batter"), BAT_EXPECTED), PANEL_KEYS, "left")
    sat = sat.join(one_per_key(sprint, SPRINT), PANEL_KEYS, "left")
    if tracking is not None:
        sat = sat.join(one_per_key(tracking, BAT_TRACKING), PANEL_KEYS, "left")
    else:
        sat = sat.select("*", *[F.lit(None).cast("double").alias(c) for c in BAT_TRACKING])
    return sat


def batter_panel(board: DataFrame, exit_velo: DataFrame, expected: DataFrame, sprint: DataFrame,
                 tracking: DataFrame | None = None) -> DataFrame:
    """Batter x season panel: clean board LEFT JOIN (nested satellites) on (player, season)."""
    sat = batter_satellites(exit_velo, expected, sprint, tracking)
    return board.join(sat, PANEL_KEYS, "left")


def mix_profile(pitch_mix: DataFrame) -> DataFrame:
    """Arsenal summary per (player_id, season) from cleaned pitch-mix rows.

    With u the usage as given: count, max u, max whiff, usage-weighted whiff (pitches
    without a whiff value count as 0; NULL unless usage sums above 0), min run value per 100, and usage entropy -sum u*log2(clip(u, 1e-10, 1)).  Usage is kept in the
    feed's unit, so percentages above 1 contribute 0 to the entropy.
    """
    u = F.col("pitch_usage")
    whiff = F.col("whiff_percent")
    clipped = F.least(F.greatest(u, F.lit(1e-10)), F.lit(1.0))
    return (pitch_mix.groupBy("player_id", "season")
            .agg(F.count(F.lit(1)).alias("n_pitch_types"),
                 F.max(u).alias("primary_usage"),
                 F.max(whiff).alias("best_whiff"),
                 F.when(F.sum(u) > 0, F.coalesce(F.sum(u * whiff), F.lit(0.0)) / F.sum(u)).alias("avg_whiff_weighted"),
                 F.min("run_value_per_100").alias("best_rv100"),
                 (-F.sum(u * F.log2(clipped))).alias("usage_entropy")))


def mix_profile_by_name(pitch_mix: DataFrame) -> DataFrame:
    """The arsenal profile keyed by (player, season) with the tracking id kept for tie-breaks."""
    names = pitch_mix.groupBy("player_id", "season").agg(F.min("player").alias("player"))
    return mix_profile(pitch_mix).join(names, ["player_id", "season"])


def pitcher_panel(board: DataFrame, exit_velo: DataFrame, expected: DataFrame,
                  pitch_mix: DataFrame | None = None) -> DataFrame:
    """Pitcher x season panel: board LEFT JOIN (exit velocity LEFT JOIN expected LEFT JOIN profile)."""
    sat = one_per_key(role_rows(exit_velo, "pitcher"), PITCH_EXIT_VELO)
    sat = sat.join(one_per_key(role_rows(expected, "pitcher"), PITCH_EXPECTED), PANEL_KEYS, "left")
    if pitch_mix is not None:
        sat = sat.join(one_per_key(mix_profile_by_name(pitch_mix), MIX_PROFILE), PANEL_KEYS, "left")
    else:
        sat = sat.select("*", *[F.lit(None).cast("double").alias(c) for c in MIX_PROFILE])
    return board.join(sat, PANEL_KEYS, "left")
