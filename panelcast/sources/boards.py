"""Leaderboard ingest: one clean row per player-season from the raw yearly boards.

The boards arrive with exact repeats and late revisions (same player and season,
a later ``fetched_at``).  Per (playerid, season) only the latest fetch counts;
the feed's playing-time threshold is then applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panelcast.functions import clean_name, innings_to_decimal, nan_to_null, strip_ws
from panelcast.sources.sinks import land_partitions

BAT_COLUMNS = ["playerid", "season", "player", "team", "age", "pa", "g", "woba", "xwoba", "k_pct",
               "bb_pct", "iso", "babip", "obp", "slg", "swstr_pct", "hardhit_pct", "contact_pct",
               "o_swing_pct", "max_ev"]

PITCH_COLUMNS = ["playerid", "season", "player", "team", "age", "g", "ip", "xfip", "fip", "era",
                 "k_pct", "bb_pct", "hr_per_9", "whip", "babip", "lob_pct", "swstr_pct",
                 "k_minus_bb_pct", "csw_pct", "hardhit_pct", "stuff_plus", "location_plus",
                 "pitching_plus"]

# Feed thresholds: batters need 50 plate appearances, pitchers 30 innings.
BAT_MIN_PA = 50
PITCH_MIN_IP = 30


def latest_fetch(df: DataFrame, keys: list[str], order_col: str = "fetched_at") -> DataFrame:
    """One row per key: the row with the largest ``order_col``.

    A grouped ``max_by`` combines map-side, so repeats and old revisions are
    dropped before the shuffle rather than after it.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order_col)).alias("_row"))
    return picked.select(*keys, "_row.*")


def _clean_measures(df: DataFrame, keep: list[str]) -> DataFrame:
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    cols = []
    for c in keep:
        if c == "player":
            cols.append(clean_name("name").alias("player"))
        elif c == "team":
            cols.append(strip_ws("team").alias("team"))
        elif c in doubles:
            cols.append(nan_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def clean_batting_board(raw: DataFrame, min_pa: float = BAT_MIN_PA) -> DataFrame:
    """Latest revision per (playerid, season), ``pa >= min_pa``, NFC player name, NaN as NULL."""
    latest = latest_fetch(raw, ["playerid", "season"])
    kept = latest.filter(F.col("pa") >= min_pa)
    return _clean_measures(kept, BAT_COLUMNS)


def clean_pitching_board(raw: DataFrame, min_ip: float = PITCH_MIN_IP) -> DataFrame:
    """Latest revision per (playerid, season), innings as decimals, ``ip >= min_ip``."""
    latest = latest_fetch(raw, ["playerid", "season"])
    latest = latest.withColumn("ip", innings_to_decimal("ip"))
    kept = latest.filter(F.col("ip") >= min_ip)
    return _clean_measures(kept, PITCH_COLUMNS)


@dataclass
class LandingReport:
    rows_read: int
    repeats_dropped: int
    below_threshold: int
    rows_written: int


def land_board(raw: DataFrame, kind: str, path: str) -> tuple[DataFrame, LandingReport]:
    """Clean a raw board and replace the seasons it brings in the table at ``path``; returns the
    whole table and the counts.

    These are gathered with observations during the single write job.
    """
    read_obs, dedup_obs, kept_obs = Observation("read"), Observation("dedup"), Observation("kept")
    observed = raw.observe(read_obs, F.count(F.lit(1)).alias("n"))
    latest = latest_fetch(observed, ["playerid", "season"]).observe(dedup_obs, F.count(F.lit(1)).alias("n"))
    if kind == "bat":
        kept = latest.filter(F.col("pa") >= BAT_MIN_PA)
        cols = BAT_COLUMNS
    else:
        latest = latest.withColumn("ip", innings_to_decimal("ip"))
        kept = latest.filter(F.col("ip") >= PITCH_MIN_IP)
        cols = PITCH_COLUMNS
    out = _clean_measures(kept, cols).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    landed = land_partitions(out, path)
    n_read, n_dedup, n_kept = read_obs.get["n"], dedup_obs.get["n"], kept_obs.get["n"]
    return landed, LandingReport(n_read, n_read - n_dedup, n_dedup - n_kept, n_kept)
