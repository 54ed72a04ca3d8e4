"""Tracking-feed ingest: one player naming, one season column, thresholds, no repeats.

The tracking provider keys players by ``player_id`` and spells names either as
one 'Last, First' column or as separate ``last_name`` / ``first_name`` columns.
Every feed is brought to a 'First Last' ``player`` (trimmed, NFC) and ``season``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import first_last, last_first_to_first_last, nan_to_null, nfc, strip_ws
from panelcast.sources.sinks import land_partitions

# The five tracking feeds and the thresholds the provider applies before publishing.
FEEDS = ["exit_velo", "expected_stats", "sprint_speed", "bat_tracking", "pitch_mix"]
EXIT_VELO_MIN_ATTEMPTS = 50
EXPECTED_MIN_PA = 50
PITCH_MIX_MIN_PA = 25
BAT_TRACKING_FIRST_SEASON = 2024

# Feeds without a role column carry one role only.
FEED_ROLE = {"sprint_speed": "batter", "bat_tracking": "batter", "pitch_mix": "pitcher"}


def tracking_name(df: DataFrame) -> DataFrame:
    """Add ``player`` from whichever name layout the feed has."""
    if "name" in df.columns:
        raw = last_first_to_first_last(F.col("name"))
    else:
        raw = first_last(F.col("first_name"), F.col("last_name"))
    return df.withColumn("player", nfc(strip_ws(raw)))


def raw_name(df: DataFrame):
    """The name as the feed spells it: the single column, or 'last, first' from two columns."""
    if "name" in df.columns:
        return F.col("name")
    return F.concat_ws(", ", F.col("last_name"), F.col("first_name"))


def _nan_clean(df: DataFrame) -> DataFrame:
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def clean_feed(raw: DataFrame, feed: str, dedupe: bool = True) -> DataFrame:
    """Distinct source rows of one feed, its threshold applied, with ``player`` and ``season``.

    ``dedupe=False`` skips the distinct (and its shuffle) for callers that pick one row per
    key anyway, where an exact repeat cannot change the pick.
    """
    df = raw.distinct() if dedupe else raw
    if feed == "exit_velo":
        df = df.filter(F.col("attempts") >= EXIT_VELO_MIN_ATTEMPTS)
    elif feed == "expected_stats":
        df = df.filter(F.col("pa") >= EXPECTED_MIN_PA)
    elif feed == "bat_tracking":
        df = df.filter(F.col("year") >= BAT_TRACKING_FIRST_SEASON)
    elif feed == "pitch_mix":
        df = df.filter((F.col("pa") >= PITCH_MIX_MIN_PA) & F.col("player_id").isNotNull()
                       & F.col("year").isNotNull())
    df = tracking_name(_nan_clean(df)).withColumn("season", F.col("year").cast("int"))
    if "role" not in df.columns:
        df = df.withColumn("role", F.lit(FEED_ROLE[feed]))
    return df


def feed_audit(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Long audit of kept rows: one row per feed and kept source row."""
    parts = []
    for feed in FEEDS:
        df = cleaned[feed]
        role = F.col("role") if feed in ("exit_velo", "expected_stats") else F.lit(None).cast("string")
        ptype = F.col("pitch_type") if feed == "pitch_mix" else F.lit(None).cast("string")
        parts.append(df.select(F.lit(feed).alias("feed"), F.col("player_id").cast("bigint"),
                               F.col("season"), F.col("player"), role.alias("role"),
                               ptype.alias("pitch_type")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def name_map(raw_feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per feed and distinct (player_id, raw name) with its normalised 'First Last'."""
    parts = []
    for feed in FEEDS:
        df = raw_feeds[feed]
        parts.append(tracking_name(df).select(F.lit(feed).alias("feed"),
                                              F.col("player_id").cast("bigint"),
                                              raw_name(df).alias("raw_name"), "player"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def land_feeds(cleaned: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Replace the seasons that each cleaned feed brings in its table under ``root``, all feeds at once."""
    with ThreadPoolExecutor(len(cleaned)) as pool:
        tables = pool.map(lambda feed: land_partitions(cleaned[feed].drop("year"), f"{root}/{feed}"), cleaned)
        return dict(zip(cleaned, tables))
