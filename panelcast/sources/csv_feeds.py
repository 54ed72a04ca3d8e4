"""Tracking feeds as the provider delivers them: one CSV file with a header per feed and year."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.sinks import children
from panelcast.sources.tracking import FEEDS

# A delivery without these is complete; without one of the others it is an error.
OPTIONAL_FEEDS = {"sprint_speed", "bat_tracking", "pitch_mix"}

TEXT = ["name", "last_name", "first_name", "role", "team", "pitch_type"]
NUMBERS = ["avg_hit_speed", "est_woba", "sprint_speed", "avg_bat_speed", "pitch_usage"]


def _read_year(spark: SparkSession, path: str, feed: str, season: int) -> DataFrame:
    """One file's rows; columns are found by their names, whatever their order.  NaN, empty
    text and text in a number column are missing values."""
    raw = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"')
    column = {c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c in raw.columns}
    missing = F.lit(None).cast("string")
    return raw.select(
        F.lit(feed).alias("feed"), column["player_id"].try_cast("bigint").alias("player_id"), F.lit(season).alias("season"),
        *[column.get(c, missing).alias(c) for c in TEXT],
        *[F.nanvl(column.get(c, missing).try_cast("double"), F.lit(None).cast("double")).alias(c) for c in NUMBERS])


def read_csv_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of ``folder/<feed>/<year>.csv`` with the feed's name and the season of the file.

    Years without a file are skipped, and so are optional feeds that are absent.
    """
    parts = []
    for feed in FEEDS:
        years = [(int(m[1]), path) for path in children(spark, f"{folder}/{feed}") if (m := re.search(r"/(\d{4})\.csv$", path))]
        if not years and feed not in OPTIONAL_FEEDS:
            raise FileNotFoundError(f"no yearly files of the {feed} feed in {folder}")
        parts += [_read_year(spark, path, feed, year) for year, path in sorted(years)]
    return reduce(DataFrame.unionByName, parts)
