"""Late-revision handling: merging board arrivals into a persistent player-season table.

The persistent table is a log of distinct (board, playerid, season, fetched_at)
arrivals.  A merge appends only arrivals the log lacks, so merging the same
rows twice, or batches in any order, gives the same log; the current state is
an aggregate over it.  A merge that stops part-way leaves the log as it was
(the append commits as one job) and can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.sinks import path_exists

KEYS = ["board", "playerid", "season"]
LOG_COLUMNS = [*KEYS, "fetched_at", "target"]


def merge_arrivals(spark: SparkSession, arrivals: DataFrame, log_path: str) -> None:
    """Append the arrivals not yet in the log at ``log_path`` (idempotent)."""
    fresh = arrivals.select(*LOG_COLUMNS).dropDuplicates([*KEYS, "fetched_at"])
    if path_exists(spark, log_path):
        known = spark.read.parquet(log_path).select(*KEYS, "fetched_at")
        fresh = fresh.join(known, [*KEYS, "fetched_at"], "left_anti")
    fresh.write.mode("append").parquet(log_path)


def current_state(log: DataFrame) -> DataFrame:
    """Per key: the latest arrival's target and time, and the number of distinct arrivals
    (the log holds each arrival once, so a plain count is the distinct count)."""
    return (log.groupBy(*KEYS)
            .agg(F.max_by(F.struct("target", "fetched_at"), F.col("fetched_at")).alias("_l"),
                 F.count(F.lit(1)).alias("revisions"))
            .select(*KEYS, F.col("_l.target").alias("target"), F.col("_l.fetched_at").alias("fetched_at"),
                    "revisions"))
