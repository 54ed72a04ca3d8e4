"""Following cumulative spring snapshots (batting or pitching) as they arrive.

The snapshot files are read as a stream.  A stateful aggregation keeps, per
(player, team), the line with the latest snapshot date (ties: larger exposure,
then larger value) and the set of dates seen; the set is bounded by the number of
snapshot dates.  Each micro-batch's updated keys are merged into a versioned
result table: batch ``b`` writes version ``b`` from version ``b - 1`` plus its
updates, so replaying a batch after a restart rewrites the same version and
nothing is counted twice.  Progress and state live in the checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions import clean_name, innings_to_decimal, nan_to_null
from panelcast.sources.sinks import current_version, is_file, versions

KEYS = ["player", "team"]


@dataclass(frozen=True)
class SnapshotLine:
    """The cumulative line kept per player: an exposure (tie-breaker) and a value."""

    exposure: str
    exposure_type: str
    value: str

    def exposure_column(self) -> Column:
        if self.exposure == "ip":
            return innings_to_decimal("ip")
        return F.col(self.exposure)

    @property
    def output(self) -> list[str]:
        return [*KEYS, "snapshot_date", self.exposure, self.value, "snapshots"]

    @property
    def schema(self) -> str:
        return (f"player string, team string, snapshot_date date, {self.exposure} {self.exposure_type}, "
                f"{self.value} double, snapshots bigint")


# Batting: plate appearances and wOBA; pitching: innings as true decimals and xFIP.
BATTING = SnapshotLine("pa", "bigint", "woba")
PITCHING = SnapshotLine("ip", "double", "xfip")


def leaders(stream: DataFrame, line: SnapshotLine = BATTING) -> DataFrame:
    """Per (player, team): the latest line and the number of distinct snapshot dates."""
    e, v = line.exposure, line.value
    rows = stream.select(clean_name("name").alias("player"), "team", "snapshot_date",
                         line.exposure_column().alias(e), nan_to_null(v).alias(v))
    agg = rows.groupBy(*KEYS).agg(F.max(F.struct("snapshot_date", e, v)).alias("latest"),
                                  F.collect_set("snapshot_date").alias("dates"))
    return agg.select(*KEYS, "latest.snapshot_date", f"latest.{e}", f"latest.{v}",
                      F.size("dates").cast("bigint").alias("snapshots"))


def latest_table(spark: SparkSession, sink: str, line: SnapshotLine = BATTING) -> DataFrame:
    table = current_version(spark, sink)
    return spark.createDataFrame([], line.schema) if table is None else table


def _merge_into(sink: str, line: SnapshotLine):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [path for v, path in versions(spark, sink) if v < batch_id]
        updates = batch.select(*line.output)
        if earlier:
            kept = spark.read.parquet(earlier[-1]).join(updates.select(*KEYS), KEYS, "left_anti")
            updates = kept.unionByName(updates)
        updates.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/v={batch_id:012d}")
    return merge


def start(spark: SparkSession, source: str, checkpoint: str, sink: str,
          max_files_per_trigger: int | None = None, line: SnapshotLine = BATTING) -> StreamingQuery:
    """Process every snapshot file available at ``source``, a Parquet file or a folder of them,
    into ``sink``, then stop."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if is_file(spark, source):  # a stream reads folders: take this file of its own
        source, name = source.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (leaders(reader.parquet(source), line).writeStream.outputMode("update")
             .foreachBatch(_merge_into(sink, line))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    return query


def run(spark: SparkSession, source: str, checkpoint: str, sink: str,
        line: SnapshotLine = BATTING) -> DataFrame:
    """Run the stream to the end of the available input and return the current result."""
    query = start(spark, source, checkpoint, sink, line=line)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return latest_table(spark, sink, line)
