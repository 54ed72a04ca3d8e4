"""Locating and reading the landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed tables this library reads: two leaderboards, five tracking feeds,
# the park-factor dimension and the two spring snapshot tables.
LANDED_TABLES = [
    "bat_board",
    "pitch_board",
    "exit_velo",
    "expected_stats",
    "sprint_speed",
    "bat_tracking",
    "pitch_mix",
    "park_index",
    "spring_bat",
    "spring_pit",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table as a DataFrame (Parquet, schema from the file footer)."""
    return spark.read.parquet(table_path(root, name))


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
