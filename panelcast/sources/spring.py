"""Spring-training snapshots: the latest in-progress line per player.

The snapshot tables are cumulative; the newest ``snapshot_date`` holds the
current state.  Tiny samples (under 5 plate appearances or 2 innings) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import clean_name, innings_to_decimal, nan_to_null

SPRING_BAT_COLUMNS = ["snapshot_date", "player", "team", "age", "pa", "woba", "xwoba", "k_pct", "bb_pct"]
SPRING_PIT_COLUMNS = ["snapshot_date", "player", "team", "age", "ip", "era", "xfip", "fip", "k_pct",
                      "bb_pct", "vfa_pi"]
SPRING_MIN_PA = 5
SPRING_MIN_IP = 2


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Rows of the table-wide latest ``snapshot_date`` (a scalar subquery Catalyst runs first)."""
    newest = df.select(F.max("snapshot_date")).scalar()
    return df.filter(F.col("snapshot_date") == newest)


def _select(df: DataFrame, cols: list[str]) -> DataFrame:
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    out = []
    for c in cols:
        if c == "player":
            out.append(clean_name("name").alias("player"))
        elif c in doubles:
            out.append(nan_to_null(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def spring_batting(raw: DataFrame, min_pa: int = SPRING_MIN_PA) -> DataFrame:
    """Latest batting snapshot, ``pa >= min_pa``; rows are not merged across namesakes."""
    return _select(latest_snapshot(raw).filter(F.col("pa") >= min_pa), SPRING_BAT_COLUMNS)


def spring_pitching(raw: DataFrame, min_ip: float = SPRING_MIN_IP) -> DataFrame:
    """Latest pitching snapshot with innings as decimals, ``ip >= min_ip``."""
    latest = latest_snapshot(raw).withColumn("ip", innings_to_decimal("ip"))
    return _select(latest.filter(F.col("ip") >= min_ip), SPRING_PIT_COLUMNS)
