"""Lag operators over an entity x period panel.

Calendar lags look at exactly ``period - k`` and leave a gap as NULL; row lags
take the k-th earlier row whatever the gap.  Both are single window passes
partitioned by entity, so the work per partition is bounded by the number of
periods one entity has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar_lags(panel: DataFrame, cols: list[str], lags: tuple[int, ...] = (1, 2, 3),
                  entity: str = "playerid", period: str = "season") -> DataFrame:
    """Add ``{c}_y{k}`` (value at exactly period - k) and ``has_y{k}`` (that row exists).

    Each lag is ``first(struct)`` over a one-period range frame; a row that
    exists with NULL fields still gives a non-NULL struct, so presence and
    value stay distinct.  All lags share one partitioning and ordering, so they
    plan as one shuffle, one sort and one Window operator.
    """
    w = Window.partitionBy(entity).orderBy(period)
    row = F.struct(*[F.col(c) for c in cols])
    out = panel
    for k in lags:
        out = out.withColumn(f"_lag{k}", F.first(row, ignorenulls=True).over(w.rangeBetween(-k, -k)))
    for k in lags:
        out = out.withColumns({**{f"{c}_y{k}": F.col(f"_lag{k}.{c}") for c in cols},
                               f"has_y{k}": F.col(f"_lag{k}").isNotNull()})
    return out.drop(*[f"_lag{k}" for k in lags])


def row_lags(panel: DataFrame, cols_by_lag: dict[int, list[str]], entity: str = "playerid",
             period: str = "season", suffix: str = "_lag{k}") -> DataFrame:
    """Add the k-th previous row's columns, gaps skipped (``lag(c, k)`` over the entity)."""
    w = Window.partitionBy(entity).orderBy(period)
    cols = {}
    for k, names in cols_by_lag.items():
        for c in names:
            cols[c + suffix.format(k=k)] = F.lag(F.col(c), k).over(w)
    return panel.withColumns(cols)
