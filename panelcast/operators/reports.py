"""Reports over panels and forecasts: rankings, trends, classes, coverage, lookups, audits.

Top-k reports sort by the measure in the preset's direction with the entity key
as the final tie-break and NULLs last; Spark plans them as a per-partition
top-k followed by one small merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions import nan_to_null, round_half_even
from panelcast.functions.columns import sanitize_column_expr
from panelcast.spec import PanelSpec


def ranked(forecasts: DataFrame, spec: PanelSpec, top: int, by: str = "forecast") -> DataFrame:
    """The best ``top`` rows in the preset's direction, with ``rank`` 1..top."""
    order = F.col(by).desc_nulls_last() if spec.higher_is_better else F.col(by).asc_nulls_last()
    best = forecasts.orderBy(order, F.col(spec.entity)).limit(top)
    w = Window.orderBy(order, F.col(spec.entity))
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def rankings(forecasts: DataFrame, spec: PanelSpec, top: int = 20) -> DataFrame:
    """Top forecasts with the rounded change from the last value."""
    best = ranked(forecasts, spec, top)
    delta = round_half_even(F.col("forecast") - F.col("value_last"), spec.digits)
    return best.select("rank", spec.entity, spec.name, "forecast", "value_last", delta.alias("delta"))


def top_divergence(forecasts: DataFrame, spec: PanelSpec, pool: int = 50, top: int = 10) -> DataFrame:
    """Within the best ``pool``, the ``top`` largest |forecast - last value|."""
    best = ranked(forecasts, spec, pool)
    diff = F.abs(F.col("forecast") - F.col("value_last"))
    return (best.select(spec.entity, spec.name, "forecast", "value_last", diff.alias("abs_diff"))
            .orderBy(F.col("abs_diff").desc_nulls_last(), F.col(spec.entity)).limit(top))


def interval_leaderboard(forecasts: DataFrame, intervals: DataFrame, spec: PanelSpec, pool: int = 50,
                         top: int = 30) -> DataFrame:
    """The first ``top`` of the best ``pool`` with a complete interval, and distances to its bounds."""
    best = ranked(forecasts, spec, pool).select(spec.entity, "forecast", "rank")
    joined = best.join(intervals.select(spec.entity, "ci_lo80", "ci_hi80"), spec.entity, "inner")
    kept = joined.filter(F.col("ci_lo80").isNotNull() & F.col("ci_hi80").isNotNull())
    kept = kept.orderBy("rank").limit(top)
    return kept.select(spec.entity, "forecast", "ci_lo80", "ci_hi80",
                       F.greatest(F.col("forecast") - F.col("ci_lo80"), F.lit(0.0)).alias("down"),
                       F.greatest(F.col("ci_hi80") - F.col("forecast"), F.lit(0.0)).alias("up"))


def trend(panel: DataFrame, changes: dict[str, str], gaps: dict[str, tuple[str, str]],
          entity: str = "playerid", period: str = "season") -> DataFrame:
    """Change from the previous row (gaps skipped) plus same-row gaps a - b."""
    w = Window.partitionBy(entity).orderBy(period)
    cols = {out: F.col(c) - F.lag(F.col(c), 1).over(w) for out, c in changes.items()}
    cols.update({out: F.col(a) - F.col(b) for out, (a, b) in gaps.items()})
    return panel.withColumns(cols)


def mix_class(panel: DataFrame) -> DataFrame:
    """diverse (n >= 5 and entropy > 1.2), specialist (n <= 3 and primary usage > 0.6), else balanced."""
    n, ent, prim = F.col("n_pitch_types"), F.col("usage_entropy"), F.col("primary_usage")
    cls = (F.when((n >= 5) & (ent > 1.2), F.lit("diverse"))
           .when((n <= 3) & (prim > 0.6), F.lit("specialist"))
           .otherwise(F.lit("balanced")))
    return (panel.filter(n.isNotNull())
            .select("playerid", "player", "season", "n_pitch_types", "usage_entropy", "primary_usage",
                    cls.alias("mix_class"))
            .orderBy(F.col("usage_entropy").desc_nulls_last(), "playerid"))


def context_class(park_index: DataFrame) -> DataFrame:
    """hitter_park above 105, pitcher_park below 95, neutral otherwise (NULL included)."""
    pf = nan_to_null("pf_5yr")
    cls = (F.when(pf > 105, F.lit("hitter_park")).when(pf < 95, F.lit("pitcher_park"))
           .otherwise(F.lit("neutral")))
    return (park_index.select("team", "season", "venue", pf.alias("pf_5yr"), cls.alias("park_type"))
            .orderBy("season", F.col("pf_5yr").desc_nulls_last(), "team"))


def coverage(panel: DataFrame, measures: dict[str, str], entity: str = "playerid",
             period: str = "season", exposure: str = "pa") -> DataFrame:
    """Per period: entities, mean exposure, and entities having each optional measure.

    The panel has one row per (entity, period), so plain counts are distinct counts
    and no distinct-aggregate expansion is needed.
    """
    aggs = [F.count(F.col(entity)).alias("players"), F.avg(exposure).alias(f"mean_{exposure}")]
    aggs += [F.count(F.when(F.col(c).isNotNull(), F.col(entity))).alias(out) for out, c in measures.items()]
    return panel.groupBy(period).agg(*aggs).orderBy(period)


def entity_lookup(candidates: DataFrame, patterns: list[str], entity: str = "playerid",
                  name: str = "player") -> DataFrame:
    """Per pattern, the candidate with the smallest key whose lower-cased name matches it.

    One pass over the candidates with one aggregate per pattern; a pattern without a match
    gives no row.
    """
    low, row = F.lower(F.col(name)), F.struct(entity, *[c for c in candidates.columns if c != entity])
    distinct = list(dict.fromkeys(patterns))
    found = candidates.agg(*[
        F.min_by(row, F.when(low.rlike(f"(?i){p}"), F.col(entity))).alias(f"p{i}") for i, p in enumerate(distinct)])
    each = F.array(*[F.struct(F.lit(p).alias("pattern"), F.col(f"p{i}").alias("best")) for i, p in enumerate(distinct)])
    return found.select(F.inline(each)).filter(F.col("best").isNotNull()).select("pattern", "best.*")


def nan_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and double column: rows, NaN values and NULL values (one pass per table)."""
    parts = []
    for table, df in tables.items():
        doubles = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
        if not doubles:
            continue
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(doubles):
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"_n{i}"))
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_z{i}"))
        stacked = ", ".join(f"'{c}', _n{i}, _z{i}" for i, c in enumerate(doubles))
        parts.append(df.agg(*aggs).select(
            F.lit(table).alias("table_name"), F.col("_rows").alias("rows"),
            F.expr(f"stack({len(doubles)}, {stacked}) as (column_name, nan_count, null_count)")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", "rows", "nan_count", "null_count")


def column_names(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, source_column) for every column of every table, from their schemas."""
    rows = [(t, c) for t, df in tables.items() for c in df.columns]
    return spark.createDataFrame(rows, "table_name string, source_column string")


def sanitize_report(names: DataFrame) -> DataFrame:
    return names.withColumn("clean_column", sanitize_column_expr("source_column"))


def crosswalk(board_keys: DataFrame, track_keys: DataFrame) -> DataFrame:
    """Board id x tracking id pairs sharing a normalised name and at least one season.

    Inputs carry distinct (board, id, player, season).  ``player`` is the name shared in the
    latest season; ``ambiguous`` marks a pair whose name maps to several ids on either side in
    some shared season.
    """
    keys = ["board", "player", "season"]
    same_name = Window.partitionBy(*keys)
    board = board_keys.withColumn("_nb", F.count(F.lit(1)).over(same_name))
    track = track_keys.withColumn("_nt", F.count(F.lit(1)).over(same_name))
    return (board.join(track, keys).groupBy("board", "playerid", "player_id")
            .agg(F.max_by("player", "season").alias("player"), F.count(F.lit(1)).alias("seasons"),
                 F.bool_or((F.col("_nb") > 1) | (F.col("_nt") > 1)).alias("ambiguous")))
