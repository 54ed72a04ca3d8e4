"""How far the distribution of each measure has moved from earlier periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import round_half_even
from panelcast.session import run_folder


def feature_drift(panel: DataFrame, features: list[str], period: str = "season", digits: int = 6) -> DataFrame:
    """Per period and feature, the largest distance between the distribution functions of that
    period's values and of all earlier periods' (the two-sample Kolmogorov-Smirnov statistic).

    Columns: period, feature, n_new and n_old (values), missing_new and missing_old (shares of
    rows without one), ks.  ``ks`` is NULL if a side has no values.  The first period has nothing
    before it and gets no rows, nor do rows without a period.  Values are compared at ``digits``
    decimals.

    The distances are exact.  Equal values are counted first; the distinct ones are then sorted
    across all tasks and added up within each, so no task has to hold a whole feature.
    """
    spark = panel.sparkSession
    values = panel.where(F.col(period).isNotNull()).select(F.col(period).alias("period"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), (round_half_even(F.col(c).cast("double"), digits) + 0.0).alias("value"))
        for c in features])).alias("x")).select("period", "x.*")
    path = run_folder(spark, "value_counts")
    values.groupBy("period", "feature", "value").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)

    periods = sorted(r[0] for r in counts.select("period").distinct().collect())
    before = Window.partitionBy("feature").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("period", "feature").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_new"))
    sizes = (sizes.withColumns({"n_old": F.sum("n_new").over(before), "rows_old": F.sum("rows").over(before)})
             .where(F.col("rows_old").isNotNull())
             .select("period", "feature", "n_new", "n_old", (1 - F.col("n_new") / F.col("rows")).alias("missing_new"),
                     (1 - F.col("n_old") / F.col("rows_old")).alias("missing_old")))

    if len(periods) < 2:
        return sizes.withColumn("ks", F.lit(None).cast("double")).withColumnRenamed("period", period)

    upto = [f"upto_{i}" for i in range(len(periods))]  # values in the first i + 1 periods
    path = run_folder(spark, "sorted_values")
    (counts.where("value IS NOT NULL").groupBy("feature", "value")
     .agg(*[F.sum(F.when(F.col("period") <= p, F.col("n")).otherwise(0)).alias(c) for p, c in zip(periods, upto)])
     .repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).write.parquet(path))
    points = spark.read.parquet(path)
    parts = points.groupBy("feature", "part").agg(*[F.sum(c).alias(c) for c in upto])
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("feature")
    parts = parts.select("feature", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in upto],
                         *[F.sum(c).over(every).alias(f"{c}_all") for c in upto])
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    sums = points.select("feature", "part", *[F.sum(c).over(so_far).alias(c) for c in upto]).join(parts, ["feature", "part"])

    def distance(old: str, both: str):
        reached = {c: F.col(c) + F.col(f"{c}_before") for c in (old, both)}
        new = F.try_divide(reached[both] - reached[old], F.col(f"{both}_all") - F.col(f"{old}_all"))
        return F.max(F.abs(new - F.try_divide(reached[old], F.col(f"{old}_all"))))

    kind = panel.schema[period].dataType
    widest = sums.groupBy("feature").agg(*[distance(upto[i - 1], upto[i]).alias(f"ks_{i}") for i in range(1, len(periods))])
    by_period = widest.select("feature", F.explode(F.array(*[
        F.struct(F.lit(periods[i]).cast(kind).alias("period"), F.col(f"ks_{i}").alias("ks")) for i in range(1, len(periods))
    ])).alias("x")).select("feature", "x.*")
    return sizes.join(by_period, ["period", "feature"], "left").withColumnRenamed("period", period)
