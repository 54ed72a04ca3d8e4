"""Error reports comparing a forecast with a benchmark (by default the last value).

All reports are grouped aggregates; the yearly table is tiny (one row per period)
and later reports (eras, wins) aggregate it further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import round_half_even
from panelcast.spec import PanelSpec

# Two-sided 80% interval of a normal: the 10th and 90th percentiles are mean -/+ z * sigma.
Z80 = 1.2815515655


def evaluation_rows(frame: DataFrame, spec: PanelSpec, baseline: str | None = None) -> DataFrame:
    """Rows with enough exposure, an actual value and a baseline; ``last`` is the value at t-1."""
    baseline = baseline or f"marcel_{spec.target}"
    return (frame.filter((F.col(spec.exposure) >= spec.min_exposure)
                         & F.col(spec.target).isNotNull() & F.col(baseline).isNotNull())
            .select(spec.entity, spec.name, spec.period,
                    F.col(spec.target).alias("actual"),
                    F.col(baseline).alias("pred"),
                    F.col(f"{spec.target}_y1").alias("last")))


def yearly_mae(rows: DataFrame, period: str = "season", pred: str = "pred", bench: str = "last") -> DataFrame:
    """Per period: n, model MAE, benchmark MAE (4 digits), strict win, improvement (1 digit).

    The win flag and the improvement use the unrounded errors.
    """
    ml = F.avg(F.abs(F.col("actual") - F.col(pred)))
    mk = F.avg(F.abs(F.col("actual") - F.col(bench)))
    agg = rows.groupBy(F.col(period).alias("year")).agg(F.count(F.lit(1)).alias("n_players"),
                                                        ml.alias("_ml"), mk.alias("_mk"))
    return agg.select(
        F.col("year").cast("int").alias("year"), "n_players",
        round_half_even("_ml", 4).alias("ml_mae"), round_half_even("_mk", 4).alias("marcel_mae"),
        (F.col("_ml") < F.col("_mk")).alias("ml_wins"),
        round_half_even(F.try_divide(F.lit(100.0) * (F.col("_mk") - F.col("_ml")), F.col("_mk")), 1)
        .alias("improvement_pct"))


def era_split(yearly: DataFrame, cut: int) -> DataFrame:
    """Two eras split at ``cut``: years, total n, n-weighted rounded MAEs, all-won, improvement.

    An era without years gives no row.
    """
    era = F.when(F.col("year") < cut, F.lit(f"pre_{cut}")).otherwise(F.lit(f"post_{cut}"))
    n = F.col("n_players")
    agg = yearly.groupBy(era.alias("era")).agg(
        F.sort_array(F.collect_list(F.col("year").cast("int"))).alias("years"),
        F.sum(n).alias("n_players_total"),
        F.try_divide(F.sum(n * F.col("ml_mae")), F.sum(n)).alias("_ml"),
        F.try_divide(F.sum(n * F.col("marcel_mae")), F.sum(n)).alias("_mk"),
        F.bool_and(F.coalesce(F.col("ml_wins"), F.lit(False))).alias("ml_wins_all_years"))
    return agg.select(
        "era", "years", "n_players_total",
        round_half_even("_ml", 4).alias("ml_mae_weighted"),
        round_half_even("_mk", 4).alias("marcel_mae_weighted"),
        "ml_wins_all_years",
        round_half_even(F.try_divide(F.lit(100.0) * (F.col("_mk") - F.col("_ml")), F.col("_mk")), 1)
        .alias("improvement_pct"))


def win_summary(yearly: DataFrame) -> DataFrame:
    """Total periods, periods won, and whether every period was won."""
    return yearly.agg(F.count(F.lit(1)).alias("total_years"),
                      F.count_if(F.col("ml_wins")).alias("years_won")).select(
        "total_years", "years_won", (F.col("total_years") == F.col("years_won")).alias("all_won"))


def pooled_mae(frame: DataFrame, spec: PanelSpec, baseline: str) -> DataFrame:
    """Pooled baseline MAE over all rows; a missing baseline counts as the prior mean."""
    err = F.abs(F.col(spec.target) - F.coalesce(F.col(baseline), F.lit(spec.prior_mean)))
    return frame.agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("baseline_mae"))


def error_outliers(rows: DataFrame, top: int = 30, entity: str = "playerid", period: str = "season",
                   name: str = "player") -> DataFrame:
    """The ``top`` largest model misses with the benchmark's error beside them (4 digits).

    Errors are actual - prediction.  ``ml_worse_than_marcel`` compares unrounded
    absolute errors and is false without a benchmark value.
    """
    ml_err = F.col("actual") - F.col("pred")
    mk_err = F.col("actual") - F.col("last")
    worse = F.coalesce(F.abs(ml_err) > F.abs(mk_err), F.lit(False))
    r = round_half_even
    out = rows.select(
        entity, name, period,
        r("actual", 4).alias("actual"), r("pred", 4).alias("ml_pred"), r("last", 4).alias("marcel_pred"),
        r(ml_err, 4).alias("ml_error"), r(F.abs(ml_err), 4).alias("ml_abs_error"),
        r(mk_err, 4).alias("marcel_error"), r(F.abs(mk_err), 4).alias("marcel_abs_error"),
        worse.alias("ml_worse_than_marcel"))
    return (out.orderBy(F.col("ml_abs_error").desc_nulls_last(), F.col(entity), F.col(period))
            .limit(top))


def residual_sigma(rows: DataFrame) -> Column:
    """Population deviation of actual - prediction, as a scalar subquery column."""
    return rows.select(F.stddev_pop(F.col("actual") - F.col("pred"))).scalar()


def with_interval(forecasts: DataFrame, sigma: Column, digits: int, forecast: str = "forecast") -> DataFrame:
    """Closed-form 80% interval ``forecast -/+ 1.2815515655 * sigma``, rounded."""
    return forecasts.withColumns({
        "sigma": sigma,
        "ci_lo80": round_half_even(F.col(forecast) - F.lit(Z80) * sigma, digits),
        "ci_hi80": round_half_even(F.col(forecast) + F.lit(Z80) * sigma, digits),
    })


def interval_calibration(rows: DataFrame, holdout: Column, period: str = "season") -> DataFrame:
    """Coverage of the closed-form 80% interval on a held-out period.

    ``rows`` carry ``actual`` and ``pred``. The deviation comes from rows before the
    holdout only; on holdout rows, the shares of actuals inside ``pred -/+ Z80 * sigma``
    (bounds included), below it and above it. One output row; two global aggregates.
    """
    sigma = rows.filter(F.col(period) < holdout).select(F.stddev_pop(F.col("actual") - F.col("pred"))).scalar()
    test = rows.filter(F.col(period) == holdout).withColumns(
        {"_err": F.col("actual") - F.col("pred"), "_half": F.lit(Z80) * sigma})

    def share(cond: Column) -> Column:
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    out = test.agg(F.count(F.lit(1)).alias("n"),
                   share(F.abs(F.col("_err")) <= F.col("_half")).alias("coverage"),
                   share(F.col("_err") < -F.col("_half")).alias("below_share"),
                   share(F.col("_err") > F.col("_half")).alias("above_share"))
    return out.select("n", sigma.alias("sigma"), "coverage", "below_share", "above_share")


def exact_median(df: DataFrame, col: str, accuracy: int = 10_000, max_band: int = 100_000) -> Column:
    """Exact median of ``col`` as a literal column (NULL when there are no values);
    see :func:`exact_median_value`."""
    value = exact_median_value(df, col, accuracy, max_band)
    return F.lit(value).cast("double")


def exact_median_value(df: DataFrame, col: str, accuracy: int = 10_000,
                       max_band: int = 100_000) -> float | None:
    """Exact median (mean of the two middle values for an even count) of a column.

    The non-null values are checkpointed once to the shared checkpoint folder, so the
    upstream plan runs a single time and an executor loss does not recompute it.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    vals = vals.checkpoint(eager=True)
    n = vals.count()
    if n == 0:
        return None
    middle = {r: value_at_rank(vals, r, n, accuracy, max_band) for r in {(n - 1) // 2, n // 2}}
    return sum(middle.values()) / len(middle)


def value_at_rank(vals: DataFrame, rank: int, n: int, accuracy: int, max_band: int) -> float:
    """The value of ``v`` at ``rank`` (from 0) among ``n``; at most ``max_band`` reach the driver.

    A quantile sketch bounds the value from both sides.  Rows equal to a bound are only counted,
    so ties cost nothing, and the search goes on strictly between the bounds, where about
    8 / ``accuracy`` of the rows remain.
    """
    band, below, margin = vals, 0, 4.0 / accuracy
    while n > max_band:
        at = (rank - below) / n
        lo, hi = band.agg(F.percentile_approx("v", [max(0.0, at - margin), min(1.0, at + margin)], accuracy)).first()[0]
        v = F.col("v")
        under, at_lo, between, at_hi = band.agg(
            F.count_if(v < lo), F.count_if(v == lo), F.count_if((v > lo) & (v < hi)), F.count_if((v == hi) & (v > lo))).first()
        k = rank - below - under
        if 0 <= k < at_lo:
            return lo
        if at_lo <= k < at_lo + between:
            band, below, n = band.filter((v > lo) & (v < hi)), below + under + at_lo, between
        elif at_lo + between <= k < at_lo + between + at_hi:
            return hi
        else:
            margin *= 4  # outside the sketch's error bound (not expected): widen and retry
    return sorted(r.v for r in band.collect())[rank - below]


def regression_metrics(rows: DataFrame, median: Column | None = None) -> DataFrame:
    """n, MAE, MSE, MSLE, median absolute error, R^2 and explained variance (population)."""
    err = F.col("actual") - F.col("pred")
    msle = F.pow(F.log1p(F.col("actual")) - F.log1p(F.col("pred")), 2)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                   F.avg(err * err).alias("mse"), F.avg(msle).alias("msle"),
                   F.sum(err * err).alias("_sse"), F.var_pop("actual").alias("_vy"),
                   F.var_pop(err).alias("_ve"))
    if median is None:
        median = exact_median(rows.select(F.abs(err).alias("_ae")), "_ae")
    return agg.select(
        "n", "mae", "mse", "msle", median.alias("median_ae"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_vy") * F.col("n"))).alias("r2"),
        (F.lit(1.0) - F.try_divide(F.col("_ve"), F.col("_vy"))).alias("explained_variance"))
