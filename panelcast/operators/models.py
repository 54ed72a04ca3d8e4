"""Model fitting under walk-forward validation.

Every fit is a distributed job; the driver only loops over folds, trials
and grid points (each bounded by the number of periods or by a parameter) and
receives coefficients, per-feature statistics and scores.  Frames that are
scanned by many fits are checkpointed to the shared checkpoint folder first.
"""

from __future__ import annotations

import math
from collections.abc import Generator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.boosting import BoostedTrees, Fit, TreeParams, boost
from panelcast.operators.evaluate import exact_median_value
from panelcast.session import run_folder

# Independent fits (folds, trials, grid points) submitted at once, as MLlib's tuning
# estimators do with their ``parallelism`` parameter; each fit is itself distributed.
DEFAULT_PARALLELISM = 8


def parallel_map(fn, items: list, parallelism: int = DEFAULT_PARALLELISM) -> list:
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


# Trees cannot take NULL; a sentinel far outside every feature's range sends missing values
# to their own side of a split.
TREE_MISSING = -999.0


# Folds --------------------------------------------------------------------------------

def fold_periods(frame: DataFrame, period: str = "season", min_train: int = 2) -> list[int]:
    """Validation periods: every distinct period from the (min_train + 1)-th on."""
    periods = sorted(r[0] for r in frame.select(period).distinct().collect())
    return periods[min_train:]


def walk_forward_folds(frame: DataFrame, keys: list[str], period: str = "season",
                       min_train: int = 2) -> DataFrame:
    """One row per fold and frame row used: ``side`` is train (period < v) or validation (= v)."""
    spark = frame.sparkSession
    folds = spark.createDataFrame([(v,) for v in fold_periods(frame, period, min_train)],
                                  "fold_season int")
    rows = frame.select(*keys) if period in keys else frame.select(*keys, period)
    joined = rows.join(F.broadcast(folds), rows[period] <= folds["fold_season"], "inner")
    side = F.when(F.col(period) < F.col("fold_season"), F.lit("train")).otherwise(F.lit("validation"))
    return joined.select("fold_season", *keys, side.alias("side"))


def kfold_assign(frame: DataFrame, keys: list[str], k: int = 5, seed: int = 42,
                 rows_per_task: int = 100_000) -> DataFrame:
    """Shuffled folds that depend only on the set of keys and the seed; sizes differ by one row at most.

    Rows are numbered in the order of a seeded hash and dealt to the folds in turn.  Each hash
    bucket is numbered in a task of its own, starting after the rows of the buckets before it,
    so ``rows_per_task`` has no part in who goes where.
    """
    h = F.xxhash64(*[F.col(c) for c in keys], F.lit(seed))
    rows = reliable(frame.select(*keys, h.alias("_h")))
    buckets = max(1, math.ceil(rows.count() / rows_per_task))
    # Equal ranges of the hash, so that buckets follow each other in its order.
    span = F.floor((F.col("_h") / F.lit(2.0 ** 64) + 0.5) * buckets)
    rows = rows.withColumn("_b", F.least(span, F.lit(buckets - 1)))
    before = F.sum("count").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy("_b").count().select("_b", F.coalesce(before, F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", *keys)) - 1
    numbered = rows.withColumn("_rank", rank).join(starts, "_b")
    return numbered.select(*keys, F.pmod(F.col("_rank") + F.col("_before"), F.lit(k)).cast("int").alias("fold"))


def with_recency(frame: DataFrame, period: str = "season", decay: float = 0.85) -> DataFrame:
    newest = frame.select(F.max(period)).scalar()
    return frame.withColumn("weight", F.pow(F.lit(decay), (newest - F.col(period)).cast("double")))


def reliable(frame: DataFrame) -> DataFrame:
    """``frame`` as stored in the shared checkpoint folder.

    Losing an executor then costs no recomputation, no executor memory is held, and later plans
    start from the files instead of carrying this one's expressions along.
    """
    path = run_folder(frame.sparkSession, "stored")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


# Medians, imputation and scaling -------------------------------------------------------

@dataclass
class MiddleBand:
    """What is known of a column's middle: two bounds, how many values lie below and at each,
    and the values strictly between them."""
    n: int
    lo: float
    hi: float
    below: int
    at_lo: int
    at_hi: int
    between: list[float]

    def at(self, rank: int) -> float | None:
        """The value at ``rank``, or None where it lies outside the band."""
        k = rank - self.below
        if 0 <= k < self.at_lo:
            return self.lo
        k -= self.at_lo
        if 0 <= k < len(self.between):
            return self.between[k]
        return self.hi if 0 <= k - len(self.between) < self.at_hi else None


def middle_bands(df: DataFrame, cols: list[str], accuracy: int, max_band: int) -> dict[str, MiddleBand | None]:
    """A band around the median of every column that has values, in two passes for all of them.

    A quantile sketch gives the bounds (rank error at most n / accuracy).  Rows equal to a bound
    are counted, not gathered, so at most about 8 n / accuracy values per column reach the
    driver; a column where that could exceed ``max_band`` gets None.
    """
    eps = 3.0 / accuracy
    first = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)],
                   *[F.percentile_approx(F.col(c).cast("double"), [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy)
                     .alias(f"q{i}") for i, c in enumerate(cols)]).first()
    out: dict[str, MiddleBand | None] = {}
    aggs = []
    for i, c in enumerate(cols):
        n = first[f"n{i}"]
        if n and (2 * eps + 2 / accuracy) * n + 2 > max_band:
            out[c] = None
        elif n:
            v, (lo, hi) = F.col(c).cast("double"), first[f"q{i}"]
            out[c] = MiddleBand(n, lo, hi, 0, 0, 0, [])
            aggs += [F.count_if(v < lo).alias(f"b{i}"), F.count_if(v == lo).alias(f"l{i}"),
                     F.count_if((v == hi) & (v > lo)).alias(f"h{i}"),
                     F.collect_list(F.when((v > lo) & (v < hi), v)).alias(f"v{i}")]
    if aggs:
        second = df.agg(*aggs).first()
        for i, c in enumerate(cols):
            if band := out.get(c):
                band.below, band.at_lo, band.at_hi = second[f"b{i}"], second[f"l{i}"], second[f"h{i}"]
                band.between = sorted(second[f"v{i}"])
    return out


def exact_medians(df: DataFrame, cols: list[str], accuracy: int = 100_000,
                  max_band: int = 100_000) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for even counts) of several columns.

    Columns too large for :func:`middle_bands`, or whose band missed the middle, are narrowed
    one by one, so no task or the driver ever holds more than a bounded band.
    """
    out: dict[str, float | None] = {c: None for c in cols}
    for c, band in middle_bands(df, cols, accuracy, max_band).items():
        middle = [band.at((band.n - 1) // 2), band.at(band.n // 2)] if band else [None]
        out[c] = exact_median_value(df, c, max_band=max_band) if None in middle else sum(middle) / 2.0
    return out


@dataclass
class ScaleStats:
    """Per-feature fill value, mean and deviation fitted on training rows."""
    fill: dict[str, float] = field(default_factory=dict)
    mean: dict[str, float] = field(default_factory=dict)
    std: dict[str, float] = field(default_factory=dict)


def impute_scale_fit(train: DataFrame, cols: list[str]) -> ScaleStats:
    """Median fill, then mean and population deviation of the filled values (0 -> 1).

    An all-missing column fills with 0 and keeps scale 1, so it stays as a column of zeros.
    """
    med = exact_medians(train, cols)
    fill = {c: (med[c] if med[c] is not None else 0.0) for c in cols}
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(fill[c])) for c in cols]
    row = train.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(filled)],
                    *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(filled)]).first()
    stats = ScaleStats(fill=fill)
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        stats.mean[c] = 0.0 if m is None else float(m)
        stats.std[c] = 1.0 if (s is None or s == 0 or math.isnan(s)) else float(s)
    return stats


def impute_scale_columns(stats: ScaleStats, cols: list[str]) -> dict[str, Column]:
    return {c: (F.coalesce(F.col(c).cast("double"), F.lit(stats.fill[c])) - F.lit(stats.mean[c]))
            / F.lit(stats.std[c]) for c in cols}


# Feature vectors ------------------------------------------------------------------------

def tree_vectors(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return df.withColumn(out, F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(TREE_MISSING)) for c in features]))


def linear_vectors(df: DataFrame, stats: ScaleStats, features: list[str], out: str = "features") -> DataFrame:
    scaled = df.withColumns({f"_z_{c}": e for c, e in impute_scale_columns(stats, features).items()})
    vec = VectorAssembler(inputCols=[f"_z_{c}" for c in features], outputCol=out).transform(scaled)
    return vec.drop(*[f"_z_{c}" for c in features])


# Boosted trees --------------------------------------------------------------------------

@dataclass(frozen=True)
class BoostedRegressor:
    """Boosted trees for the ``label`` from the ``features``."""
    params: TreeParams
    loss: str = "squared"
    weight: str | None = "weight"

    def fit(self, train: DataFrame, validation: DataFrame | None = None) -> BoostedTrees:
        """As many trees as are best on ``validation``, or all without it."""
        weight = F.col(self.weight) if self.weight else F.lit(1.0)
        rows = lambda df, at: df.select(F.lit(at).alias("period"), "features", "label", weight.alias("weight"))
        data = rows(train, 0) if validation is None else rows(train, 0).unionByName(rows(validation, 1))
        return boost(data, [Fit(1, self.params, self.loss)], best_count)[0]


def gbt(params: TreeParams, loss: str = "squared", weight: str | None = "weight") -> BoostedRegressor:
    return BoostedRegressor(params, loss, weight)


def best_count(errors: list[float], patience: int) -> tuple[int, bool]:
    """How many trees to keep by the validation error after each, and whether patience ran out."""
    best = 0
    for i, error in enumerate(errors):
        if error < errors[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def patient_fit(train: DataFrame, validation: DataFrame, params: TreeParams, loss: str = "squared",
                weight: str | None = "weight") -> BoostedTrees:
    """Boosted trees on ``train``, as many as give the least error on ``validation``."""
    return gbt(params, loss, weight).fit(train, validation)


@dataclass
class OofResult:
    oof: DataFrame            # keys + period + prediction, one row per validation row
    mae: float | None         # pooled over all OOF rows
    model: BoostedTrees | None  # refit on every row
    rounds: int = 0           # mean number of trees that the folds kept


@dataclass
class Fold:
    """One validation period, predicted by a fit on earlier ones."""
    trees: int
    rows: DataFrame
    n: int
    absolute_error: float


@dataclass(frozen=True)
class Target:
    """What a model learns: the values of a column, by a loss.  Rows without a value have no part in it."""
    label: str = "label"
    loss: str = "squared"


class WalkForward:
    """A frame prepared for many boosted fits that each predict a period from earlier ones.

    ``frame`` carries ``weight`` and the labels of all ``targets``.  Use it in a ``with`` block, which
    frees the cached rows at its end.
    """

    def __init__(self, frame: DataFrame, features: list[str], keys: list[str], period: str = "season",
                 targets: list[Target] = [Target()], min_train: int = 2):
        self.labels = list(dict.fromkeys(t.label for t in targets))
        needed = dict.fromkeys([*keys, period, *self.labels, "weight", "features"])
        self.data = tree_vectors(frame, features).select(*needed).persist()
        self.keys, self.period = keys, period
        found = self.data.groupBy(period).agg(*[F.count(c).alias(c) for c in self.labels]).collect()
        self.periods = {c: sorted(r[0] for r in found if r[i])[min_train:] for i, c in enumerate(self.labels, 1)}

    def __enter__(self) -> WalkForward:
        return self

    def __exit__(self, *_) -> None:
        self.data.unpersist()

    def grow(self, fits: list[tuple[int, TreeParams, Target]]) -> list[BoostedTrees]:
        """For each (period, settings, target), the trees that learn from earlier rows; all grow together."""
        labels = F.posexplode(F.array(*[F.col(c).cast("double") for c in self.labels])).alias("part", "label")
        rows = self.data.select(F.col(self.period).alias("period"), "features", "weight", labels).filter("label IS NOT NULL")
        return boost(rows, [Fit(at, params, t.loss, self.labels.index(t.label)) for at, params, t in fits], best_count)

    def folds(self, fits: list[tuple[int, TreeParams, Target]], parallelism: int = DEFAULT_PARALLELISM) -> list[Fold]:
        """Each period predicted with its settings, by as many trees as are best on it."""
        def predicted(fit):
            (at, _, target), model = fit
            label = F.col(target.label)
            rows = model.transform(self.data.filter((F.col(self.period) == at) & label.isNotNull()))
            rows = rows.select(*self.keys, "prediction", label.alias("label"))
            n, error = rows.agg(F.count(F.lit(1)), F.sum(F.abs(F.col("label") - F.col("prediction")))).first()
            return Fold(model.getNumTrees, rows, n, error)

        return parallel_map(predicted, list(zip(fits, self.grow(fits) if fits else [])), parallelism)

    def results(self, found: list[tuple[list[Fold], TreeParams, Target]], refit: bool = True) -> list[OofResult]:
        """Per target, its folds together and, if asked for, a fit on every row with as many trees as they kept on average."""
        fits = [(self.periods[t.label][-1] + 1, replace(params, max_iter=mean_trees(folds)), t) for folds, params, t in found if folds]
        full = iter(self.grow(fits) if refit and fits else [None] * len(fits))

        def result(folds, model):
            if not folds:
                return OofResult(reliable(self.data.select(*self.keys, F.lit(0.0).alias("prediction")).limit(0)), None, None)
            oof = reliable(reduce(DataFrame.unionByName, [f.rows.drop("label") for f in folds]))
            return OofResult(oof, pooled_error(folds), model, mean_trees(folds))

        return parallel_map(lambda x: result(*x), [(folds, next(full) if folds else None) for folds, _, _ in found])


def mean_trees(folds: list[Fold]) -> int:
    return max(1, round(sum(f.trees for f in folds) / len(folds)))


def pooled_error(folds: list[Fold]) -> float:
    return sum(f.absolute_error for f in folds) / sum(f.n for f in folds)


def boosted_oof(frame: DataFrame, features: list[str], keys: list[str], params: TreeParams,
                period: str = "season", loss: str = "squared", min_train: int = 2, refit: bool = True,
                parallelism: int = DEFAULT_PARALLELISM) -> OofResult:
    """Walk-forward out-of-fold predictions of boosted trees, the pooled MAE and a full refit.

    Each fold keeps the number of trees that is best on its validation period.
    """
    target = Target(loss=loss)
    with WalkForward(frame, features, keys, period, [target], min_train) as walk:
        folds = walk.folds([(at, params, target) for at in walk.periods["label"]], parallelism)
        return walk.results([(folds, params, target)], refit)[0]


def oof_by_loss(frame: DataFrame, features: list[str], keys: list[str], params: TreeParams, losses: list[str],
                period: str = "season") -> list[DataFrame]:
    """The out-of-fold predictions of :func:`boosted_oof` for each loss, from fits that all grow together."""
    targets = [Target(loss=loss) for loss in losses]
    with WalkForward(frame, features, keys, period, targets) as walk:
        periods = walk.periods["label"]
        n, folds = len(periods), walk.folds([(at, params, t) for t in targets for at in periods])
        return [r.oof for r in walk.results([(folds[i * n:(i + 1) * n], params, t) for i, t in enumerate(targets)], refit=False)]


def tree_predict(model: BoostedTrees, df: DataFrame, features: list[str], out: str = "prediction") -> DataFrame:
    return model.transform(tree_vectors(df, features)).withColumnRenamed("prediction", out).drop("features")


def sample_params(space: dict[str, tuple], trials: int, seed: int = 42) -> list[TreeParams]:
    """Seeded random search over a space of (low, high[, 'log' | 'int']) ranges."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trials):
        kw = {}
        for name, spec in space.items():
            lo, hi = spec[0], spec[1]
            kind = spec[2] if len(spec) > 2 else "float"
            if kind == "log":
                kw[name] = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
            elif kind == "int":
                kw[name] = int(rng.integers(lo, hi + 1))
            else:
                kw[name] = float(rng.uniform(lo, hi))
        out.append(TreeParams(seed=seed, **kw))
    return out


def halving(trials: int, periods: list[int], keep: int) -> Generator[list[tuple[int, int]], list[Fold], tuple[list[list[Fold]], int | None]]:
    """Successive halving over ``periods``: yields the (trial, period) pairs to predict next, is sent
    their folds, and returns the folds of every trial and the best one."""
    newest_first, done = periods[::-1], [[] for _ in range(trials)]
    alive = list(range(trials)) if newest_first else []
    error = lambda i: (pooled_error(done[i]), i)
    for upto in sorted({1, min(2, len(newest_first)), len(newest_first)} - {0}) if alive else []:
        if upto > 1:
            alive = sorted(alive, key=error)[:math.ceil(len(alive) / keep)]
        if len(alive) == 1:  # nothing is left to compare, so all other periods are predicted together
            upto = len(newest_first)
        todo = [(i, at) for i in alive for at in newest_first[len(done[i]):upto]]
        for (i, _), fold in zip(todo, (yield todo) if todo else []):
            done[i].append(fold)
    return done, min(alive, key=error) if alive else None


def tune_all(frame: DataFrame, features: list[str], keys: list[str], space: dict[str, tuple], trials: int,
             targets: list[Target], seed: int = 42, period: str = "season", refit: bool = True, keep: int = 5,
             parallelism: int = DEFAULT_PARALLELISM) -> list[tuple[DataFrame, OofResult, TreeParams]]:
    """Search ``trials`` settings for each target by successive halving over the folds.

    All settings predict the newest period; the best of every ``keep`` go on to the one before,
    and of those again the best of every ``keep`` to all others.  Settings are only compared on
    periods that each has predicted.  The searches do not depend on each other, but the trees of all
    targets grow in the same jobs.  Returns for each target the table of trials (``folds`` says how far
    each came, ``mae`` is its error over them), the winner's out-of-fold result and its parameters,
    with the number of trees that its folds kept.
    """
    settings = sample_params(space, trials, seed)
    with WalkForward(frame, features, keys, period, targets) as walk:
        searches = {t: halving(trials, walk.periods[t.label], keep) for t in targets}
        answers, found = dict.fromkeys(searches), {}
        while answers:
            todo = {}
            for t, folds in answers.items():
                try:
                    todo[t] = searches[t].send(folds)
                except StopIteration as end:
                    found[t] = end.value
            folds = iter(walk.folds([(at, settings[i], t) for t, pairs in todo.items() for i, at in pairs], parallelism))
            answers = {t: [next(folds) for _ in pairs] for t, pairs in todo.items()}
        chosen = [(t, *found[t]) for t in targets]
        best_settings = [TreeParams(seed=seed) if best is None else settings[best] for _, _, best in chosen]
        results = walk.results([([] if best is None else done[best], p, t) for (t, done, best), p in zip(chosen, best_settings)], refit)
    out = []
    for (_, done, best), result, params in zip(chosen, results, best_settings):
        rows = [(i, len(d), mean_trees(d) if d else None, p.max_depth, p.step_size, p.min_instances, p.subsampling,
                 pooled_error(d) if d else None, i == best) for i, (p, d) in enumerate(zip(settings, done))]
        table = frame.sparkSession.createDataFrame(
            rows, "trial int, folds int, trees int, max_depth int, step_size double, min_instances int, "
                  "subsampling double, mae double, chosen boolean")
        out.append((table, result, replace(params, max_iter=result.rounds or params.max_iter)))
    return out


def tune(frame: DataFrame, features: list[str], keys: list[str], space: dict[str, tuple], trials: int,
         seed: int = 42, period: str = "season", loss: str = "squared", refit: bool = True, keep: int = 5,
         parallelism: int = DEFAULT_PARALLELISM) -> tuple[DataFrame, OofResult, TreeParams]:
    """:func:`tune_all` for the ``label`` alone."""
    return tune_all(frame, features, keys, space, trials, [Target(loss=loss)], seed, period, refit, keep, parallelism)[0]


def importances(model, features: list[str], top: int = 20) -> list[tuple[str, float]]:
    ranked = sorted(zip(features, model.featureImportances), key=lambda t: (-t[1], t[0]))
    return [(f, float(v)) for f, v in ranked[:top]]


# Linear models --------------------------------------------------------------------------

def label_deviation(train: DataFrame, weight: str | None) -> tuple[float, int]:
    if weight:
        r = train.agg(F.sum(F.col(weight)).alias("w"), F.sum(F.col(weight) * F.col("label")).alias("wy"),
                      F.sum(F.col(weight) * F.col("label") * F.col("label")).alias("wyy"),
                      F.count(F.lit(1)).alias("n")).first()
        mean = r["wy"] / r["w"]
        var = max(r["wyy"] / r["w"] - mean * mean, 0.0)
        return math.sqrt(var), r["n"]
    r = train.agg(F.stddev_pop("label"), F.count(F.lit(1))).first()
    return float(r[0] or 0.0), r[1]


def elastic_net(alpha: float, l1_ratio: float, sigma_y: float, weight: str | None = None) -> LinearRegression:
    """MLlib regression with the penalty of  1/(2n)|y - Xb|^2 + alpha*rho*|b|_1 + alpha*(1-rho)/2*|b|^2.

    MLlib scales the label internally, so the penalties are converted with the
    label's (weighted) population deviation.
    """
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * sigma_y
    enet = (alpha * l1_ratio / reg) if reg > 0 else 0.0
    kw = dict(featuresCol="features", labelCol="label", predictionCol="prediction", regParam=reg,
              elasticNetParam=enet, standardization=False, fitIntercept=True, maxIter=200, tol=1e-9,
              solver="normal")
    if weight:
        kw["weightCol"] = weight
    return LinearRegression(**kw)


def ridge(alpha: float, sigma_y: float, n: int) -> LinearRegression:
    """MLlib regression with the penalty of  |y - Xb|^2 + alpha*|b|^2  (intercept unpenalised)."""
    return LinearRegression(featuresCol="features", labelCol="label", regParam=alpha * sigma_y / n,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, solver="normal")


def elastic_net_grid(frame: DataFrame, features: list[str], alphas: list[float], l1_ratios: list[float],
                     period: str = "season", min_train: int = 2,
                     parallelism: int = DEFAULT_PARALLELISM
                     ) -> tuple[DataFrame, tuple[float, float], dict[int, tuple[int, float]]]:
    """Walk-forward unweighted MAE for every (alpha, l1_ratio); the first minimum in
    alpha-major order wins.  Scaling is fitted on each fold's training rows.

    Returns the table, the winner, and its rows and summed absolute error by period."""
    def prepare(v):
        train = frame.filter(F.col(period) < v)
        valid = frame.filter(F.col(period) == v)
        stats = impute_scale_fit(train, features)
        tv = linear_vectors(train, stats, features).select("features", "label").persist()
        vv = linear_vectors(valid, stats, features).select("features", "label").persist()
        sigma, _ = label_deviation(tv, None)
        return v, tv, vv, sigma

    prepared = parallel_map(prepare, fold_periods(frame, period, min_train), parallelism)

    def score(point):
        parts = []
        for v, tv, vv, sigma in prepared:
            error = F.abs(F.col("label") - F.col("prediction"))
            parts.append(elastic_net(*point, sigma).fit(tv).transform(vv).select(F.lit(v).alias("at"), error.alias("e")))
        if not parts:
            return {}
        sums = reduce(DataFrame.unionByName, parts).groupBy("at").agg(F.count("e"), F.sum("e")).collect()
        return {at: (n, error) for at, n, error in sums}

    points = [(a, r) for a in alphas for r in l1_ratios]
    scores = parallel_map(score, points, parallelism)
    for _, tv, vv, _ in prepared:
        tv.unpersist()
        vv.unpersist()
    maes = [sum(e for _, e in x.values()) / sum(n for n, _ in x.values()) if x else None for x in scores]
    best = min((i for i, mae in enumerate(maes) if mae is not None), key=maes.__getitem__, default=0)
    table = frame.sparkSession.createDataFrame(
        [(*point, mae) for point, mae in zip(points, maes)], "alpha double, l1_ratio double, mae double")
    return table, points[best], scores[best]


def coefficients(model, features: list[str]) -> list[tuple[str, float]]:
    return list(zip(features, [float(x) for x in model.coefficients.toArray()]))

