"""Gradient-boosted regression trees for many fits at once.

Walk-forward validation and searches fit dozens of small ensembles on the same rows.  Here they
grow together: one Spark job per tree level sums the residuals of all fits by node, feature and
bin, and only these sums reach the driver, which picks the splits.  Sums are of whole numbers, so
they are exact in any order, and the same rows give the same trees wherever they lie.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
# Bin borders are quantiles of about this many rows, chosen by their hash; fewer rows are all used.
BORDER_ROWS = 50_000
# Rows of a task: enough to outweigh its start, and few enough for a worker's memory.
TASK_ROWS, MOST_TASK_ROWS = 50_000, 1_000_000
# Rows that are handled at once: few enough for a core's cache.
BLOCK_ROWS = 40_000
# Residuals and weights are summed in units of 1 / UNIT.
UNIT = 2.0 ** 22
# After so many trees, predictions are stored anew; until then the latest trees are added in passing.
RENEW = 5
# After so many trees, they are computed from the binned rows again, which keeps lineage short.
REBASE = 20


@dataclass(frozen=True)
class TreeParams:
    """Settings of boosted trees.  ``max_iter`` bounds the trees; a fit that watches validation
    rows ends once ``patience`` trees in a row have not lowered their error."""
    max_iter: int = 20
    max_depth: int = 4
    step_size: float = 0.05
    min_instances: int = 10
    subsampling: float = 0.8
    feature_subset: str = "all"
    seed: int = 42
    patience: int = 8


@dataclass(frozen=True)
class Fit:
    """One ensemble to grow on the rows of its ``part`` before the period ``at``; rows of that period
    are watched.  Models with other labels learn from parts of their own."""
    at: int
    params: TreeParams
    loss: str = "squared"
    part: int = 0

    @property
    def fold(self) -> tuple[int, int]:
        return self.part, self.at


@dataclass
class Tree:
    """A full binary tree, level by level; a node that does not split has equal values below it."""
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray


def _empty_tree(depth: int) -> Tree:
    inner = 2 ** depth - 1
    return Tree(np.zeros(inner, np.int64), np.full(inner, BINS, np.int64), np.zeros(inner), np.zeros(1))


# Fitted trees ---------------------------------------------------------------------------

@dataclass
class BoostedTrees:
    """Fitted trees, one row of each array per tree; a row's prediction is the sum over all trees."""
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    features: int

    @property
    def getNumTrees(self) -> int:
        return len(self.value)

    @property
    def featureImportances(self) -> np.ndarray:
        """Share of each feature in the gain of a tree, averaged over the trees that split."""
        by_tree = np.stack([np.bincount(f, g, self.features) for f, g in zip(self.feature, self.gain)])
        total = by_tree.sum(axis=1, keepdims=True)
        shares = np.divide(by_tree, total, out=np.zeros_like(by_tree), where=total > 0).sum(axis=0)
        return shares / (shares.sum() or 1.0)

    def contributions(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """What each tree adds to the prediction of every row of ``x``."""
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 2 - (x[rows, feature[node]] <= threshold[node])
            yield value[node - len(feature)]

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with the ``prediction`` from its ``features``."""
        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            return pa.array(sum(self.contributions(_matrix(features)), np.zeros(len(features))))

        return df.withColumn("prediction", predict("features"))

    def evaluateEachIteration(self, df: DataFrame, loss: str) -> list[float]:
        """The mean loss on ``df`` after each tree."""
        @F.arrow_udf("array<double>")
        def staged(features: pa.Array) -> pa.Array:
            return pa.array(list(np.cumsum([*self.contributions(_matrix(features))], axis=0).T), pa.list_(pa.float64()))

        error = F.col("label") - F.col("p")
        rows = df.select("label", F.posexplode(staged("features")).alias("tree", "p"))
        mean = rows.groupBy("tree").agg(F.avg(error * error if loss == "squared" else F.abs(error)).alias("e"))
        return [r["e"] for r in mean.orderBy("tree").collect()]

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, self.features, *(a[i].tolist() for a in (self.feature, self.threshold, self.gain, self.value)))
                for i in range(self.getNumTrees)]
        spark.createDataFrame(rows, "tree int, features int, feature array<int>, threshold array<double>, "
                                    "gain array<double>, value array<double>").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        arrays = [np.array([r[c] for r in rows]) for c in ("feature", "threshold", "gain", "value")]
        return BoostedTrees(*arrays, rows[0]["features"])


def _matrix(features: pa.Array) -> np.ndarray:
    flat = features.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(features), -1) if len(features) else np.zeros((0, 1))


# Binned rows ------------------------------------------------------------------------------

@dataclass
class Fold:
    """How a part's rows of one period and before are binned and scaled, from the rows before it."""
    borders: np.ndarray
    center: float
    scale: float


@dataclass
class Block:
    """Rows of one fold.  A code holds the bins of two features, so both are summed at once."""
    fold: tuple[int, int]
    codes: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    watched: np.ndarray
    draw: np.ndarray
    predicted: dict[int, np.ndarray] = field(default_factory=dict)

    def places(self, tree: Tree, levels: int) -> np.ndarray:
        """Where in the level after ``levels`` splits each row is."""
        place = np.zeros(len(self.label), np.int16)
        for level in range(levels):
            right = np.zeros(len(place), bool)
            for node in range(2 ** level):
                feature, cut = int(tree.feature[node + 2 ** level - 1]), int(tree.cut[node + 2 ** level - 1])
                if cut < BINS:
                    codes = self.codes[feature // 2]
                    above = codes & (BINS - 1) > cut if feature % 2 else codes >= (cut + 1) * BINS
                    right |= above & (place == node) if level else above
            place = 2 * place + right
        return place

    def drawn(self, params: TreeParams, number: int) -> np.ndarray:
        """Whether each row is one that the tree of this number learns from."""
        if params.subsampling >= 1:
            return ~self.watched
        mixed = (self.draw ^ np.uint32((params.seed * 1_000_003 + number) * 0x9E3779B1 % 2 ** 32)) * np.uint32(0x85EBCA6B)
        mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0xC2B2AE35)
        mixed ^= mixed >> np.uint32(16)
        return ~self.watched & (mixed < np.uint32(params.subsampling * (2 ** 32 - 1)))


def _borders(x: np.ndarray) -> np.ndarray:
    """Per feature, up to BINS - 1 values between neighbouring ones that part the rows evenly."""
    out = np.full((x.shape[1], BINS - 1), np.inf)
    for borders, column in zip(out, x.T):
        column = np.sort(column[~np.isnan(column)])
        values = np.unique(column)
        if len(values) > BINS:
            last = np.unique(np.searchsorted(values, column[np.arange(1, BINS) * len(column) // BINS]))
            last = last[last < len(values) - 1]
        else:
            last = np.arange(len(values) - 1)
        borders[:len(last)] = (values[last] + values[last + 1]) / 2 if len(last) else []
    return out


def _folds(data: DataFrame, keys: list[tuple[int, int]]) -> tuple[dict[tuple[int, int], Fold], int]:
    """Borders and label scale of every fold, and the number of rows in all folds together."""
    sums = data.groupBy("part", "period").agg(F.count("label"), F.avg("label"), F.var_pop("label")).collect()
    chosen = F.lit(False)
    for part in {r[0] for r in sums}:
        share = BORDER_ROWS / max(1, sum(r[2] for r in sums if r[0] == part))
        chosen |= (F.col("part") == part) & ((F.col("draw") / 2.0 ** 64 + 0.5 < share) if share < 1 else F.lit(True))
    sample = data.filter(chosen).select("part", "period", "features").toArrow()
    x, parts, period = _matrix(sample["features"].combine_chunks()), sample["part"].to_numpy(), sample["period"].to_numpy()
    out = {}
    for part, at in keys:
        n, mean, var = np.array([r[2:] for r in sums if r[0] == part and r[1] < at], float).reshape(-1, 3).T
        center = (n * mean).sum() / max(1, n.sum())
        spread = math.sqrt((n * (var + (mean - center) ** 2)).sum() / max(1, n.sum()))
        # Few digits, so that the order in which rows were summed has no part in them.
        out[part, at] = Fold(_borders(x[(parts == part) & (period < at)]), float(f"{center:.6g}"), float(f"{spread:.6g}") or 1.0)
    return out, sum(r[2] for part, at in keys for r in sums if r[0] == part and r[1] <= at)


def _binned(folds: dict[tuple[int, int], Fold]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            x, parts, period = _matrix(batch["features"]), batch["part"].to_numpy(), batch["period"].to_numpy()
            label, weight, draw = (batch[c].to_numpy() for c in ("label", "weight", "draw"))
            for (part, at), fold in folds.items():
                rows = (parts == part) & (period <= at)
                if not rows.any():
                    continue
                codes = np.zeros((x.shape[1] + 1 & ~1, rows.sum()), np.uint16)
                for code, borders, column in zip(codes, fold.borders, x[rows].T):
                    code[:] = np.searchsorted(borders, column)
                block = Block((part, at), codes[::2] * np.uint16(BINS) + codes[1::2], ((label[rows] - fold.center) / fold.scale).astype(np.float32),
                              weight[rows].astype(np.float32), period[rows] == at, draw[rows].astype(np.uint32))
                yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block)], pa.binary())})
    return run


def _joined(rows: Iterable) -> Iterator[Block]:
    """Blocks of up to BLOCK_ROWS rows per fold from all those of a partition."""
    parts: dict[tuple[int, int], list[Block]] = {}
    for (block,) in rows:
        part = pickle.loads(block)
        parts.setdefault(part.fold, []).append(part)
    for fold, found in sorted(parts.items()):
        codes = np.concatenate([b.codes for b in found], axis=1)
        rest = [np.concatenate([getattr(b, c) for b in found]) for c in ("label", "weight", "watched", "draw")]
        for i in range(0, codes.shape[1], BLOCK_ROWS):
            yield Block(fold, codes[:, i:i + BLOCK_ROWS].copy(), *(column[i:i + BLOCK_ROWS].copy() for column in rest))


# Growing ------------------------------------------------------------------------------------

def _advanced(blocks: Iterable[Block], fits: dict[int, Fit], trees: dict[int, list[Tree]]) -> Iterator[Block]:
    """The blocks with the trees' values added to the predictions of the fits that still grow."""
    for b in blocks:
        predicted = {}
        for i, fit in fits.items():
            if fit.fold == b.fold:
                before = b.predicted.get(i, np.zeros(len(b.label)))
                predicted[i] = sum((t.value[b.places(t, fit.params.max_depth)] for t in trees[i]), before)
        yield Block(b.fold, b.codes, b.label, b.weight, b.watched, b.draw, predicted)


def _level_sums(blocks: Iterable[Block], fits: dict[int, Fit], growing: dict[int, Tree], number: int,
                level: int) -> Iterator[dict]:
    """Sums of residual, weight and rows by node, feature and bin, per fit.  Below the root only left
    children are summed; the right ones are what is left of their parents.  The root's pass also sums
    the loss on watched rows."""
    sums: dict = {}
    for b in blocks:
        for i, predicted in b.predicted.items():
            if i not in growing:
                continue
            fit = fits[i]
            if level == 0 and b.watched.any():
                error = (b.label - predicted)[b.watched]
                loss = np.rint((error * error if fit.loss == "squared" else np.abs(error)) * UNIT).sum()
                _add(sums, ("loss", i), np.array([loss, len(error)]))
            drawn, node = b.drawn(fit.params, number), b.places(growing[i], level)
            rows = np.flatnonzero(drawn & (node % 2 == 0))
            node = node[rows].astype(np.int64) // 2
            error, weight = b.label[rows] - predicted[rows], b.weight[rows].astype(float)
            # The first tree learns the label itself, later ones the negative gradient of the loss.
            residual = error if number == 0 else 2 * error if fit.loss == "squared" else np.where(error < 0, -1.0, 1.0)
            parts = [np.rint(residual * weight * UNIT), np.rint(weight * UNIT), None]
            # Where a double holds both exactly, rows are counted in the digits above the weights.
            above = 2.0 ** math.frexp(parts[1].sum())[1]
            if together := weight.min(initial=0) >= 0 and above * (len(rows) + 1) < 2.0 ** 53:
                parts = [parts[0], parts[1] + above]
            nodes = max(1, 2 ** level // 2)
            found, base = np.empty((3, nodes, 2 * len(b.codes), BINS)), node * BINS ** 2
            for pair, codes in enumerate(b.codes):
                place = base + codes[rows]
                for k, part in enumerate(parts):
                    both = np.bincount(place, part, nodes * BINS ** 2).reshape(nodes, BINS, BINS)
                    found[k, :, 2 * pair], found[k, :, 2 * pair + 1] = both.sum(axis=2), both.sum(axis=1)
            if together:
                found[2] = found[1] // above
                found[1] -= found[2] * above
            _add(sums, i, found)
    yield sums


def _settled(rows: Iterable) -> Iterable:
    """``rows``, in a worker that no longer searches its loaded modules for garbage after every task."""
    if not gc.get_freeze_count():
        gc.freeze()
    return rows


def _add(sums: dict, key, value: np.ndarray) -> None:
    sums[key] = sums[key] + value if key in sums else value


def _merged(a: dict, b: dict) -> dict:
    for key, value in b.items():
        _add(a, key, value)
    return a


def _split(tree: Tree, sums: np.ndarray, level: int, params: TreeParams, number: int, features: int) -> None:
    """Split every node of the level where it lowers the squared error most, if it does."""
    left = np.cumsum(sums[:, :, :features], axis=3)
    total = left[:, :, :, -1:]
    right = total - left
    score = lambda s: np.divide(s[0] ** 2, s[1], out=np.zeros_like(s[0]), where=s[1] > 0)
    gain = score(left) + score(right) - score(total)
    gain[np.minimum(left[2], right[2]) < max(1, params.min_instances)] = 0
    if params.feature_subset != "all":
        draw = np.random.default_rng([params.seed, number, level]).random(gain.shape[:2]).argsort(axis=1)
        gain[draw >= math.ceil(float(params.feature_subset) * features)] = 0
    flat = gain.reshape(len(gain), -1)
    best, nodes = flat.argmax(axis=1), np.arange(len(gain))
    feature, cut = best // BINS, best % BINS
    at = nodes + 2 ** level - 1
    splits = flat[nodes, best] > 1e-9 * score(total)[:, 0, 0] + 1e-6
    if level:
        splits &= tree.gain[(at - 1) // 2] > 0
    tree.feature[at], tree.cut[at] = np.where(splits, feature, 0), np.where(splits, cut, BINS)
    tree.gain[at] = np.where(splits, flat[nodes, best], 0)
    mean = lambda s: np.divide(s[0], s[1], out=np.zeros_like(s[0]), where=s[1] > 0)
    own = mean(total[:, :, 0, 0]) if level == 0 else tree.value
    below = [np.where(splits, mean(s[:, nodes, feature, cut]), own) for s in (left, right)]
    tree.value = np.stack(below, axis=1).ravel()


def _model(fold: Fold, trees: list[Tree], features: int) -> BoostedTrees:
    feature, cut = np.stack([t.feature for t in trees]), np.stack([t.cut for t in trees])
    borders = np.concatenate([fold.borders, np.full((features, 2), np.inf)], axis=1)
    value = np.stack([t.value for t in trees]) * fold.scale
    value[0] += fold.center
    return BoostedTrees(feature, borders[feature, cut], np.stack([t.gain for t in trees]), value, features)


def boost(data: DataFrame, fits: list[Fit],
          keep: Callable[[list[float], int], tuple[int, bool]]) -> list[BoostedTrees]:
    """Grow all ``fits`` together on ``data`` (period, features, label, weight, and part if there are several).

    After each tree, ``keep`` gets a fit's errors on its watched rows so far and its patience, and
    says how many trees to keep and whether the fit is over; without such rows, all trees are grown.
    """
    part = F.col("part").cast("int") if "part" in data.columns else F.lit(0).alias("part")
    data = data.select(part, F.col("period").cast("int"), "features", F.col("label").cast("double"), F.col("weight").cast("double"),
                       F.xxhash64("features").alias("draw"))
    folds, n = _folds(data, sorted({f.fold for f in fits}))
    features = len(next(iter(folds.values())).borders)
    spark = data.sparkSession
    tasks = max(1, min(math.ceil(n / TASK_ROWS), max(spark.sparkContext.defaultParallelism, math.ceil(n / MOST_TASK_ROWS))))
    blocks = data.mapInArrow(_binned(folds), "block binary").repartition(tasks).rdd.mapPartitions(_joined)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    trees: dict[int, list[Tree]] = {i: [] for i in range(len(fits))}
    errors: dict[int, list[float]] = {i: [] for i in trees}
    growing, rows, number = dict(enumerate(fits)), blocks, 0
    while growing:
        before, active = rows, dict(growing)
        if number and number % RENEW == 0:
            rebase = number % REBASE == 0
            stored = {i: trees[i] if rebase else trees[i][-RENEW:] for i in active}
            rows = (blocks if rebase else before).mapPartitions(lambda part: _advanced(part, active, stored))
            rows.persist(StorageLevel.MEMORY_AND_DISK)
        latest = {i: trees[i][number - number % RENEW:] for i in active}
        shoots = {i: _empty_tree(f.params.max_depth) for i, f in active.items()}
        above: dict[int, np.ndarray] = {}
        for level in range(max(f.params.max_depth for f in active.values())):
            part = {i: t for i, t in shoots.items() if i in growing and level < fits[i].params.max_depth}
            sums = rows.mapPartitions(
                lambda b: _level_sums(_advanced(_settled(b), active, latest), active, part, number, level)).treeReduce(_merged, 1 if tasks <= 32 else 2)
            if level == 0:
                for i in active:
                    if number and ("loss", i) in sums:
                        loss, count = sums["loss", i]
                        errors[i].append(loss / UNIT / count)
                    if len(trees[i]) >= fits[i].params.max_iter or errors[i] and keep(errors[i], fits[i].params.patience)[1]:
                        del growing[i]
            for i in part.keys() & growing.keys() & sums.keys():
                found = sums[i]
                if level:
                    found = np.stack([found, above[i] - found], axis=2).reshape(3, -1, *found.shape[2:])
                above[i] = found
                _split(shoots[i], found, level, fits[i].params, number, features)
            if not growing:
                break
        if before is not blocks and before is not rows:
            before.unpersist()
        for i in growing:
            shoots[i].value = shoots[i].value * (fits[i].params.step_size if number else 1.0)
            trees[i].append(shoots[i])
        number += 1
    rows.unpersist()
    blocks.unpersist()
    kept = {i: keep(errors[i], f.params.patience)[0] if errors[i] else len(trees[i]) for i, f in enumerate(fits)}
    return [_model(folds[f.fold], trees[i][:kept[i]], features) for i, f in enumerate(fits)]
