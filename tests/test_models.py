"""Linear fits against NumPy solutions, and the walk-forward protocol of the tree fits."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from panelcast.operators import boosting
from panelcast.operators import models as ml


def _data(spark, n=300, seed=0):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 3)) * [1.0, 2.0, 0.5]
    y = 0.3 + X @ [0.5, -0.2, 0.1] + rng.normal(scale=0.3, size=n)
    w = rng.uniform(0.5, 1.5, size=n)
    df = spark.createDataFrame([(Vectors.dense(X[i]), float(y[i]), float(w[i])) for i in range(n)],
                               ["features", "label", "weight"])
    return X, y, w, df


def _coordinate_descent(X, y, alpha, rho, w=None, iters=5000):
    w = np.ones(len(y)) if w is None else w
    w = w / w.sum()
    xm, ym = w @ X, w @ y
    Xc, yc = X - xm, y - ym
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        for j in range(X.shape[1]):
            r = yc - Xc @ b + Xc[:, j] * b[j]
            z, d = w @ (Xc[:, j] * r), w @ (Xc[:, j] ** 2)
            b[j] = np.sign(z) * max(abs(z) - alpha * rho, 0) / (d + alpha * (1 - rho))
    return b, ym - xm @ b


@pytest.mark.parametrize("alpha,rho,weighted", [(0.1, 0.0, False), (0.1, 0.5, False), (0.5, 1.0, False),
                                                (0.05, 0.15, True)])
def test_elastic_net_matches_objective(spark, alpha, rho, weighted):
    X, y, w, df = _data(spark)
    sigma, _ = ml.label_deviation(df, "weight" if weighted else None)
    m = ml.elastic_net(alpha, rho, sigma, "weight" if weighted else None).fit(df)
    b, c = _coordinate_descent(X, y, alpha, rho, w if weighted else None)
    assert np.allclose(m.coefficients.toArray(), b, atol=1e-7)
    assert m.intercept == pytest.approx(c, abs=1e-7)


def test_ridge_matches_closed_form(spark):
    X, y, _, df = _data(spark)
    sigma, n = ml.label_deviation(df, None)
    m = ml.ridge(1.0, sigma, n).fit(df)
    Xc, yc = X - X.mean(0), y - y.mean()
    b = np.linalg.solve(Xc.T @ Xc + np.eye(3), Xc.T @ yc)
    assert np.allclose(m.coefficients.toArray(), b, atol=1e-9)
    assert m.intercept == pytest.approx(y.mean() - X.mean(0) @ b, abs=1e-9)


def test_boosted_oof_protocol(spark):
    # A planted signal: label = 2 * x plus a little noise, five periods of 60 rows.
    rng = np.random.default_rng(1)
    rows = []
    for period in range(2016, 2021):
        for i in range(60):
            x = float(rng.uniform(0, 1))
            rows.append((i, period, x, 2 * x + float(rng.normal(scale=0.05)), 1.0))
    df = spark.createDataFrame(rows, "playerid long, season int, x double, label double, weight double")
    params = ml.TreeParams(max_iter=5, max_depth=3, step_size=0.3, min_instances=5, subsampling=1.0)
    res = ml.boosted_oof(df, ["x"], ["playerid", "season"], params, parallelism=2)
    oof = res.oof.collect()
    assert {r.season for r in oof} == {2018, 2019, 2020}
    assert len(oof) == 180 and len({(r.playerid, r.season) for r in oof}) == 180
    assert res.mae < 0.3
    mean_mae = df.agg(F.avg(F.abs(F.col("label") - F.lit(1.0)))).first()[0]
    assert res.mae < mean_mae


def test_sample_params_is_seeded():
    space = {"step_size": (0.01, 0.1, "log"), "max_depth": (3, 5, "int")}
    assert ml.sample_params(space, 3, 42) == ml.sample_params(space, 3, 42)


def test_best_count_waits_for_later_gains():
    errors = [5.0, 4.9, 4.95, 4.8, 4.9, 4.9, 4.9, 4.7]
    assert ml.best_count(errors, 2) == (4, True)
    assert ml.best_count(errors, 5) == (8, False)
    assert ml.best_count([1.0], 3) == (1, False)


@pytest.fixture(scope="module")
def weak_signal(spark):
    """Six seasons in which ten features each say a little, so that single trees gain little."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 10))
    y = 0.1 * x.sum(axis=1) + rng.normal(scale=0.7, size=900)
    names = [f"x{i}" for i in range(10)]
    rows = [(i, 2015 + i % 6, *map(float, a), float(b), 1.0) for i, (a, b) in enumerate(zip(x, y))]
    return names, spark.createDataFrame(
        rows, f"playerid long, season int, {', '.join(f'{n} double' for n in names)}, label double, weight double")


def test_fit_keeps_the_best_number_of_trees(spark, weak_signal):
    names, frame = weak_signal
    data = ml.tree_vectors(frame, names)
    train, valid = data.filter("season < 2020"), data.filter("season = 2020")
    params = ml.TreeParams(max_iter=48, max_depth=2, step_size=0.1, subsampling=1.0, patience=8)
    model = ml.patient_fit(train, valid, params)
    errors = ml.gbt(params).fit(train).evaluateEachIteration(valid, "squared")
    kept, _ = ml.best_count(errors, params.patience)
    assert model.getNumTrees == kept > 5
    error = model.transform(valid).agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]
    assert error == pytest.approx(errors[kept - 1]) and error < errors[0]
    assert len(model.featureImportances) == 10


def test_last_repeat_of_a_fit_has_all_trees(spark, weak_signal, monkeypatch):
    """No fit is repeated for the few trees between the last doubling and the limit."""
    names, frame = weak_signal
    data, fitted, gbt = ml.tree_vectors(frame, names), [], ml.gbt
    monkeypatch.setattr(ml, "gbt", lambda params, *rest: fitted.append(params.max_iter) or gbt(params, *rest))
    monkeypatch.setattr(ml, "best_count", lambda errors, _: (len(errors), False))
    model = ml.patient_fit(data.filter("season < 2020"), data.filter("season = 2020"), ml.TreeParams(max_iter=13, max_depth=1, patience=1))
    assert fitted == [13] and model.getNumTrees == 13


def test_fits_grow_together_as_they_do_alone(spark, weak_signal, monkeypatch):
    """Four fits take as many jobs as the longest of them, and their trees do not depend on the rows' places."""
    names, frame = weak_signal
    data = ml.tree_vectors(frame, names).withColumnRenamed("season", "period")
    params = ml.TreeParams(max_iter=4, max_depth=2, step_size=0.3, subsampling=0.7)
    fits = [ml.Fit(at, params, loss) for at in (2019, 2020) for loss in ("squared", "absolute")]
    jobs, reduce_ = [], RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", lambda *args: jobs.append(1) or reduce_(*args))
    together = ml.boost(data, fits, ml.best_count)
    assert len(jobs) == 4 * 2 + 1
    for fit, model in zip(fits, together):
        alone = ml.boost(data.orderBy("label"), [fit], ml.best_count)[0]
        assert np.array_equal(alone.value, model.value) and np.array_equal(alone.threshold, model.threshold)


def test_tree_splits_where_the_squared_error_falls_most(spark):
    """One tree of depth 1 against every possible split, missing values on a side of their own."""
    rng = np.random.default_rng(5)
    x, w = rng.integers(0, 12, size=(200, 3)).astype(float), rng.uniform(0.5, 1.5, size=200)
    y = np.where(x[:, 1] > 7, 1.0, 0.0) + rng.normal(scale=0.3, size=200)
    x[:20, 1] = ml.TREE_MISSING
    frame = spark.createDataFrame([(a.tolist(), float(b), float(c)) for a, b, c in zip(x, y, w)],
                                  "features array<double>, label double, weight double")
    model = ml.gbt(ml.TreeParams(max_iter=1, max_depth=1, subsampling=1.0)).fit(frame)

    def error(f, cut):
        sides = [x[:, f] <= cut, x[:, f] > cut]
        return sum((w[s] * (y[s] - np.average(y[s], weights=w[s])) ** 2).sum() for s in sides if s.any())

    best = min(((f, c) for f in range(3) for c in np.unique(x[:, f])[:-1]), key=lambda s: error(*s))
    assert model.feature[0, 0] == best[0] and best[1] < model.threshold[0, 0] < best[1] + 1
    left = x[:, best[0]] <= best[1]
    assert model.value[0] == pytest.approx([np.average(y[s], weights=w[s]) for s in (left, ~left)], abs=1e-5)


def test_sums_of_a_level_are_exact():
    """Sums by node, feature and bin against plain ones, for small weights and for large ones."""
    rng = np.random.default_rng(6)
    n, tree = 3000, boosting._empty_tree(2)
    tree.feature[0], tree.cut[0] = 1, 11
    bins = rng.integers(0, boosting.BINS, size=(4, n)).astype(np.uint16)
    fit = ml.Fit(1, ml.TreeParams(max_depth=2, subsampling=1.0))
    for largest in (1.0, 1e9):
        weight, label = (rng.random(n) * largest).astype(np.float32), rng.normal(size=n).astype(np.float32)
        block = boosting.Block(1, bins[::2] * np.uint16(boosting.BINS) + bins[1::2], label, weight, np.zeros(n, bool),
                               np.zeros(n, np.uint32), {0: np.zeros(n)})
        (sums,) = boosting._level_sums([block], {0: fit}, {0: tree}, 0, 1)
        left, scaled = bins[1] <= 11, np.rint(weight.astype(float) * boosting.UNIT)
        for f in range(4):
            for b in range(boosting.BINS):
                rows = left & (bins[f] == b)
                assert (sums[0][1, 0, f, b], sums[0][2, 0, f, b]) == (scaled[rows].sum(), rows.sum())


def test_last_setting_of_a_search_predicts_all_periods_at_once(spark, weak_signal, monkeypatch):
    """Once a single setting is left, there is no more to compare, and so nothing to wait for."""
    names, frame = weak_signal
    together, boost = [], ml.boost
    monkeypatch.setattr(ml, "boost", lambda data, fits, keep: together.append(len(fits)) or boost(data, fits, keep))
    settings = [ml.TreeParams(max_iter=2, max_depth=1, min_instances=m) for m in (5, 10, 15)]
    monkeypatch.setattr(ml, "sample_params", lambda *_: settings)
    table = ml.tune(frame, names, ["playerid", "season"], {}, 3, refit=False)[0]
    assert together == [3, 3] and sorted(r.folds for r in table.collect()) == [1, 1, 4]


def test_both_losses_grow_together(spark, weak_signal, monkeypatch):
    """One turn of growing gives the predictions that each loss gives on its own."""
    names, frame = weak_signal
    together, boost, keys = [], ml.boost, ["playerid", "season"]
    monkeypatch.setattr(ml, "boost", lambda data, fits, keep: together.append(len(fits)) or boost(data, fits, keep))
    params, losses = ml.TreeParams(max_iter=3, max_depth=2), ["squared", "absolute"]
    found = [sorted(map(tuple, df.collect())) for df in ml.oof_by_loss(frame, names, keys, params, losses)]
    assert together == [8] and found[0] != found[1]
    for loss, rows in zip(losses, found):
        assert rows == sorted(map(tuple, ml.boosted_oof(frame, names, keys, params, loss=loss, refit=False).oof.collect()))


def test_models_of_several_labels_grow_together(spark, weak_signal, monkeypatch):
    """Searches for different labels share their turns of growing and find what each finds on its own."""
    names, frame = weak_signal
    other = F.when(F.col("season") > 2015, F.col("label") * F.col(names[0]))
    frame = frame.withColumn("other", F.when(F.xxhash64(*names) % 5 != 0, other)).persist()
    settings = [ml.TreeParams(max_iter=3, max_depth=d) for d in (1, 2)]
    monkeypatch.setattr(ml, "sample_params", lambda *_: settings)
    turns, boost = [], ml.boost
    monkeypatch.setattr(ml, "boost", lambda data, fits, keep: turns.append(len(fits)) or boost(data, fits, keep))
    targets, keys = [ml.Target(), ml.Target(loss="absolute"), ml.Target("other")], ["playerid", "season"]
    together = ml.tune_all(frame, names, keys, {}, 2, targets)
    assert len(turns) == 3 and turns[0] == 6 and turns[2] == 3
    for target, (table, found, params) in zip(targets, together):
        rows = frame.withColumn("label", F.col(target.label)).filter("label IS NOT NULL")
        alone_table, alone, alone_params = ml.tune(rows, names, keys, {}, 2, loss=target.loss)
        assert params == alone_params and sorted(table.collect()) == sorted(alone_table.collect())
        assert sorted(found.oof.collect()) == sorted(alone.oof.collect())
        assert np.array_equal(found.model.value, alone.model.value)


def test_search_drops_poor_settings_early(spark, weak_signal, monkeypatch):
    """Settings that barely learn never reach all seasons, and one that learns wins."""
    names, frame = weak_signal
    slow = [ml.TreeParams(max_iter=1, max_depth=1, min_instances=m) for m in range(200, 209)]
    good = ml.TreeParams(max_iter=40, max_depth=2, step_size=0.2, subsampling=1.0)
    monkeypatch.setattr(ml, "sample_params", lambda *_: [*slow, good])
    table, found, params = ml.tune(frame, names, ["playerid", "season"], {}, 10)
    rows = {r.trial: r for r in table.collect()}
    assert rows[9].chosen and rows[9].folds == 4 and params.step_size == 0.2
    assert sum(r.folds for r in rows.values()) == 10 + 1 + 1 + 2  # four full fits would be 40
    assert found.mae == pytest.approx(rows[9].mae) and found.oof.count() == 600
    assert params.max_iter == found.rounds == found.model.getNumTrees


def test_residual_calibration_uses_earlier_seasons_only(spark):
    from panelcast.operators.evaluate import Z80
    from panelcast.plans import models
    from panelcast.spec import BATTER
    from tests.conftest import data_root

    root = data_root("sf0.001")
    out = models.residual_calibration(spark, root, BATTER).first()
    frame = models.residual_inputs(spark, root, BATTER)
    holdout = frame.agg(F.max("season")).first()[0]
    assert out.holdout_season == holdout
    earlier = frame.filter(F.col("season") < holdout)
    penalty = models.chosen_penalty(earlier, BATTER)
    _, _, sigma, _ = models.fit_residual(earlier, BATTER, *penalty)
    assert out.sigma == pytest.approx(sigma, rel=1e-9)
    test_rows = frame.filter(F.col("season") == holdout).count()
    assert out.n == test_rows
    assert out.coverage + out.below_share + out.above_share == pytest.approx(1.0)
    model, stats, _, _ = models.fit_residual(earlier, BATTER, *penalty)
    scored = model.transform(ml.linear_vectors(frame.filter(F.col("season") == holdout), stats,
                                               models.residual_columns(BATTER)))
    errs = [r.label - r.prediction for r in scored.select("label", "prediction").collect()]
    inside = sum(abs(e) <= Z80 * sigma for e in errs) / len(errs)
    assert out.coverage == pytest.approx(inside)
