"""The search over baseline constants and the replay of forecasts, against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelcast.plans import tuning
from panelcast.spec import BATTER

FETCHED = "playerid long, season int, age int, woba double, pa long, fetched_at timestamp"


def project(rows, t, weights=(5, 4, 3), strength=1000):
    """``rows``: season -> (woba, pa, age) of one player."""
    lags = [(c, rows[t - k]) for k, c in zip((1, 2, 3), weights) if t - k in rows]
    if not lags or any(r[0] is None for _, r in lags):
        return None
    total = sum(c for c, _ in lags)
    x, e = (sum(c * r[i] for c, r in lags) / total for i in (0, 1))
    age = rows[t - 1][2] if t - 1 in rows else 28
    return (x * e + .320 * strength) / (e + strength) + .003 * (27 - age)


@pytest.fixture(scope="module")
def players():
    rnd = random.Random(8)
    return {p: {s: (round(rnd.gauss(.32, .04), 3), rnd.randint(60, 600), 20 + s - 2015)
                for s in range(2015, 2024) if rnd.random() < .7} for p in range(60)}


def test_search_matches_every_setting(spark, players):
    rows = [(p, s, *r) for p, seasons in players.items() for s, r in seasons.items()]
    board = spark.createDataFrame(rows, "playerid long, season int, woba double, pa long, age int")
    got = tuning.search(board, BATTER).collect()
    assert len(got) == 135
    best = min((r.tune_mae, r.strength, r.w2, r.w3) for r in got)
    assert [(r.tune_mae, r.strength, r.w2, r.w3) for r in got if r.chosen] == [best]
    for r in got[::17]:
        errors = {s: [] for s in range(2018, 2024)}
        for p, s, woba, pa, _ in rows:
            guess = project(players[p], s, (5, r.w2, r.w3), r.strength)
            if s >= 2018 and pa >= 100 and guess is not None:
                errors[s].append(abs(woba - guess))
        tune = [e for s in range(2018, 2023) for e in errors[s]]
        assert (r.n_tune, r.n_holdout) == (len(tune), len(errors[2023]))
        assert r.tune_mae == pytest.approx(sum(tune) / len(tune)) and r.holdout_mae == pytest.approx(sum(errors[2023]) / r.n_holdout)


def test_replay_uses_only_what_was_known(spark):
    at = lambda y, m=11: dt.datetime(y, m, 1)
    rows = [(1, 2021, 25, .300, 400, at(2021)), (1, 2021, 25, .350, 400, at(2022, 3)), (1, 2022, 26, .310, 500, at(2022)),
            (2, 2022, 30, .330, 40, at(2022)), (2, 2022, 30, .330, 90, at(2023, 2)), (2, 2022, 30, .330, 90, at(2023, 2))]
    got = {(r.playerid, r.season): (r.known, r.revised) for r in
           tuning.replayed_projections(spark.createDataFrame(rows, FETCHED), BATTER).collect()}
    one, two = {2021: (.300, 400, 25)}, {2021: (.350, 400, 25), 2022: (.310, 500, 26)}
    assert got[1, 2022] == pytest.approx((project(one, 2022), project({2021: two[2021]}, 2022)))
    assert got[1, 2023] == pytest.approx((project(two, 2023),) * 2)
    assert got[2, 2023] == (None, pytest.approx(project({2022: (.330, 90, 30)}, 2023)))


def test_gain_interval(spark):
    rnd = random.Random(3)
    d = [rnd.gauss(.1, 1) for _ in range(400)]
    gains = spark.createDataFrame(list(enumerate(d)), "playerid long, d double")
    row = tuning.gain_interval(gains, ["playerid"]).first()
    mean = sum(d) / 400
    error = (sum((x - mean) ** 2 for x in d) / 400) ** .5 / 20
    assert row.n == 400 and row.gain == pytest.approx(mean)
    assert row.ci_lo == pytest.approx(mean - 1.96 * error, abs=.39 * error) and row.ci_hi == pytest.approx(mean + 1.96 * error, abs=.39 * error)
    again = tuning.gain_interval(gains.orderBy(F.desc("d")).repartition(3), ["playerid"]).first()
    assert (again.ci_lo, again.ci_hi) == pytest.approx((row.ci_lo, row.ci_hi))
    assert tuning.gain_interval(gains.limit(0), ["playerid"]).count() == 0
