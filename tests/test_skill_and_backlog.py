"""Moves between quintiles, rank correlation and restart lists on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest

from tests.builders import FETCHED, leaderboard_pages_df, trade, trades_df
from wagerlens.operators.correlation import correlations
from wagerlens.plans.backlog import missing_requests
from wagerlens.plans.collect import cohort_frame
from wagerlens.plans.skill import quintile_moves
from wagerlens.sources.leaderboard import scan_leaderboard


def test_quintile_moves_of_ten_wallets(spark):
    day = dt.date
    rows = [(f"w{i}", day(2025, 1, 3), 10.0 - i) for i in range(10)] + [("w0", day(2025, 1, 4), -100.0)]
    rows += [(f"w{i}", day(2025, 2, 3), float(i)) for i in range(5)] + [("w9", day(2025, 4, 1), 1.0)]
    got = {(r.quintile, r.next_quintile): (r.n, r.share) for r in quintile_moves(spark.createDataFrame(rows, "proxy_wallet string, day date, realized_pnl double")).collect()}
    assert set(got) == {(q, x) for q in range(1, 6) for x in range(6)}
    # January: w1 w2 | w3 w4 | w5 w6 | w7 w8 | w9 w0.  February: w4 w3 w2 w1 w0.  March has no rows; April is the last.
    assert got[1, 4] == (1, 1 / 3) and got[1, 3] == (1, 1 / 3) and got[1, 0] == (1, 1 / 3)  # w1, w2, and w4 of February
    assert got[5, 5] == (1, 1 / 3) and got[5, 0] == (2, 2 / 3)
    assert sum(n for n, _ in got.values()) == 15


def test_quintile_moves_without_rows(spark):
    empty = spark.createDataFrame([], "proxy_wallet string, day date, realized_pnl double")
    rows = quintile_moves(empty).collect()
    assert len(rows) == 30 and {(r.n, r.share) for r in rows} == {(0, None)}


def test_correlations_match_numpy(spark):
    rng = random.Random(1)
    rows = [("a", float(rng.randrange(6)), rng.gauss(0, 1)) for _ in range(200)]
    rows += [("a", None, 9.0), ("a", 9.0, None), ("flat", 1.0, 2.0), ("flat", 1.0, 3.0), ("one", 1.0, 1.0), ("none", None, 1.0)]
    got = {r.g: (r.n, r.pearson, r.spearman) for r in correlations(spark.createDataFrame(rows, "g string, x double, y double"), ["g"], "x", "y").collect()}
    x, y = np.array([r[1:] for r in rows[:200]]).T

    def ranks(v):
        return [(np.sum(v < a) + 1 + np.sum(v <= a)) / 2 for a in v]

    assert got["a"] == (200, pytest.approx(np.corrcoef(x, y)[0, 1]), pytest.approx(np.corrcoef(ranks(x), ranks(y))[0, 1]))
    assert got["flat"] == (2, None, None) and got["one"] == (1, None, None) and got["none"] == (0, None, None)


def test_backlog_follows_what_has_landed(spark):
    board = leaderboard_pages_df(spark, [(1, "OVERALL", "ALL", "PNL", [["W1", "w2", "w3"]])])
    cohort = cohort_frame(scan_leaderboard(board))
    full_page = [trade(i, "w1", f"h{i}", pos=i, market=f"m{i % 3}") for i in range(500)]
    trades = trades_df(spark, [*full_page, trade(900, "w2", "x", market="m3"), trade(901, "other", "y", market="m9"), trade(902, "w3", "z", run=2)])
    pnl = spark.createDataFrame([(1, "W1", "all", "1d"), (1, "w2", "1m", "1h"), (2, "w3", "all", "1d")], "run_id long, request_wallet string, interval string, fidelity string")
    saved = [("m0", [{"id": "1", "events": [{"id": "e0"}]}]), ("m1", []), ("m2", [{"id": "2", "events": [{"id": "e2"}]}])]
    markets = spark.createDataFrame([(m, FETCHED, json.dumps(b)) for m, b in saved], "condition_id string, fetched_at timestamp, body string")
    events = spark.createDataFrame([("e0", "{}")], "event_id string, body string")
    got = sorted(tuple(r) for r in missing_requests(cohort, trades, pnl, markets, events).collect())
    assert got == [
        (1, "event", "e2", None), (1, "market", "m3", None), (1, "pnl", "w2", None), (1, "pnl", "w3", None),
        (1, "trades", "w1", 500), (1, "trades", "w3", 0),
    ]
