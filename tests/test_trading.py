"""Positions and as-of lookups against row-by-row versions.  All trades are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import trade, trades_df
from wagerlens.operators.asof import nearest_quote
from wagerlens.operators.average_cost import average_cost_positions
from wagerlens.plans.trading import markout_frame, positions_frame, priced_trades
from wagerlens.sources.trades import distinct_trades

T0 = 1704067200


def fold(trades):
    held = cost = pnl = uncovered = 0
    for side, units, price in trades:
        if side == "BUY":
            held, cost = held + units, cost + units / 1e6 * price
        else:
            q = min(units, held)
            average = cost / held if held else 0
            pnl, cost, held = pnl + q / 1e6 * price - q * average, cost - q * average, held - q
            cost, uncovered = cost if held else 0, uncovered + units - q
    return len(trades), held / 1e6, cost / held * 1e6 if held else None, pnl, uncovered / 1e6


def random_trades(rng, n, wallet, asset, span):
    return [
        (wallet, asset, T0 + rng.randrange(span), f"{i:06d}", rng.choice(["BUY", "SELL"]), rng.randrange(1, 40) / 4, rng.randrange(1, 99) / 100)
        for i in range(n)
    ]


@pytest.mark.parametrize("bucket_s", [1, 600, 10**9])
def test_positions_do_not_depend_on_how_they_are_split(spark, bucket_s):
    rng = random.Random(bucket_s)
    rows = random_trades(rng, 4000, "busy", "a", 7200) + [r for w in "bcdef" for r in random_trades(rng, 7, w, "a", 10**6)]
    df = spark.createDataFrame(rows, "w string, a string, t long, h string, side string, size double, price double")
    got = average_cost_positions(df, ["w", "a"], ["t", "h"], F.col("side") == "BUY", F.floor(F.col("t") / bucket_s))
    found = {r.w: tuple(r)[2:] for r in got.collect()}
    assert set(found) == {r[0] for r in rows}
    for wallet, row in found.items():
        mine = sorted((r for r in rows if r[0] == wallet), key=lambda r: r[2:4])
        want = fold([(r[4], round(r[5] * 1e6), r[6]) for r in mine])
        assert (row[0], row[1], row[4]) == (want[0], want[1], want[4])
        assert row[3] == pytest.approx(want[3], abs=1e-6) and row[2] == (want[2] and pytest.approx(want[2], abs=1e-9))


def test_selling_everything_clears_the_cost(spark):
    steps = [("BUY", 10, 0.4), ("BUY", 10, 0.6), ("SELL", 5, 0.9), ("SELL", 20, 0.7), ("SELL", 1, 0.5), ("BUY", 3, 0.2)]
    rows = [trade(i, "w", f"h{i}", side=s, size=float(n), price=p, time=T0 + i * 3000) for i, (s, n, p) in enumerate(steps)]
    rows += [trade(90, "w", "x1", size=float("nan")), trade(91, "w", "x2", size=0.0), trade(92, "w", "x3", price=None)]
    rows += [trade(93, "w", "x4", side="SPLIT"), trade(94, "w", "x5", size=float("inf")), rows[0]]
    (row,) = positions_frame(priced_trades(distinct_trades(trades_df(spark, rows)))).collect()
    assert (row.n_trades, row.held, row.uncovered) == (6, 3.0, 6.0)
    assert row.avg_cost == pytest.approx(0.2) and row.realized_pnl == pytest.approx(5 * 0.4 + 15 * 0.2)


@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("bucket_s", [5, 10**6])
def test_nearest_quote_matches_a_search(spark, following, bucket_s):
    rng = random.Random(8)
    quotes = [(rng.choice("ab"), rng.randrange(300), i, float(i)) for i in range(150)] + [("a", None, 999, 0.0), ("z", 5, 998, 0.0)]
    asked = [(rng.choice(["a", "b", "none", None]), rng.choice([None, *range(-20, 330)]), i) for i in range(400)]
    q = spark.createDataFrame(quotes, "k string, t long, n long, price double")
    rows = nearest_quote(
        spark.createDataFrame(asked, "k string, at long, id long"), q, ["k"], "at", "t", ["n"], ["price"], following=following, bucket_s=bucket_s
    ).collect()
    assert len(rows) == len(asked)
    for r in rows:
        fits = [(t, n, p) for k, t, n, p in quotes if None not in (k, t, r.k, r.at) and k == r.k and (t >= r.at if following else t <= r.at)]
        assert (r.quote and tuple(r.quote)) == ((min(fits) if following else max(fits)) if fits else None)


def test_markout_of_few_trades(spark):
    rows = [
        trade(1, "w", "h1", price=0.4, size=2.0), trade(2, "v", "h2", side="SELL", price=0.5, size=1.0, time=T0 + 100),
        trade(3, "w", "h3", price=0.7, time=T0 + 100), trade(4, "w", "h4", price=0.1, time=T0 + 101 + 86400),
    ]
    got = {r.proxy_wallet: tuple(r)[1:] for r in markout_frame(priced_trades(distinct_trades(trades_df(spark, rows))), 86400).collect()}
    assert got["w"] == (3, 1, pytest.approx(0.3), 1.0)
    assert got["v"] == (1, 0, None, None)
