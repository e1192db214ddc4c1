"""Similar sets and co-trading pairs against all pairs.  All wallets are made up for the tests."""

from __future__ import annotations

import random

from wagerlens.operators import similar_sets
from tests.builders import trade, trades_df
from wagerlens.plans.copytrade import co_trade_pairs, trades_near_others
from wagerlens.sources.trades import distinct_trades


def test_similar_sets_match_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    sets = {f"m{i}": {rng.randrange(60) for _ in range(rng.choice([1, 2, 5, 30]))} | ({99} if i % 3 else set()) for i in range(150)}
    sets |= {f"x{i}": {99} for i in range(20)} | {"alone": {1000}}
    rows = [(m, str(w), 1) for m, ws in sets.items() for w in ws] * 2 + [(None, "1", 1), ("m1", None, 1)]
    pairs = spark.createDataFrame(rows, "id string, member string, n int").repartition(4)
    want = []
    for m, a in sets.items():
        scored = sorted((-len(a & b) / len(a | b), o, len(a & b)) for o, b in sets.items() if o != m and a & b)[:10]
        want += [(m, i + 1, o, n, -s) for i, (s, o, n) in enumerate(scored)]
    for size in (2000, 37):
        monkeypatch.setattr(similar_sets, "BLOCK_SETS", size)
        assert sorted(tuple(r) for r in similar_sets.most_similar_sets(pairs).collect()) == sorted(want)
    assert similar_sets.most_similar_sets(pairs.limit(0)).count() == 0


def test_one_very_busy_minute_is_split(spark):
    rng = random.Random(9)
    rows = [("a", "BUY", f"w{rng.randrange(25):02d}", rng.randrange(60)) for _ in range(700)]
    rows += [("b", "BUY", f"w{i:02d}", 60 * i) for i in range(25)] + [(None, "BUY", "w01", 5), ("a", "SELL", "w01", 5)]
    trades = spark.createDataFrame(rows, "asset string, side string, proxy_wallet string, trade_time long")
    whole = sorted(map(tuple, co_trade_pairs(trades).collect()))
    assert len(whole) == 300
    split = co_trade_pairs(trades, cell_rows=50)
    assert sorted(map(tuple, split.collect())) == whole
    counts = {}
    for i, (a, s, w, t) in enumerate(rows):
        for b, r, v, u in rows[:i]:
            if a and (a, s) == (b, r) and w != v and abs(t - u) <= 60:
                counts[min(w, v), max(w, v)] = counts.get((min(w, v), max(w, v)), 0) + 1
    assert {(r[0], r[1]): r[2] for r in whole} == {p: n for p, n in counts.items() if n >= 3}
    # Every join that pairs trades also uses the blocks as keys.
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert [line for line in plan.splitlines() if "Join Inner" in line and "_pa" in line and "_pb" in line]


def test_distinct_trades_are_found_once(spark):
    rows = [trade(10 * i + n, w, f"{w}{i}", time=60 * i + 50 + 20 * n) for i in range(4) for n, w in enumerate("vw")]
    pairs = co_trade_pairs(distinct_trades(trades_df(spark, rows + rows[:3])))
    # v trades at 50, 110, ... and w 20 s later, in the next minute; each also meets the other's next trade after 40 s.
    assert [(r.wallet_a, r.wallet_b, r.co_trades, r.n_assets) for r in pairs.collect()] == [("v", "w", 7, 1)]
    # Both sides of the join read the stored trades instead of finding the distinct ones again.
    assert "Window" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_only_trades_near_another_wallet_are_joined(spark):
    lone = [("a", "BUY", f"w{i}", 3600 * i + 1800) for i in range(50)] + [("a", "BUY", "w0", 1800 + i) for i in range(40)]
    near = [("b", "BUY", "v", 1859), ("b", "BUY", "w", 1900), ("b", "BUY", "v", 3599), ("b", "BUY", "w", 3601), ("b", "BUY", "w", -3601), ("b", "BUY", "v", -3600)]
    trades = spark.createDataFrame(lone + near + near[:1], "asset string, side string, proxy_wallet string, trade_time long")
    kept = trades_near_others(trades).select("asset", "side", "proxy_wallet", "trade_time", "c").collect()
    assert sorted(map(tuple, kept)) == sorted((*row, 2 if row == near[0] else 1) for row in near)
    # Two copies of the first trade, and pairs on both sides of a full hour.
    assert [(r.wallet_a, r.wallet_b, r.co_trades) for r in co_trade_pairs(trades).collect()] == [("v", "w", 4)]
