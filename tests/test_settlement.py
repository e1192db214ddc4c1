"""Settlement, copied trades and forecasts on hand-worked trades made up for the tests."""

from __future__ import annotations

import pytest

from tests.builders import trade, trades_df
from wagerlens.plans.forecasts import calibration, resolved_assets, skill_scores
from wagerlens.plans.settlement import asset_payouts, backtest_copies, settle
from wagerlens.plans.trading import positions_frame, priced_trades
from wagerlens.sources.trades import distinct_trades

T0 = 1704067200
DAY = 86400


@pytest.fixture(scope="module")
def resolutions(spark):
    rows = [
        (4, "c1", "yes", 1.0, T0 + 9 * DAY), (2, "c1", "yes", 0.0, T0 + 9 * DAY), (9, "c1", "yes", 0.5, T0 + 8 * DAY),
        (5, "c1", "no", 0.0, T0 + 9 * DAY), (6, "c2", "back", 1.0, T0 + 5 * DAY), (7, "c2", "back", None, T0 + 6 * DAY),
    ]
    return spark.createDataFrame(rows, "notice_id long, condition_id string, asset string, payout double, resolved_time long")


@pytest.fixture(scope="module")
def trades(spark):
    rows = [
        trade(1, "w", "a", asset="yes", size=10.0, price=0.4, time=T0),
        trade(2, "v", "b", asset="yes", size=1.0, price=0.5, time=T0 + 30),
        trade(3, "v", "c", asset="yes", size=1.0, price=0.8, time=T0 + 60),
        trade(4, "w", "d", asset="yes", side="SELL", size=4.0, price=0.6, time=T0 + DAY),
        trade(5, "w", "e", asset="no", size=2.0, price=0.3, time=T0 + DAY),
        trade(6, "w", "f", asset="back", market="c2", size=2.0, price=0.3, time=T0),
        trade(7, "v", "g", asset="no", size=5.0, price=0.1, time=T0 + 10 * DAY),
    ]
    return distinct_trades(trades_df(spark, rows)).cache()


def test_last_notice_decides(resolutions):
    assert {r.asset: r.payout for r in asset_payouts(resolutions).collect()} == {"yes": 1.0, "no": 0.0}


def test_settled_markets(trades, resolutions):
    got = {(r.proxy_wallet, r.condition_id): r for r in settle(positions_frame(priced_trades(trades)), asset_payouts(resolutions)).collect()}
    assert set(got) == {("w", "c1"), ("v", "c1")}
    w = got["w", "c1"]
    assert (w.n_trades, w.trading_pnl, w.settlement_pnl, w.total_pnl, w.won) == (3, 0.8, 3.0, 3.8, True)
    assert got["v", "c1"].total_pnl == pytest.approx(0.7 - 0.5)


def test_copies_are_filled_at_the_next_price(spark, trades, resolutions):
    signals = [(1, "w", 3, "yes", "BUY", 0.4, T0), (1, "w", 3, "no", "BUY", 0.3, T0 + DAY), (1, "w", 3, "yes", "SELL", 0.6, T0), (1, "x", 4, "yes", "BUY", 0.5, T0 + 2 * DAY)]
    asked = spark.createDataFrame(signals, "run_id long, trader string, rank long, asset string, side string, price double, trade_time long")
    got = {r.trader: tuple(r)[2:] for r in backtest_copies(asked, trades, resolutions).collect()}
    assert got["w"] == (3, 2, 1, 1, pytest.approx(1 / 0.8 - 1), pytest.approx(1 / 0.4 - 1))
    assert got["x"] == (4, 1, 0, 0, 0.0, 0.0)


def test_skill_and_calibration(trades, resolutions):
    resolved = resolved_assets(resolutions)
    got = {r.proxy_wallet: r for r in skill_scores(trades, resolved).collect()}
    assert got["w"].n_bets == 2 and got["w"].edge == pytest.approx(0.5 - 0.35)
    assert got["v"].n_bets == 1 and got["v"].mean_entry == pytest.approx(0.65)
    bands = {(r.horizon_days, r.band): (r.n_assets, r.mean_price, r.mean_payout) for r in calibration(trades, resolved, [1, 8]).collect()}
    # Eight days before their first notices the last prices were those of T0 ("yes") and one day later ("no").
    assert bands == {(1, 6): (1, 0.6, 1.0), (1, 3): (1, 0.3, 0.0), (8, 4): (1, 0.4, 1.0), (8, 3): (1, 0.3, 0.0)}
