"""Jobs whose output is defined by purpose: volume-spike alerts and the classifier."""

from __future__ import annotations

from tests.builders import trade, trades_df
from wagerlens.plans import models
from wagerlens.streaming import trades as stream_trades

HOUR = 3600
T0 = 1704067200


def test_volume_spike_flags_a_busy_hour(spark, tmp_path):
    # A made-up market trading once an hour for a day, then twelve times in one hour.
    rows, n = [], 0
    for h in range(24):
        n += 1
        rows.append(trade(n, "w1", f"q{n}", market="m1", time=T0 + h * HOUR, pos=n % 500))
    for i in range(12):
        n += 1
        rows.append(trade(n, f"w{i}", f"q{n}", market="m1", time=T0 + 24 * HOUR + i, pos=n % 500))
    root = str(tmp_path / "raw")
    trades_df(spark, rows).coalesce(1).write.parquet(f"{root}/trades.parquet")
    spikes = stream_trades.stream_market_volume_spikes(spark, root).collect()
    assert [(r.condition_id, r.n_trades) for r in spikes] == [("m1", 12)]
    assert abs(spikes[0].baseline - 1.0) < 1e-12
    again = stream_trades.stream_market_volume_spikes(spark, root).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in spikes]


def test_classifier_scores_every_labelled_wallet(spark, sf001):
    rows = models.profitable_wallet_classifier(spark, sf001).collect()
    assert rows and {r.split for r in rows} <= {"train", "test"}
    assert all(0.0 <= r.probability <= 1.0 and r.prediction in (0, 1) and r.label in (0, 1) for r in rows)
    assert len({r.proxy_wallet for r in rows}) == len(rows)
