"""Stored tables that grow run by run or file by file.  All trades are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import trade, trades_df
from wagerlens.plans import history
from wagerlens.storage import table_path
from wagerlens.streaming import trades as stream

T0 = 1704067200


def test_smaller_ingest_id_in_a_later_file(spark, tmp_path):
    root = str(tmp_path / "raw")

    def land(*rows):
        trades_df(spark, list(rows)).coalesce(1).write.mode("append").parquet(f"{root}/trades.parquet")
        table = {(r.request_wallet, r.transaction_hash): (r.ingest_id, r.size) for r in stream.stream_trade_dedup(spark, root).collect()}
        hours = {(r.proxy_wallet, int(r.hour.timestamp()) - T0): (r.n_trades, r.notional) for r in stream.stream_wallet_hourly_notional(spark, root).collect()}
        return table, hours

    first = trade(10, "w", "a", size=2.0), trade(11, "w", "b", size=4.0), trade(12, "w", "a", size=9.0)
    table, hours = land(*first)
    assert table == {("w", "a"): (10, 2.0), ("w", "b"): (11, 4.0)} and hours == {("w", 0): (2, 3.0)}
    # Copies, a later row of a known trade, an earlier row of another one, and a new trade.
    table, hours = land(first[0], trade(13, "w", "a", size=7.0), trade(5, "w", "b", size=6.0, time=T0 + 3600), trade(14, "v", "c"))
    assert table == {("w", "a"): (10, 2.0), ("w", "b"): (5, 6.0), ("v", "c"): (14, 1.0)}
    assert hours == {("w", 0): (1, 1.0), ("w", 3600): (1, 3.0), ("v", 0): (1, 0.5)}
    table, hours = land(trade(4, "w", "b", size=8.0))
    assert table["w", "b"] == (4, 8.0) and hours == {("w", 0): (2, 5.0), ("v", 0): (1, 0.5)}
    emitted = spark.read.parquet(table_path(spark, root, "stream_trade_dedup") + "/trades")
    assert emitted.where(~F.col("corrects")).count() == 3 and emitted.where("corrects").count() == 2


def test_merge_leaves_untouched_buckets(spark, tmp_path):
    root, day = str(tmp_path / "raw"), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

    def land(*rows):
        trades_df(spark, list(rows)).coalesce(1).write.mode("append").parquet(f"{root}/trades.parquet")
        return {(r.request_wallet, r.transaction_hash): (r.run_id, r.size, r.first_seen_at.day, r.last_seen_at.day) for r in history.incremental_trade_merge(spark, root, buckets=64).collect()}

    def written(version):
        folder = table_path(spark, root, "trade_history") + f"/v{version:06d}"
        return {r[0] for r in spark.read.parquet(folder).select("request_wallet").distinct().collect()}

    names = [f"w{i}" for i in range(30)]
    table = land(*[trade(i, w, "a", run=1, fetched=day) for i, w in enumerate(names)])
    assert table == {(w, "a"): (1, 1.0, 1, 1) for w in names} and written(1) == set(names)
    later = day + dt.timedelta(days=3)
    table = land(trade(90, "w3", "a", run=2, size=5.0, fetched=later), trade(91, "w3", "b", run=2, fetched=later))
    assert table["w3", "a"] == (2, 5.0, 1, 4) and table["w3", "b"] == (2, 1.0, 4, 4) and len(table) == 31
    bucket = {r[0]: r[1] for r in spark.createDataFrame([(w,) for w in names], "request_wallet string").select("request_wallet", history.wallet_bucket(64)).collect()}
    assert written(2) == {w for w in names if bucket[w] == bucket["w3"]} != set(names)


def test_many_waiting_runs_take_few_merges(spark, tmp_path):
    root, day = str(tmp_path / "raw"), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    runs = [(run, w, h) for run in range(1, 25) for w in ("v", "w") for h in ("a", f"h{run}")]
    rows = [trade(i, w, h, run=run, size=float(run), fetched=day + dt.timedelta(hours=run)) for i, (run, w, h) in enumerate(runs)]
    trades_df(spark, rows).coalesce(1).write.parquet(f"{root}/trades.parquet")
    table = {(r.request_wallet, r.transaction_hash): (r.run_id, r.size, r.first_seen_at.hour, r.last_seen_at.day) for r in history.incremental_trade_merge(spark, root, buckets=4).collect()}
    assert len(table) == 50 and table["v", "a"] == table["w", "a"] == (24, 24.0, 1, 2)
    assert all(table[w, f"h{run}"][:2] == (run, run) for run in range(1, 25) for w in "vw")
    log = spark.read.parquet(table_path(spark, root, "trade_history") + "/_commits").collect()
    # Each merge makes the history several times larger, so 24 runs do not rewrite it 24 times.
    assert sorted(r.run_id for r in log) == list(range(1, 25)) and len({r.version for r in log}) <= 4
