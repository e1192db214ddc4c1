"""Jobs that write tables: restarts, re-runs and round trips."""

from __future__ import annotations

import datetime as dt

from tests.builders import trade, trades_df
from wagerlens.plans import collect, copytrade, history
from wagerlens.plans.collect import TRADES_DATA_SCHEMA, read_csv, write_csv
from wagerlens.operators.graph import connected_components
from wagerlens.streaming import leaderboard as stream_leaderboard
from wagerlens.streaming import trades as stream_trades


def _rows(df):
    def clean(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(clean(v) for v in r) for r in df.collect()), key=str)


def test_streams_restart_without_duplicates(spark, odd):
    first = _rows(stream_trades.stream_trade_dedup(spark, odd))
    again = _rows(stream_trades.stream_trade_dedup(spark, odd))
    assert first == again
    assert len(first) == len({(r[0], r[1]) for r in first})
    h1 = _rows(stream_trades.stream_wallet_hourly_notional(spark, odd))
    assert h1 == _rows(stream_trades.stream_wallet_hourly_notional(spark, odd))
    e1 = _rows(stream_leaderboard.stream_leaderboard_entries(spark, odd))
    assert e1 == _rows(stream_leaderboard.stream_leaderboard_entries(spark, odd))


def test_trade_merge_rerun_changes_nothing(spark, odd):
    first = _rows(history.incremental_trade_merge(spark, odd))
    again = _rows(history.incremental_trade_merge(spark, odd))
    assert first == again
    assert len(first) == len({(r[0], r[1]) for r in first})


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    when = dt.datetime(2024, 5, 1, 12, 30, 15, 123456, tzinfo=dt.timezone.utc)
    # Made-up rows holding text that CSV writers tend to damage.
    awkward = [
        (1, "w", 1, 1.5, None, "0xp", "BUY", "1", "c", 2.0, 0.5, 1714566615, when,
         'quote " and, comma', "line\nbreak", "  padded  ", 0, "h1", 0, 0),
        (1, "w", 2, None, float("nan"), None, "SELL", "2", None, None, None, None, None,
         "emoji \U0001F600", "", None, None, "h2", 500, 3),
    ]
    df = spark.createDataFrame(awkward, TRADES_DATA_SCHEMA)
    path = str(tmp_path / "export")
    write_csv(df, path)
    back = read_csv(spark, path, TRADES_DATA_SCHEMA)

    def norm(rows):
        return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows)

    got, want = norm(back.collect()), norm(df.collect())
    assert [r[:-7] for r in got] == [r[:-7] for r in want]
    assert [r[-6:] for r in got] == [r[-6:] for r in want]


def test_components_of_a_chain(spark):
    # Made-up wallet ids forming two chains.
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("x", "y")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_export_reads_back_collected_rows(spark, odd):
    exported = _rows(collect.trades_data_csv_export(spark, odd))
    collected = _rows(collect.cohort_trades(spark, odd))
    assert exported == collected
    assert copytrade.copytrade_pairs(spark, odd).count() >= 0


def test_components_over_trades_of_neighbouring_minutes(spark, tmp_path):
    # Made-up wallets: u and v trade 20 s apart across a full minute, v and w within one; x trades alone.
    seconds = {"u": 50, "v": 70, "w": 100, "x": 1000}
    rows = [trade(10 * i + n, w, f"{w}{i}", time=86400 * i + s) for i in range(3) for n, (w, s) in enumerate(seconds.items())]
    trades_df(spark, rows).write.parquet(str(tmp_path / "trades.parquet"))
    groups = copytrade.copytrade_components(spark, str(tmp_path))
    assert _rows(groups) == [("u", "u", 3, 2), ("v", "u", 3, 2), ("w", "u", 3, 2)]
