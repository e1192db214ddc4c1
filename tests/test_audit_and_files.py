"""Unreadable amounts, numeric columns and old trade files.  All rows are made up for the tests."""

from __future__ import annotations

import json

import numpy as np
import pytest

from tests.builders import FETCHED, leaderboard_pages_df, trade, trades_df
from wagerlens.plans.audit import audited_realized_pnl
from wagerlens.plans.collect import cohort_feed_coverage
from wagerlens.plans.describe import describe_numeric
from wagerlens.plans.legacy import read_trade_files
from wagerlens.storage import table_path


def _pages(spark, root, pages):
    rows = [(1, wallet, 0, FETCHED, json.dumps([{"asset": "a", "timestamp": i, "realizedPnl": x} if x != "absent" else {"asset": "a", "timestamp": i} for i, x in body])) for wallet, body in pages]
    spark.createDataFrame(rows, "run_id long, request_wallet string, page_offset long, fetched_at timestamp, body string").write.parquet(f"{root}/position_pages.parquet")


def test_unreadable_amounts_are_reported(spark, tmp_path):
    root = str(tmp_path)
    good = [(1, 1.5), (1, "1.50"), (1, " 1.5 "), (2, None), (2, "absent"), (2, ""), (3, "-2e0"), (4, 0.1)]
    _pages(spark, root, [("good", good), ("bad", [(1, 5), (2, "1,5"), (2, "1,5"), (2, "n/a"), (3, "1e999"), (4, True)]), ("", [(1, 1)])])
    got = {r.request_wallet: tuple(r)[2:] for r in audited_realized_pnl(spark, root).collect()}
    assert got == {"good": (4, 1, 0, -0.4), "bad": (5, 0, 4, None)}
    errors = spark.read.parquet(table_path(spark, root, "realized_pnl_errors")).collect()
    assert sorted((r.request_wallet, r.saved_pnl or "") for r in errors) == [("", ""), ("bad", "1,5"), ("bad", "1,5"), ("bad", "1e999"), ("bad", "n/a"), ("bad", "true")]
    with pytest.raises(Exception, match="not a number"):
        audited_realized_pnl(spark, root, strict=True).collect()


def test_numeric_columns_are_found_by_type(spark):
    rng = np.random.default_rng(3)
    values = [0.0] * 40 + rng.normal(size=61).tolist()
    rows = [(f"w{i}", v, i % 7, "5", i % 2 == 0, None) for i, v in enumerate([*values, float("nan"), None])]
    table = spark.createDataFrame(rows, "id string, x double, n int, digits string, flag boolean, nothing decimal(9,2)")
    got = {r.feature: r for r in describe_numeric({"t": (table, "id"), "empty": (table.limit(0).select("id", "x"), "id")}).where("source = 't'").collect()}
    assert set(got) == {"x", "n", "nothing"}
    x = got["x"]
    assert (x.n, x.n_missing, x.min, x.max) == (101, 2, min(values), max(values))
    assert [x.p25, x.median, x.p75, x["mean"]] == pytest.approx([*np.quantile(values, [0.25, 0.5, 0.75]), np.mean(values)])
    assert (got["nothing"].n, got["nothing"].n_missing, got["nothing"].median) == (0, 103, None)


def test_old_files_with_many_spellings_of_missing(spark, tmp_path):
    text = (
        'rank,trader,size,price,timestamp,datetime_utc,outcome,title,outcomeIndex,transactionHash\n'
        '1.0,w,NaN,0.5,1704067200.0,2024-01-01 00:00:00+00:00,None,"a ""b"", c\nd ",1,h1\n'
        '2,w,many,"N/A",1704067200,2024-01-01,null ,na,"",h2\n'
    )
    (tmp_path / "run_id=7").mkdir()
    (tmp_path / "run_id=7" / "trades.csv").write_text(text)
    trades, unread = read_trade_files(spark, str(tmp_path))
    first, second = trades.orderBy("transaction_hash").collect()
    assert (first.run_id, first["rank"], first.size, first.price, first.trade_time) == (7, 1, None, 0.5, 1704067200)
    assert (first.outcome, first.title, first.outcome_index, first.asset) == (None, 'a "b", c\nd ', 1, None)
    assert first.datetime_utc == second.datetime_utc is not None
    assert (second.size, second.price, second.outcome, second.title, second.outcome_index) == (None, None, "null ", "na", None)
    assert [tuple(r) for r in unread.collect()] == [(7, "w", "h2", "size", "many")]
    kept, _ = read_trade_files(spark, str(tmp_path), na_values=["many"])
    assert [(r.outcome, r.size) for r in kept.orderBy("transaction_hash").collect()] == [("None", None), ("null ", None)]


def test_feed_that_ends_on_the_last_page_is_not_cut(spark, tmp_path):
    root = str(tmp_path)
    leaderboard_pages_df(spark, [(1, "OVERALL", "ALL", "PNL", [["ends", "full", "on"]])]).write.parquet(f"{root}/leaderboard_pages.parquet")
    rows = [trade(i, w, f"{w}{i}", offset=o, pos=p) for i, (w, o, p) in enumerate([("ends", 10000, 7), ("full", 10000, 499), ("on", 10500, 0)])]
    trades_df(spark, rows).write.parquet(f"{root}/trades.parquet")
    assert {r.trader: r.truncated_by_cap for r in cohort_feed_coverage(spark, root).collect()} == {"ends": False, "full": True, "on": True}
