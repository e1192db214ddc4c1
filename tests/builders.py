"""Small tables built by tests, shaped like the landed raw tables.

Wallets, hashes and markets here are short made-up ids for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

TRADES_SCHEMA = (
    "ingest_id long, run_id long, request_wallet string, page_offset long, page_pos int,"
    " fetched_at timestamp, proxy_wallet string, side string, asset string, condition_id string,"
    " size double, price double, trade_time long, title string, slug string, icon string,"
    " event_slug string, outcome string, outcome_index int, user_name string, pseudonym string,"
    " bio string, profile_image string, profile_image_optimized string, transaction_hash string"
)

FETCHED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def trade(ingest_id, wallet, hash_, *, run=1, offset=0, pos=0, proxy="same", side="BUY", asset="a1",
          market="c1", size=1.0, price=0.5, time=1704067200, fetched=FETCHED, user_name="u", bio=None):
    return (
        ingest_id, run, wallet, offset, pos, fetched, wallet if proxy == "same" else proxy, side, asset,
        market, size, price, time, "t", "s", None, None, "Yes", 0, user_name, None, bio, None, None, hash_,
    )


def trades_df(spark, rows):
    return spark.createDataFrame(rows, TRADES_SCHEMA)


def leaderboard_pages_df(spark, boards):
    """``boards``: list of (run_id, category, time_period, order_by, [[wallet, ...] per page])."""
    rows = []
    for run, cat, period, order, pages in boards:
        for i, wallets in enumerate(pages):
            body = [{"rank": str(i * 50 + j + 1), "proxyWallet": w, "pnl": 10.0 - j, "vol": "5"}
                    for j, w in enumerate(wallets)]
            rows.append((run, cat, period, order, i * 50, FETCHED, json.dumps(body)))
    return spark.createDataFrame(
        rows, "run_id long, category string, time_period string, order_by string, page_offset long,"
        " fetched_at timestamp, body string"
    )
