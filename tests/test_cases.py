"""Hand-worked cases for the edges of each operator."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tests.builders import leaderboard_pages_df, trade, trades_df
from wagerlens.functions import body_shape, json_double, json_long, year_start_epoch
from wagerlens.operators.feeds import until_page_repeats
from wagerlens.operators.histogram import equal_width_histograms
from wagerlens.plans.activity import activity_features
from wagerlens.plans.feeds import clean_trades_keep_first, clean_trades_page_break
from wagerlens.plans.leaderboard import board_frame, first_n_wallets
from wagerlens.plans.markets import market_info_frame
from wagerlens.plans.positions import realized_pnl_series
from wagerlens.plans.tags import tag_features_frame, tag_sizes
from wagerlens.sources.leaderboard import scan_leaderboard
from wagerlens.sources.markets import leading_tags
from wagerlens.sources.positions import scan_closed_positions

T0 = 1704067200  # 2024-01-01 00:00:00 UTC


def test_year_start_epoch():
    assert year_start_epoch(2022) == 1640995200
    assert year_start_epoch(2024) == T0
    with pytest.raises(ValueError):
        year_start_epoch(1969)


def test_json_number_parsing(spark):
    df = spark.createDataFrame([("1.5",), (" -2 ",), ("1e3",), ("abc",), ("NaN",), (None,), ("3.0",)], "x string")
    got = df.select(json_double(F.col("x")).alias("d"), json_long(F.col("x")).alias("l")).collect()
    assert [r.d for r in got] == [1.5, -2.0, 1000.0, None, None, None, 3.0]
    assert [r.l for r in got] == [None, -2, 1000, None, None, None, 3]


def test_body_shapes(spark):
    bodies = ["[]", "[1]", "{}", '{"a":1}', '"x"', "12", "null", "not json", "[1,"]
    bodies += ['{"a":1,"a":2}', '[{"a":"\'","a":2}]', '{"a":1} x', "{'a':1}", "[1]]", "1,2", "", '{"a":"' + "é\\n'" * 50_000 + '","a":1}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.s for r in df.select(body_shape(F.col("body")).alias("s")).collect()]
    assert got == ["empty_array", "array", "empty_object", "object", "other", "other", "other", "invalid", "invalid",
                   "object", "array", "invalid", "invalid", "invalid", "invalid", "invalid", "object"]


def _feature_trades(spark):
    # Features case: times in 2024, UTC; wallets A-D and markets c1-c4 are made up.
    day = 86400
    rows = [
        ("A", "c1", T0, 10.0), ("A", "c1", T0, float("nan")), ("A", "c2", T0 + 60, 30.0),
        ("A", "c3", T0 + 3 * day, 5.0), ("A", None, T0 + 4 * day, 9.0), ("A", "c1", None, 9.0),
        (None, "c1", T0 + 4 * day, 9.0), ("B", "c2", T0 + 2 * day - 1, 0.0),
        ("C", "c3", T0 + 2 * day + 43200, 7.0), ("C", "c3", T0 + 2 * day + 43210, 1.0),
        ("C", "c3", T0 + 2 * day + 43230, 1.0), ("D", "c4", T0 + day, 4.0),
    ]
    data = [
        (w, m, t, s, f"h{i}", "rw") for i, (w, m, t, s) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        data, "proxy_wallet string, condition_id string, trade_time long, size double, transaction_hash string,"
        " request_wallet string"
    )
    return df.where(F.col("proxy_wallet").isNotNull() & F.col("condition_id").isNotNull() & F.col("trade_time").isNotNull())


def _tags(spark):
    return spark.createDataFrame(
        [("c1", "Crypto"), ("c1", "Sports"), ("c2", "Sports"), ("c2", "Tennis"), ("c4", "Politics")],
        "condition_id string, tag string",
    )


def test_activity_features_hand_worked(spark):
    got = {r.proxy_wallet: r for r in activity_features(_feature_trades(spark)).collect()}
    a = got["A"]
    assert (a.n_trades, a.n_markets, a.active_days) == (4, 3, 2)
    assert a.trades_per_active_day == 2.0 and a.median_intertrade_s == 60.0
    assert a.pct_days_active == 0.5 and abs(a.trades_per_market - 4 / 3) < 1e-12
    assert got["B"].median_intertrade_s is None and got["B"].pct_days_active == 1.0
    assert got["C"].median_intertrade_s == 15.0 and got["C"].trades_per_market == 3.0
    assert got["D"].n_trades == 1


def test_tag_features_hand_worked(spark):
    sizes = tag_sizes(_feature_trades(spark), _tags(spark))
    by_size = {r.proxy_wallet: r for r in tag_features_frame(sizes, "size").collect()}
    by_name = {r.proxy_wallet: r for r in tag_features_frame(sizes, "name").collect()}
    assert set(by_size) == {"A", "B", "D"}
    assert by_size["A"].n_tags == 3 and by_size["A"].favourite_tag == "Sports"
    assert by_name["A"].favourite_tag == "Crypto"
    assert abs(by_size["A"].tag_entropy - 0.974315) < 1e-6 and abs(by_size["A"].tag_hhi - 0.40625) < 1e-12
    b = by_size["B"]
    assert (b.n_tags, b.tag_entropy, b.tag_hhi) == (2, 0.0, 0.0) and math.copysign(1, b.tag_entropy) == 1
    assert (by_size["D"].tag_entropy, by_size["D"].tag_hhi) == (0.0, 1.0)


def test_page_break_worked_example(spark):
    rows = [("r", i // 3 * 500, i % 3, i, h) for i, h in enumerate("aabcbddef")]
    # Another request starts with a page that keeps nothing of its second half, and one that repeats at once.
    rows += [("s", i // 4 * 500, i % 4, 100 + i, h) for i, h in enumerate("abbcacdeecba")]
    df = spark.createDataFrame(rows, "wallet string, page_offset long, page_pos int, n long, h string")
    kept = until_page_repeats(df, "h", "n", ["wallet"]).orderBy("n").collect()
    assert "".join(r.h for r in kept) == "acbd" + "ab" + "ec"
    assert "Python" not in until_page_repeats(df, "h", "n", ["wallet"])._jdf.queryExecution().executedPlan().toString()


def _paged_feed(spark):
    hashes = [list("aab"), list("cbd"), list("def")]
    rows = []
    n = 0
    for p, page in enumerate(hashes):
        for i, h in enumerate(page):
            n += 1
            rows.append(trade(n, "w1", h, offset=p * 500, pos=i, time=T0 + 1000 - n))
    rows.append(trade(1, "w1", "a", offset=0, pos=0, time=T0 + 999))  # a re-delivered copy
    return trades_df(spark, rows)


def test_feed_dedup_modes(spark):
    feed = _paged_feed(spark)
    keep_first = [r.transaction_hash for r in clean_trades_keep_first(feed).orderBy("seq").collect()]
    page_break = [r.transaction_hash for r in clean_trades_page_break(feed).orderBy("seq").collect()]
    assert keep_first == list("abcdef")
    assert page_break == list("acbd")


def test_offset_cap_and_stop_page(spark):
    rows = [trade(1, "w", "x1", offset=9500), trade(2, "w", "x2", offset=10000), trade(3, "w", "x3", offset=10500)]
    kept = {r.transaction_hash for r in clean_trades_keep_first(trades_df(spark, rows)).collect()}
    assert kept == {"x1", "x2"}
    y = {2023: year_start_epoch(2023) + 5, 2024: T0 + 5, 2025: year_start_epoch(2025) + 5}
    rows = [
        trade(1, "w", "p1", offset=0, pos=0, time=y[2025]), trade(2, "w", "p2", offset=0, pos=1, time=y[2023]),
        trade(3, "w", "p3", offset=0, pos=2, time=y[2024]), trade(4, "w", "p4", offset=500, pos=0, time=y[2025]),
    ]
    kept = {r.transaction_hash for r in clean_trades_keep_first(trades_df(spark, rows), 2024).collect()}
    assert kept == {"p1", "p3"}
    rows = [trade(1, "w", "q1", time=1640995199), trade(2, "w", "q2", pos=1, time=1640995200)]
    kept = {r.transaction_hash for r in clean_trades_keep_first(trades_df(spark, rows), 2022).collect()}
    assert kept == {"q2"}


def test_running_realized_pnl_masks_null(spark):
    rows = [(1, "w", 0, 2, "w", "c", "a", 0, T0 + 3, -2.0), (1, "w", 0, 1, "w", "c", "a", 0, T0 + 2, None),
            (1, "w", 0, 0, "w", "c", "a", 0, T0 + 1, 5.0)]
    df = spark.createDataFrame(
        rows, "run_id long, request_wallet string, page_offset long, seq long, proxy_wallet string,"
        " condition_id string, asset string, outcome_index int, timestamp long, realized_pnl double"
    )
    got = [r.cum_realized_pnl for r in realized_pnl_series(df).orderBy("timestamp").collect()]
    assert got == [5.0, None, 3.0]


def test_leading_tags(spark):
    df = spark.createDataFrame(
        [(["a", "", "b"],), ([None, "b"],), ([f"t{i}" for i in range(7)],), ([],)], "labels array<string>"
    )
    got = [r.t for r in df.select(leading_tags(F.col("labels"), 6).alias("t")).collect()]
    assert got == [["a"], [], [f"t{i}" for i in range(6)], []]


def test_market_lookup_shapes_mark_missing(spark):
    trades = spark.createDataFrame([("m1",), ("m2",), ("m3",), ("m4",), (None,)], "condition_id string")
    when = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    later = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    market = {"id": "9", "volume": "12.5", "active": True, "events": [{"id": "e1"}]}
    responses = spark.createDataFrame(
        [("m1", when, "[]"), ("m2", when, "{}"), ("m3", when, "[{}]"), ("m4", when, json.dumps([market])),
         ("m1", later - dt.timedelta(days=40), json.dumps([market]))],
        "condition_id string, fetched_at timestamp, body string",
    )
    events = spark.createDataFrame(
        [("e1", when, json.dumps({"id": "e1", "category": None, "tags": [{"label": "X"}, {"label": ""}, {"label": "Y"}]}))],
        "event_id string, fetched_at timestamp, body string",
    )
    got = {r.condition_id: r for r in market_info_frame(trades, responses, events).collect()}
    assert set(got) == {"m1", "m2", "m3", "m4"}
    assert [got[m]._missing for m in ("m1", "m2", "m3", "m4")] == [True, True, True, False]
    m4 = got["m4"]
    assert m4.volume == 12.5 and m4.active is True and m4.tag_1 == "X" and m4.tag_2 is None


def _board(spark, pages):
    entries = scan_leaderboard(leaderboard_pages_df(spark, [(1, "OVERALL", "ALL", "PNL", pages)]))
    return board_frame(entries)


def test_top_traders_exact_and_whole_pages(spark, tmp_path):
    from wagerlens.plans import leaderboard as lb

    pages = [["A", "B"], ["C", "D"], ["E", "F"], []]
    board = _board(spark, pages)
    exact = [r.proxy_wallet for r in first_n_wallets(board, 3).orderBy("position").collect()]
    assert exact == ["a", "b", "c"]
    root = str(tmp_path)
    leaderboard_pages_df(spark, [(1, "OVERALL", "ALL", "PNL", pages)]).write.parquet(f"{root}/leaderboard_pages.parquet")
    whole = [r.proxy_wallet for r in lb.top_traders_whole_pages(spark, root, max_number=3).orderBy("position").collect()]
    assert whole == ["a", "b", "c", "d"]


def test_invalid_board_choice_is_empty(spark):
    entries = scan_leaderboard(leaderboard_pages_df(spark, [(1, "sports", "ALL", "PNL", [["A"]])]))
    assert board_frame(entries, "sports").count() == 0
    assert board_frame(entries, None).count() == 0
    assert board_frame(entries, "OVERALL", "YEAR").count() == 0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0, 3.0), (5.0, 3.0), (10.0, 3.0), (None, 3.0)], "x double, c double")
    rows = equal_width_histograms(df, ["x", "c"], 50).where("n > 0").collect()
    x = sorted((r.bin, r.n) for r in rows if r.feature == "x")
    assert x == [(0, 1), (25, 1), (49, 1)]
    (c,) = [r for r in rows if r.feature == "c"]
    assert (c.bin, c.n) == (25, 4) and abs(c.lo - 3.0) < 1e-12 and abs(c.hi - 3.02) < 1e-12
    grid = equal_width_histograms(df, ["x", "c"], 50)
    assert grid.count() == 100
    const_edges = grid.where("feature = 'c'").agg(F.min("lo"), F.max("hi")).first()
    assert (const_edges[0], const_edges[1]) == (2.5, 3.5)


def test_union_batches_fills_missing_columns(spark):
    from wagerlens.operators.feeds import union_batches

    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(2, 3.5)], "id long, b double")
    rows = sorted(tuple(r) for r in union_batches([a, b]).collect())
    assert rows == [(1, "x", None), (2, None, 3.5)]
    assert union_batches([], "id long").count() == 0


def test_parse_utc_ignores_session_zone(spark):
    from wagerlens.functions import parse_utc

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [("2024-01-01 00:00:00",), ("2024-01-01",), ("2024-01-01T05:00:00+05:00",), ("junk",), (None,)], "x string"
        )
        got = [r.s for r in df.select(F.unix_seconds(parse_utc(F.col("x"))).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [T0, T0, T0, None, None]


def test_strict_number_rejects_text(spark):
    from pyspark.errors import PySparkException

    from wagerlens.functions import strict_number

    ok = spark.createDataFrame([("1.5",), ("-2",), (None,)], "x string")
    assert [r.v for r in ok.select(strict_number(F.col("x")).alias("v")).collect()] == [1.5, -2.0, None]
    bad = spark.createDataFrame([("1.5",), ("abc",)], "x string")
    with pytest.raises(PySparkException):
        bad.select(strict_number(F.col("x"))).collect()


def test_objects_without_fields_are_rows_of_nulls(spark):
    body = '[{"proxyWallet": "w"}, {}, 5, null, []]'
    pages = spark.createDataFrame([(1, "r", 0, body)], "run_id long, request_wallet string, page_offset long, body string")
    assert [(r.pos, r.proxy_wallet) for r in scan_closed_positions(pages).orderBy("pos").collect()] == [(0, "w"), (1, None)]
    board = leaderboard_pages_df(spark, [(1, "OVERALL", "ALL", "PNL", [["w"]])]).withColumn("body", F.lit(body))
    assert [(r.pos, r.proxy_wallet, r.pnl) for r in scan_leaderboard(board).orderBy("pos").collect()] == [(0, "w", None), (1, None, None)]
