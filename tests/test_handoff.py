"""CSV hand-off files give back what went in, and so does the profile computed from them."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wagerlens.plans.collect import read_csv, write_csv
from wagerlens.plans.handoff import profile_files, profile_from_csv_files, union_collection_batches
from wagerlens.plans.positions import realized_pnl_daily
from wagerlens.plans.profile import profile_top_traders
from wagerlens.plans.specialists import wallet_category_pnl
from wagerlens.sources.tables import read_table


def test_csv_keeps_odd_text(spark, tmp_path):
    # Made-up values that CSV writers and readers are known to damage.
    texts = ["a,b", 'say "hi"', "back\\slash", '\\"', "two\nlines", "dos\r\nline", " outer ", "", None, "\U0001f600", '{"k": ["v"]}', "NA"]
    rows = [(i, text, 0.1 + i) for i, text in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, "i int, text string, x double"), str(tmp_path / "odd"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "odd"), "i int, text string, x double").collect())) == rows


def test_profile_from_files_equals_profile_from_tables(spark, sf001):
    def rows(df):
        return {(r["run_id"], r["proxy_wallet"]): r.asDict() for r in df.collect()}

    ours, stored = rows(profile_from_csv_files(spark, sf001)), rows(profile_top_traders(spark, sf001))
    assert ours.keys() == stored.keys() and ours
    for key, row in ours.items():
        for name, value in row.items():
            other = stored[key][name]
            assert value == other or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9), (key, name)


def test_profile_reads_unclean_files(spark, tmp_path):
    trades = [
        ("1", "w", "h1", "w", "c1", "2", "2024-01-01 10:00:00"),
        ("1", "w", "h2", "w", "c1", "many", "2024-01-01T12:00:00+01:00"),
        ("1", "w", "h3", "w", "c2", None, "2024-01-02"),
        ("1", "w", "h4", "w", "c2", "5", "soon"),
        ("1", "w", "h5", None, "c2", "5", "2024-01-02"),
    ]
    columns = ["run_id", "trader", "transaction_hash", "proxy_wallet", "condition_id", "size", "datetime_utc"]
    write_csv(spark.createDataFrame(trades, ", ".join(f"{c} string" for c in columns)), str(tmp_path / "t"))
    write_csv(spark.createDataFrame([("c1", "NA", ""), ("c2", "NA ", None)], "condition_id string, tag_1 string, tag_2 string"), str(tmp_path / "m"))
    [row] = profile_files(spark, str(tmp_path / "t"), columns, str(tmp_path / "m"), ["condition_id", "tag_1", "tag_2"]).collect()
    assert (row["n_trades"], row["n_markets"], row["active_days"], row["n_tags"], row["favourite_tag"]) == (3, 2, 2, 2, "NA")
    assert row["median_intertrade_s"] == (3600 + 13 * 3600) / 2


def test_batches_are_appended_whole(spark, sf001):
    union = union_collection_batches(spark, sf001)
    counts = {r["source"]: r["count"] for r in union.groupBy("source").count().collect()}
    trades = read_table(spark, sf001, "trades")
    assert counts["trade"] == trades.select("ingest_id").distinct().count()
    assert counts["position"] and counts["pnl"]
    assert union.where("source = 'pnl' AND (asset IS NOT NULL OR size IS NOT NULL)").isEmpty()


def test_category_pnl_adds_up_to_daily_pnl(spark, sf001):
    def monthly(df, month):
        totals = df.groupBy("proxy_wallet", month.alias("m")).agg(F.sum("realized_pnl").alias("pnl"))
        return {(r["proxy_wallet"], r["m"]): r["pnl"] for r in totals.collect()}

    ours = monthly(wallet_category_pnl(spark, sf001), F.col("month"))
    daily = monthly(realized_pnl_daily(spark, sf001), F.trunc("day", "month"))
    assert ours.keys() == daily.keys() and all(math.isclose(ours[k], daily[k], abs_tol=1e-6) for k in ours)
