"""Jobs keep stored tables and values that they have no reason to change."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.builders import FETCHED, trade, trades_df
from wagerlens.operators.dedup import without_copies
from wagerlens.operators.kmeans import assign, kmeans
from wagerlens.plans.collect import collect_cohort_pnl, collect_cohort_trades
from wagerlens.plans.feeds import clean_user_trades_page_break
from wagerlens.plans.pnl import pnl_series_gaps
from wagerlens.sources.tables import read_table
from wagerlens.storage import table_path


@pytest.mark.parametrize("job, name", [(collect_cohort_trades, "trades_data"), (collect_cohort_pnl, "pnl_data")])
def test_unknown_board_leaves_the_stored_table(spark, sf001, job, name):
    stored = job(spark, sf001).count()
    with pytest.raises(ValueError):
        job(spark, sf001, category="sports")
    assert stored and spark.read.parquet(table_path(spark, sf001, name)).count() == stored


def test_page_break_keeps_nan_and_null(spark, sf001):
    columns = ["run_id", "request_wallet", "transaction_hash", "size", "price", "outcome"]
    cleaned = clean_user_trades_page_break(spark, sf001)
    columns = [c for c in columns if c in cleaned.columns]
    assert cleaned.where(F.isnan("size")).count() > 0
    assert cleaned.select(columns).subtract(read_table(spark, sf001, "trades").select(columns)).count() == 0


def test_kmeans_ends_at_a_fixed_point(spark):
    points = spark.range(200).select(F.col("id"), (F.col("id") % 17 * F.col("id") % 29).cast("double").alias("x"), (F.col("id") % 13).cast("double").alias("y"))
    rows, centers = kmeans(points, ["x", "y"], 5, "id")
    means = {r["cluster"]: (r["x"], r["y"]) for r in rows.groupBy("cluster").agg(F.avg("x").alias("x"), F.avg("y").alias("y")).collect()}
    assert all(means[i] == pytest.approx(center) for i, center in enumerate(centers))
    again = assign(points, ["x", "y"], centers).select("id", "cluster")
    assert again.subtract(rows.select("id", "cluster")).count() == 0


def test_only_copies_are_shuffled_whole(spark):
    rows = [trade(i, "w", f"h{i}", bio="long text") for i in range(40)]
    once = without_copies(trades_df(spark, rows + rows[5:8] + rows[5:6]), "ingest_id")
    assert sorted(r.ingest_id for r in once.collect()) == list(range(40))
    single = once._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in single and "Aggregate" not in single


def test_series_gaps_are_found_within_a_body(spark, tmp_path):
    # Made-up series: a repeated time, an earlier time after a later one, a null value, and an element without a time.
    body = json.dumps([{"t": 86400, "p": 1}, {"t": "86400", "p": "2.5"}, {"p": 3}, {"t": 432000, "p": None}, {"t": 172800, "p": "x"}])
    rows = [(1, "v", "all", "1d", FETCHED, body), (1, "w", "all", "1d", FETCHED, "[]"), (1, "v", "1m", "1h", FETCHED, body)]
    schema = "run_id long, request_wallet string, interval string, fidelity string, fetched_at timestamp, body string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "pnl_responses.parquet"))
    gaps = pnl_series_gaps(spark, str(tmp_path))
    assert sorted(map(tuple, gaps.collect())) == [
        (1, "v", 4, 3, 1, 2, 86400, 432000, 2, 1), (1, "w", 0, 0, 0, 0, None, None, 0, 0),
    ]
    # Points are never sorted or grouped across bodies.
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    assert not [node for node in ("Window", "Aggregate", "Join", "Generate") if node in plan]
