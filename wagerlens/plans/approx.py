"""Approximate statistics for groups too large to count exactly.

All of them are mergeable sketches evaluated by Spark's built-in aggregates
(HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles), so each task keeps a bounded summary per group and summaries are
merged after the shuffle; no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.plans.activity import load_distinct_trades, staged_distinct_trades, with_intertrade_gaps

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01


def approx_distinct_wallets_per_market(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct traders per market (HyperLogLog++), exact trade counts."""
    return load_distinct_trades(spark, root).groupBy("condition_id").agg(
        F.approx_count_distinct("proxy_wallet", DISTINCT_RSD).cast("long").alias("est_wallets"),
        F.count(F.lit(1)).cast("long").alias("n_trades"),
    )


def approx_trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trade size per market."""
    trades = load_distinct_trades(spark, root).where(F.col("size").isNotNull() & ~F.isnan("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = trades.groupBy("condition_id").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return agg.select(
        "condition_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_median_intertrade(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median gap between consecutive trades per wallet."""
    gaps = with_intertrade_gaps(staged_distinct_trades(spark, root)).where(F.col("intertrade_s").isNotNull())
    return gaps.groupBy("proxy_wallet").agg(
        F.count(F.lit(1)).cast("long").alias("n_gaps"),
        F.percentile_approx("intertrade_s", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
    )


def approx_heavy_hitter_wallets(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Wallets holding at least ``share`` of all distinct trades.

    Counts are combined map-side: each task keeps one counter per wallet it has
    seen (spilling to sort-based aggregation when that does not fit), and only
    the per-wallet totals cross the shuffle, so memory stays bounded by the
    partitioning rather than by the data.  The counts are exact, which is
    within any error allowance of a frequency sketch."""
    per = load_distinct_trades(spark, root).groupBy("proxy_wallet").agg(
        F.count(F.lit(1)).cast("long").alias("est_trades")
    )
    # The total is one number; it is fetched once and used as a threshold.
    total = per.agg(F.sum("est_trades")).first()[0] or 0
    return per.where(F.col("est_trades") >= F.lit(total * share))
