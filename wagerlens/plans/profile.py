"""The whole chain: collect the cohort, enrich its markets, profile each wallet.

Per run, the cohort's cleaned trades (from the collect job) are profiled per
(run_id, proxy_wallet) with the activity and tag features of the profile job;
tags come from the market dimension of the enrich job.  Every stage writes
its table (trades_data, pnl_data, market_info, activity, tag_features and the
two histogram grids), so each step can be inspected or re-read on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.operators.histogram import equal_width_histograms
from wagerlens.plans.activity import ACTIVITY_NUMERIC, activity_features
from wagerlens.plans.collect import cohort_frame, cohort_pnl_frame, cohort_trades_frame
from wagerlens.plans.markets import market_info_frame, market_tags
from wagerlens.plans.sqlparts import (
    MARKET_INFO_CTE,
    SCAN_LEADERBOARD_CTE,
    sql_clean_trades,
    sql_cohort,
)
from wagerlens.plans.tags import TAG_NUMERIC, tag_features_frame, tag_sizes
from wagerlens.sources import read_table
from wagerlens.sources.tables import read_responses
from wagerlens.sources.leaderboard import scan_leaderboard
from wagerlens.sources.pnl import scan_pnl_series
from wagerlens.storage import table_path, write_table

PROFILE_KEYS = ("run_id", "proxy_wallet")
PROFILE_GAP_ORDER = ["trade_time", "trader", "transaction_hash"]


def profile_frame(trades_data: DataFrame, market_info: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Activity and tag features per (run_id, proxy_wallet) of collected trades."""
    rows = trades_data.where(
        F.col("proxy_wallet").isNotNull() & F.col("condition_id").isNotNull() & F.col("trade_time").isNotNull()
    )
    activity = activity_features(rows, PROFILE_KEYS, PROFILE_GAP_ORDER)
    tag_features = tag_features_frame(tag_sizes(rows, market_tags(market_info), PROFILE_KEYS), "size", PROFILE_KEYS)
    return activity, tag_features


def profile_top_traders(
    spark: SparkSession, root: str, max_number: int = 100, cutoff_year: int = 2022, bins: int = 50
) -> DataFrame:
    """Collect, enrich and profile the top wallets of each run; returns the profile."""
    def out(name: str) -> str:
        return table_path(spark, root, "profile", name)

    trades = read_table(spark, root, "trades")
    cohort = cohort_frame(scan_leaderboard(read_responses(spark, root, "leaderboard_pages")), max_number)
    cohort = write_table(cohort, out("cohort"))
    trades_data = write_table(cohort_trades_frame(cohort, trades, cutoff_year), out("trades_data"))
    points = scan_pnl_series(read_responses(spark, root, "pnl_responses"))
    write_table(cohort_pnl_frame(cohort, points), out("pnl_data"))
    market_info = write_table(
        market_info_frame(
            trades_data, read_responses(spark, root, "market_responses"), read_responses(spark, root, "event_responses")
        ),
        out("market_info"),
    )
    activity, tag_features = profile_frame(trades_data, market_info)
    activity = write_table(activity, out("activity"))
    tag_features = write_table(tag_features, out("tag_features"))
    write_table(equal_width_histograms(activity, ACTIVITY_NUMERIC, bins), out("activity_histograms"))
    write_table(equal_width_histograms(tag_features, TAG_NUMERIC, bins), out("tag_feature_histograms"))
    profile = activity.join(tag_features, list(PROFILE_KEYS), "left")
    return write_table(profile, out("profile"))


PROFILE_TOP_TRADERS_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE}, {sql_cohort(100)},
requested AS (
  SELECT t.* FROM trades t SEMI JOIN cohort c ON c.run_id = t.run_id AND c.trader = t.request_wallet
), {sql_clean_trades("requested", 1640995200)},
dt AS (
  SELECT run_id, proxy_wallet, condition_id, trade_time, size FROM clean_trades
  WHERE proxy_wallet IS NOT NULL AND condition_id IS NOT NULL AND trade_time IS NOT NULL
), {MARKET_INFO_CTE},
g AS (
  SELECT run_id, proxy_wallet,
         (trade_time - lag(trade_time) OVER (PARTITION BY run_id, proxy_wallet ORDER BY trade_time))::DOUBLE AS gap
  FROM dt
), a AS (
  SELECT run_id, proxy_wallet, count(*) AS n_trades, count(DISTINCT condition_id) AS n_markets,
         count(DISTINCT floor(trade_time / 86400)) AS active_days, min(trade_time) AS t0, max(trade_time) AS t1
  FROM dt GROUP BY 1, 2
), m AS (
  SELECT run_id, proxy_wallet, median(gap) AS med FROM g WHERE gap IS NOT NULL GROUP BY 1, 2
), wt AS (
  SELECT d.run_id, d.proxy_wallet, mt.tag,
         sum(CASE WHEN d.size IS NULL OR isnan(d.size) THEN 0.0 ELSE d.size END) AS tag_size
  FROM dt d JOIN market_tags mt USING (condition_id) GROUP BY 1, 2, 3
), wtf AS (
  SELECT *, CASE WHEN sum(tag_size) OVER w <> 0 THEN tag_size / sum(tag_size) OVER w END AS p
  FROM wt WINDOW w AS (PARTITION BY run_id, proxy_wallet)
), tf AS (
  SELECT run_id, proxy_wallet, count(*)::BIGINT AS n_tags, arg_min(tag, (-tag_size, tag)) AS favourite_tag,
         0.0 - coalesce(sum(CASE WHEN p > 0 THEN p * ln(p) END), 0.0) AS tag_entropy,
         coalesce(sum(p * p), 0.0) AS tag_hhi
  FROM wtf GROUP BY 1, 2
)
SELECT a.run_id, a.proxy_wallet, a.n_trades::BIGINT AS n_trades, a.n_markets::BIGINT AS n_markets,
       a.active_days::BIGINT AS active_days, to_timestamp(a.t0) AS first_trade_dt, to_timestamp(a.t1) AS last_trade_dt,
       a.n_trades / a.active_days AS trades_per_active_day, m.med AS median_intertrade_s,
       a.active_days / (floor(a.t1 / 86400) - floor(a.t0 / 86400) + 1) AS pct_days_active,
       a.n_trades / a.n_markets AS trades_per_market,
       tf.n_tags, tf.favourite_tag, tf.tag_entropy, tf.tag_hhi
FROM a LEFT JOIN m USING (run_id, proxy_wallet) LEFT JOIN tf USING (run_id, proxy_wallet)
"""
