"""What kind of trader a wallet is: how long it holds, and where it earns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import epoch_to_ts, month_start
from wagerlens.plans.activity import load_distinct_trades
from wagerlens.plans.markets import scan_market_events, scan_markets
from wagerlens.plans.sqlparts import DISTINCT_TRADES_CTE
from wagerlens.sources.positions import distinct_wallet_positions, scan_closed_positions
from wagerlens.sources.tables import read_responses


def wallet_holding_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet, market and outcome token: first buy, last sell and the seconds between.

    Market makers sell within minutes of buying, position takers hold for days.  The
    time is null when a side is missing or the last sell comes before the first buy."""
    trades = load_distinct_trades(spark, root).where(F.col("asset").isNotNull())
    bought, sold = F.col("side") == "BUY", F.col("side") == "SELL"
    per = trades.groupBy("proxy_wallet", "condition_id", "asset").agg(
        F.min(F.when(bought, F.col("trade_time"))).alias("_buy"),
        F.max(F.when(sold, F.col("trade_time"))).alias("_sell"),
        F.count(F.when(bought, 1)).alias("n_buys"),
        F.count(F.when(sold, 1)).alias("n_sells"),
    )
    return per.select(
        "proxy_wallet", "condition_id", "asset",
        epoch_to_ts(F.col("_buy")).alias("first_buy"), epoch_to_ts(F.col("_sell")).alias("last_sell"),
        F.when(F.col("_sell") >= F.col("_buy"), F.col("_sell") - F.col("_buy")).alias("holding_s"),
        "n_buys", "n_sells",
    )


def wallet_category_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Realised PnL per wallet, event category (upper case, null if unknown) and UTC month.

    Positions are summed per market before the category join, so a market that holds a
    large share of all positions reaches the join as one row per wallet and month."""
    positions = distinct_wallet_positions(scan_closed_positions(read_responses(spark, root, "position_pages")))
    per_market = positions.where("timestamp IS NOT NULL AND realized_pnl IS NOT NULL").groupBy(
        "proxy_wallet", "condition_id", month_start(F.col("timestamp")).alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("realized_pnl").alias("pnl"))
    categories = scan_markets(spark, root).select("condition_id", F.col("first_event_id").alias("event_id")).join(
        scan_market_events(spark, root).select("event_id", F.upper("category").alias("category")), "event_id"
    ).select("condition_id", "category")
    return per_market.join(categories, "condition_id", "left").groupBy("proxy_wallet", "category", "month").agg(
        F.sum("n").alias("n_positions"), F.sum("pnl").alias("realized_pnl")
    )


WALLET_HOLDING_PERIODS_SQL = f"""
WITH {DISTINCT_TRADES_CTE}, per AS (
  SELECT proxy_wallet, condition_id, asset,
         min(trade_time) FILTER (side = 'BUY') AS buy, max(trade_time) FILTER (side = 'SELL') AS sell,
         count(*) FILTER (side = 'BUY') AS n_buys, count(*) FILTER (side = 'SELL') AS n_sells
  FROM distinct_trades WHERE asset IS NOT NULL GROUP BY ALL
)
SELECT proxy_wallet, condition_id, asset, to_timestamp(buy) AS first_buy, to_timestamp(sell) AS last_sell,
       CASE WHEN sell >= buy THEN sell - buy END AS holding_s, n_buys, n_sells
FROM per
"""
