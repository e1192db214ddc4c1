"""Trades held against the markets' outcomes: settled results per market, and what copying a trader would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import epoch_to_ts
from wagerlens.operators.asof import nearest_quote
from wagerlens.operators.dedup import first_row_per_key
from wagerlens.plans.activity import GAP_ORDER, load_distinct_trades
from wagerlens.plans.collect import COLLECT_COHORT_TRADES_SQL, cohort_trades
from wagerlens.plans.sqlparts import DISTINCT_TRADES_CTE
from wagerlens.plans.trading import POSITIONS_CTE, positions_from_trades
from wagerlens.sources import read_table
from wagerlens.storage import cut_lineage


def asset_payouts(resolutions: DataFrame) -> DataFrame:
    """What a share of each outcome token pays, by the notice that took effect last: ``asset, payout, resolved_time``.

    Tokens whose last notice withdraws an earlier one have no row."""
    last = first_row_per_key(resolutions, ["asset"], ["resolved_time", "notice_id"], ["payout", "resolved_time"], descending=True)
    return last.where(F.col("payout").isNotNull() & ~F.isnan("payout"))


def settle(positions: DataFrame, payouts: DataFrame) -> DataFrame:
    """Full PnL per wallet and market of positions whose token has a payout; shares still held are paid out."""
    gain = F.when(F.col("held") > 0, F.col("held") * (F.col("payout") - F.col("avg_cost"))).otherwise(0.0)
    sums = positions.join(payouts, "asset").groupBy("proxy_wallet", "condition_id").agg(
        epoch_to_ts(F.max("resolved_time")).alias("resolved_at"), F.sum("n_trades").alias("n_trades"),
        F.sum("realized_pnl").alias("_traded"), F.sum(gain).alias("_settled"),
    )
    return sums.select(
        "proxy_wallet", "condition_id", "resolved_at", "n_trades", F.round("_traded", 6).alias("trading_pnl"),
        F.round("_settled", 6).alias("settlement_pnl"), F.round(F.col("_traded") + F.col("_settled"), 6).alias("total_pnl"),
    ).withColumn("won", F.col("total_pnl") > 0)


def settle_wallet_markets(spark: SparkSession, root: str) -> DataFrame:
    """Every wallet's trades settled against the markets' outcomes: full PnL, and win or loss, per market."""
    return settle(positions_from_trades(spark, root), asset_payouts(read_table(spark, root, "market_resolutions")))


def _is_priced() -> F.Column:
    return F.col("asset").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf")) & ~F.isnan("price")


def backtest_copies(
    signals: DataFrame, trades: DataFrame, resolutions: DataFrame, delay_s: int = 60, wait_s: int = 86400
) -> DataFrame:
    """Result of copying each trader: every buy is filled at the next market price and held to the outcome.

    ``signals`` are the traders' own trades, ``trades`` the distinct trades of the market.  The next price is
    that of the token's first trade by any wallet ``delay_s`` to ``wait_s`` after the signal, while the market
    is open.  Each filled signal stakes 1."""
    ends = resolutions.groupBy("asset").agg(F.min("resolved_time").alias("_end"))
    market = trades.where(_is_priced()).join(ends, "asset", "left").where(F.coalesce(F.col("trade_time") < F.col("_end"), F.lit(True)))
    asked = signals.where(_is_priced() & (F.col("side") == "BUY")).select(
        "run_id", "trader", "rank", "asset", "price", "trade_time", (F.col("trade_time") + delay_s).alias("_from")
    )
    found = nearest_quote(asked, cut_lineage(market.drop("_end")), ["asset"], "_from", "trade_time", GAP_ORDER[1:], ["price"], "fill", following=True)
    fill = F.when(F.col("fill.trade_time") <= F.col("trade_time") + wait_s, F.col("fill.price"))
    held = found.withColumn("_fill", fill).join(asset_payouts(resolutions).select("asset", "payout"), "asset", "left")
    settled = F.col("_fill").isNotNull() & F.col("payout").isNotNull()

    def profit(price: str) -> F.Column:
        return F.coalesce(F.sum(F.when(settled, F.col("payout") / F.col(price) - 1)), F.lit(0.0))

    return held.groupBy("run_id", "trader", "rank").agg(
        F.count(F.lit(1)).alias("n_signals"), F.count("_fill").alias("n_filled"), F.count_if(settled).alias("n_settled"),
        profit("_fill").alias("profit"), profit("price").alias("leader_profit"),
    )


def copy_trading_backtest(spark: SparkSession, root: str, delay_s: int = 60, wait_s: int = 86400) -> DataFrame:
    """What copying each top trader of a run would have earned, next to the trader's own result."""
    signals = cut_lineage(cohort_trades(spark, root))
    return backtest_copies(signals, load_distinct_trades(spark, root), read_table(spark, root, "market_resolutions"), delay_s, wait_s)


PAYOUTS_CTE = """
payouts AS (
  SELECT asset, payout, resolved_time FROM market_resolutions
  QUALIFY row_number() OVER (PARTITION BY asset ORDER BY resolved_time DESC, notice_id DESC) = 1
), paid AS (SELECT * FROM payouts WHERE payout IS NOT NULL AND NOT isnan(payout))"""

SETTLE_WALLET_MARKETS_SQL = f"""
WITH {POSITIONS_CTE}, {PAYOUTS_CTE}, sums AS (
  SELECT proxy_wallet, condition_id, to_timestamp(max(resolved_time)) AS resolved_at, sum(n_trades)::BIGINT AS n_trades,
    sum(realized_pnl) AS traded, sum(CASE WHEN held > 0 THEN held * (payout - avg_cost) ELSE 0 END) AS settled
  FROM positions JOIN paid USING (asset) GROUP BY 1, 2
)
SELECT proxy_wallet, condition_id, resolved_at, n_trades, round(traded, 6) AS trading_pnl, round(settled, 6) AS settlement_pnl,
  round(traded + settled, 6) AS total_pnl, round(traded + settled, 6) > 0 AS won
FROM sums
"""

COPY_TRADING_BACKTEST_SQL = f"""
WITH {DISTINCT_TRADES_CTE}, {PAYOUTS_CTE}, ends AS (SELECT asset, min(resolved_time) AS ended FROM market_resolutions GROUP BY 1),
market AS (
  SELECT t.asset, t.trade_time, arg_min(t.price, (t.request_wallet, t.transaction_hash)) AS fill
  FROM distinct_trades t LEFT JOIN ends e USING (asset)
  WHERE t.asset IS NOT NULL AND isfinite(t.price) AND t.price > 0 AND (e.ended IS NULL OR t.trade_time < e.ended) GROUP BY 1, 2
), signals AS (
  SELECT * FROM ({COLLECT_COHORT_TRADES_SQL}) WHERE side = 'BUY' AND asset IS NOT NULL AND isfinite(price) AND price > 0
), filled AS (
  SELECT s.*, CASE WHEN m.trade_time <= s.trade_time + 86400 THEN m.fill END AS fill
  FROM signals s ASOF LEFT JOIN market m ON m.asset = s.asset AND s.trade_time + 60 <= m.trade_time
)
SELECT run_id, trader, rank, count(*) AS n_signals, count(fill) AS n_filled, count(fill) FILTER (payout IS NOT NULL) AS n_settled,
  coalesce(sum(payout / fill - 1), 0) AS profit, coalesce(sum(payout / price - 1) FILTER (fill IS NOT NULL), 0) AS leader_profit
FROM filled LEFT JOIN paid USING (asset) GROUP BY 1, 2, 3
"""
