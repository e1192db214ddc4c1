"""Trading results rebuilt from trades alone: positions and price moves after a trade.

They cover every wallet whose trades were collected, also those without saved closed positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import ratio
from wagerlens.operators.asof import nearest_quote
from wagerlens.operators.average_cost import average_cost_positions
from wagerlens.plans.activity import GAP_ORDER, load_distinct_trades
from wagerlens.plans.sqlparts import DISTINCT_TRADES_CTE
from wagerlens.storage import cut_lineage

POSITION_KEYS = ["proxy_wallet", "condition_id", "asset"]


def _is_finite(name: str) -> F.Column:
    return F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(F.col(name)) != float("inf"))


def priced_trades(trades: DataFrame) -> DataFrame:
    """Distinct trades that move a position: a known token and side, a finite price and a finite size above 0."""
    return trades.where(
        F.col("asset").isNotNull() & F.col("side").isin("BUY", "SELL")
        & _is_finite("price") & _is_finite("size") & (F.col("size") > 0)
    )


def staged_priced_trades(spark: SparkSession, root: str) -> DataFrame:
    """Priced trades, deduplicated once and checkpointed, for jobs that read them in several branches."""
    return cut_lineage(priced_trades(load_distinct_trades(spark, root)))


def positions_frame(trades: DataFrame) -> DataFrame:
    """Positions of the given priced trades, one row per wallet, market and outcome token."""
    hour = F.floor(F.col("trade_time") / 3600)
    return average_cost_positions(trades, POSITION_KEYS, GAP_ORDER, F.col("side") == "BUY", hour)


def positions_from_trades(spark: SparkSession, root: str) -> DataFrame:
    """Shares held, average cost and realised PnL per wallet and outcome token, by average cost.

    ``uncovered`` are shares sold but never seen bought; they earn nothing."""
    return positions_frame(priced_trades(load_distinct_trades(spark, root)))


def markout_frame(trades: DataFrame, horizon_s: int) -> DataFrame:
    """How the price moved in favour of the given priced trades within ``horizon_s``, per wallet."""
    lookups = trades.select(
        "asset", "proxy_wallet", "side", "size", "price", "trade_time", (F.col("trade_time") + horizon_s).alias("until")
    )
    later = nearest_quote(lookups, trades, ["asset"], "until", "trade_time", GAP_ORDER[1:], ["price"], "later")
    # The last trade by then is the trade itself, or one of the same second, when none came after it.
    move = F.when(F.col("later.trade_time") > F.col("trade_time"), F.col("later.price") - F.col("price"))
    edges = later.select("proxy_wallet", "size", F.when(F.col("side") == "BUY", move).otherwise(-move).alias("edge"))
    marked = F.col("edge").isNotNull()
    sums = edges.groupBy("proxy_wallet").agg(
        F.count(F.lit(1)).alias("n_trades"), F.count("edge").alias("n_marked"),
        F.sum(F.col("edge") * F.col("size")).alias("_edge"), F.sum(F.when(marked, F.col("size"))).alias("_size"),
        F.count_if(F.col("edge") > 0).alias("_wins"),
    )
    return sums.select(
        "proxy_wallet", "n_trades", "n_marked", ratio(F.col("_edge"), F.col("_size")).alias("avg_edge"),
        ratio(F.col("_wins"), F.col("n_marked")).alias("win_share"),
    )


def wallet_trade_markout(spark: SparkSession, root: str, horizon_s: int = 86400) -> DataFrame:
    """Trading skill per wallet: the size-weighted price move in favour of its trades over the next day.

    The later price is that of the token's last trade within ``horizon_s`` after the trade."""
    return markout_frame(staged_priced_trades(spark, root), horizon_s)


PRICED_TRADES_CTE = f"""{DISTINCT_TRADES_CTE}, priced_trades AS (
  SELECT * FROM distinct_trades WHERE asset IS NOT NULL AND side IN ('BUY', 'SELL')
    AND isfinite(price) AND isfinite(size) AND size > 0
)"""

#: One list of steps per position, folded from left to right.
POSITIONS_CTE = f"""{PRICED_TRADES_CTE}, steps AS (
  SELECT proxy_wallet, condition_id, asset, count(*) AS n_trades,
    list({{'s': (CASE WHEN side = 'BUY' THEN 1 ELSE -1 END) * round(size * 1000000)::BIGINT, 'p': price, 'held': 0::BIGINT,
           'cost': 0::DOUBLE, 'pnl': 0::DOUBLE, 'uncovered': 0::BIGINT}}
         ORDER BY trade_time, request_wallet, transaction_hash) AS l
  FROM priced_trades GROUP BY 1, 2, 3
), folded AS (
  SELECT * EXCLUDE (l), list_reduce(list_prepend(
    {{'s': 0::BIGINT, 'p': 0::DOUBLE, 'held': 0::BIGINT, 'cost': 0::DOUBLE, 'pnl': 0::DOUBLE, 'uncovered': 0::BIGINT}}, l),
    lambda a, x: CASE WHEN x.s >= 0
      THEN {{'s': 0::BIGINT, 'p': 0::DOUBLE, 'held': a.held + x.s, 'cost': a.cost + x.s / 1000000.0 * x.p, 'pnl': a.pnl, 'uncovered': a.uncovered}}
      ELSE {{'s': 0::BIGINT, 'p': 0::DOUBLE, 'held': greatest(a.held + x.s, 0),
             'cost': CASE WHEN a.held + x.s <= 0 THEN 0 ELSE a.cost * (a.held + x.s) / a.held END,
             'pnl': a.pnl + CASE WHEN a.held = 0 THEN 0
                    ELSE least(-x.s, a.held) / 1000000.0 * (x.p - a.cost / (a.held / 1000000.0)) END,
             'uncovered': a.uncovered + greatest(-x.s - a.held, 0)}} END) AS f
  FROM steps
), positions AS (
  SELECT proxy_wallet, condition_id, asset, n_trades, f.held / 1000000.0 AS held,
    CASE WHEN f.held > 0 THEN f.cost / (f.held / 1000000.0) END AS avg_cost,
    f.pnl AS realized_pnl, f.uncovered / 1000000.0 AS uncovered
  FROM folded
)"""

POSITIONS_FROM_TRADES_SQL = f"WITH {POSITIONS_CTE} SELECT * FROM positions"

WALLET_TRADE_MARKOUT_SQL = f"""
WITH {PRICED_TRADES_CTE}, seconds AS (
  SELECT asset, trade_time, arg_max(price, (request_wallet, transaction_hash)) AS price FROM priced_trades GROUP BY 1, 2
), marked AS (
  SELECT t.proxy_wallet, t.size,
    CASE WHEN s.trade_time > t.trade_time THEN (s.price - t.price) * (CASE WHEN t.side = 'BUY' THEN 1 ELSE -1 END) END AS edge
  FROM priced_trades t ASOF LEFT JOIN seconds s ON s.asset = t.asset AND t.trade_time + 86400 >= s.trade_time
)
SELECT proxy_wallet, count(*) AS n_trades, count(edge) AS n_marked,
  sum(edge * size) / sum(size) FILTER (edge IS NOT NULL) AS avg_edge,
  CASE WHEN count(edge) > 0 THEN count(*) FILTER (edge > 0) / count(edge) END AS win_share
FROM marked GROUP BY 1
"""
