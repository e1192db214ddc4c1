"""How well prices and wallets forecast outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import notional
from wagerlens.plans.activity import GAP_ORDER, load_distinct_trades
from wagerlens.plans.settlement import PAYOUTS_CTE, asset_payouts
from wagerlens.plans.sqlparts import DISTINCT_TRADES_CTE
from wagerlens.sources import read_table

HORIZONS_DAYS = (1, 7, 30)


def resolved_assets(resolutions: DataFrame) -> DataFrame:
    """Outcome tokens with a payout, and the time of their first notice: ``asset, payout, ended``."""
    first = resolutions.groupBy("asset").agg(F.min("resolved_time").alias("ended"))
    return asset_payouts(resolutions).select("asset", "payout").join(first, "asset")


def skill_scores(trades: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per wallet, how much more often its bets came true than the prices it paid implied.

    All purchases of one token are one bet at their mean price.  ``z_score`` sets the surplus against
    what chance alone would give."""
    bought = trades.where(
        (F.col("side") == "BUY") & (F.col("price") > 0) & (F.col("price") < 1) & (F.col("size") > 0) & (F.col("size") < float("inf"))
    )
    bets = bought.join(resolved, "asset").where(F.col("trade_time") < F.col("ended")).groupBy("proxy_wallet", "asset").agg(
        F.first("payout").alias("payout"), (F.sum(notional(F.col("size"), F.col("price"))) / F.sum("size")).alias("entry")
    )
    sums = bets.groupBy("proxy_wallet").agg(
        F.count(F.lit(1)).alias("n_bets"), F.avg("payout").alias("mean_payout"), F.avg("entry").alias("mean_entry"),
        F.sqrt(F.sum(F.col("entry") * (1 - F.col("entry")))).alias("_spread"),
    )
    edge = F.col("mean_payout") - F.col("mean_entry")
    return sums.select(
        "proxy_wallet", "n_bets", "mean_payout", "mean_entry", F.round(edge, 9).alias("edge"),
        F.round(F.try_divide(F.col("n_bets") * edge, F.col("_spread")), 9).alias("z_score"),
    )


def wallet_skill_vs_luck(spark: SparkSession, root: str) -> DataFrame:
    """Skill or luck: whether a wallet's bets came true more often than the prices it paid implied."""
    return skill_scores(load_distinct_trades(spark, root), resolved_assets(read_table(spark, root, "market_resolutions")))


def calibration(trades: DataFrame, resolved: DataFrame, horizons_days: Sequence[int] = HORIZONS_DAYS) -> DataFrame:
    """Mean payout by price band, for the last price of each token some days before its market was resolved."""
    priced = trades.where(F.col("price").between(0, 1)).join(resolved, "asset")
    days = priced.withColumn("horizon_days", F.explode(F.array(*[F.lit(int(d)) for d in horizons_days])))
    last = days.where(F.col("trade_time") <= F.col("ended") - 86400 * F.col("horizon_days")).groupBy("horizon_days", "asset").agg(
        F.max_by("price", F.struct(*GAP_ORDER)).alias("price"), F.first("payout").alias("payout")
    )
    band = sum((F.col("price") >= b / 10).cast("int") for b in range(1, 10))
    return last.groupBy("horizon_days", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_assets"), F.avg("price").alias("mean_price"), F.avg("payout").alias("mean_payout"),
        F.avg((F.col("price") - F.col("payout")) * (F.col("price") - F.col("payout"))).alias("brier"),
    )


def market_price_calibration(spark: SparkSession, root: str, horizons_days: Sequence[int] = HORIZONS_DAYS) -> DataFrame:
    """How well market prices forecast outcomes a day, a week and a month before resolution."""
    return calibration(load_distinct_trades(spark, root), resolved_assets(read_table(spark, root, "market_resolutions")), horizons_days)


RESOLVED_CTE = f"""{DISTINCT_TRADES_CTE}, {PAYOUTS_CTE}, resolved AS (
  SELECT p.asset, p.payout, e.ended FROM paid p
  JOIN (SELECT asset, min(resolved_time) AS ended FROM market_resolutions GROUP BY 1) e USING (asset)
)"""

WALLET_SKILL_VS_LUCK_SQL = f"""
WITH {RESOLVED_CTE}, bets AS (
  SELECT t.proxy_wallet, t.asset, any_value(r.payout) AS payout, sum(t.size * t.price) / sum(t.size) AS entry
  FROM distinct_trades t JOIN resolved r USING (asset)
  WHERE t.side = 'BUY' AND t.price > 0 AND t.price < 1 AND isfinite(t.size) AND t.size > 0 AND t.trade_time < r.ended GROUP BY 1, 2
)
SELECT proxy_wallet, count(*) AS n_bets, avg(payout) AS mean_payout, avg(entry) AS mean_entry,
  round(avg(payout) - avg(entry), 9) AS edge, round(count(*) * (avg(payout) - avg(entry)) / sqrt(sum(entry * (1 - entry))), 9) AS z_score
FROM bets GROUP BY 1
"""

MARKET_PRICE_CALIBRATION_SQL = f"""
WITH {RESOLVED_CTE}, last AS (
  SELECT h.d AS horizon_days, t.asset, arg_max(t.price, (t.trade_time, t.request_wallet, t.transaction_hash)) AS price, any_value(r.payout) AS payout
  FROM distinct_trades t JOIN resolved r USING (asset) CROSS JOIN (SELECT unnest([1, 7, 30])::INT AS d) h
  WHERE t.price BETWEEN 0 AND 1 AND t.trade_time <= r.ended - 86400 * h.d GROUP BY 1, 2
)
SELECT horizon_days, least(floor(round(price * 10, 9)), 9)::INT AS band, count(*) AS n_assets, avg(price) AS mean_price,
  avg(payout) AS mean_payout, avg((price - payout) ** 2) AS brier
FROM last GROUP BY 1, 2
"""
