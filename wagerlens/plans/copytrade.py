"""Co-trading: wallets that repeatedly trade the same token on the same side
within a minute of each other, and the groups they form.

Pairs of trades are found with a band join: trades are bucketed by minute and
each trade meets the trades of its own and the next bucket of the
same (asset, side), so the join is an equi-join on (asset, side, minute) and
never compares trades far apart in time.  Trades with the same (asset, side,
wallet, second) are first collapsed into one row with a count, and pair
counts are products of those counts.  Most trades have no other wallet's trade
near them; they are dropped where they were collapsed, so only the others are
stored and shuffled for the join.  A very busy minute of a token is cut into
blocks, and each pair of blocks meets in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.functions import epoch_to_ts
from wagerlens.operators.graph import connected_components
from wagerlens.plans.sqlparts import DISTINCT_TRADES_CTE
from wagerlens.sources import read_table
from wagerlens.sources.trades import distinct_trades
from wagerlens.storage import cut_lineage, small_side

WINDOW_S = 60
MIN_CO_TRADES = 3
#: Rows of one (asset, side, minute) that may meet in one task.
CELL_ROWS = 5_000
CELL = ["asset", "side", "_b"]
#: Minutes of one (asset, side) that are searched for neighbours together.
SPAN_MINUTES = 60


def load_token_trades(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trades with what co-trading needs: ``asset, side, proxy_wallet, trade_time``.

    Of the market only whether it is known counts, so its long id is not shuffled."""
    trades = read_table(spark, root, "trades").withColumn("condition_id", F.when(F.col("condition_id").isNotNull(), F.lit("")))
    return distinct_trades(trades, ["asset", "side", "proxy_wallet", "trade_time"]).drop("condition_id")


def trades_near_others(trades: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Trades per (asset, side, wallet, second) with their number ``c`` and minute ``_b``, without those
    that have no other wallet's trade in their own minute or the ones beside it.

    Trades are shuffled once, by token and span of minutes.  The first and last minute of a span
    stay whole, as their neighbours lie in another span."""
    span = ["asset", "side", "_span"]
    minutes = trades.where(F.col("asset").isNotNull() & F.col("side").isNotNull()).select(
        "asset", "side", "proxy_wallet", "trade_time", F.floor(F.col("trade_time") / F.lit(window_s)).alias("_b")
    ).withColumn("_span", F.floor(F.col("_b") / SPAN_MINUTES))
    grouped = minutes.repartition(*span).groupBy(*span, "_b", "proxy_wallet", "trade_time").agg(F.count(F.lit(1)).alias("c"))
    around = Window.partitionBy(*span).orderBy("_b").rangeBetween(-1, 1)
    company = F.min("proxy_wallet").over(around) != F.max("proxy_wallet").over(around)
    at_edge = F.pmod("_b", F.lit(SPAN_MINUTES)).isin(0, SPAN_MINUTES - 1)
    return grouped.withColumn("_near", company | at_edge).where("_near").select(*CELL, "proxy_wallet", "trade_time", "c")


def _in_blocks(rows: DataFrame, busy: DataFrame, own: str, other: str) -> DataFrame:
    """Rows with block ``own`` by a hash of the row, once for each block ``other`` of their cell."""
    blocks = F.coalesce(F.col("_blocks"), F.lit(1))
    names = [c for c in rows.columns if c not in CELL]
    return rows.join(busy, CELL, "left").select(
        *CELL, *names, F.pmod(F.xxhash64(*names), blocks).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))).alias(other),
    )


def busy_cells(grouped: DataFrame, cell_rows: int) -> DataFrame:
    """Cells near a busy minute, with the number of blocks that keeps each block near ``cell_rows`` rows."""
    minutes = grouped.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > cell_rows / 3)
    near = minutes.select("asset", "side", F.explode(F.array(F.col("_b") - 1, F.col("_b"))).alias("_b"), "_n")
    return near.groupBy(*CELL).agg((F.ceil(F.sum("_n") / cell_rows) + 1).alias("_blocks"))


def co_trade_pairs(
    trades: DataFrame, window_s: int = WINDOW_S, min_co_trades: int = MIN_CO_TRADES, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Wallet pairs (wallet_a < wallet_b) with at least ``min_co_trades`` co-trades."""
    grouped = cut_lineage(trades_near_others(trades, window_s))
    x = grouped.select(*CELL, F.col("proxy_wallet").alias("wx"), F.col("trade_time").alias("tx"), F.col("c").alias("cx"))
    y = grouped.select(
        "asset", "side", F.posexplode(F.array("_b", F.col("_b") - 1)).alias("_next", "_b"),
        F.col("proxy_wallet").alias("wy"), F.col("trade_time").alias("ty"), F.col("c").alias("cy"),
    )
    busy = small_side(busy_cells(grouped, cell_rows))
    # Two trades of one minute meet twice and count once; a trade of the next minute meets this one's once.
    once = F.when(F.col("_next") == 0, F.col("wx") < F.col("wy")).otherwise(F.col("wx") != F.col("wy"))
    pairs = _in_blocks(x, busy, "_pa", "_pb").join(_in_blocks(y, busy, "_pb", "_pa"), [*CELL, "_pa", "_pb"]).where(
        once & (F.abs(F.col("tx") - F.col("ty")) <= window_s)
    ).select(
        "asset", F.least("wx", "wy").alias("wallet_a"), F.greatest("wx", "wy").alias("wallet_b"),
        F.col("tx").alias("ta"), F.col("ty").alias("tb"), F.col("cx").alias("ca"), F.col("cy").alias("cb"),
    )
    agg = pairs.groupBy("wallet_a", "wallet_b").agg(
        F.sum(F.col("ca") * F.col("cb")).alias("co_trades"),
        F.count_distinct("asset").alias("n_assets"),
        F.min(F.least("ta", "tb")).alias("_t0"),
        F.max(F.greatest("ta", "tb")).alias("_t1"),
    )
    return agg.where(F.col("co_trades") >= min_co_trades).select(
        "wallet_a", "wallet_b", F.col("co_trades").cast("long").alias("co_trades"),
        F.col("n_assets").cast("long").alias("n_assets"),
        epoch_to_ts(F.col("_t0")).alias("first_time"), epoch_to_ts(F.col("_t1")).alias("last_time"),
    )


def copytrade_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Wallet pairs trading the same token on the same side within a minute, at least three times."""
    return co_trade_pairs(load_token_trades(spark, root))


def copytrade_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of wallets linked directly or through others by co-trading."""
    pairs = cut_lineage(co_trade_pairs(load_token_trades(spark, root)).select("wallet_a", "wallet_b"))
    comps = connected_components(pairs, "wallet_a", "wallet_b")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    ends = pairs.select(F.col("wallet_a").alias("node")).unionAll(pairs.select(F.col("wallet_b").alias("node")))
    degree = ends.groupBy("node").agg(F.count(F.lit(1)).cast("long").alias("degree"))
    return comps.join(sizes, "component").join(degree, "node").select(
        F.col("node").alias("proxy_wallet"), "component", "component_size", "degree"
    )


COPYTRADE_PAIRS_SQL = f"""
WITH {DISTINCT_TRADES_CTE}
SELECT a.proxy_wallet AS wallet_a, b.proxy_wallet AS wallet_b, count(*)::BIGINT AS co_trades,
       count(DISTINCT a.asset)::BIGINT AS n_assets,
       to_timestamp(min(least(a.trade_time, b.trade_time))) AS first_time,
       to_timestamp(max(greatest(a.trade_time, b.trade_time))) AS last_time
FROM distinct_trades a JOIN distinct_trades b
  ON a.asset = b.asset AND a.side = b.side AND a.proxy_wallet < b.proxy_wallet
 AND abs(a.trade_time - b.trade_time) <= 60
GROUP BY 1, 2 HAVING count(*) >= 3
"""

COPYTRADE_COMPONENTS_SQL = f"""
WITH RECURSIVE {DISTINCT_TRADES_CTE},
pairs AS (
  SELECT a.proxy_wallet AS wa, b.proxy_wallet AS wb
  FROM distinct_trades a JOIN distinct_trades b
    ON a.asset = b.asset AND a.side = b.side AND a.proxy_wallet < b.proxy_wallet
   AND abs(a.trade_time - b.trade_time) <= 60
  GROUP BY 1, 2 HAVING count(*) >= 3
), e AS (SELECT wa AS a, wb AS b FROM pairs UNION SELECT wb, wa FROM pairs),
reach(node, other) AS (
  SELECT a, a FROM e
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
), comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node),
deg AS (SELECT a AS node, count(*) AS degree FROM e GROUP BY a)
SELECT c.node AS proxy_wallet, c.component, count(*) OVER (PARTITION BY c.component)::BIGINT AS component_size,
       d.degree::BIGINT AS degree
FROM comp c JOIN deg d USING (node)
"""
