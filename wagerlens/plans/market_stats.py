"""Market and wallet statistics over the distinct trades.

Every job starts from the same distinct trades as the activity profile.  All
aggregates are combined map-side before their shuffle, so a market or wallet
holding a large share of the trades is reduced per task first.  Ranked
outputs rank already-aggregated rows (one per market and wallet, or per
market), never raw trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.functions import epoch_to_ts, finite, hour_start, month_start, notional, ratio, utc_date
from wagerlens.plans.activity import load_distinct_trades
from wagerlens.plans.sqlparts import DISTINCT_TRADES_CTE
from wagerlens.sources import read_table



def _notional() -> F.Column:
    return notional(F.col("size"), F.col("price"))


def _zero_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def market_top_wallets(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """For every market, its ``top`` wallets by traded notional."""
    per = load_distinct_trades(spark, root).groupBy("condition_id", "proxy_wallet").agg(
        _zero_sum(_notional()).alias("notional"), F.count(F.lit(1)).cast("long").alias("n_trades")
    )
    order = Window.partitionBy("condition_id").orderBy(F.col("notional").desc(), F.col("proxy_wallet"))
    ranked = per.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("condition_id", "rank", "proxy_wallet", "notional", "n_trades")


def top_markets_by_notional(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The ``top`` markets by traded notional."""
    per = load_distinct_trades(spark, root).groupBy("condition_id").agg(
        _zero_sum(_notional()).alias("notional"),
        F.count(F.lit(1)).cast("long").alias("n_trades"),
        F.count_distinct("proxy_wallet").cast("long").alias("n_wallets"),
    )
    order = [F.col("notional").desc(), F.col("condition_id")]
    best = per.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "condition_id", "notional", "n_trades", "n_wallets",
    )


def market_price_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly open, high, low and close trade price per outcome token."""
    trades = load_distinct_trades(spark, root).where(F.col("price").isNotNull() & ~F.isnan("price"))
    order = F.struct("trade_time", "request_wallet", "transaction_hash")
    return trades.groupBy("asset", hour_start(F.col("trade_time")).alias("hour")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).cast("long").alias("n_trades"),
    )


def market_unique_traders(spark: SparkSession, root: str) -> DataFrame:
    """Per market: exact distinct traders, trades, first and last trade time."""
    return load_distinct_trades(spark, root).groupBy("condition_id").agg(
        F.count_distinct("proxy_wallet").cast("long").alias("n_wallets"),
        F.count(F.lit(1)).cast("long").alias("n_trades"),
        epoch_to_ts(F.min("trade_time")).alias("first_trade"),
        epoch_to_ts(F.max("trade_time")).alias("last_trade"),
    )


def market_order_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Per market and UTC day: buy and sell notional and their normalised imbalance."""
    per = load_distinct_trades(spark, root).groupBy(
        "condition_id", utc_date(F.col("trade_time")).alias("day")
    ).agg(
        _zero_sum(F.when(F.col("side") == "BUY", _notional())).alias("buy_notional"),
        _zero_sum(F.when(F.col("side") == "SELL", _notional())).alias("sell_notional"),
    )
    buy, sell = F.col("buy_notional"), F.col("sell_notional")
    return per.withColumn("imbalance", F.when(buy + sell != 0, (buy - sell) / (buy + sell)))


def market_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per market and UTC day: trades, traders, shares, notional and volume-weighted price."""
    paired_size = F.when(_notional().isNotNull(), F.col("size"))
    per = load_distinct_trades(spark, root).groupBy(
        "condition_id", utc_date(F.col("trade_time")).alias("day")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_trades"),
        F.count_distinct("proxy_wallet").cast("long").alias("n_wallets"),
        _zero_sum(finite(F.col("size"))).alias("shares"),
        _zero_sum(_notional()).alias("notional"),
        _zero_sum(paired_size).alias("_paired_shares"),
    )
    vwap = F.when(F.col("_paired_shares") != 0, F.col("notional") / F.col("_paired_shares"))
    return per.select("condition_id", "day", "n_trades", "n_wallets", "shares", "notional", vwap.alias("vwap"))


def wallet_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet and UTC day: trades, markets, and total, bought and sold notional."""
    return load_distinct_trades(spark, root).groupBy(
        "proxy_wallet", utc_date(F.col("trade_time")).alias("day")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_trades"),
        F.count_distinct("condition_id").cast("long").alias("n_markets"),
        _zero_sum(_notional()).alias("notional"),
        _zero_sum(F.when(F.col("side") == "BUY", _notional())).alias("buy_notional"),
        _zero_sum(F.when(F.col("side") == "SELL", _notional())).alias("sell_notional"),
    )


def wallet_market_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How concentrated each wallet's notional is across markets, with its largest market."""
    trades = load_distinct_trades(spark, root).withColumn("_n", _notional()).where(F.col("_n").isNotNull())
    per = trades.groupBy("proxy_wallet", "condition_id").agg(F.sum("_n").alias("m"))
    total = F.sum("m").over(Window.partitionBy("proxy_wallet"))
    shares = per.withColumn("_total", total).withColumn(
        "_share", F.when(F.col("_total") != 0, F.col("m") / F.col("_total"))
    )
    return shares.groupBy("proxy_wallet").agg(
        F.count(F.lit(1)).cast("long").alias("n_markets"),
        F.first("_total").alias("total_notional"),
        F.sum(F.col("_share") * F.col("_share")).alias("market_hhi"),
        F.min_by("condition_id", F.struct(-F.col("m"), F.col("condition_id"))).alias("top_market"),
        F.min_by("_share", F.struct(-F.col("m"), F.col("condition_id"))).alias("top_share"),
    )


def new_wallets_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Wallets making their first trade on each UTC day, with the running total.
    The running total runs over one row per day, so its single ordered window is small."""
    first = load_distinct_trades(spark, root).groupBy("proxy_wallet").agg(F.min("trade_time").alias("t"))
    per_day = first.groupBy(utc_date(F.col("t")).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("new_wallets")
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_wallets", F.sum("new_wallets").over(upto).cast("long"))


def wallet_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts by first trade month, and how many trade again k months later."""
    months = load_distinct_trades(spark, root).select(
        "proxy_wallet", month_start(F.col("trade_time")).alias("month")
    ).distinct()
    cohort_of = months.groupBy("proxy_wallet").agg(F.min("month").alias("cohort"))
    sizes = cohort_of.groupBy("cohort").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    # The last month with any trade is one scalar; it bounds the offsets of every cohort.
    last = months.agg(F.max("month").alias("last")).first()["last"]
    if last is None:
        last = "1970-01-01"
    grid = sizes.select(
        "cohort", "cohort_size",
        F.explode(
            F.sequence(F.lit(0), F.months_between(F.lit(last).cast("date"), "cohort").cast("int"))
        ).alias("month_offset"),
    )
    active = months.join(cohort_of, "proxy_wallet").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("month_offset")
    ).groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).cast("long").alias("active"))
    out = grid.join(active, ["cohort", "month_offset"], "left")
    return out.select(
        "cohort", F.col("month_offset").cast("int").alias("month_offset"), "cohort_size",
        F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active"),
        ratio(F.coalesce(F.col("active"), F.lit(0)), F.col("cohort_size")).alias("retention"),
    )


def total_markets_traded(spark: SparkSession, root: str) -> DataFrame:
    """Distinct markets each requested wallet ever traded, over the whole feed."""
    return read_table(spark, root, "trades").groupBy("request_wallet").agg(
        F.count_distinct("condition_id").cast("long").alias("traded")
    )


_NOTIONAL_SQL = "CASE WHEN isnan(size) OR isnan(price) THEN NULL ELSE size * price END"
_DAY_SQL = "(make_date(1970, 1, 1) + floor(trade_time / 86400)::INT)::DATE"

MARKET_TOP_WALLETS_SQL = f"""
WITH {DISTINCT_TRADES_CTE},
per AS (
  SELECT condition_id, proxy_wallet, coalesce(sum({_NOTIONAL_SQL}), 0.0) AS notional, count(*)::BIGINT AS n_trades
  FROM distinct_trades GROUP BY 1, 2
)
SELECT condition_id, rank, proxy_wallet, notional, n_trades FROM (
  SELECT *, row_number() OVER (PARTITION BY condition_id ORDER BY notional DESC, proxy_wallet) AS rank FROM per)
WHERE rank <= 10
"""

TOP_MARKETS_BY_NOTIONAL_SQL = f"""
WITH {DISTINCT_TRADES_CTE},
per AS (
  SELECT condition_id, coalesce(sum({_NOTIONAL_SQL}), 0.0) AS notional, count(*)::BIGINT AS n_trades,
         count(DISTINCT proxy_wallet)::BIGINT AS n_wallets
  FROM distinct_trades GROUP BY 1
)
SELECT rank, condition_id, notional, n_trades, n_wallets FROM (
  SELECT *, row_number() OVER (ORDER BY notional DESC, condition_id) AS rank FROM per)
WHERE rank <= 100
"""

MARKET_PRICE_HOURLY_SQL = f"""
WITH {DISTINCT_TRADES_CTE}
SELECT asset, to_timestamp(floor(trade_time / 3600) * 3600) AS hour,
       arg_min(price, (trade_time, request_wallet, transaction_hash)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (trade_time, request_wallet, transaction_hash)) AS close,
       count(*)::BIGINT AS n_trades
FROM distinct_trades WHERE price IS NOT NULL AND NOT isnan(price)
GROUP BY asset, floor(trade_time / 3600)
"""

MARKET_UNIQUE_TRADERS_SQL = f"""
WITH {DISTINCT_TRADES_CTE}
SELECT condition_id, count(DISTINCT proxy_wallet)::BIGINT AS n_wallets, count(*)::BIGINT AS n_trades,
       to_timestamp(min(trade_time)) AS first_trade, to_timestamp(max(trade_time)) AS last_trade
FROM distinct_trades GROUP BY 1
"""

MARKET_ORDER_IMBALANCE_SQL = f"""
WITH {DISTINCT_TRADES_CTE},
per AS (
  SELECT condition_id, {_DAY_SQL} AS day,
         coalesce(sum(CASE WHEN side = 'BUY' THEN {_NOTIONAL_SQL} END), 0.0) AS buy_notional,
         coalesce(sum(CASE WHEN side = 'SELL' THEN {_NOTIONAL_SQL} END), 0.0) AS sell_notional
  FROM distinct_trades GROUP BY 1, 2
)
SELECT *, CASE WHEN buy_notional + sell_notional <> 0
               THEN (buy_notional - sell_notional) / (buy_notional + sell_notional) END AS imbalance
FROM per
"""

MARKET_DAILY_VOLUME_SQL = f"""
WITH {DISTINCT_TRADES_CTE},
per AS (
  SELECT condition_id, {_DAY_SQL} AS day, count(*)::BIGINT AS n_trades,
         count(DISTINCT proxy_wallet)::BIGINT AS n_wallets,
         coalesce(sum(CASE WHEN isnan(size) THEN NULL ELSE size END), 0.0) AS shares,
         coalesce(sum({_NOTIONAL_SQL}), 0.0) AS notional,
         coalesce(sum(CASE WHEN ({_NOTIONAL_SQL}) IS NOT NULL THEN size END), 0.0) AS paired
  FROM distinct_trades GROUP BY 1, 2
)
SELECT condition_id, day, n_trades, n_wallets, shares, notional,
       CASE WHEN paired <> 0 THEN notional / paired END AS vwap
FROM per
"""

WALLET_DAILY_ACTIVITY_SQL = f"""
WITH {DISTINCT_TRADES_CTE}
SELECT proxy_wallet, {_DAY_SQL} AS day, count(*)::BIGINT AS n_trades,
       count(DISTINCT condition_id)::BIGINT AS n_markets,
       coalesce(sum({_NOTIONAL_SQL}), 0.0) AS notional,
       coalesce(sum(CASE WHEN side = 'BUY' THEN {_NOTIONAL_SQL} END), 0.0) AS buy_notional,
       coalesce(sum(CASE WHEN side = 'SELL' THEN {_NOTIONAL_SQL} END), 0.0) AS sell_notional
FROM distinct_trades GROUP BY 1, 2
"""

WALLET_MARKET_CONCENTRATION_SQL = f"""
WITH {DISTINCT_TRADES_CTE},
per AS (
  SELECT proxy_wallet, condition_id, sum({_NOTIONAL_SQL}) AS m FROM distinct_trades
  WHERE ({_NOTIONAL_SQL}) IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT *, sum(m) OVER (PARTITION BY proxy_wallet) AS total FROM per
)
SELECT proxy_wallet, count(*)::BIGINT AS n_markets, any_value(total) AS total_notional,
       sum(CASE WHEN total <> 0 THEN (m / total) * (m / total) END) AS market_hhi,
       arg_min(condition_id, (-m, condition_id)) AS top_market,
       arg_min(struct_pack(v := CASE WHEN total <> 0 THEN m / total END), (-m, condition_id)).v AS top_share
FROM s GROUP BY 1
"""

NEW_WALLETS_BY_DAY_SQL = f"""
WITH {DISTINCT_TRADES_CTE},
f AS (SELECT proxy_wallet, min(trade_time) AS t FROM distinct_trades GROUP BY 1),
d AS (SELECT (make_date(1970, 1, 1) + floor(t / 86400)::INT)::DATE AS day, count(*)::BIGINT AS new_wallets FROM f GROUP BY 1)
SELECT day, new_wallets, (sum(new_wallets) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_wallets
FROM d
"""

WALLET_RETENTION_COHORTS_SQL = f"""
WITH {DISTINCT_TRADES_CTE},
m AS (SELECT DISTINCT proxy_wallet, date_trunc('month', {_DAY_SQL})::DATE AS month FROM distinct_trades),
c AS (SELECT proxy_wallet, min(month) AS cohort FROM m GROUP BY 1),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
lst AS (SELECT max(month) AS last FROM m),
grid AS (
  SELECT cohort, cohort_size, unnest(range(0, datediff('month', cohort, last) + 1)) AS month_offset FROM sz, lst
), act AS (
  SELECT cohort, datediff('month', cohort, month) AS month_offset, count(*) AS active
  FROM m JOIN c USING (proxy_wallet) GROUP BY 1, 2
)
SELECT g.cohort, g.month_offset::INT AS month_offset, g.cohort_size::BIGINT AS cohort_size,
       coalesce(a.active, 0)::BIGINT AS active, coalesce(a.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a USING (cohort, month_offset)
"""

TOTAL_MARKETS_TRADED_SQL = """
SELECT request_wallet, count(DISTINCT condition_id)::BIGINT AS traded FROM trades GROUP BY 1
"""
