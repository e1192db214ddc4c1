"""Profile job: what topics does each wallet trade, and how concentrated is it?

A trade's size counts once for each distinct tag of its market, so a wallet's
total over tags is not its traded size.  Sizes are summed per (wallet, market)
before the tag join, so the join multiplies compact per-market totals rather
than every trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.functions import month_start, ratio, size_or_zero
from wagerlens.operators.histogram import equal_width_histograms
from wagerlens.plans.activity import activity_features, load_distinct_trades, staged_distinct_trades
from wagerlens.plans.markets import enrich_trades, load_market_info, market_tags
from wagerlens.plans.activity import TRADER_ACTIVITY_SQL
from wagerlens.plans.sqlparts import DISTINCT_TRADES_CTE, MARKET_INFO_CTE, sql_histograms
from wagerlens.storage import table_path, write_table

TAG_NUMERIC = ["n_tags", "tag_entropy", "tag_hhi"]


def tag_sizes(trades: DataFrame, tags: DataFrame, keys: tuple[str, ...] = ("proxy_wallet",)) -> DataFrame:
    """Rows ``(*keys, tag, tag_size, total_size, tag_frac)``.  The total window runs
    over one wallet's tags, a set bounded by the number of distinct tags."""
    per_market = trades.groupBy(*keys, "condition_id").agg(
        F.sum(size_or_zero(F.col("size"))).alias("s")
    )
    per_tag = per_market.join(tags, "condition_id").groupBy(*keys, "tag").agg(
        F.sum("s").alias("tag_size")
    )
    wallet = Window.partitionBy(*keys)
    total = F.sum("tag_size").over(wallet)
    return per_tag.select(
        *keys, "tag", "tag_size",
        total.alias("total_size"),
        F.when(total != 0, F.col("tag_size") / total).alias("tag_frac"),
    )


def tag_features_frame(
    wallet_tags: DataFrame, favourite_by: str = "size", keys: tuple[str, ...] = ("proxy_wallet",)
) -> DataFrame:
    """Per wallet: n_tags, favourite_tag, tag_entropy (natural log) and tag_hhi.

    ``favourite_by="size"`` picks the tag with the largest size (ties to the
    smallest name); ``"name"`` picks the smallest tag name whatever the sizes."""
    p = F.col("tag_frac")
    if favourite_by == "size":
        favourite = F.min_by("tag", F.struct(-F.col("tag_size"), F.col("tag")))
    elif favourite_by == "name":
        favourite = F.min("tag")
    else:
        raise ValueError("favourite_by must be 'size' or 'name'")
    entropy = F.lit(0.0) - F.coalesce(F.sum(F.when(p > 0, p * F.log(p))), F.lit(0.0))
    return wallet_tags.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_tags"),
        favourite.alias("favourite_tag"),
        (entropy + F.lit(0.0)).alias("tag_entropy"),
        F.coalesce(F.sum(p * p), F.lit(0.0)).alias("tag_hhi"),
    )


def _wallet_tags(spark: SparkSession, root: str) -> DataFrame:
    return tag_sizes(load_distinct_trades(spark, root), market_tags(load_market_info(spark, root)))


def wallet_tag_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet and tag: traded size, the wallet's total over tags and the tag's share."""
    return _wallet_tags(spark, root)


def trader_tag_features(spark: SparkSession, root: str) -> DataFrame:
    """Tag count, favourite tag by size, entropy and concentration per wallet."""
    return tag_features_frame(_wallet_tags(spark, root), "size")


def trader_tag_features_by_name(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`trader_tag_features`, with the favourite tag taken as the wallet's
    first tag in code-point order whatever the sizes, which keeps results comparable
    with earlier profiles that reported it that way."""
    return tag_features_frame(_wallet_tags(spark, root), "name")


def tag_feature_histograms(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Equal-width bins of n_tags, tag_entropy and tag_hhi."""
    return equal_width_histograms(trader_tag_features(spark, root), TAG_NUMERIC, bins)


def feature_table(activity: DataFrame, tag_features: DataFrame) -> DataFrame:
    """Activity and tag features aligned by wallet (a wallet missing on one side gets nulls)."""
    return activity.join(tag_features, "proxy_wallet", "full")


def wallet_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per wallet for modelling and export, written as the
    ``wallet_features`` table; returns the stored table."""
    trades = staged_distinct_trades(spark, root)
    tags = market_tags(load_market_info(spark, root))
    table = feature_table(
        activity_features(trades), tag_features_frame(tag_sizes(trades, tags), "size")
    )
    return write_table(table, table_path(spark, root, "wallet_features"))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich_trades(load_distinct_trades(spark, root), load_market_info(spark, root))


def tag_monthly_volume_share(spark: SparkSession, root: str) -> DataFrame:
    """Per month and tag: traded notional and its share of the month's tagged notional."""
    rows = _enriched(spark, root).where(F.col("notional").isNotNull())
    per = rows.select(
        month_start(F.col("trade_time")).alias("month"),
        F.explode(F.array_distinct("tags")).alias("tag"),
        "notional",
    ).groupBy("month", "tag").agg(
        F.count(F.lit(1)).cast("long").alias("n_trades"),
        F.sum("notional").alias("notional"),
    )
    month_total = F.sum("notional").over(Window.partitionBy("month"))
    return per.select("month", "tag", "n_trades", "notional", ratio(F.col("notional"), month_total).alias("share"))


def volume_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Traded notional by event category, side and month with subtotals and a grand total."""
    rows = _enriched(spark, root).where(F.col("notional").isNotNull()).select(
        "event_category", "side", month_start(F.col("trade_time")).alias("month"), "notional"
    )
    rolled = rows.rollup("event_category", "side", "month").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).cast("long").alias("n_trades"),
        F.sum("notional").alias("notional"),
    )
    level = (
        F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    )
    return rolled.select(
        level.cast("int").alias("level"), "event_category", "side", "month", "n_trades", "notional"
    )


_WALLET_TAGS_CTE = f"""{DISTINCT_TRADES_CTE}, {MARKET_INFO_CTE},
wt AS (
  SELECT t.proxy_wallet, mt.tag,
         sum(CASE WHEN t.size IS NULL OR isnan(t.size) THEN 0.0 ELSE t.size END) AS tag_size
  FROM distinct_trades t JOIN market_tags mt USING (condition_id)
  GROUP BY t.proxy_wallet, mt.tag
), wts AS (
  SELECT *, sum(tag_size) OVER (PARTITION BY proxy_wallet) AS total_size FROM wt
), wtf AS (
  SELECT *, CASE WHEN total_size <> 0 THEN tag_size / total_size END AS tag_frac FROM wts
)"""

WALLET_TAG_SIZES_SQL = f"""
WITH {_WALLET_TAGS_CTE}
SELECT proxy_wallet, tag, tag_size, total_size, tag_frac FROM wtf
"""

TRADER_TAG_FEATURES_SQL = f"""
WITH {_WALLET_TAGS_CTE}
SELECT proxy_wallet, count(*)::BIGINT AS n_tags,
       arg_min(tag, (-tag_size, tag)) AS favourite_tag,
       0.0 - coalesce(sum(CASE WHEN tag_frac > 0 THEN tag_frac * ln(tag_frac) END), 0.0) AS tag_entropy,
       coalesce(sum(tag_frac * tag_frac), 0.0) AS tag_hhi
FROM wtf GROUP BY proxy_wallet
"""

TRADER_TAG_FEATURES_BY_NAME_SQL = f"""
WITH {_WALLET_TAGS_CTE}
SELECT proxy_wallet, count(*)::BIGINT AS n_tags, min(tag) AS favourite_tag,
       0.0 - coalesce(sum(CASE WHEN tag_frac > 0 THEN tag_frac * ln(tag_frac) END), 0.0) AS tag_entropy,
       coalesce(sum(tag_frac * tag_frac), 0.0) AS tag_hhi
FROM wtf GROUP BY proxy_wallet
"""

_ENRICHED_CTE = f"""{DISTINCT_TRADES_CTE}, {MARKET_INFO_CTE},
enriched AS (
  SELECT t.*, CASE WHEN isnan(t.size) OR isnan(t.price) THEN NULL ELSE t.size * t.price END AS notional,
         m.event_category,
         list_filter([m.tag_1, m.tag_2, m.tag_3, m.tag_4, m.tag_5, m.tag_6], lambda x: x IS NOT NULL) AS tags,
         date_trunc('month', make_date(1970, 1, 1) + (floor(t.trade_time / 86400))::INT) AS month
  FROM distinct_trades t LEFT JOIN market_info m USING (condition_id)
)"""

TAG_MONTHLY_VOLUME_SHARE_SQL = f"""
WITH {_ENRICHED_CTE},
per AS (
  SELECT month::DATE AS month, tag, count(*)::BIGINT AS n_trades, sum(notional) AS notional
  FROM (SELECT month, unnest(list_distinct(tags)) AS tag, notional FROM enriched WHERE notional IS NOT NULL)
  GROUP BY 1, 2
)
SELECT month, tag, n_trades, notional,
       CASE WHEN sum(notional) OVER (PARTITION BY month) <> 0
            THEN notional / sum(notional) OVER (PARTITION BY month) END AS share
FROM per
"""

VOLUME_ROLLUP_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT (CASE grouping(event_category, side, month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END)::INT AS level,
       event_category, side, month::DATE AS month, count(*)::BIGINT AS n_trades, sum(notional) AS notional
FROM enriched WHERE notional IS NOT NULL
GROUP BY ROLLUP (event_category, side, month)
"""

TAG_FEATURE_HISTOGRAMS_SQL = sql_histograms(TRADER_TAG_FEATURES_SQL, TAG_NUMERIC)

WALLET_FEATURE_TABLE_SQL = f"""
WITH a AS ({TRADER_ACTIVITY_SQL}), t AS ({TRADER_TAG_FEATURES_SQL})
SELECT proxy_wallet, a.n_trades, a.n_markets, a.active_days, a.first_trade_dt, a.last_trade_dt,
       a.trades_per_active_day, a.median_intertrade_s, a.pct_days_active, a.trades_per_market,
       t.n_tags, t.favourite_tag, t.tag_entropy, t.tag_hhi
FROM a FULL JOIN t USING (proxy_wallet)
"""
