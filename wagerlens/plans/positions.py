"""Closed-position jobs: realised PnL series, win rates and a data-built leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.functions import epoch_to_ts, notional, utc_date, year_start_epoch
from wagerlens.operators.feeds import REQUEST, clean_feed
from wagerlens.operators.ordered import running_sum_in_order
from wagerlens.plans.activity import load_distinct_trades
from wagerlens.plans.markets import load_market_info, market_tags
from wagerlens.plans.pnl import AS_OF_DEFAULT, as_of_epoch
from wagerlens.plans.sqlparts import MARKET_INFO_CTE, NUMBER_RE, sql_long
from wagerlens.sources.tables import read_responses
from wagerlens.sources.positions import (
    POSITION_COLUMNS,
    POSITION_IDENTITY,
    distinct_wallet_positions,
)
from wagerlens.sources.positions import scan_closed_positions as parse_positions

POSITION_FEED_CAP = 100000
POSITION_PAGE_SIZE = 50
# Trailing spans of the data-built leaderboard periods, in days (ALL has none).
RANK_PERIOD_DAYS = {"MONTH": 30, "WEEK": 7, "DAY": 1}


def _positions(spark: SparkSession, root: str) -> DataFrame:
    return parse_positions(read_responses(spark, root, "position_pages"))


def scan_closed_positions(spark: SparkSession, root: str) -> DataFrame:
    """Saved closed-position pages as one typed row per position, in arrival order."""
    return _positions(spark, root)


def realized_pnl_series(positions: DataFrame, cutoff_year: int = 2024, max_offset: int = POSITION_FEED_CAP) -> DataFrame:
    """Per request: capped, cut at the stop page and the cutoff, one row per
    distinct position (first by seq), and the running realised PnL ordered by
    timestamp then seq descending (the feed is newest first)."""
    carried = ["page_offset", "seq", "proxy_wallet"]
    cleaned = clean_feed(
        positions.select(*REQUEST, *carried, *POSITION_IDENTITY),
        "timestamp", year_start_epoch(cutoff_year), max_offset,
        list(POSITION_IDENTITY), ["seq"], carried,
    )
    order = [F.col("timestamp"), F.col("seq").desc()]
    day = F.floor(F.col("timestamp") / F.lit(86400))
    summed = running_sum_in_order(cleaned, REQUEST, order, F.col("realized_pnl"), day, "_cum")
    return summed.select(
        "run_id", "request_wallet", "seq", "proxy_wallet", "condition_id", "asset", "outcome_index",
        "timestamp", epoch_to_ts(F.col("timestamp")).alias("datetime_utc"), "realized_pnl",
        F.when(F.col("realized_pnl").isNotNull(), F.col("_cum")).alias("cum_realized_pnl"),
    )


def closed_positions_pnl(spark: SparkSession, root: str, cutoff_year: int = 2024) -> DataFrame:
    """Cumulative realised PnL series per requested wallet and run since a cutoff year."""
    return realized_pnl_series(_positions(spark, root), cutoff_year)


def position_feed_incomplete_requests(
    spark: SparkSession, root: str, max_offset: int = POSITION_FEED_CAP, cutoff_year: int = 2024
) -> DataFrame:
    """Position requests whose pages never reached the closing empty page (restart list)."""
    pages = read_responses(spark, root, "position_pages")
    cutoff = year_start_epoch(cutoff_year)
    per_request = pages.groupBy(*REQUEST).agg(
        F.max("page_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("pages"),
        F.max(F.col("body").rlike(r"^\s*\[\]\s*$").cast("int")).alias("_closed"),
    )
    old = (
        parse_positions(pages).where(F.col("timestamp") < cutoff).select(*REQUEST).distinct()
        .withColumn("_old", F.lit(True))
    )
    out = per_request.join(old, REQUEST, "left")
    incomplete = (
        (F.col("_closed") == 0)
        & (F.col("last_offset") + POSITION_PAGE_SIZE <= max_offset)
        & F.col("_old").isNull()
    )
    return out.where(incomplete).select(
        "run_id", "request_wallet", "last_offset", F.col("pages").cast("long").alias("pages"),
        (F.col("last_offset") + POSITION_PAGE_SIZE).alias("next_offset"),
    )


def _distinct_positions(spark: SparkSession, root: str) -> DataFrame:
    return distinct_wallet_positions(_positions(spark, root))


def wallet_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet: closed positions, wins, losses, win rate and total realised PnL."""
    rows = _distinct_positions(spark, root).where(F.col("realized_pnl").isNotNull())
    agg = rows.groupBy("proxy_wallet").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("realized_pnl") > 0, 1)).alias("wins"),
        F.count(F.when(F.col("realized_pnl") < 0, 1)).alias("losses"),
        F.sum("realized_pnl").alias("total_realized_pnl"),
    )
    return agg.select(
        "proxy_wallet", F.col("n").cast("long").alias("n_positions"),
        F.col("wins").cast("long").alias("wins"), F.col("losses").cast("long").alias("losses"),
        (F.col("wins") / F.col("n")).alias("win_rate"), "total_realized_pnl",
    )


def realized_pnl_daily(spark: SparkSession, root: str) -> DataFrame:
    """Realised PnL per wallet and UTC closing day, with the running total over days.
    Rows are aggregated to days first, so the running window spans at most one row
    per calendar day of a wallet."""
    rows = _distinct_positions(spark, root).where(
        F.col("realized_pnl").isNotNull() & F.col("timestamp").isNotNull()
    )
    daily = rows.groupBy("proxy_wallet", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_positions"),
        F.sum("realized_pnl").alias("realized_pnl"),
    )
    upto = Window.partitionBy("proxy_wallet").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cum_realized_pnl", F.sum("realized_pnl").over(upto))


def wallet_realized_pnl_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Realised PnL per wallet and topic tag of the position's market."""
    rows = _distinct_positions(spark, root)
    tags = market_tags(load_market_info(spark, root))
    joined = rows.join(tags, "condition_id")
    return joined.groupBy("proxy_wallet", "tag").agg(
        F.count(F.lit(1)).cast("long").alias("n_positions"),
        F.coalesce(F.sum("realized_pnl"), F.lit(0.0)).alias("realized_pnl"),
        F.count(F.when(F.col("realized_pnl") > 0, 1)).cast("long").alias("wins"),
    )


def rank_wallets(
    spark: SparkSession, root: str, category: str = "OVERALL", time_period: str = "ALL",
    order_by: str = "PNL", as_of: str | int = AS_OF_DEFAULT, max_number: int = 1000,
) -> DataFrame:
    """A leaderboard built from the data: realised PnL of distinct closed positions
    and traded notional of distinct trades per wallet, for a category and a
    trailing period ending at ``as_of``, ranked by the chosen metric."""
    end = as_of_epoch(as_of)
    positions = _distinct_positions(spark, root).select("proxy_wallet", "condition_id", "timestamp", "realized_pnl")
    trades = load_distinct_trades(spark, root).select(
        F.lower("proxy_wallet").alias("proxy_wallet"), "condition_id", "trade_time", "size", "price"
    )
    if time_period not in ("ALL", *RANK_PERIOD_DAYS) or order_by not in ("PNL", "VOL"):
        empty = positions.select(
            F.lit(0).cast("long").alias("rank"), "proxy_wallet", F.lit(0.0).alias("pnl"), F.lit(0.0).alias("vol")
        )
        return empty.limit(0)

    def in_period(col: str):
        cond = F.col(col) <= end
        if time_period != "ALL":
            cond = cond & (F.col(col) > end - RANK_PERIOD_DAYS[time_period] * 86400)
        return cond

    positions = positions.where(in_period("timestamp"))
    trades = trades.where(in_period("trade_time"))
    if category.upper() != "OVERALL":
        chosen = load_market_info(spark, root).where(
            F.lower("event_category") == category.lower()
        ).select("condition_id")
        positions = positions.join(chosen, "condition_id", "left_semi")
        trades = trades.join(chosen, "condition_id", "left_semi")
    pnl = positions.groupBy("proxy_wallet").agg(F.sum("realized_pnl").alias("pnl"))
    vol = trades.groupBy("proxy_wallet").agg(F.sum(notional(F.col("size"), F.col("price"))).alias("vol"))
    both = pnl.join(vol, "proxy_wallet", "full").select(
        "proxy_wallet",
        F.coalesce(F.col("pnl"), F.lit(0.0)).alias("pnl"),
        F.coalesce(F.col("vol"), F.lit(0.0)).alias("vol"),
    )
    metric = "pnl" if order_by == "PNL" else "vol"
    # A top-k: the sort keeps max_number rows per partition before the final merge.
    top = both.orderBy(F.col(metric).desc(), F.col("proxy_wallet")).limit(max_number)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(metric).desc(), F.col("proxy_wallet"))).cast("long")
    )
    return ranked.select("rank", "proxy_wallet", "pnl", "vol")


POSITIONS_CTE = f"""
pos_elements AS (
  SELECT run_id, request_wallet, page_offset, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS e
  FROM (SELECT *, json_extract(body, '$[*]') AS arr FROM position_pages
        WHERE json_valid(body) AND json_type(body) = 'ARRAY')
), positions AS (
  SELECT run_id, request_wallet, page_offset, pos::INT AS pos, page_offset + pos AS seq,
         e->>'proxyWallet' AS proxy_wallet, e->>'asset' AS asset, e->>'conditionId' AS condition_id,
         {sql_long("(e->>'outcomeIndex')")}::INT AS outcome_index,
         {sql_long("(e->>'timestamp')")} AS timestamp,
         CASE WHEN regexp_matches(e->>'avgPrice', '{NUMBER_RE}') THEN TRY_CAST(trim(e->>'avgPrice') AS DOUBLE) END AS avg_price,
         CASE WHEN regexp_matches(e->>'totalBought', '{NUMBER_RE}') THEN TRY_CAST(trim(e->>'totalBought') AS DOUBLE) END AS total_bought,
         CASE WHEN regexp_matches(e->>'realizedPnl', '{NUMBER_RE}') THEN TRY_CAST(trim(e->>'realizedPnl') AS DOUBLE) END AS realized_pnl,
         CASE WHEN regexp_matches(e->>'curPrice', '{NUMBER_RE}') THEN TRY_CAST(trim(e->>'curPrice') AS DOUBLE) END AS cur_price,
         e->>'title' AS title, e->>'outcome' AS outcome, e->>'endDate' AS end_date
  FROM pos_elements WHERE json_type(e) = 'OBJECT'
), distinct_positions AS (
  SELECT DISTINCT lower(proxy_wallet) AS proxy_wallet, condition_id, asset, outcome_index, timestamp, realized_pnl
  FROM positions WHERE proxy_wallet IS NOT NULL
)"""

SCAN_CLOSED_POSITIONS_SQL = f"""
WITH {POSITIONS_CTE}
SELECT {", ".join(POSITION_COLUMNS)} FROM positions
"""

CLOSED_POSITIONS_PNL_SQL = f"""
WITH {POSITIONS_CTE},
capped AS (SELECT * FROM positions WHERE page_offset <= 100000),
stops AS (SELECT run_id, request_wallet, min(page_offset) AS stop FROM capped WHERE timestamp < 1704067200 GROUP BY 1, 2),
kept AS (
  SELECT c.* FROM capped c LEFT JOIN stops s USING (run_id, request_wallet)
  WHERE (s.stop IS NULL OR c.page_offset <= s.stop) AND c.timestamp >= 1704067200
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, request_wallet, condition_id, asset, outcome_index,
                                 timestamp, realized_pnl ORDER BY seq) AS rn FROM kept) WHERE rn = 1
)
SELECT run_id, request_wallet, seq, proxy_wallet, condition_id, asset, outcome_index, timestamp,
       to_timestamp(timestamp) AS datetime_utc, realized_pnl,
       CASE WHEN realized_pnl IS NOT NULL THEN coalesce(sum(realized_pnl) OVER (
         PARTITION BY run_id, request_wallet ORDER BY timestamp, seq DESC
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) END AS cum_realized_pnl
FROM firsts
"""

POSITION_FEED_INCOMPLETE_REQUESTS_SQL = f"""
WITH {POSITIONS_CTE},
r AS (
  SELECT run_id, request_wallet, max(page_offset) AS last_offset, count(*) AS pages,
         bool_or(trim(body) = '[]') AS closed
  FROM position_pages GROUP BY 1, 2
), old AS (SELECT DISTINCT run_id, request_wallet FROM positions WHERE timestamp < 1704067200)
SELECT r.run_id, r.request_wallet, r.last_offset, r.pages::BIGINT AS pages, r.last_offset + 50 AS next_offset
FROM r WHERE NOT r.closed AND r.last_offset + 50 <= 100000
  AND NOT EXISTS (SELECT 1 FROM old o WHERE o.run_id = r.run_id AND o.request_wallet = r.request_wallet)
"""

WALLET_WIN_RATE_SQL = f"""
WITH {POSITIONS_CTE}
SELECT proxy_wallet, count(*)::BIGINT AS n_positions, count(*) FILTER (WHERE realized_pnl > 0)::BIGINT AS wins,
       count(*) FILTER (WHERE realized_pnl < 0)::BIGINT AS losses,
       count(*) FILTER (WHERE realized_pnl > 0) / count(*) AS win_rate, sum(realized_pnl) AS total_realized_pnl
FROM distinct_positions WHERE realized_pnl IS NOT NULL GROUP BY 1
"""

REALIZED_PNL_DAILY_SQL = f"""
WITH {POSITIONS_CTE},
d AS (
  SELECT proxy_wallet, (make_date(1970, 1, 1) + floor(timestamp / 86400)::INT)::DATE AS day,
         count(*)::BIGINT AS n_positions, sum(realized_pnl) AS realized_pnl
  FROM distinct_positions WHERE realized_pnl IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(realized_pnl) OVER (PARTITION BY proxy_wallet ORDER BY day
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_realized_pnl
FROM d
"""

WALLET_REALIZED_PNL_BY_TAG_SQL = f"""
WITH {POSITIONS_CTE}, {MARKET_INFO_CTE}
SELECT p.proxy_wallet, mt.tag, count(*)::BIGINT AS n_positions, coalesce(sum(p.realized_pnl), 0.0) AS realized_pnl,
       count(*) FILTER (WHERE p.realized_pnl > 0)::BIGINT AS wins
FROM distinct_positions p JOIN market_tags mt USING (condition_id)
GROUP BY 1, 2
"""

RANK_WALLETS_SQL = f"""
WITH {POSITIONS_CTE},
dt AS (
  SELECT lower(proxy_wallet) AS proxy_wallet, size, price, trade_time FROM (
    SELECT *, row_number() OVER (PARTITION BY request_wallet, transaction_hash
                                 ORDER BY fetched_at, page_offset, page_pos) AS rn FROM trades)
  WHERE rn = 1 AND proxy_wallet IS NOT NULL AND condition_id IS NOT NULL AND trade_time IS NOT NULL
    AND trade_time <= 1767225600
), p AS (SELECT proxy_wallet, sum(realized_pnl) AS pnl FROM distinct_positions WHERE timestamp <= 1767225600 GROUP BY 1),
v AS (SELECT proxy_wallet, sum(CASE WHEN isnan(size) OR isnan(price) THEN NULL ELSE size * price END) AS vol FROM dt GROUP BY 1),
b AS (
  SELECT coalesce(p.proxy_wallet, v.proxy_wallet) AS proxy_wallet, coalesce(p.pnl, 0.0) AS pnl, coalesce(v.vol, 0.0) AS vol
  FROM p FULL JOIN v USING (proxy_wallet)
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY pnl DESC, proxy_wallet) AS rank, proxy_wallet, pnl, vol FROM b)
WHERE rank <= 1000
"""
