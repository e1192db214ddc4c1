"""Feed-quality jobs: validation with quarantine, duplicate and shape reports,
late rows and restart points for interrupted collection runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.functions import body_shape, year_start_epoch
from wagerlens.operators.dedup import without_copies
from wagerlens.operators.feeds import REQUEST
from wagerlens.sources import read_table
from wagerlens.storage import table_path, write_table

RESPONSE_TABLES = ("leaderboard_pages", "pnl_responses", "position_pages", "market_responses", "event_responses")
TRADE_PAGE_SIZE = 500


def trade_rule_violation() -> F.Column:
    """The first basic rule a landed trade row breaks, or null when it passes."""
    size, price = F.col("size"), F.col("price")
    return (
        F.when(F.col("proxy_wallet").isNull(), "no_wallet")
        .when(F.lower("proxy_wallet") != F.lower("request_wallet"), "wallet_mismatch")
        .when(F.col("condition_id").isNull(), "no_market")
        .when(F.col("trade_time").isNull(), "no_time")
        .when(size.isNull() | F.isnan(size) | (size < 0), "bad_size")
        .when(price.isNull() | F.isnan(price) | (price < 0) | (price > 1), "bad_price")
        .when(~F.col("side").isin("BUY", "SELL") | F.col("side").isNull(), "bad_side")
    )


def validate_trade_feed(spark: SparkSession, root: str) -> DataFrame:
    """Check each landed trade row (re-delivered copies once) against basic rules.
    Passing rows are written to the ``trades_clean`` table, failing rows with the
    first rule they break to ``trades_quarantine``; returns the quarantine."""
    rows = without_copies(read_table(spark, root, "trades"), "ingest_id").withColumn("reason", trade_rule_violation())
    write_table(rows.where(F.col("reason").isNull()).drop("reason"), table_path(spark, root, "trades_clean"))
    quarantine = rows.where(F.col("reason").isNotNull()).select(
        "ingest_id", "run_id", "request_wallet", "transaction_hash", "reason"
    )
    return write_table(quarantine, table_path(spark, root, "trades_quarantine"))


def duplicate_feed_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run: rows, delivered rows, exact re-deliveries, requests, distinct trades and repeats."""
    trades = read_table(spark, root, "trades")
    per = trades.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingest_id").alias("delivered"),
        F.count_distinct("request_wallet").alias("requests"),
        F.count_distinct("request_wallet", "transaction_hash").alias("distinct_trades"),
        F.max("page_offset").alias("max_offset"),
    )
    return per.select(
        "run_id",
        F.col("rows").cast("long").alias("rows"),
        F.col("delivered").cast("long").alias("delivered"),
        (F.col("rows") - F.col("delivered")).cast("long").alias("exact_repeats"),
        F.col("requests").cast("long").alias("requests"),
        F.col("distinct_trades").cast("long").alias("distinct_trades"),
        (F.col("delivered") - F.col("distinct_trades")).cast("long").alias("repeated_trade_rows"),
        "max_offset",
    )


def response_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Saved response bodies counted by shape in each response table."""
    parts = [
        read_table(spark, root, name).select(F.lit(name).alias("table_name"), "body")
        for name in RESPONSE_TABLES
    ]
    bodies = reduce(DataFrame.unionByName, parts)
    return bodies.groupBy("table_name", body_shape(F.col("body")).alias("shape")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("long").alias("bytes"),
    )


def late_trade_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows newer than a row already delivered on an earlier page of the same request.
    Page minima are computed per page first, so the ordered window runs over one
    row per page."""
    rows = without_copies(read_table(spark, root, "trades").where(F.col("trade_time").isNotNull()), "ingest_id")
    pages = rows.groupBy(*REQUEST, "page_offset").agg(F.min("trade_time").alias("_page_min"))
    earlier = Window.partitionBy(*REQUEST).orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    bounds = pages.select(*REQUEST, "page_offset", F.min("_page_min").over(earlier).alias("earlier_min"))
    joined = rows.join(bounds, [*REQUEST, "page_offset"])
    late = joined.where(F.col("trade_time") > F.col("earlier_min"))
    return late.select(
        "ingest_id", "run_id", "request_wallet", "page_offset", "page_pos", "transaction_hash",
        "trade_time", "earlier_min", (F.col("trade_time") - F.col("earlier_min")).alias("lateness_s"),
    )


def resume_points(trades: DataFrame, cutoff_year: int = 2022, max_offset: int = 10000) -> DataFrame:
    """Requests of a trade feed that stopped before it was exhausted, and where to resume."""
    cutoff = year_start_epoch(cutoff_year)
    per_page = trades.groupBy(*REQUEST, "page_offset").agg(F.count_distinct("page_pos").alias("_n"))
    per_request = trades.groupBy(*REQUEST).agg(
        F.max("page_offset").alias("last_offset"),
        F.count(F.when(F.col("trade_time") < cutoff, 1)).alias("_old"),
    )
    last_page = per_page.join(per_request, REQUEST).where(F.col("page_offset") == F.col("last_offset"))
    needs = (
        (F.col("_n") == TRADE_PAGE_SIZE)
        & (F.col("last_offset") + TRADE_PAGE_SIZE <= max_offset)
        & (F.col("_old") == 0)
    )
    return last_page.where(needs).select(
        "run_id", "request_wallet", "last_offset",
        (F.col("last_offset") + TRADE_PAGE_SIZE).alias("next_offset"),
    )


def trade_feed_resume_points(
    spark: SparkSession, root: str, cutoff_year: int = 2022, max_offset: int = 10000
) -> DataFrame:
    """Trade requests that stopped before their feed was exhausted, and where to resume."""
    return resume_points(read_table(spark, root, "trades"), cutoff_year, max_offset)


VALIDATE_TRADE_FEED_SQL = """
WITH d AS (SELECT DISTINCT ON (ingest_id) * FROM trades),
r AS (
  SELECT *, CASE
    WHEN proxy_wallet IS NULL THEN 'no_wallet'
    WHEN lower(proxy_wallet) <> lower(request_wallet) THEN 'wallet_mismatch'
    WHEN condition_id IS NULL THEN 'no_market'
    WHEN trade_time IS NULL THEN 'no_time'
    WHEN size IS NULL OR isnan(size) OR size < 0 THEN 'bad_size'
    WHEN price IS NULL OR isnan(price) OR price < 0 OR price > 1 THEN 'bad_price'
    WHEN side IS NULL OR side NOT IN ('BUY', 'SELL') THEN 'bad_side' END AS reason
  FROM d
)
SELECT ingest_id, run_id, request_wallet, transaction_hash, reason FROM r WHERE reason IS NOT NULL
"""

DUPLICATE_FEED_REPORT_SQL = """
SELECT run_id, count(*)::BIGINT AS rows, count(DISTINCT ingest_id)::BIGINT AS delivered,
       (count(*) - count(DISTINCT ingest_id))::BIGINT AS exact_repeats,
       count(DISTINCT request_wallet)::BIGINT AS requests,
       count(DISTINCT (request_wallet, transaction_hash))::BIGINT AS distinct_trades,
       (count(DISTINCT ingest_id) - count(DISTINCT (request_wallet, transaction_hash)))::BIGINT AS repeated_trade_rows,
       max(page_offset) AS max_offset
FROM trades GROUP BY run_id
"""

RESPONSE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, shape, count(*)::BIGINT AS rows, sum(strlen(body))::BIGINT AS bytes
FROM (SELECT body, CASE WHEN NOT json_valid(body) THEN 'invalid'
                        WHEN json_type(body) = 'ARRAY' AND json_array_length(body) = 0 THEN 'empty_array'
                        WHEN json_type(body) = 'ARRAY' THEN 'array'
                        WHEN json_type(body) = 'OBJECT' AND len(json_keys(body)) = 0 THEN 'empty_object'
                        WHEN json_type(body) = 'OBJECT' THEN 'object' ELSE 'other' END AS shape
      FROM {name}) GROUP BY shape"""
    for name in RESPONSE_TABLES
)

LATE_TRADE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT ON (ingest_id) * FROM trades WHERE trade_time IS NOT NULL),
p AS (SELECT run_id, request_wallet, page_offset, min(trade_time) AS m FROM d GROUP BY 1, 2, 3),
b AS (
  SELECT run_id, request_wallet, page_offset,
         min(m) OVER (PARTITION BY run_id, request_wallet ORDER BY page_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_min
  FROM p
)
SELECT d.ingest_id, d.run_id, d.request_wallet, d.page_offset, d.page_pos, d.transaction_hash, d.trade_time,
       b.earlier_min, d.trade_time - b.earlier_min AS lateness_s
FROM d JOIN b USING (run_id, request_wallet, page_offset)
WHERE d.trade_time > b.earlier_min
"""

TRADE_FEED_RESUME_POINTS_SQL = """
WITH r AS (
  SELECT run_id, request_wallet, max(page_offset) AS last_offset,
         count(*) FILTER (WHERE trade_time < 1640995200) AS old
  FROM trades GROUP BY 1, 2
), lp AS (
  SELECT t.run_id, t.request_wallet, count(DISTINCT t.page_pos) AS n
  FROM trades t JOIN r USING (run_id, request_wallet) WHERE t.page_offset = r.last_offset GROUP BY 1, 2
)
SELECT r.run_id, r.request_wallet, r.last_offset, r.last_offset + 500 AS next_offset
FROM r JOIN lp USING (run_id, request_wallet)
WHERE lp.n = 500 AND r.last_offset + 500 <= 10000 AND r.old = 0
"""
