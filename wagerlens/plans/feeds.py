"""Trade-feed cleaning jobs: one clean history per requested wallet and run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import epoch_to_ts, year_start_epoch
from wagerlens.operators.feeds import REQUEST, clean_feed, until_page_repeats
from wagerlens.sources import read_table

CLEAN_COLUMNS = [
    "run_id", "request_wallet", "page_offset", "page_pos", "seq", "fetched_at", "proxy_wallet",
    "side", "asset", "condition_id", "size", "price", "trade_time", "datetime_utc", "title",
    "slug", "icon", "event_slug", "outcome", "outcome_index", "transaction_hash",
]
_CARRIED = [
    "page_offset", "page_pos", "fetched_at", "proxy_wallet", "side", "asset", "condition_id",
    "size", "price", "trade_time", "title", "slug", "icon", "event_slug", "outcome", "outcome_index",
]
TRADE_FEED_CAP = 10000


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            (F.col("page_offset") + F.col("page_pos")).alias("seq") if c == "seq"
            else epoch_to_ts(F.col("trade_time")).alias("datetime_utc") if c == "datetime_utc"
            else F.col(c)
            for c in CLEAN_COLUMNS
        ]
    )


def clean_trades_keep_first(
    trades: DataFrame, cutoff_year: int = 2024, max_offset: int = TRADE_FEED_CAP
) -> DataFrame:
    """Cap, stop page, cutoff, then the first row per transaction hash by
    (page_offset, page_pos) within each request.  Profile columns are dropped."""
    cleaned = clean_feed(
        trades.select(*REQUEST, "transaction_hash", *_CARRIED),
        "trade_time", year_start_epoch(cutoff_year), max_offset,
        ["transaction_hash"], ["page_offset", "page_pos"], _CARRIED,
    )
    return _finish(cleaned)


def clean_trades_page_break(
    trades: DataFrame, cutoff_year: int = 2024, max_offset: int = TRADE_FEED_CAP
) -> DataFrame:
    """As :func:`clean_trades_keep_first`, but a repeated hash discards the rest of its
    page (the rule of pagers that stop reading a page at a repeat).  The rule is
    sequential within a request, so each request is folded in one group; the
    offset cap bounds a group to ``max_offset / 500 + 1`` pages."""
    capped = trades.where(F.col("page_offset") <= max_offset).select("ingest_id", *REQUEST, "transaction_hash", *_CARRIED)
    return _finish(until_page_repeats(
        capped, "transaction_hash", "ingest_id", time=F.col("trade_time"), cutoff=year_start_epoch(cutoff_year)
    ))


def clean_user_trades(spark: SparkSession, root: str, cutoff_year: int = 2024) -> DataFrame:
    """Clean each requested trade feed per run (first row per transaction hash)."""
    return clean_trades_keep_first(read_table(spark, root, "trades"), cutoff_year)


def clean_user_trades_page_break(spark: SparkSession, root: str, cutoff_year: int = 2024) -> DataFrame:
    """Clean each requested trade feed per run with the page-break rule for repeated hashes."""
    return clean_trades_page_break(read_table(spark, root, "trades"), cutoff_year)


CLEAN_USER_TRADES_SQL = """
WITH capped AS (
  SELECT DISTINCT * EXCLUDE (user_name, pseudonym, bio, profile_image, profile_image_optimized)
  FROM trades WHERE page_offset <= 10000
), stops AS (
  SELECT run_id, request_wallet, min(page_offset) AS stop FROM capped
  WHERE trade_time < 1704067200 GROUP BY 1, 2
), kept AS (
  SELECT c.* FROM capped c LEFT JOIN stops s USING (run_id, request_wallet)
  WHERE (s.stop IS NULL OR c.page_offset <= s.stop) AND c.trade_time >= 1704067200
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, request_wallet, transaction_hash
                               ORDER BY page_offset, page_pos) AS rn FROM kept
)
SELECT run_id, request_wallet, page_offset, page_pos, page_offset + page_pos AS seq, fetched_at,
       proxy_wallet, side, asset, condition_id, size, price, trade_time,
       to_timestamp(trade_time) AS datetime_utc, title, slug, icon, event_slug, outcome,
       outcome_index, transaction_hash
FROM ranked WHERE rn = 1
"""
