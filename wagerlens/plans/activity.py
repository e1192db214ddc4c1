"""Profile job: how active is each wallet?

Starts from the distinct trades (first delivery per requested wallet and
transaction hash; rows without a payload wallet, market or time dropped) and
computes per-wallet activity features, the gaps between consecutive trades,
trading sessions and the feature histograms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import epoch_to_ts, notional, ratio, utc_date
from wagerlens.operators.histogram import equal_width_histograms
from wagerlens.operators.ordered import previous_in_order, running_sum_in_order
from wagerlens.plans.sqlparts import sql_histograms
from wagerlens.sources import read_table
from wagerlens.sources.trades import distinct_trades
from wagerlens.storage import cut_lineage

GAP_ORDER = ["trade_time", "request_wallet", "transaction_hash"]

ACTIVITY_NUMERIC = [
    "n_trades", "n_markets", "active_days", "trades_per_active_day",
    "median_intertrade_s", "pct_days_active", "trades_per_market",
]

SESSION_GAP_S = 1800


def _hour_bucket() -> F.Column:
    return F.floor(F.col("trade_time") / F.lit(3600))


def with_intertrade_gaps(
    trades: DataFrame, keys: tuple[str, ...] = ("proxy_wallet",), order: list[str] = GAP_ORDER
) -> DataFrame:
    """Add ``prev_trade_time`` and ``intertrade_s`` per wallet (``keys``), ordered by
    trade_time, request_wallet, transaction_hash.  Null on a wallet's first trade."""
    with_prev = previous_in_order(trades, list(keys), order, ["trade_time"], _hour_bucket())
    return with_prev.withColumn(
        "intertrade_s", (F.col("trade_time") - F.col("prev_trade_time")).cast("double")
    )


def activity_features(
    trades: DataFrame, keys: tuple[str, ...] = ("proxy_wallet",), order: list[str] = GAP_ORDER
) -> DataFrame:
    """Nine activity features per wallet (``keys``) of the given distinct trades.

    Everything comes from one aggregate over the trades with their gaps; the exact
    median's buffer holds one counter per distinct gap value and is combined
    map-side, so a busy wallet never gathers its gaps in one place."""
    day = utc_date(F.col("trade_time"))
    gaps = with_intertrade_gaps(trades, keys, order)
    base = gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count_distinct("condition_id").alias("n_markets"),
        F.count_distinct(day).alias("active_days"),
        F.min("trade_time").alias("_first"),
        F.max("trade_time").alias("_last"),
        F.percentile(F.col("intertrade_s"), F.lit(0.5)).alias("median_intertrade_s"),
    )
    span = F.datediff(utc_date(F.col("_last")), utc_date(F.col("_first"))) + 1
    return base.select(
        *keys,
        F.col("n_trades").cast("long").alias("n_trades"),
        F.col("n_markets").cast("long").alias("n_markets"),
        F.col("active_days").cast("long").alias("active_days"),
        epoch_to_ts(F.col("_first")).alias("first_trade_dt"),
        epoch_to_ts(F.col("_last")).alias("last_trade_dt"),
        ratio(F.col("n_trades"), F.col("active_days")).alias("trades_per_active_day"),
        F.col("median_intertrade_s").cast("double").alias("median_intertrade_s"),
        ratio(F.col("active_days"), span).alias("pct_days_active"),
        ratio(F.col("n_trades"), F.col("n_markets")).alias("trades_per_market"),
    )


def load_distinct_trades(spark: SparkSession, root: str) -> DataFrame:
    return distinct_trades(read_table(spark, root, "trades"))


def staged_distinct_trades(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trades computed once and checkpointed to the shared checkpoint folder.

    Jobs that read the distinct trades in several branches (row windows, bucket
    summaries, aggregates) would otherwise scan and deduplicate the whole feed
    once per branch; the checkpoint makes that a single shuffle, and each call
    gets its own copy, so earlier results stay readable."""
    return cut_lineage(load_distinct_trades(spark, root))


def trader_activity(spark: SparkSession, root: str) -> DataFrame:
    """Nine activity features per wallet over all distinct trades."""
    return activity_features(staged_distinct_trades(spark, root))


def intertrade_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct trade with the wallet's previous trade time and the seconds since."""
    gaps = with_intertrade_gaps(staged_distinct_trades(spark, root))
    return gaps.select(
        "request_wallet", "transaction_hash", "proxy_wallet", "trade_time",
        epoch_to_ts(F.col("prev_trade_time")).alias("dt_prev"),
        "intertrade_s",
    )


def activity_histograms(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Equal-width bins of each numeric activity feature (the profile's histogram grid)."""
    return equal_width_histograms(trader_activity(spark, root), ACTIVITY_NUMERIC, bins)


def sessions(trades: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Per wallet, trades split where more than ``gap_s`` seconds pass without a trade."""
    gaps = with_intertrade_gaps(trades)
    starts = F.when(
        F.col("prev_trade_time").isNull() | (F.col("trade_time") - F.col("prev_trade_time") > gap_s), 1
    ).otherwise(0)
    numbered = running_sum_in_order(
        gaps, ["proxy_wallet"], GAP_ORDER, starts, _hour_bucket(), "session_no"
    )
    per_market = numbered.groupBy("proxy_wallet", "session_no", "condition_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("trade_time").alias("t0"),
        F.max("trade_time").alias("t1"),
        F.coalesce(F.sum(notional(F.col("size"), F.col("price"))), F.lit(0.0)).alias("notional"),
    )
    return per_market.groupBy("proxy_wallet", "session_no").agg(
        epoch_to_ts(F.min("t0")).alias("start_time"),
        epoch_to_ts(F.max("t1")).alias("end_time"),
        F.sum("n").cast("long").alias("n_trades"),
        F.count(F.lit(1)).cast("long").alias("n_markets"),
        F.sum("notional").alias("notional"),
    ).select(
        "proxy_wallet", F.col("session_no").cast("long").alias("session_no"),
        "start_time", "end_time", "n_trades", "n_markets", "notional",
    )


def trading_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Trading sessions per wallet: a gap of more than 30 minutes starts a new one."""
    return sessions(staged_distinct_trades(spark, root))


TRADER_ACTIVITY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_wallet, transaction_hash
                               ORDER BY fetched_at, page_offset, page_pos) AS rn
  FROM trades
), dt AS (
  SELECT proxy_wallet, condition_id, trade_time FROM ranked
  WHERE rn = 1 AND proxy_wallet IS NOT NULL AND condition_id IS NOT NULL AND trade_time IS NOT NULL
), g AS (
  SELECT proxy_wallet,
         (trade_time - lag(trade_time) OVER (PARTITION BY proxy_wallet ORDER BY trade_time))::DOUBLE AS gap
  FROM dt
), a AS (
  SELECT proxy_wallet, count(*) AS n_trades, count(DISTINCT condition_id) AS n_markets,
         count(DISTINCT floor(trade_time / 86400)) AS active_days,
         min(trade_time) AS t0, max(trade_time) AS t1
  FROM dt GROUP BY proxy_wallet
), m AS (
  SELECT proxy_wallet, median(gap) AS med FROM g WHERE gap IS NOT NULL GROUP BY proxy_wallet
)
SELECT a.proxy_wallet, a.n_trades::BIGINT AS n_trades, a.n_markets::BIGINT AS n_markets,
       a.active_days::BIGINT AS active_days,
       to_timestamp(a.t0) AS first_trade_dt, to_timestamp(a.t1) AS last_trade_dt,
       a.n_trades / a.active_days AS trades_per_active_day,
       m.med AS median_intertrade_s,
       a.active_days / (floor(a.t1 / 86400) - floor(a.t0 / 86400) + 1) AS pct_days_active,
       a.n_trades / a.n_markets AS trades_per_market
FROM a LEFT JOIN m USING (proxy_wallet)
"""

INTERTRADE_GAPS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_wallet, transaction_hash
                               ORDER BY fetched_at, page_offset, page_pos) AS rn
  FROM trades
), dt AS (
  SELECT request_wallet, transaction_hash, proxy_wallet, trade_time FROM ranked
  WHERE rn = 1 AND proxy_wallet IS NOT NULL AND condition_id IS NOT NULL AND trade_time IS NOT NULL
)
SELECT request_wallet, transaction_hash, proxy_wallet, trade_time,
       to_timestamp(lag(trade_time) OVER w) AS dt_prev,
       (trade_time - lag(trade_time) OVER w)::DOUBLE AS intertrade_s
FROM dt
WINDOW w AS (PARTITION BY proxy_wallet ORDER BY trade_time, request_wallet, transaction_hash)
"""

TRADING_SESSIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_wallet, transaction_hash
                               ORDER BY fetched_at, page_offset, page_pos) AS rn
  FROM trades
), dt AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND proxy_wallet IS NOT NULL AND condition_id IS NOT NULL AND trade_time IS NOT NULL
), s AS (
  SELECT *, CASE WHEN lag(trade_time) OVER w IS NULL OR trade_time - lag(trade_time) OVER w > 1800
                 THEN 1 ELSE 0 END AS is_start
  FROM dt WINDOW w AS (PARTITION BY proxy_wallet ORDER BY trade_time, request_wallet, transaction_hash)
), n AS (
  SELECT *, sum(is_start) OVER (PARTITION BY proxy_wallet ORDER BY trade_time, request_wallet, transaction_hash
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM s
)
SELECT proxy_wallet, session_no::BIGINT AS session_no,
       to_timestamp(min(trade_time)) AS start_time, to_timestamp(max(trade_time)) AS end_time,
       count(*)::BIGINT AS n_trades, count(DISTINCT condition_id)::BIGINT AS n_markets,
       coalesce(sum(CASE WHEN isnan(size) OR isnan(price) THEN NULL ELSE size * price END), 0.0) AS notional
FROM n GROUP BY proxy_wallet, session_no
"""

ACTIVITY_HISTOGRAMS_SQL = sql_histograms(TRADER_ACTIVITY_SQL, ACTIVITY_NUMERIC)
