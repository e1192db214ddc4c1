"""Streaming trade ingest: each trade once, and hourly sums kept up to date.

The stream's state, kept in its checkpoint, holds the row with the smallest ingest_id of every
(request_wallet, transaction_hash).  A micro-batch returns only the keys whose row it brought, so
earlier output is never read again.  Rows are written to the batch's own ``epoch=N`` folder
(overwriting that folder only); a batch replayed after a restart therefore rewrites the same rows
in the same place: nothing is emitted twice and nothing is lost.

Landed files can arrive out of order.  When a later file brings a smaller ingest_id of a known
trade, that row is written with ``corrects`` set, and reading the table prefers it.  The hourly
tables hold partial sums per batch, written the same way; the few corrected trades are put right
when the sums are read.

The state grows with the number of trades.  Large feeds should keep it on disk, by the session's
``spark.sql.streaming.stateStore.providerClass`` (Spark's RocksDB provider).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wagerlens.functions import hour_start, notional
from wagerlens.operators.dedup import first_row_per_key
from wagerlens.storage import table_path
from wagerlens.streaming.source import epoch_path, read_stream

KEY = ["request_wallet", "transaction_hash"]
DEDUP_VALUES = [
    "ingest_id", "run_id", "fetched_at", "proxy_wallet", "condition_id", "side", "asset", "size", "price",
    "trade_time", "outcome_index",
]


def new_trades(stream: DataFrame) -> DataFrame:
    """Trades whose row with the smallest ingest_id came with the current micro-batch, to be written in
    update mode; ``corrects`` tells whether an earlier batch had emitted another row of the trade."""
    rows = stream.select(*KEY, *DEDUP_VALUES, F.current_timestamp().alias("_batch"))
    # Of copies with one ingest_id the earliest stays, so a re-delivered row changes nothing.
    first = F.min_by(F.struct(*DEDUP_VALUES, "_batch"), F.struct("ingest_id", "_batch"))
    known = rows.groupBy(*KEY).agg(first.alias("_row"), F.min("_batch").alias("_since"))
    return known.where(F.col("_row._batch") == F.current_timestamp()).select(
        *KEY, *[F.col(f"_row.{c}").alias(c) for c in DEDUP_VALUES], (F.col("_since") < F.col("_row._batch")).alias("corrects")
    )


def hourly_partials(rows: DataFrame, key: str = "proxy_wallet") -> DataFrame:
    """Trades and notional per ``key`` and trade hour."""
    kept = rows.where(F.col(key).isNotNull() & F.col("trade_time").isNotNull())
    return kept.groupBy(key, hour_start(F.col("trade_time")).alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("n_trades"),
        F.coalesce(F.sum(notional(F.col("size"), F.col("price"))), F.lit(0.0)).alias("notional"),
    )


def _run(spark: SparkSession, root: str, name: str, summarise: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Catch up with the feed: append each batch's new trades to ``trades``, and their partial sums to ``hourly``."""
    base = table_path(spark, root, name)

    def write(batch: DataFrame, epoch: int) -> None:
        path = epoch_path(f"{base}/trades", epoch)
        batch.write.mode("overwrite").parquet(path)
        if summarise:
            written = batch.sparkSession.read.parquet(path).where(~F.col("corrects"))
            summarise(written).write.mode("overwrite").parquet(epoch_path(f"{base}/hourly", epoch))

    query = (
        new_trades(read_stream(spark, root, "trades")).writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return base


def _replaced(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of the corrected trades, the rows first emitted and the rows that hold now."""
    keys = rows.where(F.col("corrects")).select(*KEY).distinct()
    emitted = rows.join(keys, KEY, "left_semi")
    return emitted.where(~F.col("corrects")), first_row_per_key(emitted, KEY, ["ingest_id"], values=DEDUP_VALUES)


def stream_trade_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed trade feed and append each trade once to the deduplicated
    table; returns the table after the stream has caught up."""
    rows = spark.read.parquet(f"{_run(spark, root, 'stream_trade_dedup')}/trades")
    before, after = _replaced(rows)
    columns = [*KEY, *DEDUP_VALUES]
    kept = rows.where(~F.col("corrects")).join(before.select(*KEY), KEY, "left_anti")
    return kept.select(*columns).union(after.select(*columns))


def _hourly(spark: SparkSession, root: str, name: str, key: str) -> DataFrame:
    """Trades and notional per ``key`` and hour after the stream has caught up."""
    def summarise(rows: DataFrame) -> DataFrame:
        return hourly_partials(rows, key)

    base = _run(spark, root, name, summarise)
    before, after = _replaced(spark.read.parquet(f"{base}/trades"))
    less = summarise(before).select(key, "hour", (-F.col("n_trades")).alias("n_trades"), (-F.col("notional")).alias("notional"))
    try:
        partials = spark.read.parquet(f"{base}/hourly").select(key, "hour", "n_trades", "notional")
    except AnalysisException:  # no batch had a trade
        partials = less.limit(0)
    return partials.union(summarise(after)).union(less).groupBy(key, "hour").agg(
        F.sum("n_trades").cast("long").alias("n_trades"), F.sum("notional").alias("notional")
    ).where(F.col("n_trades") > 0)


def stream_wallet_hourly_notional(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet and trade hour, trades and notional, updated as the feed lands."""
    return _hourly(spark, root, "stream_wallet_hourly_notional", "proxy_wallet")


SPIKE_LOOKBACK_HOURS = 24
SPIKE_RATIO = 3.0
SPIKE_MIN_TRADES = 5


def stream_market_volume_spikes(
    spark: SparkSession, root: str, lookback_hours: int = SPIKE_LOOKBACK_HOURS,
    ratio: float = SPIKE_RATIO, min_trades: int = SPIKE_MIN_TRADES,
) -> DataFrame:
    """Market hours whose trade count is at least ``ratio`` times the market's mean
    hourly count over the preceding ``lookback_hours`` (quiet hours count as 0)
    and at least ``min_trades``; the hourly counts are kept up to date as the
    feed lands.  The baseline window spans one row per market hour."""
    hourly = _hourly(spark, root, "stream_market_volume_spikes", "condition_id").withColumn("_h", F.unix_seconds("hour"))
    before = (
        Window.partitionBy("condition_id").orderBy("_h")
        .rangeBetween(-lookback_hours * 3600, -3600)
    )
    scored = hourly.withColumn(
        "baseline", F.coalesce(F.sum("n_trades").over(before), F.lit(0)) / F.lit(float(lookback_hours))
    )
    spikes = scored.where(
        (F.col("n_trades") >= min_trades) & (F.col("n_trades") >= F.col("baseline") * ratio)
    )
    return spikes.select(
        "condition_id", "hour", "n_trades", "notional", "baseline",
        F.when(F.col("baseline") > 0, F.col("n_trades") / F.col("baseline")).alias("ratio"),
    )


STREAM_TRADE_DEDUP_SQL = """
SELECT request_wallet, transaction_hash, ingest_id, run_id, fetched_at, proxy_wallet, condition_id, side,
       asset, size, price, trade_time, outcome_index
FROM (SELECT *, row_number() OVER (PARTITION BY request_wallet, transaction_hash ORDER BY ingest_id) AS rn FROM trades)
WHERE rn = 1
"""

STREAM_WALLET_HOURLY_NOTIONAL_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_wallet, transaction_hash ORDER BY ingest_id) AS rn
                 FROM trades) WHERE rn = 1 AND proxy_wallet IS NOT NULL AND trade_time IS NOT NULL
)
SELECT proxy_wallet, to_timestamp(floor(trade_time / 3600) * 3600) AS hour, count(*)::BIGINT AS n_trades,
       coalesce(sum(CASE WHEN isnan(size) OR isnan(price) THEN NULL ELSE size * price END), 0.0) AS notional
FROM d GROUP BY proxy_wallet, floor(trade_time / 3600)
"""
