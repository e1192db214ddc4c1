"""Hand-off files: CSV exports for other tools, and the profile computed from them alone.

Analysts receive the collected trades, the market dimension and the PnL series as
header CSV folders.  ``profile_from_csv_files`` starts from such files, so a profile can
be repeated where only they are at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import epoch_to_ts, json_double, parse_utc
from wagerlens.operators.feeds import union_batches
from wagerlens.plans.collect import COLLECT_COHORT_PNL_SQL, TRADES_DATA_COLUMNS, cohort_pnl, cohort_trades, read_csv, write_csv
from wagerlens.plans.markets import BUILD_MARKET_INFO_SQL, load_market_info
from wagerlens.plans.profile import PROFILE_KEYS, PROFILE_TOP_TRADERS_SQL, profile_frame
from wagerlens.sources import read_table
from wagerlens.sources.pnl import scan_pnl_series
from wagerlens.sources.positions import scan_closed_positions
from wagerlens.sources.tables import read_responses
from wagerlens.storage import cut_lineage, table_path

BATCH_COLUMNS = [
    "source", "run_id", "wallet", "event_time", "condition_id", "asset", "outcome_index", "outcome",
    "side", "size", "price", "transaction_hash", "avg_price", "total_bought", "realized_pnl",
    "interval", "fidelity", "value",
]


def _exported(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as CSV and return the rows read back with its column types."""
    write_csv(table, path)
    return read_csv(spark, path, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema))


def market_info_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the market dimension as a header CSV folder, replacing the previous export;
    returns the rows read back from it."""
    return _exported(spark, load_market_info(spark, root), table_path(spark, root, "market_info_csv"))


def pnl_data_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the cohort's PnL series as a header CSV folder, replacing the previous
    export; returns the rows read back from it."""
    return _exported(spark, cohort_pnl(spark, root), table_path(spark, root, "pnl_data_csv"))


def _as_text(columns: list[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def profile_files(spark: SparkSession, trades_path: str, trades_columns: list[str], markets_path: str, market_columns: list[str]) -> DataFrame:
    """Profile per (run_id, proxy_wallet) from a trades and a market CSV folder.

    Times without an offset are UTC and unreadable ones null; a size that is no number
    counts as 0; trades without wallet, market or time are left out."""
    text = read_csv(spark, trades_path, _as_text(trades_columns))
    trades = text.select(
        F.col("run_id").cast("long").alias("run_id"), "trader", "transaction_hash", "proxy_wallet", "condition_id",
        json_double(F.col("size")).alias("size"),
        F.unix_seconds(parse_utc(F.col("datetime_utc"))).alias("trade_time"),
    )
    markets = cut_lineage(read_csv(spark, markets_path, _as_text(market_columns)).select(
        "condition_id", *[c for c in market_columns if c.startswith("tag_")]
    ))
    # The features read the trades in several branches; the text is parsed once.
    activity, tag_features = profile_frame(cut_lineage(trades), markets)
    return activity.join(tag_features, list(PROFILE_KEYS), "left")


def profile_from_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Export the cohort's trades and the market dimension as CSV, then profile each
    wallet from these two files alone."""
    trades_path, markets_path = (table_path(spark, root, "profile_csv", name) for name in ("trades", "markets"))
    write_csv(cohort_trades(spark, root), trades_path)
    markets = load_market_info(spark, root)
    write_csv(markets, markets_path)
    return profile_files(spark, trades_path, TRADES_DATA_COLUMNS, markets_path, markets.columns)


def union_collection_batches(spark: SparkSession, root: str) -> DataFrame:
    """Trades, closed positions and PnL points of all runs as one table of wallet records;
    a column that a kind of record lacks is null in its rows."""
    def batch(kind: str, rows: DataFrame, time: str, *columns: str) -> DataFrame:
        return rows.select(
            F.lit(kind).alias("source"), "run_id", F.lower("request_wallet").alias("wallet"),
            epoch_to_ts(F.col(time)).alias("event_time"), *columns,
        )

    market = ("condition_id", "asset", "outcome_index", "outcome")
    trades = read_table(spark, root, "trades").select(
        "ingest_id", "run_id", "request_wallet", "trade_time", *market, "side", "size", "price", "transaction_hash"
    ).dropDuplicates(["ingest_id"])
    positions = scan_closed_positions(read_responses(spark, root, "position_pages"))
    points = scan_pnl_series(read_responses(spark, root, "pnl_responses"))
    return union_batches([
        batch("trade", trades, "trade_time", *market, "side", "size", "price", "transaction_hash"),
        batch("position", positions, "timestamp", *market, "avg_price", "total_bought", "realized_pnl"),
        batch("pnl", points, "t", "interval", "fidelity", "value"),
    ]).select(BATCH_COLUMNS)


PNL_DATA_CSV_EXPORT_SQL = COLLECT_COHORT_PNL_SQL

MARKET_INFO_CSV_EXPORT_SQL = BUILD_MARKET_INFO_SQL

PROFILE_FROM_CSV_FILES_SQL = PROFILE_TOP_TRADERS_SQL
