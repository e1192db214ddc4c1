"""Collect job: the top wallets of a leaderboard and their trades and PnL series.

Per run, the cohort is the first ``max_number`` distinct wallets of the chosen
board.  Their trade feeds are cleaned from a cutoff year and their all-time
daily PnL series parsed; both get the wallet's rank, pnl and vol attached and
are written as the ``trades_data`` and ``pnl_data`` tables.  The cohort is
written before it is joined: the planner then knows its real size, broadcasts it
while it is small, and drops the feed of every other wallet before any shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.operators.feeds import chronological
from wagerlens.functions import epoch_to_ts, year_start_epoch
from wagerlens.plans.feeds import clean_trades_keep_first
from wagerlens.plans.leaderboard import board_frame, first_n_wallets, require_board
from wagerlens.sources import read_table
from wagerlens.sources.tables import read_responses
from wagerlens.sources.leaderboard import scan_leaderboard
from wagerlens.sources.pnl import daily_all_time, scan_pnl_series
from wagerlens.plans.sqlparts import SCAN_LEADERBOARD_CTE, sql_clean_trades, sql_cohort, sql_pnl_points
from wagerlens.storage import table_path, write_table

PAGE_SIZE = 500
TRADES_DATA_COLUMNS = [
    "run_id", "trader", "rank", "pnl", "vol", "proxy_wallet", "side", "asset", "condition_id",
    "size", "price", "trade_time", "datetime_utc", "title", "slug", "outcome", "outcome_index",
    "transaction_hash", "page_offset", "page_pos",
]

TRADES_DATA_SCHEMA = (
    "run_id long, trader string, rank long, pnl double, vol double, proxy_wallet string,"
    " side string, asset string, condition_id string, size double, price double,"
    " trade_time long, datetime_utc timestamp, title string, slug string, outcome string,"
    " outcome_index int, transaction_hash string, page_offset long, page_pos int"
)


def cohort_frame(
    entries: DataFrame, max_number: int = 100, category="OVERALL", time_period="ALL", order_by="PNL"
) -> DataFrame:
    """Per run, the first ``max_number`` distinct (lower-case) wallets of the board,
    with rank, pnl and vol of each wallet's first entry."""
    board = board_frame(entries, category, time_period, order_by)
    return first_n_wallets(board, max_number).select(
        "run_id", F.col("proxy_wallet").alias("trader"), "rank", "pnl", "vol"
    )


def cohort_trades_frame(
    cohort: DataFrame, trades: DataFrame, cutoff_year: int = 2022, max_offset: int = 10000
) -> DataFrame:
    keys = cohort.select("run_id", F.col("trader").alias("request_wallet"))
    requested = trades.join(keys, ["run_id", "request_wallet"], "left_semi")
    cleaned = clean_trades_keep_first(requested, cutoff_year, max_offset)
    attrs = cohort.withColumnRenamed("trader", "request_wallet")
    joined = cleaned.join(attrs, ["run_id", "request_wallet"])
    return joined.withColumnRenamed("request_wallet", "trader").select(*TRADES_DATA_COLUMNS)


def cohort_pnl_frame(cohort: DataFrame, points: DataFrame) -> DataFrame:
    series = daily_all_time(points).select(
        "run_id", F.lower("request_wallet").alias("trader"), "t", "value", "datetime_utc"
    )
    return series.join(cohort, ["run_id", "trader"]).select(
        "run_id", "trader", "rank", "pnl", "vol", "t", "value", "datetime_utc"
    )


def _cohort(spark: SparkSession, root: str, max_number: int, category, time_period, order_by) -> DataFrame:
    entries = scan_leaderboard(read_responses(spark, root, "leaderboard_pages"))
    cohort = cohort_frame(entries, max_number, category, time_period, order_by)
    return write_table(cohort, table_path(spark, root, "cohorts", uuid.uuid4().hex))


def cohort_trades(
    spark: SparkSession, root: str, max_number: int = 100, cutoff_year: int = 2022,
    category="OVERALL", time_period="ALL", order_by="PNL",
) -> DataFrame:
    """The cohort's cleaned trades with rank, pnl and vol (not written)."""
    cohort = _cohort(spark, root, max_number, category, time_period, order_by)
    return cohort_trades_frame(cohort, read_table(spark, root, "trades"), cutoff_year)


def cohort_pnl(
    spark: SparkSession, root: str, max_number: int = 100,
    category="OVERALL", time_period="ALL", order_by="PNL",
) -> DataFrame:
    """The cohort's all-time daily PnL series with rank, pnl and vol (not written)."""
    cohort = _cohort(spark, root, max_number, category, time_period, order_by)
    return cohort_pnl_frame(cohort, scan_pnl_series(read_responses(spark, root, "pnl_responses")))


def collect_cohort_trades(
    spark: SparkSession, root: str, max_number: int = 100, cutoff_year: int = 2022,
    category="OVERALL", time_period="ALL", order_by="PNL",
) -> DataFrame:
    """Collect the cohort's trades and write them as the ``trades_data`` table,
    replacing the previous output.  Board parameters outside the accepted lists
    are an error, and the previous output stays."""
    require_board(category, time_period, order_by)
    table = cohort_trades(spark, root, max_number, cutoff_year, category, time_period, order_by)
    # Each (run, trader) history is bounded by the feed's offset cap.
    ordered = chronological(table, ["run_id", "trader"], "trade_time", ["transaction_hash"], bounded=True)
    return write_table(ordered, table_path(spark, root, "trades_data"))


def collect_cohort_pnl(
    spark: SparkSession, root: str, max_number: int = 100,
    category="OVERALL", time_period="ALL", order_by="PNL",
) -> DataFrame:
    """Collect the cohort's all-time daily PnL series and write them as the
    ``pnl_data`` table, replacing the previous output, unless a board parameter is
    outside the accepted lists, which is an error."""
    require_board(category, time_period, order_by)
    table = cohort_pnl(spark, root, max_number, category, time_period, order_by)
    return write_table(table, table_path(spark, root, "pnl_data"))


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV text (quotes doubled, nulls as empty fields)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Marks a quoted empty field while reading, so empty text and null stay apart.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read header CSV written by :func:`write_csv` with an explicit schema.  An
    empty field is null; a quoted empty field (``""``) is empty text."""
    df = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in df.schema.fields
    ])


def trades_data_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the collected cohort trades as a header CSV folder (replacing the
    previous export) and return the rows read back from it."""
    path = table_path(spark, root, "trades_data_csv")
    write_csv(cohort_trades(spark, root), path)
    return read_csv(spark, path, TRADES_DATA_SCHEMA)


def cohort_feed_coverage(
    spark: SparkSession, root: str, max_number: int = 100, cutoff_year: int = 2022, max_offset: int = 10000
) -> DataFrame:
    """How complete each cohort wallet's collected trade history is, per run: pages and
    rows landed, the oldest trade, whether the feed reached back past the cutoff, whether
    the offset cap cut it short before that, and how many trades the collect job kept.
    Cohort wallets without any landed row appear with zero counts."""
    cutoff = year_start_epoch(cutoff_year)
    members = _cohort(spark, root, max_number, "OVERALL", "ALL", "PNL")
    cohort = members.select("run_id", "trader")
    trades = read_table(spark, root, "trades")
    keys = cohort.select("run_id", F.col("trader").alias("request_wallet"))
    landed = trades.join(keys, ["run_id", "request_wallet"], "left_semi").dropDuplicates(["ingest_id"])
    per = landed.groupBy("run_id", F.col("request_wallet").alias("trader")).agg(
        F.count_distinct("page_offset").alias("pages"),
        F.count(F.lit(1)).alias("rows"),
        F.max("page_offset").alias("last_offset"),
        F.max(F.struct("page_offset", "page_pos")).alias("_last"),
        F.min("trade_time").alias("_oldest"),
        F.max((F.col("trade_time") < cutoff).cast("int")).alias("_old"),
    )
    kept = cohort_trades_frame(members, trades, cutoff_year, max_offset)
    kept = kept.groupBy("run_id", "trader").agg(F.count(F.lit(1)).alias("kept_trades"))
    out = cohort.join(per, ["run_id", "trader"], "left").join(kept, ["run_id", "trader"], "left")
    reached = F.coalesce(F.col("_old") == 1, F.lit(False))
    # A feed that ends with a page that is not full has no more trades.
    more = (F.col("last_offset") > max_offset) | ((F.col("last_offset") == max_offset) & (F.col("_last.page_pos") >= PAGE_SIZE - 1))
    return out.select(
        "run_id", "trader",
        F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "last_offset",
        epoch_to_ts(F.col("_oldest")).alias("oldest_trade"),
        reached.alias("reached_cutoff"),
        (~reached & F.coalesce(more, F.lit(False))).alias("truncated_by_cap"),
        F.coalesce(F.col("kept_trades"), F.lit(0)).cast("long").alias("kept_trades"),
    )


COLLECT_COHORT_TRADES_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE}, {sql_cohort(100)},
requested AS (
  SELECT t.* FROM trades t SEMI JOIN cohort c ON c.run_id = t.run_id AND c.trader = t.request_wallet
), {sql_clean_trades("requested", 1640995200)}
SELECT t.run_id, c.trader, c.rank, c.pnl, c.vol, t.proxy_wallet, t.side, t.asset, t.condition_id,
       t.size, t.price, t.trade_time, to_timestamp(t.trade_time) AS datetime_utc, t.title, t.slug,
       t.outcome, t.outcome_index, t.transaction_hash, t.page_offset, t.page_pos
FROM clean_trades t JOIN cohort c ON c.run_id = t.run_id AND c.trader = t.request_wallet
"""

TRADES_DATA_CSV_EXPORT_SQL = COLLECT_COHORT_TRADES_SQL

COLLECT_COHORT_PNL_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE}, {sql_cohort(100)}, {sql_pnl_points()}
SELECT p.run_id, c.trader, c.rank, c.pnl, c.vol, p.t, p.value, to_timestamp(p.t) AS datetime_utc
FROM pnl_points p JOIN cohort c ON c.run_id = p.run_id AND c.trader = lower(p.request_wallet)
WHERE p.interval = 'all' AND p.fidelity = '1d'
"""

COHORT_FEED_COVERAGE_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE}, {sql_cohort(100)},
requested AS (
  SELECT t.* FROM trades t SEMI JOIN cohort c ON c.run_id = t.run_id AND c.trader = t.request_wallet
), {sql_clean_trades("requested", 1640995200)},
landed AS (SELECT DISTINCT ON (ingest_id) * FROM requested),
per AS (
  SELECT run_id, request_wallet AS trader, count(DISTINCT page_offset) AS pages, count(*) AS rows,
         max(page_offset) AS last_offset, max(page_offset + page_pos) AS last_seq, min(trade_time) AS oldest, bool_or(trade_time < 1640995200) AS old
  FROM landed GROUP BY 1, 2
), kept AS (SELECT run_id, request_wallet AS trader, count(*) AS kept_trades FROM clean_trades GROUP BY 1, 2)
SELECT c.run_id, c.trader, coalesce(p.pages, 0)::BIGINT AS pages, coalesce(p.rows, 0)::BIGINT AS rows,
       p.last_offset, to_timestamp(p.oldest) AS oldest_trade, coalesce(p.old, false) AS reached_cutoff,
       (NOT coalesce(p.old, false)) AND coalesce(p.last_offset > 10000 OR (p.last_offset = 10000 AND p.last_seq >= 10499), false) AS truncated_by_cap,
       coalesce(k.kept_trades, 0)::BIGINT AS kept_trades
FROM cohort c LEFT JOIN per p USING (run_id, trader) LEFT JOIN kept k USING (run_id, trader)
"""
