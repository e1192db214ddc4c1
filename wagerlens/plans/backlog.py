"""Restart list of a collection: every request a run still has to make.

Later requests follow from earlier answers: the board names the wallets, their trades name the
markets, and the markets name their events.  So the list is worked out from what has landed, and
running it again after a restart gives the requests that the restart made possible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.plans.collect import cohort_frame, cohort_trades_frame
from wagerlens.plans.quality import TRADE_FEED_RESUME_POINTS_SQL, resume_points
from wagerlens.plans.sqlparts import SCAN_LEADERBOARD_CTE, SCAN_MARKETS_CTE, sql_clean_trades, sql_cohort
from wagerlens.sources import read_table
from wagerlens.sources.leaderboard import scan_leaderboard
from wagerlens.sources.markets import first_event_id, latest_market_responses
from wagerlens.sources.tables import read_responses
from wagerlens.storage import cut_lineage

REQUEST_COLUMNS = ["run_id", "kind", "request_id", "next_offset"]


def _requests(rows: DataFrame, kind: str, request_id: str, next_offset=None) -> DataFrame:
    offset = F.lit(None) if next_offset is None else next_offset
    return rows.select("run_id", F.lit(kind).alias("kind"), F.col(request_id).alias("request_id"), offset.cast("long").alias("next_offset"))


def missing_requests(
    cohort: DataFrame, trades: DataFrame, pnl: DataFrame, markets: DataFrame, events: DataFrame,
    cutoff_year: int = 2022, max_offset: int = 10000,
) -> DataFrame:
    """Requests that the given tables of saved responses lack: ``run_id, kind, request_id, next_offset``.

    ``cohort`` has ``run_id, trader, rank, pnl, vol``.  Kinds are ``trades`` (a feed never begun, or
    broken off before its end; ``next_offset`` says where to go on), ``pnl``, ``market`` and ``event``.
    A saved response counts as made even if it is empty."""
    wallets = cohort.select("run_id", "trader")
    asked = trades.join(wallets.withColumnRenamed("trader", "request_wallet"), ["run_id", "request_wallet"], "left_semi")
    begun = asked.select("run_id", F.col("request_wallet").alias("trader")).distinct()
    never = wallets.join(begun, ["run_id", "trader"], "left_anti")
    broken = resume_points(asked, cutoff_year, max_offset)
    daily = pnl.where((F.col("interval") == "all") & (F.col("fidelity") == "1d"))
    series = daily.select("run_id", F.lower("request_wallet").alias("trader"))
    traded = cut_lineage(
        cohort_trades_frame(cohort, trades, cutoff_year, max_offset).where(F.col("condition_id").isNotNull()).select("run_id", "condition_id").distinct()
    )
    # Only the lookups of these markets are parsed for their events.
    found = latest_market_responses(markets.join(traded, "condition_id", "left_semi"))
    named = found.select("condition_id", first_event_id(F.col("record")).alias("event_id")).where(F.col("event_id").isNotNull())
    listed = traded.join(named, "condition_id").select("run_id", "event_id").distinct()
    return reduce(DataFrame.unionByName, [
        _requests(never, "trades", "trader", F.lit(0)),
        _requests(broken, "trades", "request_wallet", F.col("next_offset")),
        _requests(wallets.join(series, ["run_id", "trader"], "left_anti"), "pnl", "trader"),
        _requests(traded.join(markets, "condition_id", "left_anti"), "market", "condition_id"),
        _requests(listed.join(events, "event_id", "left_anti"), "event", "event_id"),
    ])


def run_request_backlog(spark: SparkSession, root: str, max_number: int = 100, cutoff_year: int = 2022) -> DataFrame:
    """Every request each run still has to make before its cohort can be profiled."""
    cohort = cut_lineage(cohort_frame(scan_leaderboard(read_responses(spark, root, "leaderboard_pages")), max_number))
    tables = [read_table(spark, root, t) for t in ("trades", "pnl_responses", "market_responses", "event_responses")]
    return missing_requests(cohort, *tables, cutoff_year=cutoff_year)


RUN_REQUEST_BACKLOG_SQL = f"""
WITH resume AS ({TRADE_FEED_RESUME_POINTS_SQL}), {SCAN_LEADERBOARD_CTE}, {sql_cohort(100)},
requested AS (
  SELECT t.* FROM trades t SEMI JOIN cohort c ON c.run_id = t.run_id AND c.trader = t.request_wallet
), {sql_clean_trades("requested", 1640995200)}, {SCAN_MARKETS_CTE},
traded AS (SELECT DISTINCT run_id, condition_id FROM clean_trades WHERE condition_id IS NOT NULL)
SELECT run_id, 'trades' AS kind, trader AS request_id, 0::BIGINT AS next_offset FROM cohort
  ANTI JOIN trades ON trades.run_id = cohort.run_id AND trades.request_wallet = cohort.trader
UNION ALL
SELECT c.run_id, 'trades', c.trader, r.next_offset FROM cohort c JOIN resume r ON r.run_id = c.run_id AND r.request_wallet = c.trader
UNION ALL
SELECT c.run_id, 'pnl', c.trader, NULL FROM cohort c ANTI JOIN pnl_responses p
  ON p.run_id = c.run_id AND lower(p.request_wallet) = c.trader AND p.interval = 'all' AND p.fidelity = '1d'
UNION ALL
SELECT t.run_id, 'market', t.condition_id, NULL FROM traded t ANTI JOIN market_responses m ON m.condition_id = t.condition_id
UNION ALL
SELECT DISTINCT t.run_id, 'event', m.first_event_id, NULL::BIGINT FROM traded t JOIN scan_markets m USING (condition_id)
  ANTI JOIN event_responses e ON e.event_id = m.first_event_id WHERE m.first_event_id IS NOT NULL
"""
