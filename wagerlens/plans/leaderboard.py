"""Leaderboard jobs: typed entries, one deduplicated board per run, top traders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.operators.dedup import first_row_per_key
from wagerlens.plans.positions import POSITIONS_CTE
from wagerlens.plans.sqlparts import SCAN_LEADERBOARD_CTE
from wagerlens.sources.tables import read_responses
from wagerlens.sources.leaderboard import scan_leaderboard as parse_leaderboard
from wagerlens.sources.positions import POSITION_IDENTITY, scan_closed_positions

# Board parameters the leaderboard service accepts, compared exactly.
CATEGORIES = (
    "OVERALL", "POLITICS", "SPORTS", "CRYPTO", "CULTURE", "MENTIONS", "WEATHER",
    "ECONOMICS", "TECH", "FINANCE",
)
TIME_PERIODS = ("DAY", "WEEK", "MONTH", "ALL")
ORDER_BYS = ("PNL", "VOL")

BOARD_COLUMNS = ["run_id", "seq", "proxy_wallet", "rank", "pnl", "vol"]


def valid_board(category, time_period, order_by) -> bool:
    return category in CATEGORIES and time_period in TIME_PERIODS and order_by in ORDER_BYS


def require_board(category, time_period, order_by) -> None:
    """Raise ``ValueError`` for a board that the leaderboard service does not have."""
    if not valid_board(category, time_period, order_by):
        raise ValueError(f"no such board: category={category!r}, time_period={time_period!r}, order_by={order_by!r}")


def board_frame(
    entries: DataFrame, category: str | None = "OVERALL", time_period: str | None = "ALL",
    order_by: str | None = "PNL", with_page: bool = False,
) -> DataFrame:
    """Per run, each wallet's first entry (by seq) on the chosen board, wallets
    compared and returned in lower case; entries without a wallet take no place.
    An invalid choice gives no rows.
    ``with_page`` also returns the entry's ``page_offset``."""
    columns = [*BOARD_COLUMNS, "page_offset"] if with_page else BOARD_COLUMNS
    if not valid_board(category, time_period, order_by):
        return entries.withColumn("proxy_wallet", F.lower("proxy_wallet")).select(*columns).limit(0)
    chosen = entries.where(
        (F.col("category") == category)
        & (F.col("time_period") == time_period)
        & (F.col("order_by") == order_by)
        & F.col("proxy_wallet").isNotNull()
    ).withColumn("proxy_wallet", F.lower("proxy_wallet"))
    first = first_row_per_key(
        chosen, ["run_id", "proxy_wallet"], ["seq"], values=["seq", "rank", "pnl", "vol", "page_offset"]
    )
    return first.select(*columns)


def load_board(spark: SparkSession, root: str, category="OVERALL", time_period="ALL", order_by="PNL") -> DataFrame:
    return board_frame(parse_leaderboard(read_responses(spark, root, "leaderboard_pages")), category, time_period, order_by)


def first_n_wallets(board: DataFrame, max_number: int) -> DataFrame:
    """Per run, the ``max_number`` board wallets with the smallest seq, numbered."""
    order = Window.partitionBy("run_id").orderBy("seq")
    numbered = board.withColumn("position", F.row_number().over(order).cast("long"))
    return numbered.where(F.col("position") <= max_number)


def scan_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Saved leaderboard pages as one typed row per entry, in arrival order."""
    return parse_leaderboard(read_responses(spark, root, "leaderboard_pages"))


def leaderboard_board(
    spark: SparkSession, root: str, category: str | None = "OVERALL",
    time_period: str | None = "ALL", order_by: str | None = "PNL",
) -> DataFrame:
    """One deduplicated leaderboard per run for a category, period and ranking metric."""
    return load_board(spark, root, category, time_period, order_by)


def top_traders(
    spark: SparkSession, root: str, category="OVERALL", time_period="ALL", order_by="PNL",
    max_number: int = 1000,
) -> DataFrame:
    """The first ``max_number`` distinct wallets of a board per run (exactly that many
    when the board has them)."""
    board = load_board(spark, root, category, time_period, order_by)
    return first_n_wallets(board, max_number).select(
        "run_id", "position", "proxy_wallet", "rank", "pnl", "vol"
    )


def top_traders_whole_pages(
    spark: SparkSession, root: str, category="OVERALL", time_period="ALL", order_by="PNL",
    max_number: int = 1000,
) -> DataFrame:
    """Top traders taken page by page: whole pages while fewer than ``max_number``
    wallets are held, so a run can hold up to one page more than asked.  This
    matches histories collected by a pager that checks its limit between pages."""
    entries = parse_leaderboard(read_responses(spark, root, "leaderboard_pages"))
    located = board_frame(entries, category, time_period, order_by, with_page=True)
    new_per_page = located.groupBy("run_id", "page_offset").agg(F.count(F.lit(1)).alias("_new"))
    before = Window.partitionBy("run_id").orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    taken = new_per_page.select(
        "run_id", "page_offset", F.coalesce(F.sum("_new").over(before), F.lit(0)).alias("_held")
    ).where(F.col("_held") < max_number)
    kept = located.join(taken.select("run_id", "page_offset"), ["run_id", "page_offset"], "left_semi")
    order = Window.partitionBy("run_id").orderBy("seq")
    return kept.select(
        "run_id", F.row_number().over(order).cast("long").alias("position"),
        "proxy_wallet", "rank", "pnl", "vol",
    )


def leaderboard_basic_info(spark: SparkSession, root: str) -> DataFrame:
    """Rank, wallet and pnl of every wallet on the default board, per run."""
    return load_board(spark, root).select("run_id", "rank", "proxy_wallet", "pnl")


def leaderboard_rank_changes(
    spark: SparkSession, root: str, run_a: int | None = None, run_b: int | None = None
) -> DataFrame:
    """Each wallet's rank on the default board of two runs and its movement.
    Without run ids, the earliest and the latest run (by fetch time) are compared."""
    pages = read_responses(spark, root, "leaderboard_pages")
    if run_a is None or run_b is None:
        runs = pages.groupBy("run_id").agg(F.min("fetched_at").alias("t"))
        first_last = runs.agg(F.min_by("run_id", "t").alias("a"), F.max_by("run_id", "t").alias("b")).first()
        run_a = first_last["a"] if run_a is None else run_a
        run_b = first_last["b"] if run_b is None else run_b
    board = board_frame(parse_leaderboard(pages))
    a = board.where(F.col("run_id") == F.lit(run_a)).select("proxy_wallet", F.col("rank").alias("rank_a"), F.lit(True).alias("on_a"))
    b = board.where(F.col("run_id") == F.lit(run_b)).select("proxy_wallet", F.col("rank").alias("rank_b"), F.lit(True).alias("on_b"))
    both = a.join(b, "proxy_wallet", "full")
    status = (
        F.when(F.col("on_a") & F.col("on_b"), "kept")
        .when(F.col("on_b"), "new")
        .otherwise("dropped")
    )
    return both.select(
        "proxy_wallet", "rank_a", "rank_b", (F.col("rank_a") - F.col("rank_b")).alias("change"),
        status.alias("status"),
    )


def leaderboard_vs_realized_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Per run and board wallet, the board's PnL next to the realised PnL of the same
    run's closed positions (distinct positions)."""
    board = load_board(spark, root).select("run_id", "proxy_wallet", F.col("pnl").alias("board_pnl"))
    positions = scan_closed_positions(read_responses(spark, root, "position_pages"))
    distinct = positions.select(
        "run_id", F.lower("request_wallet").alias("proxy_wallet"), *POSITION_IDENTITY
    ).dropDuplicates(["run_id", "proxy_wallet", *POSITION_IDENTITY])
    realized = distinct.groupBy("run_id", "proxy_wallet").agg(F.sum("realized_pnl").alias("realized_pnl"))
    out = board.join(realized, ["run_id", "proxy_wallet"], "left")
    return out.select(
        "run_id", "proxy_wallet", "board_pnl", "realized_pnl",
        (F.col("board_pnl") - F.col("realized_pnl")).alias("gap"),
    )


SCAN_LEADERBOARD_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE}
SELECT * FROM scan_leaderboard
"""

LEADERBOARD_BOARD_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE}
SELECT * FROM board
"""

LEADERBOARD_BASIC_INFO_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE}
SELECT run_id, rank, proxy_wallet, pnl FROM board
"""

TOP_TRADERS_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE}
SELECT run_id, position, proxy_wallet, rank, pnl, vol FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS position FROM board)
WHERE position <= 1000
"""

TOP_TRADERS_WHOLE_PAGES_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE},
located AS (
  SELECT b.*, s.page_offset FROM board b
  JOIN (SELECT DISTINCT run_id, seq, page_offset FROM scan_leaderboard) s USING (run_id, seq)
), per_page AS (
  SELECT run_id, page_offset, count(*) AS n FROM located GROUP BY 1, 2
), taken AS (
  SELECT run_id, page_offset FROM (
    SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id ORDER BY page_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held
    FROM per_page) WHERE held < 1000
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS position,
       proxy_wallet, rank, pnl, vol
FROM located SEMI JOIN taken USING (run_id, page_offset)
"""

LEADERBOARD_RANK_CHANGES_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE},
runs AS (SELECT run_id, min(fetched_at) AS t FROM leaderboard_pages GROUP BY 1),
ab AS (SELECT arg_min(run_id, t) AS a, arg_max(run_id, t) AS b FROM runs),
ra AS (SELECT proxy_wallet, rank AS rank_a FROM board WHERE run_id = (SELECT a FROM ab)),
rb AS (SELECT proxy_wallet, rank AS rank_b FROM board WHERE run_id = (SELECT b FROM ab))
SELECT proxy_wallet, rank_a, rank_b, rank_a - rank_b AS change,
       CASE WHEN rank_a IS NOT NULL AND rank_b IS NOT NULL THEN 'kept'
            WHEN rank_b IS NOT NULL THEN 'new' ELSE 'dropped' END AS status
FROM ra FULL JOIN rb USING (proxy_wallet)
"""

LEADERBOARD_VS_REALIZED_PNL_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE}, {POSITIONS_CTE},
d AS (
  SELECT DISTINCT run_id, lower(request_wallet) AS proxy_wallet, condition_id, asset, outcome_index, timestamp,
         realized_pnl FROM positions
), r AS (SELECT run_id, proxy_wallet, sum(realized_pnl) AS realized_pnl FROM d GROUP BY 1, 2)
SELECT b.run_id, b.proxy_wallet, b.pnl AS board_pnl, r.realized_pnl, b.pnl - r.realized_pnl AS gap
FROM board b LEFT JOIN r USING (run_id, proxy_wallet)
"""
