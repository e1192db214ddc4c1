"""What sets profitable wallets apart, and whether their success lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.operators.correlation import correlations
from wagerlens.operators.ranking import add_positions
from wagerlens.plans.activity import ACTIVITY_NUMERIC
from wagerlens.plans.leaderboard import load_board
from wagerlens.plans.positions import REALIZED_PNL_DAILY_SQL, realized_pnl_daily
from wagerlens.plans.profile import PROFILE_TOP_TRADERS_SQL, profile_top_traders
from wagerlens.plans.sqlparts import SCAN_LEADERBOARD_CTE
from wagerlens.plans.tags import TAG_NUMERIC

PARTS = 5


def quintile_moves(daily: DataFrame) -> DataFrame:
    """How wallets move between quintiles of monthly PnL: ``quintile, next_quintile, n, share``.

    ``daily`` has ``proxy_wallet, day, realized_pnl``.  Each month all its wallets are ranked, the best
    first and equal ones by wallet; 1 is the best fifth.  ``next_quintile`` 0 stands for wallets without
    a closed position in the following month.  The last month has no following one and is left out."""
    monthly = daily.groupBy(F.trunc("day", "month").alias("month"), "proxy_wallet").agg(
        (F.round(F.sum("realized_pnl"), 6) + 0.0).alias("pnl")
    )
    ranked = add_positions(monthly, ["month"], [F.desc("pnl"), "proxy_wallet"], "place", "wallets").select(
        "month", "proxy_wallet", (F.floor(PARTS * F.col("place") / F.col("wallets")) + 1).cast("int").alias("quintile")
    )
    last = ranked.agg(F.max("month")).first()[0]
    following = ranked.select(F.add_months("month", -1).alias("month"), "proxy_wallet", F.col("quintile").alias("next_quintile"))
    moves = ranked.where(F.col("month") < F.lit(last)).join(following, ["month", "proxy_wallet"], "left")
    counts = moves.groupBy("quintile", F.coalesce("next_quintile", F.lit(0)).alias("next_quintile")).agg(F.count(F.lit(1)).alias("n"))
    pairs = daily.sparkSession.range(PARTS * (PARTS + 1)).select(
        (F.floor(F.col("id") / (PARTS + 1)) + 1).cast("int").alias("quintile"), (F.col("id") % (PARTS + 1)).cast("int").alias("next_quintile")
    )
    totals = counts.groupBy("quintile").agg(F.sum("n").alias("_total"))
    return pairs.join(counts, ["quintile", "next_quintile"], "left").join(totals, "quintile", "left").select(
        "quintile", "next_quintile", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(F.col("_total") > 0, F.coalesce("n", F.lit(0)) / F.col("_total")).alias("share"),
    )


def realized_pnl_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Does skill last: moves of wallets between quintiles of realised PnL from one month to the next."""
    return quintile_moves(realized_pnl_daily(spark, root))


FEATURES = [*ACTIVITY_NUMERIC, *TAG_NUMERIC]


def feature_pnl_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every activity and tag feature with leaderboard PnL, over the profiled wallets of each run."""
    board = load_board(spark, root).select("run_id", F.col("proxy_wallet").alias("_wallet"), "pnl")
    profile = profile_top_traders(spark, root).withColumn("_wallet", F.lower("proxy_wallet"))
    rounded = profile.join(board, ["run_id", "_wallet"]).select(
        "run_id", "pnl", *[F.round(F.col(c).cast("double"), 9).alias(c) for c in FEATURES]
    )
    return correlations(rounded.unpivot(["run_id", "pnl"], FEATURES, "feature", "value"), ["run_id", "feature"], "value", "pnl")


REALIZED_PNL_PERSISTENCE_SQL = f"""
WITH daily AS ({REALIZED_PNL_DAILY_SQL}), monthly AS (
  SELECT proxy_wallet, date_trunc('month', day)::DATE AS month, round(sum(realized_pnl), 6) AS pnl FROM daily GROUP BY 1, 2
), ranked AS (
  SELECT proxy_wallet, month, floor({PARTS} * (row_number() OVER (PARTITION BY month ORDER BY pnl DESC, proxy_wallet) - 1)
         / count(*) OVER (PARTITION BY month))::INT + 1 AS quintile
  FROM monthly
), moves AS (
  SELECT a.quintile, coalesce(b.quintile, 0) AS next_quintile
  FROM ranked a LEFT JOIN ranked b ON b.proxy_wallet = a.proxy_wallet AND b.month = a.month + INTERVAL 1 MONTH
  WHERE a.month < (SELECT max(month) FROM ranked)
), pairs AS (
  SELECT q::INT AS quintile, x::INT AS next_quintile FROM range(1, {PARTS + 1}) a(q), range(0, {PARTS + 1}) b(x)
), counted AS (
  SELECT p.quintile, p.next_quintile, count(m.quintile) AS n
  FROM pairs p LEFT JOIN moves m USING (quintile, next_quintile) GROUP BY 1, 2
)
SELECT *, CASE WHEN sum(n) OVER (PARTITION BY quintile) > 0 THEN n / sum(n) OVER (PARTITION BY quintile) END AS share FROM counted
"""

FEATURE_PNL_CORRELATION_SQL = f"""
WITH profile AS ({PROFILE_TOP_TRADERS_SQL}), {SCAN_LEADERBOARD_CTE},
wide AS (
  SELECT p.run_id, b.pnl, {", ".join(f"round({c}::DOUBLE, 9) AS {c}" for c in FEATURES)}
  FROM profile p JOIN board b ON b.run_id = p.run_id AND b.proxy_wallet = lower(p.proxy_wallet)
), long AS (
  {" UNION ALL ".join(f"SELECT run_id, '{c}' AS feature, CASE WHEN pnl IS NOT NULL THEN {c} END AS x, CASE WHEN {c} IS NOT NULL THEN pnl END AS y FROM wide" for c in FEATURES)}
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY run_id, feature, x IS NULL ORDER BY x) + (count(*) OVER (PARTITION BY run_id, feature, x) - 1) / 2 AS rx,
            rank() OVER (PARTITION BY run_id, feature, y IS NULL ORDER BY y) + (count(*) OVER (PARTITION BY run_id, feature, y) - 1) / 2 AS ry
  FROM long
)
SELECT run_id, feature, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) FILTER (x IS NOT NULL) END AS spearman
FROM ranked GROUP BY 1, 2
"""
