"""PnL-series jobs over saved PnL responses.

A series is one saved response ``(run_id, request_wallet, interval, fidelity)``;
its points come from one body, so per-series windows are bounded by the size
of one response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.functions import utc_date
from wagerlens.operators.dedup import first_row_per_key
from wagerlens.plans.sqlparts import sql_pnl_points
from wagerlens.sources.tables import read_responses
from wagerlens.sources.pnl import SERIES_KEY, daily_all_time, with_points
from wagerlens.sources.pnl import scan_pnl_series as parse_pnl_series

AS_OF_DEFAULT = "2026-01-01 00:00:00"
# Trailing spans of the lookback periods, in days.
LOOKBACK_DAYS = {"1m": 30, "1w": 7, "1d": 1}
# Bucket widths of the resampling frequencies, in seconds.
RESAMPLE_SECONDS = {"1h": 3600, "3h": 10800, "12h": 43200, "1d": 86400}
SERIES = ["run_id", "request_wallet"]


def as_of_epoch(as_of: str | int) -> int:
    """Epoch seconds of an as-of time given as epoch seconds or UTC text."""
    if isinstance(as_of, int):
        return as_of
    import datetime as dt

    moment = dt.datetime.fromisoformat(as_of.replace("Z", "").replace(" UTC", ""))
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp())


def _points(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return parse_pnl_series(read_responses(spark, root, "pnl_responses"), extra)


def daily_series(points: DataFrame) -> DataFrame:
    """All-time daily points with a value, one per t (the element with the largest pos)."""
    valued = daily_all_time(points).where(F.col("value").isNotNull())
    return first_row_per_key(valued, [*SERIES, "t"], ["pos"], values=["pos", "value"], descending=True)


def scan_pnl_series(spark: SparkSession, root: str) -> DataFrame:
    """Saved PnL responses as one row per series point with a UTC time."""
    return _points(spark, root)


def pnl_lookback(spark: SparkSession, root: str, period: str = "all", as_of: str | int = AS_OF_DEFAULT) -> DataFrame:
    """All-time daily series limited to a trailing period ending at ``as_of``."""
    points = daily_all_time(_points(spark, root))
    end = as_of_epoch(as_of)
    if period == "all":
        return points.where(F.col("t") <= end)
    if period not in LOOKBACK_DAYS:
        return points.limit(0)
    start = end - LOOKBACK_DAYS[period] * 86400
    return points.where((F.col("t") <= end) & (F.col("t") > start))


def pnl_resample(spark: SparkSession, root: str, frequency: str = "1d") -> DataFrame:
    """One point per series and UTC-aligned bucket: the last value in it, no gap filling."""
    if frequency not in RESAMPLE_SECONDS:
        raise ValueError(f"frequency must be one of {sorted(RESAMPLE_SECONDS)}")
    step = RESAMPLE_SECONDS[frequency]
    points = _points(spark, root).withColumn("_bucket", F.floor(F.col("t") / F.lit(step)))
    last = points.groupBy(*SERIES_KEY, "_bucket").agg(
        F.max_by(F.struct("t", "value"), F.struct("t", "pos")).alias("_p")
    )
    return last.select(
        *SERIES_KEY,
        F.timestamp_seconds(F.col("_bucket") * F.lit(step)).alias("bucket_start"),
        F.col("_p.t").alias("t"),
        F.col("_p.value").alias("value"),
    )


def pnl_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of each saved all-time daily series: points, missing days,
    repeated times, null values and points out of order."""
    responses = read_responses(spark, root, "pnl_responses").where(
        (F.col("interval") == "all") & (F.col("fidelity") == "1d")
    )
    series = with_points(responses).select(*SERIES, "points", F.transform("points", lambda p: p["t"]).alias("_t"))
    earlier = F.transform("_t", lambda t, i: F.when(t < F.get("_t", i - 1), t))
    series = series.select(
        *SERIES, F.size("_t").alias("n_elements"), F.size(F.array_distinct("_t")).alias("distinct_t"),
        F.size(F.filter("points", lambda p: p["value"].isNull())).alias("null_values"),
        F.array_min("_t").alias("first_t"), F.array_max("_t").alias("last_t"),
        F.size(F.array_distinct(F.transform("_t", utc_date))).alias("_days"),
        F.size(F.array_compact(earlier)).alias("out_of_order"),
    )
    span = F.datediff(utc_date(F.col("last_t")), utc_date(F.col("first_t"))) + 1
    return series.select(
        *SERIES, F.col("n_elements").cast("long"), F.col("distinct_t").cast("long"),
        (F.col("n_elements") - F.col("distinct_t")).cast("long").alias("repeated"), F.col("null_values").cast("long"),
        "first_t", "last_t", F.coalesce(span - F.col("_days"), F.lit(0)).cast("long").alias("missing_days"),
        F.col("out_of_order").cast("long"),
    )


def pnl_max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall of each all-time daily series, with its peak and trough.
    All windows share the series partitioning, so the series is shuffled once."""
    series = daily_series(_points(spark, root))
    whole = Window.partitionBy(*SERIES)
    upto = whole.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    walked = series.withColumn("_peak", F.max("value").over(upto)).withColumn(
        "_dd", F.col("_peak") - F.col("value")
    )
    walked = walked.withColumn("max_drawdown", F.max("_dd").over(whole))
    walked = walked.withColumn(
        "trough_t", F.min(F.when(F.col("_dd") == F.col("max_drawdown"), F.col("t"))).over(whole)
    )
    walked = walked.withColumn(
        "_peak_value", F.max(F.when(F.col("t") == F.col("trough_t"), F.col("_peak"))).over(whole)
    )
    at_peak = (F.col("t") <= F.col("trough_t")) & (F.col("value") == F.col("_peak_value"))
    return walked.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("long").alias("n_points"),
        F.first("max_drawdown").alias("max_drawdown"),
        F.min(F.when(at_peak, F.col("t"))).alias("peak_t"),
        F.first("trough_t").alias("trough_t"),
        F.max_by("value", "t").alias("last_value"),
    ).select("run_id", "request_wallet", "n_points", "max_drawdown", "peak_t", "trough_t", "last_value")


def pnl_daily_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of day-to-day changes of each all-time daily series."""
    series = daily_series(_points(spark, root))
    order = Window.partitionBy(*SERIES).orderBy("t")
    changes = series.withColumn("_chg", F.col("value") - F.lag("value").over(order))
    return changes.groupBy(*SERIES).agg(
        F.count("_chg").cast("long").alias("n_changes"),
        F.avg("_chg").alias("mean_change"),
        F.stddev_samp("_chg").alias("stdev_change"),
        F.min("_chg").alias("worst_change"),
        F.max("_chg").alias("best_change"),
    )


def wallet_latest_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Each wallet's most recent PnL figure over all saved all-time daily series."""
    points = daily_all_time(_points(spark, root, ("fetched_at",))).where(F.col("value").isNotNull())
    latest = points.groupBy(F.lower("request_wallet").alias("request_wallet")).agg(
        F.max_by(F.struct("t", "value", "fetched_at", "run_id"), F.struct("t", "fetched_at", "pos")).alias("_p")
    )
    return latest.select("request_wallet", "_p.t", "_p.value", "_p.fetched_at", "_p.run_id")


_POINTS_CTE = sql_pnl_points()

SCAN_PNL_SERIES_SQL = f"""
WITH {_POINTS_CTE}
SELECT run_id, request_wallet, interval, fidelity, pos, t, value, to_timestamp(t) AS datetime_utc
FROM pnl_points
"""

PNL_LOOKBACK_SQL = f"""
WITH {_POINTS_CTE}
SELECT run_id, request_wallet, interval, fidelity, pos, t, value, to_timestamp(t) AS datetime_utc
FROM pnl_points WHERE interval = 'all' AND fidelity = '1d' AND t <= 1767225600
"""

PNL_RESAMPLE_SQL = f"""
WITH {_POINTS_CTE}
SELECT run_id, request_wallet, interval, fidelity, to_timestamp(floor(t / 86400) * 86400) AS bucket_start,
       arg_max(struct_pack(t := t, v := value), (t, pos)).t AS t, arg_max(struct_pack(t := t, v := value), (t, pos)).v AS value
FROM pnl_points GROUP BY run_id, request_wallet, interval, fidelity, floor(t / 86400)
"""

_DAILY_CTE = f"""{_POINTS_CTE},
daily AS (
  SELECT run_id, request_wallet, t, arg_max(value, pos) AS value FROM pnl_points
  WHERE interval = 'all' AND fidelity = '1d' AND value IS NOT NULL GROUP BY 1, 2, 3
)"""

PNL_SERIES_GAPS_SQL = f"""
WITH {_POINTS_CTE},
flag AS (
  SELECT *, CASE WHEN t < lag(t) OVER (PARTITION BY run_id, request_wallet, interval, fidelity ORDER BY pos)
                 THEN 1 ELSE 0 END AS back
  FROM pnl_points WHERE interval = 'all' AND fidelity = '1d'
), agg AS (
  SELECT run_id, request_wallet, count(*) AS n, count(DISTINCT t) AS dt,
         count(*) FILTER (WHERE value IS NULL) AS nv, min(t) AS first_t, max(t) AS last_t,
         count(DISTINCT floor(t / 86400)) AS days, sum(back) AS ooo
  FROM flag GROUP BY 1, 2
)
SELECT r.run_id, r.request_wallet, coalesce(n, 0)::BIGINT AS n_elements, coalesce(dt, 0)::BIGINT AS distinct_t,
       (coalesce(n, 0) - coalesce(dt, 0))::BIGINT AS repeated, coalesce(nv, 0)::BIGINT AS null_values,
       first_t, last_t,
       coalesce(floor(last_t / 86400) - floor(first_t / 86400) + 1 - days, 0)::BIGINT AS missing_days,
       coalesce(ooo, 0)::BIGINT AS out_of_order
FROM pnl_responses r LEFT JOIN agg a USING (run_id, request_wallet)
WHERE r.interval = 'all' AND r.fidelity = '1d'
"""

PNL_MAX_DRAWDOWN_SQL = f"""
WITH {_DAILY_CTE},
w AS (
  SELECT *, max(value) OVER (PARTITION BY run_id, request_wallet ORDER BY t
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM daily
), w2 AS (SELECT *, peak - value AS dd FROM w),
worst AS (
  SELECT run_id, request_wallet, count(*) AS n_points, max(dd) AS max_drawdown,
         arg_max(value, t) AS last_value FROM w2 GROUP BY 1, 2
), trough AS (
  SELECT w2.run_id, w2.request_wallet, min(t) AS trough_t, arg_min(peak, t) AS peak_value
  FROM w2 JOIN worst USING (run_id, request_wallet) WHERE dd = max_drawdown GROUP BY 1, 2
), pk AS (
  SELECT w2.run_id, w2.request_wallet, min(t) AS peak_t FROM w2 JOIN trough USING (run_id, request_wallet)
  WHERE w2.t <= trough.trough_t AND w2.value = trough.peak_value GROUP BY 1, 2
)
SELECT run_id, request_wallet, n_points::BIGINT AS n_points, max_drawdown, peak_t, trough_t, last_value
FROM worst JOIN trough USING (run_id, request_wallet) JOIN pk USING (run_id, request_wallet)
"""

PNL_DAILY_VOLATILITY_SQL = f"""
WITH {_DAILY_CTE},
c AS (SELECT *, value - lag(value) OVER (PARTITION BY run_id, request_wallet ORDER BY t) AS chg FROM daily)
SELECT run_id, request_wallet, count(chg)::BIGINT AS n_changes, avg(chg) AS mean_change,
       stddev_samp(chg) AS stdev_change, min(chg) AS worst_change, max(chg) AS best_change
FROM c GROUP BY 1, 2
"""

WALLET_LATEST_PNL_SQL = f"""
WITH {_POINTS_CTE}
SELECT lower(request_wallet) AS request_wallet, arg_max(t, (t, fetched_at, pos)) AS t,
       arg_max(value, (t, fetched_at, pos)) AS value, arg_max(fetched_at, (t, fetched_at, pos)) AS fetched_at,
       arg_max(run_id, (t, fetched_at, pos)) AS run_id
FROM pnl_points WHERE interval = 'all' AND fidelity = '1d' AND value IS NOT NULL
GROUP BY 1
"""
