"""History jobs: a merged trade history and a versioned profile dimension.

``incremental_trade_merge`` keeps one row per (request_wallet,
transaction_hash).  Each collection run is merged in order of its earliest
fetch: new keys are inserted and existing keys take the newer run's values.
The table is cut into buckets of wallets.  A run covers few wallets, so its
merge reads and writes only their buckets and leaves the others as they are.
When many runs wait, a merge takes several of them, so many that the history
grows by a factor each time: all merges together then write little more than
the final table, however many runs there are.
Every merge writes its buckets as a new version and then logs its runs with
the buckets' names; a bucket's rows are those of its latest logged
version.  Re-running the job skips runs already in the log, and a job stopped
between the two writes redoes only the unlogged merge, so no key is ever
duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wagerlens.operators.dedup import first_row_per_key
from wagerlens.sources import read_table
from wagerlens.storage import table_path, write_table

MERGE_KEY = ["request_wallet", "transaction_hash"]
MERGE_VALUES = [
    "run_id", "proxy_wallet", "side", "asset", "condition_id", "size", "price", "trade_time",
    "outcome_index", "user_name", "pseudonym",
]
HISTORY_COLUMNS = [*MERGE_KEY, *MERGE_VALUES, "first_seen_at", "last_seen_at"]
#: Parts of the history that are rewritten on their own; the number stays with the stored table.
BUCKETS = 256
#: Waiting runs are merged together until they hold this many times the rows merged before.
GROWTH = 10
PROFILE_FIELDS = ["user_name", "pseudonym", "bio", "profile_image"]


def runs_snapshot(trades: DataFrame, places: DataFrame) -> DataFrame:
    """Rows of the runs in ``places`` (``run_id``, ``_place`` in merge order), ready to be merged."""
    rows = trades.join(F.broadcast(places), "run_id").dropna(subset=MERGE_KEY)
    return rows.select(
        *MERGE_KEY, F.struct(-F.col("_place"), "page_offset", F.col("page_pos").cast("long")).alias("_order"),
        F.struct(*MERGE_VALUES).alias("_row"),
        F.col("fetched_at").alias("first_seen_at"), F.col("fetched_at").alias("last_seen_at"),
    )


def merge_into(state: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Upsert ``snapshot`` into ``state`` by key: a key takes the first row by (page_offset, page_pos)
    of its latest run, and keeps its stored row when no run of the snapshot holds it."""
    if state is not None:
        oldest = F.struct(F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long")).alias("_order")
        snapshot = snapshot.union(
            state.select(*MERGE_KEY, oldest, F.struct(*MERGE_VALUES).alias("_row"), "first_seen_at", "last_seen_at")
        )
    return snapshot.groupBy(*MERGE_KEY).agg(
        F.min_by("_row", "_order").alias("_row"),
        F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"),
    ).select(*MERGE_KEY, "_row.*", "first_seen_at", "last_seen_at")


def wallet_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("request_wallet"), F.lit(buckets)).cast("int")


def _read_log(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.parquet(path).orderBy("version").collect()
    except AnalysisException:
        return []


def _read_buckets(spark: SparkSession, base: str, versions: dict[int, int], schema: str) -> DataFrame | None:
    """Rows of the given buckets, each from its version; None without a bucket."""
    paths = [f"{base}/v{version:06d}/bucket={bucket}" for bucket, version in sorted(versions.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else None


def next_runs(waiting: list, merged_rows: int) -> list:
    """The first waiting runs, until they hold ``GROWTH`` times the rows merged before; one at least."""
    rows = 0
    for n, run in enumerate(waiting, 1):
        rows += run["rows"]
        if rows >= GROWTH * merged_rows:
            return waiting[:n]
    return waiting


def merge_runs(spark: SparkSession, trades: DataFrame, run_ids: list[int], base: str, versions: dict[int, int], version: int, buckets: int) -> list[int]:
    """Merge runs, given in merge order, into the stored history as ``version``; returns the buckets that it rewrote."""
    bucket = wallet_bucket(buckets).alias("bucket")
    places = spark.createDataFrame([(run, n) for n, run in enumerate(run_ids, 1)], "run_id long, _place long").coalesce(1)
    touched = [row["bucket"] for row in trades.join(F.broadcast(places), "run_id").select(bucket).distinct().collect()]
    state = _read_buckets(spark, base, {b: v for b, v in versions.items() if b in touched}, history_schema(trades))
    merged = merge_into(state, runs_snapshot(trades, places)).withColumn("bucket", bucket)
    merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{base}/v{version:06d}")
    return touched


def history_schema(trades: DataFrame) -> str:
    types = dict(trades.dtypes) | {"first_seen_at": "timestamp", "last_seen_at": "timestamp"}
    return ", ".join(f"{c} {types[c]}" for c in HISTORY_COLUMNS)


def incremental_trade_merge(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge every collection run into the persistent trade history, in run order,
    and return the history's final state."""
    trades = read_table(spark, root, "trades")
    base = table_path(spark, root, "trade_history")
    log_path = f"{base}/_commits"
    log = _read_log(spark, log_path)
    merged = {row["run_id"] for row in log}
    version = log[-1]["version"] if log else 0
    versions = {bucket: row["version"] for row in log for bucket in row["buckets"]}
    # Run ids, their first fetch and size: one row per collection run.
    runs = trades.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.min("fetched_at").alias("start"), F.count(F.lit(1)).alias("rows")
    ).orderBy("start", "run_id").collect()
    waiting = [run for run in runs if run["run_id"] not in merged]
    merged_rows = sum(run["rows"] for run in runs if run["run_id"] in merged)
    while waiting:
        batch = next_runs(waiting, merged_rows)
        version += 1
        ids = [run["run_id"] for run in batch]
        touched = merge_runs(spark, trades, ids, base, versions, version, buckets)
        # One file, so that either all runs of a merge are logged or none.
        spark.createDataFrame(
            [(version, run_id, touched) for run_id in ids], "version long, run_id long, buckets array<int>"
        ).coalesce(1).write.mode("append").parquet(log_path)
        versions |= dict.fromkeys(touched, version)
        merged_rows += sum(run["rows"] for run in batch)
        waiting = waiting[len(batch):]
    state = _read_buckets(spark, base, versions, history_schema(trades))
    return spark.createDataFrame([], history_schema(trades)) if state is None else state


def profile_versions(trades: DataFrame) -> DataFrame:
    """Slowly changing dimension of wallet profiles: a new version whenever any
    profile field differs from the previous run's (null equals null)."""
    seen = first_row_per_key(
        trades, ["run_id", "request_wallet"], ["fetched_at", "page_offset", "page_pos"],
        values=["fetched_at", *PROFILE_FIELDS],
    ).withColumnRenamed("fetched_at", "seen_at")
    order = Window.partitionBy("request_wallet").orderBy("seen_at", "run_id")
    changed = F.lit(False)
    for c in PROFILE_FIELDS:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(order))
    first = F.lag("seen_at").over(order).isNull()
    flagged = seen.withColumn("_start", F.when(first | changed, 1).otherwise(0))
    numbered = flagged.withColumn(
        "version", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    )
    versions = numbered.groupBy("request_wallet", "version").agg(
        F.min_by(F.struct(*PROFILE_FIELDS), "seen_at").alias("_p"), F.min("seen_at").alias("valid_from")
    )
    nxt = Window.partitionBy("request_wallet").orderBy("version")
    return versions.select(
        "request_wallet", "version", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_FIELDS],
        "valid_from", F.lead("valid_from").over(nxt).alias("valid_to"),
    )


def wallet_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each wallet's public profile, written as the
    ``wallet_profile_history`` table; returns the stored table."""
    table = profile_versions(read_table(spark, root, "trades"))
    return write_table(table, table_path(spark, root, "wallet_profile_history"))


INCREMENTAL_TRADE_MERGE_SQL = """
WITH runs AS (SELECT run_id, min(fetched_at) AS run_start FROM trades GROUP BY 1),
ranked AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.request_wallet, t.transaction_hash
                                 ORDER BY r.run_start DESC, t.run_id DESC, t.page_offset, t.page_pos) AS rn
  FROM trades t JOIN runs r USING (run_id)
), seen AS (
  SELECT request_wallet, transaction_hash, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
  FROM trades GROUP BY 1, 2
)
SELECT request_wallet, transaction_hash, run_id, proxy_wallet, side, asset, condition_id, size, price,
       trade_time, outcome_index, user_name, pseudonym, first_seen_at, last_seen_at
FROM ranked JOIN seen USING (request_wallet, transaction_hash) WHERE rn = 1
"""

WALLET_PROFILE_HISTORY_SQL = """
WITH seen AS (
  SELECT run_id, request_wallet, fetched_at AS seen_at, user_name, pseudonym, bio, profile_image FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, request_wallet ORDER BY fetched_at, page_offset, page_pos) AS rn
    FROM trades) WHERE rn = 1
), f AS (
  SELECT *, CASE WHEN lag(seen_at) OVER w IS NULL
                   OR user_name IS DISTINCT FROM lag(user_name) OVER w
                   OR pseudonym IS DISTINCT FROM lag(pseudonym) OVER w
                   OR bio IS DISTINCT FROM lag(bio) OVER w
                   OR profile_image IS DISTINCT FROM lag(profile_image) OVER w THEN 1 ELSE 0 END AS s
  FROM seen WINDOW w AS (PARTITION BY request_wallet ORDER BY seen_at, run_id)
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY request_wallet ORDER BY seen_at, run_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM f
), v AS (
  SELECT request_wallet, version::BIGINT AS version, arg_min(struct_pack(user_name, pseudonym, bio, profile_image), seen_at) AS p,
         min(seen_at) AS valid_from
  FROM n GROUP BY 1, 2
)
SELECT request_wallet, version, p.user_name, p.pseudonym, p.bio, p.profile_image, valid_from,
       lead(valid_from) OVER (PARTITION BY request_wallet ORDER BY version) AS valid_to
FROM v
"""
