"""Streaming parse of saved leaderboard pages into typed entries.

Pages saved twice are dropped by the stream's own deduplication state, kept
in the checkpoint together with the source progress, and entries go to a
Parquet file sink, whose commit log makes the output exactly-once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerlens.plans.sqlparts import SCAN_LEADERBOARD_CTE
from wagerlens.sources.leaderboard import ENTRY_COLUMNS, PAGE_KEY, parse_entries
from wagerlens.storage import table_path
from wagerlens.streaming.source import read_stream


def stream_leaderboard_entries(spark: SparkSession, root: str) -> DataFrame:
    """Parse leaderboard pages as they are saved, ignoring pages saved twice;
    returns the entries table after the stream has caught up."""
    base = table_path(spark, root, "stream_leaderboard_entries")
    pages = read_stream(spark, root, "leaderboard_pages").dropDuplicates(list(PAGE_KEY))
    query = (
        parse_entries(pages).writeStream.format("parquet")
        .option("path", f"{base}/entries")
        .option("checkpointLocation", f"{base}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/entries").select(*ENTRY_COLUMNS)


STREAM_LEADERBOARD_ENTRIES_SQL = f"""
WITH {SCAN_LEADERBOARD_CTE}
SELECT * FROM scan_leaderboard
"""
