"""Raw tables, one Parquet dataset per name below an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "trades",
    "leaderboard_pages",
    "pnl_responses",
    "position_pages",
    "market_responses",
    "event_responses",
    "market_resolutions",
)


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root``; Parquet gives pushdown and pruning."""
    return spark.read.parquet(table_location(root, name))


def read_responses(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a saved-response table for parsing.

    One saved body expands into up to thousands of rows.  ``spark.sql.files.maxPartitionBytes``
    decides how finely the files are split, and so how many cores parse."""
    return read_table(spark, root, name)
