"""Trade CSV files of earlier collection scripts, read into typed cohort trades.

Such files have camelCase names and no run column; each run's file lies in a folder
``run_id=<id>``.  Whole numbers may be written as 1.0, and missing values in many ways.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import json_double, json_int, json_long, parse_utc
from wagerlens.plans.collect import CSV_OPTIONS

#: Column names in the files, the names they get here, and their types.
FILE_COLUMNS = (
    ("trader", "trader", "string"), ("rank", "rank", "long"), ("pnl", "pnl", "double"), ("vol", "vol", "double"),
    ("proxyWallet", "proxy_wallet", "string"), ("side", "side", "string"), ("asset", "asset", "string"),
    ("conditionId", "condition_id", "string"), ("size", "size", "double"), ("price", "price", "double"),
    ("timestamp", "trade_time", "long"), ("datetime_utc", "datetime_utc", "timestamp"), ("title", "title", "string"),
    ("slug", "slug", "string"), ("outcome", "outcome", "string"), ("outcomeIndex", "outcome_index", "int"),
    ("transactionHash", "transaction_hash", "string"),
)
#: Spellings of a missing value that common CSV tools write.
NA_VALUES = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN", "-NaN", "-nan", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)
PARSERS = {"long": json_long, "int": json_int, "double": json_double, "timestamp": parse_utc}


def _finite_or_null(kind: str, value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value) if kind == "double" else value


def read_trade_files(spark: SparkSession, path: str, na_values: Sequence[str] = NA_VALUES) -> tuple[DataFrame, DataFrame]:
    """Typed trades of all files below ``path``, and the fields that could not be read.

    A field that equals one of ``na_values`` exactly, quoted or not, is null, also in a text column.
    Other text that is no number or time of its column becomes null and is listed as ``run_id,
    trader, transaction_hash, field, text``.  Columns are found by name; all files share one header, and
    a column that it lacks is null."""
    stored = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    blank = F.lit("" if "" not in na_values else None).cast("string")
    text = stored.select(F.col("run_id").cast("long").alias("run_id"), *[
        F.when(~F.coalesce(F.col(f"`{source}`"), F.lit("")).isin(*na_values), F.coalesce(F.col(f"`{source}`"), blank)).alias(name)
        if source in stored.columns else F.lit(None).cast("string").alias(name)
        for source, name, _ in FILE_COLUMNS
    ])
    parsed = {name: _finite_or_null(kind, PARSERS[kind](F.col(name))) for _, name, kind in FILE_COLUMNS if kind != "string"}
    trades = text.select("run_id", *[parsed.get(name, F.col(name)).alias(name) for _, name, _ in FILE_COLUMNS])
    bad = [F.when(F.col(name).isNotNull() & value.isNull(), F.struct(F.lit(name).alias("field"), F.col(name).alias("text"))) for name, value in parsed.items()]
    unread = text.select("run_id", "trader", "transaction_hash", F.explode(F.array_compact(F.array(*bad))).alias("_bad"))
    return trades, unread.select("run_id", "trader", "transaction_hash", "_bad.field", "_bad.text")
