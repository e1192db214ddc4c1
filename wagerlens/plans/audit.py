"""Realised PnL that never silently leaves out an amount it can't read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.functions import json_double, strict_number
from wagerlens.operators.feeds import REQUEST
from wagerlens.plans.sqlparts import sql_double, sql_long
from wagerlens.sources.positions import scan_closed_positions
from wagerlens.sources.tables import read_responses
from wagerlens.storage import table_path

IDENTITY = ["condition_id", "asset", "outcome_index", "timestamp"]


def audited_positions(pages: DataFrame) -> DataFrame:
    """Position elements with ``amount`` (finite, else null), and whether it is ``missing`` or ``unreadable``.

    Numbers and texts of numbers are readable; null, absent and empty amounts are missing."""
    parsed = json_double(F.col("saved_pnl"))
    amount = F.when(F.abs(parsed) < float("inf"), parsed)
    missing = F.coalesce(F.col("saved_pnl") == "", F.lit(True))
    return scan_closed_positions(pages, with_saved_pnl=True).select(
        *REQUEST, "page_offset", "pos", *IDENTITY, "saved_pnl", amount.alias("amount"),
        missing.alias("missing"), (amount.isNull() & ~missing).alias("unreadable"),
    )


def realized_totals(elements: DataFrame) -> DataFrame:
    """Realised PnL per request; null if any of its amounts is unreadable.

    Repeated elements count once: readable amounts are compared by value, unreadable ones as saved."""
    named = elements.where(F.col("request_wallet") != "")
    distinct = named.select(
        *REQUEST, *IDENTITY, "amount", "missing", F.when(F.col("unreadable"), F.col("saved_pnl")).alias("_text")
    ).distinct()
    sums = distinct.groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("n_positions"), F.count_if("missing").alias("n_missing"), F.count("_text").alias("n_unreadable"),
        F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 6).alias("_sum"),
    )
    return sums.select(
        *REQUEST, "n_positions", "n_missing", "n_unreadable", F.when(F.col("n_unreadable") == 0, F.col("_sum")).alias("realized_pnl")
    )


def audited_realized_pnl(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Realised PnL per requested wallet and run, with the number of missing and unreadable amounts.

    Unreadable amounts, with their request and page, and requests with an empty wallet are written as
    the ``realized_pnl_errors`` table, replacing the previous one.  With ``strict``, an
    unreadable amount stops the job instead."""
    pages = read_responses(spark, root, "position_pages")
    elements = audited_positions(pages)
    if strict:
        elements = elements.withColumn("amount", strict_number(F.nullif("saved_pnl", F.lit(""))))
    amounts = elements.where("unreadable").select(*REQUEST, "page_offset", "pos", F.lit("unreadable amount").alias("problem"), "saved_pnl")
    unnamed = pages.where(F.col("request_wallet") == "").select(
        *REQUEST, "page_offset", F.lit(None).cast("int").alias("pos"), F.lit("empty wallet").alias("problem"), F.lit(None).cast("string").alias("saved_pnl")
    )
    amounts.unionByName(unnamed).write.mode("overwrite").parquet(table_path(spark, root, "realized_pnl_errors"))
    return realized_totals(elements)


AUDITED_REALIZED_PNL_SQL = f"""
WITH elements AS (
  SELECT run_id, request_wallet, unnest(json_extract(body, '$[*]')) AS e FROM position_pages
  WHERE json_valid(body) AND json_type(body) = 'ARRAY' AND request_wallet <> ''
), parsed AS (
  SELECT run_id, request_wallet, e->>'conditionId' AS c, e->>'asset' AS a, {sql_long("(e->>'outcomeIndex')")} AS o,
         {sql_long("(e->>'timestamp')")} AS t, e->>'realizedPnl' AS saved, {sql_double("(e->>'realizedPnl')")} AS x
  FROM elements WHERE json_type(e) = 'OBJECT'
), judged AS (
  SELECT DISTINCT run_id, request_wallet, c, a, o, t, CASE WHEN isfinite(x) THEN x END AS x,
         coalesce(saved, '') = '' AS missing, CASE WHEN saved <> '' AND (x IS NULL OR NOT isfinite(x)) THEN saved END AS unreadable
  FROM parsed
)
SELECT run_id, request_wallet, count(*) AS n_positions, count(*) FILTER (missing) AS n_missing, count(unreadable) AS n_unreadable,
       CASE WHEN count(unreadable) = 0 THEN round(coalesce(sum(x), 0), 6) END AS realized_pnl
FROM judged GROUP BY 1, 2
"""
