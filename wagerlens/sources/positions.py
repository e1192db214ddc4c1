"""Saved closed-position pages to typed positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.jsonshape import PARSE_ONCE
from wagerlens.functions import is_object, json_double, json_elements, json_int, json_long

POSITION_SCHEMA = (
    "struct<proxyWallet:string, asset:string, conditionId:string, avgPrice:string,"
    " totalBought:string, realizedPnl:string, curPrice:string, timestamp:string,"
    " title:string, slug:string, outcome:string, outcomeIndex:string,"
    " oppositeOutcome:string, oppositeAsset:string, endDate:string>"
)

POSITION_COLUMNS = [
    "run_id", "request_wallet", "page_offset", "pos", "seq", "proxy_wallet", "asset",
    "condition_id", "outcome_index", "timestamp", "avg_price", "total_bought",
    "realized_pnl", "cur_price", "title", "outcome", "end_date",
]

# Fields that identify one closed position within a wallet's history.
POSITION_IDENTITY = ("condition_id", "asset", "outcome_index", "timestamp", "realized_pnl")


def scan_closed_positions(pages: DataFrame, with_saved_pnl: bool = False) -> DataFrame:
    """One row per object element of each page's JSON array body, in arrival
    order (``seq = page_offset + pos``).  Repeated elements are all kept.
    ``with_saved_pnl`` adds ``saved_pnl``, the realised PnL as the text it was saved as."""
    exploded = pages.select(
        "run_id", "request_wallet", "page_offset",
        F.posexplode(json_elements(F.col("body"))).alias("pos", "element"),
    ).where(is_object(F.col("element")))
    e = F.from_json(F.col("element"), POSITION_SCHEMA, PARSE_ONCE)
    return exploded.select(
        "run_id", "request_wallet", "page_offset",
        F.col("pos").cast("int").alias("pos"),
        (F.col("page_offset") + F.col("pos")).alias("seq"),
        e["proxyWallet"].alias("proxy_wallet"),
        e["asset"].alias("asset"),
        e["conditionId"].alias("condition_id"),
        json_int(e["outcomeIndex"]).alias("outcome_index"),
        json_long(e["timestamp"]).alias("timestamp"),
        json_double(e["avgPrice"]).alias("avg_price"),
        json_double(e["totalBought"]).alias("total_bought"),
        json_double(e["realizedPnl"]).alias("realized_pnl"),
        json_double(e["curPrice"]).alias("cur_price"),
        e["title"].alias("title"),
        e["outcome"].alias("outcome"),
        e["endDate"].alias("end_date"),
        *([e["realizedPnl"].alias("saved_pnl")] if with_saved_pnl else []),
    )


def distinct_wallet_positions(positions: DataFrame) -> DataFrame:
    """One position per (lower-case wallet, condition_id, asset, outcome_index,
    timestamp, realized_pnl), nulls equal, across all runs and requests; positions
    without a payload wallet are dropped."""
    keyed = positions.where(F.col("proxy_wallet").isNotNull()).select(
        F.lower("proxy_wallet").alias("proxy_wallet"), *POSITION_IDENTITY
    )
    return keyed.dropDuplicates(["proxy_wallet", *POSITION_IDENTITY])
