"""Saved leaderboard pages to typed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.jsonshape import PARSE_ONCE
from wagerlens.functions import is_object, json_double, json_elements, json_long

PAGE_KEY = ("run_id", "category", "time_period", "order_by", "page_offset")

ENTRY_SCHEMA = (
    "struct<rank:string, proxyWallet:string, userName:string, xUsername:string,"
    " verifiedBadge:boolean, vol:string, pnl:string, profileImage:string>"
)

ENTRY_COLUMNS = [
    "run_id", "category", "time_period", "order_by", "page_offset", "pos", "seq",
    "proxy_wallet", "rank", "pnl", "vol", "user_name", "x_username", "verified_badge",
    "profile_image",
]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """A page saved twice is kept once (copies share the page key)."""
    return pages.dropDuplicates(list(PAGE_KEY))


def parse_entries(pages: DataFrame) -> DataFrame:
    """One row per object element of each page's JSON array body, with
    ``pos`` its array index and ``seq = page_offset + pos`` (arrival order)."""
    exploded = pages.select(
        *PAGE_KEY,
        F.posexplode(json_elements(F.col("body"))).alias("pos", "element"),
    ).where(is_object(F.col("element")))
    e = F.from_json(F.col("element"), ENTRY_SCHEMA, PARSE_ONCE)
    return exploded.select(
        "run_id", "category", "time_period", "order_by", "page_offset",
        F.col("pos").cast("int").alias("pos"),
        (F.col("page_offset") + F.col("pos")).alias("seq"),
        e["proxyWallet"].alias("proxy_wallet"),
        json_long(e["rank"]).alias("rank"),
        json_double(e["pnl"]).alias("pnl"),
        json_double(e["vol"]).alias("vol"),
        e["userName"].alias("user_name"),
        e["xUsername"].alias("x_username"),
        e["verifiedBadge"].alias("verified_badge"),
        e["profileImage"].alias("profile_image"),
    )


def scan_leaderboard(pages: DataFrame) -> DataFrame:
    """Distinct saved pages parsed into typed entries; every element kept."""
    return parse_entries(distinct_pages(pages))
