"""The landed trade feed and its distinct trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.operators.dedup import first_row_per_key

PROFILE_COLUMNS = ("user_name", "pseudonym", "bio", "profile_image", "profile_image_optimized")

TRADE_KEY = ("request_wallet", "transaction_hash")


def first_delivery(trades: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (request_wallet, transaction_hash): the first seen, by
    (fetched_at, page_offset, page_pos).  Later runs re-fetch the same trades and
    page boundaries repeat rows; this keeps the earliest delivery."""
    cols = columns or [c for c in trades.columns if c not in TRADE_KEY]
    cols = [c for c in cols if c not in TRADE_KEY]
    need = set(cols) | {"fetched_at", "page_offset", "page_pos"}
    slim = trades.select(*TRADE_KEY, *[c for c in trades.columns if c in need and c not in TRADE_KEY])
    return first_row_per_key(
        slim, list(TRADE_KEY), ["fetched_at", "page_offset", "page_pos"], values=cols
    )


def distinct_trades(trades: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct trades used by every profile and market statistic: the first
    delivery per (request_wallet, transaction_hash), then rows without a payload
    wallet, market or time are dropped."""
    base = columns or [
        "proxy_wallet", "condition_id", "trade_time", "side", "asset", "size", "price",
    ]
    for needed in ("proxy_wallet", "condition_id", "trade_time"):
        if needed not in base:
            base = [*base, needed]
    first = first_delivery(trades, base)
    return first.where(
        F.col("proxy_wallet").isNotNull()
        & F.col("condition_id").isNotNull()
        & F.col("trade_time").isNotNull()
    )
