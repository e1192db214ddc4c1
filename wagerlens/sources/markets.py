"""Saved market and event lookups to the market dimension's inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.jsonshape import PARSE_ONCE
from wagerlens.functions import first_market_object, json_bool, json_double, nonempty_object
from wagerlens.operators.dedup import first_row_per_key

# The market fields kept in the market dimension, in output order, with their types.
MARKET_FIELDS = (
    ("id", "string"),
    ("startDate", "string"),
    ("startDateIso", "string"),
    ("endDate", "string"),
    ("endDateIso", "string"),
    ("closedTime", "string"),
    ("active", "boolean"),
    ("closed", "boolean"),
    ("resolved", "boolean"),
    ("category", "string"),
    ("marketType", "string"),
    ("formatType", "string"),
    ("ammType", "string"),
    ("enableOrderBook", "boolean"),
    ("fpmmLive", "boolean"),
    ("negRisk", "boolean"),
    ("enableNegRisk", "boolean"),
    ("volume", "double"),
    ("volumeNum", "double"),
    ("liquidity", "double"),
    ("liquidityNum", "double"),
    ("volume24hr", "double"),
    ("volume1wk", "double"),
    ("volume1mo", "double"),
    ("volume1yr", "double"),
    ("outcomes", "string"),
    ("outcomePrices", "string"),
    ("lastTradePrice", "double"),
    ("bestBid", "double"),
    ("bestAsk", "double"),
    ("fee", "double"),
    ("makerBaseFee", "double"),
    ("takerBaseFee", "double"),
)
MARKET_FIELD_NAMES = [name for name, _ in MARKET_FIELDS]

_RECORD_SCHEMA = (
    "struct<" + ", ".join(f"`{n}`:string" for n in ["conditionId", *MARKET_FIELD_NAMES]) + ", events:array<string>>"
)

EVENT_SCHEMA = "struct<id:string, category:string, subcategory:string, tags:array<string>>"


def _typed(field: Column, kind: str) -> Column:
    if kind == "boolean":
        return json_bool(field)
    if kind == "double":
        return json_double(field)
    return field


def market_fields(record: Column) -> list[Column]:
    """The typed market fields of a market record (JSON text); absent fields are null."""
    parsed = F.from_json(record, _RECORD_SCHEMA, PARSE_ONCE)
    return [_typed(parsed[name], kind).alias(name) for name, kind in MARKET_FIELDS]


def first_event_id(record: Column) -> Column:
    """``id`` of the record's first event, when that element is an object."""
    first = F.get(F.from_json(record, _RECORD_SCHEMA, PARSE_ONCE)["events"], 0)
    return F.when(nonempty_object(first), F.get_json_object(first, "$.id"))


def latest_market_responses(responses: DataFrame) -> DataFrame:
    """Per condition_id its latest lookup, with ``record``: the market it holds
    (null for ``[]``, ``{}``, ``[{}]`` and other bodies without a market)."""
    latest = first_row_per_key(
        responses.select("condition_id", "fetched_at", "body"),
        ["condition_id"], ["fetched_at"], values=["fetched_at", "body"], descending=True,
    )
    return latest.select("condition_id", "fetched_at", first_market_object(F.col("body")).alias("record"))


def scan_markets(responses: DataFrame) -> DataFrame:
    """Latest usable market record per condition id: the 34 fields (typed) and
    the first event id.  Ids whose latest lookup holds no market give no row."""
    latest = latest_market_responses(responses).where(F.col("record").isNotNull())
    return latest.select(
        "condition_id", "fetched_at", *market_fields(F.col("record")),
        first_event_id(F.col("record")).alias("first_event_id"),
    )


def event_record(body: Column) -> Column:
    """The event a lookup returned: the body if a non-empty object, else the
    first element of a non-empty array when it is a non-empty object."""
    return first_market_object(body)


def scan_market_events(responses: DataFrame) -> DataFrame:
    """One row per event lookup that holds an event: category, subcategory and
    the labels of its tags in order (null where a label is null or missing; no
    tags gives an empty list)."""
    rec = event_record(F.col("body"))
    parsed = F.from_json(rec, EVENT_SCHEMA, PARSE_ONCE)
    labels = F.transform(parsed["tags"], lambda t: F.get_json_object(t, "$.label"))
    return (
        responses.select("event_id", rec.alias("record"), parsed.alias("e"), labels.alias("labels"))
        .where(F.col("record").isNotNull())
        .select(
            "event_id",
            F.col("e.category").alias("category"),
            F.col("e.subcategory").alias("subcategory"),
            F.coalesce(F.col("labels"), F.array().cast("array<string>")).alias("labels"),
        )
    )


def leading_tags(labels: Column, n: int = 6) -> Column:
    """The first ``n`` labels, cut at the first null or empty one."""
    head = F.slice(labels, 1, n)
    blank = F.array_position(F.transform(head, lambda x: x.isNull() | (x == "")), True)
    return F.when(blank == 0, head).otherwise(F.slice(head, 1, (blank - 1).cast("int")))

