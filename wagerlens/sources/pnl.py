"""Saved PnL responses to series points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.functions.jsonshape import PARSE_ONCE
from wagerlens.functions import epoch_to_ts, json_double, json_elements, json_long

POINT_SCHEMA = "struct<t:string, p:string>"

SERIES_KEY = ("run_id", "request_wallet", "interval", "fidelity")


def scan_pnl_series(responses: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per element with an integer ``t`` of each JSON array body:
    ``value`` is ``p`` as a double (quoted numbers parsed, other text null).
    ``extra`` response columns (such as ``fetched_at``) are carried along.

    The unparsed bodies are dealt by request first: all cores parse, however few files hold
    them, and grouping the points by request needs no further shuffle."""
    parts = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded = responses.repartition(parts, "run_id", "request_wallet").select(
        *SERIES_KEY, *extra,
        F.posexplode(json_elements(F.col("body"))).alias("pos", "element"),
    )
    p = F.from_json(F.col("element"), POINT_SCHEMA, PARSE_ONCE)
    points = exploded.select(
        *SERIES_KEY, *extra,
        F.col("pos").cast("int").alias("pos"),
        json_long(p["t"]).alias("t"),
        json_double(p["p"]).alias("value"),
    ).where(F.col("t").isNotNull())
    return points.withColumn("datetime_utc", epoch_to_ts(F.col("t")))


def with_points(responses: DataFrame) -> DataFrame:
    """Each response with its points as one array column ``points`` of ``(t, value)`` in array order, read as by
    :func:`scan_pnl_series`; empty when the body holds none.  A task holds the points of one body at a time."""
    parts = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parsed = responses.repartition(parts, "run_id", "request_wallet").select(
        *SERIES_KEY, F.transform(json_elements(F.col("body")), lambda e: F.from_json(e, POINT_SCHEMA, PARSE_ONCE)).alias("_parsed")
    )
    points = F.transform("_parsed", lambda p: F.struct(json_long(p["t"]).alias("t"), json_double(p["p"]).alias("value")))
    return parsed.select(*SERIES_KEY, points.alias("_points")).select(
        *SERIES_KEY, F.coalesce(F.filter("_points", lambda p: p["t"].isNotNull()), F.array()).alias("points")
    )


def daily_all_time(points: DataFrame) -> DataFrame:
    """Points of the all-time series sampled daily (interval ``all``, fidelity ``1d``)."""
    return points.where((F.col("interval") == "all") & (F.col("fidelity") == "1d"))
