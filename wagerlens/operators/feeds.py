"""Cleaning of paged feeds (trades, closed positions) per request.

A request is one ``(run_id, request_wallet)`` pair.  A collector reads a feed
newest first and stops at the first page that reaches back before a cutoff,
and it never reads past an offset cap.  These operators apply the same rules
to saved pages:

* ``page_offset <= max_offset`` (the cap);
* pages up to and including the first page holding a row older than the
  cutoff (the stop page);
* rows older than the cutoff dropped.

The stop page is an aggregate per request joined back, not a window, so a
request with a huge feed is never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.operators.dedup import first_row_per_key

REQUEST = ["run_id", "request_wallet"]


def stop_pages(df: DataFrame, time_col: str, cutoff: int, request: Sequence[str] = REQUEST) -> DataFrame:
    """Per request, the first page offset holding a row older than ``cutoff``."""
    return (
        df.where(F.col(time_col) < cutoff)
        .groupBy(*request)
        .agg(F.min("page_offset").alias("_stop"))
    )


def before_stop(df: DataFrame, stops: DataFrame, request: Sequence[str] = REQUEST) -> DataFrame:
    """Rows on pages up to and including their request's stop page."""
    joined = df.join(stops, list(request), "left")
    return joined.where(F.col("_stop").isNull() | (F.col("page_offset") <= F.col("_stop"))).drop("_stop")


def clean_feed(
    df: DataFrame,
    time_col: str,
    cutoff: int,
    max_offset: int,
    identity: Sequence[str | Column],
    order: Sequence[str],
    values: Sequence[str],
    request: Sequence[str] = REQUEST,
) -> DataFrame:
    """Cap, stop page, cutoff, then the first row per ``identity`` within a request.

    The first occurrence of an identity is taken before the stop-page filter:
    the stop keeps a prefix of pages, so the first occurrence survives it exactly
    when any occurrence does.  That lets the dedup run first and shrink the rows
    that reach the stop-page join."""
    capped = df.where(F.col("page_offset") <= max_offset)
    stops = stop_pages(capped, time_col, cutoff, request)
    recent = capped.where(F.col(time_col) >= cutoff)
    firsts = first_row_per_key(recent, [*request, *identity], order, values=list(values))
    return before_stop(firsts, stops, request)


def until_page_repeats(
    df: DataFrame, identity: str, row_id: str, request: Sequence[str] = REQUEST, time: Column | None = None, cutoff: int = 0
) -> DataFrame:
    """Stop page and cutoff if a ``time`` is given, then the page-break rule: a row whose ``identity`` was already kept for its request
    discards itself and the rest of its page; discarded identities are not remembered.

    Pages are read in offset order and rows in position order (``row_id`` tells rows of one position
    apart; rows equal in it are copies and count once).  What a page keeps is therefore its beginning, so each
    request is folded page by page, and only the place where each page ends is joined back.  The fold holds the
    identities of one request, which the offset cap bounds.  Whole rows are shuffled once, by page."""
    types = dict(df.dtypes)
    ends_type = f"array<struct<page_offset:{types['page_offset']},last:struct<page_pos:{types['page_pos']},{row_id}:{types[row_id]}>>>"
    time = F.lit(cutoff) if time is None else time
    recent = time >= cutoff
    row = F.struct(F.struct("page_pos", row_id).alias("place"), F.col(identity).alias("id"))
    pages = df.groupBy(*request, "page_offset").agg(
        F.sort_array(F.collect_list(F.when(recent, row))).alias("_landed"),
        F.coalesce(F.bool_or(time < cutoff), F.lit(False)).alias("_stops"),
    )
    first = F.filter("_landed", lambda x, i: (i == 0) | (x["place"] != F.get("_landed", i - 1)["place"]))  # of its copies
    pages = pages.withColumn("_rows", first).withColumn("_ids", F.col("_rows.id"))
    repeats = F.transform("_ids", lambda x, i: F.array_position("_ids", x) <= i)  # of an earlier row of the page
    pages = pages.withColumn("_new", F.array_position(repeats, True).cast("int") - 1)
    fresh = F.when(F.col("_new") < 0, F.col("_ids")).otherwise(F.slice("_ids", F.lit(1), F.greatest("_new", F.lit(0))))
    pages = pages.select(
        *request, F.struct("page_offset", fresh.alias("ids"), F.col("_rows.place").alias("places")).alias("_page"),
        F.when(F.col("_stops"), F.col("page_offset")).alias("_stop"),
    )

    def read_page(done: Column, page: Column) -> Column:
        known = F.get(F.array_intersect(page["ids"], done["kept"]), F.lit(0))
        size = F.when(known.isNull(), F.size(page["ids"])).otherwise(F.array_position(page["ids"], known).cast("int") - 1)
        return F.transform(F.array(size), lambda n: F.struct(
            F.concat(done["kept"], F.slice(page["ids"], F.lit(1), n)).alias("kept"),
            F.array_append(done["ends"], F.struct(page["page_offset"].alias("page_offset"), F.get(page["places"], n - 1).alias("last"))).alias("ends"),
        ))[0]

    start = F.struct(F.array().cast(f"array<{types[identity]}>").alias("kept"), F.array().cast(ends_type).alias("ends"))
    feeds = pages.groupBy(*request).agg(F.sort_array(F.collect_list("_page")).alias("_pages"), F.min("_stop").alias("_stop"))
    read = F.filter("_pages", lambda page: F.col("_stop").isNull() | (page["page_offset"] <= F.col("_stop")))
    ends = feeds.select(*request, F.explode(F.aggregate(read, start, read_page, lambda done: done["ends"])).alias("_end"))
    ends = ends.select(*request, "_end.page_offset", "_end.last").where(F.col("last").isNotNull())
    kept = df.where(recent).join(ends, [*request, "page_offset"]).where(F.struct("page_pos", row_id) <= F.col("last"))
    return kept.select(*df.columns).dropDuplicates([*request, "page_offset", row_id])


def chronological(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: Sequence[str] = (), bounded: bool = False
) -> DataFrame:
    """Rows ordered by ``keys`` and time (then ``tiebreak``), for writing histories that
    read back in order.

    With ``bounded=True`` (each key's rows are bounded, as a capped feed is) rows are
    clustered by key and sorted within partitions: one shuffle, no sampling pass.
    Otherwise a global sort range-partitions on the whole ordering, so a key with a
    huge history is split over many tasks rather than sent to one."""
    order = [*keys, time_col, *tiebreak]
    if bounded:
        return df.repartition(*keys).sortWithinPartitions(*order)
    return df.orderBy(*order)


def union_batches(frames: Sequence[DataFrame], schema: str | None = None) -> DataFrame | None:
    """Union by column name; a column missing from a batch becomes null.  With no
    batches, an empty table of ``schema`` (or None when no schema is given)."""
    if not frames:
        if schema is None:
            return None
        return SparkSession.getActiveSession().createDataFrame([], schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
