"""Ordered per-key operations that stay balanced when one key is huge.

A plain ``Window.partitionBy(wallet)`` sends all of a wallet's rows to one
task.  A market-making wallet can hold a large share of the feed, so these
helpers work in two levels instead:

1. rows are windowed within ``(key, bucket)``, where ``bucket`` is a coarse,
   order-preserving function of the ordering (for trades: the UTC hour), so
   one hot key spreads over many tasks;
2. one summary row per ``(key, bucket)`` carries what crosses bucket
   boundaries (the bucket's last row, or its total), and a window over those
   small summaries stitches the buckets back together.

The result equals the single-window result exactly; only the work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous
    row of the same ``keys`` in ``order`` (null on the first row).

    ``bucket`` must be non-decreasing along ``order`` within a key (for
    example the hour of the first order column)."""
    staged = df.withColumn(_BUCKET, bucket)
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*_cols(order))
    with_lag = staged.select(
        "*",
        F.lag(F.lit(1)).over(inner).isNull().alias("_first_in_bucket"),
        *[F.lag(c).over(inner).alias(f"_lag_{c}") for c in carry],
    )
    last_of_bucket = staged.groupBy(*keys, _BUCKET).agg(
        F.max_by(F.struct(*carry), F.struct(*_cols(order))).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy(_BUCKET)
    bucket_prev = last_of_bucket.select(
        *keys, _BUCKET, F.lag("_last").over(across).alias("_bucket_prev")
    )
    joined = with_lag.join(bucket_prev, [*keys, _BUCKET], "left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_first_in_bucket"), F.col("_bucket_prev")[c])
            .otherwise(F.col(f"_lag_{c}"))
            .alias(prefix + c)
            for c in carry
        ],
    )
    return out


def running_sum_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys`` up to
    and including this one in ``order`` (nulls add nothing)."""
    staged = df.withColumn("_v", value).withColumn(_BUCKET, bucket)
    inner = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = staged.withColumn("_local", F.coalesce(F.sum("_v").over(inner), F.lit(0)))
    totals = staged.groupBy(*keys, _BUCKET).agg(F.coalesce(F.sum("_v"), F.lit(0)).alias("_total"))
    before = (
        Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(*keys, _BUCKET, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [*keys, _BUCKET], "left")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))
