"""As-of lookup: the last (or next) quote at a point in time, without pairing rows.

Lookups and quotes are put in one order, and each lookup takes the nearest quote passed on the way.
This is done within buckets of time; one small row per bucket carries the nearest quote of the
buckets before it, so a key with very many quotes is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_quote(
    lookups: DataFrame, quotes: DataFrame, keys: Sequence[str], at: str, time: str, order: Sequence[str],
    carry: Sequence[str], name: str = "quote", following: bool = False, bucket_s: int = 3600,
) -> DataFrame:
    """Add ``name``, a struct of ``time``, ``order`` and ``carry`` of the quote nearest to ``at``.

    It is the last quote of the same ``keys`` with ``time <= at``, and the largest by ``order`` among
    those of one time; with ``following`` the first one with ``time >= at``, and the smallest by ``order``.
    It is null where there is none, and for lookups without a key or time.  ``at`` and ``time`` are whole
    seconds, and ``order`` tells quotes of one time apart.  Each lookup gives one row."""
    keys = list(keys)
    quote = F.struct(F.col(time), *order, *carry)
    asked = lookups.select(*keys, F.col(at).alias("_at"), F.struct(*lookups.columns).alias("_row"))
    given = quotes.where(F.col(time).isNotNull()).select(*keys, F.col(time).alias("_at"), quote.alias("_quote"))
    events = asked.unionByName(given, allowMissingColumns=True).withColumn("_bucket", F.floor(F.col("_at") / bucket_s))
    ahead = (lambda c: F.desc(c)) if following else (lambda c: F.asc(c))
    first = Window.unboundedPreceding
    inner = Window.partitionBy(*keys, "_bucket").orderBy(ahead("_at"), F.col("_row").isNotNull(), ahead("_quote"))
    passed = events.withColumn("_near", F.last("_quote", ignorenulls=True).over(inner.rowsBetween(first, 0)))
    nearest = F.min if following else F.max
    ends = events.groupBy(*keys, "_bucket").agg(nearest("_quote").alias("_end"))
    across = Window.partitionBy(*keys).orderBy(ahead("_bucket")).rowsBetween(first, -1)
    carried = ends.select(*keys, "_bucket", F.last("_end", ignorenulls=True).over(across).alias("_carried"))
    found = passed.where(F.col("_row").isNotNull()).join(carried, [*keys, "_bucket"], "left")
    return found.select("_row.*", F.coalesce("_near", "_carried").alias(name))
