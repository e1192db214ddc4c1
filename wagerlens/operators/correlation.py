"""Linear and rank correlation within small groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mean_rank(value: Column, keys: Sequence[str]) -> Column:
    """Rank from 1 of ``value`` among the rows of ``keys``; equal values share the mean of their ranks."""
    first = F.rank().over(Window.partitionBy(*keys).orderBy(value))
    return first + (F.count(F.lit(1)).over(Window.partitionBy(*keys, value)) - 1) / 2


def correlations(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per ``keys``: ``n`` rows with ``x`` and ``y``, and over these ``pearson`` and ``spearman``.

    Both are null if ``n`` is below 2 or a side is constant.  All rows of a group are ranked
    in one task, so groups should be bounded, as a cohort of wallets is.  A group without a
    complete row is kept, with ``n`` 0."""
    complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    both = df.select(*keys, F.when(complete, F.col(x).cast("double")).alias("_x"), F.when(complete, F.col(y).cast("double")).alias("_y"))
    # Incomplete rows are ranked apart, so that they move no rank.
    apart = both.withColumn("_full", F.col("_x").isNotNull())
    ranked = apart.select("*", *[mean_rank(F.col(c), [*keys, "_full"]).alias(f"{c}_rank") for c in ("_x", "_y")])
    varied = (F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))

    def correlation(a: str, b: str) -> Column:
        a, b = F.when(F.col("_full"), F.col(a)), F.when(F.col("_full"), F.col(b))
        found = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        return F.when(varied, F.greatest(F.least(found, F.lit(1.0)), F.lit(-1.0)))

    return ranked.groupBy(*keys).agg(
        F.count("_x").alias("n"), correlation("_x", "_y").alias("pearson"), correlation("_x_rank", "_y_rank").alias("spearman")
    )
