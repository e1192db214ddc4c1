"""Equal-width histograms of numeric feature columns.

Each feature's range is its own minimum to maximum (a constant column spans
value - 0.5 to value + 0.5).  Edges are ``lo + i * (hi - lo) / bins`` with the
last edge exactly ``hi``; bin ``i`` holds ``[edge i, edge i+1)`` and the last
bin also holds ``hi``.  The bin of a value is estimated arithmetically and then
corrected against the actual edges, so floating-point rounding never puts a
value on the wrong side of an edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _edge(i: Column, lo: Column, hi: Column, bins: int) -> Column:
    step = (hi - lo) / F.lit(float(bins))
    return F.when(i >= bins, hi).otherwise(i.cast("double") * step + lo)


def feature_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Long form ``(feature, x)`` of the numeric columns, nulls and NaN dropped."""
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features
    ])
    long = df.select(F.explode(pairs).alias("p")).select("p.feature", "p.x")
    return long.where(F.col("x").isNotNull() & ~F.isnan("x"))


def equal_width_histograms(df: DataFrame, features: Sequence[str], bins: int = 50) -> DataFrame:
    """Rows ``(feature, bin, lo, hi, n)`` for every feature with a value, empty bins included."""
    long = feature_values(df, features)
    stats = long.groupBy("feature").agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    ranges = stats.select(
        "feature",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    # One row per feature: its size is bounded by the number of features.
    located = long.join(F.broadcast(ranges), "feature")
    lo, hi, x = F.col("lo"), F.col("hi"), F.col("x")
    guess = F.floor((x - lo) / (hi - lo) * F.lit(float(bins))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    down = F.when(x < _edge(guess, lo, hi, bins), guess - 1).otherwise(guess)
    up = F.when(
        (down < bins - 1) & (x >= _edge(down + 1, lo, hi, bins)), down + 1
    ).otherwise(down)
    counts = located.select("feature", up.alias("bin")).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = ranges.select(
        "feature", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    out = grid.join(counts, ["feature", "bin"], "left")
    i = F.col("bin")
    return out.select(
        "feature",
        i.cast("int").alias("bin"),
        _edge(i, lo, hi, bins).alias("lo"),
        _edge(i + 1, lo, hi, bins).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
