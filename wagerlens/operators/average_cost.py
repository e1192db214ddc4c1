"""Average-cost positions from trades, as a fold that can be split.

Read in order, a position is a chain of steps: a buy adds shares and cost, a sale takes shares off
at average cost, and shares held never fall below zero.  Both parts of a step compose:

* shares: "add, then floor at zero".  The shares held before any trade follow from the running sum
  of signed sizes and its smallest value so far.
* cost and realised PnL: once the shares held are known, a step is linear in the cost before it,
  and so is a run of steps.

So the trades of each bucket of time are folded on their own, and a position is put together from
one small row per bucket.  A token traded very often is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shares are counted in whole millionths, which keeps their sums exact.
UNITS = 1_000_000


def _struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _least_sum(steps: Column) -> Column:
    """Smallest running sum of the signed sizes, at most 0."""
    start = _struct(total=F.lit(0).cast("long"), least=F.lit(0).cast("long"))
    return F.aggregate(
        steps, start, lambda a, x: _struct(total=a["total"] + x["_signed"], least=F.least(a["least"], a["total"] + x["_signed"])),
        lambda a: a["least"],
    )


def _fold(steps: Column, held: Column) -> Column:
    """The steps of a bucket as one: the cost after them is ``kept * cost + added`` and the realised PnL
    ``earned - charged * cost``, where ``cost`` is that before them."""
    zero = F.lit(0.0)
    start = _struct(held=held, kept=F.lit(1.0), added=zero, charged=zero, earned=zero, uncovered=F.lit(0).cast("long"))

    def step(a: Column, x: Column) -> Column:
        size, price = x["_signed"], x["price"]
        sold = F.least(-size, a["held"])
        part = F.when(a["held"] > 0, sold / a["held"]).otherwise(0.0)
        left = F.when(sold == a["held"], 0.0).otherwise(1 - part)
        bought = _struct(
            held=a["held"] + size, kept=a["kept"], added=a["added"] + size / UNITS * price,
            charged=a["charged"], earned=a["earned"], uncovered=a["uncovered"],
        )
        reduced = _struct(
            held=a["held"] - sold, kept=a["kept"] * left, added=a["added"] * left,
            charged=a["charged"] + part * a["kept"], earned=a["earned"] + sold / UNITS * price - part * a["added"],
            uncovered=a["uncovered"] - size - sold,
        )
        return F.when(size >= 0, bought).otherwise(reduced)

    return F.aggregate(steps, start, step)


def average_cost_positions(
    trades: DataFrame, keys: Sequence[str], order: Sequence[str], is_buy: Column, bucket: Column
) -> DataFrame:
    """One row per ``keys``: ``n_trades, held, avg_cost, realized_pnl, uncovered``.

    ``trades`` has a ``size`` above 0 and a ``price``, both finite; sizes are rounded to six
    decimals.  ``bucket`` must not decrease along ``order`` within a key.  Shares sold but never
    seen bought are ``uncovered`` and earn nothing.  ``avg_cost`` is null when nothing is held."""
    keys = list(keys)
    units = F.round(F.col("size") * UNITS).cast("long")
    steps = trades.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.sort_array(F.collect_list(F.struct(*order, F.when(is_buy, units).otherwise(-units).alias("_signed"), "price"))).alias("_steps"),
        F.sum(F.when(is_buy, units).otherwise(-units)).alias("_sum"),
    )
    in_time = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = steps.select(*keys, "_bucket", "_sum", _least_sum(F.col("_steps")).alias("_least"))
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(in_time), F.lit(0).cast("long")))
    lowest = F.least(F.min(F.col("_before") + F.col("_least")).over(in_time), F.lit(0).cast("long"))
    held = sums.select(*keys, "_bucket", (F.col("_before") - lowest).alias("_held"))
    folded = steps.join(held, [*keys, "_bucket"]).select(
        *keys, "_bucket", F.size("_steps").alias("_n"), _fold(F.col("_steps"), F.col("_held")).alias("_run")
    )
    runs = folded.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("n_trades"), F.max_by("_run.held", "_bucket").alias("_held"),
        F.sum("_run.uncovered").alias("_uncovered"),
        F.sort_array(F.collect_list(F.struct("_bucket", "_run.kept", "_run.added", "_run.charged", "_run.earned"))).alias("_runs"),
    )
    total = F.aggregate("_runs", _struct(cost=F.lit(0.0), pnl=F.lit(0.0)), lambda a, x: _struct(
        cost=a["cost"] * x["kept"] + x["added"], pnl=a["pnl"] + x["earned"] - x["charged"] * a["cost"]))
    return runs.withColumn("_total", total).select(
        *keys, "n_trades", (F.col("_held") / UNITS).alias("held"),
        F.when(F.col("_held") > 0, F.col("_total.cost") / (F.col("_held") / UNITS)).alias("avg_cost"),
        F.col("_total.pnl").alias("realized_pnl"), (F.col("_uncovered") / UNITS).alias("uncovered"),
    )
