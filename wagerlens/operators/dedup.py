"""Keyed deduplication that survives hot keys.

Every task keeps only its own first row of a key before the shuffle (Spark puts the
limit on ``row_number`` below the exchange), so a key holding a large share of the rows
(re-delivered copies, a hot wallet) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlens.storage import small_side


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    values: Sequence[str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple (largest if
    ``descending``).  Null keys form their own group, as in SQL ``GROUP BY``."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [k if isinstance(k, str) else None for k in keys]
    if values is None:
        values = [c for c in df.columns if c not in key_names]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    window = Window.partitionBy(*key_cols).orderBy(*[o.desc() if descending else o.asc() for o in order_cols])
    first = df.select(*key_cols, F.struct(*values).alias("_row"), F.row_number().over(window).alias("_place")).where("_place = 1")
    return first.select(*[c for c in first.columns if c not in ("_row", "_place")], "_row.*")


def without_copies(df: DataFrame, row_id: str) -> DataFrame:
    """Each row once, where rows with equal ``row_id`` are copies.

    Only the ids are counted over all rows.  Rows whose id comes once pass as they are: whole rows
    are sorted and shuffled only where there are copies, so wide rows never fill a task's memory."""
    counts = df.groupBy(F.col(row_id).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = small_side(counts.where(F.col("_n") > 1).select("_id"))
    same = F.col(row_id).eqNullSafe(F.col("_id"))
    return df.join(repeated, same, "left_anti").unionByName(df.join(repeated, same, "left_semi").dropDuplicates([row_id]))
