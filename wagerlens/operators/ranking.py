"""Exact positions in a global order, without a window that holds a whole group.

Rows are range-partitioned and sorted, so a group, however large, spreads over neighbouring
partitions.  A row's position is its place within its partition plus the rows of its group in
earlier partitions; only one small row per partition and group is needed to know the latter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlens.storage import cut_lineage

#: ``monotonically_increasing_id`` keeps the partition above this bit and the row below it.
PARTITION_BIT = 33


def add_positions(
    df: DataFrame, groups: Sequence[str], order: Sequence, position: str = "position", size: str = "group_size"
) -> DataFrame:
    """Add ``position``, the 0-based place of each row of its group in ``order``, and ``size``,
    the number of rows of the group.

    ``order`` names columns or holds sort expressions.  It should tell all rows of a group
    apart: equal rows get different positions in no set order, and land in one partition.
    Nulls form a group of their own.  The rows are checkpointed, so positions stay the same
    for all later uses.
    """
    names = [*groups, *[c for c in df.columns if c not in groups]]
    ordered = df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    rows = cut_lineage(ordered.select(*names, F.monotonically_increasing_id().alias("_row")))
    part = F.shiftright("_row", PARTITION_BIT)
    runs = rows.groupBy(*groups, part.alias("_part")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        *[F.col(g).alias(f"_group_{i}") for i, g in enumerate(groups)], F.col("_part"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(*groups)).alias("_size"),
    )
    same = part == F.col("_part")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_group_{i}"))
    return rows.join(starts, same).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(position), F.col("_size").alias(size)
    )
