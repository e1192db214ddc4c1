"""Lloyd's k-means over feature columns, with the data kept on the executors.

Only the centroids (k vectors) travel to the driver.  Seeds are chosen
farthest-first among the distinct vectors (deterministic), so k seeds exist
whenever there are k distinct vectors.  Each round assigns every row to its
nearest centroid (ties to the smaller id) and recomputes the centroids as
member means; an emptied cluster is re-seeded with the row farthest from its
centroid.  Iteration stops when no row changes its cluster, so every centroid
equals the mean of its members and every row sits at its nearest centroid.  It
also stops when the summed squared distance no longer falls, as rounding can
move a row between equally near centroids for ever.

Centroids enter the plans as one array value, so all rounds run the same
compiled code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.storage import cut_lineage


def _distances(cols: Sequence[str], centers: list[list[float]]) -> Column:
    """Squared distance of a row to each centroid."""
    row, total = F.array(*[F.col(c).cast("double") for c in cols]), F.lit(0.0)
    return F.transform(
        F.lit([[float(v) for v in center] for center in centers]),
        lambda center: F.aggregate(F.zip_with(center, row, lambda a, b: (a - b) * (a - b)), total, lambda s, x: s + x),
    )


def assign(df: DataFrame, cols: Sequence[str], centers: list[list[float]]) -> DataFrame:
    """Add ``cluster`` (nearest centroid, ties to the smaller id) and ``_d2``."""
    measured = df.withColumn("_all", _distances(cols, centers)).withColumn("_d2", F.array_min("_all"))
    return measured.withColumn("cluster", F.array_position("_all", F.col("_d2")).cast("int") - 1).drop("_all")


def _farthest(df: DataFrame, cols: Sequence[str], centers: list[list[float]], key: str):
    scored = df.withColumn("_d2", F.array_min(_distances(cols, centers)))
    row = scored.agg(F.max_by(F.struct(*cols, "_d2"), F.struct("_d2", F.col(key))).alias("r")).first()["r"]
    return row


def kmeans(
    df: DataFrame, cols: Sequence[str], k: int, key: str, cut: bool = True,
) -> tuple[DataFrame, list[list[float]]]:
    """Cluster rows of ``df``; returns (rows with ``cluster`` and ``distance``, centroids).
    Rounds end when no row changes its cluster.  ``cut`` stores the input once in the checkpoint folder before iterating."""
    data = cut_lineage(df.select(key, *cols)) if cut else df.select(key, *cols)
    first = data.orderBy(key).select(*cols).first()
    if first is None:
        empty = data.withColumn("cluster", F.lit(0)).withColumn("distance", F.lit(0.0))
        return empty.limit(0), []
    centers = [[float(first[c]) for c in cols]]
    while len(centers) < k:
        far = _farthest(data, cols, centers, key)
        if far is None or far["_d2"] <= 0.0:
            break
        centers.append([float(far[c]) for c in cols])
    before, least = centers, float("inf")
    while True:
        earlier = assign(data, cols, before).drop("_d2").withColumnRenamed("cluster", "_before")
        means = assign(earlier, cols, centers).groupBy("cluster").agg(
            *[F.avg(c).alias(c) for c in cols], F.count_if(F.col("cluster") != F.col("_before")).alias("_moved"), F.sum("_d2").alias("_d2")
        ).collect()
        total = sum(r["_d2"] for r in means)
        if before is not centers and (not any(r["_moved"] for r in means) or total >= least):
            break
        least, by_id = total, {r["cluster"]: [float(r[c]) for c in cols] for r in means}
        new_centers = []
        for j in range(len(centers)):
            if j in by_id:
                new_centers.append(by_id[j])
            else:
                far = _farthest(data, cols, [c for i, c in enumerate(centers) if i in by_id], key)
                new_centers.append([float(far[c]) for c in cols])
        before, centers = centers, new_centers
    final = assign(data, cols, centers).withColumn("distance", F.sqrt("_d2")).drop("_d2")
    return final, centers
