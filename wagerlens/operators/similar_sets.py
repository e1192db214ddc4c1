"""Exact top-k join of sets by Jaccard similarity, without listing the pairs that share a member.

A member of most sets (a market maker, say) links nearly all of them, so pairs are never emitted.
Blocks of sets of about one size go round instead.  A task counts, for each of its own sets, the
members shared with every set of the block at once, from the block's index of members.  Sets whose
size alone keeps them below the k-th best similarity found so far are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlens.operators.ranking import add_positions
from wagerlens.shipping import ship_by_value
from wagerlens.storage import cut_lineage

ship_by_value(__name__)

#: Members that the sets of a block have together, at most (one larger set makes a block of its own).
BLOCK_MEMBERS = 4_000_000
BLOCK_SETS = 2_000
FOUND = "id string, other_id string, shared long, similarity double"


class Block(NamedTuple):
    """Some sets and, for each member, which of them hold it (``holders[starts[i]:starts[i + 1]]``)."""

    names: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    starts: np.ndarray
    holders: np.ndarray


def index_sets(names: list[str], sets: list[np.ndarray]) -> Block:
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    every, holders = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(every, kind="stable")
    members, starts = np.unique(every[order], return_index=True)
    return Block(np.array(names, dtype=object), sizes, members, np.append(starts, len(every)), holders[order])


def count_shared(block: Block, members: np.ndarray) -> np.ndarray:
    """Members that one more set shares with each set of the block."""
    place = np.minimum(np.searchsorted(block.members, members), len(block.members) - 1)
    place = place[block.members[place] == members]
    held = [block.holders[block.starts[i] : block.starts[i + 1]] for i in place]
    return np.bincount(np.concatenate(held), minlength=len(block.sizes)) if held else np.zeros(len(block.sizes), dtype=np.int64)


def compare(batches: Iterator[pa.RecordBatch], block: Block, k: int) -> Iterator[pa.RecordBatch]:
    """For each set of the block, the best ``k`` sets of every batch that may be among its best."""
    least = np.zeros(len(block.sizes))
    for batch in batches:
        names, members = np.array(batch.column("id").to_pylist(), dtype=object), batch.column("members")
        sizes = np.diff(members.offsets.to_numpy())
        most = np.minimum(sizes, block.sizes.max()) / np.maximum(sizes, block.sizes.min())
        near = np.flatnonzero(most >= least.min())
        near = near[np.argsort(names[near], kind="stable")]
        if not len(near):
            continue
        shared = np.stack([count_shared(block, members[int(i)].values.to_numpy()) for i in near], axis=1)
        similar = shared / (block.sizes[:, None] + sizes[near] - shared)
        similar[block.names[:, None] == names[near]] = 0
        best = np.argsort(-similar, axis=1, kind="stable")[:, :k]
        scores = np.take_along_axis(similar, best, axis=1)
        own, rank = np.nonzero((scores > 0) & (scores >= least[:, None]))
        other = best[own, rank]
        if best.shape[1] == k:
            least = np.maximum(least, scores[:, -1])
        yield pa.RecordBatch.from_arrays([
            pa.array(block.names[own], pa.string()), pa.array(names[near][other], pa.string()),
            pa.array(shared[own, other], pa.int64()), pa.array(scores[own, rank], pa.float64()),
        ], names=["id", "other_id", "shared", "similarity"])


def most_similar_sets(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most similar other sets of each set: ``id, rank, other_id, shared, similarity``.

    ``pairs`` has a row for each ``id`` and ``member`` of its set; repeated rows and nulls do not count.
    Similarity is shared members over members of both; sets without a shared member are left out, and
    equal similarities go by the smaller id.  Members are compared by a 64-bit hash."""
    spark = pairs.sparkSession
    members = F.collect_set(F.xxhash64("member"))
    sets = pairs.where(F.col("id").isNotNull() & F.col("member").isNotNull()).groupBy(F.col("id").cast("string").alias("id")).agg(members.alias("members"))
    sets = add_positions(sets.withColumn("n", F.size("members")), [], ["n", "id"])
    sizes = sets.groupBy(F.floor(F.col("position") / BLOCK_SETS).alias("part")).agg(F.min("position").alias("first"), F.max("position").alias("last"), F.max("n").alias("n"))
    found = []
    for part in sizes.orderBy("part").collect():
        step = max(1, min(BLOCK_SETS, BLOCK_MEMBERS // part["n"]))
        for first in range(part["first"], part["last"] + 1, step):
            rows = sets.where(F.col("position").between(first, min(first + step - 1, part["last"]))).select("id", "members").toArrow()
            block = spark.sparkContext.broadcast(index_sets(rows["id"].to_pylist(), [m.values.to_numpy() for m in rows["members"]]))
            near = sets.select("id", "members").mapInArrow(lambda batches, block=block: compare(batches, block.value, k), FOUND)
            order = Window.partitionBy("id").orderBy(F.desc("similarity"), "other_id")
            found.append(cut_lineage(near.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)))
    every = spark.createDataFrame([], FOUND + ", rank long")
    for part in found:
        every = every.union(part)
    return every.select("id", "rank", "other_id", "shared", "similarity")
