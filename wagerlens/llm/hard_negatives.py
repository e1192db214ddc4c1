"""Hard negatives for contrastive training: other-label vectors about as close to an anchor as its positives.

Vectors are searched column by column.  For each anchor, dimensions are read in descending order
of the anchor's own magnitudes, so the partial inner products soon come near the final ones.
With the smallest and largest value of each unread dimension they give bounds of every score.
Vectors whose bounds can't reach the asked window, or the best ones known in it, are dropped from
the candidates; those left at the last dimension have exact scores.

The vectors stay where they are stored.  Anchors go round in blocks of bounded size, and a task
returns only its best candidates per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlens.llm.staging import discard, staged
from wagerlens.operators.ranking import add_positions
from wagerlens.shipping import ship_by_value

ship_by_value(__name__)

#: Anchors that are searched for at once, with their vectors and windows in every task.
ANCHORS_AT_ONCE = 4096
#: Dimensions read between two looks at the bounds.
STEP = 8
#: Scaled components must stay below this, so that scores fit a long.
LARGEST = 2**24
ANY_SCORE = (-(2**62), 2**62)
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Asked(NamedTuple):
    """A window of scores that an anchor asks for; ``positive_id`` and ``positive_score`` say where it comes from."""

    positive_id: int
    positive_score: int
    low: int
    high: int


class Anchors(NamedTuple):
    """A block of anchors, and what each asks for among vectors of its own label or of the others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    asked: list[list[Asked]]
    same_label: bool
    wanted: int


def still_open(lower: np.ndarray, upper: np.ndarray, windows: list[tuple[int, int, int]], wanted: int) -> np.ndarray:
    """Which candidates may be among the ``wanted`` best of a window ``low, high, floor``, given bounds of their scores."""
    found = np.zeros(len(lower), dtype=bool)
    for low, high, floor in windows:
        sure = lower[(lower >= low) & (upper <= high)]
        least = max(low, floor, np.partition(sure, -wanted)[-wanted] if len(sure) >= wanted else low)
        found |= (upper >= least) & (lower <= high)
    return found


def scan_columns(
    columns: np.ndarray, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[int, int, int]], wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The candidates among ``rows`` that no bound rules out, with their exact scores."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order] * np.stack([columns.min(axis=1)[order], columns.max(axis=1)[order]])
    least, most = (np.append(side[::-1].cumsum()[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
    scores = np.zeros(len(rows), dtype=np.int64)
    for start in range(0, len(order), STEP):
        read = order[start : start + STEP]
        for dimension in read:
            scores += anchor[dimension] * columns[dimension][rows]
        end = start + len(read)
        left = still_open(scores + least[end], scores + most[end], windows, wanted)
        if not left.all():
            rows, scores = rows[left], scores[left]
    return rows, scores


def as_columns(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """One row per dimension; shorter vectors end with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    table = np.zeros((len(vectors), dimensions), dtype=np.int64)
    table[np.arange(dimensions) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(table.T)


def search(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[pa.RecordBatch]:
    """The best vectors of one task for every window of every anchor."""
    nothing = np.empty(0, dtype=np.int64)
    best = [[(nothing, nothing) for _ in asked] for asked in anchors.asked]
    for batch in batches:
        ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        columns = as_columns(batch.column("vector"), anchors.vectors.shape[1])
        usable = {label: np.flatnonzero((labels == label) == anchors.same_label) for label in np.unique(anchors.labels)}
        for i, asked in enumerate(anchors.asked):
            rows = usable[anchors.labels[i]]
            rows = rows[ids[rows] != anchors.ids[i]]
            if not asked or not len(rows):
                continue
            full = [known[0][-1] if len(known[0]) == anchors.wanted else a.low for a, known in zip(asked, best[i])]
            windows = [(a.low, a.high, floor) for a, floor in zip(asked, full)]
            rows, scores = scan_columns(columns, anchors.vectors[i], rows, windows, anchors.wanted)
            for k, (low, high, floor) in enumerate(windows):
                fits = (scores >= max(low, floor)) & (scores <= high)
                every = np.append(best[i][k][0], scores[fits]), np.append(best[i][k][1], ids[rows[fits]])
                first = np.lexsort((every[1], -every[0]))[: anchors.wanted]
                best[i][k] = every[0][first], every[1][first]
    for i, asked in enumerate(anchors.asked):
        for a, (scores, ids) in zip(asked, best[i]):
            if len(ids):
                same = [np.full(len(ids), x, dtype=np.int64) for x in (anchors.ids[i], a.positive_id, a.positive_score)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*same, ids, scores)], names=[c.split()[0] for c in FOUND.split(", ")])


def _best(vectors: DataFrame, anchors: Anchors) -> DataFrame:
    """The ``wanted`` best vectors of all tasks for each window, with their ``rank`` from 1."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)
    found = vectors.mapInArrow(lambda batches: search(batches, shared.value), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.wanted)


def _prepared(embeddings: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, with whole-number vectors."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < LARGEST, F.floor(x)).otherwise(
        F.raise_error(F.lit("component too large")).cast("long")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))


def mine(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    lowest: int = 30, highest: int = 90, scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    ``embeddings`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition on ``vec_id``.
    Components are scaled and rounded down, and a score is the inner product with the anchor.
    An anchor's positives are the ``positives`` best other vectors of its label.  For each, the
    negatives are the best ``negatives`` vectors of other labels that score ``lowest`` to
    ``highest`` percent of the positive.  Equal scores go by the smaller id.

    Rows with a null id, label, vector or component, or one that is not finite, take no part.  Components
    that a shorter vector lacks count as 0.  Of rows with an equal id each is a candidate, and one is the
    anchor.  Without anchors or positives there are no rows.
    """
    spark = embeddings.sparkSession
    vectors = staged(_prepared(embeddings, scale), "whole-vectors")
    dimensions = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    anchors = add_positions(vectors.where(is_anchor).dropDuplicates(["vec_id"]), [], ["vec_id"])
    mined = []
    for start in range(0, anchors.count(), ANCHORS_AT_ONCE):
        block = anchors.where(F.col("position").between(start, start + ANCHORS_AT_ONCE - 1)).drop("position", "group_size").toArrow().combine_chunks()
        ids, labels = (block.column(c).to_numpy() for c in ("vec_id", "label"))
        table = as_columns(block.column("vector").combine_chunks(), dimensions).T
        anyone = [[Asked(0, 0, *ANY_SCORE)] for _ in ids]
        asked = {i: [] for i in ids.tolist()}
        for row in _best(vectors, Anchors(ids, labels, table, anyone, True, positives)).collect():
            low, high = -(-lowest * row["score"] // 100), highest * row["score"] // 100
            if low <= high:
                asked[row["anchor_id"]].append(Asked(row["vec_id"], row["score"], low, high))
        found = _best(vectors, Anchors(ids, labels, table, list(asked.values()), False, negatives))
        mined.append(staged(found.select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ), "hard-negatives"))
    discard(vectors)
    return spark.read.schema(MINED).parquet(*[m.staged_path for m in mined]) if mined else spark.createDataFrame([], MINED)
