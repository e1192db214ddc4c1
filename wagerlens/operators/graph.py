"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation: every node starts with its own id as label; each round
a node takes the smallest label among itself and its neighbours, then jumps to
the label of its label (pointer jumping), which shortens long chains.  Each
round's labels are checkpointed to the shared checkpoint folder, so the plan
never grows with the number of rounds and a lost executor recomputes only one
round.  The loop ends when a round changes no label (one count per round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.storage import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows ``(node, component)`` where ``component`` is the smallest node of its component."""
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    ).where(F.col("a") != F.col("b")).distinct()
    both = cut_lineage(both)
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = cut_lineage(labels)
    while True:
        spread = both.join(labels, both["a"] == labels["node"]).select(F.col("b").alias("node"), "label")
        nxt = labels.unionByName(spread).groupBy("node").agg(F.min("label").alias("label"))
        hop = nxt.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = nxt.join(hop, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
