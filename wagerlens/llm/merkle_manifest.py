"""Merkle manifest of a corpus: one root digest for all documents, and a proof for each.

Every document is a leaf.  The leaves of a tree (by default a language) are hashed in runs of
``FAN_OUT``, level by level, up to the tree's own root; those roots are hashed likewise up to one
root for the corpus.  A proof holds the digests that lead from a leaf to that root.

Proofs are not looked up one by one.  The leaves are dealt in blocks of neighbours, and a block
first finds the coordinates that it lacks: no digest below its own top, and above it only the
siblings of its top's ancestors.  Those are fetched once for the block, all shared interior
nodes are hashed again from its leaves, and the single proofs are put together on the spot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.llm.staging import discard, staged
from wagerlens.operators.ranking import add_positions
from wagerlens.shipping import ship_by_value
from wagerlens.storage import cut_lineage

ship_by_value(__name__)

FAN_OUT = 8
#: Levels that a block of leaves covers by itself: 8 ** 3 = 512 leaves.
BLOCK_LEVELS = 3
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Highest level that a tree with a position per long can have.
LEVELS = 20
BLOCKS = "tree string, level int, run long, children array<string>, place long, digest string, size long"
PROVED = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of the fields in order, each with its length in bytes, so that no two records read alike."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def hash_block(nodes: Sequence[str], size: int) -> list[list[list[str]]]:
    """Runs of one block of neighbouring nodes, level by level, up to the block's top or the root of its tree.

    ``size`` is the number of nodes that the tree has on the block's lowest level."""
    levels = []
    while size > 1 and len(levels) < BLOCK_LEVELS:
        levels.append([nodes[i : i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT)])
        nodes, size = [digest_of("".join(run)) for run in levels[-1]], -(-size // FAN_OUT)
    return levels


def hash_upwards(nodes: DataFrame, level: int, keep_from: int) -> DataFrame:
    """All blocks of the distinct nodes ``tree, place, digest, size`` on ``level`` of their trees.

    Returns ``tree, level, run, children``, a row for each run of a block, and one more with the
    block's own ``place``, ``digest`` and ``size``, the number of nodes that the tree has there.  A tree
    of one node is its own block.  Runs on levels below ``keep_from`` are not returned.
    """

    def hashed(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        tree, place = key[0], int(key[1])
        block = block.sort_values("place")
        size, digests = int(block["size"].iloc[0]), block["digest"].tolist()
        levels, out = hash_block(digests, size), []
        for k, runs in enumerate(levels):
            first = place * FAN_OUT ** (BLOCK_LEVELS - 1 - k)
            if level + k >= keep_from:
                out += [(tree, level + k, first + i, run, None, None, None) for i, run in enumerate(runs)]
            digests, size = [digest_of("".join(run)) for run in runs], -(-size // FAN_OUT)
        out.append((tree, None, None, None, place, digests[0], size))
        return pd.DataFrame(out, columns=[c.split()[0] for c in BLOCKS.split(", ")], dtype=object)

    block = F.shiftright("place", 3 * BLOCK_LEVELS)
    return cut_lineage(nodes.groupBy("tree", block).applyInPandas(hashed, BLOCKS))


def hash_trees(nodes: DataFrame, keep_from: int) -> tuple[DataFrame, DataFrame]:
    """Runs of all levels from ``keep_from`` up, and ``tree, digest`` of each root.

    Each round covers ``BLOCK_LEVELS`` levels, so it leaves one row in 512 for the next."""
    size = nodes.agg(F.max("size")).first()[0] or 0
    level, rounds = 0, [hash_upwards(nodes, 0, keep_from)]
    while size > FAN_OUT**BLOCK_LEVELS:
        size, level = -(-size // FAN_OUT**BLOCK_LEVELS), level + BLOCK_LEVELS
        rounds.append(hash_upwards(rounds[-1].where("size > 1").select("tree", "place", "digest", "size"), level, keep_from))
    every = reduce(DataFrame.unionByName, rounds)
    return every.where("run IS NOT NULL").select("tree", "level", "run", "children"), every.where("size = 1").select("tree", "digest")


def fetch_paths(nodes: DataFrame, runs: DataFrame, level: int) -> DataFrame:
    """Add ``path`` to distinct nodes ``tree, place, size`` of a level (``size``: leaves of the tree).

    It has the digests ``before`` and ``after`` the node's ancestor in its run, for each level
    from ``level`` up that has more than one node.  It is empty for a tree's root."""
    levels = f"filter(sequence(0, {LEVELS - level}), up -> shiftright(size - 1, 3 * (up + {level})) > 0)"
    asked = nodes.select("tree", "place", F.explode(F.expr(levels)).alias("_up")).select(
        "tree", "place", (F.col("_up") + level).alias("level"),
        F.expr(f"shiftright(place, 3 * _up) % {FAN_OUT}").cast("int").alias("_own"), F.expr("shiftright(place, 3 * _up + 3)").alias("run"),
    )
    found = runs.join(asked, ["tree", "level", "run"]).select(
        "tree", "place", F.struct(
            "level", F.array_join(F.slice("children", F.lit(1), F.col("_own")), "").alias("before"),
            F.array_join(F.slice("children", F.col("_own") + 2, F.lit(FAN_OUT)), "").alias("after"),
        ).alias("_step"),
    )
    paths = found.groupBy("tree", "place").agg(F.sort_array(F.collect_list("_step")).alias("path"))
    return nodes.join(paths, ["tree", "place"], "left").withColumn("path", F.coalesce("path", F.array().cast(paths.schema["path"].dataType)))


def prove_block(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Proofs of one block of neighbouring leaves, given the path ``above`` the block's top."""
    leaves = leaves.sort_values("position", ignore_index=True)
    top = above.iloc[0]
    upper = [(step["before"], step["after"]) for step in top["path"]]
    local = [
        [("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))]
        for runs in hash_block(leaves["leaf"].tolist(), int(top["size"]))
    ]
    proofs, folded = [], []
    for i, received in enumerate(leaves["received_leaf"]):
        path = [level[i // FAN_OUT**k] for k, level in enumerate(local)] + upper
        proofs.append(digest_of("".join(before + after for before, after in path)))
        for before, after in path:
            received = digest_of(before + received + after)
        folded.append(received)
    out = leaves[["doc_id", "leaf"]].assign(subroot=top["subroot"], root=top["root"], proof_sha256=proofs, folded_root=folded)
    return out.assign(verified=out["folded_root"] == out["root"])


def prove(documents: DataFrame, fields: Sequence[str] = LEAF_FIELDS, tree: str = "lang", received: str = "text") -> DataFrame:
    """Build the manifest of ``documents`` and check each document against it.

    A leaf is the digest of ``fields``.  Column ``received`` holds the text as it was read
    back or delivered; by default it is the text itself.  Returns ``doc_id, leaf, subroot,
    root, proof_sha256, folded_root, verified``: the digest of a document's proof, the root that
    follows from the received text and the proof, and whether that is the manifest's root.

    Leaves of a tree ascend by ``doc_id`` (null first), repeated ids by their digest; trees
    ascend by name, null first.  Null and empty fields give different digests.  An empty
    table gives no rows.  Other columns do not matter.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("-"))  # keeps the order, null first
    delivered = [F.col(received if f == "text" else f) for f in fields]
    hashed = staged(documents.select(
        F.col("doc_id").cast("long"), named.alias("tree"), leaf_digest([F.col(f) for f in fields]).alias("leaf"),
        leaf_digest(delivered).alias("received_leaf"),
    ), "manifest-leaves")
    leaves = add_positions(hashed, ["tree"], ["doc_id", "leaf"], size="size")
    discard(hashed)
    nodes = leaves.select("tree", F.col("position").alias("place"), F.col("leaf").alias("digest"), "size")
    inner, subroots = hash_trees(nodes, BLOCK_LEVELS)
    # The trees' roots are the leaves of one more tree.
    ranked = add_positions(subroots, [], ["tree"], size="size").select(
        F.lit("").alias("tree"), F.col("position").alias("place"), "digest", "size", F.col("tree").alias("_tree")
    )
    outer, root = hash_trees(ranked.drop("_tree"), 0)
    tops = fetch_paths(ranked, outer, 0).select(F.col("_tree").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("_top"))
    found = root.first()
    block = F.shiftright("position", 3 * BLOCK_LEVELS).alias("place")
    blocks = leaves.groupBy("tree", block).agg(F.first("size").alias("size"))
    above = fetch_paths(blocks, inner, BLOCK_LEVELS).join(tops, "tree").select(
        F.col("tree").alias("of_tree"), F.col("place").alias("of_block"), "size", F.concat("path", "_top").alias("path"), "subroot",
        F.lit(found and found["digest"]).cast("string").alias("root"),
    )
    dealt = leaves.select(F.col("doc_id").cast("string"), "leaf", "received_leaf", "position", "tree", block.alias("block"))
    proved = dealt.groupBy("tree", "block").cogroup(above.groupBy("of_tree", "of_block")).applyInPandas(prove_block, PROVED)
    return proved.withColumn("doc_id", F.col("doc_id").cast("long"))
