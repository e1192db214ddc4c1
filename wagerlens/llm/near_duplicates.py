"""Documents whose word 5-grams are nearly the same, by MinHash signatures in bands.

Texts with the same words in the same order are one class, and classes are joined when
the Jaccard similarity of their 5-gram sets reaches the threshold.

Each band (a tree of depth one) hashes a sequence of MinHash values of a text into one
key, and texts that share a key are candidates.  The sequences are as long as they can
be for texts at the threshold to meet in some band with the target recall; that length
follows from threshold and recall alone.  Texts that meet, directly or through others, are
then verified exactly on their 5-grams.

The texts of a large group are dealt into blocks of bounded size and each pair of
blocks is compared in one task, which returns counts of links and one link for each
text that is newly connected, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.llm import shingles
from wagerlens.llm.staging import small_side, staged
from wagerlens.operators.graph import connected_components
from wagerlens.shipping import ship_by_value

ship_by_value(__name__)

TREES, LONGEST = 24, 12
BLOCK_TEXTS, BLOCK_SHINGLES = 500, 500_000


def prefix_length(threshold: float, recall: float) -> int:
    """Most MinHash values a band can have for a pair at the threshold to meet in some band with the target recall."""
    length = LONGEST
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def _signatures(size: int, length: int, batches):
    """128-bit digest of the words, number of shingles and key per band of every text with words."""
    powers = shingles.Powers()
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 31, (TREES, length), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in batches:
        ids, digests, others, counts, keys = [], [], [], [], []
        for first, run in shingles.chunks(batch["text"]):
            words, _, bounds = shingles.word_hashes(run, powers)
            found, ends = shingles.shingle_hashes(words, bounds, size)
            filled = np.flatnonzero(np.diff(ends))
            if not len(filled):
                continue
            values = (found >> np.uint64(32)).astype(np.uint32)
            key = np.zeros((TREES, len(filled)), dtype=np.uint64)
            for t in range(TREES):
                for factor in factors[t]:
                    key[t] = shingles.mix(key[t] ^ np.minimum.reduceat(values * factor, ends[filled]))
            place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
            ids.append(batch["doc_id"].to_numpy()[first + filled])
            placed = shingles.mix(words + place.astype(np.uint64))
            digests.append(np.add.reduceat(placed, bounds[filled]))
            others.append(np.add.reduceat(shingles.mix(placed ^ shingles.BASE), bounds[filled]))
            counts.append(np.diff(ends)[filled])
            keys += list(key.T.astype(np.int64))
        if ids:
            yield pd.DataFrame({
                "doc_id": np.concatenate(ids), "digest": np.concatenate(digests).astype(np.int64),
                "digest2": np.concatenate(others).astype(np.int64), "n": np.concatenate(counts), "keys": keys,
            })


def _shingle_sets(size: int, batches):
    """Sorted distinct shingles of every text, as bytes."""
    powers = shingles.Powers()
    for batch in batches:
        sets = []
        for _, run in shingles.chunks(batch["text"]):
            words, _, bounds = shingles.word_hashes(run, powers)
            found, ends = shingles.shingle_hashes(words, bounds, size)
            sets += [np.unique(found[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
        yield batch.drop(columns="text").assign(shingles=sets)


def link_blocks(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare two blocks of texts (or one with itself): links per text, and a text it is connected with."""
    left, right = group["block"] == group["a"], group["block"] == group["b"]
    nodes = group["node"].to_numpy()
    sets = [np.frombuffer(x, dtype=np.uint64) for x in group["shingles"]]
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    target = right.to_numpy()[owner]
    order = np.argsort(codes[target], kind="stable")
    holders = owner[target][order]
    count = np.bincount(codes[target], minlength=codes.max(initial=0) + 1)
    first = np.cumsum(count) - count
    bounds = np.cumsum(sizes) - sizes
    within = bool((group["a"] == group["b"]).iloc[0])
    links, root = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in np.flatnonzero(left):
        own = codes[bounds[i] : bounds[i] + sizes[i]]
        n = count[own]
        places = np.repeat(first[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(holders[places], minlength=len(sets))
        common[i] = 0
        partners = np.flatnonzero((common > 0) & (common >= threshold * (sizes[i] + sizes - common) - 1e-9))
        links[i] += len(partners)
        if not within:
            links[partners] += 1
        for j in partners:
            x, y = top(i), top(j)
            root[max(x, y)] = min(x, y)
    linked = np.flatnonzero(links)
    return pd.DataFrame({"node": nodes[linked], "n_links": links[linked], "other": nodes[[top(i) for i in linked]]})


def _blocks(groups: DataFrame) -> DataFrame:
    """Deal the texts of each candidate group into blocks and pair the blocks: one row per text and pair."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("texts"), F.sum("n").alias("total"))
    blocks = F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    dealt = groups.join(sizes.select("component", blocks.alias("blocks")), "component")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    pair = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.select("component", "node", "block", pair.alias("other")).select(
        "component", "node", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")
    )


def near_duplicates(documents: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.99) -> DataFrame:
    """Every document with its class and links: ``doc_id, class_id, group_id, n_links``.

    ``class_id`` is the smallest id among the documents with the same words in the same
    order, ``n_links`` the number of other classes whose shingles of ``size`` words reach
    the threshold, and ``group_id`` the smallest id among all documents connected by links.
    Case and white space do not count.  A text of fewer than ``size`` words is one shingle.
    Documents without words, and null texts, are alone in their class.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    length = prefix_length(threshold, recall)
    signed = staged(
        documents.mapInPandas(
            lambda batches: _signatures(size, length, batches), "doc_id bigint, digest bigint, digest2 bigint, n bigint, keys array<bigint>"
        ),
        "signatures",
    )
    same = ["digest", "digest2"]
    classes = staged(signed.groupBy(*same).agg(F.min("doc_id").alias("class_id")), "text-classes")
    heads = signed.join(classes, same).where(F.col("doc_id") == F.col("class_id")).dropDuplicates(["class_id"])
    labels = staged(heads.select(F.col("class_id").alias("node"), "n", F.posexplode("keys").alias("tree", "key")), "trie-keys")
    met = labels.groupBy("tree", "key").agg(F.min("node").alias("head"), F.max("node").alias("tail")).where("head < tail")
    edges = labels.join(met, ["tree", "key"]).where("node > head").select(F.col("node").alias("src"), F.col("head").alias("dst")).distinct()
    groups = connected_components(edges).join(labels.where("tree = 0").select("node", "n"), "node")
    dealt = staged(_blocks(groups), "text-blocks")

    members = small_side(staged(dealt.select("node").distinct(), "texts-to-verify"))
    sets = staged(
        documents.join(members, documents["doc_id"] == members["node"]).select("node", "text").dropDuplicates(["node"])
        .mapInPandas(lambda batches: _shingle_sets(size, batches), "node bigint, shingles binary"),
        "shingle-sets",
    )
    links = staged(
        dealt.join(sets, "node").groupBy("component", "a", "b")
        .applyInPandas(lambda group: link_blocks(group, threshold), "node bigint, n_links bigint, other bigint"),
        "text-links",
    )
    connected = connected_components(links.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    counted = links.groupBy("node").agg(F.sum("n_links").alias("n_links")).join(connected, "node", "left")
    known = signed.select("doc_id", *same).join(classes, same).join(counted, F.col("class_id") == F.col("node"), "left")
    found = known.select("doc_id", "class_id", F.coalesce("component", "class_id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    wordless = documents.select("doc_id").join(signed.select("doc_id"), "doc_id", "left_anti")
    return found.unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("group_id"), F.lit(0).cast("long").alias("n_links")))
