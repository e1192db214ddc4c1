"""A training mixture with given weights for domains, languages and sources.

The token budget goes down a tree of domain, language and source by relative weights.
A node cannot take more than its documents give in the allowed number of epochs.
What it cannot take goes to its siblings by their weights, and only what they cannot
take either is left to the level above.  Each leaf then gives whole epochs and, of one
more, the documents that come first in a seeded order until the budget is filled.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlens.llm.staging import staged

LEVELS = ("domain", "lang", "source")
BUCKET_BITS = 16


def share_out(amount: float, weights: dict, supply: dict) -> dict:
    """Split ``amount`` by weight; what exceeds a name's supply goes to the others by their weights."""
    given = dict.fromkeys(weights, 0.0)
    open_names = [name for name in weights if weights[name] > 0 and supply[name] > 0]
    amount = min(amount, sum(supply[name] for name in open_names))
    while open_names:
        total = sum(weights[name] for name in open_names)
        full = [name for name in open_names if amount * weights[name] / total >= supply[name]]
        for name in full or open_names:
            given[name] = supply[name] if full else amount * weights[name] / total
        if not full:
            break
        amount -= sum(supply[name] for name in full)
        open_names = [name for name in open_names if name not in full]
    return given


def leaf_budgets(tokens: dict[tuple, int], weights: dict[str, dict], budget: float, max_epochs: int) -> dict[tuple, float]:
    """Tokens that each leaf ``(domain, lang, source)`` gives; names without a weight count 1.

    Leaves below a name of weight 0 give nothing, and so are no supply of the nodes above them."""
    supply: dict[tuple, float] = defaultdict(float)
    for leaf, n in tokens.items():
        wanted = all(weights.get(level, {}).get(name, 1.0) > 0 for level, name in zip(LEVELS, leaf))
        for depth in range(len(leaf) + 1):
            supply[leaf[:depth]] += n * max_epochs * wanted
    amounts = {(): min(budget, supply[()])}
    for depth, level in enumerate(LEVELS):
        children = defaultdict(list)
        for node in sorted((n for n in supply if len(n) == depth + 1), key=repr):
            children[node[:depth]].append(node)
        for parent, nodes in children.items():
            relative = {node: weights.get(level, {}).get(node[-1], 1.0) for node in nodes}
            amounts |= share_out(amounts.get(parent, 0.0), relative, supply)
    return {leaf: amounts[leaf] for leaf in tokens}


def mix(
    documents: DataFrame, weights: dict[str, dict], budget: int | None = None, max_epochs: int = 4, seed: int = 0
) -> DataFrame:
    """Rows ``doc_id, domain, lang, source, n_tokens, epoch``, one for each use of a document.

    ``documents`` has ``doc_id``, ``text`` and the three levels; null names are a name of
    their own.  Tokens are words.  Without a ``budget`` the mixture is as large as the
    corpus.  A leaf exceeds its budget by less than one document.  Documents without
    words are in no mixture.  The tree is of the size of a configuration: the leaves'
    totals are read by the driver.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = staged(
        documents.select("doc_id", *LEVELS, F.regexp_count("text", F.lit("\\S+")).cast("long").alias("n_tokens"))
        .where(F.col("n_tokens") > 0)
        .select("*", order.alias("place"), F.shiftrightunsigned(order, 64 - BUCKET_BITS).alias("bucket")),
        "mixture-tokens",
    )
    sums = rows.groupBy(*LEVELS, "bucket").agg(F.sum("n_tokens").alias("n"))
    tokens = {tuple(r[level] for level in LEVELS): r["n"] for r in sums.groupBy(*LEVELS).agg(F.sum("n").alias("n")).collect()}
    budgets = leaf_budgets(tokens, weights, sum(tokens.values()) if budget is None else budget, max_epochs)
    plan = [(*leaf, int(amount // tokens[leaf]), float(amount % tokens[leaf])) for leaf, amount in budgets.items()]
    schema = "d string, l string, s string, epochs int, rest double"
    leaves = F.broadcast(rows.sparkSession.createDataFrame(plan, schema))
    same = lambda df: df["domain"].eqNullSafe(leaves["d"]) & df["lang"].eqNullSafe(leaves["l"]) & df["source"].eqNullSafe(leaves["s"])

    # The bucket in which a leaf's last epoch ends, and the tokens before it.
    by_bucket = Window.partitionBy(*LEVELS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    ends = sums.withColumn("end", F.sum("n").over(by_bucket))
    last = (
        ends.join(leaves, same(ends)).where(F.col("end") - F.col("n") < F.col("rest"))
        .groupBy("d", "l", "s").agg(F.max("bucket").alias("last"), F.max(F.col("end") - F.col("n")).alias("before"))
    )
    cuts = F.broadcast(
        leaves.alias("p").join(last.alias("q"), F.expr("p.d <=> q.d AND p.l <=> q.l AND p.s <=> q.s"), "left")
        .select("p.*", F.coalesce("last", F.lit(-1)).alias("last"), F.coalesce("before", F.lit(0)).alias("before"))
    )
    joined = rows.join(cuts, F.expr("domain <=> d AND lang <=> l AND source <=> s"))
    border = Window.partitionBy(*LEVELS).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = joined.where(F.col("bucket") == F.col("last")).withColumn(
        "in_rest", F.col("before") + F.coalesce(F.sum("n_tokens").over(border), F.lit(0)) < F.col("rest")
    )
    others = joined.where(F.col("bucket") != F.col("last")).withColumn("in_rest", F.col("bucket") < F.col("last"))
    uses = F.col("epochs") + F.col("in_rest").cast("int")
    return others.unionByName(inside).where(uses > 0).select(
        "doc_id", *LEVELS, "n_tokens", F.explode(F.sequence(F.lit(1), uses)).alias("epoch")
    )
