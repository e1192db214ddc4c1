"""Which side of a join may be broadcast.  All rows are made up."""

from __future__ import annotations

import random

from wagerlens.llm import near_duplicates, staging


def test_lists_and_texts_count_with_their_length(spark):
    rows = [(1, [1] * 1000, "x" * 500), (2, None, None), (3, [], "")]
    table = spark.createDataFrame(rows, "id long, places array<long>, `a.b` string")
    assert staging.size_in_bytes(table) == 3 * (staging.ROW_BYTES + 8) + 8000 + 500
    assert staging.size_in_bytes(table.limit(0)) == 0


def test_large_tables_are_not_broadcast(spark):
    table = spark.createDataFrame([(1, list(range(1000)))], "id long, places array<long>")
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(staging.small_side(table)) and not hinted(staging.small_side(table, max_bytes=1000))


def test_recall_of_links_at_the_threshold(spark):
    """Pairs of texts whose 5-gram similarity lies between 0.80 and 0.85 are linked."""
    rng = random.Random(11)
    rows = []
    for pair in range(300):
        first = [f"p{pair}w{rng.randrange(10**6)}" for _ in range(104)]
        second = list(first)
        for at in (30, 70):  # ten of a hundred 5-grams change: 90 / 110
            second[at] = "new"
        rows += [(2 * pair, " ".join(first)), (2 * pair + 1, " ".join(second))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = {r["doc_id"] for r in found if r["n_links"] == 1 and r["group_id"] == r["doc_id"] // 2 * 2}
    assert len(found) == 600 and all(r["n_links"] <= 1 for r in found)
    assert len(linked) >= 0.98 * 600
