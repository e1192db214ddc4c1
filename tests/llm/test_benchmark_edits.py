"""Benchmark items with many edits and very short ones, against a plain edit-distance table.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from wagerlens.llm import decontamination

LETTERS = "etaoinshrdlu  "


def least_distance(item: str, text: str) -> int:
    """Edit distance between the item and the part of the text most like it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (a != b))
    return min(row)


def edited(rng, text, n):
    chars = list(text)
    for _ in range(n):
        at = rng.randrange(len(chars))
        chars[at : at + rng.randint(0, 1)] = rng.choice(["", "q", "z"])
    return "".join(chars)


@pytest.mark.parametrize("edits", [0.0, 0.1, 0.2])
def test_every_size_of_item_is_found(spark, monkeypatch, edits):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 64)
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choice(LETTERS) for _ in range(n))
    items = [(size, f"q{noise(size - 2)}q" if size > 1 else "x") for size in (1, 3, 7, 8, 9, 15, 20, 30, 41, 80, 250)]
    texts = [noise(60) + edited(rng, item, int(edits * size)) + noise(60) for size, item in items for _ in range(4)]
    texts += [None, "", items[-1][1][1:] + noise(20), items[4][1] * 2, noise(5000) + items[1][1]]
    benchmark = spark.createDataFrame([*items, (-1, None), (-2, "")], "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.find_items(documents, benchmark, edits).collect()}
    true = {
        (doc, size): distance
        for doc, text in enumerate(texts)
        for size, item in items
        if text and (distance := least_distance(item, text)) <= int(edits * size)
    }
    assert got.keys() <= true.keys() and len(got) >= 0.9 * len(true)
    assert all(true[pair] <= distance <= int(edits * pair[1]) for pair, distance in got.items())
    if not edits:
        assert got == true
