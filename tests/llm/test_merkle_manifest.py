"""The manifest equals one built by brute force.  All documents are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from wagerlens.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, root string, block int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes):
    """Root and, for each node, the digests of its siblings level by level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, own):
            start = i - i % 8
            path.append((nodes[start:i], nodes[i + 1 : start + 8]))
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        own = [i // 8 for i in own]
    return nodes[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))) for lang in langs]
    inner = [climb([leaf(*r[:5]) for r in group]) for group in groups]
    root, outer = climb([subroot for subroot, _ in inner])
    found = []
    for group, (subroot, paths), top in zip(groups, inner, outer):
        for r, path in zip(group, paths):
            folded = leaf(*r[:4], r[5])
            for before, after in path + top:
                folded = digest("".join([*before, folded, *after]))
            proof = digest("".join(x for before, after in path + top for x in before + after))
            found.append((r[0], leaf(*r[:5]), subroot, root, proof, folded, folded == root))
    return sorted(found, key=str)


def check(spark, rows):
    proved = merkle_manifest.prove(spark.createDataFrame(rows, SCHEMA).repartition(5), received="received")
    assert sorted((tuple(r) for r in proved.collect()), key=str) == expected(rows)


def test_manifest_of_many_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(5000):
        text = rng.choice([None, "", f"Text {i}", "é漢", "same"])
        lang = rng.choice(["en"] * 20 + ["de", None, "", "é", "Z", "a", "fr", "es", "it"])
        received = text.lower() if text and rng.random() < 0.3 else text
        rows.append((i * 2**40, rng.choice(["a", None]), lang, rng.choice([3, None]), text, received, "x", 1))
    rows.append((5, "a", "alone", 1, "x" * 1_000_000, "x" * 1_000_000, "x", 1))
    check(spark, rows)


@pytest.mark.parametrize("n", [1, 8, 9, 513])
def test_sizes_at_which_levels_begin(spark, n):
    check(spark, [(i, "a", "en", 1, "T", "t" if i % 3 == 0 else "T", "x", 1) for i in range(n)])


def test_repeated_and_missing_ids_and_empty_tables(spark):
    check(spark, [(i, "a", None, 1, "same", "same", None, None) for i in (None, 7, 7, 7, 2**53 + 1)])
    assert merkle_manifest.prove(spark.createDataFrame([], SCHEMA)).count() == 0
