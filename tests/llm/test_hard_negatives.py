"""Mined negatives equal those found by scoring all rows.  All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from wagerlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, position int"


def expected(rows, every, positives=5, negatives=10):
    usable = [
        (i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found, done = [], set()
    for a, label, v in usable:
        if a % every or a in done:
            continue
        done.add(a)
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in usable if i != a)
        for s, p, _ in [x for x in scored if x[2]][:positives]:
            fits = [x for x in scored if not x[2] and -30 * s <= -100 * x[0] <= -90 * s][:negatives]
            found += [(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(fits)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    centers = [[rng.gauss(0, 1) for _ in range(19)] for _ in range(6)]
    vectors = []
    for i in range(1500):
        center = rng.choice(centers)
        v = [float(f"{(c + rng.gauss(0, 0.8)) / 5:.3f}") for c in center]
        vectors.append((i, v, rng.randrange(4), "s", 1))
    same = vectors[30][1]
    vectors += [(2000 + i, same, i % 3, "s", 1) for i in range(60)]  # ties
    vectors += [(3000, None, 1, "s", 1), (3001, same, None, "s", 1), (3002, [*same[:4], None], 1, "s", 1)]
    vectors += [(3003, [float("nan")] * 19, 1, "s", 1), (3060, [float("inf")] * 19, 1, "s", 1)]
    vectors += [(3120, [], 1, "s", 1), (3007, same[:5], 2, "s", 1), (3180, same, 77, "s", 1)]
    return vectors


def run(spark, rows, every):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted(tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % every == 0).collect())


def test_negatives_match_brute_force(spark, rows, monkeypatch):
    want = expected(rows, 60)
    assert len(want) > 500 and run(spark, rows, 60) == want
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 11)
    assert run(spark, rows, 60) == want


def test_bounds_leave_few_candidates_before_the_last_dimension(rows):
    import numpy as np

    table = np.array([[math.floor(256 * x) for x in v] for _, v, *_ in rows[:1500]])
    order = np.argsort(-(table @ table[0]))
    seen = []
    still_open = hard_negatives.still_open
    hard_negatives.still_open = lambda lower, *rest: seen.append(len(lower)) or still_open(lower, *rest)
    try:
        left, scores = hard_negatives.scan_columns(table.T.copy(), table[0], np.arange(1500), [(*hard_negatives.ANY_SCORE, 0)], 5)
    finally:
        hard_negatives.still_open = still_open
    assert set(order[:5]) <= set(left.tolist()) and (scores == table[left] @ table[0]).all()
    assert seen[0] == 1500 and seen[-1] < 750


def test_no_anchor_and_empty_table(spark, rows):
    assert run(spark, rows[:50], 10**6 + 1) == expected(rows[:50], 10**6 + 1)
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.col("vec_id") % 100 == 0).count() == 0
