"""Exact positions agree with a plain sort, whatever the groups look like."""

from __future__ import annotations

import random

from wagerlens.operators.ranking import add_positions


def test_positions_match_a_sorted_list(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 8 + ["b", None, ""]), rng.randrange(5), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "grp string, score long, id long").repartition(7)
    got = {r.id: (r.position, r.group_size) for r in add_positions(df, ["grp"], [df.score.desc(), "id"]).collect()}
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [got[r[2]] for r in mine] == [(i, len(mine)) for i in range(len(mine))]


def test_positions_without_groups_or_rows(spark):
    df = spark.range(50).selectExpr("id", "-id AS x")
    assert {(r.id, r.place, r.n) for r in add_positions(df, [], ["x"], "place", "n").collect()} == {(i, 49 - i, 50) for i in range(50)}
    assert add_positions(df.limit(0), ["id"], ["x"]).count() == 0
