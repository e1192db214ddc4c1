"""Every job with a reference SQL statement matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from wagerlens.plans import (
    activity, audit, backlog, collect, copytrade, describe, feeds, forecasts, handoff, history, leaderboard, market_stats, markets, pnl, positions,
    profile, quality, settlement, similarity, skill, specialists, tags, trading,
)
from wagerlens.streaming import leaderboard as stream_leaderboard
from wagerlens.streaming import trades as stream_trades

MODULES = [
    activity, audit, backlog, collect, copytrade, describe, feeds, forecasts, handoff, history, leaderboard, market_stats, markets, pnl, positions,
    profile, quality, settlement, similarity, skill, specialists, tags, trading, stream_leaderboard, stream_trades,
]


def _cases():
    for module in MODULES:
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[:-4].lower(), None)
                if job is not None:
                    yield pytest.param(job, getattr(module, name), id=name[:-4].lower())


@pytest.mark.parametrize("job,sql", list(_cases()))
@pytest.mark.parametrize("dataset", ["odd", "sf0001"])
def test_job_matches_reference_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert_same(job(spark, root), root, sql)
