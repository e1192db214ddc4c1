"""Physical-plan checks: built-in expressions only, pruned and pushed-down scans,
no Cartesian products."""

from __future__ import annotations

import pytest

from wagerlens.plans import activity, feeds, market_stats, markets, tags


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    activity.trader_activity, activity.trading_sessions, markets.build_market_info, tags.trader_tag_features,
    market_stats.market_top_wallets, feeds.clean_user_trades,
])
def test_no_python_udfs_or_cartesian_products(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001, capsys):
    feeds.clean_user_trades(spark, sf0001).explain("formatted")
    text = capsys.readouterr().out
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("LessThanOrEqual(page_offset,10000)" in line for line in pushed)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("user_name" in line or "bio" in line for line in schemas)


def test_activity_has_no_single_partition_window(spark, sf0001):
    plan = _plan(activity.trader_activity(spark, sf0001))
    assert "SinglePartition" not in plan
