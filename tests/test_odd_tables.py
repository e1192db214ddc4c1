"""Jobs without reference SQL also run over tables with nulls and repeated rows."""

from __future__ import annotations

import pytest

from wagerlens.plans.handoff import union_collection_batches
from wagerlens.plans.specialists import wallet_category_pnl


@pytest.mark.parametrize("job", [union_collection_batches, wallet_category_pnl])
def test_job_runs_over_odd_tables(spark, odd, job):
    assert job(spark, odd).count() > 0
