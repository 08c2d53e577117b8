"""Physical plans of native jobs: no Python evaluation, no Cartesian products,
filters and column pruning reaching the scan."""

from __future__ import annotations

import pytest

from castdesk.operators import episodes as eps_ops
from castdesk.plans import episodes, staged, transcripts
from castdesk.sources.tables import Tables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_is_pushed_to_the_scan(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = _plan(eps_ops.recent_pending(t.podcasts, t.articles))
    scan = [line for line in plan.splitlines() if "podcasts.parquet" in line][0]
    assert "GreaterThan(date,2024-02-16)" in scan
    assert "ReadSchema: struct<podcast:string,program:string,date:date>" in scan


def test_late_segments_of_a_long_episode_spread_over_tasks(spark):
    plan = _plan(transcripts.segments_after_processing(spark, data_dir("sf0.001")))
    join = next(line for line in plan.splitlines() if "Join" in line)
    assert "_part" in join
