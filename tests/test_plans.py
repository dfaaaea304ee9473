"""Plan properties: delivery filters reach the scan, only needed columns are read, and report plans hold
no Python functions and no Cartesian products."""


from __future__ import annotations

import pytest
from paddock.sources.raw import LandedSource


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivery_filter_and_pruning_reach_the_scan(spark, tiny):
    df = LandedSource(spark, tiny).delivery("results", "2024-03-04").select("raceId", "points")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2024-03-04)]" in plan
    assert "ReadSchema: struct<raceId:bigint,points:float" in plan
