"""Physical plans of the reports: pruning, partial top-k, partial aggregation, no Python."""

from __future__ import annotations

import os

from edgetally.plans import dashboard as D
from edgetally.plans import reports as REP
from edgetally.sources.archive import read_archive

from conftest import AS_OF


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _archive(spark, sf001):
    return read_archive(spark, os.path.join(sf001, "requests_hourly.parquet"))


def test_top_k_limits_before_the_shuffle(spark, sf001):
    df = REP.top_posts(_archive(spark, sf001), "quarter", 15, AS_OF)
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_stay_in_the_jvm(spark, sf001):
    df = _archive(spark, sf001)
    frames = [
        REP.category_summary(df, "all", AS_OF),
        REP.traffic_series(df, "week", "day", AS_OF),
        REP.top_spam(df, 30, 50, AS_OF),
        D.dashboard_traffic(df, AS_OF),
        REP.approx_hourly_percentiles(df),
    ]
    for frame in frames:
        plan = _plan(frame)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    plan = _plan(REP.category_hourly(_archive(spark, sf001)))
    assert "partial_sum" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = REP.top_countries(_archive(spark, sf001), "quarter", 15, AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "sample_interval" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters" in plan and "ts" in plan.split("PushedFilters")[1][:120]
