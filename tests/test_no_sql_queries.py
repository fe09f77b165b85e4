"""Queries without reference SQL, checked against exact or brute-force versions and round trips."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from edgetally import jobs
from edgetally import session as es
from edgetally.functions.rules import classify
from edgetally.plans import dashboard as D
from edgetally.plans import reports as REP
from edgetally.plans.views import register_views
from edgetally.sources.archive import read_archive

from conftest import AS_OF


def _archive(spark, sf001):
    return read_archive(spark, os.path.join(sf001, "requests_hourly.parquet"))


def test_approx_distinct_within_five_percent(spark, sf001):
    df = _archive(spark, sf001)
    approx = REP.approx_distinct_spam_paths(df)
    exact = (
        classify(df).filter("category = 'spam'").groupBy("zone", F.to_date("ts").alias("d"))
        .agg(F.count_distinct("path").alias("exact"))
    )
    rows = approx.join(exact, ["zone", "d"], "full").collect()
    assert rows and all(r.paths is not None and r.exact is not None for r in rows)
    assert all(abs(r.paths - r.exact) <= 0.05 * r.exact for r in rows)


def test_approx_percentiles_rank_bound(spark, sf001):
    df = _archive(spark, sf001)
    approx = {r.zone: r for r in REP.approx_hourly_percentiles(df).collect()}
    hourly = df.groupBy("zone", "ts").agg(F.sum("est_requests").alias("t")).collect()
    by_zone = {}
    for r in hourly:
        by_zone.setdefault(r.zone, []).append(r.t)
    for zone, totals in by_zone.items():
        totals.sort()
        n = len(totals)
        a = approx[zone]
        assert a.hours == n
        for q, v in [(0.5, a.p50), (0.9, a.p90), (0.99, a.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(totals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_export_round_trip(spark, sf001):
    df = _archive(spark, sf001)
    out = es.scratch_dir(spark, "export-test")
    written = D.read_export(spark, D.export_dashboard(df, out, AS_OF))
    summary = written["summary"].select("period", "zone", "category", "requests", "pct")
    expected = D.dashboard_summary(df, AS_OF)
    assert summary.count() == expected.count()
    got = {(r.period, r.zone, r.category): (r.requests, r.pct) for r in summary.collect()}
    want = {(r.period, r.zone, r.category): (r.requests, r.pct) for r in expected.collect()}
    assert got == want
    traffic = written["traffic"]
    assert traffic.select("period", "granularity").distinct().count() == 13
    health = written["health"].collect()
    assert [h.rows for h in health] == [r.rows for r in REP.archive_health(df).collect()]


def test_views_equal_python_reports(spark, sf001):
    df = _archive(spark, sf001)
    register_views(spark, df, AS_OF)
    split = spark.sql("SELECT * FROM v_daily_split")
    assert split.exceptAll(REP.daily_split(df)).count() == 0
    top = spark.sql("SELECT zone, path, requests FROM v_top_blog_30d")
    assert top.exceptAll(REP.top_blog_days(df, 30, 50, AS_OF).select("zone", "path", "requests")).count() == 0
    assert spark.sql("SELECT COUNT(*) AS n FROM v_classified").first().n == df.count()


def test_registered_views_job(spark, sf001):
    rows = {r.view: r.rows for r in jobs.register_views(spark, sf001).collect()}
    assert rows["requests_hourly"] == rows["v_classified"] > 0
