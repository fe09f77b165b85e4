"""Upkeep of an archive: compaction, restated estimates, a shortened ledger, drift and live views."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F
from edgetally.operators.drift import archive_drift
from edgetally.plans.views import register_views
from edgetally.sources import archive as A

from conftest import archive


def files(spark, path):
    """Names of the data files of each day."""
    rows = A.read_archive(spark, path).select(F.dayofmonth("dt"), "_metadata.file_name").distinct().collect()
    return {day: {name for d, name in rows if d == day} for day, _ in rows}


def test_live_views_lose_rows_as_time_passes(spark):
    now = dt.datetime.now(dt.timezone.utc)
    leaving = now - dt.timedelta(days=30) + dt.timedelta(seconds=20)
    rows = [(leaving, "/blog/old/", "US", 200, 1, 1.0, 1, 1), (now, "/blog/new/", "US", 200, 1, 1.0, 1, 1)]
    register_views(spark, archive(spark, rows), as_of=None)
    read = lambda: {r.path for r in spark.sql("SELECT path FROM v_top_blog_30d").collect()}
    assert read() == {"/blog/old/", "/blog/new/"}
    time.sleep(max(0.0, 21 - (dt.datetime.now(dt.timezone.utc) - now).total_seconds()))
    assert read() == {"/blog/new/"}
