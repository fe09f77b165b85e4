"""Shared fixtures: one local Spark session, the test-data folder and small archive builders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

# Collected timestamps are naive local times; pin the test process to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest
from pyspark.sql import SparkSession

from edgetally import session as es
from edgetally.schema import ARCHIVE_SCHEMA, PULLS_SCHEMA

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("edgetally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="edgetally-test-ckpt-"))
    es.configure(s)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch(spark) -> str:
    return es.scratch_dir(spark, "test")


def hours_ago(n: float, as_of: dt.datetime = AS_OF) -> dt.datetime:
    return as_of - dt.timedelta(hours=n)


def archive(spark, rows, zone="z1"):
    """Archive rows from tuples ``(ts, path, country, status, count, interval, est, bytes)``."""
    data = [(zone, *r) for r in rows]
    return spark.createDataFrame(data, ARCHIVE_SCHEMA)


#: A made-up hour: path, country, status, estimated requests.  Bytes are ten times the requests.
MIXED_HOUR = [
    ("/blog/tide-tables/", "NZ", 200, 60),
    ("/blog/tide-tables/", "IS", 304, 12),
    ("/blog/knots/", "NZ", 200, 33),
    ("/tags/sailing/", "IS", 200, 21),
    ("/robots.txt", "KE", 200, 4),
    ("/login.cgi", "KE", 404, 250),
    ("/login.cgi", "NZ", 403, 70),
]


def mixed_hour(ts: dt.datetime):
    """Archive rows of one hour with posts, other pages of the site and scanner noise."""
    return [(ts, path, country, status, n, 1.0, n, 10 * n) for path, country, status, n in MIXED_HOUR]


def pulls_frame(spark, rows):
    """Landed pulls from tuples in ``PULLS_SCHEMA`` order."""
    return spark.createDataFrame(rows, PULLS_SCHEMA)
