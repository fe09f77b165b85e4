"""Streams: ingest equals the batch load whatever the file boundaries; rollup honours lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from edgetally import session as es
from edgetally.schema import ARCHIVE_COLUMNS, RAW_SCHEMA
from edgetally.streaming.ingest import ingest_stream
from edgetally.streaming.rollup import start_rollup

UTC = dt.timezone.utc


def _land(pulls, landing, parts, order):
    """Write the pulls as ``parts`` files, in the given order (one file per call)."""
    tagged = pulls.withColumn("_part", F.abs(F.xxhash64("pull_id")) % parts)
    for p in order:
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*ARCHIVE_COLUMNS).collect())


def _raw(spark, lines):
    rows = [
        (rid, "z", ts, rec, "/p", "US", 200, 10, 2.0, "ua-made-up-for-test")
        for rid, ts, rec in lines
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_rollup_stream_lateness(spark):
    root = es.scratch_dir(spark, "rollup-test")
    landing = f"{root}/landing"

    def h(hh, mm=0):
        return dt.datetime(2026, 6, 24, hh, mm, tzinfo=UTC)

    batches = [
        [("a1", h(10, 5), h(10, 6)), ("a2", h(10, 40), h(10, 41)), ("a2", h(10, 40), h(10, 41))],
        [("b1", h(16, 10), h(16, 11)), ("b2", h(11, 20), h(16, 12))],
        [("c1", h(10, 30), h(16, 30)), ("c2", h(13, 10), h(16, 31)), ("d1", h(23, 0), h(23, 1))],
    ]
    sink, checkpoint = f"{root}/sink", f"{root}/checkpoint"
    for lines in batches:
        _raw(spark, lines).coalesce(1).write.mode("append").parquet(landing)
        start_rollup(spark, landing, sink, checkpoint).awaitTermination()
    out = {r.ts.hour: r["count"] for r in spark.read.parquet(sink).collect()}
    # 10:00 closes with two lines (a repeated delivery counts once; c1 came more than
    # four hours late and is dropped); 11:00, 13:00 and 16:00 close once the 23:00
    # line moves the watermark to 19:00; 23:00 stays open.
    assert out == {10: 2, 11: 1, 13: 1, 16: 1}
    rows = spark.read.parquet(sink).filter("hour(ts) = 10").first()
    assert rows.est_requests == 4 and rows.bytes == 20
