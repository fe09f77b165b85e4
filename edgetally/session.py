"""Session settings the engine relies on, and the shared scratch folder.

All times in the archive are UTC, so every entry point pins the session time
zone.  Jobs that must cut lineage or stage files write below the folder the
cluster names in ``spark.checkpoint.dir``; only when that is unset (local
runs and tests) do we create one of our own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet min/max statistics on ``ts`` are only written for INT64 timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Replace only the day partitions a write carries.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_DEFAULT = "10000"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs (UTC, AQE, dynamic overwrite)."""
    for key, value in _SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    # Listing a day-partitioned archive starts one task per folder by default;
    # a few tasks per core lists as fast with far less scheduling overhead.
    if spark.conf.get(_LISTING_PARALLELISM, _LISTING_DEFAULT) == _LISTING_DEFAULT:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(_LISTING_PARALLELISM, str(min(int(_LISTING_DEFAULT), max(8, 4 * cores))))
    return spark


_FINE = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    # Rows are sorted or grouped before a shuffle, too.
    "spark.sql.files.maxPartitionBytes": "16m",
}


@contextmanager
def fine_tasks(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside read small pieces and start shuffles with many partitions, which Spark merges by size.

    So the memory of a task doesn't grow with the tables, whatever ``spark.sql.shuffle.partitions`` says.
    """
    before = {key: spark.conf.get(key, None) for key in _FINE}
    try:
        for key, value in _FINE.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="edgetally-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller itself has made in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
