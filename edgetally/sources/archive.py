"""The archive: hourly traffic rows stored as Parquet, partitioned by UTC day.

``read_archive`` scans it read-only with the declared schema.  A partitioned
archive also yields its ``dt`` partition column, which the period and window
filters bound so that Spark prunes whole day folders.  ``write_archive`` and
``snapshot`` are the sinks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgetally.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA

PARTITION = "dt"
HOUR_PARTITION = "hour"

ARCHIVE_WITH_DAY = T.StructType(ARCHIVE_SCHEMA.fields + [T.StructField(PARTITION, T.DateType())])
ARCHIVE_WITH_HOUR = T.StructType(ARCHIVE_WITH_DAY.fields + [T.StructField(HOUR_PARTITION, T.IntegerType())])


def folder_columns(df: DataFrame) -> list[str]:
    """The partition columns of an archive read: ``dt``, plus ``hour`` for the hourly layout."""
    return [c for c in (PARTITION, HOUR_PARTITION) if c in df.columns]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Scan the archive at ``path`` with its declared schema.

    A missing path is an error (Spark raises ``PATH_NOT_FOUND``), never an empty
    result.  When the archive is partitioned by day the ``dt`` column is kept
    so that time filters can prune folders.
    """
    df = spark.read.schema(ARCHIVE_WITH_DAY).parquet(path)
    # A single unpartitioned file has no day folders: ``dt`` reads as null then.
    if _is_partitioned(df):
        return df
    return df.select(*ARCHIVE_COLUMNS)


def _is_partitioned(df: DataFrame) -> bool:
    for name in df.inputFiles()[:1]:
        return f"/{PARTITION}=" in name
    return True


def archive_rows(df: DataFrame) -> DataFrame:
    """Only the declared archive columns, in their declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ARCHIVE_SCHEMA.fields])


def with_day(df: DataFrame) -> DataFrame:
    """Add the ``dt`` partition column, the UTC date of ``ts``."""
    return df.withColumn(PARTITION, F.to_date("ts"))


def with_folders(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add the partition columns of a layout: ``dt`` and, for the hourly layout, ``hour``."""
    out = with_day(df)
    if HOUR_PARTITION in columns:
        out = out.withColumn(HOUR_PARTITION, F.hour("ts"))
    return out


def _clustered(df: DataFrame) -> DataFrame:
    # Range-partition on (day, zone, hour): a busy day or zone is split over
    # many tasks and files instead of landing in one, and every file covers a
    # narrow (zone, ts) range, so its min/max statistics prune well.
    return df.repartitionByRange(PARTITION, "zone", "ts").sortWithinPartitions(PARTITION, "zone", "ts")


def write_archive(df: DataFrame, path: str, mode: str = "overwrite", hourly: bool = False) -> None:
    """Write archive rows partitioned by UTC day (and by hour within the day when ``hourly``).

    With ``partitionOverwriteMode=dynamic`` (set by ``session.configure``) an
    overwrite replaces only the folders present in ``df``.  The hourly layout
    suits large archives: a load then rewrites only the hours it replaces,
    not whole days.
    """
    columns = [PARTITION, HOUR_PARTITION] if hourly else [PARTITION]
    (
        _clustered(with_folders(archive_rows(df), columns))
        .write.mode(mode)
        .partitionBy(*columns)
        .parquet(path)
    )


def snapshot(df: DataFrame, root: str, at: _dt.datetime) -> str:
    """Back up archive rows into a new folder named by the snapshot time.

    The folder is ``root/snapshot=YYYYMMDDTHHMMSSZ``, partitioned by ``dt``;
    writing refuses to touch an existing snapshot.  Returns the folder.
    """
    stamp = at.astimezone(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    target = f"{root.rstrip('/')}/snapshot={stamp}"
    (
        _clustered(with_day(archive_rows(df)))
        .write.mode("errorifexists")
        .partitionBy(PARTITION)
        .parquet(target)
    )
    return target
