"""Upkeep of an archive: merge small files, restate outdated estimates, shorten the ledger.

Each job changes only what needs it, so running it again changes nothing.  Changes are prepared apart
and published like loads, so a job that stops half-way is either finished by the next load or has
changed nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally import session
from edgetally.functions.estimates import estimate
from edgetally.functions.time import utc
from edgetally.operators.replace import window_hours
from edgetally.operators.retention import split_runs
from edgetally.plans.ingest import (
    LEDGER_PARTITIONS,
    REWRITTEN,
    Ledger,
    Load,
    LoadRefused,
    latest_runs,
    on_units,
    read_or_empty_archive,
)
from edgetally.schema import ARCHIVE_COLUMNS
from edgetally.sources.archive import PARTITION, folder_columns

ROWS_PER_FILE = 5_000_000
RETENTION_DAYS = 30


def folder_files(archive: DataFrame) -> DataFrame:
    """Per folder of an archive, how many ``files`` and ``rows`` it holds (file footers suffice)."""
    units = folder_columns(archive)
    per_file = archive.groupBy(*units, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*units).agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"))


def _content(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per folder, the number of rows and a sum of their hashes, which no order of rows changes."""
    rows_hash = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return df.groupBy(*folder_columns(df)).agg(F.count(F.lit(1)).alias("rows"), rows_hash.alias("hash"))


def _rewrite(load: Load, folders: DataFrame, change, compared: list[str]) -> int:
    """Prepare and publish ``change`` of the rows in ``folders``; return how many folders there were.

    Raises LoadRefused if ``compared`` columns of any row would not stay as they are.
    """
    archive = read_or_empty_archive(load.spark, load.archive_path)
    units = folder_columns(archive)
    folders = load.keep(folders, "hours")
    # Only names of folders come to the driver, as static partition filters.
    names = [tuple(row) for row in folders.select(*units).collect()]
    if names:
        before = on_units(archive, units, names)
        after = load.keep(change(before).select(*ARCHIVE_COLUMNS, *units), "content", units)
        if not _content(before, compared).exceptAll(_content(after, compared)).isEmpty():
            raise LoadRefused(f"rows would change, nothing rewritten: see {load.stage}")
        load.publish()
    else:
        session.remove_own(load.spark, load.stage)
    return len(names)


def compact_archive(spark: SparkSession, archive_path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Merge the files of every folder that has more of them than its rows need; return how many had.

    What a folder needs follows from its rows alone, which merging keeps, so a compact folder stays as it is.
    """
    load = Load(spark, archive_path)
    needed = F.ceil(F.col("rows") / rows_per_file)
    counts = folder_files(read_or_empty_archive(spark, archive_path))
    loose = counts.filter(F.col("files") > needed).select(*folder_columns(counts), needed.cast("int").alias("files"))
    return _rewrite(load, loose, lambda rows: rows, ARCHIVE_COLUMNS)


def restate_estimates(spark: SparkSession, archive_path: str) -> int:
    """Replace estimates that the current method would not give; return how many folders held any."""
    load = Load(spark, archive_path)
    archive = read_or_empty_archive(spark, archive_path)
    outdated = archive.filter(~F.col("est_requests").eqNullSafe(estimate())).select(*folder_columns(archive)).distinct()
    others = [c for c in ARCHIVE_COLUMNS if c != "est_requests"]
    return _rewrite(load, outdated, lambda rows: rows.withColumn("est_requests", estimate()), others)


def shorten_ledger(
    spark: SparkSession, archive_path: str, now: _dt.datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Forget runs that nothing can revoke any more; return the runs that remain.

    The archive does not change.  Whatever is loaded or revoked later has the same effect as with the
    full ledger: original rows of hours that a forgotten run has replaced are forgotten too, so the next
    load of such an hour notes the rows that stand now.  Answers of forgotten runs that land again are
    ignored.
    """
    load, ledger = Load(spark, archive_path), Ledger(spark, archive_path)
    log = ledger.table("runs")
    columns = ["run_id", "zone", "since", "until", "pulled_at", F.col("applicable").alias("applied")]
    if log is None:
        session.remove_own(spark, load.stage)
        return spark.createDataFrame([], "run_id long, zone string, since timestamp, until timestamp, pulled_at timestamp, applied boolean")
    runs = load.keep(split_runs(latest_runs(log), now, retention_days), "split")
    kept, dropped = runs.filter("kept"), runs.filter("not kept")
    if not dropped.isEmpty():
        known = kept.select("run_id", "zone")
        tables = {name: ledger.table(name).join(known, ["run_id", "zone"], "left_semi") for name in ("pulls", "rows", "runs")}
        hours = lambda windows: window_hours(windows).distinct().select("zone", F.col("ts").alias("hour"))
        if (base := ledger.table("base")) is not None:
            tables["base"] = base.join(hours(dropped.filter("applicable")), ["zone", "hour"], "left_anti")
        if (taken := ledger.table("taken")) is not None:
            tables["taken"] = taken.join(hours(kept.filter("applicable")), ["zone", "hour"], "left_semi")
        last = F.struct(F.lit(utc(now) - _dt.timedelta(days=retention_days)).alias("pulled_at"), F.lit(2**63 - 1).alias("run_id"))
        first = runs.groupBy("zone").agg(F.coalesce(F.min(F.when(F.col("kept"), F.struct("pulled_at", "run_id"))), last).alias("first"))
        tables["horizon"] = first.select("zone", "first.*", F.lit("").alias("load"))
        for name, rows in tables.items():
            load.keep(rows.drop("load").select(*[c for c in ledger.columns(name) if c != "load"]), f"{REWRITTEN}/{name}", LEDGER_PARTITIONS[name])
        load.publish()
        runs = latest_runs(Ledger(spark, archive_path).table("runs"))
        return runs.select(*columns)
    remaining = kept.select(*columns).checkpoint()
    session.remove_own(spark, load.stage)
    return remaining
