"""Data-quality checks: stored constraints, duplicate keys in a batch, and sampling audits.

Each check returns a DataFrame of findings; an empty result means clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions.estimates import estimate
from edgetally.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, HOUR_KEY, KEY

VIOLATION_COLUMNS = ["kind", "column", "zone", "ts", "path", "country", "status", "rows"]


def archive_violations(df: DataFrame) -> DataFrame:
    """Rows breaking the archive's constraints: duplicate keys and columns holding nulls.

    ``duplicate_key``: one row per key occurring more than once, ``rows`` =
    occurrences.  ``null_value``: one row per column with nulls, ``rows`` =
    their number.  Keys compare exactly.
    """
    dups = (
        df.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(
            F.lit("duplicate_key").alias("kind"),
            F.lit(None).cast("string").alias("column"),
            *KEY,
            "rows",
        )
    )
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ARCHIVE_COLUMNS])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("rows")) for c in ARCHIVE_COLUMNS])
        ).alias("n")
    ).select("n.column", "n.rows")
    types = {f.name: f.dataType for f in ARCHIVE_SCHEMA.fields}
    nulls = stacked.filter(F.col("rows") > 0).select(
        F.lit("null_value").alias("kind"),
        "column",
        *[F.lit(None).cast(types[c]).alias(c) for c in KEY],
        F.col("rows").cast("long").alias("rows"),
    )
    return dups.unionByName(nulls).select(*VIOLATION_COLUMNS)


def duplicate_keys(batch: DataFrame, scope: list[str]) -> DataFrame:
    """Keys ``(ts, path, country, status)`` that occur more than once within each ``scope`` group."""
    return (
        batch.groupBy(*scope, *HOUR_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def constraint_violations(normalized: DataFrame) -> DataFrame:
    """Per run, normalized rows that share an hour, path, country and status key.

    A run is one batch; runs are not compared with each other.  Any run listed
    here must not be loaded.
    """
    return duplicate_keys(normalized, ["run_id", "zone"]).select(
        "run_id", "zone", *HOUR_KEY, F.col("rows").cast("long").alias("rows")
    )


def null_keys(batch: DataFrame) -> DataFrame:
    """Batch rows with a null in any archive column (they would fail a load)."""
    cond = None
    for c in ARCHIVE_COLUMNS:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return batch.filter(cond)


def estimate_requests(df: DataFrame) -> DataFrame:
    """Per archive row: key, count, interval and the half-to-even estimate recomputed."""
    return df.select(*KEY, "count", "sample_interval", estimate().alias("est_requests"))


def sampling_audit(df: DataFrame) -> DataFrame:
    """Per zone and UTC day: how much was sampled and how stored estimates compare with recomputed ones."""
    recomputed = estimate()
    return df.groupBy("zone", F.to_date("ts").alias("d")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sample_interval") > 1).alias("sampled_rows"),
        F.sum("count").cast("long").alias("count"),
        F.sum("est_requests").cast("long").alias("est_requests"),
        F.sum(recomputed).cast("long").alias("recomputed"),
        F.count_if(~F.col("est_requests").eqNullSafe(recomputed)).alias("mismatched_rows"),
        F.max("sample_interval").alias("max_interval"),
    )
