"""Rolling raw request lines up to complete hours as they arrive.

Lines arrive in roughly ``received_at`` order but carry their event time
``ts``; a watermark of about four hours on ``ts`` lets late lines still join
their hour, and drops lines later than that (they would have missed the
collector's four-hour re-read window too).  Repeated deliveries of a line are
dropped within the watermark by ``ray_id``.  In append mode an hour is
emitted once the watermark passes its end, so every emitted row is final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgetally import session
from edgetally.functions.estimates import estimate, usable_interval
from edgetally.schema import RAW_SCHEMA

DEFAULT_LATENESS = "4 hours"


def raw_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw request lines as a file stream with their declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def rollup_stream(raw: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Hourly archive rows from a stream of raw lines, final once the watermark passes the hour."""
    lines = (
        raw.select("ray_id", "zone", "ts", "path", "country", "status", "bytes", "sample_interval")
        .withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["ray_id"])
    )
    defaulted = lines.select(
        "zone",
        "ts",
        F.coalesce(F.col("path"), F.lit("")).alias("path"),
        F.coalesce(F.col("country"), F.lit("")).alias("country"),
        F.col("status").cast("short").alias("status"),
        usable_interval("sample_interval").alias("sample_interval"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
    )
    grouped = defaulted.groupBy(F.window("ts", "1 hour").alias("w"), "zone", "path", "country", "status").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("sample_interval").alias("sample_interval"),
        F.sum("bytes").cast("long").alias("bytes"),
    )
    return grouped.select(
        "zone",
        F.col("w.start").alias("ts"),
        "path",
        "country",
        "status",
        "count",
        "sample_interval",
        estimate().alias("est_requests"),
        "bytes",
    )


def start_rollup(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the rollup from ``landing`` into a Parquet sink partitioned by UTC day (append mode)."""
    session.configure(spark)
    out = rollup_stream(raw_stream(spark, landing, max_files_per_trigger), lateness).withColumn("dt", F.to_date("ts"))
    writer = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("dt")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
