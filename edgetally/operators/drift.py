"""Differences between the stored archive and the landed answers that should stand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.operators.runs import PullBatch, hour_winners
from edgetally.schema import HOUR_KEY, MEASURES


def archive_drift(archive: DataFrame, batch: PullBatch) -> DataFrame:
    """Per zone and hour that differs: the winning run, and its rows missing, extra and changed in the archive.

    Hours that no applicable run covers are not compared.  Both sides are laid on top of each other and
    grouped by key once, which pairs rows up without a join of the two.
    """
    winners = hour_winners(batch.applicable_runs()).select("zone", F.col("ts").alias("hour"), "run_id")
    measures = F.struct(*MEASURES)
    nothing = F.lit(None).cast("struct<count:bigint,sample_interval:double,est_requests:bigint,bytes:bigint>")
    answered = batch.rows.withColumn("hour", F.col("ts")).join(winners, ["zone", "hour", "run_id"], "left_semi")
    answered = answered.select("zone", "hour", "run_id", *HOUR_KEY, measures.alias("answer"), nothing.alias("stored"))
    stored = archive.withColumn("hour", F.date_trunc("hour", "ts")).join(winners, ["zone", "hour"])
    stored = stored.select("zone", "hour", "run_id", *HOUR_KEY, nothing.alias("answer"), measures.alias("stored"))
    pairs = answered.unionByName(stored).groupBy("zone", "hour", "run_id", *HOUR_KEY).agg(F.max("answer").alias("answer"), F.max("stored").alias("stored"))
    found = pairs.groupBy("zone", F.col("hour").alias("ts"), "run_id").agg(
        F.count_if(F.col("stored").isNull()).alias("missing"),
        F.count_if(F.col("answer").isNull()).alias("extra"),
        F.count_if(F.col("answer") != F.col("stored")).alias("changed"),
    )
    return found.filter("missing + extra + changed > 0")
