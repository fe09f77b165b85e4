"""The fallback dataset: unsampled hourly totals with country and status breakdowns.

Each ok fallback pull lists hourly groups; an hour restated by several pulls
takes the group of the pull with the greatest ``(pulled_at, pull_id)``.  The
country and status breakdowns are expanded one at a time: exploding both
would multiply counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.operators.responses import HOUR_FORMAT, parse_pulls, whole_number
from edgetally.operators.topk import top_k
from edgetally.schema import FALLBACK


def fallback_groups(pulls: DataFrame) -> DataFrame:
    """The winning fallback group per zone and hour (newest pull wins)."""
    groups = (
        parse_pulls(pulls.filter(F.col("dataset") == FALLBACK))
        .filter(F.col("fallback").isNotNull())
        .select("pull_id", "zone", "pulled_at", F.explode("fallback").alias("g"))
        .select(
            "zone",
            F.try_to_timestamp(F.col("g.dimensions.datetime"), F.lit(HOUR_FORMAT)).alias("ts"),
            F.struct("pulled_at", "pull_id").alias("_rank"),
            F.struct(
                F.col("pull_id"),
                whole_number("g.sum.requests").alias("requests"),
                whole_number("g.sum.bytes").alias("bytes"),
                F.col("g.sum.countryMap").alias("countries"),
                F.col("g.sum.responseStatusMap").alias("statuses"),
            ).alias("_g"),
        )
    )
    return (
        groups.groupBy("zone", "ts")
        .agg(F.max_by("_g", "_rank").alias("g"))
        .select("zone", "ts", "g.pull_id", "g.requests", "g.bytes", "g.countries", "g.statuses")
    )


def hourly_totals(pulls: DataFrame) -> DataFrame:
    """Hourly request and byte totals per zone from the fallback dataset, newest pull winning each hour."""
    return fallback_groups(pulls).select(
        "zone", "ts", "requests", "bytes", "pull_id"
    )


def hourly_totals_by_country(pulls: DataFrame) -> DataFrame:
    """Hourly requests per zone and country from the winning group's country map (``''`` for unknown)."""
    return (
        fallback_groups(pulls)
        .select("zone", "ts", F.explode("countries").alias("c"))
        .groupBy("zone", "ts", F.coalesce(F.col("c.clientCountryName"), F.lit("")).alias("country"))
        .agg(F.sum(whole_number("c.requests")).cast("long").alias("requests"))
    )


def hourly_totals_by_status(pulls: DataFrame) -> DataFrame:
    """Hourly requests per zone and edge status from the winning group's status map."""
    return (
        fallback_groups(pulls)
        .select("zone", "ts", F.explode("statuses").alias("s"))
        .groupBy("zone", "ts", whole_number("s.edgeResponseStatus").try_cast("int").alias("status"))
        .agg(F.sum(whole_number("s.requests")).cast("long").alias("requests"))
    )


def latest_hours(totals: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` newest hours of hourly totals per zone, ranked 1 (newest) to ``k``."""
    return top_k(totals, ["zone"], [F.desc("ts")], k).select("zone", "rank", "ts", "requests", "bytes")


def reconcile_fallback(totals: DataFrame, archive: DataFrame) -> DataFrame:
    """Unsampled fallback totals beside the archive's sampled estimates, per zone and hour present in both."""
    keys = ["zone", "ts"]
    wanted = totals.select("zone", "ts", F.col("requests").alias("fallback_requests"))
    if "dt" in archive.columns:
        # Joining on the day as well lets dynamic partition pruning skip every
        # archive day the fallback totals (a few recent weeks) do not cover.
        keys = ["zone", "dt", "ts"]
        wanted = wanted.withColumn("dt", F.to_date("ts"))
    hourly = archive.groupBy(*keys).agg(F.sum("est_requests").cast("long").alias("archive_requests"))
    joined = wanted.join(hourly, keys, "inner")
    return joined.select(
        "zone",
        "ts",
        "fallback_requests",
        "archive_requests",
        (F.col("archive_requests") - F.col("fallback_requests")).alias("diff"),
        F.try_divide(F.col("archive_requests").cast("double"), F.col("fallback_requests").cast("double")).alias(
            "ratio"
        ),
    )


def gapless_traffic(archive: DataFrame, totals: DataFrame) -> DataFrame:
    """Requests and bytes of every hour from a zone's first to its last archive row, and their ``source``.

    Archive totals come first, then those of the fallback dataset; an hour that neither has is null.
    Totals are never mixed.  Hours are laid out per zone and day, so that no task gets a whole history.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    stored = archive.groupBy("zone", F.date_trunc("hour", "ts").alias("ts")).agg(
        F.sum("est_requests").cast("long").alias("requests"), F.sum("bytes").cast("long").alias("bytes")
    )
    spans = stored.groupBy("zone").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    days = spans.select("zone", "first", "last", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"))
    start, end = F.greatest("first", F.col("day").cast("timestamp")), F.least("last", F.col("day").cast("timestamp") + 23 * hour)
    hours = days.select("zone", F.explode(F.sequence(start, end, hour)).alias("ts"))
    sources = [("archive", stored), ("fallback", totals.select("zone", "ts", "requests", "bytes"))]
    filled = hours
    for name, rows in sources:
        filled = filled.join(rows.select("zone", "ts", F.struct("requests", "bytes", F.lit(name).alias("source")).alias(name)), ["zone", "ts"], "left")
    best = F.coalesce(*[F.col(name) for name, _ in sources])
    return filled.select("zone", "ts", best.requests.alias("requests"), best.bytes.alias("bytes"), F.coalesce(best.source, F.lit("none")).alias("source"))
