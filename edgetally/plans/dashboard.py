"""The dashboard's datasets for every period and granularity, in one pass each.

Rather than one scan per (period, granularity), archive rows are first
reduced to one row per zone and hour (or per zone, path/country and hour),
then each reduced row is fanned out to the periods that contain it and
re-aggregated.  The fan-out multiplies only the small pre-aggregate, never
the archive, and all of it stays in built-in expressions.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgetally.functions import time as tm
from edgetally.functions.filters import LEGITIMATE, in_categories, successful
from edgetally.functions.labels import label_posts
from edgetally.functions.rules import CATEGORIES, Rule, classify
from edgetally.operators.topk import top_k
from edgetally.plans.reports import archive_health, share

TOP_K = 15


def _in_period(period: str, as_of: _dt.datetime) -> Column:
    start = tm.period_start(period, as_of)
    return F.lit(True) if start is None else F.col("ts") > F.lit(start)


def _periods_of_row(as_of: _dt.datetime, periods: list[str]) -> Column:
    """The periods a row with ``ts`` falls in, as an array of names."""
    tagged = F.array(*[F.when(_in_period(p, as_of), F.lit(p)) for p in periods])
    return F.filter(tagged, lambda p: p.isNotNull())


def _hourly_split(df: DataFrame, rules: list[Rule] | None) -> DataFrame:
    sums = [
        F.sum(F.when(F.col("category") == c, F.col("est_requests")).otherwise(F.lit(0))).alias(c) for c in CATEGORIES
    ]
    return classify(df, rules).groupBy("zone", "ts").agg(*sums, F.sum("est_requests").alias("total"))


def dashboard_traffic(
    df: DataFrame, as_of: _dt.datetime, pairs: list[tuple[str, str]] = tm.DASHBOARD_PAIRS, rules: list[Rule] | None = None
) -> DataFrame:
    """Traffic series for every (period, granularity) pair, per zone, in one table."""
    for period, granularity in pairs:
        tm.period_start(period, as_of)
        tm.check_granularity(granularity)
    hourly = _hourly_split(df, rules)
    tagged = F.array(
        *[
            F.when(
                _in_period(p, as_of),
                F.struct(F.lit(p).alias("period"), F.lit(g).alias("granularity"), F.unix_millis(tm.bucket(g)).alias("ts_ms")),
            )
            for p, g in pairs
        ]
    )
    fanned = hourly.select("zone", *CATEGORIES, "total", F.explode(F.filter(tagged, lambda x: x.isNotNull())).alias("b"))
    return (
        fanned.groupBy("b.period", "b.granularity", "zone", "b.ts_ms")
        .agg(*[F.sum(c).cast("long").alias(c) for c in CATEGORIES], F.sum("total").cast("long").alias("total"))
        .select("period", "granularity", "zone", "ts_ms", *CATEGORIES, "total")
    )


def dashboard_summary(
    df: DataFrame, as_of: _dt.datetime, periods: list[str] = tm.PERIODS, rules: list[Rule] | None = None
) -> DataFrame:
    """Category requests and shares per zone for each period, in one table."""
    # Periods are nested, so rows sharing a period set pre-aggregate together.
    pre = (
        classify(df, rules)
        .groupBy("zone", "category", _periods_of_row(as_of, periods).alias("periods"))
        .agg(F.sum("est_requests").alias("requests"))
    )
    fanned = pre.select("zone", "category", "requests", F.explode("periods").alias("period"))
    per = fanned.groupBy("period", "zone", "category").agg(F.sum("requests").cast("long").alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("period", "zone"))
    return per.withColumn("pct", share(F.col("requests"), total)).select("period", "zone", "category", "requests", "pct")


def _ranked_by_period(
    rows: DataFrame, key: str, as_of: _dt.datetime, periods: list[str], k: int
) -> DataFrame:
    pre = rows.groupBy("zone", key, _periods_of_row(as_of, periods).alias("periods")).agg(
        F.sum("est_requests").alias("requests")
    )
    fanned = pre.select("zone", key, "requests", F.explode("periods").alias("period"))
    totals = fanned.groupBy("period", "zone", key).agg(F.sum("requests").cast("long").alias("requests"))
    return top_k(totals, ["period", "zone"], [F.desc("requests"), F.asc(key)], k).select(
        "period", "zone", "rank", key, "requests"
    )


def dashboard_top_posts(
    df: DataFrame, as_of: _dt.datetime, periods: list[str] = tm.PERIODS, k: int = TOP_K, rules: list[Rule] | None = None
) -> DataFrame:
    """Top ``k`` blog posts (successful loads) per zone for each period."""
    rows = successful(in_categories(classify(df, rules), "blog"))
    return _ranked_by_period(rows, "path", as_of, periods, k)


def dashboard_countries(
    df: DataFrame, as_of: _dt.datetime, periods: list[str] = tm.PERIODS, k: int = TOP_K, rules: list[Rule] | None = None
) -> DataFrame:
    """Top ``k`` countries of legitimate successful traffic per zone for each period."""
    rows = successful(in_categories(classify(df, rules), *LEGITIMATE))
    return _ranked_by_period(rows, "country", as_of, periods, k)


REGION_CHUNK = 1000


def country_map(totals: DataFrame, zones: DataFrame, regions: DataFrame) -> DataFrame:
    """Every map region for every zone, with the zone's country total where the lower-cased code matches.

    ``totals`` has ``zone, country, requests``.  The region dimension is a
    fixed map; its rows are attached to each zone as literal arrays of at most
    ``REGION_CHUNK`` regions (one small fan-out per zone, no join on a
    constant key), and the totals are then joined on (zone, region_key).
    """
    region_rows = regions.select("region_key", "label").orderBy("region_key").collect()
    parts = []
    for start in range(0, len(region_rows), REGION_CHUNK):
        chunk = region_rows[start : start + REGION_CHUNK]
        arr = F.array(
            *[F.struct(F.lit(r["region_key"]).alias("region_key"), F.lit(r["label"]).alias("label")) for r in chunk]
        )
        parts.append(zones.select("zone", F.explode(arr).alias("r")).select("zone", "r.region_key", "r.label"))
    if not parts:
        return zones.select("zone").limit(0).select(
            "zone", F.lit(None).cast("string").alias("region_key"), F.lit(None).cast("string").alias("label"),
            F.lit(None).cast("long").alias("requests"),
        )
    grid = parts[0]
    for p in parts[1:]:
        grid = grid.unionByName(p)
    keyed = totals.select("zone", F.lower(F.col("country")).alias("region_key"), "requests")
    keyed = keyed.groupBy("zone", "region_key").agg(F.sum("requests").cast("long").alias("requests"))
    return grid.join(keyed, ["zone", "region_key"], "left").select("zone", "region_key", "label", "requests")


def read_export(spark, written: dict[str, tuple[str, object]]) -> dict[str, DataFrame]:
    """Read exported datasets back with the schemas they were written with (no inference)."""
    return {name: spark.read.schema(schema).json(path) for name, (path, schema) in written.items()}


def export_dashboard(
    df: DataFrame, out: str, as_of: _dt.datetime, origin: str | None = None, rules: list[Rule] | None = None
) -> dict[str, tuple[str, object]]:
    """Write the dashboard datasets as JSON lines below ``out`` and return their folders.

    ``summary``, ``posts`` and ``countries`` are partitioned by period and
    ``traffic`` by period and granularity, for every pair the dashboard
    offers; ``health`` holds the archive extent.  Nulls are written as JSON
    nulls so every record has every field.  Returns, per dataset, its folder
    and schema (data columns first, then the partition columns).
    """
    base = df.persist()
    try:
        posts = dashboard_top_posts(base, as_of, rules=rules)
        posts = label_posts(posts) if origin is None else label_posts(posts, origin)
        datasets = {
            "summary": (dashboard_summary(base, as_of, rules=rules), ["period"]),
            "traffic": (dashboard_traffic(base, as_of, rules=rules), ["period", "granularity"]),
            "posts": (posts, ["period"]),
            "countries": (dashboard_countries(base, as_of, rules=rules), ["period"]),
            "health": (archive_health(base), []),
        }
        written = {}
        for name, (frame, parts) in datasets.items():
            target = os.path.join(out, name)
            # The datasets are small aggregates: one file per period (and granularity).
            clustered = frame.repartition(*parts) if parts else frame.coalesce(1)
            writer = clustered.write.mode("errorifexists").option("ignoreNullFields", "false")
            if parts:
                writer = writer.partitionBy(*parts)
            writer.json(target)
            data_fields = [f for f in frame.schema.fields if f.name not in parts]
            part_fields = [frame.schema[p] for p in parts]
            written[name] = (target, T.StructType(data_fields + part_fields))
        return written
    finally:
        base.unpersist()
