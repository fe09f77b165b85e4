"""Reports over classified archive rows.

Every function takes archive rows (optionally with the ``dt`` partition
column, which time filters bound for pruning) and returns a small aggregate.
Categories come from the ordered path rules at query time.  Aggregations are
keyed by zone *and* a finer column (hour, day, path, country) so a zone with
most of the traffic is still spread over many tasks; only tiny per-zone
results (three categories, one summary row) are ever grouped by zone alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions import time as tm
from edgetally.functions.filters import LEGITIMATE, in_categories, successful
from edgetally.functions.rules import CATEGORIES, DEFAULT_CATEGORY, Rule, classify, winning_rule
from edgetally.operators.topk import top_k


def _sum_of(category: str) -> Column:
    return F.sum(F.when(F.col("category") == category, F.col("est_requests")).otherwise(F.lit(0))).cast("long")


def share(requests: Column, total: Column) -> Column:
    """Percent of a total to one decimal (half away from zero); null when the total is 0."""
    return F.round(F.try_divide(F.lit(100.0) * requests.cast("double"), total.cast("double")), 1)


def share_of_total(df: DataFrame, column: str, by: list[str] | None = None, name: str = "pct") -> DataFrame:
    """Add ``name``: each row's percent of the total of ``column`` within ``by`` (one decimal).

    Applied after aggregation, so the window holds one row per group, not raw rows.
    """
    total = F.sum(column).over(Window.partitionBy(*(by or [])))
    return df.withColumn(name, share(F.col(column), total))


def category_hourly(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Requests and bytes per zone, hour and category over all statuses and all time."""
    return (
        classify(df, rules)
        .groupBy("zone", "ts", "category")
        .agg(F.sum("est_requests").cast("long").alias("requests"), F.sum("bytes").cast("long").alias("bytes"))
    )


def split_by_category(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Blog, site and spam requests side by side per key, with their total (one pass, no pivot)."""
    return df.groupBy(*keys).agg(
        *[_sum_of(c).alias(c) for c in CATEGORIES],
        F.sum("est_requests").cast("long").alias("total"),
    )


def daily_split(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per zone and UTC day: blog, site and spam requests and their total, by day."""
    return split_by_category(classify(df, rules), ["zone", tm.bucket("day").alias("d")]).orderBy("zone", "d")


def traffic_series(
    df: DataFrame, period: str, granularity: str, as_of: _dt.datetime, rules: list[Rule] | None = None
) -> DataFrame:
    """Traffic per zone and UTC bucket within a trailing period, split by category.

    Buckets without rows are omitted; the first may be partial.  ``ts_ms`` is
    the bucket start in epoch milliseconds.
    """
    rows = classify(tm.in_period(df, period, as_of), rules)
    keys = ["zone", F.unix_millis(tm.bucket(granularity)).alias("ts_ms")]
    return split_by_category(rows, keys).orderBy("zone", "ts_ms")


def category_totals(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Requests per zone and category, with each category's share of the zone total."""
    per_category = (
        classify(df, rules).groupBy("zone", "category").agg(F.sum("est_requests").cast("long").alias("requests"))
    )
    return share_of_total(per_category, "requests", ["zone"])


def category_summary(
    df: DataFrame, period: str = "all", as_of: _dt.datetime | None = None, rules: list[Rule] | None = None
) -> DataFrame:
    """Requests and percentage share per category and zone within a trailing period, largest first."""
    rows = df if period == "all" else tm.in_period(df, period, as_of)
    return category_totals(rows, rules).orderBy("zone", F.desc("requests"), "category")


def window_summary(
    df: DataFrame, since: _dt.datetime, until: _dt.datetime, rules: list[Rule] | None = None
) -> DataFrame:
    """Category requests and shares per zone for the absolute window ``since ≤ ts < until``."""
    return category_totals(tm.in_window(df, since, until), rules).orderBy("zone", F.desc("requests"), "category")


def headline_kpis(df: DataFrame, as_of: _dt.datetime, period: str = "week", rules: list[Rule] | None = None) -> DataFrame:
    """Blog requests, site requests and spam share per zone for a trailing period (0 when absent)."""
    zones = df.select("zone").distinct()
    summary = category_totals(tm.in_period(df, period, as_of), rules)
    wide = summary.groupBy("zone").agg(
        F.max(F.when(F.col("category") == "blog", F.col("requests"))).alias("blog_requests"),
        F.max(F.when(F.col("category") == "site", F.col("requests"))).alias("site_requests"),
        F.max(F.when(F.col("category") == "spam", F.col("pct"))).alias("spam_pct"),
    )
    return zones.join(wide, "zone", "left").select(
        "zone",
        F.coalesce("blog_requests", F.lit(0)).cast("long").alias("blog_requests"),
        F.coalesce("site_requests", F.lit(0)).cast("long").alias("site_requests"),
        F.coalesce("spam_pct", F.lit(0.0)).cast("double").alias("spam_pct"),
    )


def archive_health(df: DataFrame) -> DataFrame:
    """Archive extent per zone: rows, oldest and newest hour, and the newest hour in epoch seconds."""
    return df.groupBy("zone").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("since"),
        F.max("ts").alias("until"),
        F.unix_seconds(F.max("ts")).alias("until_ts"),
    )


def freshness(df: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Collector freshness per zone from the age of the newest hour bucket's start.

    ``ok`` under 3 hours, ``warn`` under 12, otherwise ``dead``; the label uses
    the largest positive whole unit (``Nd ago``, ``Nh ago``, ``Nm ago``) or ``just now``.
    """
    newest = df.groupBy("zone").agg(F.max("ts").alias("newest"))
    age_us = F.unix_micros(F.lit(tm.utc(as_of))) - F.unix_micros(F.col("newest"))
    minutes = F.floor(age_us / F.lit(60_000_000.0)).cast("long")
    out = newest.withColumn("age_minutes", minutes)
    hours = F.floor(F.col("age_minutes") / F.lit(60.0)).cast("long")
    days = F.floor(hours / F.lit(24.0)).cast("long")
    return out.select(
        "zone",
        "newest",
        "age_minutes",
        F.when(hours < 3, "ok").when(hours < 12, "warn").otherwise("dead").alias("status"),
        F.when(days > 0, F.format_string("%dd ago", days))
        .when(hours > 0, F.format_string("%dh ago", hours))
        .when(F.col("age_minutes") > 0, F.format_string("%dm ago", F.col("age_minutes")))
        .otherwise(F.lit("just now"))
        .alias("age_label"),
    )


def zone_overview(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One line per zone: rows, requests, bytes, requests per category, spam share and span."""
    return (
        classify(df, rules)
        .groupBy("zone")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("est_requests").cast("long").alias("requests"),
            F.sum("bytes").cast("long").alias("bytes"),
            *[_sum_of(c).alias(c) for c in CATEGORIES],
            F.min("ts").alias("since"),
            F.max("ts").alias("until"),
        )
        .withColumn("spam_pct", share(F.col("spam"), F.col("requests")))
        .select("zone", "rows", "requests", "bytes", *CATEGORIES, "spam_pct", "since", "until")
    )


def top_posts(
    df: DataFrame, period: str, k: int | None, as_of: _dt.datetime, rules: list[Rule] | None = None
) -> DataFrame:
    """Most-read blog posts per zone in a trailing period, successful loads only; ties by path."""
    rows = successful(in_categories(classify(tm.in_period(df, period, as_of), rules), "blog"))
    totals = rows.groupBy("zone", "path").agg(F.sum("est_requests").cast("long").alias("requests"))
    return top_k(totals, ["zone"], [F.desc("requests"), F.asc("path")], k).select("zone", "rank", "path", "requests")


def country_totals(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Requests of legitimate (blog and site) successful loads per zone and country."""
    rows = successful(in_categories(classify(df, rules), *LEGITIMATE))
    return rows.groupBy("zone", "country").agg(F.sum("est_requests").cast("long").alias("requests"))


def top_countries(
    df: DataFrame, period: str, k: int | None, as_of: _dt.datetime, rules: list[Rule] | None = None
) -> DataFrame:
    """Countries of legitimate successful traffic per zone in a trailing period; ``''`` is a group."""
    totals = country_totals(tm.in_period(df, period, as_of), rules)
    return top_k(totals, ["zone"], [F.desc("requests"), F.asc("country")], k).select(
        "zone", "rank", "country", "requests"
    )


def country_days(df: DataFrame, days: int, as_of: _dt.datetime | None, rules: list[Rule] | None = None) -> DataFrame:
    """Legitimate successful traffic per country and zone over the last ``days`` days, no limit."""
    return country_totals(tm.trailing_days(df, days, as_of), rules).orderBy(
        "zone", F.desc("requests"), "country"
    )


def top_blog_days(df: DataFrame, days: int, k: int, as_of: _dt.datetime | None, rules: list[Rule] | None = None) -> DataFrame:
    """Most-read posts per zone over the last ``days`` days (successful loads), top ``k``."""
    rows = successful(in_categories(classify(tm.trailing_days(df, days, as_of), rules), "blog"))
    totals = rows.groupBy("zone", "path").agg(F.sum("est_requests").cast("long").alias("requests"))
    return top_k(totals, ["zone"], [F.desc("requests"), F.asc("path")], k).select("zone", "rank", "path", "requests")


def top_spam(df: DataFrame, days: int, k: int, as_of: _dt.datetime | None, rules: list[Rule] | None = None) -> DataFrame:
    """Scanner targets per zone: spam (path, status) pairs by requests over the last ``days`` days, any status."""
    rows = in_categories(classify(tm.trailing_days(df, days, as_of), rules), "spam")
    totals = rows.groupBy("zone", "path", "status").agg(F.sum("est_requests").cast("long").alias("requests"))
    return top_k(totals, ["zone"], [F.desc("requests"), F.asc("path"), F.asc("status")], k).select(
        "zone", "rank", "path", "status", "requests"
    )


def new_spam_paths(df: DataFrame, as_of: _dt.datetime, days: int = 1, rules: list[Rule] | None = None) -> DataFrame:
    """Spam paths per zone seen in the last ``days`` days and never before.

    The recent rows are aggregated first (pruned to the last days); history is
    only probed for those recent keys with a semi-join, then subtracted.
    """
    cutoff = tm.utc(as_of) - _dt.timedelta(days=days)
    spam = in_categories(classify(df, rules), "spam")
    recent = (
        tm.after(spam, cutoff)
        .groupBy("zone", "path")
        .agg(
            F.min("ts").alias("first_seen"),
            F.sum("est_requests").cast("long").alias("requests"),
            F.count_distinct("status").alias("statuses"),
        )
    )
    older = spam.filter(F.col("ts") <= F.lit(cutoff)).select("zone", "path")
    if "dt" in spam.columns:
        older = spam.filter((F.col("ts") <= F.lit(cutoff)) & (F.col("dt") <= F.lit(cutoff.date()))).select(
            "zone", "path"
        )
    seen_before = older.join(recent.select("zone", "path"), ["zone", "path"], "left_semi").distinct()
    return recent.join(seen_before, ["zone", "path"], "left_anti").select(
        "zone", "path", "first_seen", "requests", F.col("statuses").cast("long").alias("statuses")
    )


EXACT_BELOW = 1000


def approx_distinct_spam_paths(
    df: DataFrame, rsd: float = 0.01, exact_below: int = EXACT_BELOW, rules: list[Rule] | None = None
) -> DataFrame:
    """Approximate distinct spam paths per zone and UTC day.

    A HyperLogLog++ sketch (``rsd`` relative error) is built per group with
    partial aggregation.  For tiny sets a collision of one register is already
    several percent, so groups estimated below ``exact_below`` are counted
    exactly; they hold few distinct paths by definition, and only their rows
    (selected by a semi-join, which adaptive execution broadcasts or splits
    when skewed) take part in that second, exact pass.
    """
    spam = in_categories(classify(df, rules), "spam").select("zone", F.to_date("ts").alias("d"), "path")
    sketch = spam.groupBy("zone", "d").agg(F.approx_count_distinct("path", rsd).alias("approx"))
    small = sketch.filter(F.col("approx") < exact_below).select("zone", "d")
    exact = (
        spam.join(small, ["zone", "d"], "left_semi")
        .distinct()
        .groupBy("zone", "d")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return sketch.join(exact, ["zone", "d"], "left").select(
        "zone", "d", F.coalesce(F.col("exact"), F.col("approx")).cast("double").alias("paths")
    )


def approx_hourly_percentiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly request totals per zone.

    Hourly totals are exact; the percentiles come from a mergeable quantile
    sketch (relative rank error ``1/accuracy``) built partially per task.
    """
    hourly = df.groupBy("zone", "ts").agg(F.sum("est_requests").cast("long").alias("total"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (
        hourly.groupBy("zone")
        .agg(F.count(F.lit(1)).alias("hours"), q.alias("q"))
        .select(
            "zone",
            "hours",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def rule_coverage(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Per zone and rule: archive rows and requests that the rule labels (first match wins).

    Rows no rule matches fall to the default category under a null ``rule_id``.
    Rules that label nothing have no row.  Helps see which edited rules matter.
    """
    labelled = winning_rule(df.select("zone", "path", "est_requests"), rules_df)
    per_rule = labelled.groupBy("zone", "rule_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("est_requests").cast("long").alias("requests")
    )
    rules = rules_df.select("rule_id", "rule_order", "category", "match_kind", "pattern")
    return per_rule.join(rules, "rule_id", "left").select(
        "zone",
        "rule_id",
        "rule_order",
        F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("category"),
        "match_kind",
        "pattern",
        "rows",
        "requests",
    )


def post_lifetimes(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """How long each post keeps being read: requests per whole week since the day it first was.

    Successful loads only.  ``share`` is the part of all requests of the post, null if it has none.
    Rows are summed by day before a post's first day is looked up.
    """
    daily = (
        successful(in_categories(classify(df, rules), "blog"))
        .groupBy("zone", "path", F.to_date("ts").alias("d"))
        .agg(F.sum("est_requests").cast("long").alias("requests"))
    )
    post = Window.partitionBy("zone", "path")
    cohorts = daily.withColumns({"first_day": F.min("d").over(post), "total": F.sum("requests").over(post)})
    week = F.floor(F.date_diff("d", "first_day") / 7).cast("int")
    weekly = cohorts.groupBy("zone", "path", week.alias("week"), "first_day", "total").agg(F.sum("requests").cast("long").alias("requests"))
    share = F.try_divide(F.col("requests").cast("double"), F.col("total").cast("double"))
    return weekly.select("zone", "path", "week", "first_day", "requests", share.alias("share"))
