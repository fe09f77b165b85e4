"""Reports over a made-up hour and edge cases."""

from __future__ import annotations

import datetime as dt

from edgetally.functions.labels import label_posts
from edgetally.plans import dashboard as D
from edgetally.plans import reports as REP
from edgetally.schema import ARCHIVE_SCHEMA

from conftest import AS_OF, archive, hours_ago, mixed_hour


def seeded(spark):
    return archive(spark, mixed_hour(hours_ago(1)))


def test_categories_agree_in_every_report(spark):
    df = seeded(spark)
    split = REP.daily_split(df).first()
    assert (split.blog, split.site, split.spam, split.total) == (105, 25, 320, 450)
    assert {r.category: r.bytes for r in REP.category_hourly(df).collect()} == {"blog": 1050, "site": 250, "spam": 3200}
    shares = [(r.category, r.requests, r.pct) for r in REP.category_summary(df, "all", AS_OF).collect()]
    assert shares == [("spam", 320, 71.1), ("blog", 105, 23.3), ("site", 25, 5.6)]
    for period, granularity in [("day", "hour"), ("week", "day"), ("all", "month")]:
        series = REP.traffic_series(df, period, granularity, AS_OF).collect()
        assert [(r.blog, r.total) for r in series] == [(105, 450)]


def test_unknown_period_or_granularity_is_rejected(spark):
    import pytest

    with pytest.raises(ValueError):
        REP.traffic_series(seeded(spark), "fortnight", "day", AS_OF)
    with pytest.raises(ValueError):
        REP.traffic_series(seeded(spark), "week", "minute", AS_OF)


def test_health_spans_all_hours(spark):
    df = archive(spark, mixed_hour(hours_ago(30)) + mixed_hour(hours_ago(2)))
    r = REP.archive_health(df).first()
    assert r.rows == 14 and r.since < r.until and r.until_ts == int(hours_ago(2).timestamp())


def test_top_lists_count_what_was_served(spark):
    df = seeded(spark)
    assert [(r.path, r.requests) for r in REP.top_posts(df, "all", 15, AS_OF).collect()] == [
        ("/blog/tide-tables/", 72),
        ("/blog/knots/", 33),
    ]
    countries = [(r.country, r.requests) for r in REP.top_countries(df, "all", 15, AS_OF).collect()]
    assert countries == [("NZ", 93), ("IS", 33), ("KE", 4)]
    spam = [(r.path, r.status, r.requests) for r in REP.top_spam(df, 30, 50, AS_OF).collect()]
    assert spam == [("/login.cgi", 404, 250), ("/login.cgi", 403, 70)]


def test_post_that_was_removed_keeps_only_served_requests(spark):
    hour = [(hours_ago(5), "/blog/reefs/", "IS", status, n, 1.0, n, 0) for status, n in [(200, 8), (410, 90), (500, 3)]]
    posts = REP.top_posts(archive(spark, hour), "all", 15, AS_OF).collect()
    assert [(r.path, r.requests) for r in posts] == [("/blog/reefs/", 8)]


def test_period_bounds_and_statuses(spark):
    week_start = AS_OF - dt.timedelta(days=7)
    df = archive(
        spark,
        [
            (week_start, "/blog/a/", "US", 200, 1, 1.0, 7, 0),
            (week_start + dt.timedelta(hours=1), "/blog/a/", "US", 304, 1, 1.0, 3, 0),
            (AS_OF + dt.timedelta(hours=2), "/blog/a/", "US", 200, 1, 1.0, 5, 0),
            (AS_OF - dt.timedelta(hours=3), "/blog/a/", "US", 206, 1, 1.0, 100, 0),
        ],
    )
    rows = REP.top_posts(df, "week", 15, AS_OF).collect()
    assert [(r.path, r.requests) for r in rows] == [("/blog/a/", 8)]


def test_ties_break_by_key(spark):
    t = hours_ago(1)
    df = archive(spark, [(t, f"/blog/{c}/", "US", 200, 1, 1.0, 5, 0) for c in "dcba"])
    rows = REP.top_posts(df, "all", 2, AS_OF).collect()
    assert [r.path for r in rows] == ["/blog/a/", "/blog/b/"]


def test_empty_archive(spark):
    empty = spark.createDataFrame([], ARCHIVE_SCHEMA)
    assert REP.category_summary(empty, "all", AS_OF).count() == 0
    assert REP.archive_health(empty).count() == 0
    assert REP.headline_kpis(empty, AS_OF).count() == 0


def test_kpis_zero_when_absent(spark):
    df = archive(spark, [(AS_OF - dt.timedelta(days=30), "/", "US", 200, 1, 1.0, 9, 0)])
    r = REP.headline_kpis(df, AS_OF).first()
    assert (r.blog_requests, r.site_requests, r.spam_pct) == (0, 0, 0.0)


def test_freshness_thresholds(spark):
    cases = {
        dt.timedelta(hours=2, minutes=59): ("ok", "2h ago"),
        dt.timedelta(hours=3): ("warn", "3h ago"),
        dt.timedelta(hours=11, minutes=59): ("warn", "11h ago"),
        dt.timedelta(hours=12): ("dead", "12h ago"),
        dt.timedelta(days=2, hours=1): ("dead", "2d ago"),
        dt.timedelta(minutes=5): ("ok", "5m ago"),
        dt.timedelta(0): ("ok", "just now"),
    }
    for age, (status, label) in cases.items():
        df = archive(spark, [(AS_OF - age, "/", "US", 200, 1, 1.0, 1, 0)], zone="z")
        r = REP.freshness(df, AS_OF).first()
        assert (r.status, r.age_label) == (status, label), age


def test_labels(spark):
    long_slug = "a-very-long-post-title-that-goes-on-and-on"
    df = spark.createDataFrame(
        [("/blog/short/",), (f"/blog/{long_slug}/",), ("/blog/",), ("/blog/é-ü/",)], "path string"
    )
    got = {r.path: (r.slug, r.url, r.label) for r in label_posts(df, "https://site.example").collect()}
    assert got["/blog/short/"] == ("short", "https://site.example/blog/short/", "short")
    assert got[f"/blog/{long_slug}/"][2] == long_slug[:29] + "…"
    assert got["/blog/"][0] == "/blog/"
    assert got["/blog/é-ü/"][0] == "é-ü"


def test_dashboard_matches_single_reports(spark, sf001):
    from edgetally.sources.archive import read_archive

    df = read_archive(spark, f"{sf001}/requests_hourly.parquet")
    wide = D.dashboard_traffic(df, AS_OF).filter("period = 'week' AND granularity = 'day'")
    single = REP.traffic_series(df, "week", "day", AS_OF)
    assert wide.drop("period", "granularity").exceptAll(single).count() == 0
    assert single.exceptAll(wide.drop("period", "granularity")).count() == 0
    summary = D.dashboard_summary(df, AS_OF).filter("period = 'quarter'").drop("period")
    assert summary.exceptAll(REP.category_summary(df, "quarter", AS_OF)).count() == 0


def test_share_of_total_rounds_and_guards_zero(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 0)], "g string, k string, n long")
    got = {(r.g, r.k): r.pct for r in REP.share_of_total(df, "n", ["g"]).collect()}
    assert got == {("a", "x"): 33.3, ("a", "y"): 66.7, ("b", "x"): None}
