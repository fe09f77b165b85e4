"""Path classification: default rules, edited rule tables and the join-based matcher."""

from __future__ import annotations

import pytest
from edgetally.functions import rules as R
from edgetally.schema import RULES_SCHEMA

#: The default rules as documented: whole paths, then beginnings of paths.
WHOLE = ["/", "", "/index.html", "/sitemap.xml", "/sitemap.xml.gz", "/robots.txt", "/favicon.ico", "/manifest.json", "/404.html", "/search.html"]
BEGINNINGS = {"/blog/": "blog", "/assets/": "site", "/categories/": "site", "/tags/": "site", "/archive": "site", "/about": "site"}


def _cases():
    """For each rule a match, a longer or shorter near miss and another case of letters."""
    for path in WHOLE:
        yield path, "site"
        yield path + "~", "spam"
    for start, category in BEGINNINGS.items():
        yield start, category
        yield start + "7", category
        yield start[:-1], "spam"
        yield start.upper(), "spam"


CASES = list(_cases())


@pytest.mark.parametrize("path,expected", CASES)
def test_default_rules(spark, path, expected):
    df = spark.createDataFrame([(path,)], "path string")
    assert R.classify(df).first()["category"] == expected


def test_no_normalisation(spark):
    df = spark.createDataFrame([(" /blog/x",), ("/%62log/x",), ("/Blog/x/",), ("/blog/x",)], "path string")
    got = {r["path"]: r["category"] for r in R.classify(df).collect()}
    assert got == {" /blog/x": "spam", "/%62log/x": "spam", "/Blog/x/": "spam", "/blog/x": "blog"}


def _rules(spark, rows):
    return spark.createDataFrame(rows, RULES_SCHEMA)


EDITED = [
    (1, 10, "spam", "prefix", "/blog/wp-"),
    (2, 20, "blog", "prefix", "/blog/"),
    (3, 30, "site", "exact", "/"),
    (4, 40, "site", "prefix", "/docs/ "),
    (5, 40, "blog", "prefix", "/docs/"),
    (6, 50, "site", "exact", "/"),
    (7, 60, "site", "other", "/x"),
]
PATHS = ["/blog/wp-login.php", "/blog/post/", "/", "/docs/ a", "/docs/a", "/x", "/nothing", ""]
EXPECTED = {
    "/blog/wp-login.php": "spam",
    "/blog/post/": "blog",
    "/": "site",
    "/docs/ a": "site",
    "/docs/a": "blog",
    "/x": "spam",
    "/nothing": "spam",
    "": "spam",
}


@pytest.mark.parametrize("limit", [R.INLINE_RULE_LIMIT, 0])
def test_rule_table_first_match_wins(spark, limit):
    df = spark.createDataFrame([(p,) for p in PATHS], "path string")
    out = R.classify_with_table(df, _rules(spark, EDITED), limit=limit)
    assert {r["path"]: r["category"] for r in out.collect()} == EXPECTED


def test_join_matcher_agrees_with_case_expression(spark, sf001):
    from edgetally.sources.tables import read_table

    archive = read_table(spark, sf001, "requests_hourly").select("zone", "ts", "path", "country", "status")
    rules = read_table(spark, sf001, "path_rules")
    inline = R.classify_with_table(archive, rules)
    joined = R.classify_with_table(archive, rules, limit=0)
    assert inline.exceptAll(joined).count() == 0
    assert joined.exceptAll(inline).count() == 0


def test_classification_runs_in_codegen_without_python(spark):
    df = spark.createDataFrame([("/blog/a/",)], "path string")
    plan = R.classify(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_winning_rule_join_matches_case_expression(spark, sf001):
    from edgetally.sources.tables import read_table

    archive = read_table(spark, sf001, "requests_hourly").select("zone", "ts", "path", "country", "status")
    rules = read_table(spark, sf001, "path_rules")
    inline = R.winning_rule(archive, rules)
    joined = R.winning_rule(archive, rules, limit=0)
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0


def test_winning_rule_ids(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "path string")
    got = {r["path"]: r["rule_id"] for r in R.winning_rule(df, _rules(spark, EDITED)).collect()}
    assert got == {
        "/blog/wp-login.php": 1, "/blog/post/": 2, "/": 3, "/docs/ a": 4, "/docs/a": 5,
        "/x": None, "/nothing": None, "": None,
    }
