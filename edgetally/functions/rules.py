"""Ordered path rules that label traffic ``blog``, ``site`` or ``spam``.

Labels are computed at query time and never stored, so editing the rules
relabels all history.  A rule matches when its kind is ``exact`` and the path
equals the pattern, or its kind is ``prefix`` and the path starts with it.
Matching is case-sensitive and byte for byte: no trimming, decoding or Unicode
normalisation.  The first matching rule wins; no match means ``spam``.

Small rule tables (the normal case: they are edited by hand) compile into one
``CASE`` expression that runs inside whole-stage codegen.  A rule table above
``INLINE_RULE_LIMIT`` is matched exactly with equi-joins over the distinct
paths instead, so no rule set is too large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORIES = ["blog", "site", "spam"]
DEFAULT_CATEGORY = "spam"


@dataclass(frozen=True)
class Rule:
    category: str
    kind: str  # "exact" or "prefix"
    pattern: str


# The default rule set, in evaluation order: posts under /blog/, then the site's
# own pages and assets; everything else is scanner noise (spam).
SITE_PAGES = [
    "/",
    "",
    "/index.html",
    "/sitemap.xml",
    "/sitemap.xml.gz",
    "/robots.txt",
    "/favicon.ico",
    "/manifest.json",
    "/404.html",
    "/search.html",
]
SITE_PREFIXES = ["/assets/", "/categories/", "/tags/", "/archive", "/about"]

DEFAULT_RULES = (
    [Rule("blog", "prefix", "/blog/")]
    + [Rule("site", "exact", p) for p in SITE_PAGES]
    + [Rule("site", "prefix", p) for p in SITE_PREFIXES]
)

# Rule tables up to this size are compiled into a CASE expression.
INLINE_RULE_LIMIT = 512


def rules_expression(rules: list[Rule], path: Column | str = "path") -> Column:
    """One CASE expression for an ordered rule list; adjacent rules of a category share a branch."""
    p = F.col(path) if isinstance(path, str) else path
    branches: list[tuple[str, Column]] = []
    for rule in rules:
        if rule.kind == "exact":
            cond = p == F.lit(rule.pattern)
        elif rule.kind == "prefix":
            cond = p.startswith(F.lit(rule.pattern))
        else:
            continue
        if branches and branches[-1][0] == rule.category:
            branches[-1] = (rule.category, branches[-1][1] | cond)
        else:
            branches.append((rule.category, cond))
    if not branches:
        return F.lit(DEFAULT_CATEGORY)
    expr = None
    for category, cond in branches:
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(DEFAULT_CATEGORY))


def category(path: Column | str = "path") -> Column:
    """The default classification of a path."""
    return rules_expression(DEFAULT_RULES, path)


def classify(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``category`` from an ordered rule list (default rules when ``None``)."""
    return df.withColumn("category", rules_expression(DEFAULT_RULES if rules is None else rules))


def ordered_rules(rules_df: DataFrame) -> DataFrame:
    """Rule rows in evaluation order: ascending ``rule_order``, ties by ``rule_id``."""
    return rules_df.select("rule_id", "rule_order", "category", "match_kind", "pattern")


def collect_rules(rules_df: DataFrame, limit: int = INLINE_RULE_LIMIT) -> list[Rule] | None:
    """The rule table as an ordered list, or None when it holds more than ``limit`` rules."""
    rows = (
        rules_df.filter(F.col("match_kind").isin("exact", "prefix") & F.col("pattern").isNotNull())
        .orderBy("rule_order", "rule_id")
        .select("category", "match_kind", "pattern")
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        return None
    return [Rule(r["category"], r["match_kind"], r["pattern"]) for r in rows]


def winning_rule(df: DataFrame, rules_df: DataFrame, limit: int = INLINE_RULE_LIMIT) -> DataFrame:
    """Add ``rule_id``: the id of the first rule matching each path (null when none matches)."""
    rows = (
        rules_df.filter(F.col("match_kind").isin("exact", "prefix") & F.col("pattern").isNotNull())
        .orderBy("rule_order", "rule_id")
        .select("rule_id", "match_kind", "pattern")
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        winners = _matches(df.select("path").distinct(), rules_df).groupBy("path").agg(
            F.min_by("rule_id", "rank").alias("rule_id")
        )
        return df.join(winners, "path", "left").select(*df.columns, "rule_id")
    p = F.col("path")
    expr = None
    for r in rows:
        cond = p == F.lit(r["pattern"]) if r["match_kind"] == "exact" else p.startswith(F.lit(r["pattern"]))
        value = F.lit(r["rule_id"]).cast("long")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return df.withColumn("rule_id", expr.otherwise(F.lit(None).cast("long")) if expr is not None else F.lit(None).cast("long"))


def classify_with_table(df: DataFrame, rules_df: DataFrame, limit: int = INLINE_RULE_LIMIT) -> DataFrame:
    """Add ``category`` from a user-edited rule table (first matching rule wins, default spam)."""
    rules = collect_rules(rules_df, limit)
    if rules is not None:
        return classify(df, rules)
    return _classify_by_join(df, rules_df)


def _matches(paths: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Every (path, matching rule) pair as equi-joins: exact rules on the whole path, prefix
    rules on the path's prefix of each length some prefix rule has."""
    rules = rules_df.filter(F.col("pattern").isNotNull()).select(
        "pattern", "category", "rule_id", F.struct("rule_order", "rule_id").alias("rank"), "match_kind"
    )
    exact = rules.filter(F.col("match_kind") == "exact").drop("match_kind")
    prefix = rules.filter(F.col("match_kind") == "prefix").drop("match_kind")
    # Distinct prefix lengths: bounded by the longest pattern, a scalar aggregate.
    lengths_row = prefix.agg(F.array_sort(F.collect_set(F.length("pattern"))).alias("lens")).first()
    lengths = [int(x) for x in (lengths_row["lens"] if lengths_row and lengths_row["lens"] else [])]
    cols = ["path", "rank", "category", "rule_id"]
    candidates = paths.join(exact, paths["path"] == exact["pattern"]).select(*cols)
    if lengths:
        probes = paths.select("path", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("n")).filter(
            F.length("path") >= F.col("n")
        )
        probes = probes.withColumn("pattern", F.expr("substring(path, 1, n)")).drop("n")
        candidates = candidates.unionByName(probes.join(prefix, "pattern").select(*cols))
    return candidates


def _classify_by_join(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Exact rule matching for large rule tables, as equi-joins on the distinct paths.

    Every candidate rule of a path is either an exact rule on the whole path or
    a prefix rule on one of its prefixes whose length some prefix rule has; the
    winner is the candidate with the smallest (rule_order, rule_id).
    """
    candidates = _matches(df.select("path").distinct(), rules_df)
    winners = candidates.groupBy("path").agg(F.min_by("category", "rank").alias("category"))
    return (
        df.join(winners, "path", "left")
        .withColumn("category", F.coalesce("category", F.lit(DEFAULT_CATEGORY)))
        .select(*df.columns, "category")
    )
