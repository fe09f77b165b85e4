"""Landed API responses: triage, cap warnings, unwrapping and normalisation.

A landed response is one row per API request (``pull_id``) with its window,
HTTP status and raw JSON body.  The envelope is opened first: a body that is
cut off or is not one JSON object is told apart from an empty answer there.
Its data are then parsed against their declared schema, in which a value of
another shape is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.functions.estimates import estimate, usable_interval
from edgetally.schema import ADAPTIVE, DATA_SCHEMA, FALLBACK, ROW_CAP

OUTCOMES = ["http_error", "malformed", "graphql_error", "no_zone", "no_rows", "ok"]
# Outcomes that abort a load; ``no_rows`` (an empty answer) does not.
FAILED_OUTCOMES = ["http_error", "malformed", "graphql_error", "no_zone"]
LOADABLE_OUTCOMES = ["no_rows", "ok"]

PULL_META = ["pull_id", "run_id", "zone", "dataset", "since", "until", "pulled_at", "http_status"]


def whole_number(text: Column | str) -> Column:
    """A number of a group as bigint, whether written 5 or 5.0; null if the text is no number."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.try_cast("bigint"), t.try_cast("decimal(38,6)").try_cast("bigint"))


def distinct_pulls(pulls: DataFrame) -> DataFrame:
    """Landed pulls with identical copies (same ``pull_id``) kept once."""
    return pulls.dropDuplicates(["pull_id"])


def parse_pulls(pulls: DataFrame) -> DataFrame:
    """Distinct pulls with their triage ``outcome``, ``groups`` count, error ``message`` and group list.

    Outcome, first that applies: ``http_error`` (status null or not 200),
    ``malformed`` (body null or not a JSON object), ``graphql_error``
    (non-empty ``errors``), ``no_zone`` (no zones), ``no_rows`` (the first
    zone's list for the pull's dataset is missing or empty), else ``ok``.
    The group list (``items``) is kept only for ``ok`` pulls.
    """
    # In brackets, text after the object or a second object makes the whole unreadable.  Only the two
    # fields of the envelope are told apart here, so values of another shape inside spoil nothing else.
    outer = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<struct<data:string,errors:string>>")
    opened = distinct_pulls(pulls).select(*PULL_META, outer.alias("outer"))
    answer = F.get(F.col("outer"), 0)
    one_object = (F.size("outer") == 1) & answer.isNotNull()
    parsed = opened.select(
        *PULL_META,
        F.coalesce(one_object, F.lit(False)).alias("readable"),
        F.from_json(answer.getField("data"), DATA_SCHEMA).alias("data"),
        F.from_json(answer.getField("errors"), "array<string>").alias("errors"),
    )
    errors, zones = F.col("errors"), F.col("data.viewer.zones")
    first_zone = F.get(zones, 0)
    adaptive = first_zone.getField(ADAPTIVE)
    fallback = first_zone.getField(FALLBACK)
    n_adaptive = F.coalesce(F.size(adaptive), F.lit(0))
    n_fallback = F.coalesce(F.size(fallback), F.lit(0))
    n_groups = F.when(F.col("dataset") == ADAPTIVE, n_adaptive).when(F.col("dataset") == FALLBACK, n_fallback).otherwise(
        F.lit(0)
    )
    outcome = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_error"))
        .when(~F.col("readable"), F.lit("malformed"))
        .when(F.coalesce(F.size(errors), F.lit(0)) > 0, F.lit("graphql_error"))
        .when(F.coalesce(F.size(zones), F.lit(0)) == 0, F.lit("no_zone"))
        .when(n_groups == 0, F.lit("no_rows"))
        .otherwise(F.lit("ok"))
    )
    messages = F.array_join(F.transform(errors, lambda e: F.coalesce(F.get_json_object(e, "$.message"), e)), "; ")
    return parsed.select(
        *PULL_META,
        outcome.alias("outcome"),
        n_groups.alias("_n"),
        messages.alias("_message"),
        adaptive.alias("_adaptive"),
        fallback.alias("_fallback"),
    ).select(
        *PULL_META,
        "outcome",
        F.when(F.col("outcome") == "ok", F.col("_n")).otherwise(F.lit(0)).cast("int").alias("groups"),
        F.when(F.col("outcome") == "graphql_error", F.col("_message")).alias("message"),
        F.when((F.col("outcome") == "ok") & (F.col("dataset") == ADAPTIVE), F.col("_adaptive")).alias("adaptive"),
        F.when((F.col("outcome") == "ok") & (F.col("dataset") == FALLBACK), F.col("_fallback")).alias("fallback"),
    )


def audit_responses(pulls: DataFrame) -> DataFrame:
    """One triage row per distinct pull: outcome, group count and GraphQL error messages."""
    return parse_pulls(pulls).select("pull_id", "run_id", "zone", "dataset", "outcome", "groups", "message")


def truncated_chunks(pulls: DataFrame, cap: int = ROW_CAP) -> DataFrame:
    """Ok pulls whose group list holds exactly ``cap`` groups: the window may be cut off (a warning only)."""
    return (
        parse_pulls(pulls)
        .filter((F.col("outcome") == "ok") & (F.col("groups") == cap))
        .select("pull_id", "run_id", "zone", "dataset", "since", "until", "groups")
    )


def pull_outcomes_daily(pulls: DataFrame) -> DataFrame:
    """Collector reliability: pulls and groups per zone, dataset, UTC day of ``pulled_at`` and outcome."""
    return (
        parse_pulls(pulls)
        .groupBy("zone", "dataset", F.to_date("pulled_at").alias("d"), "outcome")
        .agg(F.count(F.lit(1)).alias("pulls"), F.sum("groups").cast("long").alias("groups"))
    )


def unwrap_groups(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One raw row per adaptive group of each ok pull (first zone only), before any defaults.

    ``keep`` names extra pull columns carried onto every group row.
    """
    keep = keep or []
    return parsed.filter(F.col("adaptive").isNotNull()).select(
        "pull_id", "run_id", "zone", *keep, F.explode("adaptive").alias("g")
    ).select(
        "pull_id",
        "run_id",
        "zone",
        F.col("g.dimensions.datetimeHour").alias("datetime_hour"),
        F.col("g.dimensions.clientRequestPath").alias("path"),
        F.col("g.dimensions.clientCountryName").alias("country"),
        whole_number("g.dimensions.edgeResponseStatus").try_cast("int").alias("status"),
        whole_number("g.count").alias("count"),
        whole_number("g.sum.edgeResponseBytes").alias("bytes"),
        F.col("g.avg.sampleInterval").try_cast("double").alias("sample_interval"),
        *keep,
    )


HOUR_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def normalize_groups(raw_groups: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed archive rows from raw groups, with defaults and the half-to-even estimate.

    Unknown path or country become ``''``; a null or zero interval becomes
    1.0; missing bytes become 0.  A timestamp that does not parse stays null,
    which makes its run fail the window check instead of failing the job.
    """
    interval = usable_interval("sample_interval")
    return raw_groups.select(
        "pull_id",
        "run_id",
        "zone",
        F.try_to_timestamp(F.col("datetime_hour"), F.lit(HOUR_FORMAT)).alias("ts"),
        F.coalesce(F.col("path"), F.lit("")).alias("path"),
        F.coalesce(F.col("country"), F.lit("")).alias("country"),
        F.col("status").cast("short").alias("status"),
        F.col("count").cast("long").alias("count"),
        interval.alias("sample_interval"),
        estimate(F.col("count"), interval).alias("est_requests"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
        *(keep or []),
    )


def normalized_rows(pulls: DataFrame) -> DataFrame:
    """Archive rows of every ok adaptive pull: parse, unwrap and normalise."""
    return normalize_groups(unwrap_groups(parse_pulls(pulls)))
