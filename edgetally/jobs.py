"""Ready-to-run jobs over a folder of landed tables, one per named report or load.

Each job takes a ``SparkSession`` and the folder holding the tables
(``requests_hourly``, ``api_pulls``, ``raw_requests``, ``backfill_ranges``,
``path_rules``, ``geo_regions``, each ``NAME.parquet``) and returns a lazy
DataFrame.  Reports use the archive's fixed reference time ``AS_OF``.  Jobs
that write (loads, snapshots, exports, streams) work on a fresh folder below
the session's checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally import session
from edgetally.functions import rules as R
from edgetally.functions.labels import label_posts as _label_posts
from edgetally.operators import fallback as FB
from edgetally.operators import quality as Q
from edgetally.operators import replace as RP
from edgetally.operators import responses as RS
from edgetally.operators import rollup as RU
from edgetally.operators import runs as RN
from edgetally.operators import windows as W
from edgetally.operators.drift import archive_drift as archive_differences
from edgetally.plans import dashboard as D
from edgetally.plans import reports as REP
from edgetally.sources import archive as A
from edgetally.sources.tables import read_table, table_path

# Reports are computed as of this instant ("now" for trailing periods).
AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)
# The upstream keeps 30 days of data: the window checked for gaps.
RETENTION_DAYS = 30
# When the ledger is shortened: late enough for the oldest landed runs to be past revoking.
LEDGER_SHORTENED_AT = _dt.datetime(2026, 7, 24, tzinfo=_dt.timezone.utc)
# Absolute window of the past-period report.
WINDOW_SINCE = _dt.datetime(2026, 6, 1, tzinfo=_dt.timezone.utc)
WINDOW_UNTIL = _dt.datetime(2026, 6, 15, tzinfo=_dt.timezone.utc)
SITE_ORIGIN = "https://site.example"
KEY_AND_ESTIMATE = ["zone", "ts", "path", "country", "status", "est_requests"]


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return A.read_archive(spark, table_path(tables_dir, "requests_hourly"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, name)


def _pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "api_pulls")


# --- archive scans and checks -------------------------------------------------------------


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row with its declared columns; fails if the archive is missing."""
    return _archive(spark, tables_dir).select(*A.ARCHIVE_COLUMNS)


def archive_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows breaking the archive's constraints: duplicate keys and null-holding columns."""
    return Q.archive_violations(_archive(spark, tables_dir))


def sampling_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and day: sampled rows, stored versus recomputed estimates, largest interval."""
    return Q.sampling_audit(_archive(spark, tables_dir))


def estimate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive row, the half-to-even request estimate recomputed from count and interval."""
    return Q.estimate_requests(_archive(spark, tables_dir))


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back the archive up into a new folder named by the reference time; return the snapshot read back."""
    archive = _archive(spark, tables_dir)
    root = session.scratch_dir(spark, "snapshots")
    target = A.snapshot(archive, root, AS_OF)
    return spark.read.schema(A.ARCHIVE_WITH_DAY).parquet(target)


# --- classification ------------------------------------------------------------------------


def classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row with its default category (blog, site or spam), computed at query time."""
    return R.classify(_archive(spark, tables_dir).select(*A.ARCHIVE_COLUMNS))


def classify_with_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row labelled by the edited rule table (first match wins, default spam)."""
    archive = _archive(spark, tables_dir).select(*KEY_AND_ESTIMATE)
    return R.classify_with_table(archive, _table(spark, tables_dir, "path_rules"))


def reclassify_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the edited rules would move: rows, distinct paths and requests per old and new category."""
    archive = _archive(spark, tables_dir).select(*KEY_AND_ESTIMATE)
    old = archive.withColumn("old_category", R.category())
    both = R.classify_with_table(old, _table(spark, tables_dir, "path_rules")).withColumnRenamed(
        "category", "new_category"
    )
    moved = both.filter(F.col("old_category") != F.col("new_category"))
    return moved.groupBy("zone", "old_category", "new_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("path").alias("paths"),
        F.sum("est_requests").cast("long").alias("requests"),
    )


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and requests each rule of the edited rule table labels, per zone."""
    return REP.rule_coverage(_archive(spark, tables_dir), _table(spark, tables_dir, "path_rules"))


# --- reports -------------------------------------------------------------------------------


def category_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per zone, hour and category over all time."""
    return REP.category_hourly(_archive(spark, tables_dir))


def daily_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blog, site and spam requests per zone and UTC day, side by side with their total."""
    return REP.daily_split(_archive(spark, tables_dir))


def traffic_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's default series: the last week by day, split by category."""
    return REP.traffic_series(_archive(spark, tables_dir), "week", "day", AS_OF)


def traffic_series_day_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last day by hour, split by category."""
    return REP.traffic_series(_archive(spark, tables_dir), "day", "hour", AS_OF)


def traffic_series_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last year by calendar month, split by category."""
    return REP.traffic_series(_archive(spark, tables_dir), "year", "month", AS_OF)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time requests and percentage share per zone and category."""
    return REP.category_summary(_archive(spark, tables_dir), "all", AS_OF)


def category_summary_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and percentage share per zone and category over the last 90 days."""
    return REP.category_summary(_archive(spark, tables_dir), "quarter", AS_OF)


def window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category requests and shares for a fixed past window, independent of the clock."""
    return REP.window_summary(_archive(spark, tables_dir), WINDOW_SINCE, WINDOW_UNTIL)


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blog requests, site requests and spam share per zone for the last week."""
    return REP.headline_kpis(_archive(spark, tables_dir), AS_OF, "week")


def archive_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive extent per zone: rows, oldest and newest hour."""
    return REP.archive_health(_archive(spark, tables_dir))


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector freshness per zone from the age of the newest hour: ok, warn or dead."""
    return REP.freshness(_archive(spark, tables_dir), AS_OF)


def zone_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per site: rows, requests, bytes, per-category requests, spam share and span."""
    return REP.zone_overview(_archive(spark, tables_dir))


def top_blog_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 50 posts per zone over the last 30 days, successful loads only."""
    return REP.top_blog_days(_archive(spark, tables_dir), 30, 50, AS_OF)


def top_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 posts per zone over the last quarter, successful loads only."""
    return REP.top_posts(_archive(spark, tables_dir), "quarter", 15, AS_OF)


def label_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter's top posts with slug, link and a short display label."""
    return _label_posts(top_posts(spark, tables_dir), SITE_ORIGIN)


def country_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legitimate successful traffic per zone and country over the last 30 days."""
    return REP.country_days(_archive(spark, tables_dir), 30, AS_OF)


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 countries of legitimate successful traffic per zone over the last quarter."""
    return REP.top_countries(_archive(spark, tables_dir), "quarter", 15, AS_OF)


def top_spam_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 50 scanner targets (spam path and status) per zone over the last 30 days."""
    return REP.top_spam(_archive(spark, tables_dir), 30, 50, AS_OF)


def new_spam_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spam paths per zone first seen in the last day, for rule editing."""
    return REP.new_spam_paths(_archive(spark, tables_dir), AS_OF, days=1)


def post_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of each post per week since it first appeared."""
    return REP.post_lifetimes(_archive(spark, tables_dir))


def approx_distinct_spam_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct spam paths per zone and day, from a sketch (exact for small days)."""
    return REP.approx_distinct_spam_paths(_archive(spark, tables_dir))


def approx_hourly_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly totals per zone."""
    return REP.approx_hourly_percentiles(_archive(spark, tables_dir))


def country_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every map region per zone with the week's top-15 country totals attached."""
    archive = _archive(spark, tables_dir)
    totals = REP.top_countries(archive, "week", D.TOP_K, AS_OF)
    zones = archive.select("zone").distinct()
    return D.country_map(totals, zones, _table(spark, tables_dir, "geo_regions"))


# --- dashboards ----------------------------------------------------------------------------


def dashboard_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic series for all thirteen period and granularity pairs of the dashboard."""
    return D.dashboard_traffic(_archive(spark, tables_dir), AS_OF)


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category requests and shares per zone for each dashboard period."""
    return D.dashboard_summary(_archive(spark, tables_dir), AS_OF)


def dashboard_top_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 posts per zone for each dashboard period."""
    return D.dashboard_top_posts(_archive(spark, tables_dir), AS_OF)


def dashboard_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 countries of legitimate traffic per zone for each dashboard period."""
    return D.dashboard_countries(_archive(spark, tables_dir), AS_OF)


def export_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every dashboard dataset as JSON, then list what was written (dataset, period, granularity, rows)."""
    out = session.scratch_dir(spark, "dashboard")
    written = D.export_dashboard(_archive(spark, tables_dir), out, AS_OF, SITE_ORIGIN)
    frames = []
    for name, df in D.read_export(spark, written).items():
        period = F.col("period") if "period" in df.columns else F.lit(None).cast("string")
        gran = F.col("granularity") if "granularity" in df.columns else F.lit(None).cast("string")
        frames.append(
            df.groupBy(period.alias("period"), gran.alias("granularity"), "zone")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("dataset"), "period", "granularity", "zone", "rows")
        )
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df


# --- backfill windows ----------------------------------------------------------------------


def chunk_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested backfill ranges resolved to UTC and cut into chunks of at most 24 hours."""
    return W.chunk_windows(_table(spark, tables_dir, "backfill_ranges"))


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of the upstream's 30-day retention without any archive row, per zone."""
    since = AS_OF - _dt.timedelta(days=RETENTION_DAYS)
    return W.missing_hours(_archive(spark, tables_dir), since, AS_OF)


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of missing hours cut into backfill chunks, ready for a collect run."""
    return W.backfill_plan(missing_hours(spark, tables_dir))


# --- landed API responses ------------------------------------------------------------------


def audit_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triage of every landed response (http_error, malformed, graphql_error, no_zone, no_rows, ok)."""
    return RS.audit_responses(_pulls(spark, tables_dir))


def truncated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok pulls whose group list is exactly at the API's row cap."""
    return RS.truncated_chunks(_pulls(spark, tables_dir))


def pull_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pulls and groups per zone, dataset, day and triage outcome."""
    return RS.pull_outcomes_daily(_pulls(spark, tables_dir))


def unwrap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per adaptive group of each ok pull, before defaults."""
    pulls = _pulls(spark, tables_dir).filter(F.col("dataset") == RS.ADAPTIVE)
    return RS.unwrap_groups(RS.parse_pulls(pulls))


def _batch(spark: SparkSession, tables_dir: str) -> RN.PullBatch:
    session.checkpoint_root(spark)
    return RN.PullBatch(_pulls(spark, tables_dir)).materialize()


def normalize_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed archive rows of every adaptive group, with defaults and estimates."""
    return RN.PullBatch(_pulls(spark, tables_dir)).rows


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated within one run's normalized rows (such runs are refused)."""
    return Q.constraint_violations(RN.PullBatch(_pulls(spark, tables_dir)).rows)


def pull_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and covered hour: the run whose answer stands, and how many runs restated it."""
    return RN.pull_winners(_batch(spark, tables_dir))


def superseded_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicable runs that newer runs override in every hour of their window."""
    return RN.superseded_runs(_batch(spark, tables_dir))


def hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsampled hourly totals of the fallback dataset, newest pull winning each hour."""
    return FB.hourly_totals(_pulls(spark, tables_dir))


def hourly_totals_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback hourly requests per zone and country."""
    return FB.hourly_totals_by_country(_pulls(spark, tables_dir))


def hourly_totals_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback hourly requests per zone and edge status."""
    return FB.hourly_totals_by_status(_pulls(spark, tables_dir))


def latest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 newest fallback hours per zone."""
    return FB.latest_hours(FB.hourly_totals(_pulls(spark, tables_dir)), 50)


def gapless_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of each zone's archive span, gaps filled from the fallback dataset where it has them."""
    return FB.gapless_traffic(_archive(spark, tables_dir), FB.hourly_totals(_pulls(spark, tables_dir)))


def archive_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which the archive differs from the landed answer that should stand."""
    return archive_differences(_archive(spark, tables_dir), _batch(spark, tables_dir))


def reconcile_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback totals beside the archive's sampled estimates per zone and hour."""
    return FB.reconcile_fallback(FB.hourly_totals(_pulls(spark, tables_dir)), _archive(spark, tables_dir))


# --- loads as pure plans -------------------------------------------------------------------


def replace_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pure form of the window replacement: each zone's newest applicable run replaces its window."""
    return RP.replace_window(_archive(spark, tables_dir), _batch(spark, tables_dir))


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed upsert of all applicable pull rows; keys missing from newer pulls survive."""
    return RP.upsert(_archive(spark, tables_dir), _batch(spark, tables_dir))


# --- raw request lines ---------------------------------------------------------------------


def rollup_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw request lines rolled up to the archive's hourly grain."""
    return RU.rollup_hourly(_table(spark, tables_dir, "raw_requests"))


def late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late raw lines arrive per zone and day, against the four-hour re-read window."""
    return RU.late_requests(_table(spark, tables_dir, "raw_requests"))


# --- loads that write an archive ------------------------------------------------------------


def _staged_archive(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    from edgetally.plans.ingest import stage_archive_copy

    return stage_archive_copy(spark, _archive(spark, tables_dir).select(*A.ARCHIVE_COLUMNS), purpose)


def load_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every landed adaptive pull to a copy of the archive; return the archive afterwards."""
    from edgetally.plans.ingest import apply_pulls

    path = _staged_archive(spark, tables_dir, "load-pulls")
    apply_pulls(spark, path, _pulls(spark, tables_dir))
    return A.read_archive(spark, path).select(*A.ARCHIVE_COLUMNS)


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run report of loading every landed adaptive pull into a copy of the archive."""
    from edgetally.plans.ingest import apply_pulls

    path = _staged_archive(spark, tables_dir, "ingest-report")
    return apply_pulls(spark, path, _pulls(spark, tables_dir))


def replace_window_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each zone's newest applicable run window in a copy of the archive; return it afterwards."""
    from edgetally.plans.ingest import replace_newest_windows

    path = _staged_archive(spark, tables_dir, "replace-window")
    replace_newest_windows(spark, path, _pulls(spark, tables_dir))
    return A.read_archive(spark, path).select(*A.ARCHIVE_COLUMNS)


def load_raw_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll raw lines up to hours and replace each zone's covered window in a copy of the archive."""
    from edgetally.plans.ingest import load_rollup

    path = _staged_archive(spark, tables_dir, "load-raw")
    load_rollup(spark, path, RU.rollup_hourly(_table(spark, tables_dir, "raw_requests")))
    return A.read_archive(spark, path).select(*A.ARCHIVE_COLUMNS)


def archive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored figures per zone and day after loading every landed pull into a copy of the archive."""
    from edgetally.plans.ingest import apply_pulls, read_summary

    path = _staged_archive(spark, tables_dir, "archive-summary")
    apply_pulls(spark, path, _pulls(spark, tables_dir))
    return read_summary(spark, path)


def restate_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring outdated estimates in a copy of the archive to the current method; return it afterwards."""
    from edgetally.plans.maintenance import restate_estimates as restate

    path = _staged_archive(spark, tables_dir, "restate-estimates")
    restate(spark, path)
    return A.read_archive(spark, path).select(*A.ARCHIVE_COLUMNS)


def ledger_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed pull into a new archive, then shorten its ledger; return the runs it still knows."""
    from edgetally.plans.ingest import apply_pulls
    from edgetally.plans.maintenance import shorten_ledger

    path = f"{session.scratch_dir(spark, 'ledger-retention')}/archive"
    apply_pulls(spark, path, _pulls(spark, tables_dir))
    return shorten_ledger(spark, path, LEDGER_SHORTENED_AT, RETENTION_DAYS)


def _as_stream_source(path: str) -> str:
    # A file stream watches a folder or a glob; a glob also covers a table stored as one file.
    return path.rstrip("/") + "*"


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed pulls into a copy of the archive until all are consumed; return the archive."""
    from edgetally.streaming.ingest import ingest_stream as start

    path = _staged_archive(spark, tables_dir, "ingest-stream")
    checkpoint = session.scratch_dir(spark, "ingest-stream-checkpoint")
    query = start(spark, _as_stream_source(table_path(tables_dir, "api_pulls")), path, checkpoint)
    query.awaitTermination()
    return A.read_archive(spark, path).select(*A.ARCHIVE_COLUMNS)


def rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw lines into complete hourly rows (four hours of lateness); return the hours emitted."""
    from edgetally.streaming.rollup import start_rollup

    session.configure(spark)
    sink = session.scratch_dir(spark, "rollup-stream-sink")
    checkpoint = session.scratch_dir(spark, "rollup-stream-checkpoint")
    query = start_rollup(spark, _as_stream_source(table_path(tables_dir, "raw_requests")), sink, checkpoint)
    query.awaitTermination()
    return spark.read.schema(A.ARCHIVE_WITH_DAY).parquet(sink).select(*A.ARCHIVE_COLUMNS)


def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the archive and its six views, then count each view's rows through Spark SQL."""
    from edgetally.plans.views import register_views as register

    names = register(spark, _archive(spark, tables_dir), AS_OF)
    sql = " UNION ALL ".join(f"SELECT '{n}' AS view, COUNT(*) AS rows FROM {n}" for n in names)
    return spark.sql(sql)
