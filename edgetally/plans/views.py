"""Named SQL views over the archive for ad-hoc queries.

``register_views`` exposes the archive as ``requests_hourly`` and six views on
top of it.  Categories are computed inside ``v_classified`` at query time, so
re-registering with edited rules relabels all history.  The views are the
same DataFrames the Python API returns, registered as temporary views.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from edgetally.functions.rules import Rule, classify
from edgetally.plans import reports as REP
from edgetally.schema import ARCHIVE_COLUMNS

VIEW_NAMES = [
    "requests_hourly",
    "v_classified",
    "v_by_category_hourly",
    "v_daily_split",
    "v_top_blog_30d",
    "v_country_30d",
    "v_top_spam_30d",
]


def views(archive: DataFrame, as_of: _dt.datetime | None, rules: list[Rule] | None = None) -> dict[str, DataFrame]:
    """The archive and its six named views as DataFrames."""
    return {
        "requests_hourly": archive.select(*ARCHIVE_COLUMNS),
        "v_classified": classify(archive.select(*ARCHIVE_COLUMNS), rules),
        "v_by_category_hourly": REP.category_hourly(archive, rules),
        "v_daily_split": REP.daily_split(archive, rules),
        "v_top_blog_30d": REP.top_blog_days(archive, 30, 50, as_of, rules).select("zone", "path", "requests"),
        "v_country_30d": REP.country_days(archive, 30, as_of, rules),
        "v_top_spam_30d": REP.top_spam(archive, 30, 50, as_of, rules).select("zone", "path", "status", "requests"),
    }


def register_views(
    spark: SparkSession, archive: DataFrame, as_of: _dt.datetime | None, rules: list[Rule] | None = None
) -> list[str]:
    """Register the archive and its views as temporary views; returns their names.

    Without ``as_of``, the views of the last 30 days read the clock at each query, so a session that
    lives for weeks never reports an old month.
    """
    for name, df in views(archive, as_of, rules).items():
        df.createOrReplaceTempView(name)
    return list(VIEW_NAMES)
