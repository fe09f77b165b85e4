"""Time helpers: trailing periods, absolute windows, buckets and ISO-8601 parsing.

All timestamps are UTC.  Filters on ``ts`` also bound the ``dt`` partition
column when the input has one, because a ``ts`` predicate alone does not
prune day folders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = _dt.timezone.utc

# Trailing periods of the dashboard, in days; ``all`` has no time filter.
PERIOD_DAYS = {"day": 1, "week": 7, "quarter": 90, "semester": 180, "year": 365, "all": None}
PERIODS = list(PERIOD_DAYS)
GRANULARITIES = ["hour", "day", "month"]

# Period and granularity pairs the dashboard offers.
DASHBOARD_PAIRS = [
    ("day", "hour"),
    ("day", "day"),
    ("week", "hour"),
    ("week", "day"),
    ("week", "month"),
    ("quarter", "day"),
    ("quarter", "month"),
    ("semester", "day"),
    ("semester", "month"),
    ("year", "day"),
    ("year", "month"),
    ("all", "day"),
    ("all", "month"),
]


def utc(value: _dt.datetime | str) -> _dt.datetime:
    """A zone-aware UTC datetime from a datetime (naive means UTC) or ISO-8601 text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def period_start(period: str, as_of: _dt.datetime) -> _dt.datetime | None:
    """Exclusive lower bound of a trailing period, or None for ``all``."""
    if period not in PERIOD_DAYS:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
    days = PERIOD_DAYS[period]
    return None if days is None else utc(as_of) - _dt.timedelta(days=days)


def check_granularity(granularity: str) -> str:
    if granularity not in GRANULARITIES:
        raise ValueError(f"unknown granularity {granularity!r}; expected one of {GRANULARITIES}")
    return granularity


def _with_day_bound(df: DataFrame, cond: Column, low: _dt.datetime | None, high: _dt.datetime | None) -> DataFrame:
    if "dt" in df.columns:
        if low is not None:
            cond = cond & (F.col("dt") >= F.lit(low.date()))
        if high is not None:
            cond = cond & (F.col("dt") <= F.lit(high.date()))
    return df.filter(cond)


def after(df: DataFrame, start: _dt.datetime | None) -> DataFrame:
    """Rows with ``ts > start`` (strict, no upper bound); ``None`` keeps every row."""
    if start is None:
        return df
    start = utc(start)
    return _with_day_bound(df, F.col("ts") > F.lit(start), start, None)


def in_period(df: DataFrame, period: str, as_of: _dt.datetime) -> DataFrame:
    """Rows of a trailing period: ``ts > as_of − N days``, strict, with no upper bound."""
    return after(df, period_start(period, as_of))


def trailing_days(df: DataFrame, days: int, as_of: _dt.datetime | None) -> DataFrame:
    """Rows with ``ts > as_of − days`` (strict, no upper bound).

    Without ``as_of`` the clock is read whenever the result is computed, also if ``df`` became a view.
    """
    if as_of is None:
        start = F.current_timestamp() - F.make_dt_interval(days=F.lit(days))
        cond = F.col("ts") > start
        return df.filter(cond & (F.col("dt") >= F.to_date(start)) if "dt" in df.columns else cond)
    return after(df, utc(as_of) - _dt.timedelta(days=days))


def in_window(df: DataFrame, since: _dt.datetime, until: _dt.datetime) -> DataFrame:
    """Rows of the half-open window ``since ≤ ts < until``."""
    since, until = utc(since), utc(until)
    cond = (F.col("ts") >= F.lit(since)) & (F.col("ts") < F.lit(until))
    return _with_day_bound(df, cond, since, until)


def bucket(granularity: str, ts: str = "ts") -> Column:
    """Start of the UTC hour, day or month holding ``ts``."""
    return F.date_trunc(check_granularity(granularity), F.col(ts))


def parse_iso(text: Column) -> Column:
    """ISO-8601 text with ``Z``, fractional seconds or a ±HH:MM offset, as a UTC timestamp.

    Unparseable text gives null instead of failing the job.
    """
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][.SSS]XXX")),
        F.try_to_timestamp(text),
    )


def is_whole_hour(ts: Column) -> Column:
    """True when a timestamp lies exactly on the hour."""
    return ts == F.date_trunc("hour", ts)
