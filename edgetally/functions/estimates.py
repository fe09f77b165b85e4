"""Undo sampling: estimated requests from a sampled count and its interval."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def estimate(count: Column | str = "count", interval: Column | str = "sample_interval") -> Column:
    """``count × interval`` rounded half to even, as bigint (2.5 → 2, 7.5 → 8).

    ``F.round`` would round half up; ``bround`` is the half-to-even rounding the
    archive's stored estimates use.
    """
    c = F.col(count) if isinstance(count, str) else count
    i = F.col(interval) if isinstance(interval, str) else interval
    return F.bround(c.cast("double") * i, 0).cast("long")


def usable_interval(interval: Column | str = "sample_interval") -> Column:
    """A sampling interval with the defaults applied: missing or 0 means unsampled (1.0)."""
    i = F.col(interval) if isinstance(interval, str) else interval
    return F.coalesce(F.nullif(i.cast("double"), F.lit(0.0)), F.lit(1.0))
