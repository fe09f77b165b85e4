"""Row filters used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Successful page loads: 200 and 304 only; other 2xx codes do not count.
SUCCESS_STATUSES = (200, 304)
LEGITIMATE = ("blog", "site")


def successful(df: DataFrame) -> DataFrame:
    """Rows whose edge status is a successful load (200 or 304)."""
    return df.filter(F.col("status").isin(*SUCCESS_STATUSES))


def in_categories(df: DataFrame, *names: str) -> DataFrame:
    """Rows whose ``category`` is one of ``names``."""
    return df.filter(F.col("category").isin(*names))
