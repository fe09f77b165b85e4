"""Window replacement on a Parquet archive: reruns, empty batches, late pulls, crashes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from edgetally.schema import ARCHIVE_COLUMNS
from edgetally.sources import archive as A

from conftest import archive


LAYOUT = {"hourly": False}
# Cases also run on the hourly layout (day folders split into hour folders).
HOURLY_CASES = {
    "test_replace_part_of_day_and_rerun",
    "test_window_crossing_midnight_and_edges",
    "test_empty_answer_clears_window_and_whole_day",
    "test_run_revoked_by_late_failed_chunk_restores_original_rows",
}


def pytest_generate_tests(metafunc):
    if "layout" in metafunc.fixturenames:
        layouts = ["daily", "hourly"] if metafunc.function.__name__ in HOURLY_CASES else ["daily"]
        metafunc.parametrize("layout", layouts)


@pytest.fixture(autouse=True)
def _set_layout(request):
    params = getattr(request.node, "callspec", None)
    LAYOUT["hourly"] = bool(params and params.params.get("layout") == "hourly")
    yield


def contents(spark, path):
    df = A.read_archive(spark, path).select(*ARCHIVE_COLUMNS)
    return sorted(tuple(r) for r in df.collect())


def hours_of(spark, path, path_value=None):
    df = A.read_archive(spark, path)
    if path_value:
        df = df.filter(F.col("path") == path_value)
    return sorted(r.ts.hour + 24 * (r.ts.day - 1) for r in df.collect())


def test_read_archive_missing_path_fails(spark, scratch):
    with pytest.raises(Exception):
        A.read_archive(spark, f"{scratch}/nothing-here").count()
