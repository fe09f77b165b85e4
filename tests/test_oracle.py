"""Every query with reference SQL matches it, on the regular tables and on the odd copy.

The reference SQL runs in DuckDB over the same Parquet tables, registered as
views under their own names.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from edgetally import jobs
from edgetally.plans import sql as reference_sql

TABLES = ["api_pulls", "requests_hourly", "raw_requests", "backfill_ranges", "path_rules", "geo_regions"]
# Jobs whose registered name differs from the function computing the same rows.
JOB_FOR = {"replace_window": "replace_window_written"}
# Queries that write an archive copy; slower, so they run on the smaller scale only.
WRITES = {"load_pulls", "ingest_report", "ingest_stream", "replace_window", "load_raw_requests"}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    keyed = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(keyed, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, data_root, scale, name):
    if scale == "odd" and name in WRITES:
        pytest.skip("write jobs are checked on the regular tables")
    folder = os.path.join(data_root, scale)
    df = getattr(jobs, JOB_FOR.get(name, name))(spark, folder)
    got = df.collect()
    rel = _duck(folder).sql(reference_sql.load(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert _sorted(got) == _sorted(rel.fetchall())
