"""Source: the CDN's GraphQL analytics API, one request per 24-hour chunk.

Requests are rows of a DataFrame (``zone, dataset, since, until``), so a
backfill of many zones and days is fetched by many tasks in parallel; each
task sends its requests through a *transport* and lands the raw answers as
rows ``(zone, dataset, since, until, pulled_at, http_status, body)``.  Nothing
is parsed here: triage and unwrapping happen on rows that have been written
(``plans.collect`` does so), as every action on the answers asks the API again.

The API token is read on the executors from an environment variable named by
the caller; it never enters a query plan, a log line or a landed row.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.functions import time as tm
from edgetally.operators.windows import chunk
from edgetally.schema import ADAPTIVE, FALLBACK, PULLS_SCHEMA, ROW_CAP

TIMEOUT_SECONDS = 30
LANDED_SCHEMA = (
    "zone string, dataset string, since timestamp, until timestamp, pulled_at timestamp, http_status int, body string"
)

# Fields requested per dataset: the adaptive groups (hour × path × country ×
# status, sampled) and the hourly totals used as a fallback.
_FIELDS = {
    ADAPTIVE: (
        "count dimensions { datetimeHour clientRequestPath clientCountryName edgeResponseStatus } "
        "sum { edgeResponseBytes } avg { sampleInterval }",
        "datetime_geq",
        "datetime_lt",
        "datetimeHour_ASC",
    ),
    FALLBACK: (
        "dimensions { datetime } sum { requests bytes countryMap { clientCountryName requests } "
        "responseStatusMap { edgeResponseStatus requests } }",
        "datetime_geq",
        "datetime_lt",
        "datetime_DESC",
    ),
}

Transport = Callable[[dict[str, Any]], tuple[int | None, str | None]]


def graphql_payload(zone: str, dataset: str, since: _dt.datetime, until: _dt.datetime, limit: int = ROW_CAP) -> dict:
    """The GraphQL request body for one zone, dataset and half-open window."""
    if dataset not in _FIELDS:
        raise ValueError(f"unknown dataset {dataset!r}")
    fields, geq, lt, order = _FIELDS[dataset]
    query = (
        "query Traffic($zone: String!, $since: Time!, $until: Time!, $limit: Int!) { viewer { "
        "zones(filter: { zoneTag: $zone }) { "
        f"{dataset}(limit: $limit, filter: {{ {geq}: $since, {lt}: $until }}, orderBy: [{order}]) {{ {fields} }} "
        "} } }"
    )

    def iso(t: _dt.datetime) -> str:
        return tm.utc(t).strftime("%Y-%m-%dT%H:%M:%SZ")

    return {"query": query, "variables": {"zone": zone, "since": iso(since), "until": iso(until), "limit": limit}}


class HttpTransport:
    """POSTs each request to the API with a bearer token read from ``token_env`` on the executor."""

    def __init__(self, endpoint: str, token_env: str = "CDN_API_TOKEN", timeout: int = TIMEOUT_SECONDS):
        self.endpoint = endpoint
        self.token_env = token_env
        self.timeout = timeout

    def __call__(self, request: dict[str, Any]) -> tuple[int | None, str | None]:
        payload = graphql_payload(request["zone"], request["dataset"], request["since"], request["until"])
        token = os.environ.get(self.token_env, "")
        req = urllib.request.Request(
            self.endpoint,
            data=json.dumps(payload).encode(),
            headers={"Authorization": f"Bearer {token}", "Content-Type": "application/json"},
            method="POST",
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


def _fetch_partition(transport: Transport, keep: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                status, body = transport(request)
                out.append(
                    {
                        "zone": request["zone"],
                        "dataset": request["dataset"],
                        "since": request["since"],
                        "until": request["until"],
                        "pulled_at": pd.Timestamp.now(tz="UTC"),
                        "http_status": status,
                        "body": body,
                        **{name: request[name] for name in keep},
                    }
                )
            yield pd.DataFrame(out, columns=["zone", "dataset", "since", "until", "pulled_at", "http_status", "body", *keep])

    return run


def fetch_responses(
    requests: DataFrame, transport: Transport, max_concurrency: int = 4, keep: list[str] | None = None
) -> DataFrame:
    """Send every request row (``zone, dataset, since, until`` plus any extra columns) and land the answers.

    At most ``max_concurrency`` tasks call the API at once.  The result is lazy, so every action on it
    asks again: write it before using it.  ``keep`` names extra columns carried onto the answers.
    """
    kept = [f"{name} {requests.schema[name].dataType.simpleString()}" for name in keep or []]
    spread = requests.repartition(max_concurrency)
    return spread.mapInPandas(_fetch_partition(transport, keep or []), ", ".join([LANDED_SCHEMA, *kept]))


def chunk_requests(spark: SparkSession, zone: str, since: _dt.datetime, until: _dt.datetime, dataset: str = ADAPTIVE) -> DataFrame:
    """Requests for one zone and window, cut into 24-hour chunks anchored at ``since``."""
    one = spark.createDataFrame(
        [(zone, dataset, tm.utc(since), tm.utc(until))], "zone string, dataset string, since timestamp, until timestamp"
    )
    return chunk(one).select("zone", "dataset", "since", "until")


def read_api(
    spark: SparkSession,
    zone: str,
    since: _dt.datetime,
    until: _dt.datetime,
    transport: Transport,
    dataset: str = ADAPTIVE,
    max_concurrency: int = 4,
) -> DataFrame:
    """Land the API's answers for one zone and ``[since, until)``, one request per 24-hour chunk.

    ``transport`` sends one request; ``HttpTransport(endpoint)`` talks to the API.
    """
    return fetch_responses(chunk_requests(spark, zone, since, until, dataset), transport, max_concurrency)


def pull_id(run_id: Column) -> Column:
    """Id of a request, made of its run and what it asks for.

    Other runs never repeat it, and asking the same again does.
    """
    return F.xxhash64(run_id.cast("long"), "zone", "dataset", "since", "until").bitwiseAND(F.lit(2**63 - 1))


def land(responses: DataFrame, run_id: int) -> DataFrame:
    """Give answers the pull and run ids of the landing table."""
    run = F.lit(run_id).cast("long")
    return responses.withColumns({"pull_id": pull_id(run), "run_id": run}).select(*PULLS_SCHEMA.names)


class ReplayTransport:
    """Answers requests from recorded responses in a folder (no network).

    A recording is ``<zone>_<dataset>_<since>_<until>.json`` with the bounds
    as ``YYYYMMDDTHHMMSSZ``; its content is the response body, answered with
    status 200.  A request without a recording gets status 404 and no body.
    """

    def __init__(self, folder: str):
        self.folder = folder

    @staticmethod
    def file_name(zone: str, dataset: str, since: _dt.datetime, until: _dt.datetime) -> str:
        def stamp(t: _dt.datetime) -> str:
            return tm.utc(t).strftime("%Y%m%dT%H%M%SZ")

        return f"{zone}_{dataset}_{stamp(since)}_{stamp(until)}.json"

    def __call__(self, request: dict[str, Any]) -> tuple[int | None, str | None]:
        name = self.file_name(request["zone"], request["dataset"], request["since"], request["until"])
        path = os.path.join(self.folder, name)
        if not os.path.exists(path):
            return 404, None
        with open(path, encoding="utf-8") as fh:
            return 200, fh.read()


try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
except ImportError:  # older PySpark without the Python data source API
    DataSource = None


if DataSource is not None:

    class _Chunk(InputPartition):
        def __init__(self, since: _dt.datetime, until: _dt.datetime):
            self.since = since
            self.until = until

    class CdnAnalyticsReader(DataSourceReader):
        def __init__(self, options: dict[str, str]):
            self.zone = options["zone"]
            self.dataset = options.get("dataset", ADAPTIVE)
            self.since = tm.utc(options["since"])
            self.until = tm.utc(options["until"])
            self.endpoint = options.get("endpoint")
            self.replay_dir = options.get("replay_dir")
            self.token_env = options.get("token_env", "CDN_API_TOKEN")
            self.timeout = int(options.get("timeout", TIMEOUT_SECONDS))

        def partitions(self):
            chunks, start = [], self.since
            while start < self.until:
                end = min(start + _dt.timedelta(hours=24), self.until)
                chunks.append(_Chunk(start, end))
                start = end
            return chunks

        def read(self, partition: _Chunk):
            if self.replay_dir:
                transport: Transport = ReplayTransport(self.replay_dir)
            else:
                transport = HttpTransport(self.endpoint, self.token_env, self.timeout)
            request = {"zone": self.zone, "dataset": self.dataset, "since": partition.since, "until": partition.until}
            status, text = transport(request)
            yield (
                self.zone,
                self.dataset,
                partition.since,
                partition.until,
                _dt.datetime.now(_dt.timezone.utc),
                status,
                text,
            )

    class CdnAnalyticsSource(DataSource):
        """``spark.read.format("cdn_analytics")``: one input partition per 24-hour chunk of the window.

        Options: ``zone``, ``since``, ``until`` (ISO-8601), ``dataset``, and either
        ``endpoint`` (with ``token_env``, ``timeout``) or ``replay_dir``.
        """

        @classmethod
        def name(cls) -> str:
            return "cdn_analytics"

        def schema(self) -> str:
            return LANDED_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return CdnAnalyticsReader(self.options)


def register_source(spark: SparkSession) -> None:
    """Make ``spark.read.format("cdn_analytics")`` available in this session."""
    if DataSource is None:
        raise RuntimeError("this PySpark has no Python data source API")
    spark.dataSource.register(CdnAnalyticsSource)
