"""Declared schemas of the archive, the landed API pulls and the side tables.

Schemas are always declared, never inferred: the archive's key columns must
keep their types (``status`` is a smallint) whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADAPTIVE = "httpRequestsAdaptiveGroups"
FALLBACK = "httpRequests1hGroups"

# The API returns at most this many groups per request; a full page may be cut off.
ROW_CAP = 10_000

KEY = ["zone", "ts", "path", "country", "status"]
HOUR_KEY = ["ts", "path", "country", "status"]

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.ShortType()),
        T.StructField("count", T.LongType()),
        T.StructField("sample_interval", T.DoubleType()),
        T.StructField("est_requests", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]
MEASURES = ["count", "sample_interval", "est_requests", "bytes"]

PULLS_SCHEMA = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("since", T.TimestampType()),
        T.StructField("until", T.TimestampType()),
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("ray_id", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("sample_interval", T.DoubleType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

RANGES_SCHEMA = T.StructType(
    [
        T.StructField("range_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("since", T.StringType()),
        T.StructField("until", T.StringType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("match_kind", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)

REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("region_key", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "requests_hourly": ARCHIVE_SCHEMA,
    "api_pulls": PULLS_SCHEMA,
    "raw_requests": RAW_SCHEMA,
    "backfill_ranges": RANGES_SCHEMA,
    "path_rules": RULES_SCHEMA,
    "geo_regions": REGIONS_SCHEMA,
}

# One adaptive group as the API returns it.  Numbers are read as text, since 5, 5.0 and "5" all occur.
ADAPTIVE_GROUP = T.StructType(
    [
        T.StructField("count", T.StringType()),
        T.StructField(
            "dimensions",
            T.StructType(
                [
                    T.StructField("datetimeHour", T.StringType()),
                    T.StructField("clientRequestPath", T.StringType()),
                    T.StructField("clientCountryName", T.StringType()),
                    T.StructField("edgeResponseStatus", T.StringType()),
                ]
            ),
        ),
        T.StructField("sum", T.StructType([T.StructField("edgeResponseBytes", T.StringType())])),
        T.StructField("avg", T.StructType([T.StructField("sampleInterval", T.StringType())])),
    ]
)

# One hourly-totals group of the fallback dataset.
FALLBACK_GROUP = T.StructType(
    [
        T.StructField("dimensions", T.StructType([T.StructField("datetime", T.StringType())])),
        T.StructField(
            "sum",
            T.StructType(
                [
                    T.StructField("requests", T.StringType()),
                    T.StructField("bytes", T.StringType()),
                    T.StructField(
                        "countryMap",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("clientCountryName", T.StringType()),
                                    T.StructField("requests", T.StringType()),
                                ]
                            )
                        ),
                    ),
                    T.StructField(
                        "responseStatusMap",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("edgeResponseStatus", T.StringType()),
                                    T.StructField("requests", T.StringType()),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# The data of a response, below its envelope.
DATA_SCHEMA = T.StructType(
    [
        T.StructField(
            "viewer",
            T.StructType(
                [
                    T.StructField(
                        "zones",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField(ADAPTIVE, T.ArrayType(ADAPTIVE_GROUP)),
                                    T.StructField(FALLBACK, T.ArrayType(FALLBACK_GROUP)),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)
