"""The API source: one request per 24-hour chunk, answers landed as rows, token kept out."""

from __future__ import annotations

import datetime as dt
import json
from edgetally.schema import ADAPTIVE
from edgetally.sources import api

UTC = dt.timezone.utc


def test_payload_has_window_and_no_token():
    p = api.graphql_payload("zone1", ADAPTIVE, dt.datetime(2026, 6, 1, tzinfo=UTC), dt.datetime(2026, 6, 2, tzinfo=UTC))
    assert p["variables"] == {"zone": "zone1", "since": "2026-06-01T00:00:00Z", "until": "2026-06-02T00:00:00Z", "limit": 10000}
    assert ADAPTIVE in p["query"] and "token" not in json.dumps(p).lower()
