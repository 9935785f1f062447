"""Small helpers shared by the tests."""

from __future__ import annotations

import collections
import datetime
import json
import math


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def json_bag(values) -> collections.Counter:
    return collections.Counter(json.dumps(json.loads(v), sort_keys=True) for v in values)


def polls_frame(spark, bodies, polled=None, statuses=None, interval_s=300):
    """A poll table from body texts, polled five minutes apart from 2026-03-01 10:00."""
    start = datetime.datetime(2026, 3, 1, 10, 0, tzinfo=datetime.timezone.utc)
    rows = []
    for i, body in enumerate(bodies):
        at = polled[i] if polled else start + datetime.timedelta(minutes=5 * i)
        status = statuses[i] if statuses else 200
        rows.append((i + 1, "QTST", at, interval_s, status, body))
    return spark.createDataFrame(
        rows, "poll_id BIGINT, airport_icao STRING, polled_at TIMESTAMP, interval_s INT, http_status INT, body STRING"
    )
