"""Jobs over the stored tables, checked against DuckDB SQL or a brute-force version."""

import collections
import datetime as dt
import json
import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import bag
from tarmac.operators import checks, codes, history, ingest, lake_ops, marts, staging
from tarmac.sources import lake
from tarmac.functions import wire
from tarmac.plans import airports, incremental, jobs, refresh, stream_jobs

SQL = {
    "stage_snapshots": staging.STAGE_SNAPSHOTS_SQL,
    "latest_arrivals": staging.LATEST_ARRIVALS_SQL,
    "recent_arrivals": staging.RECENT_ARRIVALS_SQL,
    "delay_distribution": marts.DELAY_DISTRIBUTION_SQL,
    "delay_distribution_15": marts.DELAY_DISTRIBUTION_15_SQL,
    "delay_trend": marts.DELAY_TREND_SQL,
    "delay_trend_15": marts.DELAY_TREND_15_SQL,
    "delay_by_origin": marts.DELAY_BY_ORIGIN_SQL,
    "delay_by_origin_15": marts.DELAY_BY_ORIGIN_15_SQL,
    "delay_by_airline": marts.DELAY_BY_AIRLINE_SQL,
    "stream_currently_delayed": marts.CURRENTLY_DELAYED_SQL,
    "delay_by_hour": marts.DELAY_BY_HOUR_SQL,
    "delay_by_day": marts.DELAY_BY_DAY_SQL,
    "latest_buckets_15": marts.LATEST_BUCKETS_15_SQL,
    "top_delay_origins": marts.TOP_DELAY_ORIGINS_SQL,
    "currently_delayed": marts.CURRENTLY_DELAYED_SQL,
    "check_suite": checks.CHECK_SUITE_SQL,
    "check_not_null": checks.CHECK_NOT_NULL_SQL,
    "check_accepted_values": checks.CHECK_ACCEPTED_VALUES_SQL,
    "check_failing_rows": checks.CHECK_FAILING_ROWS_SQL,
    "check_snapshot_key_unique": checks.CHECK_SNAPSHOT_KEY_UNIQUE_SQL,
    "dedupe_raw_snapshots": checks.DEDUPE_RAW_SNAPSHOTS_SQL,
    "mart_totals_reconciliation": checks.MART_TOTALS_RECONCILIATION_SQL,
    "reload_raw_from_lake": lake.RELOAD_RAW_FROM_LAKE_SQL,
    "load_lake_with_iata": lake.LOAD_LAKE_WITH_IATA_SQL,
    "incremental_raw_load": lake.INCREMENTAL_RAW_LOAD_SQL,
    "late_lake_days": lake_ops.LATE_LAKE_DAYS_SQL,
    "lake_duplicate_lines_by_day": lake_ops.LAKE_DUPLICATE_LINES_BY_DAY_SQL,
    "uncommitted_lake_files": lake_ops.UNCOMMITTED_LAKE_FILES_SQL,
    "compact_lake_files": lake_ops.COMPACT_LAKE_FILES_SQL,
    "normalize_polls": ingest.NORMALIZE_POLLS_SQL,
    "normalize_polls_15": ingest.NORMALIZE_POLLS_15_SQL,
    "flatten_poll_arrivals": ingest.FLATTEN_POLL_ARRIVALS_SQL,
    "flatten_with_iata": ingest.FLATTEN_WITH_IATA_SQL,
    "parse_poll_times": ingest.PARSE_POLL_TIMES_SQL,
    "poll_arrival_counts": ingest.POLL_ARRIVAL_COUNTS_SQL,
    "quarantine_bad_polls": ingest.QUARANTINE_BAD_POLLS_SQL,
    "status_mapping_counts": ingest.STATUS_MAPPING_COUNTS_SQL,
    "poll_window_filter": ingest.POLL_WINDOW_FILTER_SQL,
    "flight_class_filter": ingest.FLIGHT_CLASS_FILTER_SQL,
    "polls_to_recent_arrivals": ingest.POLLS_TO_RECENT_ARRIVALS_SQL,
    "wire_roundtrip": wire.WIRE_ROUNDTRIP_SQL,
    "refresh_warehouse": refresh.REFRESH_WAREHOUSE_SQL,
    "scheduled_refresh_from_lake": refresh.SCHEDULED_REFRESH_FROM_LAKE_SQL,
    "decode_wire_messages": wire.DECODE_WIRE_MESSAGES_SQL,
    "decode_wire_drop_nan": wire.DECODE_WIRE_DROP_NAN_SQL,
    "land_topic_to_lake": wire.LANDED_ROWS_SQL,
    "stream_quarantine_bad_messages": wire.QUARANTINED_MESSAGES_SQL,
    "stream_latest_from_topic": staging.latest_arrivals_sql(wire.LANDED_ROWS_SQL),
    "rank_snapshots": staging.RANK_SNAPSHOTS_SQL,
    "monitoring_gaps": ingest.MONITORING_GAPS_SQL,
    "multi_airport_marts": airports.DELAY_BY_AIRPORT_SQL,
    "flight_change_history": history.FLIGHT_CHANGES_SQL,
    "backfill_iata_codes": codes.FILLED_IATA_CODES_SQL,
    "incremental_mart_refresh": incremental.DELAY_TREND_OF_LAKE_SQL,
    "topic_to_dashboard_marts": staging.over_rows_sql(marts.DELAY_DISTRIBUTION_SQL, wire.LANDED_ROWS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("arrivals_raw", "poll_responses", "topic_messages", "lake_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_sql(spark, tables_dir, name):
    df = getattr(jobs if hasattr(jobs, name) else stream_jobs, name)(spark, tables_dir)
    cols, rows = duck(tables_dir, SQL[name])
    assert df.columns == cols
    assert bag(df.collect()) == bag(rows)


# --- brute force over the poll table -------------------------------------

_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})$")
_MAP = {"Arrived": "arrived", "Expected": "expected", "Cancelled": "cancelled", "Delayed": "delayed"}


def parse_time(text):
    m = _TIME.match(text) if isinstance(text, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), int((frac or "0").ljust(6, "0")[:6]))
    except ValueError:
        return None
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t


def good_body(status, body):
    if status not in (200, 204):
        return False, None
    if body is None or body.strip() == "":
        return True, {}
    try:
        obj = json.loads(body)
    except ValueError:
        return False, None
    return (True, obj) if isinstance(obj, dict) else (False, None)


def brute_normalize(tables_dir, threshold=0.0):
    rows = duckdb.sql(f"SELECT poll_id, polled_at, http_status, body FROM '{tables_dir}/poll_responses.parquet'").fetchall()
    out = []
    for pid, polled, status, body in rows:
        ok, obj = good_body(status, body)
        if not ok:
            continue
        for pos, e in enumerate(obj.get("arrivals") or []):
            airline = e.get("airline") or {}
            airport = (e.get("departure") or {}).get("airport") or {}
            arr = e.get("arrival") or {}
            s = parse_time((arr.get("scheduledTime") or {}).get("utc"))
            r = parse_time((arr.get("revisedTime") or {}).get("utc"))
            delay = (r - s) / dt.timedelta(minutes=1) if s and r else None
            bucket = "unknown" if delay is None else ("delayed" if delay > threshold else "on_time")
            out.append((pid, pos, e.get("number"), _MAP.get(e.get("status"), "unknown"), airline.get("name"),
                        airport.get("name"), s, r, airport.get("icao"), airline.get("icao"), delay, bucket,
                        polled.astimezone(dt.timezone.utc).replace(tzinfo=None)))
    return out


@pytest.mark.parametrize("name,threshold", [("normalize_polls", 0.0), ("normalize_polls_15", 15.0)])
def test_normalize_matches_brute_force(spark, tables_dir, name, threshold):
    got = getattr(jobs, name)(spark, tables_dir).collect()
    assert bag(got) == bag(brute_normalize(tables_dir, threshold))


def test_poll_counts_and_quarantine_match_brute_force(spark, tables_dir):
    rows = duckdb.sql(f"SELECT poll_id, http_status, body FROM '{tables_dir}/poll_responses.parquet'").fetchall()
    expected, bad = {}, {}
    for pid, status, body in rows:
        ok, obj = good_body(status, body)
        expected[pid] = (ok, len(obj.get("arrivals") or []) if ok else 0)
        if not ok:
            bad[pid] = "http_error" if status not in (200, 204) else "unparseable"
    got = {r.poll_id: (r.good, r.arrivals) for r in jobs.poll_arrival_counts(spark, tables_dir).collect()}
    assert got == expected
    assert {r.poll_id: r.reason for r in jobs.quarantine_bad_polls(spark, tables_dir).collect()} == bad
    streamed = {r.poll_id: (r.good, r.arrivals) for r in stream_jobs.stream_poll_counts(spark, tables_dir).collect()}
    assert streamed == expected


def test_status_mapping_counts_match_brute_force(spark, tables_dir):
    counts = collections.Counter()
    rows = duckdb.sql(f"SELECT http_status, body FROM '{tables_dir}/poll_responses.parquet'").fetchall()
    for status, body in rows:
        ok, obj = good_body(status, body)
        for e in (obj.get("arrivals") or []) if ok else []:
            counts[e.get("status")] += 1
    got = {r.raw_status: (r.status, r.elements) for r in jobs.status_mapping_counts(spark, tables_dir).collect()}
    assert got == {k: (_MAP.get(k, "unknown"), n) for k, n in counts.items()}


def test_decode_matches_brute_force(spark, tables_dir):
    rows = duckdb.sql(f"SELECT topic_partition, msg_offset, msg_value FROM '{tables_dir}/topic_messages.parquet'").fetchall()
    kept, strict = set(), set()
    for part, off, value in rows:
        text = None if value is None else bytes(value).decode("utf-8", "replace")
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            kept.add((part, off))
            try:
                json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
                strict.add((part, off))
            except ValueError:
                pass
    lenient = jobs.decode_wire_messages(spark, tables_dir)
    assert collections.Counter((r.topic_partition, r.msg_offset) for r in lenient.collect()) == collections.Counter(
        [(p, o) for p, o, _ in rows if (p, o) in kept])
    dropped = {(r.topic_partition, r.msg_offset) for r in jobs.decode_wire_drop_nan(spark, tables_dir).collect()}
    assert dropped == strict
    assert not lenient.where(F.isnan("delay_minutes")).count()


def test_wire_roundtrip_is_exact(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/arrivals_raw.parquet")
    clean = raw.withColumn("delay_minutes", F.when(~F.isnan("delay_minutes"), F.col("delay_minutes")))
    assert bag(jobs.wire_roundtrip(spark, tables_dir).collect()) == bag(clean.collect())


def test_polls_to_recent_arrivals_ignores_double_stored_polls(spark, tables_dir):
    polls = spark.read.parquet(f"{tables_dir}/poll_responses.parquet")
    once = polls.dropDuplicates(["airport_icao", "polled_at", "body"])
    from tarmac.operators import ingest
    from tarmac.schemas import SNAPSHOT_COLUMNS

    def recent(p):
        return staging.recent_arrivals(staging.latest_arrivals(ingest.normalize(p).select(*SNAPSHOT_COLUMNS)))

    assert bag(recent(once).collect()) == bag(jobs.polls_to_recent_arrivals(spark, tables_dir).collect())


def test_refresh_reports_match_check_sql(spark, tables_dir):
    _, from_lake = duck(tables_dir, refresh.SCHEDULED_REFRESH_FROM_LAKE_SQL)
    assert bag(jobs.scheduled_refresh_from_lake(spark, tables_dir).collect()) == bag(from_lake)
    _, from_raw = duck(tables_dir, checks.CHECK_SUITE_SQL)
    assert bag(jobs.refresh_warehouse(spark, tables_dir).collect()) == bag(from_raw)


def good_elements(tables_dir):
    rows = duckdb.sql(
        f"SELECT poll_id, polled_at, interval_s, http_status, body FROM '{tables_dir}/poll_responses.parquet'").fetchall()
    for pid, polled, interval, status, body in rows:
        ok, obj = good_body(status, body)
        if ok:
            for pos, e in enumerate(obj.get("arrivals") or []):
                yield pid, pos, polled.astimezone(dt.timezone.utc).replace(tzinfo=None), interval, e


def _get(e, *path):
    for p in path:
        e = e.get(p) if isinstance(e, dict) else None
    return e


def test_explode_matches_brute_force(spark, tables_dir):
    got = collections.Counter((r.poll_id, r.position, json.dumps(json.loads(r.element), sort_keys=True))
                              for r in jobs.explode_poll_arrivals(spark, tables_dir).collect())
    want = collections.Counter((p, i, json.dumps(e, sort_keys=True)) for p, i, _, _, e in good_elements(tables_dir))
    assert got == want


def test_flatten_and_times_match_brute_force(spark, tables_dir):
    els = list(good_elements(tables_dir))
    flat = [(p, i, _get(e, "number"), _get(e, "status"), _get(e, "airline", "name"), _get(e, "departure", "airport", "name"),
             _get(e, "arrival", "scheduledTime", "utc"), _get(e, "arrival", "revisedTime", "utc"),
             _get(e, "departure", "airport", "icao"), _get(e, "airline", "icao")) for p, i, _, _, e in els]
    assert bag(jobs.flatten_poll_arrivals(spark, tables_dir).collect()) == bag(flat)
    iata = [(p, i, _get(e, "number"), _get(e, "departure", "airport", "icao"), _get(e, "departure", "airport", "iata"),
             _get(e, "airline", "icao"), _get(e, "airline", "iata")) for p, i, _, _, e in els]
    assert bag(jobs.flatten_with_iata(spark, tables_dir).collect()) == bag(iata)
    times = []
    for p, i, _, _, e in els:
        s, r = _get(e, "arrival", "scheduledTime", "utc"), _get(e, "arrival", "revisedTime", "utc")
        times.append((p, i, s, parse_time(s), r, parse_time(r)))
    assert bag(jobs.parse_poll_times(spark, tables_dir).collect()) == bag(times)


def test_request_filters_match_brute_force(spark, tables_dir):
    snaps = {(r[0], r[1]): r for r in brute_normalize(tables_dir)}
    window, classes = [], []
    for p, i, polled, interval, e in good_elements(tables_dir):
        row = snaps[(p, i)]
        at = row[7] or row[6]
        w = dt.timedelta(minutes=max(5, math.ceil(interval / 60)))
        if at is not None and polled - w <= at <= polled + w:
            window.append(row)
        if _get(e, "codeshareStatus") != "IsCodeshared":
            classes.append(row)
    assert bag(jobs.poll_window_filter(spark, tables_dir).collect()) == bag(window)
    assert bag(jobs.flight_class_filter(spark, tables_dir).collect()) == bag(classes)


def iso(t):
    if t is None:
        return None
    t = t.replace(tzinfo=None)
    return t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else "") + "+00:00"


def test_encode_matches_brute_force(spark, tables_dir):
    from tarmac.schemas import WIRE_KEYS

    raw = duckdb.sql(f"SELECT * FROM '{tables_dir}/arrivals_raw.parquet'")
    cols = raw.columns
    want = collections.Counter()
    for r in raw.fetchall():
        rec = dict(zip(cols, r))
        obj = {}
        for k in WIRE_KEYS:
            v = rec[k]
            if k in ("scheduled_arrival_utc", "revised_arrival_utc", "ingested_at"):
                v = iso(v.astimezone(dt.timezone.utc) if v is not None else None)
            elif k == "delay_minutes" and v is not None and math.isnan(v):
                v = None
            obj[k] = v
        want[json.dumps(obj)] += 1
    got = collections.Counter()
    for r in jobs.encode_wire_messages(spark, tables_dir).collect():
        obj = json.loads(r.value)
        assert list(obj) == list(WIRE_KEYS)
        got[json.dumps(obj)] += 1
    assert got == want


def test_decoded_values_match_brute_force(spark, tables_dir):
    from tarmac.schemas import SNAPSHOT_COLUMNS

    rows = duckdb.sql(f"SELECT topic_partition, msg_offset, msg_value FROM '{tables_dir}/topic_messages.parquet'").fetchall()
    want = []
    for part, off, value in rows:
        text = None if value is None else bytes(value).decode("utf-8", "replace")
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        out = [part, off]
        for k in SNAPSHOT_COLUMNS:
            v = obj.get(k)
            if k in ("scheduled_arrival_utc", "revised_arrival_utc", "ingested_at"):
                v = parse_time(v) if isinstance(v, str) else None
            elif k == "delay_minutes":
                try:
                    v = None if v is None or isinstance(v, bool) else float(v)
                except (TypeError, ValueError):
                    v = None
                v = None if v is not None and (math.isnan(v) or math.isinf(v)) else v
            elif v is not None and not isinstance(v, str):
                v = json.dumps(v)
            out.append(v)
        want.append(tuple(out))
    assert bag(jobs.decode_wire_messages(spark, tables_dir).collect()) == bag(want)
