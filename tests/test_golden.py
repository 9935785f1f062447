"""Three hand-worked polls through every layer: snapshots, latest state, marts, checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import bag, polls_frame
from tarmac.operators import checks, ingest, marts, staging
from tarmac.plans import refresh
from tarmac.schemas import SNAPSHOT_COLUMNS

# Made-up arrivals board responses for the test: flights, airlines and
# airports are invented.
POLL_1 = """{"arrivals": [
  {"number": "AA 100", "status": "Expected", "airline": {"name": "Alpha", "icao": "AAA"}, "departure": {"airport": {"name": "Frankfurt", "icao": "EDDF"}}, "arrival": {"scheduledTime": {"utc": "2026-03-01 10:05Z"}, "revisedTime": {"utc": "2026-03-01 10:05Z"}}},
  {"number": "BB 200", "status": "Delayed", "airline": {"name": "Beta", "icao": "BBB"}, "departure": {"airport": {"name": "Frankfurt", "icao": "EDDF"}}, "arrival": {"scheduledTime": {"utc": "2026-03-01 10:05Z"}, "revisedTime": {"utc": "2026-03-01 10:20Z"}}},
  {"number": "CC 300", "status": "Cancelled", "departure": {"airport": {"name": "London", "icao": "EGLL"}}, "arrival": {"scheduledTime": {"utc": "2026-03-01 10:05Z"}}},
  {"number": "DD 400", "status": "Approaching", "departure": {"airport": {"name": "London", "icao": "EGLL"}}, "arrival": {"scheduledTime": {"utc": "2026-03-01 10:30Z"}, "revisedTime": {"utc": "2026-03-01 10:23Z"}}}]}"""
POLL_2 = """{"arrivals": [
  {"number": " AA 100 ", "status": "Arrived", "airline": {"name": "Alpha", "icao": "AAA"}, "departure": {"airport": {"name": "Frankfurt", "icao": "EDDF"}}, "arrival": {"scheduledTime": {"utc": "2026-03-01 10:05Z"}, "revisedTime": {"utc": "2026-03-01 10:21Z"}}},
  {"number": "EE 500", "status": "Canceled", "departure": {"airport": {"name": "Elsewhere"}}, "arrival": {"scheduledTime": {"utc": "2026-03-01 23:55Z"}, "revisedTime": {"utc": "2026-03-02 00:25Z"}}},
  {"status": "Expected", "departure": {"airport": {"name": "London", "icao": "EGLL"}}, "arrival": {"scheduledTime": {"utc": "junk"}, "revisedTime": {"utc": "2026-03-01 10:40Z"}}}]}"""
POLL_3 = '{"arrivals": []}'


def T(h, m, day=1):
    return dt.datetime(2026, 3, day, h, m)


@pytest.fixture(scope="module")
def latest(spark):
    polls = polls_frame(spark, [POLL_1, POLL_2, POLL_3])
    snaps = ingest.normalize(polls).select(*SNAPSHOT_COLUMNS)
    return staging.latest_arrivals(snaps).cache()


def test_poll_snapshot_counts(spark):
    polls = polls_frame(spark, [POLL_1, POLL_2, POLL_3])
    counts = {r.poll_id: r.arrivals for r in ingest.poll_counts(polls).collect()}
    assert counts == {1: 4, 2: 3, 3: 0}


def test_latest_rows(latest):
    got = bag(latest.select("flight_number", "scheduled_arrival_utc", "status", "delay_minutes", "status_bucket").collect())
    assert got == bag([
        ("AA 100", T(10, 5), "arrived", 16.0, "delayed"),
        ("BB 200", T(10, 5), "delayed", 15.0, "delayed"),
        ("CC 300", T(10, 5), "cancelled", None, "unknown"),
        ("DD 400", T(10, 30), "unknown", -7.0, "on_time"),
        ("EE 500", T(23, 55), "unknown", 30.0, "delayed"),
        (None, None, "expected", None, "unknown"),
    ])


def test_buckets_at_15(latest):
    got = {r.flight_number: r.bucket_15 for r in marts.latest_buckets(latest, 15).collect()}
    assert got == {"AA 100": "delayed", "BB 200": "on_time", "CC 300": "unknown",
                   "DD 400": "on_time", "EE 500": "delayed", None: "unknown"}


def test_distribution(latest):
    assert bag(marts.delay_distribution(latest).collect()) == bag([
        (T(10, 5), "EDDF", "Frankfurt", 2, 2, 15.5, 16.0),
        (T(10, 5), "EGLL", "London", 1, 0, None, None),
        (T(10, 30), "EGLL", "London", 1, 0, -7.0, -7.0),
        (T(23, 55), None, "Elsewhere", 1, 1, 30.0, 30.0),
        (None, "EGLL", "London", 1, 0, None, None),
    ])


def test_trend(latest):
    got = bag(marts.delay_trend(latest).select(
        "scheduled_arrival_utc", "scheduled_arrival_hour", "total_flights", "delayed_flights",
        "avg_delay_minutes", "avg_delayed_flight_minutes").collect())
    assert got == bag([
        (T(10, 5), 10, 3, 2, 15.5, 15.5),
        (T(10, 30), 10, 1, 0, -7.0, None),
        (T(23, 55), 23, 1, 1, 30.0, 30.0),
        (None, None, 1, 0, None, None),
    ])


def test_hourly_mean_is_not_a_mean_of_means(latest):
    hour10 = marts.delay_by_hour(latest).where("scheduled_arrival_hour = 10").collect()
    assert [r.avg_delay_minutes for r in hour10] == [8.0]


def test_check_suite(spark, latest):
    polls = polls_frame(spark, [POLL_1, POLL_2, POLL_3])
    raw = ingest.normalize(polls).select(*SNAPSHOT_COLUMNS)
    models = {
        "staging": staging.stage(raw),
        "latest_arrivals": latest,
        "recent_arrivals": staging.recent_arrivals(latest),
        "delay_distribution": marts.delay_distribution(latest),
        "delay_trend": marts.delay_trend(latest),
    }
    report = checks.run_checks(models).orderBy("check_id").collect()
    assert [r.failures for r in report] == [1, 0, 0, 1, 1, 1, 1, 1]
    assert [r.passed for r in report] == [False, True, True, False, False, False, False, False]


def test_refresh_writes_marts_and_reports(spark, scratch):
    polls = polls_frame(spark, [POLL_1, POLL_2, POLL_3])
    raw = ingest.normalize(polls).select(*SNAPSHOT_COLUMNS)
    result = refresh.refresh(spark, raw, scratch)
    assert [r.failures for r in result.report.orderBy("check_id").collect()] == [1, 0, 0, 1, 1, 1, 1, 1]
    assert spark.read.parquet(result.marts["recent_arrivals"]).count() == 6
    assert spark.read.parquet(result.marts["delay_distribution"]).agg(F.sum("total_flights")).first()[0] == 6
    with pytest.raises(refresh.ChecksFailed):
        refresh.refresh(spark, raw, scratch, raise_on_failure=True)


def test_views_are_registered(spark):
    polls = polls_frame(spark, [POLL_1, POLL_2, POLL_3])
    refresh.register_views(ingest.normalize(polls).select(*SNAPSHOT_COLUMNS))
    assert spark.sql("SELECT count(*) FROM latest_arrivals").first()[0] == 6
    assert spark.sql("SELECT count(*) FROM staging").first()[0] == 7


def test_command_line_refresh(spark, scratch, sf001):
    from tarmac import cli

    assert cli.main(["refresh", "--raw", f"{sf001}/arrivals_raw.parquet", "--root", f"{scratch}/marts"], spark) == 0
    assert cli.main(["scheduled-refresh", "--lake-lines", f"{sf001}/lake_lines.parquet", "--root",
                     f"{scratch}/marts2", "--fail-on-checks"], spark) == 1
    assert cli.main(["publish", "--polls", f"{sf001}/poll_responses.parquet", "--topic-folder", f"{scratch}/topic",
                     "--quarantine", f"{scratch}/bad"], spark) == 0
    assert spark.read.parquet(f"{scratch}/topic").count() == jobs_normalized_count(spark, sf001)
    assert cli.main(["land", "--topic-folder", f"{sf001}/topic_messages.parquet", "--lake", f"{scratch}/lake",
                     "--checkpoint", f"{scratch}/ck", "--once"], spark) == 0
    from tarmac.plans import jobs
    from tarmac.sources import lake

    assert lake.read_lake(spark, f"{scratch}/lake").count() == jobs.decode_wire_messages(spark, sf001).count()


def jobs_normalized_count(spark, tables_dir):
    from tarmac.plans import jobs

    return jobs.normalize_polls(spark, tables_dir).count()


def test_refresh_leaves_nothing_outside_its_root(spark, scratch):
    import os

    polls = polls_frame(spark, [POLL_1, POLL_2, POLL_3])
    raw = ingest.normalize(polls).select(*SNAPSHOT_COLUMNS)
    shared = spark.sparkContext.getCheckpointDir().replace("file:", "")
    held = lambda: {os.path.join(d, f) for d, _, files in os.walk(shared) for f in files}
    before = held()
    result = refresh.refresh(spark, raw, scratch)
    assert result.report.count() == 8
    assert held() == before
