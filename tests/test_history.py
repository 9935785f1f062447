"""Flight histories and monitoring gaps over a few rows, worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import bag, polls_frame
from tarmac.operators import history, ingest, staging
from tarmac.schemas import SNAPSHOT


def at(hour, minute=0, day=1):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def snapshot(number, when, status="expected", delay=0.0):
    return (number, status, None, None, at(12, day=3), None, None, None, delay, "on_time", when)


def test_periods_go_on_over_midnight_and_return_to_earlier_values(spark):
    rows = [
        snapshot("QX 1", at(10)), snapshot("QX 1", at(23)),
        snapshot("QX 1", at(5, day=2)),  # a whole day without a change
        snapshot("QX 1", at(1, day=3)), snapshot("QX 1", at(2, day=3), delay=7.0), snapshot("QX 1", at(3, day=3)),
        snapshot(" QX 1", at(3, day=3), status="arrived"),  # loses to "expected" at the same time
        snapshot("QX 1", None, status="cancelled"),
        snapshot(None, at(10), delay=None), snapshot(None, at(9, day=5), delay=None), snapshot(None, at(9, day=5), delay=None),
    ]
    staged = staging.stage(spark.createDataFrame(rows, SNAPSHOT))
    got = history.flight_changes(staged).select("flight_number", "valid_from", "valid_to", "status", "delay_minutes", "snapshots")
    stamp = lambda c: F.date_format(c, "dd HH").alias(c)
    assert bag(got.select("flight_number", stamp("valid_from"), stamp("valid_to"), "status", "delay_minutes", "snapshots").collect()) == bag([
        ("QX 1", "01 10", "03 02", "expected", 0.0, 4),
        ("QX 1", "03 02", "03 03", "expected", 7.0, 1),
        ("QX 1", "03 03", None, "expected", 0.0, 1),
        (None, "01 10", None, "expected", None, 2),
    ])
    assert history.flight_changes(staged.limit(0)).count() == 0


def test_gaps_count_failed_polls_at_both_ends(spark):
    """Windows reach five minutes either side; touching ones leave no gap."""
    times = [at(10), at(10, 10), at(10, 15), at(10, 20), at(10, 25), at(10, 30), at(23, 50), at(0, 40, day=2), at(1, 0, day=2)]
    statuses = [200, 200, 500, 500, 500, 200, 204, 200, 500]
    got = ingest.monitoring_gaps(polls_frame(spark, ["{}"] * 9, times, statuses))
    stamp = lambda c: F.date_format(c, "dd HH:mm").alias(c)
    assert bag(got.select("airport_icao", stamp("gap_start"), stamp("gap_end"), "gap_minutes", "failed_polls").collect()) == bag([
        ("QTST", "01 10:15", "01 10:25", 10.0, 3),
        ("QTST", "01 10:35", "01 23:45", 790.0, 0),
        ("QTST", "01 23:55", "02 00:35", 40.0, 0),
    ])
    assert ingest.monitoring_gaps(polls_frame(spark, ["x", "x"])).count() == 0
