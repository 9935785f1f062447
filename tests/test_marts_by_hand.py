"""Marts over a handful of flights, with figures worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators import marts, staging
from tarmac.schemas import SNAPSHOT


def at(hour, minute=0, day=1):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


AS_OF = at(10)
FLIGHTS = [  # number, status, bucket, delay, origin, scheduled
    ("QX 1", "expected", "delayed", 15.0, ("QAAA", "Aton"), at(10)),
    ("QX 2", None, "delayed", 20.0, ("QAAA", "Bton"), at(12)),
    ("QX 3", "arrived", "delayed", 40.0, ("QBBB", "Cton"), at(10)),
    ("QX 4", "expected", "delayed", 1.0, ("QAAA", "Aton"), at(8)),
    ("QX 5", "expected", "on_time", -6.0, ("QBBB", "Cton"), at(0, 30, day=2)),
    ("QX 6", "expected", "unknown", None, ("QCCC", "Dton"), at(10)),
    ("QX 7", "expected", "delayed", 30.0, ("QCCC", "Dton"), at(12, 1)),
]


@pytest.fixture(scope="module")
def latest(spark):
    rows = [(n, status, "Qair", name, sched, None, icao, "QQQ", delay, bucket, AS_OF)
            for n, status, bucket, delay, (icao, name), sched in FLIGHTS]
    return staging.latest_arrivals(spark.createDataFrame(rows, SNAPSHOT))


def rows(df, *drop):
    timed = df.drop(*drop).withColumns({c: F.date_format(c, "dd HH:mm") for c, t in df.dtypes if t == "timestamp"})
    return {tuple(r) for r in timed.collect()}


def test_currently_delayed_includes_both_ends_and_a_missing_status(latest):
    found = marts.currently_delayed(latest, F.lit(AS_OF)).select("flight_number").collect()
    assert {r[0] for r in found} == {"QX 1", "QX 2", "QX 4"}


def test_top_origins(latest):
    assert rows(marts.top_origins(marts.delay_by_origin(latest), 2)) == {
        (1, "QCCC", "Dton", 2, 1, 30.0, 30.0), (2, "QBBB", "Cton", 2, 1, 17.0, 40.0)}


def test_delay_by_day(latest):
    assert rows(marts.delay_by_day(latest)) == {
        (dt.date(2026, 3, 1), 6, 5, 21.2, 21.2), (dt.date(2026, 3, 2), 1, 0, -6.0, None)}


def test_delay_by_airline(latest):
    assert rows(marts.delay_by_airline(latest)) == {("QQQ", "Qair", 7, 5, 16.67, 40.0)}


def test_a_delay_of_exactly_the_threshold_is_on_time(latest):
    assert rows(marts.delay_by_origin(latest, 15)) == {
        ("QAAA", "Bton", 3, 1, 12.0, 20.0), ("QBBB", "Cton", 2, 1, 17.0, 40.0), ("QCCC", "Dton", 2, 1, 30.0, 30.0)}
    assert rows(marts.delay_distribution(latest, 15)) == {
        ("01 10:00", "QAAA", "Aton", 1, 0, 15.0, 15.0), ("01 12:00", "QAAA", "Bton", 1, 1, 20.0, 20.0),
        ("01 10:00", "QBBB", "Cton", 1, 1, 40.0, 40.0), ("01 08:00", "QAAA", "Aton", 1, 0, 1.0, 1.0),
        ("02 00:30", "QBBB", "Cton", 1, 0, -6.0, -6.0), ("01 10:00", "QCCC", "Dton", 1, 0, None, None),
        ("01 12:01", "QCCC", "Dton", 1, 1, 30.0, 30.0)}
    assert rows(marts.delay_trend(latest, 15), "scheduled_arrival_date", "scheduled_arrival_hour") == {
        ("01 10:00", 3, 1, 27.5, 40.0), ("01 12:00", 1, 1, 20.0, 20.0), ("01 08:00", 1, 0, 1.0, None),
        ("02 00:30", 1, 0, -6.0, None), ("01 12:01", 1, 1, 30.0, 30.0)}
