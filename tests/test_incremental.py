"""Refreshes that load only new lake files, and the marts of several airports."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import bag, polls_frame
from tarmac import cli
from tarmac.operators import codes
from tarmac.plans import airports, incremental
from tarmac.sources import tables

LINES = "lake_file string, line_no int, line string, file_modified_at timestamp"


def line(number, seen, delay):
    # A made-up snapshot, scheduled on 2026-03-01 or, for QX 2, the day after.
    day = 2 if number == "QX 2" else 1
    return json.dumps({
        "flight_number": number, "status": "expected", "scheduled_arrival_utc": f"2026-03-0{day}T10:00:00+00:00",
        "origin_icao": "QAAA", "delay_minutes": delay, "status_bucket": "delayed", "ingested_at": f"2026-03-01T0{seen}:00:00+00:00",
    })


def files(spark, *contents):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(f"lake/dt=2026-03-01/part-{i}.json", n, text, start + dt.timedelta(hours=i))
            for i, lines in enumerate(contents) for n, text in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES)


def trend(spark):
    return {(r.day, r.total_flights, r.avg_delay_minutes) for r in
            spark.table("delay_trend").select(F.dayofmonth("scheduled_arrival_utc").alias("day"), "total_flights", "avg_delay_minutes").collect()}


def test_each_run_loads_only_new_files(spark, scratch):
    first = [line("QX 1", 3, 5.0), line("QX 2", 3, 8.0)]
    second = [line("QX 1", 4, 20.0), line("QX 2", 2, 99.0), line("QX 3", 1, 10.0)]  # newer, late and new
    assert incremental.refresh_new_files(spark, files(spark, first), scratch).report.count() == 8
    assert trend(spark) == {(1, 1, 5.0), (2, 1, 8.0)}
    incremental.refresh_new_files(spark, files(spark, first, second), scratch)
    assert trend(spark) == {(1, 2, 15.0), (2, 1, 8.0)}
    assert incremental.read_raw(spark, scratch).count() == 5
    assert incremental.refresh_new_files(spark, files(spark, first, second), scratch) is None

    with pytest.raises(Exception, match="lake line is not"):
        incremental.refresh_new_files(spark, files(spark, first, second, [line("QX 4", 5, 1.0), "junk"]), scratch)
    assert incremental.read_raw(spark, scratch).count() == 5
    incremental.refresh_new_files(spark, files(spark, first, second, first), scratch)  # replayed lines
    assert trend(spark) == {(1, 2, 15.0), (2, 1, 8.0)}


def test_command_line_loads_new_files_once(spark, scratch, capsys):
    files(spark, [line("QX 1", 3, 5.0)]).write.parquet(f"{scratch}/lines")
    call = ["refresh-new-files", "--lake-lines", f"{scratch}/lines", "--root", f"{scratch}/warehouse"]
    assert cli.main(call, spark) == 0
    assert trend(spark) == {(1, 1, 5.0)}
    assert cli.main(call, spark) == 0
    assert "no new lake files" in capsys.readouterr().out
    assert incremental.read_raw(spark, f"{scratch}/warehouse").count() == 1


def test_no_files_at_all(spark, scratch):
    assert incremental.refresh_new_files(spark, files(spark, ["x"]).limit(0), scratch) is None
    assert spark.table("delay_trend").count() == 0


def test_newest_code_fills_missing_ones(spark):
    rows = [("QAAA", "AAA", 1), ("QAAA", "AAB", 2), ("QAAA", "AAC", 2), ("QAAA", None, 9), ("QBBB", None, 1), (None, None, 1), (None, "ZZZ", 1),
            ("QCCC", "CCC", None), ("QCCC", None, 3)]
    raw = spark.createDataFrame(rows, "origin_icao string, origin_iata string, t int").select(
        "*", F.timestamp_seconds("t").alias("ingested_at"), F.lit(None).cast("string").alias("airline_icao"), F.lit(None).cast("string").alias("airline_iata"))
    filled = codes.fill_iata_codes(raw)
    known = {("QAAA", 9): "AAC", ("QCCC", 3): "CCC"}
    assert bag(filled.select("origin_icao", "origin_iata", "t").collect()) == bag([(o, known.get((o, t), i), t) for o, i, t in rows])
    assert bag(codes.fill_iata_codes(filled).collect()) == bag(filled.collect())


def test_airports_report_every_poll(spark, scratch):
    def poll(*shares):
        return json.dumps({"arrivals": [{"number": "QX 1", "codeshareStatus": s} for s in shares]})

    polls = polls_frame(spark, [poll("IsOperator", "IsCodeshared", None), "{}", "junk", poll("IsOperator")])
    polls = polls.withColumn("airport_icao", F.when(F.col("poll_id") == 4, "QTWO").otherwise("QONE"))
    got = airports.refresh_airports(spark, polls, scratch)
    assert {(r.airport_icao, r.total_flights) for r in got.collect()} == {("QONE", 1), ("QTWO", 1)}
    report = tables.read_current(spark, f"{scratch}/poll_report")
    assert {r.poll_id: (r.good, r.arrivals) for r in report.collect()} == {1: (True, 2), 2: (True, 0), 3: (False, 0), 4: (True, 1)}
    assert tables.read_current(spark, f"{scratch}/quarantine").count() == 1
    assert "airport_icao" in tables.read_current(spark, f"{scratch}/arrivals_raw").columns
