"""Lake loads (strict), uncommitted files, incremental day loads and compaction."""

import datetime as dt
import json

import pytest

from helpers import bag
from tarmac.operators import lake_ops
from tarmac.sources import day_tables, lake, tables

LINE = {"flight_number": "QX 1", "status": "arrived", "airline_name": "Qair", "origin_name": "Qton",
        "scheduled_arrival_utc": "2026-03-01T10:05:00+00:00", "revised_arrival_utc": None,
        "origin_icao": "QTON", "airline_icao": "QQQ", "delay_minutes": None, "status_bucket": "unknown",
        "ingested_at": "2026-03-01T10:00:00.000250+00:00"}


def lines(spark, items):
    rows = [(f, i + 1, text, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)) for i, (f, text) in enumerate(items)]
    return spark.createDataFrame(rows, "lake_file STRING, line_no INT, line STRING, file_modified_at TIMESTAMP")


def with_(**kw):
    return json.dumps({**LINE, **kw})


def test_uncommitted_files_are_ignored_and_listed(spark):
    df = lines(spark, [("lake/dt=2026-03-01/part-1.json", with_()),
                       ("lake/dt=2026-03-01/.part-2.json.inprogress", with_()),
                       ("lake/dt=2026-03-01/.part-2.json.inprogress", with_() + ',"b":2'),
                       ("lake/dt=2026-03-01/.part-2.json.inprogress", '{"flight_number": "QX')])
    assert lake.load_lake_lines(df).count() == 1
    listed = lake_ops.uncommitted_files(df).collect()
    assert [(r.lines, r.complete_lines) for r in listed] == [(3, 1)]


@pytest.mark.parametrize("bad", ['{"flight_number": "QX', "[]", with_(ingested_at="TBD"), with_(delay_minutes="x"),
                                 with_() + ',"b":2', with_() + "," + with_()])
def test_strict_load_fails_on_a_bad_committed_line(spark, scratch, bad):
    # Made-up corrupted lake line for the test.
    df = lines(spark, [("lake/dt=2026-03-01/part-1.json", with_()), ("lake/dt=2026-03-01/part-1.json", bad)])
    root = f"{scratch}/raw"
    lake.write_raw(spark, lake.load_lake_lines(lines(spark, [("lake/dt=2026-03-01/p.json", with_())])), root)
    before = tables.current_version(spark, root)
    with pytest.raises(Exception):
        lake.write_raw(spark, lake.load_lake_lines(df), root)
    assert tables.current_version(spark, root) == before
    assert lake.read_raw(spark, root).count() == 1


def test_raw_table_is_day_partitioned_and_rerun_is_stable(spark, scratch):
    df = lines(spark, [("lake/dt=2026-03-01/p.json", with_()),
                       ("lake/dt=2026-03-02/p.json", with_(ingested_at="2026-03-02T01:00:00+00:00", extra="x"))])
    root = f"{scratch}/raw"
    lake.write_raw(spark, lake.load_lake_lines(df), root)
    first = bag(lake.read_raw(spark, root).collect())
    lake.write_raw(spark, lake.load_lake_lines(df), root)
    assert bag(lake.read_raw(spark, root).collect()) == first
    plan = lake.read_raw(spark, root).where("ingested_date = date'2026-03-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingested_date" in plan


def test_incremental_load_replaces_only_chosen_days(spark, scratch):
    old = lines(spark, [("lake/dt=2026-03-01/p.json", with_(status="expected")),
                        ("lake/dt=2026-03-02/p.json", with_(ingested_at="2026-03-02T01:00:00+00:00", status="expected"))])
    root = f"{scratch}/raw"
    lake.write_raw(spark, lake.load_lake_lines(old), root)
    late = lines(spark, [("lake/dt=2026-03-05/p.json", with_(status="arrived")),
                         ("lake/dt=2026-03-05/p.json", with_(status="arrived"))])
    for _ in range(2):
        lake.load_days(spark, lake.load_lake_lines(late), root, [dt.date(2026, 3, 1)])
        got = sorted((str(r.ingested_date), r.status) for r in lake.read_raw(spark, root).collect())
        assert got == [("2026-03-01", "arrived"), ("2026-03-01", "arrived"), ("2026-03-02", "expected")]
    # A chosen day without lake rows is emptied; other days stay.
    lake.load_days(spark, lake.load_lake_lines(late), root, [dt.date(2026, 3, 2)])
    got = sorted((str(r.ingested_date), r.status) for r in lake.read_raw(spark, root).collect())
    assert got == [("2026-03-01", "arrived"), ("2026-03-01", "arrived")]


def test_readers_see_the_table_before_or_after_a_load(spark, scratch):
    day = lambda d, status: ("lake/dt=2026-03-05/p.json", with_(ingested_at=f"2026-03-0{d}T01:00:00+00:00", status=status))
    root = f"{scratch}/raw"
    lake.write_raw(spark, lake.load_lake_lines(lines(spark, [day(1, "a"), day(2, "a"), day(3, "a"), ("lake/dt=2026-03-05/p.json", with_(ingested_at=None, status="a"))])), root)
    before, listed = lake.read_raw(spark, root), day_tables.manifest(spark, root)
    lake.load_days(spark, lake.load_lake_lines(lines(spark, [day(1, "b"), day(4, "b")])), root, ["2026-03-01", "2026-03-02", "2026-03-04"])
    held = lambda df: sorted((str(r.ingested_date), r.status) for r in df.collect())
    assert held(before) == [("2026-03-01", "a"), ("2026-03-02", "a"), ("2026-03-03", "a"), ("None", "a")]
    assert held(lake.read_raw(spark, root)) == [("2026-03-01", "b"), ("2026-03-03", "a"), ("2026-03-04", "b"), ("None", "a")]
    now = day_tables.manifest(spark, root)
    assert {d for d in now if now[d] == listed.get(d)} == {"ingested_date=2026-03-03", "ingested_date=__HIVE_DEFAULT_PARTITION__"}
    # A bad line fails the load after some days may have been written; the table stays as it was.
    with pytest.raises(Exception):
        lake.load_days(spark, lake.load_lake_lines(lines(spark, [day(3, "c"), ("lake/dt=2026-03-05/p.json", "[]")])), root, ["2026-03-03"])
    assert day_tables.manifest(spark, root) == now
    lake.load_days(spark, lake.load_lake_lines(lines(spark, [])), root, ["2026-03-01", "2026-03-03", "2026-03-04"])
    assert held(lake.read_raw(spark, root)) == [("None", "a")]
    lake.write_raw(spark, lake.load_lake_lines(lines(spark, [])), root)
    assert lake.read_raw(spark, root).count() == 0


def test_compaction_keeps_every_line_in_its_folder(spark, scratch):
    items = [(f"lake/dt=2026-03-0{d}/part-{k}.json", with_(flight_number=f"QX {d}{k}")) for d in (1, 2) for k in range(5)]
    items += [("lake/dt=2026-03-01/part-0.json", with_(flight_number="QX 10"))]
    items += [("lake/dt=2026-03-01/_part-9.json", with_(flight_number="never committed"))]
    df = lines(spark, items)
    lake_ops.compact(spark, df, f"{scratch}/lake")
    back = lake_ops.read_compacted(spark, f"{scratch}/lake")
    expected = [(dt.date.fromisoformat(f.split("dt=")[1][:10]), t) for f, t in items if "_part" not in f]
    assert bag(back.collect()) == bag(expected)


def test_late_days_and_duplicates(spark):
    df = lines(spark, [("lake/dt=2026-03-01/a.json", with_()), ("lake/dt=2026-03-03/b.json", with_()),
                       ("lake/dt=2026-03-03/b.json", with_(ingested_at=None))])
    late = [(r.written_date, r.ingested_date, r.lines) for r in lake_ops.late_days(df).collect()]
    assert late == [(dt.date(2026, 3, 3), dt.date(2026, 3, 1), 1)]
    dup = {r.ingested_date: (r.lines, r.distinct_lines, r.duplicate_lines) for r in lake_ops.duplicate_lines_by_day(df).collect()}
    assert dup == {dt.date(2026, 3, 1): (2, 1, 1), None: (1, 1, 0)}


@pytest.mark.parametrize("line", ['{"flight_number": "A", "delay_minutes": NaN} junk', '{"flight_number": "A"} junk', "{'flight_number': 'A'}", '{"delay_minutes": "x"}'])
def test_text_after_an_object_or_a_bad_value_fails_the_load(spark, line):
    # The broken lines are made up for the test.
    lines = spark.createDataFrame([("lake/arrivals/dt=2026-03-01/part-a.json", 1, line)], "lake_file string, line_no int, line string")
    with pytest.raises(Exception):
        lake.load_lake_lines(lines).collect()
