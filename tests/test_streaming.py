"""Streaming jobs over several micro-batches: equal to batch, restarts add nothing."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import bag, json_bag
from tarmac import cli
from tarmac.functions import wire
from tarmac.operators import lake_ops, marts, staging
from tarmac.plans import jobs, stream_jobs
from tarmac.schemas import SNAPSHOT, SNAPSHOT_COLUMNS
from tarmac.sources import lake, topic
from tarmac.streaming import daily_marts, landing, state
from tarmac.streaming.common import AVAILABLE_NOW, run_to_end

UTC = dt.timezone.utc
S = dt.datetime(2026, 3, 1, 10, 5, tzinfo=UTC)


def at(minute):
    return dt.datetime(2026, 3, 1, 10, minute, tzinfo=UTC)


def snap(fn, origin, bucket, delay, ing, name="Qton"):
    return (fn, "expected", "Qair", name, S, None, origin, "QQQ", delay, bucket, ing)


BATCHES = [
    [snap("QX 1", "QAAA", "delayed", 20.0, at(1)), snap("QX 2", "QAAA", "on_time", -3.0, at(1)),
     snap(None, None, "unknown", None, at(1), name=None)],
    # QX 1 moves to another origin; QX 2 repeats exactly.
    [snap("QX 1", "QBBB", "delayed", 30.0, at(6), name="Bton"), snap("QX 2", "QAAA", "on_time", -3.0, at(1))],
    # A late, older snapshot of QX 1 must not replace the newer one.
    [snap("QX 1", "QAAA", "on_time", 0.0, at(0)), snap("QX 3", "QAAA", "delayed", 5.0, at(7), name="Aton")],
    # A flight alone in its hour with no bucket at all.
    [("QX 4", "expected", "Qair", "Qton", dt.datetime(2026, 3, 2, 3, 0, tzinfo=UTC), None, "QCCC", "QQQ",
      None, None, at(8))],
]


def drop_files(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, SNAPSHOT).coalesce(1).write.mode("append").parquet(folder)


def staged_stream(spark, folder):
    return staging.stage(spark.readStream.schema(SNAPSHOT).option("maxFilesPerTrigger", 1).parquet(folder))


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], SNAPSHOT)


def test_latest_state_stream_equals_batch_and_survives_restart(spark, scratch):
    src, log, ck = f"{scratch}/in", f"{scratch}/changelog", f"{scratch}/ck"
    drop_files(spark, src, BATCHES[:2])
    run_to_end(state.maintain_latest(staged_stream(spark, src), log, ck, AVAILABLE_NOW))
    drop_files(spark, src, BATCHES[2:])
    run_to_end(state.maintain_latest(staged_stream(spark, src), log, ck, AVAILABLE_NOW))
    run_to_end(state.maintain_latest(staged_stream(spark, src), log, ck, AVAILABLE_NOW))
    expected = bag(staging.latest_arrivals(all_rows(spark)).collect())
    assert bag(state.read_latest_state(spark, log).collect()) == expected
    # A compacted base plus newer changes reads the same state.
    state.compact_latest_state(spark, log, f"{scratch}/base")
    assert bag(state.read_latest_state(spark, log, f"{scratch}/base").collect()) == expected
    drop_files(spark, src, [[snap("QX 9", "QAAA", "delayed", 9.0, at(9))]])
    run_to_end(state.maintain_latest(staged_stream(spark, src), log, ck, AVAILABLE_NOW))
    more = [r for b in BATCHES for r in b] + [snap("QX 9", "QAAA", "delayed", 9.0, at(9))]
    assert bag(state.read_latest_state(spark, log, f"{scratch}/base").collect()) == bag(
        staging.latest_arrivals(spark.createDataFrame(more, SNAPSHOT)).collect())


def test_marts_follow_moving_flights_over_batches_and_restarts(spark, scratch):
    src, root, ck = f"{scratch}/in", f"{scratch}/marts", f"{scratch}/ck"

    def run():
        run_to_end(daily_marts.maintain_marts(staged_stream(spark, src), root, ck, AVAILABLE_NOW))

    def check(batches):
        latest = staging.latest_arrivals(spark.createDataFrame([r for b in batches for r in b], SNAPSHOT))
        for expected, got in ((marts.delay_by_origin(latest), daily_marts.read_origin_mart(spark, root)),
                              (marts.delay_by_hour(latest), daily_marts.read_hour_mart(spark, root)),
                              (marts.currently_delayed(latest, latest.agg(F.max("ingested_at")).scalar()),
                               daily_marts.read_currently_delayed(spark, root))):
            assert bag(got.select(*expected.columns).collect()) == bag(expected.collect())

    drop_files(spark, src, BATCHES[:1])
    run()
    check(BATCHES[:1])
    drop_files(spark, src, BATCHES[1:])
    run()
    check(BATCHES)
    run()
    check(BATCHES)
    landed = [("QX 1", "arrived", "Qair", "Bton", S, S, "QBBB", "QQQ", 30.0, "delayed", at(9))]
    merge = daily_marts._merge_into(root)
    for _ in range(2):  # a micro-batch that runs again after a failure
        merge(staging.stage(spark.createDataFrame(landed, SNAPSHOT)), 99)
        check([*BATCHES, landed])
    assert "QX 1" not in {r.flight_number for r in daily_marts.read_currently_delayed(spark, root).collect()}


def test_from_topic_through_the_landed_lake_to_marts(spark, scratch, sf001):
    from tarmac.sources import polls as poll_source

    stream = poll_source.stream_table(spark, f"{sf001}/topic_messages.parquet", topic.DUMP_SCHEMA)
    run_to_end(landing.land(stream, f"{scratch}/lake", f"{scratch}/ck", AVAILABLE_NOW))
    assert cli.main(["scheduled-refresh", "--lake", f"{scratch}/lake", "--root", f"{scratch}/warehouse"], spark) == 0
    latest = staging.latest_arrivals(jobs.decode_wire_messages(spark, sf001).select(*SNAPSHOT_COLUMNS))
    assert bag(spark.sql("SELECT * FROM delay_trend").collect()) == bag(marts.delay_trend(latest).collect())
    lake_ops.compact(spark, lake.folder_lines(spark, f"{scratch}/lake"), f"{scratch}/compacted")
    assert lake_ops.read_compacted(spark, f"{scratch}/compacted").count() == lake.read_lake(spark, f"{scratch}/lake").count()


def test_batch_publisher_keeps_its_report(spark, scratch):
    from helpers import polls_frame
    from tarmac.plans.publish import publish_polls
    from tarmac.sources import tables

    frame = polls_frame(spark, ['{"arrivals": [{"number": "QX 1"}, {"number": "QX 2"}]}', '{"arrivals": []}', "{"])
    publish_polls(spark, frame, f"{scratch}/topic", f"{scratch}/bad", f"{scratch}/report")
    assert {r.poll_id: r.arrivals for r in tables.read_current(spark, f"{scratch}/report").collect()} == {1: 2, 2: 0, 3: 0}


def test_landing_restart_lands_each_message_once(spark, scratch):
    # Made-up topic messages for the test, including malformed ones.
    values = ['{"flight_number": "QX 1", "delay_minutes": NaN}', "{", "", '{"flight_number": "QX 2"}', "[]",
              '{"flight_number": "QX 3", "ingested_at": "2026-03-01T10:00:00+00:00"}']
    rows = [(i, 0, topic.TOPIC, at(i), None, v.encode()) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, topic.DUMP_SCHEMA)
    src, lake_path, ck = f"{scratch}/in", f"{scratch}/lake", f"{scratch}/ck"
    msgs.where("msg_offset < 3").write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(topic.DUMP_SCHEMA).parquet(src)
        run_to_end(landing.land(stream, lake_path, ck, AVAILABLE_NOW),
                   landing.quarantine(stream, f"{scratch}/bad", f"{scratch}/ck_bad", AVAILABLE_NOW))

    run()
    msgs.where("msg_offset >= 3").write.mode("append").parquet(src)
    run()
    run()
    got = lake.read_lake(spark, lake_path).select(*SNAPSHOT_COLUMNS)
    expected = wire.decode_events(msgs, "msg_value").select(*SNAPSHOT_COLUMNS)
    assert bag(got.collect()) == bag(expected.collect()) and got.count() == 3
    bad = {r.msg_offset: r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert bad == {1: "not_object", 2: "empty", 4: "not_object"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("stream_name,batch", [
    ("stream_latest_arrivals", lambda s, d: jobs.latest_arrivals(s, d)),
    ("stream_delay_by_origin", lambda s, d: jobs.delay_by_origin(s, d)),
    ("stream_delay_by_hour", lambda s, d: jobs.delay_by_hour(s, d)),
    ("land_topic_to_lake", lambda s, d: jobs.decode_wire_messages(s, d).select(*SNAPSHOT_COLUMNS)),
    ("stream_polls_to_lake", lambda s, d: jobs.normalize_polls(s, d).select(*SNAPSHOT_COLUMNS)),
    ("stream_poll_counts", lambda s, d: jobs.poll_arrival_counts(s, d)),
    ("stream_latest_from_topic", lambda s, d: staging.latest_per_key(staging.stage(
        wire.decode_events(s.read.parquet(f"{d}/topic_messages.parquet"), "msg_value"))).select(*staging.STAGED_COLUMNS)),
])
def test_stream_equals_batch_on_stored_tables(spark, tables_dir, stream_name, batch):
    expected = batch(spark, tables_dir)
    got = getattr(stream_jobs, stream_name)(spark, tables_dir).select(*expected.columns)
    assert bag(got.collect()) == bag(expected.collect())


def test_stream_publish_equals_batch_publish(spark, tables_dir):
    assert json_bag(r.value for r in stream_jobs.stream_publish_polls(spark, tables_dir).collect()) == \
        json_bag(r.value for r in jobs.publish_poll_snapshots(spark, tables_dir).collect())


def test_publisher_restart_publishes_no_poll_twice_and_reports_counts(spark, scratch):
    from helpers import polls_frame
    from tarmac.sources import polls as poll_source
    from tarmac.streaming import publish

    element = '{"number": "QX %d", "status": "Arrived", "arrival": {"scheduledTime": {"utc": "2026-03-01 10:05Z"}}}'
    bodies = ['{"arrivals": [%s, %s]}' % (element % 1, element % 2), '{"arrivals": [', '{"arrivals": [%s]}' % (element % 3)]
    frame = polls_frame(spark, bodies)
    src, out, ck = f"{scratch}/polls", f"{scratch}/topic", f"{scratch}/ck"

    def run():
        stream = spark.readStream.schema(poll_source.POLL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        queries = publish.publish_stream(stream, out, f"{scratch}/bad", ck, AVAILABLE_NOW)
        run_to_end(*queries)
        return queries[0]

    frame.where("poll_id <= 2").coalesce(1).write.mode("append").parquet(src)
    first = run()
    assert first.lastProgress["observedMetrics"]["published"]["snapshots"] == 2
    frame.where("poll_id = 3").coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    values = [json.loads(r.value)["flight_number"] for r in topic.read_topic_values(spark, out).collect()]
    assert sorted(values) == ["QX 1", "QX 2", "QX 3"]
    assert [r.poll_id for r in spark.read.parquet(f"{scratch}/bad").collect()] == [2]


def test_landing_runs_on_its_production_trigger(spark, scratch, sf001):
    from tarmac.sources import polls as poll_source

    stream = poll_source.stream_table(spark, f"{sf001}/topic_messages.parquet", topic.DUMP_SCHEMA)
    query = landing.land(stream, f"{scratch}/lake", f"{scratch}/ck")
    try:
        query.processAllAvailable()
        assert query.lastProgress is not None
    finally:
        query.stop()
    assert lake.read_lake(spark, f"{scratch}/lake").count() == jobs.decode_wire_messages(spark, sf001).count()
