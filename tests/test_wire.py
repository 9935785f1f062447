"""The JSON wire format: encoding, lenient decoding and the round trip."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from helpers import bag
from tarmac.functions import wire
from tarmac.schemas import SNAPSHOT, SNAPSHOT_COLUMNS, WIRE_KEYS

UTC = dt.timezone.utc


def messages(spark, values):
    rows = [(0, i, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic_partition INT, msg_offset BIGINT, msg_value BINARY")


def test_decode_drops_malformed_and_keeps_empty_object(spark):
    # Made-up damaged messages for the test.
    values = ['{"flight_number":', "null", "", "  ", None, "[]", "{}", '{"flight_number": "QX 1"}',
              '{"flight_number": "QX 1"},"b":2', '{"flight_number": "QX 1"},{"flight_number": "QX 2"}']
    out = wire.decode_events(messages(spark, values), "msg_value", keep=("msg_offset",)).collect()
    assert sorted(r.msg_offset for r in out) == [6, 7]


def test_decode_converts_fields_one_by_one(spark):
    values = ['{"delay_minutes": "2.5"}', '{"delay_minutes": "x"}', '{"delay_minutes": NaN}',
              '{"delay_minutes": 3, "ingested_at": "2026-03-01T10:05:00.5+00:00", "scheduled_arrival_utc": "TBD"}']
    out = wire.decode_events(messages(spark, values), "msg_value", keep=("msg_offset",)).orderBy("msg_offset").collect()
    assert [r.delay_minutes for r in out] == [2.5, None, None, 3.0]
    assert out[3].ingested_at == dt.datetime(2026, 3, 1, 10, 5, 0, 500000) and out[3].scheduled_arrival_utc is None


def test_strict_decode_drops_bare_nan(spark):
    values = ['{"delay_minutes": NaN}', '{"delay_minutes": 1.0}']
    out = wire.decode_events(messages(spark, values), "msg_value", nan="drop", keep=("msg_offset",)).collect()
    assert [r.msg_offset for r in out] == [1]


def test_encode_keeps_every_key_and_writes_null(spark):
    row = (" QX 1\t", None, "Qé Air", None, dt.datetime(2026, 3, 1, 10, 5, tzinfo=UTC), None,
           "QTON", None, float("nan"), "unknown", dt.datetime(2026, 3, 1, 10, 0, 0, 250, tzinfo=UTC))
    value = wire.encode_events(spark.createDataFrame([row], SNAPSHOT)).first().value
    obj = json.loads(value)
    assert list(obj) == list(WIRE_KEYS)
    assert obj["delay_minutes"] is None and "NaN" not in value
    assert obj["scheduled_arrival_utc"] == "2026-03-01T10:05:00+00:00"
    assert obj["ingested_at"] == "2026-03-01T10:00:00.000250+00:00"
    assert obj["flight_number"] == " QX 1\t" and obj["airline_name"] == "Qé Air"


def test_roundtrip_is_exact_except_nan(spark):
    rows = [
        (" QX 1 ", "arrived", "Qair", "Qton", dt.datetime(2026, 3, 1, 10, 5, tzinfo=UTC),
         dt.datetime(2026, 3, 1, 10, 6, 0, 1, tzinfo=UTC), "QTON", "QQQ", 1.0000166666666667, "delayed",
         dt.datetime(2026, 3, 1, 10, 0, 0, 999999, tzinfo=UTC)),
        (None, None, None, None, None, None, None, None, float("nan"), None, None),
        ("QX 2", "on\nhold", "\"quoted\"", "\\", None, None, None, None, -7.0, "on_time", None),
    ]
    raw = spark.createDataFrame(rows, SNAPSHOT)
    back = wire.decode_events(wire.encode_events(raw), "value").select(*SNAPSHOT_COLUMNS)
    expected = raw.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c == "delay_minutes" else F.col(c)
                            for c in SNAPSHOT_COLUMNS])
    assert bag(back.collect()) == bag(expected.collect())
    assert not any(r.delay_minutes is not None and math.isnan(r.delay_minutes) for r in back.collect())


def test_only_one_whole_object_is_a_message(spark):
    # Made-up broken messages: text after the object, a second object, single quotes.
    good = ['{}', ' {"flight_number": "A"} ', '{"flight_number": "B", "delay_minutes": NaN}']
    bad = ['{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1}}', "{'a': 1}", "[]", "null", "1", '"x"', "", None]
    frame = spark.createDataFrame([(v,) for v in good + bad], "msg_value string")
    assert wire.decode_events(frame, "msg_value").count() == len(good)
    reasons = [r[0] for r in frame.select(wire.rejected_reason("msg_value")).collect()]
    assert [r is None for r in reasons] == [True] * len(good) + [False] * len(bad)


def test_delay_is_a_decimal_number_or_null(spark):
    texts = ['12.5', '"12.5"', '-3', '"1e1"', '"inf"', '"12d"', '"NaN"', 'NaN', '"0x1"', 'true', 'null']
    frame = spark.createDataFrame([(i, '{"delay_minutes": %s}' % t) for i, t in enumerate(texts)], "i int, value string")
    got = [r.delay_minutes for r in wire.decode_events(frame, keep=("i",)).orderBy("i").collect()]
    assert got == [12.5, 12.5, -3.0, 10.0] + [None] * 7
