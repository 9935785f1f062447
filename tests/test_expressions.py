"""Scalar expressions: time parsing, delay, status, bucket, ISO format, trim, rounding."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tarmac.functions import expressions as X
from tarmac.operators.ingest import poll_window_half_width


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_utc_accepts_provider_and_iso_forms(spark):
    got = one_col(spark, ["2026-03-01 10:05Z", "2026-03-01T10:05Z", "2026-03-01 11:05+01:00",
                          "2026-03-01 10:05:00Z", "2026-03-01T10:05:00.123456+00:00"], "string", X.parse_utc)
    assert got[:4] == [dt.datetime(2026, 3, 1, 10, 5)] * 4
    assert got[4] == dt.datetime(2026, 3, 1, 10, 5, 0, 123456)


def test_parse_utc_rejects_junk(spark):
    got = one_col(spark, ["junk", "TBD", "10:05", "2026-03-01", "2026-02-30 10:05Z", "", "2026-03-01 10:05",
                          None, "2026-03-0110:05Z"], "string", X.parse_utc)
    assert got == [None] * 9


def test_delay_minutes_is_fractional_and_signed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 10, 0, 0, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 1, 10, 1, 30, tzinfo=dt.timezone.utc)),
         (dt.datetime(2026, 3, 1, 10, 7, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)),
         (None, dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc))],
        "s TIMESTAMP, r TIMESTAMP")
    assert [r[0] for r in df.select(X.delay_minutes("r", "s")).collect()] == [1.5, -7.0, None]


def test_status_mapping_is_exact(spark):
    got = one_col(spark, ["Arrived", "Expected", "Cancelled", "Delayed", "Canceled", "arrived", "Approaching", None],
                  "string", X.normalize_status)
    assert got == ["arrived", "expected", "cancelled", "delayed", "unknown", "unknown", "unknown", "unknown"]


def test_bucket_thresholds(spark):
    vals = [0.0, 0.5, None, float("nan"), 15.0, 15.5]
    assert one_col(spark, vals, "double", X.status_bucket) == ["on_time", "delayed", "unknown", "unknown", "delayed", "delayed"]
    assert one_col(spark, vals, "double", lambda c: X.status_bucket(c, 15)) == [
        "on_time", "on_time", "unknown", "unknown", "on_time", "delayed"]


def test_iso_utc_fraction_only_when_nonzero(spark):
    got = one_col(spark, [dt.datetime(2026, 3, 1, 10, 5, tzinfo=dt.timezone.utc),
                          dt.datetime(2026, 3, 1, 10, 5, 0, 123456, tzinfo=dt.timezone.utc),
                          dt.datetime(2026, 3, 1, 10, 5, 0, 1000, tzinfo=dt.timezone.utc), None],
                  "timestamp", X.iso_utc)
    assert got == ["2026-03-01T10:05:00+00:00", "2026-03-01T10:05:00.123456+00:00",
                   "2026-03-01T10:05:00.001000+00:00", None]


def test_clean_key_strips_unicode_white_space(spark):
    got = one_col(spark, [" AA 100 ", "\tAA 100\n", " AA 100 ", "AA  100", "   ", None], "string", X.clean_key)
    assert got == ["AA 100", "AA 100", "AA 100", "AA  100", "", None]


def test_round2_halves_away_from_zero_after_scaling(spark):
    got = one_col(spark, [0.125, -0.125, 10.075, 2.0 / 3.0, None], "double", X.round2)
    assert got[:3] == [0.13, -0.13, 10.07]
    assert math.isclose(got[3], 0.67) and got[4] is None


def test_poll_window_half_width(spark):
    got = one_col(spark, [60, 300, 301, 900], "int", poll_window_half_width)
    assert got == [5, 5, 6, 15]


#: Texts that are not exactly one JSON object, though some begin with one.
NOT_ONE_OBJECT = ['{"a":1},"b":2', '{"a":1},{"b":2}', '{"a":1} {"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1}],"b":[{"c":2}', '{"a":1},', ',{"a":1}',
                  '{"a":1', '"a":1', '[{"a":1}]', "[]", "null", "1", "text", "", " ", None, '{"a":1},null', "{'a':1}"]


def test_only_one_whole_object_counts(spark):
    good = ["{}", '{"a":1}', ' {"a": {"b": [1, 2]}}\n', '{"a": NaN}', '{"tarmac": "]}"}']
    assert one_col(spark, good, "string", X.is_json_object) == [True] * len(good)
    assert one_col(spark, NOT_ONE_OBJECT, "string", X.is_json_object) == [False] * len(NOT_ONE_OBJECT)
