"""Physical plans: native expressions only, map-side limits and aggregates, pruned scans."""

import pytest

from tarmac.plans import jobs

BATCH_JOBS = [
    "normalize_polls", "explode_poll_arrivals", "flatten_poll_arrivals", "poll_window_filter",
    "flight_class_filter", "poll_arrival_counts", "parse_poll_times", "status_mapping_counts",
    "polls_to_recent_arrivals", "decode_wire_messages", "decode_wire_drop_nan", "encode_wire_messages",
    "wire_roundtrip", "stage_snapshots", "rank_snapshots", "latest_arrivals", "recent_arrivals",
    "delay_distribution", "delay_trend", "delay_by_origin", "delay_by_hour", "delay_by_day",
    "currently_delayed", "top_delay_origins", "approx_delay_percentiles_by_origin",
    "approx_delay_quantiles_by_hour", "approx_distinct_flights_by_day", "latest_buckets_15",
    "check_not_null", "check_accepted_values", "check_failing_rows", "check_snapshot_key_unique",
    "late_lake_days", "lake_duplicate_lines_by_day", "uncommitted_lake_files",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in p, name


def test_latest_limits_each_flight_before_the_shuffle(spark, sf001):
    spark.catalog.clearCache()
    p = plan(jobs.latest_arrivals(spark, sf001))
    assert p.count("WindowGroupLimit") == 2
    below_shuffle = p[p.index("Exchange hashpartitioning"):]
    assert "WindowGroupLimit" in below_shuffle


def test_marts_aggregate_partially(spark, sf001):
    for name in ("delay_distribution", "delay_trend", "delay_by_origin", "approx_delay_percentiles_by_origin"):
        p = plan(getattr(jobs, name)(spark, sf001))
        assert "partial_" in p, name


def _read_schema(p):
    return [line for line in p.splitlines() if "ReadSchema" in line][0].split("ReadSchema: ")[1]


def test_scans_read_only_needed_columns(spark, sf001):
    # The latest-row tie-break orders on every snapshot column, so marts read
    # them all; queries that need fewer columns read fewer.
    read = _read_schema(plan(jobs.approx_distinct_flights_by_day(spark, sf001)))
    assert read == "struct<flight_number:string,scheduled_arrival_utc:timestamp,ingested_at:timestamp>"
    read = _read_schema(plan(jobs.poll_arrival_counts(spark, sf001)))
    assert "interval_s" not in read and "body" in read


def test_top_origins_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(jobs.top_delay_origins(spark, sf001))
