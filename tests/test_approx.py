"""Approximate quantiles and distinct counts against exact answers."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators import staging
from tarmac.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def rank_ok(values, q, got):
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return positions and any(abs(p - target) <= 0.01 * n + 1e-9 for p in positions)


def test_percentiles_by_origin(spark, tables_dir):
    latest = staging.latest_arrivals(spark.read.parquet(f"{tables_dir}/arrivals_raw.parquet"))
    groups = collections.defaultdict(list)
    for r in latest.where(F.col("delay_minutes").isNotNull()).select("origin_icao", "delay_minutes").collect():
        groups[r.origin_icao].append(r.delay_minutes)
    got = jobs.approx_delay_percentiles_by_origin(spark, tables_dir).collect()
    assert {r.origin_icao for r in got} == set(groups)
    for r in got:
        vals = groups[r.origin_icao]
        assert r.delays == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, q, v), (r.origin_icao, q)


def test_quantiles_by_hour(spark, tables_dir):
    latest = staging.latest_arrivals(spark.read.parquet(f"{tables_dir}/arrivals_raw.parquet"))
    groups = collections.defaultdict(list)
    rows = latest.where(F.col("delay_minutes").isNotNull() & F.col("scheduled_arrival_utc").isNotNull()) \
        .select("scheduled_arrival_hour", "delay_minutes").collect()
    for r in rows:
        groups[r.scheduled_arrival_hour].append(r.delay_minutes)
    got = jobs.approx_delay_quantiles_by_hour(spark, tables_dir).collect()
    assert {r.scheduled_arrival_hour for r in got} == set(groups)
    for r in got:
        assert r.delays == len(groups[r.scheduled_arrival_hour])
        assert rank_ok(groups[r.scheduled_arrival_hour], 0.5, r.p50)
        assert rank_ok(groups[r.scheduled_arrival_hour], 0.9, r.p90)


def test_distinct_flights_within_five_percent(spark, tables_dir):
    staged = staging.stage(spark.read.parquet(f"{tables_dir}/arrivals_raw.parquet")).where("ingested_at IS NOT NULL")
    exact = {r.ingested_date: (r.n, r.f) for r in staged.groupBy("ingested_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct("flight_number", "scheduled_arrival_utc")).alias("f")).collect()}
    got = jobs.approx_distinct_flights_by_day(spark, tables_dir).collect()
    assert {r.ingested_date for r in got} == set(exact)
    for r in got:
        n, f = exact[r.ingested_date]
        assert r.snapshots == n and abs(r.flights - f) <= 0.05 * f
