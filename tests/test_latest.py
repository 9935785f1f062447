"""Laws of the latest state: order, ties, NULL keys, idempotence, duplicate invariance."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import bag
from tarmac.operators import marts, staging
from tarmac.schemas import FLIGHT_KEY, LATEST_ORDER, SNAPSHOT, STAGED_COLUMNS

UTC = dt.timezone.utc
S = dt.datetime(2026, 3, 1, 10, 5, tzinfo=UTC)


def at(minute):
    return dt.datetime(2026, 3, 1, 10, minute, tzinfo=UTC)


def raw(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT)


def snap(fn, status, bucket, delay, ing, sched=S, origin="QTON"):
    return (fn, status, "Qair", "Qton", sched, None, origin, "QQQ", delay, bucket, ing)


def test_newer_snapshot_wins_even_when_it_arrives_first(spark):
    rows = [snap("QX 1", "arrived", "delayed", 9.0, at(10)), snap("QX 1", "expected", "on_time", 0.0, at(0))]
    got = staging.latest_arrivals(raw(spark, rows)).collect()
    assert [(r.status, r.delay_minutes) for r in got] == [("arrived", 9.0)]


def test_ties_are_broken_on_content(spark):
    a = snap("QX 1", "arrived", "delayed", 9.0, at(10))
    b = snap("QX 1", "expected", "delayed", 9.0, at(10))
    for rows in ([a, b], [b, a]):
        assert [r.status for r in staging.latest_arrivals(raw(spark, rows)).collect()] == ["expected"]


def test_null_stamp_ranks_last_and_null_key_groups(spark):
    rows = [snap("QX 1", "arrived", "delayed", 1.0, None), snap("QX 1", "expected", "delayed", 2.0, at(1)),
            snap("QX 2", "arrived", "delayed", 3.0, None),
            snap(None, "arrived", "delayed", 4.0, at(2), sched=None), snap(None, "expected", "delayed", 5.0, at(3), sched=None)]
    got = {r.flight_number: r.delay_minutes for r in staging.latest_arrivals(raw(spark, rows)).collect()}
    assert got == {"QX 1": 2.0, "QX 2": 3.0, None: 5.0}


def test_padding_does_not_split_a_flight(spark):
    rows = [snap(" QX 1 ", "arrived", "delayed", 1.0, at(9)), snap("QX 1 ", "expected", "delayed", 2.0, at(1))]
    got = staging.latest_arrivals(raw(spark, rows)).collect()
    assert [(r.flight_number, r.delay_minutes) for r in got] == [("QX 1", 1.0)]


def test_repeating_reordering_and_reapplying_change_nothing(spark, sf001):
    base = spark.read.parquet(f"{sf001}/arrivals_raw.parquet")
    once = bag(staging.latest_arrivals(base).collect())
    doubled = base.unionByName(base).orderBy("origin_icao", "ingested_at")
    assert bag(staging.latest_arrivals(doubled).collect()) == once
    latest = staging.latest_arrivals(base)
    again = staging.latest_per_key(latest).select(*STAGED_COLUMNS)
    assert bag(again.collect()) == once
    assert bag(marts.delay_trend(staging.latest_arrivals(doubled)).collect()) == bag(marts.delay_trend(latest).collect())


def test_rank_numbers_duplicates_consecutively(spark):
    row = snap("QX 1", "arrived", "delayed", 1.0, at(9))
    ranked = staging.rank_snapshots(staging.stage(raw(spark, [row, row, snap("QX 1", "arrived", "delayed", 1.0, at(1))])))
    assert sorted(r.row_num for r in ranked.collect()) == [1, 2, 3]
    assert [r.ingested_at.minute for r in ranked.orderBy("row_num").collect()] == [9, 9, 1]


def test_totals_sum_to_latest_rows(spark, sf001):
    latest = staging.latest_arrivals(spark.read.parquet(f"{sf001}/arrivals_raw.parquet")).cache()
    n = latest.count()
    for mart in (marts.delay_distribution, marts.delay_trend, marts.delay_by_origin, marts.delay_by_hour, marts.delay_by_day):
        assert mart(latest).groupBy().sum("total_flights").first()[0] == n


def test_rank_of_a_hot_flight_equals_a_single_window(spark, sf001):
    staged = staging.stage(spark.read.parquet(f"{sf001}/arrivals_raw.parquet"))
    one = staged.where("flight_number IS NOT NULL").limit(1)
    copies = one.crossJoin(spark.range(1200)).drop("id")
    versions = one.crossJoin(spark.range(900)).withColumn(
        "ingested_at", F.col("ingested_at") + F.make_dt_interval(secs=F.col("id"))).drop("id")
    data = staged.unionByName(copies).unionByName(versions)
    order = [F.col(c).desc_nulls_last() for c in LATEST_ORDER]
    single = data.withColumn("row_num", F.row_number().over(Window.partitionBy(*FLIGHT_KEY).orderBy(*order)).cast("long"))
    assert bag(staging.rank_snapshots(data).collect()) == bag(single.collect())


@pytest.mark.parametrize("settings", [{}, {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}])
def test_rank_is_complete_over_many_ranges(spark, data_root, settings):
    staged = staging.stage(spark.read.parquet(f"{data_root}/sf0.1/arrivals_raw.parquet"))
    order = [F.col(c).desc_nulls_last() for c in LATEST_ORDER]
    single = staged.withColumn("row_num", F.row_number().over(Window.partitionBy(*FLIGHT_KEY).orderBy(*order)).cast("long"))
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        key = [*FLIGHT_KEY, *LATEST_ORDER, "row_num"]
        ranked = staging.rank_snapshots(staged).select(*key)
        assert ranked.count() == staged.count()
        assert ranked.exceptAll(single.select(*key)).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_accepted_values_after_staging(spark):
    from tarmac.operators import checks

    rows = [snap("QX 1", "arrived", "DELAYED", 1.0, at(1)), snap("QX 2", "arrived", "late", 1.0, at(1)),
            snap("QX 3", "arrived", None, 1.0, at(1))]
    staged = staging.stage(raw(spark, rows))
    report = {r.check_id: r.failures for r in checks.run_checks(
        {"staging": staged}, [c for c in checks.SUITE if c[1] == "staging"]).collect()}
    assert report == {1: 0, 2: 0, 3: 1}
    assert [(r.column_name, r.bad_value, r.rows) for r in checks.unaccepted_values(staged).collect()] == [
        ("status_bucket", "late", 1)]
