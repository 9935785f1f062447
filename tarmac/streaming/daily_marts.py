"""Delay marts kept current while snapshots stream in.

The latest state of every flight is stored by scheduled day, which is part of a
flight's key. Each micro-batch merges its snapshots into the days they touch and
writes those days anew, with their figures per hour and origin; other days are
left alone. A day's newest published version counts, and a micro-batch builds on
versions of earlier ones only, so running one again gives the same tables. The
marts fold the small figures of all days when they are read.
"""

from __future__ import annotations

import uuid
from collections import deque
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.expressions import round2
from tarmac.operators import marts
from tarmac.operators.staging import latest_per_key
from tarmac.schemas import RECENT_COLUMNS, STAGED, STAGED_COLUMNS
from tarmac.sources import tables
from tarmac.streaming.common import LANDING_TRIGGER

VERSIONS = "version STRING, day DATE"
FIGURES = (
    "scheduled_arrival_date DATE, scheduled_arrival_hour BIGINT, origin_icao STRING, origin_name STRING, "
    "flights BIGINT, late BIGINT, delay_sum DOUBLE, delays BIGINT, largest DOUBLE, late_sum DOUBLE, late_delays BIGINT, "
    "newest TIMESTAMP"
)
# A query removes a version that it wrote itself this many micro-batches after replacing it.
KEPT_BATCHES = 100


def _figures(latest: DataFrame) -> DataFrame:
    delay, late = F.col("delay_minutes"), F.col("status_bucket") == F.lit("delayed")
    return latest.groupBy("scheduled_arrival_date", "scheduled_arrival_hour", "origin_icao", "origin_name").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(late).alias("late"),
        F.sum(delay).alias("delay_sum"),
        F.count(delay).alias("delays"),
        F.max(delay).alias("largest"),
        F.sum(F.when(late, delay)).alias("late_sum"),
        F.count(F.when(late, delay)).alias("late_delays"),
        F.max("ingested_at").alias("newest"),
    )


def current_versions(spark: SparkSession, root: str, before: int | None = None) -> dict[date | None, str]:
    """Newest version of every day, of micro-batches earlier than ``before`` if given."""
    if not tables.exists(spark, f"{root}/versions"):
        return {}
    log = spark.read.schema(VERSIONS).parquet(f"{root}/versions")
    if before is not None:
        log = log.where(F.col("version") < F.lit(_batch_name(before)))
    return {r["day"]: r["version"] for r in log.groupBy("day").agg(F.max("version").alias("version")).collect()}


def _batch_name(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def day_folder(root: str, table: str, version: str, day: date | None) -> str:
    return f"{root}/{table}/{version}/day={day or '__HIVE_DEFAULT_PARTITION__'}"


def read_days(spark: SparkSession, root: str, table: str, days: dict[date | None, str], schema) -> DataFrame:
    """Rows of the given days, each from its given version."""
    paths = [day_folder(root, table, version, day) for day, version in days.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_days(df: DataFrame, path: str, day: str = "scheduled_arrival_date") -> None:
    """Write ``df`` with a folder for each date of the column ``day``."""
    df.withColumn("day", F.to_date(day)).hint("rebalance", "day").write.partitionBy("day").parquet(path)


def _merge_into(root: str):
    replaced: deque[list[str]] = deque()
    own: set[str] = set()

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = latest_per_key(batch).select(*STAGED_COLUMNS).persist()
        try:
            # One row for each calendar day that the micro-batch touches.
            days = {r[0] for r in new.select("scheduled_arrival_date").distinct().collect()}
            if not days:
                return
            held = {day: v for day, v in current_versions(spark, root, batch_id).items() if day in days}
            stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
            version = f"{_batch_name(batch_id)}-{stamp}-{uuid.uuid4().hex[:8]}"
            write_days(latest_per_key(read_days(spark, root, "latest", held, STAGED).unionByName(new)), f"{root}/latest/{version}")
        finally:
            new.unpersist()
        written = dict.fromkeys(days, version)
        write_days(_figures(read_days(spark, root, "latest", written, STAGED)), f"{root}/figures/{version}")
        spark.createDataFrame([(version, day) for day in days], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")

        own.add(version)
        replaced.append([day_folder(root, t, v, day) for t in ("latest", "figures") for day, v in held.items() if v in own])
        if len(replaced) > KEPT_BATCHES:
            for path in replaced.popleft():
                tables.remove_own_folder(spark, path)

    return merge


def maintain_marts(staged: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query that keeps the latest state and its figures current under ``root``."""
    return (
        staged.writeStream.outputMode("append")
        .foreachBatch(_merge_into(root.rstrip("/")))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LANDING_TRIGGER))
        .start()
    )


def _all_figures(spark: SparkSession, root: str) -> DataFrame:
    return read_days(spark, root, "figures", current_versions(spark, root), FIGURES)


def _mean(total: str, count: str):
    return round2(F.when(F.sum(count) > 0, F.sum(total) / F.sum(count)))


def read_origin_mart(spark: SparkSession, root: str) -> DataFrame:
    """Current delay summary of every origin."""
    return _all_figures(spark, root).groupBy("origin_icao").agg(
        F.max("origin_name").alias("origin_name"),
        F.sum("flights").alias("total_flights"),
        F.sum("late").alias("delayed_flights"),
        _mean("delay_sum", "delays").alias("avg_delay_minutes"),
        round2(F.max("largest")).alias("max_delay_minutes"),
    )


def read_hour_mart(spark: SparkSession, root: str) -> DataFrame:
    """Current delay trend by scheduled date and hour."""
    return _all_figures(spark, root).groupBy("scheduled_arrival_date", "scheduled_arrival_hour").agg(
        F.sum("flights").alias("total_flights"),
        F.sum("late").alias("delayed_flights"),
        _mean("delay_sum", "delays").alias("avg_delay_minutes"),
        _mean("late_sum", "late_delays").alias("avg_delayed_flight_minutes"),
    )


def read_currently_delayed(spark: SparkSession, root: str, hours: int = 2) -> DataFrame:
    """Delayed flights scheduled within ``hours`` of the newest ingestion, not arrived or cancelled.

    Only the days that this window touches are read.
    """
    days = current_versions(spark, root)
    as_of = read_days(spark, root, "figures", days, FIGURES).agg(F.unix_micros(F.max("newest")).alias("at"), F.to_date(F.max("newest")).alias("day")).first()
    if as_of["at"] is None:
        return spark.createDataFrame([], STAGED).select(*RECENT_COLUMNS)
    reach = timedelta(days=1 + hours // 24)
    near = {day: v for day, v in days.items() if day is not None and abs(day - as_of["day"]) <= reach}
    return marts.currently_delayed(read_days(spark, root, "latest", near, STAGED), F.timestamp_micros(F.lit(as_of["at"])), hours, hours)
