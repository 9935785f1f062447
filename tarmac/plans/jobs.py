"""One entry point per published query.

Each function takes a ``SparkSession`` and the folder that holds the stored
tables (``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that
write (marts, quarantine, raw table, topic, lake) write into a fresh run
folder under the shared checkpoint directory and return what they wrote, read
back.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import wire
from tarmac.functions.expressions import DOCUMENTED_THRESHOLD
from tarmac.operators import checks, codes, history, ingest, lake_ops, marts, staging
from tarmac.plans import airports, incremental
from tarmac.plans import refresh as refresh_plan
from tarmac.schemas import IATA_COLUMNS, RAW_TABLE_IATA, SNAPSHOT_COLUMNS, STAGED_COLUMNS
from tarmac.session import ensure_utc, read_table, run_dir
from tarmac.sources import lake, tables, topic

DEFAULT_DAYS = (date(2026, 2, 1), date(2026, 2, 2), date(2026, 3, 10))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "arrivals_raw")


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "poll_responses")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def _lake_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_lines")


def _staged(spark, tables_dir):
    return staging.stage(_raw(spark, tables_dir))


def _latest(spark, tables_dir):
    return staging.latest_arrivals(_raw(spark, tables_dir))


# --- poll responses -------------------------------------------------------

def normalize_polls(spark, tables_dir):
    return ingest.normalize(_polls(spark, tables_dir))


def normalize_polls_15(spark, tables_dir):
    return ingest.normalize(_polls(spark, tables_dir), threshold=DOCUMENTED_THRESHOLD)


def explode_poll_arrivals(spark, tables_dir):
    return ingest.exploded_arrivals(_polls(spark, tables_dir))


def flatten_poll_arrivals(spark, tables_dir):
    return ingest.flatten_arrivals(_polls(spark, tables_dir))


def flatten_with_iata(spark, tables_dir):
    return ingest.flatten_with_iata(_polls(spark, tables_dir))


def poll_window_filter(spark, tables_dir):
    return ingest.in_poll_window(_polls(spark, tables_dir))


def flight_class_filter(spark, tables_dir):
    return ingest.select_flight_classes(_polls(spark, tables_dir))


def poll_arrival_counts(spark, tables_dir):
    return ingest.poll_counts(_polls(spark, tables_dir))


def monitoring_gaps(spark, tables_dir):
    return ingest.monitoring_gaps(_polls(spark, tables_dir))


def multi_airport_marts(spark, tables_dir):
    """Delay per destination airport and origin, from the polls of all airports."""
    return airports.refresh_airports(spark, _polls(spark, tables_dir), run_dir(spark, "airports"))


def parse_poll_times(spark, tables_dir):
    return ingest.parse_times(_polls(spark, tables_dir))


def status_mapping_counts(spark, tables_dir):
    return ingest.status_mapping_counts(_polls(spark, tables_dir))


def quarantine_bad_polls(spark, tables_dir):
    """Write bad polls to a quarantine table and return it."""
    root = run_dir(spark, "poll_quarantine")
    path = tables.replace_table(spark, ingest.bad_polls(_polls(spark, tables_dir)), root)
    return spark.read.parquet(path)


def publish_poll_snapshots(spark, tables_dir):
    """Publish one unkeyed message per snapshot to a file-backed topic; return the values."""
    from tarmac.plans.publish import publish_polls

    run = run_dir(spark, "publish")
    publish_polls(spark, _polls(spark, tables_dir), f"{run}/topic", f"{run}/quarantine", f"{run}/report")
    return topic.read_topic_values(spark, f"{run}/topic")


def polls_to_recent_arrivals(spark, tables_dir):
    """Polls through normalisation, staging and latest state to recent arrivals."""
    snaps = ingest.normalize(_polls(spark, tables_dir)).select(*SNAPSHOT_COLUMNS)
    return staging.recent_arrivals(staging.latest_arrivals(snaps))


# --- wire format ----------------------------------------------------------

def decode_wire_messages(spark, tables_dir):
    return wire.decode_events(_messages(spark, tables_dir), "msg_value",
                              keep=("topic_partition", "msg_offset"))


def decode_wire_drop_nan(spark, tables_dir):
    return wire.decode_events(_messages(spark, tables_dir), "msg_value", nan="drop",
                              keep=("topic_partition", "msg_offset"))


def encode_wire_messages(spark, tables_dir):
    return wire.encode_events(_raw(spark, tables_dir))


def wire_roundtrip(spark, tables_dir):
    return wire.decode_events(wire.encode_events(_raw(spark, tables_dir)), "value")


# --- staging, latest state and marts --------------------------------------

def stage_snapshots(spark, tables_dir):
    return _staged(spark, tables_dir)


def rank_snapshots(spark, tables_dir):
    return staging.rank_snapshots(_staged(spark, tables_dir)).select(*STAGED_COLUMNS, "row_num")


def flight_change_history(spark, tables_dir):
    return history.flight_changes(_staged(spark, tables_dir))


def latest_arrivals(spark, tables_dir):
    return _latest(spark, tables_dir)


def recent_arrivals(spark, tables_dir):
    return staging.recent_arrivals(_latest(spark, tables_dir))


def delay_distribution(spark, tables_dir):
    return marts.delay_distribution(_latest(spark, tables_dir))


def delay_trend(spark, tables_dir):
    return marts.delay_trend(_latest(spark, tables_dir))


def delay_by_origin(spark, tables_dir):
    return marts.delay_by_origin(_latest(spark, tables_dir))


def delay_by_airline(spark, tables_dir):
    return marts.delay_by_airline(_latest(spark, tables_dir))


def delay_by_hour(spark, tables_dir):
    return marts.delay_by_hour(_latest(spark, tables_dir))


def delay_by_day(spark, tables_dir):
    return marts.delay_by_day(_latest(spark, tables_dir))


def delay_distribution_15(spark, tables_dir):
    return marts.delay_distribution(_latest(spark, tables_dir), DOCUMENTED_THRESHOLD)


def delay_trend_15(spark, tables_dir):
    return marts.delay_trend(_latest(spark, tables_dir), DOCUMENTED_THRESHOLD)


def delay_by_origin_15(spark, tables_dir):
    return marts.delay_by_origin(_latest(spark, tables_dir), DOCUMENTED_THRESHOLD)


def latest_buckets_15(spark, tables_dir):
    return marts.latest_buckets(_latest(spark, tables_dir), DOCUMENTED_THRESHOLD)


def currently_delayed(spark, tables_dir, as_of=None):
    """Delayed latest flights near ``as_of`` (default: the newest ingestion in the input)."""
    raw = _raw(spark, tables_dir)
    at = F.lit(as_of).cast("timestamp") if as_of is not None else raw.select(F.max("ingested_at")).scalar()
    return marts.currently_delayed(staging.latest_arrivals(raw), at)


def top_delay_origins(spark, tables_dir, k: int = 10):
    return marts.top_origins(marts.delay_by_origin(_latest(spark, tables_dir)), k)


def approx_delay_percentiles_by_origin(spark, tables_dir):
    return marts.delay_percentiles(_latest(spark, tables_dir), ("origin_icao",), (0.5, 0.9, 0.99))


def approx_delay_quantiles_by_hour(spark, tables_dir):
    latest = _latest(spark, tables_dir).where(F.col("scheduled_arrival_utc").isNotNull())
    return marts.delay_percentiles(latest, ("scheduled_arrival_hour",), (0.5, 0.9))


def approx_distinct_flights_by_day(spark, tables_dir):
    return marts.approx_distinct_flights_by_day(_staged(spark, tables_dir))


def dedupe_raw_snapshots(spark, tables_dir):
    """Write the raw table without replayed duplicate rows and return it."""
    raw = _raw(spark, tables_dir)
    root = run_dir(spark, "raw_deduplicated")
    path = tables.replace_table(spark, raw.dropDuplicates(), root)
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


def mart_totals_reconciliation(spark, tables_dir):
    latest = refresh_plan.materialize(spark, _latest(spark, tables_dir), "latest")
    totals = {
        "recent_arrivals": staging.recent_arrivals(latest).select(F.count(F.lit(1)).alias("total")),
        "delay_distribution": marts.delay_distribution(latest).select(F.sum("total_flights").alias("total")),
        "delay_trend": marts.delay_trend(latest).select(F.sum("total_flights").alias("total")),
        "delay_by_origin": marts.delay_by_origin(latest).select(F.sum("total_flights").alias("total")),
        "delay_by_hour": marts.delay_by_hour(latest).select(F.sum("total_flights").alias("total")),
    }
    return checks.totals_reconciliation(latest.select(F.count(F.lit(1)).alias("n")), totals)


# --- checks ---------------------------------------------------------------

def check_suite(spark, tables_dir):
    latest = refresh_plan.materialize(spark, _latest(spark, tables_dir), "latest")
    models = {
        "staging": _staged(spark, tables_dir),
        "latest_arrivals": latest,
        "recent_arrivals": staging.recent_arrivals(latest),
        "delay_distribution": marts.delay_distribution(latest),
        "delay_trend": marts.delay_trend(latest),
    }
    return checks.run_checks(models)


def check_not_null(spark, tables_dir):
    return checks.null_profile(_staged(spark, tables_dir))


def check_accepted_values(spark, tables_dir):
    return checks.unaccepted_values(_staged(spark, tables_dir))


def check_failing_rows(spark, tables_dir):
    return checks.failing_rows(_staged(spark, tables_dir))


def check_snapshot_key_unique(spark, tables_dir):
    return checks.repeated_keys(_staged(spark, tables_dir))


# --- warehouse jobs -------------------------------------------------------

def refresh_warehouse(spark, tables_dir):
    root = run_dir(spark, "warehouse")
    return refresh_plan.refresh(spark, _raw(spark, tables_dir), root).report


def scheduled_refresh_from_lake(spark, tables_dir):
    root = run_dir(spark, "warehouse")
    return refresh_plan.scheduled_refresh(spark, _lake_lines(spark, tables_dir), root).report


def reload_raw_from_lake(spark, tables_dir):
    root = run_dir(spark, "raw")
    refresh_plan.reload_raw(spark, _lake_lines(spark, tables_dir), root)
    return lake.read_raw(spark, root)


def load_lake_with_iata(spark, tables_dir):
    root = run_dir(spark, "raw_iata")
    refresh_plan.reload_raw(spark, _lake_lines(spark, tables_dir), root, extra_text=IATA_COLUMNS)
    return lake.read_raw(spark, root, RAW_TABLE_IATA)


def backfill_iata_codes(spark, tables_dir):
    """Raw table with IATA codes, replaced by one in which older rows have them too."""
    root = run_dir(spark, "raw_iata")
    refresh_plan.reload_raw(spark, _lake_lines(spark, tables_dir), root, extra_text=IATA_COLUMNS)
    lake.write_raw(spark, codes.fill_iata_codes(lake.read_raw(spark, root, RAW_TABLE_IATA)), root)
    return lake.read_raw(spark, root, RAW_TABLE_IATA)


def incremental_mart_refresh(spark, tables_dir, since=datetime(2026, 3, 1, tzinfo=timezone.utc)):
    """Delay trend after two refreshes: one of the files closed before ``since``, one of all newer ones."""
    root, lines = run_dir(spark, "incremental"), _lake_lines(spark, tables_dir)
    incremental.refresh_new_files(spark, lines.where(F.col("file_modified_at") < F.lit(since)), root)
    incremental.refresh_new_files(spark, lines, root)
    return incremental.read_mart(spark, root, "delay_trend")


def incremental_raw_load(spark, tables_dir, days=DEFAULT_DAYS):
    """Current raw table replaced in the chosen day partitions only, from the lake."""
    ensure_utc(spark)
    root = run_dir(spark, "raw")
    current = _raw(spark, tables_dir).withColumn(lake.RAW_PARTITION, F.to_date("ingested_at"))
    lake.write_raw(spark, current, root)
    lake.load_days(spark, lake.load_lake_lines(_lake_lines(spark, tables_dir)), root, days)
    return lake.read_raw(spark, root)


# --- lake upkeep ----------------------------------------------------------

def late_lake_days(spark, tables_dir):
    return lake_ops.late_days(_lake_lines(spark, tables_dir))


def lake_duplicate_lines_by_day(spark, tables_dir):
    return lake_ops.duplicate_lines_by_day(_lake_lines(spark, tables_dir))


def uncommitted_lake_files(spark, tables_dir):
    return lake_ops.uncommitted_files(_lake_lines(spark, tables_dir))


def compact_lake_files(spark, tables_dir):
    root = run_dir(spark, "lake_compacted")
    lake_ops.compact(spark, _lake_lines(spark, tables_dir), root)
    return lake_ops.read_compacted(spark, root)
