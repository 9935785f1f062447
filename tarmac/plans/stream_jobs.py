"""Entry points of the streaming queries.

Each reads a stored table as a file stream, runs the streaming query with an
``availableNow`` trigger (everything available, then stop) against a
checkpoint in a fresh run folder under the shared checkpoint directory, and
returns the sink read back. In production the same starters run with the
five-second trigger against a Kafka topic or a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import staging
from tarmac.plans.refresh import scheduled_refresh
from tarmac.schemas import SNAPSHOT, SNAPSHOT_COLUMNS
from tarmac.session import ensure_utc, run_dir, table_path
from tarmac.sources import lake, polls, topic
from tarmac.streaming import daily_marts, landing, publish, state
from tarmac.streaming.common import AVAILABLE_NOW, run_to_end


def _stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    ensure_utc(spark)
    return polls.stream_table(spark, table_path(tables_dir, name), schema)


def _poll_stream(spark, tables_dir):
    return _stream(spark, tables_dir, "poll_responses", polls.POLL_SCHEMA)


def _topic_stream(spark, tables_dir):
    return _stream(spark, tables_dir, "topic_messages", topic.DUMP_SCHEMA)


def _raw_stream(spark, tables_dir):
    return _stream(spark, tables_dir, "arrivals_raw", SNAPSHOT)


def land_topic_to_lake(spark, tables_dir):
    run = run_dir(spark, "landing")
    run_to_end(landing.land(_topic_stream(spark, tables_dir), f"{run}/lake", f"{run}/checkpoint", AVAILABLE_NOW))
    return lake.read_lake(spark, f"{run}/lake").select(*SNAPSHOT_COLUMNS)


def topic_to_dashboard_marts(spark, tables_dir):
    """Topic to lake to warehouse; returns the delay distribution, read by its name."""
    run = run_dir(spark, "topic_to_marts")
    run_to_end(landing.land(_topic_stream(spark, tables_dir), f"{run}/lake", f"{run}/checkpoint", AVAILABLE_NOW))
    scheduled_refresh(spark, lake.folder_lines(spark, f"{run}/lake"), f"{run}/warehouse")
    return spark.table("delay_distribution")


def stream_quarantine_bad_messages(spark, tables_dir):
    run = run_dir(spark, "landing")
    messages = _topic_stream(spark, tables_dir)
    run_to_end(
        landing.land(messages, f"{run}/lake", f"{run}/checkpoint/lake", AVAILABLE_NOW),
        landing.quarantine(messages, f"{run}/quarantine", f"{run}/checkpoint/quarantine", AVAILABLE_NOW),
    )
    return spark.read.parquet(f"{run}/quarantine")


def stream_publish_polls(spark, tables_dir):
    run = run_dir(spark, "publisher")
    run_to_end(*publish.publish_stream(_poll_stream(spark, tables_dir), f"{run}/topic",
                                       f"{run}/quarantine", f"{run}/checkpoint", AVAILABLE_NOW))
    return topic.read_topic_values(spark, f"{run}/topic")


def stream_polls_to_lake(spark, tables_dir):
    run = run_dir(spark, "polls_to_lake")
    run_to_end(*publish.polls_to_lake_stream(_poll_stream(spark, tables_dir), f"{run}/lake",
                                             f"{run}/quarantine", f"{run}/checkpoint", AVAILABLE_NOW))
    return lake.read_lake(spark, f"{run}/lake").select(*SNAPSHOT_COLUMNS)


def stream_poll_counts(spark, tables_dir):
    run = run_dir(spark, "poll_counts")
    run_to_end(publish.poll_counts_stream(_poll_stream(spark, tables_dir), f"{run}/counts",
                                          f"{run}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{run}/counts")


def _latest_from(spark, staged: DataFrame, label: str) -> DataFrame:
    run = run_dir(spark, label)
    run_to_end(state.maintain_latest(staged, f"{run}/changelog", f"{run}/checkpoint", AVAILABLE_NOW))
    return state.read_latest_state(spark, f"{run}/changelog")


def stream_latest_arrivals(spark, tables_dir):
    return _latest_from(spark, staging.stage(_raw_stream(spark, tables_dir)), "latest_state")


def stream_latest_from_topic(spark, tables_dir):
    from tarmac.functions import wire

    decoded = wire.decode_events(_topic_stream(spark, tables_dir), "msg_value")
    return _latest_from(spark, staging.stage(decoded), "latest_from_topic")


def _marts_from_raw(spark, tables_dir) -> str:
    run = run_dir(spark, "streamed_marts")
    staged = staging.stage(_raw_stream(spark, tables_dir))
    run_to_end(daily_marts.maintain_marts(staged, f"{run}/marts", f"{run}/checkpoint", AVAILABLE_NOW))
    return f"{run}/marts"


def stream_delay_by_origin(spark, tables_dir):
    return daily_marts.read_origin_mart(spark, _marts_from_raw(spark, tables_dir))


def stream_delay_by_hour(spark, tables_dir):
    return daily_marts.read_hour_mart(spark, _marts_from_raw(spark, tables_dir))


def stream_currently_delayed(spark, tables_dir):
    return daily_marts.read_currently_delayed(spark, _marts_from_raw(spark, tables_dir))
