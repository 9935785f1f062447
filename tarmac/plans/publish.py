"""Batch publisher: stored polls to one topic message per snapshot.

Bad polls are written to the quarantine and publish nothing; they do not stop
the good ones, which go out in one narrow stage with no shuffle. The number of
snapshots each poll sent can be kept as a report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import ingest
from tarmac.session import ensure_utc
from tarmac.sources import tables, topic


def publish_polls(spark: SparkSession, polls: DataFrame, topic_path: str, quarantine_root: str,
                  report_root: str | None = None, servers: str | None = None, topic_name: str = topic.TOPIC) -> DataFrame:
    """Publish snapshots of good polls and return the snapshot counts per poll, stored if ``report_root`` is given.

    With ``servers`` the messages go to a Kafka topic, otherwise to the
    file-backed topic at ``topic_path``.
    """
    ensure_utc(spark)
    tables.replace_table(spark, ingest.bad_polls(polls), quarantine_root)
    messages = ingest.snapshot_messages(polls)
    if servers:
        topic.write_topic(messages, servers, topic_name)
    else:
        topic.write_topic_files(messages, topic_path, topic_name)
    counts = ingest.poll_counts(polls)
    return spark.read.parquet(tables.replace_table(spark, counts, report_root)) if report_root else counts
