"""Streaming publisher: new stored polls to topic messages or straight to the lake.

Each micro-batch normalises the polls that arrived, sets bad polls aside in
a quarantine and writes one message (or lake line) per snapshot; progress is
checkpointed, so a restart publishes no poll twice. Snapshot counts of each
micro-batch are reported as observed metrics of the query
(``lastProgress["observedMetrics"]``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.wire import encode_value
from tarmac.operators import ingest
from tarmac.sources.topic import TOPIC
from tarmac.streaming.common import LANDING_TRIGGER


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, trigger, partition_by=()):
    w = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(**(trigger or LANDING_TRIGGER)).start(path)


def _counted(df: DataFrame, name: str) -> DataFrame:
    return df.observe(name, F.count(F.lit(1)).alias("snapshots"))


def publish_stream(polls: DataFrame, topic_path: str, quarantine_path: str, checkpoint_root: str,
                   trigger: dict | None = None, servers: str | None = None,
                   topic: str = TOPIC) -> list[StreamingQuery]:
    """Start the publisher (to Kafka with ``servers``, else a file-backed topic) and its quarantine."""
    messages = _counted(ingest.snapshot_messages(polls), "published")
    records = messages.select(F.lit(topic).alias("topic"), F.col("key").alias("msg_key"),
                              F.col("value").cast("binary").alias("msg_value"))
    if servers:
        sink = (messages.select("key", F.col("value").cast("binary").alias("value"))
                .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", f"{checkpoint_root}/topic")
                .trigger(**(trigger or LANDING_TRIGGER)).start())
    else:
        sink = _start(records, "parquet", topic_path, f"{checkpoint_root}/topic", trigger)
    bad = _start(ingest.bad_polls(polls), "parquet", quarantine_path, f"{checkpoint_root}/quarantine", trigger)
    return [sink, bad]


def polls_to_lake_stream(polls: DataFrame, lake_path: str, quarantine_path: str, checkpoint_root: str,
                         trigger: dict | None = None) -> list[StreamingQuery]:
    """Start a query appending snapshot lines of new polls to the lake, and its quarantine."""
    snaps = _counted(ingest.normalize(polls), "landed")
    lines = snaps.select(encode_value(snaps).alias("value"), F.current_date().alias("dt"))
    sink = _start(lines, "text", lake_path, f"{checkpoint_root}/lake", trigger, partition_by=("dt",))
    bad = _start(ingest.bad_polls(polls), "parquet", quarantine_path, f"{checkpoint_root}/quarantine", trigger)
    return [sink, bad]


def poll_counts_stream(polls: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start a query writing per-poll usability and snapshot counts."""
    counts = ingest.poll_counts(polls).observe("batch_totals", F.count(F.lit(1)).alias("polls"),
                                               F.sum("arrivals").alias("snapshots"))
    return _start(counts, "parquet", path, checkpoint, trigger)
