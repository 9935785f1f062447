"""The arrivals topic.

Messages are unkeyed; the value is the JSON text of one snapshot
(``tarmac.functions.wire``). On a cluster the topic is a Kafka topic read
and written with Spark's Kafka connector. Where no broker is available the
same records can be kept in a folder of Parquet files with the columns of a
topic dump (``msg_offset, topic_partition, topic, msg_ts, msg_key,
msg_value``), which batch and streaming jobs read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC = "flight-arrivals"

DUMP_SCHEMA = (
    "msg_offset BIGINT, topic_partition INT, topic STRING, msg_ts TIMESTAMP, "
    "msg_key BINARY, msg_value BINARY"
)


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the topic-dump names."""
    return df.select(
        F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
        "topic", F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str = TOPIC) -> DataFrame:
    """Stream a Kafka topic from the earliest offset, in topic-dump columns."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .option("failOnDataLoss", "true")
           .load())
    return from_kafka(raw)


def to_records(messages: DataFrame) -> DataFrame:
    """Kafka sink columns: no key, UTF-8 value bytes."""
    return messages.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )


def write_topic(messages: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Publish each row's ``value`` as one unkeyed message (batch write)."""
    (to_records(messages).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def write_topic_files(messages: DataFrame, path: str, topic: str = TOPIC) -> None:
    """Append messages to a file-backed topic folder (no key, binary value)."""
    (messages.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("msg_key"),
                     F.col("value").cast("binary").alias("msg_value"))
     .write.mode("append").parquet(path))


def read_topic_values(spark: SparkSession, path: str) -> DataFrame:
    """Message values of a file-backed topic folder as text."""
    return spark.read.parquet(path).select(F.col("msg_value").cast("string").alias("value"))
