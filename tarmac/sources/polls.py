"""Stored poll responses of the arrivals-board API.

One row per poll: ``poll_id, airport_icao, polled_at, interval_s,
http_status, body``. The same table feeds batch jobs and, read as a file
stream, the streaming publisher.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

POLL_SCHEMA = (
    "poll_id BIGINT, airport_icao STRING, polled_at TIMESTAMP, interval_s INT, "
    "http_status INT, body STRING"
)


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The stream source needs a folder or a glob; a single file is turned into
    an equivalent one-file glob.
    """
    if os.path.isfile(path) and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Poll responses as a batch DataFrame."""
    return spark.read.schema(POLL_SCHEMA).parquet(path)


def stream_polls(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Poll responses as a stream: every new Parquet file is a batch of polls."""
    reader = spark.readStream.schema(POLL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def stream_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Any stored Parquet table as a file stream."""
    return spark.readStream.schema(schema).parquet(stream_path(path))
