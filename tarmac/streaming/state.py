"""Continuously maintained latest state of every flight.

A streaming aggregation keeps, per flight, the greatest
``struct(ingested_at, status, ..., delay_minutes, ...)``: struct order is the
newest-first order of the batch job with NULL lowest, so a late row with an
older ``ingested_at`` never replaces a newer one, and a resent row changes
nothing. The aggregate runs in update mode; each micro-batch's changed
flights are appended to a changelog table under the batch id, and the state
table is the changelog's newest row per flight. State lives in Spark's
checkpointed state store, so a restart keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.staging import latest_per_key
from tarmac.schemas import FLIGHT_KEY, LATEST_ORDER, STAGED_COLUMNS
from tarmac.sources import tables
from tarmac.streaming.common import LANDING_TRIGGER

_REST = tuple(c for c in STAGED_COLUMNS if c not in FLIGHT_KEY and c not in LATEST_ORDER)


def latest_state_updates(staged: DataFrame) -> DataFrame:
    """Streaming aggregate: the newest row per flight, emitted when it changes."""
    best = F.max(F.struct(*LATEST_ORDER, *_REST)).alias("_best")
    return staged.groupBy(*FLIGHT_KEY).agg(best).select(
        *[F.col(c) if c in FLIGHT_KEY else F.col(f"_best.{c}").alias(c) for c in STAGED_COLUMNS]
    )


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def maintain_latest(staged: DataFrame, changelog_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start the latest-state query; changed flights are appended to ``changelog_path``."""
    return (
        latest_state_updates(staged).writeStream.outputMode("update")
        .foreachBatch(_append_changes(changelog_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LANDING_TRIGGER))
        .start()
    )


def _resolve(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, FLIGHT_KEY, ("batch_id", *LATEST_ORDER))


def read_latest_state(spark: SparkSession, changelog_path: str, base_root: str | None = None) -> DataFrame:
    """Current latest state: the newest row per flight of the base and newer changes.

    Without a base, the whole changelog is resolved. With a base published by
    ``compact_latest_state``, only changelog rows of later batches are read
    beside it; each changelog file holds one batch id, so Parquet statistics
    skip the older files.
    """
    log = spark.read.parquet(changelog_path)
    base_path = tables.current_version(spark, base_root) if base_root else None
    if base_path is None:
        return _resolve(log).select(*STAGED_COLUMNS)
    base = spark.read.parquet(base_path)
    upto = base.agg(F.max("batch_id")).first()[0]
    newer = log.where(F.col("batch_id") > F.lit(upto)) if upto is not None else log
    return _resolve(base.unionByName(newer)).select(*STAGED_COLUMNS)


def compact_latest_state(spark: SparkSession, changelog_path: str, base_root: str) -> str:
    """Publish the resolved latest state, with its batch ids, as a new base version."""
    log = spark.read.parquet(changelog_path)
    previous = tables.current_version(spark, base_root)
    rows = log if previous is None else spark.read.parquet(previous).unionByName(log)
    return tables.replace_table(spark, _resolve(rows), base_root)
