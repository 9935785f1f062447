"""Monitoring of several destination airports at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import ingest, marts, staging
from tarmac.schemas import FLIGHT_KEY, SNAPSHOT_COLUMNS
from tarmac.session import ensure_utc
from tarmac.sources import lake, tables

AIRPORT = "airport_icao"


def refresh_airports(spark: SparkSession, polls: DataFrame, root: str) -> DataFrame:
    """Turn polls of many airports into a delay summary per airport and origin.

    Writes four tables under ``root``: ``quarantine`` (bad polls with the reason),
    ``poll_report`` (snapshots of every poll), ``arrivals_raw`` (snapshots with
    the polled airport) and ``delay_by_airport``, which is returned. A flight
    is told apart by airport, so one airport's figures never depend on another's polls.
    """
    ensure_utc(spark)
    root = root.rstrip("/")
    tables.replace_table(spark, ingest.bad_polls(polls), f"{root}/quarantine")
    tables.replace_table(spark, ingest.poll_counts(polls, drop_codeshares=True), f"{root}/poll_report")
    snapshots = ingest.select_flight_classes(polls, carry=(AIRPORT,)).select(
        *SNAPSHOT_COLUMNS, AIRPORT, F.to_date("ingested_at").alias(lake.RAW_PARTITION))
    lake.write_raw(spark, snapshots, f"{root}/arrivals_raw")
    raw = lake.read_raw(spark, f"{root}/arrivals_raw", snapshots.schema)
    latest = staging.latest_per_key(staging.stage(raw, carry=(AIRPORT,)), (AIRPORT, *FLIGHT_KEY))
    return spark.read.parquet(tables.replace_table(spark, marts.delay_by_airport_and_origin(latest), f"{root}/delay_by_airport"))


_SNAPSHOTS = f"SELECT f.*, p.{AIRPORT} FROM ({ingest.FLIGHT_CLASS_FILTER_SQL}) f JOIN poll_responses p USING (poll_id)"
_STAGED = staging.over_rows_sql(staging.STAGE_SNAPSHOTS_SQL.replace("SELECT", f"SELECT {AIRPORT},", 1), _SNAPSHOTS)

# DuckDB SQL stating the summary over a table named poll_responses.
DELAY_BY_AIRPORT_SQL = f"""
WITH latest AS (
  SELECT * FROM ({_STAGED}) QUALIFY row_number() OVER (PARTITION BY {AIRPORT}, {', '.join(FLIGHT_KEY)}
    ORDER BY {', '.join(c + ' DESC NULLS LAST' for c in staging.LATEST_ORDER)}) = 1)
{marts.DELAY_BY_ORIGIN_SQL.replace("SELECT", f"SELECT {AIRPORT},", 1)
    .replace(f"({staging.LATEST_ARRIVALS_SQL})", "latest").replace("GROUP BY", f"GROUP BY {AIRPORT},")}
"""
