"""Staging and the latest state of every flight.

Staging cleans one snapshot row at a time (no rows dropped). The latest state
keeps, per flight ``(trimmed flight_number, scheduled_arrival_utc)``, the
whole newest snapshot. It is written as ``row_number() = 1`` over a window so
that Catalyst plans a ``WindowGroupLimit`` on both sides of the shuffle: each
map task keeps only its best row per flight before anything is exchanged,
which also caps what a hot key (for example rows whose key is all NULL) can
send to a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import clean_key, nan_to_null
from tarmac.schemas import FLIGHT_KEY, LATEST_ORDER, RECENT_COLUMNS, STAGED_COLUMNS
from tarmac.session import shared_dir

# DuckDB SQL stating the result of staging over a table named arrivals_raw.
STAGE_SNAPSHOTS_SQL = r"""
SELECT
  regexp_replace(flight_number, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS flight_number,
  lower(status) AS status,
  lower(status_bucket) AS status_bucket,
  airline_name, airline_icao, origin_name, origin_icao,
  scheduled_arrival_utc AT TIME ZONE 'UTC' AS scheduled_arrival_utc,
  revised_arrival_utc AT TIME ZONE 'UTC' AS revised_arrival_utc,
  CASE WHEN isnan(delay_minutes) THEN NULL ELSE CAST(delay_minutes AS DOUBLE) END AS delay_minutes,
  ingested_at AT TIME ZONE 'UTC' AS ingested_at,
  CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingested_date,
  CAST(scheduled_arrival_utc AT TIME ZONE 'UTC' AS DATE) AS scheduled_arrival_date,
  CAST(hour(scheduled_arrival_utc AT TIME ZONE 'UTC') AS BIGINT) AS scheduled_arrival_hour
FROM arrivals_raw
"""

# DuckDB SQL stating the result of the latest state, over staging.
LATEST_ARRIVALS_SQL = f"""
WITH staged AS ({STAGE_SNAPSHOTS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY flight_number, scheduled_arrival_utc
    ORDER BY {", ".join(c + " DESC NULLS LAST" for c in LATEST_ORDER)}) AS row_num
  FROM staged)
SELECT {", ".join(STAGED_COLUMNS)} FROM ranked WHERE row_num = 1
"""

RANK_SNAPSHOTS_SQL = f"""
WITH staged AS ({STAGE_SNAPSHOTS_SQL})
SELECT {", ".join(STAGED_COLUMNS)}, CAST(row_number() OVER (
    PARTITION BY flight_number, scheduled_arrival_utc
    ORDER BY {", ".join(c + " DESC NULLS LAST" for c in LATEST_ORDER)}) AS BIGINT) AS row_num
FROM staged
"""

RECENT_ARRIVALS_SQL = f"SELECT {', '.join(RECENT_COLUMNS)} FROM ({LATEST_ARRIVALS_SQL})"


def as_raw_sql(rows_sql: str) -> str:
    """Snapshot rows with naive UTC times, shaped like arrivals_raw (UTC instants)."""
    times = ", ".join(f"{c} AT TIME ZONE 'UTC' AS {c}"
                      for c in ("scheduled_arrival_utc", "revised_arrival_utc", "ingested_at"))
    return f"SELECT * REPLACE ({times}) FROM ({rows_sql})"


def over_rows_sql(sql: str, rows_sql: str) -> str:
    """``sql`` written over arrivals_raw, evaluated over the rows of ``rows_sql``."""
    return sql.replace("FROM arrivals_raw", f"FROM ({as_raw_sql(rows_sql)}) AS arrivals_raw")


def latest_arrivals_sql(rows_sql: str) -> str:
    """Latest-state SQL over the snapshot rows of another SQL statement."""
    return over_rows_sql(LATEST_ARRIVALS_SQL, rows_sql)


def recent_arrivals_sql(rows_sql: str) -> str:
    """Recent-arrivals SQL over the snapshot rows of another SQL statement."""
    return over_rows_sql(RECENT_ARRIVALS_SQL, rows_sql)


def stage(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Trim flight numbers, lower-case status and bucket, NaN-free delay, UTC date/hour.

    The columns named in ``carry`` are passed on as they are.
    """
    return raw.select(
        clean_key("flight_number").alias("flight_number"),
        F.lower("status").alias("status"),
        F.lower("status_bucket").alias("status_bucket"),
        "airline_name", "airline_icao", "origin_name", "origin_icao",
        "scheduled_arrival_utc", "revised_arrival_utc",
        nan_to_null("delay_minutes").alias("delay_minutes"),
        "ingested_at",
        *_dates(),
        *carry,
    )


def _dates() -> list[Column]:
    return [
        F.to_date("ingested_at").alias("ingested_date"),
        F.to_date("scheduled_arrival_utc").alias("scheduled_arrival_date"),
        F.hour("scheduled_arrival_utc").cast("long").alias("scheduled_arrival_hour"),
    ]


def with_dates(recent: DataFrame) -> DataFrame:
    """The latest state from its dashboard table, which leaves out the UTC dates and hour."""
    return recent.select("*", *_dates()).select(*STAGED_COLUMNS)


def _newest_first(keys=FLIGHT_KEY, order=LATEST_ORDER):
    return Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])


# Copies of a row are numbered in runs of this many, so that no long array is built.
_RUN = 1000


def null_safe_key(keys) -> tuple[list, list]:
    """Non-null columns equivalent to ``keys`` with NULL equal to NULL, and their names.

    Plain equality on them partitions, groups and joins like null-safe
    equality on the keys, so later steps can reuse one hash partitioning.
    """
    cols, names = [], []
    for i, k in enumerate(keys):
        c = F.col(k)
        cols += [c.isNull().alias(f"_k{i}n"), F.coalesce(c.cast("string"), F.lit("")).alias(f"_k{i}")]
        names += [f"_k{i}n", f"_k{i}"]
    return cols, names


def rank_snapshots(staged: DataFrame, keys=FLIGHT_KEY, order=LATEST_ORDER) -> DataFrame:
    """Number each flight's snapshots 1, 2, ... from newest to oldest.

    A flight may hold a large share of all rows, so it is never numbered by a
    single task: exact copies are first collapsed map-side into one row with
    its multiplicity; a range-partitioned sort on (flight, newest first)
    splits even the largest flight into contiguous ranges; each range numbers
    its rows, and the rows of the same flight in earlier ranges (a table with
    at most one row per range for any flight) give the offset. Copies get
    consecutive numbers. The rows are stored with the number of their range,
    since planning the range shuffle again could draw other borders.
    """
    cols = staged.columns
    shared_dir(staged.sparkSession)
    kcols, knames = null_safe_key(keys)
    newest_first = [F.col(c).desc_nulls_last() for c in order]
    distinct = staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m")).select("*", *kcols)
    ranged = (distinct.repartitionByRange(*knames, *newest_first)
              .withColumn("_b", F.spark_partition_id()).checkpoint())
    local = Window.partitionBy(*knames, "_b").orderBy(*newest_first) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_range = ranged.groupBy(*knames, "_b").agg(F.sum("_m").alias("_n"))
    earlier = Window.partitionBy(*knames).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.select(*knames, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    last = F.col("_before") + F.col("_upto")
    placed = ranged.withColumn("_upto", F.sum("_m").over(local)).join(per_range, [*knames, "_b"]).select(
        *cols, last.alias("_last"), F.explode(F.sequence(last - F.col("_m") + 1, last, F.lit(_RUN).cast("long"))).alias("_first"))
    run = F.sequence(F.col("_first"), F.least(F.col("_first") + _RUN - 1, F.col("_last")))
    return placed.select(*cols, F.explode(run).alias("row_num"))


def latest_per_key(staged: DataFrame, keys=FLIGHT_KEY, order=LATEST_ORDER) -> DataFrame:
    """The whole newest row per key; NULL keys group together."""
    return (
        staged.withColumn("_rn", F.row_number().over(_newest_first(keys, order)))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_arrivals(raw: DataFrame) -> DataFrame:
    """Latest state of every flight, from the raw snapshot table."""
    return latest_per_key(stage(raw)).select(*STAGED_COLUMNS)


def recent_arrivals(latest: DataFrame) -> DataFrame:
    """Dashboard table: the first eleven columns of every latest row ('recent' means all)."""
    return latest.select(*RECENT_COLUMNS)
