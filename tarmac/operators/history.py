"""History of every flight: periods in which its status, estimate and delay stayed the same.

Snapshots are compared within a flight and ingestion day first. A second step
over one row per flight and day joins periods that go on from day to day. So no
task holds all snapshots of a flight, however many share its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.staging import STAGE_SNAPSHOTS_SQL, latest_per_key, null_safe_key
from tarmac.schemas import FLIGHT_KEY, LATEST_ORDER

VALUES = ("status", "status_bucket", "revised_arrival_utc", "delay_minutes")


def _periods_within_days(staged: DataFrame) -> DataFrame:
    """Periods cut at midnight: values, first ingestion ``start``, ``snapshots``, ``number`` in the day, ``next``."""
    known = staged.where(F.col("ingested_at").isNotNull())
    columns, names = null_safe_key(FLIGHT_KEY)
    one = latest_per_key(known, (*FLIGHT_KEY, "ingested_at")).select(
        *FLIGHT_KEY, *columns, F.col("ingested_date").alias("day"), "ingested_at", F.struct(*VALUES).alias("now"))
    day = Window.partitionBy(*names, "day")
    changed = ~F.lag("now").over(day.orderBy("ingested_at")).eqNullSafe(F.col("now"))
    numbered = one.withColumn("changed", changed).withColumn(
        "number", F.count_if("changed").over(day.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, 0)))
    periods = numbered.groupBy(*names, "day", "number").agg(
        *[F.first(c).alias(c) for c in FLIGHT_KEY],
        F.first("now").alias("now"),
        F.min("ingested_at").alias("start"),
        F.count("*").alias("snapshots"),
    )
    return periods.withColumn("next", F.lead("start").over(day.orderBy("number")))


def flight_changes(staged: DataFrame) -> DataFrame:
    """One row per flight and period with unchanged ``VALUES``, from ``valid_from`` to ``valid_to``.

    Of a flight's snapshots with one ingestion time the preferred one of the
    latest state counts; those without a time are left out. ``valid_to`` is NULL
    for the period that still holds.
    """
    periods = _periods_within_days(staged)
    names = null_safe_key(FLIGHT_KEY)[1]
    days = periods.groupBy(*names, "day").agg(
        F.min_by("now", "number").alias("first"),
        F.max_by("now", "number").alias("last"),
        F.min_by(F.struct("start", "next"), "number").alias("opening"),
        F.max("start").alias("last_start"),
        F.max("number").alias("periods"),
    )
    flight = Window.partitionBy(*names).orderBy("day")
    before, after = flight.rowsBetween(Window.unboundedPreceding, -1), flight.rowsBetween(1, Window.unboundedFollowing)
    days = (
        days.withColumn("goes_on", F.lag("last").over(flight).eqNullSafe(F.col("first")))
        .withColumn("first_new", F.when(F.col("goes_on"), F.col("opening.next")).otherwise(F.col("opening.start")))
        .withColumn("last_new", F.when(~F.col("goes_on") | (F.col("periods") > 1), F.col("last_start")))
        .select(*names, "day", "goes_on", F.max("last_new").over(before).alias("since"), F.min("first_new").over(after).alias("later"))
    )
    start = F.when(F.col("goes_on") & (F.col("number") == 1), F.col("since")).otherwise(F.col("start"))
    return (
        periods.join(days, [*names, "day"])
        .withColumn("valid_from", start)
        .groupBy(*names, "valid_from")
        .agg(
            *[F.first(c).alias(c) for c in FLIGHT_KEY],
            F.max(F.coalesce("next", "later")).alias("valid_to"),
            F.first("now").alias("now"),
            F.sum("snapshots").alias("snapshots"),
        )
        .select(*FLIGHT_KEY, "valid_from", "valid_to", "now.*", "snapshots")
    )


# DuckDB SQL stating the result over a table named arrivals_raw.
FLIGHT_CHANGES_SQL = f"""
WITH kept AS (
  SELECT *, {{{', '.join(f"'{c}': {c}" for c in VALUES)}}} AS now FROM ({STAGE_SNAPSHOTS_SQL}) WHERE ingested_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_number, scheduled_arrival_utc, ingested_at
    ORDER BY {', '.join(c + ' DESC NULLS LAST' for c in LATEST_ORDER)}) = 1),
marked AS (
  SELECT *, row_number() OVER flight = 1 OR lag(now) OVER flight IS DISTINCT FROM now AS changed FROM kept
  WINDOW flight AS (PARTITION BY flight_number, scheduled_arrival_utc ORDER BY ingested_at)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE changed) OVER (
    PARTITION BY flight_number, scheduled_arrival_utc ORDER BY ingested_at) AS period FROM marked),
periods AS (
  SELECT flight_number, scheduled_arrival_utc, period, min(ingested_at) AS valid_from, first(now) AS now, count(*) AS snapshots
  FROM numbered GROUP BY ALL)
SELECT flight_number, scheduled_arrival_utc, valid_from,
  lead(valid_from) OVER (PARTITION BY flight_number, scheduled_arrival_utc ORDER BY valid_from) AS valid_to,
  {', '.join(f'now.{c} AS {c}' for c in VALUES)}, snapshots
FROM periods
"""
