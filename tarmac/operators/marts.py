"""Delay marts over the latest state of every flight.

Every mart is one ``groupBy().agg()`` over latest rows, planned as a partial
(map-side) and a final hash aggregate, so a hot group such as a busy origin
is combined before the shuffle. Means and maxima are rounded to two decimals
after aggregating. Figures at a coarser grain (origin, hour, day) are
computed from the latest rows directly, never by re-averaging finer marts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import DOCUMENTED_THRESHOLD, round2, status_bucket
from tarmac.operators.staging import LATEST_ARRIVALS_SQL, RECENT_COLUMNS

DISTRIBUTION_KEYS = ("scheduled_arrival_utc", "origin_icao", "origin_name")
TREND_KEYS = ("scheduled_arrival_utc", "scheduled_arrival_date", "scheduled_arrival_hour")


def _delayed_by_bucket() -> Column:
    return F.col("status_bucket") == F.lit("delayed")


def _delayed_by_threshold(threshold: float) -> Column:
    return F.coalesce(F.col("delay_minutes") > F.lit(float(threshold)), F.lit(False))


def _delayed(threshold: float | None) -> Column:
    """Stored bucket when ``threshold`` is None, else the delay against it."""
    return _delayed_by_bucket() if threshold is None else _delayed_by_threshold(threshold)


def _counts(delayed: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(delayed).alias("delayed_flights"),
    ]


def delay_distribution(latest: DataFrame, threshold: float | None = None) -> DataFrame:
    """Flights, delayed flights, mean and largest delay per scheduled time and origin."""
    d = _delayed(threshold)
    return latest.groupBy(*DISTRIBUTION_KEYS).agg(
        *_counts(d),
        round2(F.avg("delay_minutes")).alias("avg_delay_minutes"),
        round2(F.max("delay_minutes")).alias("max_delay_minutes"),
    )


def delay_trend(latest: DataFrame, threshold: float | None = None) -> DataFrame:
    """Flights, delayed flights and mean delays per exact scheduled time, date and hour."""
    d = _delayed(threshold)
    return latest.groupBy(*TREND_KEYS).agg(
        *_counts(d),
        round2(F.avg("delay_minutes")).alias("avg_delay_minutes"),
        round2(F.avg(F.when(d, F.col("delay_minutes")))).alias("avg_delayed_flight_minutes"),
    )


def delay_by_origin(latest: DataFrame, threshold: float | None = None) -> DataFrame:
    """Per origin airport: greatest name, flights, delayed flights, mean and largest delay."""
    return _delay_by(latest, "origin_icao", "origin_name", threshold)


def delay_by_airline(latest: DataFrame, threshold: float | None = None) -> DataFrame:
    """Per operating airline: greatest name, flights, delayed flights, mean and largest delay."""
    return _delay_by(latest, "airline_icao", "airline_name", threshold)


def delay_by_airport_and_origin(latest: DataFrame, threshold: float | None = None) -> DataFrame:
    """The summary of ``delay_by_origin`` for each destination, from latest rows with ``airport_icao``."""
    return _delay_by(latest, "origin_icao", "origin_name", threshold, within=("airport_icao",))


def _delay_by(latest: DataFrame, code: str, name: str, threshold: float | None,
              within: tuple[str, ...] = ()) -> DataFrame:
    """Delay summary per code with the greatest of its names; a NULL code is one group.

    The greatest name is a string maximum, which Spark can only aggregate by
    sorting. So the latest rows are first reduced with hash aggregation per
    (code, name), carrying counts, delay sums and maxima; the small result
    is then folded per code, where the name maximum is cheap. Counts, sums
    and maxima re-aggregate exactly, and the mean is the folded sum over the
    folded count.
    """
    d = _delayed(threshold)
    per_name = latest.groupBy(*within, code, name).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(d).alias("_late"),
        F.sum("delay_minutes").alias("_sum"),
        F.count("delay_minutes").alias("_cnt"),
        F.max("delay_minutes").alias("_max"),
    )
    total, count = F.sum("_sum"), F.sum("_cnt")
    return per_name.groupBy(*within, code).agg(
        F.max(name).alias(name),
        F.sum("_n").cast("long").alias("total_flights"),
        F.sum("_late").cast("long").alias("delayed_flights"),
        round2(F.when(count > 0, total / count)).alias("avg_delay_minutes"),
        round2(F.max("_max")).alias("max_delay_minutes"),
    )


def _trend_at(latest: DataFrame, keys: tuple[str, ...], threshold: float | None) -> DataFrame:
    d = _delayed(threshold)
    return latest.groupBy(*keys).agg(
        *_counts(d),
        round2(F.avg("delay_minutes")).alias("avg_delay_minutes"),
        round2(F.avg(F.when(d, F.col("delay_minutes")))).alias("avg_delayed_flight_minutes"),
    )


def delay_by_hour(latest: DataFrame, threshold: float | None = None) -> DataFrame:
    """Per UTC scheduled date and hour; a NULL schedule is one group."""
    return _trend_at(latest, ("scheduled_arrival_date", "scheduled_arrival_hour"), threshold)


def delay_by_day(latest: DataFrame, threshold: float | None = None) -> DataFrame:
    """Per UTC scheduled date; a NULL schedule is one group."""
    return _trend_at(latest, ("scheduled_arrival_date",), threshold)


def latest_buckets(latest: DataFrame, threshold: float = DOCUMENTED_THRESHOLD) -> DataFrame:
    """Latest rows re-bucketed under another threshold, beside the stored bucket."""
    return latest.select(
        "flight_number", "scheduled_arrival_utc", "delay_minutes", "status_bucket",
        status_bucket(F.col("delay_minutes"), threshold).alias(f"bucket_{int(threshold)}"),
    )


def currently_delayed(latest: DataFrame, as_of: Column, lookback_hours: int = 2,
                      lookahead_hours: int = 2) -> DataFrame:
    """Latest flights in the delayed bucket, not arrived or cancelled, scheduled near ``as_of``.

    ``as_of`` is a timestamp column expression (a literal or a scalar subquery).
    """
    s = F.col("scheduled_arrival_utc")
    finished = F.coalesce(F.col("status").isin("arrived", "cancelled"), F.lit(False))
    return latest.where(
        (F.col("status_bucket") == F.lit("delayed"))
        & ~finished
        & (s >= as_of - F.make_dt_interval(hours=F.lit(lookback_hours)))
        & (s <= as_of + F.make_dt_interval(hours=F.lit(lookahead_hours)))
    ).select(*RECENT_COLUMNS)


def top_origins(by_origin: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` origins with the greatest rounded mean delay, ranked 1..k.

    Only ``k`` rows reach the final ranking: Catalyst plans the ordered limit
    as a per-partition top-k followed by a merge of ``k`` rows per partition.
    """
    order = [F.col("avg_delay_minutes").desc(), F.col("origin_icao").asc_nulls_last()]
    top = by_origin.where(F.col("avg_delay_minutes").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "origin_icao", "origin_name", "total_flights", "delayed_flights",
        "avg_delay_minutes", "max_delay_minutes",
    )


def delay_percentiles(latest: DataFrame, keys: tuple[str, ...], quantiles: tuple[float, ...],
                      accuracy: int = 1000) -> DataFrame:
    """Approximate delay quantiles per group, with the exact count of non-NULL delays.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    aggregation is partial before the shuffle; its rank error is at most
    ``n / accuracy``, and every estimate is one of the group's delays.
    """
    pct = F.percentile_approx("delay_minutes", list(quantiles), accuracy)
    agg = (
        latest.where(F.col("delay_minutes").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("delays"), pct.alias("_q"))
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(*keys, "delays", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_flights_by_day(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Snapshots per ingestion day, and an HyperLogLog++ estimate of distinct flights."""
    flight = F.struct("flight_number", "scheduled_arrival_utc")
    return (
        staged.where(F.col("ingested_at").isNotNull())
        .groupBy("ingested_date")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.approx_count_distinct(flight, rsd).alias("flights"),
        )
    )


def _sql_counts(delayed: str) -> str:
    return f"CAST(count(*) AS BIGINT) AS total_flights, CAST(count(*) FILTER (WHERE {delayed}) AS BIGINT) AS delayed_flights"


def _sql_round(x: str) -> str:
    return f"round({x} * 100.0) / 100.0 + 0.0"


_BUCKET = "status_bucket = 'delayed'"
_OVER_15 = "delay_minutes > 15"

# DuckDB SQL stating the result of the marts, over the latest state of arrivals_raw.
DELAY_DISTRIBUTION_SQL = f"""
SELECT scheduled_arrival_utc, origin_icao, origin_name, {_sql_counts(_BUCKET)},
  {_sql_round('avg(delay_minutes)')} AS avg_delay_minutes,
  {_sql_round('max(delay_minutes)')} AS max_delay_minutes
FROM ({LATEST_ARRIVALS_SQL}) GROUP BY ALL
"""
DELAY_DISTRIBUTION_15_SQL = DELAY_DISTRIBUTION_SQL.replace(_BUCKET, _OVER_15)

DELAY_TREND_SQL = f"""
SELECT scheduled_arrival_utc, scheduled_arrival_date, scheduled_arrival_hour, {_sql_counts(_BUCKET)},
  {_sql_round('avg(delay_minutes)')} AS avg_delay_minutes,
  {_sql_round(f'avg(CASE WHEN {_BUCKET} THEN delay_minutes END)')} AS avg_delayed_flight_minutes
FROM ({LATEST_ARRIVALS_SQL}) GROUP BY ALL
"""
DELAY_TREND_15_SQL = DELAY_TREND_SQL.replace(_BUCKET, _OVER_15)

DELAY_BY_ORIGIN_SQL = f"""
SELECT origin_icao, max(origin_name) AS origin_name, {_sql_counts(_BUCKET)},
  {_sql_round('avg(delay_minutes)')} AS avg_delay_minutes,
  {_sql_round('max(delay_minutes)')} AS max_delay_minutes
FROM ({LATEST_ARRIVALS_SQL}) GROUP BY origin_icao
"""
DELAY_BY_ORIGIN_15_SQL = DELAY_BY_ORIGIN_SQL.replace(_BUCKET, _OVER_15)

DELAY_BY_AIRLINE_SQL = f"""
SELECT airline_icao, max(airline_name) AS airline_name, {_sql_counts(_BUCKET)},
  {_sql_round('avg(delay_minutes)')} AS avg_delay_minutes,
  {_sql_round('max(delay_minutes)')} AS max_delay_minutes
FROM ({LATEST_ARRIVALS_SQL}) GROUP BY airline_icao
"""

DELAY_BY_HOUR_SQL = f"""
SELECT scheduled_arrival_date, scheduled_arrival_hour, {_sql_counts(_BUCKET)},
  {_sql_round('avg(delay_minutes)')} AS avg_delay_minutes,
  {_sql_round(f'avg(CASE WHEN {_BUCKET} THEN delay_minutes END)')} AS avg_delayed_flight_minutes
FROM ({LATEST_ARRIVALS_SQL}) GROUP BY ALL
"""

DELAY_BY_DAY_SQL = f"""
SELECT scheduled_arrival_date, {_sql_counts(_BUCKET)},
  {_sql_round('avg(delay_minutes)')} AS avg_delay_minutes,
  {_sql_round(f'avg(CASE WHEN {_BUCKET} THEN delay_minutes END)')} AS avg_delayed_flight_minutes
FROM ({LATEST_ARRIVALS_SQL}) GROUP BY ALL
"""

LATEST_BUCKETS_15_SQL = f"""
SELECT flight_number, scheduled_arrival_utc, delay_minutes, status_bucket,
  CASE WHEN delay_minutes IS NULL THEN 'unknown' WHEN delay_minutes > 15 THEN 'delayed'
       ELSE 'on_time' END AS bucket_15
FROM ({LATEST_ARRIVALS_SQL})
"""

TOP_DELAY_ORIGINS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_delay_minutes DESC, origin_icao ASC NULLS LAST) AS BIGINT) AS rank, *
FROM ({DELAY_BY_ORIGIN_SQL}) WHERE avg_delay_minutes IS NOT NULL
ORDER BY rank LIMIT 10
"""

CURRENTLY_DELAYED_SQL = f"""
SELECT {", ".join(RECENT_COLUMNS)} FROM ({LATEST_ARRIVALS_SQL})
WHERE status_bucket = 'delayed' AND coalesce(status NOT IN ('arrived', 'cancelled'), TRUE)
  AND scheduled_arrival_utc BETWEEN
      (SELECT max(ingested_at AT TIME ZONE 'UTC') FROM arrivals_raw) - INTERVAL 2 HOUR
  AND (SELECT max(ingested_at AT TIME ZONE 'UTC') FROM arrivals_raw) + INTERVAL 2 HOUR
"""
