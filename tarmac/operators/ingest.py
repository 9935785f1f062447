"""From stored poll responses to typed arrival snapshots.

A poll is *good* when the provider answered 200 or 204 and the body is empty
or one JSON object; anything else (an error status, cut-off JSON, HTML, an
array) is *bad* and is set aside with a reason while later polls go on. Every
element of a good body's ``arrivals`` array becomes one snapshot; a missing,
null or empty array gives none. All of it is one narrow stage: a JSON parse,
an explode and column expressions, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import (
    sql_parse_utc,
    DEFAULT_THRESHOLD,
    STATUS_MAP,
    delay_minutes,
    is_blank,
    is_object,
    normalize_status,
    object_of,
    parse_json_object,
    parse_utc,
    status_bucket,
)
from tarmac.functions.wire import encode_value
from tarmac.operators.staging import recent_arrivals_sql
from tarmac.schemas import ARRIVAL_ELEMENT, POLL_PAYLOAD, SNAPSHOT_COLUMNS
from tarmac.session import shared_dir

GOOD_STATUSES = (200, 204)

NORMALIZED_COLUMNS = (
    "poll_id", "position", "flight_number", "status", "airline_name",
    "origin_name", "scheduled_arrival_utc", "revised_arrival_utc", "origin_icao",
    "airline_icao", "delay_minutes", "status_bucket", "ingested_at",
)


def _status_ok() -> Column:
    return F.col("http_status").isin(*GOOD_STATUSES)


def classify_polls(polls: DataFrame) -> DataFrame:
    """Add ``_payload`` (parsed body), ``good`` and ``reason`` to every poll.

    ``reason`` is ``http_error`` for a status other than 200/204 and
    ``unparseable`` for a body that is neither blank nor one JSON object.
    """
    return (
        polls.withColumn("_payload", parse_json_object("body", POLL_PAYLOAD))
        .withColumn("_object", is_object(F.col("_payload")))
        .withColumn("_usable_body", is_blank("body") | F.col("_object"))
        .withColumn("good", _status_ok() & F.col("_usable_body"))
        .withColumn(
            "reason",
            F.when(~_status_ok(), F.lit("http_error"))
            .when(~F.col("_usable_body"), F.lit("unparseable")),
        )
        .drop("_object", "_usable_body")
    )


def split_polls(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: good polls with ``_payload``; bad polls for the quarantine."""
    c = classify_polls(polls)
    return c.where("good"), quarantine_rows(c)


QUARANTINE_COLUMNS = ("poll_id", "airport_icao", "polled_at", "http_status", "reason", "body")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Bad polls with the reason, in quarantine-table form.

    Selected through a generator rather than a filter, so the body is parsed
    once per poll instead of once per use of the parsed value.
    """
    row = F.struct(*QUARANTINE_COLUMNS)
    bad = F.filter(F.array(row), lambda r: r["reason"].isNotNull())
    return classified.select(F.inline(bad))


def bad_polls(polls: DataFrame) -> DataFrame:
    """The quarantine rows of a poll table (see ``classify_polls``)."""
    return quarantine_rows(classify_polls(polls))


def element_texts(polls: DataFrame) -> DataFrame:
    """One row per element of every good poll: poll columns, ``position`` and its JSON text ``e``.

    ``position`` is the element's 0-based index in its array; repeats stay.
    """
    c = classify_polls(polls)
    keep = [n for n in ("poll_id", "airport_icao", "polled_at", "interval_s") if n in polls.columns]
    # A bad poll explodes a NULL array and yields nothing, so no filter (which
    # Catalyst would push below the parse) is needed.
    arrivals = F.when(F.col("good"), object_of(F.col("_payload"))["arrivals"])
    return c.select(*keep, F.posexplode(arrivals).alias("position", "e"))


def arrival_elements(polls: DataFrame) -> DataFrame:
    """The rows of ``element_texts`` with ``e`` parsed; what does not fit is NULL in it."""
    return element_texts(polls).withColumn("e", F.from_json("e", ARRIVAL_ELEMENT))


def exploded_arrivals(polls: DataFrame) -> DataFrame:
    """Every listed element of good polls as its JSON text."""
    return element_texts(polls).select(
        "poll_id", "position", "airport_icao", "polled_at", F.col("e").alias("element")
    )


def flatten_fields(e: Column, extra_iata: bool = False) -> list[Column]:
    """The eight raw text fields the normaliser reads, copied exactly."""
    cols = [
        e["number"].alias("flight_number"),
        e["status"].alias("status"),
        e["airline"]["name"].alias("airline_name"),
        e["departure"]["airport"]["name"].alias("origin_name"),
        e["arrival"]["scheduledTime"]["utc"].alias("scheduled_text"),
        e["arrival"]["revisedTime"]["utc"].alias("revised_text"),
        e["departure"]["airport"]["icao"].alias("origin_icao"),
        e["airline"]["icao"].alias("airline_icao"),
    ]
    if extra_iata:
        cols += [
            e["departure"]["airport"]["iata"].alias("origin_iata"),
            e["airline"]["iata"].alias("airline_iata"),
        ]
    return cols


def flatten_arrivals(polls: DataFrame) -> DataFrame:
    """Raw text fields of every listed arrival, before any typing or mapping."""
    return arrival_elements(polls).select("poll_id", "position", *flatten_fields(F.col("e")))


def flatten_with_iata(polls: DataFrame) -> DataFrame:
    """Flight number with origin and airline ICAO and IATA codes; absent keys are NULL."""
    e = F.col("e")
    return arrival_elements(polls).select(
        "poll_id", "position",
        e["number"].alias("flight_number"),
        e["departure"]["airport"]["icao"].alias("origin_icao"),
        e["departure"]["airport"]["iata"].alias("origin_iata"),
        e["airline"]["icao"].alias("airline_icao"),
        e["airline"]["iata"].alias("airline_iata"),
    )


def parse_times(polls: DataFrame) -> DataFrame:
    """Scheduled and revised time text of every listed arrival with its UTC instant."""
    e = F.col("e")
    s, r = e["arrival"]["scheduledTime"]["utc"], e["arrival"]["revisedTime"]["utc"]
    return arrival_elements(polls).select(
        "poll_id", "position",
        s.alias("scheduled_text"), parse_utc(s).alias("scheduled_utc"),
        r.alias("revised_text"), parse_utc(r).alias("revised_utc"),
    )


def snapshot_columns(e: Column, ingested_at: Column, threshold: float,
                     mapping: Mapping[str, str]) -> list[Column]:
    """The eleven typed snapshot fields of one arrival element."""
    sched = parse_utc(e["arrival"]["scheduledTime"]["utc"])
    rev = parse_utc(e["arrival"]["revisedTime"]["utc"])
    delay = delay_minutes(rev, sched)
    return [
        e["number"].alias("flight_number"),
        normalize_status(e["status"], mapping).alias("status"),
        e["airline"]["name"].alias("airline_name"),
        e["departure"]["airport"]["name"].alias("origin_name"),
        sched.alias("scheduled_arrival_utc"),
        rev.alias("revised_arrival_utc"),
        e["departure"]["airport"]["icao"].alias("origin_icao"),
        e["airline"]["icao"].alias("airline_icao"),
        delay.alias("delay_minutes"),
        status_bucket(delay, threshold).alias("status_bucket"),
        ingested_at.alias("ingested_at"),
    ]


def normalize_elements(elements: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                       mapping: Mapping[str, str] = STATUS_MAP,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Snapshots from ``arrival_elements`` rows; ``ingested_at`` is the poll time."""
    return elements.select(
        "poll_id", "position",
        *snapshot_columns(F.col("e"), F.col("polled_at"), threshold, mapping),
        *carry,
    )


def normalize(polls: DataFrame, threshold: float = DEFAULT_THRESHOLD,
              mapping: Mapping[str, str] = STATUS_MAP) -> DataFrame:
    """Typed 11-field snapshots, keyed by ``(poll_id, position)``."""
    return normalize_elements(arrival_elements(polls), threshold, mapping)


def poll_window_half_width(interval_s: Column) -> Column:
    """Request window half-width in minutes: ``max(5, ceil(interval_s / 60))``."""
    return F.greatest(F.lit(5), F.ceil(interval_s / F.lit(60.0)).cast("int"))


def in_poll_window(polls: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Snapshots whose arrival time (revised, else scheduled) lies in the poll's window.

    The window is ``[polled_at - w, polled_at + w]`` minutes, bounds included;
    rows with neither time are dropped.
    """
    snaps = normalize_elements(arrival_elements(polls), threshold, carry=("polled_at", "interval_s"))
    w = poll_window_half_width(F.col("interval_s"))
    at = F.coalesce("revised_arrival_utc", "scheduled_arrival_utc")
    lo = F.col("polled_at") - F.make_dt_interval(mins=w)
    hi = F.col("polled_at") + F.make_dt_interval(mins=w)
    return snaps.where(at.between(lo, hi)).select(*NORMALIZED_COLUMNS)


def select_flight_classes(polls: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                          drop_codeshares: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Snapshots of the request's flight classes: codeshare listings are dropped.

    Cancelled, cargo, private and airline-less arrivals stay; a missing
    ``codeshareStatus`` keeps the row. ``position`` stays the original index.
    """
    elements = arrival_elements(polls)
    if drop_codeshares:
        elements = elements.where(
            F.col("e.codeshareStatus").isNull() | (F.col("e.codeshareStatus") != F.lit("IsCodeshared"))
        )
    return normalize_elements(elements, threshold, carry=carry)


def poll_counts(polls: DataFrame, drop_codeshares: bool = False) -> DataFrame:
    """Per poll: usable or not, and how many snapshots it produced (0 included)."""
    c = classify_polls(polls)
    arrivals = object_of(F.col("_payload"))["arrivals"]
    if drop_codeshares:
        arrivals = F.filter(arrivals, lambda e: ~F.get_json_object(e, "$.codeshareStatus").eqNullSafe("IsCodeshared"))
    n = F.when(F.col("good") & arrivals.isNotNull(), F.size(arrivals))
    return c.select(
        "poll_id", "airport_icao", "polled_at", "http_status", "good",
        F.coalesce(n, F.lit(0)).cast("long").alias("arrivals"),
    )


def monitoring_gaps(polls: DataFrame) -> DataFrame:
    """Stretches of time between an airport's polls that no request window covers.

    A good poll covers its request window, bounds included. ``failed_polls``
    counts the airport's bad polls within the gap. Polls are taken in order of
    the time from which they cover; a gap opens where one starts after all earlier
    windows have ended. A busy airport is split by day, and each day takes the
    end of the earlier days' coverage from a table with one row per day.
    """
    shared_dir(polls.sparkSession)
    half = F.make_dt_interval(mins=poll_window_half_width(F.col("interval_s")))
    at = F.when(F.col("good"), F.col("polled_at") - half).otherwise(F.col("polled_at"))
    # Stored once: these few columns are read twice, and parsing the bodies is the costly part.
    events = (
        classify_polls(polls)
        .select("airport_icao", "good", at.alias("at"), F.when(F.col("good"), F.col("polled_at") + half).alias("until"))
        .withColumn("day", F.to_date("at"))
        .checkpoint()
    )
    days = Window.partitionBy("airport_icao").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.groupBy("airport_icao", "day").agg(F.max("until").alias("until"))
    earlier = earlier.select("airport_icao", "day", F.max("until").over(days).alias("before"))
    # A failed poll at the very end of a gap still belongs to it, so it goes before the good one.
    within = Window.partitionBy("airport_icao", "day").orderBy("at", "good").rowsBetween(Window.unboundedPreceding, -1)
    covered = events.withColumn("last", F.max("until").over(within)).join(earlier, ["airport_icao", "day"])
    opened = covered.withColumn("gap_start", F.greatest("last", "before")).where(
        (F.col("at") > F.col("gap_start")) | (~F.col("good") & (F.col("at") == F.col("gap_start")))
    )
    return (
        opened.groupBy("airport_icao", "gap_start")
        .agg(F.min(F.when(F.col("good"), F.col("at"))).alias("gap_end"), F.count_if(~F.col("good")).alias("failed_polls"))
        .where(F.col("gap_end").isNotNull())
        .select("airport_icao", "gap_start", "gap_end",
                delay_minutes(F.col("gap_end"), F.col("gap_start")).alias("gap_minutes"), "failed_polls")
    )


def status_mapping_counts(polls: DataFrame, mapping: Mapping[str, str] = STATUS_MAP) -> DataFrame:
    """How many listed arrivals carry each raw status text, and what it maps to."""
    raw = F.col("e.status")
    return (
        arrival_elements(polls)
        .groupBy(raw.alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("elements"))
        .select("raw_status", normalize_status(F.col("raw_status"), mapping).alias("status"), "elements")
    )


def snapshot_messages(polls: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Topic records for the snapshots of good polls: no key, JSON ``value`` text."""
    snaps = normalize(polls, threshold)
    return snaps.select(
        "poll_id",
        F.lit(None).cast("binary").alias("key"),
        encode_value(snaps).alias("value"),
    )


# DuckDB SQL stating the result of the poll queries over a table named
# poll_responses.
_sql_time = sql_parse_utc


GOOD_POLLS_SQL = r"""
SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM poll_responses
WHERE http_status IN (200, 204)
  AND (body IS NULL OR regexp_matches(body, '^\s*$')
       OR coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', FALSE))
"""

ARRIVAL_ELEMENTS_SQL = f"""
SELECT poll_id, airport_icao, polled_at, interval_s, CAST(position AS INTEGER) AS position,
  json_extract(doc, '$.arrivals[' || position || ']') AS e
FROM (SELECT *, unnest(range(CASE WHEN json_type(doc, '$.arrivals') = 'ARRAY'
                                  THEN CAST(json_array_length(doc, '$.arrivals') AS BIGINT) ELSE 0 END)) AS position
      FROM ({GOOD_POLLS_SQL}))
"""


def _sql_snapshots(threshold: float) -> str:
    sched = _sql_time("json_extract_string(e, '$.arrival.scheduledTime.utc')")
    rev = _sql_time("json_extract_string(e, '$.arrival.revisedTime.utc')")
    return f"""
SELECT poll_id, position, json_extract_string(e, '$.number') AS flight_number,
  CASE json_extract_string(e, '$.status') WHEN 'Arrived' THEN 'arrived' WHEN 'Expected' THEN 'expected'
    WHEN 'Cancelled' THEN 'cancelled' WHEN 'Delayed' THEN 'delayed' ELSE 'unknown' END AS status,
  json_extract_string(e, '$.airline.name') AS airline_name,
  json_extract_string(e, '$.departure.airport.name') AS origin_name,
  scheduled_arrival_utc, revised_arrival_utc,
  json_extract_string(e, '$.departure.airport.icao') AS origin_icao,
  json_extract_string(e, '$.airline.icao') AS airline_icao,
  delay_minutes,
  CASE WHEN delay_minutes IS NULL THEN 'unknown' WHEN delay_minutes > {float(threshold)} THEN 'delayed'
       ELSE 'on_time' END AS status_bucket,
  CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at
FROM (SELECT *, {sched} AS scheduled_arrival_utc, {rev} AS revised_arrival_utc,
        (epoch_us({rev}) - epoch_us({sched})) / 60000000.0 AS delay_minutes
      FROM ({ARRIVAL_ELEMENTS_SQL}))
"""


NORMALIZE_POLLS_SQL = _sql_snapshots(0.0)
NORMALIZE_POLLS_15_SQL = _sql_snapshots(15.0)

_SQL_GOOD = ("http_status IN (200, 204) AND (body IS NULL OR regexp_matches(body, '^\\s*$') "
             "OR coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', FALSE))")

FLATTEN_POLL_ARRIVALS_SQL = f"""
SELECT poll_id, position, json_extract_string(e, '$.number') AS flight_number,
  json_extract_string(e, '$.status') AS status, json_extract_string(e, '$.airline.name') AS airline_name,
  json_extract_string(e, '$.departure.airport.name') AS origin_name,
  json_extract_string(e, '$.arrival.scheduledTime.utc') AS scheduled_text,
  json_extract_string(e, '$.arrival.revisedTime.utc') AS revised_text,
  json_extract_string(e, '$.departure.airport.icao') AS origin_icao,
  json_extract_string(e, '$.airline.icao') AS airline_icao
FROM ({ARRIVAL_ELEMENTS_SQL})
"""

FLATTEN_WITH_IATA_SQL = f"""
SELECT poll_id, position, json_extract_string(e, '$.number') AS flight_number,
  json_extract_string(e, '$.departure.airport.icao') AS origin_icao,
  json_extract_string(e, '$.departure.airport.iata') AS origin_iata,
  json_extract_string(e, '$.airline.icao') AS airline_icao,
  json_extract_string(e, '$.airline.iata') AS airline_iata
FROM ({ARRIVAL_ELEMENTS_SQL})
"""

PARSE_POLL_TIMES_SQL = f"""
SELECT poll_id, position, s AS scheduled_text, {_sql_time('s')} AS scheduled_utc,
  r AS revised_text, {_sql_time('r')} AS revised_utc
FROM (SELECT *, json_extract_string(e, '$.arrival.scheduledTime.utc') AS s,
        json_extract_string(e, '$.arrival.revisedTime.utc') AS r FROM ({ARRIVAL_ELEMENTS_SQL}))
"""

POLL_ARRIVAL_COUNTS_SQL = f"""
SELECT poll_id, airport_icao, CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, http_status,
  {_SQL_GOOD} AS good,
  CAST(CASE WHEN {_SQL_GOOD} AND json_type(CASE WHEN json_valid(body) THEN body END, '$.arrivals') = 'ARRAY'
       THEN json_array_length(body, '$.arrivals') ELSE 0 END AS BIGINT) AS arrivals
FROM poll_responses
"""

QUARANTINE_BAD_POLLS_SQL = f"""
SELECT poll_id, airport_icao, CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS polled_at, http_status,
  CASE WHEN http_status NOT IN (200, 204) THEN 'http_error' ELSE 'unparseable' END AS reason, body
FROM poll_responses WHERE NOT ({_SQL_GOOD})
"""

STATUS_MAPPING_COUNTS_SQL = f"""
SELECT raw_status,
  CASE raw_status WHEN 'Arrived' THEN 'arrived' WHEN 'Expected' THEN 'expected'
    WHEN 'Cancelled' THEN 'cancelled' WHEN 'Delayed' THEN 'delayed' ELSE 'unknown' END AS status,
  CAST(count(*) AS BIGINT) AS elements
FROM (SELECT json_extract_string(e, '$.status') AS raw_status FROM ({ARRIVAL_ELEMENTS_SQL})) GROUP BY 1
"""

POLL_WINDOW_FILTER_SQL = f"""
SELECT n.* FROM ({NORMALIZE_POLLS_SQL}) n JOIN poll_responses p USING (poll_id)
WHERE coalesce(n.revised_arrival_utc, n.scheduled_arrival_utc) BETWEEN
  n.ingested_at - to_minutes(CAST(greatest(5, ceil(p.interval_s / 60.0)) AS BIGINT))
  AND n.ingested_at + to_minutes(CAST(greatest(5, ceil(p.interval_s / 60.0)) AS BIGINT))
"""

FLIGHT_CLASS_FILTER_SQL = f"""
SELECT n.* FROM ({NORMALIZE_POLLS_SQL}) n JOIN ({ARRIVAL_ELEMENTS_SQL}) a USING (poll_id, position)
WHERE coalesce(json_extract_string(a.e, '$.codeshareStatus') <> 'IsCodeshared', TRUE)
"""

POLLS_TO_RECENT_ARRIVALS_SQL = recent_arrivals_sql(f"SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM ({NORMALIZE_POLLS_SQL})")

MONITORING_GAPS_SQL = f"""
WITH polls AS (
  SELECT airport_icao, polled_at AT TIME ZONE 'UTC' AS polled_at, {_SQL_GOOD} AS good,
    to_minutes(CAST(greatest(5, ceil(interval_s / 60.0)) AS BIGINT)) AS half
  FROM poll_responses),
gaps AS (
  SELECT airport_icao, polled_at - half AS gap_end, max(polled_at + half) OVER (
    PARTITION BY airport_icao ORDER BY polled_at - half ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
  FROM polls WHERE good)
SELECT airport_icao, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes,
  (SELECT count(*) FROM polls p WHERE NOT p.good AND p.airport_icao = gaps.airport_icao
     AND p.polled_at BETWEEN gap_start AND gap_end) AS failed_polls
FROM gaps WHERE gap_end > gap_start
"""
