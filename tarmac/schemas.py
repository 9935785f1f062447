"""Schemas of every layer, declared once.

The arrival snapshot has eleven fields. The raw table stores them in
``SNAPSHOT_COLUMNS`` order; the JSON message on the topic and the lake line
carry the same fields in ``WIRE_KEYS`` order, with the three times as ISO-8601
text. Staging reorders them and adds two UTC dates and the UTC hour.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TIME_COLUMNS = ("scheduled_arrival_utc", "revised_arrival_utc", "ingested_at")

# Raw snapshot table column order.
SNAPSHOT_COLUMNS = (
    "flight_number", "status", "airline_name", "origin_name",
    "scheduled_arrival_utc", "revised_arrival_utc", "origin_icao",
    "airline_icao", "delay_minutes", "status_bucket", "ingested_at",
)

# Key order of a topic message and of a lake line.
WIRE_KEYS = (
    "flight_number", "status", "airline_name", "origin_name",
    "scheduled_arrival_utc", "revised_arrival_utc", "origin_icao",
    "airline_icao", "delay_minutes", "ingested_at", "status_bucket",
)

# Staging / latest column order; recent arrivals is the first eleven.
STAGED_COLUMNS = (
    "flight_number", "status", "status_bucket", "airline_name", "airline_icao",
    "origin_name", "origin_icao", "scheduled_arrival_utc", "revised_arrival_utc",
    "delay_minutes", "ingested_at", "ingested_date", "scheduled_arrival_date",
    "scheduled_arrival_hour",
)
RECENT_COLUMNS = STAGED_COLUMNS[:11]

# A flight is its (trimmed) number and its scheduled arrival.
FLIGHT_KEY = ("flight_number", "scheduled_arrival_utc")

# Newest-first order that picks a flight's latest snapshot: the newest
# ingestion wins; ties go to the row greater in these columns.
LATEST_ORDER = (
    "ingested_at", "status", "status_bucket", "airline_name", "airline_icao",
    "origin_name", "origin_icao", "revised_arrival_utc", "delay_minutes",
)


def _field(name: str) -> StructField:
    if name in TIME_COLUMNS:
        return StructField(name, TimestampType(), True)
    if name == "delay_minutes":
        return StructField(name, DoubleType(), True)
    return StructField(name, StringType(), True)


SNAPSHOT = StructType([_field(c) for c in SNAPSHOT_COLUMNS])
RAW_TABLE = StructType(SNAPSHOT.fields + [StructField("ingested_date", DateType(), True)])

STAGED = StructType(
    [_field(c) for c in STAGED_COLUMNS[:11]]
    + [
        StructField("ingested_date", DateType(), True),
        StructField("scheduled_arrival_date", DateType(), True),
        StructField("scheduled_arrival_hour", LongType(), True),
    ]
)

IATA_COLUMNS = ("origin_iata", "airline_iata")
RAW_TABLE_IATA = StructType([*SNAPSHOT.fields, *(StructField(c, StringType(), True) for c in IATA_COLUMNS), RAW_TABLE.fields[-1]])


def _text_struct(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# One element of a poll response's ``arrivals`` array, limited to the paths the
# jobs read. Unknown keys are ignored by the JSON reader.
ARRIVAL_ELEMENT = StructType([
    StructField("number", StringType(), True),
    StructField("status", StringType(), True),
    StructField("codeshareStatus", StringType(), True),
    StructField("isCargo", StringType(), True),
    StructField("airline", _text_struct("name", "iata", "icao"), True),
    StructField("departure", StructType([
        StructField("airport", _text_struct("icao", "iata", "name"), True),
    ]), True),
    StructField("arrival", StructType([
        StructField("scheduledTime", _text_struct("utc", "local"), True),
        StructField("revisedTime", _text_struct("utc", "local"), True),
    ]), True),
])

CORRUPT = "_corrupt_record"

# A poll body. Elements are kept as their own JSON text, so that one odd element
# cannot make the others unreadable.
POLL_PAYLOAD = StructType([StructField("arrivals", ArrayType(StringType(), True), True)])

# A message read with every key as text, so that no single field can make a
# well-formed object unreadable; values are converted one by one afterwards.
WIRE_TEXT = StructType([StructField(k, StringType(), True) for k in WIRE_KEYS])


def lake_line_schema(extra_text: tuple[str, ...] = ()) -> StructType:
    """Strict schema of a lake line: times as text, the delay as a JSON number."""
    fields = []
    for k in WIRE_KEYS + tuple(extra_text):
        dtype = DoubleType() if k == "delay_minutes" else StringType()
        fields.append(StructField(k, dtype, True))
    return StructType(fields)
