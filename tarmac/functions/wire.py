"""JSON wire format of an arrival snapshot.

A snapshot travels as one UTF-8 JSON object with the eleven ``WIRE_KEYS``.
Every key is written, missing values as ``null`` (never ``NaN``), times as
ISO-8601 UTC text and the delay as a JSON number. The same text is a topic
message value and a lake line.

Decoding is lenient: a value that is not a JSON object is rejected; inside an
object every field is read as text and converted on its own, so one bad field
gives NULL instead of losing the message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.expressions import (
    is_object,
    iso_utc,
    nan_to_null,
    number,
    object_of,
    parse_json_object,
    parse_utc,
    sql_parse_utc,
)
from tarmac.schemas import SNAPSHOT_COLUMNS, TIME_COLUMNS, WIRE_KEYS, WIRE_TEXT

_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def to_wire(df: DataFrame) -> DataFrame:
    """The eleven snapshot columns in wire order, values unchanged."""
    return df.select(*WIRE_KEYS)


def encode_value(df: DataFrame) -> Column:
    """JSON text of the snapshot columns of ``df``, keys in wire order."""
    fields = []
    for k in WIRE_KEYS:
        if k in TIME_COLUMNS:
            fields.append(iso_utc(F.col(k)).alias(k))
        elif k == "delay_minutes":
            fields.append(nan_to_null(F.col(k)).alias(k))
        else:
            fields.append(F.col(k).cast("string").alias(k))
    return F.to_json(F.struct(*fields), _WRITE_OPTIONS)


def encode_events(df: DataFrame) -> DataFrame:
    """One ``value`` string per snapshot row, duplicates included."""
    return df.select(encode_value(df).alias("value"))


def decode_text(text: Column, nan: str = "null") -> Column:
    """Parse message text leniently (see ``parse_json_object``), every key as text.

    With ``nan="drop"`` a bare ``NaN``/``Infinity`` number makes the text malformed,
    as a strict JSON consumer would see it.
    """
    if nan not in ("null", "drop"):
        raise ValueError("nan must be 'null' or 'drop'")
    return parse_json_object(text, WIRE_TEXT, {"allowNonNumericNumbers": "false"} if nan == "drop" else None)


def typed_snapshot(parsed: Column) -> list[Column]:
    """Typed snapshot columns, ``SNAPSHOT_COLUMNS`` order, from parsed text fields."""
    out = []
    for k in SNAPSHOT_COLUMNS:
        v = parsed[k]
        if k in TIME_COLUMNS:
            out.append(parse_utc(v).alias(k))
        elif k == "delay_minutes":
            out.append(number(v).alias(k))
        else:
            out.append(v.alias(k))
    return out


def decode_events(messages: DataFrame, value_col: str = "value", nan: str = "null",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed snapshots from message values; malformed messages are skipped.

    ``value_col`` may be binary (UTF-8) or text. Columns named in ``keep``
    (for example the topic position) are carried through in front.
    """
    text = F.col(value_col).cast("string")
    # Exploding a one-element array filtered on "is an object" keeps the parse
    # in a single expression evaluation per message; a filter would be pushed
    # below the projection and parse the text once for every use of the parsed value.
    objects = F.filter(F.array(decode_text(text, nan)), lambda p: is_object(p))
    return (
        messages.select(*keep, F.explode(objects).alias("_m"))
        .select(*keep, *typed_snapshot(object_of(F.col("_m"))))
    )


def rejected_reason(value_col: str = "msg_value") -> Column:
    """Why the decoder drops a message: ``empty`` or ``not_object``; NULL if kept."""
    text = F.col(value_col).cast("string")
    blank = text.isNull() | text.rlike(r"(?U)^\s*$")
    return F.when(blank, F.lit("empty")).when(~is_object(decode_text(text)), F.lit("not_object"))


# DuckDB SQL stating the result of the round trip over a table named
# arrivals_raw: every value back unchanged, except NaN delays as NULL.
WIRE_ROUNDTRIP_SQL = """
SELECT flight_number, status, airline_name, origin_name,
  scheduled_arrival_utc AT TIME ZONE 'UTC' AS scheduled_arrival_utc,
  revised_arrival_utc AT TIME ZONE 'UTC' AS revised_arrival_utc, origin_icao, airline_icao,
  CASE WHEN isnan(delay_minutes) THEN NULL ELSE delay_minutes END AS delay_minutes, status_bucket,
  ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM arrivals_raw
"""


def _decode_sql(nan: str) -> str:
    text = "decode(msg_value)"
    bare = r"(:\s*)-?(NaN|Infinity)\b"
    # Lenient: a bare NaN number reads as null. Strict: such a message is dropped.
    keep = "TRUE" if nan == "null" else f"NOT regexp_matches({text}, '{bare}')"
    if nan == "null":
        text = rf"regexp_replace({text}, '{bare}', '\1null', 'g')"
    doc = "CASE WHEN json_valid(t) THEN t END"
    cols = []
    for k in SNAPSHOT_COLUMNS:
        v = f"json_extract_string(d, '$.{k}')"
        if k in TIME_COLUMNS:
            cols.append(f"{sql_parse_utc(v)} AS {k}")
        elif k == "delay_minutes":
            cols.append(f"CASE WHEN isnan(TRY_CAST({v} AS DOUBLE)) THEN NULL ELSE TRY_CAST({v} AS DOUBLE) END AS {k}")
        else:
            cols.append(f"{v} AS {k}")
    return f"""
SELECT topic_partition, msg_offset, {", ".join(cols)}
FROM (SELECT *, {doc} AS d FROM (SELECT *, {text} AS t FROM topic_messages))
WHERE coalesce(json_type(d) = 'OBJECT', FALSE) AND {keep}
"""


DECODE_WIRE_MESSAGES_SQL = _decode_sql("null")
DECODE_WIRE_DROP_NAN_SQL = _decode_sql("drop")


def _decoded_rows_sql() -> str:
    return f"SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM ({DECODE_WIRE_MESSAGES_SQL})"


# Lake contents after landing the topic: the decoded rows without positions.
LANDED_ROWS_SQL = _decoded_rows_sql()

QUARANTINED_MESSAGES_SQL = r"""
SELECT topic_partition, msg_offset, CAST(msg_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS msg_ts,
  CASE WHEN msg_value IS NULL OR regexp_matches(decode(msg_value), '^\s*$') THEN 'empty' ELSE 'not_object' END AS reason,
  msg_value
FROM (SELECT *, CASE WHEN json_valid(regexp_replace(decode(msg_value), '(:\s*)-?(NaN|Infinity)\b', '\1null', 'g'))
                     THEN regexp_replace(decode(msg_value), '(:\s*)-?(NaN|Infinity)\b', '\1null', 'g') END AS d
      FROM topic_messages)
WHERE NOT coalesce(json_type(d) = 'OBJECT', FALSE)
"""
