"""Scalar column expressions.

Each function takes and returns a ``Column`` and compiles to built-in Spark
SQL expressions, so it stays inside whole-stage code generation; none needs a
Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType

from tarmac.schemas import CORRUPT

# Provider statuses that map to a normalised status; matching is exact, and
# any other text (or NULL) becomes "unknown".
STATUS_MAP: Mapping[str, str] = {
    "Arrived": "arrived",
    "Expected": "expected",
    "Cancelled": "cancelled",
    "Delayed": "delayed",
}
UNKNOWN = "unknown"

# Delay buckets and the delay threshold, in minutes, above which a flight is
# delayed. The ingestion code splits at 0; the documented rule is 15.
BUCKETS = ("on_time", "delayed", "unknown")
DEFAULT_THRESHOLD = 0.0
DOCUMENTED_THRESHOLD = 15.0

# Accepted normalised statuses after staging.
STATUSES = ("arrived", "expected", "cancelled", "delayed", "unknown")

# Provider time text: date, space or T, HH:mm, optional seconds and fraction,
# then Z or an offset. The guard rejects forms the pattern would also accept
# (no separator, one-digit fields); the pattern rejects impossible dates.
_TIME_GUARD = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
_TIME_PATTERN = "yyyy-MM-dd[ ]['T']HH:mm[:ss][.SSSSSSSSS]XXX"

_MICROS_PER_MINUTE = 60_000_000.0

# Names around a text that is parsed as one object; no data uses them.
_ITEMS, _END = "tarmac_items", "tarmac_end"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str) -> Column:
    """Parse provider or ISO-8601 time text to a UTC instant; bad text gives NULL."""
    t = _col(text)
    return F.when(
        t.rlike(_TIME_GUARD), F.try_to_timestamp(t, F.lit(_TIME_PATTERN))
    ).cast("timestamp")


def delay_minutes(revised: Column | str, scheduled: Column | str) -> Column:
    """Signed, fractional minutes from scheduled to revised; NULL if either is."""
    r, s = _col(revised), _col(scheduled)
    return ((F.unix_micros(r) - F.unix_micros(s)) / F.lit(_MICROS_PER_MINUTE)).cast("double")


def normalize_status(raw: Column | str, mapping: Mapping[str, str] = STATUS_MAP) -> Column:
    """Exact-match status mapping; anything unmapped, NULL included, is unknown."""
    r = _col(raw)
    out = None
    for src, dst in mapping.items():
        out = (F.when(r == F.lit(src), F.lit(dst)) if out is None
               else out.when(r == F.lit(src), F.lit(dst)))
    return F.lit(UNKNOWN) if out is None else out.otherwise(F.lit(UNKNOWN))


def status_bucket(delay: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """``delayed`` above the threshold, ``on_time`` otherwise, ``unknown`` if missing."""
    d = _col(delay)
    return (
        F.when(d.isNull() | F.isnan(d), F.lit("unknown"))
        .when(d > F.lit(float(threshold)), F.lit("delayed"))
        .otherwise(F.lit("on_time"))
    )


def nan_to_null(x: Column | str) -> Column:
    """A double with NaN turned into NULL."""
    d = _col(x).cast("double")
    return F.when(~F.isnan(d), d)


def iso_utc(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` with six fraction digits only when non-zero.

    Needs the session time zone pinned to UTC (see ``tarmac.session``).
    """
    t = _col(ts)
    frac = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    return F.concat(
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
        .otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def clean_key(x: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(_col(x), r"(?U)^\s+|\s+$", "")


def round2(x: Column | str) -> Column:
    """Two decimals: ``x * 100`` to the nearest integer, halves away from zero."""
    return (F.round(_col(x) * F.lit(100.0)) / F.lit(100.0)).cast("double")


def is_blank(text: Column | str) -> Column:
    """NULL, empty or only white space."""
    t = _col(text)
    return t.isNull() | t.rlike(r"(?U)^\s*$")


def parse_json_object(text: Column | str, schema: StructType | MapType, options: dict[str, str] | None = None) -> Column:
    """Parse a text that should be exactly one JSON object.

    The text is read as the first element of an array that a marker object ends.
    Anything beside the object, such as a second one or another member, moves the
    marker or hides it. Where :func:`is_object` holds, :func:`object_of` gives the
    object; ``_corrupt_record`` is set where any member did not fit the schema.
    """
    element = StructType([*schema.fields, StructField(_END, IntegerType())]) if isinstance(schema, StructType) else schema
    wrapped = StructType([StructField(_ITEMS, ArrayType(element)), StructField(CORRUPT, StringType())])
    rules = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", **(options or {})}
    return F.from_json(F.concat(F.lit(f'{{"{_ITEMS}":['), _col(text), F.lit(f',{{"{_END}":1}}]}}')), wrapped, rules)


def object_of(parsed: Column) -> Column:
    """The object that :func:`parse_json_object` read."""
    return F.get(parsed[_ITEMS], F.lit(0))


def is_object(parsed: Column) -> Column:
    """Whether :func:`parse_json_object` found one object and nothing else."""
    ended = F.get(parsed[_ITEMS], F.lit(1))[_END] == 1
    return F.coalesce((F.size(parsed[_ITEMS]) == 2) & object_of(parsed).isNotNull() & ended, F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one complete JSON object."""
    return is_object(parse_json_object(text, MapType(StringType(), StringType())))


def number(text: Column) -> Column:
    """The double that a decimal number's text stands for; NULL for any other text."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


# DuckDB twin of parse_utc, for SQL statements of expected results: the same
# text rule, hours, minutes and seconds in range, a date that survives a round
# trip (2026-02-30 does not), then parsing with the explicit offset.
_SQL_TIME_RULE = (r"^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?"
                  r"(Z|[+-]\d{2}:\d{2})$")


def sql_parse_utc(text: str) -> str:
    """DuckDB expression parsing ``text`` like ``parse_utc``, as a UTC TIMESTAMP."""
    norm = f"replace(regexp_replace({text}, 'Z$', '+00:00'), 'T', ' ')"
    formats = "['%Y-%m-%d %H:%M%z', '%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S.%n%z']"
    real_date = f"strftime(try_strptime(substr({text}, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr({text}, 1, 10)"
    return (f"CAST(CASE WHEN regexp_matches({text}, '{_SQL_TIME_RULE}') AND {real_date} "
            f"THEN try_strptime({norm}, {formats}) AT TIME ZONE 'UTC' END AS TIMESTAMP)")
