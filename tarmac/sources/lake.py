"""The append-only JSON lake and the raw snapshot table loaded from it.

Lake files hold one snapshot per line. Files whose name starts with ``.`` or
``_`` were never committed (in-progress part files) and are ignored. The raw
table load is strict: every committed line must be a JSON object whose times
and delay convert, or the job fails before the table is replaced. The check
runs inside the plan (``assert_true``) on the executors; nothing is collected.

The raw table is partitioned by the UTC ingestion day and, within each day,
ordered by origin then bucket, so that Parquet statistics skip files for
origin and bucket filters and day filters prune whole folders.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.expressions import is_object, object_of, parse_json_object, parse_utc
from tarmac.schemas import CORRUPT, RAW_TABLE, SNAPSHOT_COLUMNS, TIME_COLUMNS, lake_line_schema
from tarmac.sources import day_tables

RAW_PARTITION = "ingested_date"
RAW_CLUSTER = ("origin_icao", "status_bucket")
_BAD_LINE = "lake line is not a snapshot object or holds an unconvertible value"


def file_name(path_col: Column) -> Column:
    """Last part of a file path."""
    return F.regexp_extract(path_col, r"[^/]*$", 0)


def is_committed(path_col: Column) -> Column:
    """A lake file is committed unless its name starts with '.' or '_'."""
    name = file_name(path_col)
    return ~(name.startswith(".") | name.startswith("_"))


def folder_date(path_col: Column) -> Column:
    """Date of the ``dt=YYYY-MM-DD`` folder a file was written to."""
    return F.try_to_date(F.regexp_extract(path_col, r"dt=(\d{4}-\d{2}-\d{2})(/|$)", 1), "yyyy-MM-dd")


def committed_lines(lake_lines: DataFrame) -> DataFrame:
    """Lines of committed lake files only."""
    return lake_lines.where(is_committed(F.col("lake_file")))


def parse_lines(lines: DataFrame, line_col: str = "line", extra_text: tuple[str, ...] = (),
                strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed snapshot rows from lake lines, plus ``ingested_date``.

    Times are ISO-8601 text converted to UTC; the delay is a JSON number or
    null; a missing key gives NULL; unknown keys are ignored. With ``strict``
    a line that is not a JSON object, or a non-null value that does not
    convert, fails the job.
    """
    parsed = parse_json_object(line_col, lake_line_schema(extra_text), {"allowNonNumericNumbers": "false"})
    df = lines.select(*keep, parsed.alias("_p"))
    p = object_of(F.col("_p"))
    typed = {}
    bad = ~is_object(F.col("_p")) | F.col(f"_p.{CORRUPT}").isNotNull()
    for k in SNAPSHOT_COLUMNS + tuple(extra_text):
        if k in TIME_COLUMNS:
            typed[k] = parse_utc(p[k])
            bad = bad | (p[k].isNotNull() & typed[k].isNull())
        else:
            typed[k] = p[k]
    out = df.select(*keep, *[typed[k].alias(k) for k in SNAPSHOT_COLUMNS + tuple(extra_text)],
                    *([F.assert_true(~bad, F.lit(_BAD_LINE)).alias("_check")] if strict else []))
    day = F.to_date("ingested_at")
    if strict:
        # The check is part of the day column that every load writes, so it runs
        # in the same projection as the parse instead of a filter that Catalyst
        # would push below it (re-parsing each line for every use of the parsed value).
        day = F.coalesce(F.col("_check").cast("date"), day)
    return out.withColumn(RAW_PARTITION, day).drop("_check")


def load_lake_lines(lake_lines: DataFrame, extra_text: tuple[str, ...] = (), strict: bool = True,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of every committed line of a lake-line table, replays included."""
    return parse_lines(committed_lines(lake_lines), extra_text=extra_text, strict=strict, keep=keep)


def folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a lake folder written by the landing stream, with their file.

    Reading the folder (not a glob) goes through the stream's commit log, so
    files still being written are not visible.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("lake_file"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
    )


def read_lake(spark: SparkSession, path: str, extra_text: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """Typed rows of a lake folder written by the landing stream."""
    return parse_lines(folder_lines(spark, path), extra_text=extra_text, strict=strict)


def clustered(raw: DataFrame) -> DataFrame:
    """Group rows by day for writing, and sort each file by origin then bucket.

    A rebalance on the day lets adaptive execution split a day holding a third
    of all rows into many similar-sized writers and merge small days, from
    the shuffle's own statistics; unlike a range repartition it needs no
    sampling pass, which would parse the whole input twice.
    """
    order = (RAW_PARTITION, *RAW_CLUSTER)
    return raw.hint("rebalance", RAW_PARTITION).sortWithinPartitions(*order)


def write_raw(spark: SparkSession, raw: DataFrame, root: str) -> str:
    """Replace the whole raw table at ``root``; returns the path of the published manifest."""
    cols = [*SNAPSHOT_COLUMNS, *[c for c in raw.columns if c not in SNAPSHOT_COLUMNS and c != RAW_PARTITION], RAW_PARTITION]
    return day_tables.replace_all(spark, clustered(raw.select(*cols)), root, RAW_PARTITION)


def read_raw(spark: SparkSession, root: str, schema=RAW_TABLE) -> DataFrame:
    """The current raw table; ``ingested_date`` is the partition column."""
    return day_tables.read(spark, root, schema)


def load_days(spark: SparkSession, lake_rows: DataFrame, root: str, days: Iterable) -> str:
    """Replace only the chosen ingestion-day partitions of the raw table, all at once.

    ``lake_rows`` are typed committed lake rows from every ``dt`` folder (late
    files hold older days). The chosen days are written to new folders; readers see
    them together when the new manifest is published, and a chosen day without
    rows leaves the table. A rerun with the same days gives the same table.
    """
    chosen = [d if isinstance(d, date) else date.fromisoformat(str(d)) for d in days]
    rows = lake_rows.where(F.col(RAW_PARTITION).isin(*[F.lit(d) for d in chosen])).select(*SNAPSHOT_COLUMNS, RAW_PARTITION)
    return day_tables.replace_days(spark, clustered(rows), root, RAW_PARTITION, chosen)


_SQL_LINE = "CASE WHEN json_valid(line) THEN line END"


def _sql_text(key: str) -> str:
    return f"json_extract_string({_SQL_LINE}, '$.{key}')"


def _sql_time(key: str) -> str:
    return f"CAST(CAST({_sql_text(key)} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)"


def _sql_typed(extra: tuple[str, ...] = ()) -> str:
    cols = []
    for k in SNAPSHOT_COLUMNS + tuple(extra):
        if k in TIME_COLUMNS:
            cols.append(f"{_sql_time(k)} AS {k}")
        elif k == "delay_minutes":
            cols.append(f"CAST(json_extract({_SQL_LINE}, '$.delay_minutes') AS DOUBLE) AS {k}")
        else:
            cols.append(f"{_sql_text(k)} AS {k}")
    return ", ".join(cols)


# DuckDB SQL stating the result of committed lake lines of a table named lake_lines.
COMMITTED_LINES_SQL = r"""
SELECT * FROM lake_lines
WHERE NOT regexp_matches(regexp_extract(lake_file, '[^/]*$'), '^[._]')
"""

RELOAD_RAW_FROM_LAKE_SQL = f"""
SELECT *, CAST(ingested_at AS DATE) AS ingested_date FROM (
  SELECT {_sql_typed()} FROM ({COMMITTED_LINES_SQL}))
"""

LOAD_LAKE_WITH_IATA_SQL = f"""
SELECT *, CAST(ingested_at AS DATE) AS ingested_date FROM (
  SELECT {_sql_typed(("origin_iata", "airline_iata"))} FROM ({COMMITTED_LINES_SQL}))
"""

INCREMENTAL_RAW_LOAD_SQL = f"""
SELECT * FROM (
  SELECT flight_number, status, airline_name, origin_name,
    scheduled_arrival_utc AT TIME ZONE 'UTC' AS scheduled_arrival_utc,
    revised_arrival_utc AT TIME ZONE 'UTC' AS revised_arrival_utc, origin_icao, airline_icao,
    delay_minutes, status_bucket, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
    CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingested_date
  FROM arrivals_raw)
WHERE ingested_date IS NULL OR ingested_date NOT IN (DATE '2026-02-01', DATE '2026-02-02', DATE '2026-03-10')
UNION ALL
SELECT * FROM ({RELOAD_RAW_FROM_LAKE_SQL})
WHERE ingested_date IN (DATE '2026-02-01', DATE '2026-02-02', DATE '2026-03-10')
"""
