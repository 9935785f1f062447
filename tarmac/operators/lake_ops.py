"""Upkeep of the JSON lake: late days, replay duplicates, compaction, uncommitted files.

These jobs read the lake as a table of lines (``lake_file, line_no, line,
file_modified_at``), so they run on a listing of the lake as well as on a
dump of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.expressions import is_json_object
from tarmac.sources import tables
from tarmac.sources.lake import COMMITTED_LINES_SQL, committed_lines, folder_date, is_committed, parse_lines

def late_days(lake_lines: DataFrame) -> DataFrame:
    """Ingestion days that received lines in later ``dt`` folders, with line counts."""
    rows = parse_lines(
        committed_lines(lake_lines).withColumn("written_date", folder_date(F.col("lake_file"))),
        keep=("written_date",),
    )
    return (
        rows.where(F.col("ingested_date") < F.col("written_date"))
        .groupBy("written_date", "ingested_date")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def duplicate_lines_by_day(lake_lines: DataFrame) -> DataFrame:
    """Committed lines, distinct line texts and surplus copies per ingestion day.

    Distinct lines are counted by grouping on (day, line) first, which combines
    replays map-side, then counting groups per day.
    """
    rows = parse_lines(committed_lines(lake_lines), keep=("line",))
    per_line = rows.groupBy("ingested_date", "line").agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy("ingested_date").agg(
        F.sum("_n").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
    ).withColumn("duplicate_lines", F.col("lines") - F.col("distinct_lines"))


def uncommitted_files(lake_lines: DataFrame) -> DataFrame:
    """Never-committed lake files with their line counts and complete JSON lines."""
    return (
        lake_lines.where(~is_committed(F.col("lake_file")))
        .groupBy("lake_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(is_json_object(F.col("line"))).alias("complete_lines"),
            F.max("file_modified_at").alias("file_modified_at"),
        )
    )


def compact(spark: SparkSession, lake_lines: DataFrame, root: str) -> str:
    """Rewrite committed lines into few large files per ``dt`` folder.

    Lines are written unchanged as text. A rebalance on the folder lets
    adaptive execution size the writers from the shuffle's statistics
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``): small folders are
    merged into one file, and a large folder is split over several writers.
    The result is a new published version of the lake at ``root``; readers of
    the current version never see a half-compacted folder.
    """
    lines = committed_lines(lake_lines).select("line", folder_date(F.col("lake_file")).alias("dt"))
    out = lines.hint("rebalance", "dt").sortWithinPartitions("dt")
    path = tables.new_version(root)
    out.write.partitionBy("dt").option("lineSep", "\n").text(path)
    return tables.publish(spark, root, path)


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """(dt, line) of every line of the current compacted lake."""
    path = tables.current_version(spark, root)
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("dt").cast("date").alias("dt"), F.col("value").alias("line")))




_SQL_DAY = "CAST(CAST(CAST(json_extract_string(CASE WHEN json_valid(line) THEN line END, '$.ingested_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS DATE)"
_SQL_DT = r"TRY_CAST(regexp_extract(lake_file, 'dt=(\d{4}-\d{2}-\d{2})(/|$)', 1) AS DATE)"

# DuckDB SQL stating the result of the lake upkeep reports over a table named lake_lines.
LATE_LAKE_DAYS_SQL = f"""
SELECT written_date, ingested_date, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT {_SQL_DT} AS written_date, {_SQL_DAY} AS ingested_date FROM ({COMMITTED_LINES_SQL}))
WHERE ingested_date < written_date GROUP BY 1, 2
"""

LAKE_DUPLICATE_LINES_BY_DAY_SQL = f"""
SELECT ingested_date, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines,
  CAST(count(*) - count(DISTINCT line) AS BIGINT) AS duplicate_lines
FROM (SELECT {_SQL_DAY} AS ingested_date, line FROM ({COMMITTED_LINES_SQL})) GROUP BY 1
"""

UNCOMMITTED_LAKE_FILES_SQL = r"""
SELECT lake_file, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', FALSE)) AS BIGINT) AS complete_lines,
  max(file_modified_at) AT TIME ZONE 'UTC' AS file_modified_at
FROM lake_lines WHERE regexp_matches(regexp_extract(lake_file, '[^/]*$'), '^[._]') GROUP BY 1
"""

COMPACT_LAKE_FILES_SQL = f"SELECT {_SQL_DT} AS dt, line FROM ({COMMITTED_LINES_SQL})"
