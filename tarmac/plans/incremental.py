"""Refresh of a large warehouse from the lake files that arrived since the last run.

A run finds the files that no earlier run has loaded, adds their lines to the
raw table, and merges them into the latest state of the scheduled days that they
touch. Those days' marts are written anew; all other days stay. The run counts
from the moment when its days are entered in the log of versions, which is its
last step: a run that fails before leaves every table as it was.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import checks, marts, staging
from tarmac.plans.refresh import ChecksFailed, RefreshResult
from tarmac.schemas import RAW_TABLE, SNAPSHOT_COLUMNS, STAGED
from tarmac.session import ensure_utc
from tarmac.sources import lake, tables
from tarmac.streaming.daily_marts import VERSIONS, current_versions, read_days, write_days

FILE = ("lake_file", "file_modified_at")
FILES = "lake_file STRING, file_modified_at TIMESTAMP"
MARTS = {
    "recent_arrivals": staging.recent_arrivals,
    "delay_distribution": marts.delay_distribution,
    "delay_trend": marts.delay_trend,
}


def _finished(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """Rows that finished runs have added to a table with a folder for each run."""
    rows = spark.read.schema(f"{schema}, run STRING").parquet(f"{root}/{table}")
    runs = spark.read.schema(VERSIONS).parquet(f"{root}/versions").select(F.col("version").alias("run"))
    return rows.join(runs.distinct(), "run", "left_semi").drop("run")


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw table: the lines that all finished runs have added."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_TABLE.fields)
    return _finished(spark, root.rstrip("/"), "arrivals_raw", schema)


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart as the last finished run left it."""
    schema = MARTS[name](spark.createDataFrame([], STAGED)).schema
    return read_days(spark, root.rstrip("/"), name, current_versions(spark, root.rstrip("/")), schema)


def refresh_new_files(spark: SparkSession, lake_lines: DataFrame, root: str,
                      raise_on_failure: bool = False) -> RefreshResult | None:
    """Load the lake files that no earlier run under ``root`` has loaded, and update all tables.

    A file counts as new again when it was closed at another time. Every line
    must be good, or the job fails and changes nothing. The eight checks run on
    what this run wrote. Returns None when there is no new file. Afterwards
    every mart can be queried in the session under its name.
    """
    ensure_utc(spark)
    root = root.rstrip("/")
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    lines = lake.committed_lines(lake_lines)
    files = lines.select(*FILE).distinct()
    if tables.exists(spark, f"{root}/versions"):
        files = files.join(_finished(spark, root, "files", FILES), list(FILE), "left_anti")
    files.write.parquet(f"{root}/files/run={run}")
    files = spark.read.schema(FILES).parquet(f"{root}/files/run={run}")
    oldest = files.agg(F.min(F.unix_micros("file_modified_at"))).first()[0]
    if oldest is None:
        _register(spark, root)
        return None

    # The bound on the time lets the scan skip older files and row groups; the join is exact.
    new = lines.where(F.col("file_modified_at") >= F.timestamp_micros(F.lit(oldest))).join(files, list(FILE), "left_semi")
    raw = lake.clustered(lake.parse_lines(new).select(*SNAPSHOT_COLUMNS, lake.RAW_PARTITION))
    raw.write.partitionBy(lake.RAW_PARTITION).parquet(f"{root}/arrivals_raw/run={run}")
    staged = staging.stage(spark.read.schema(RAW_TABLE).parquet(f"{root}/arrivals_raw/run={run}"))

    # One row for each calendar day that the new lines touch.
    days = [r[0] for r in staged.select("scheduled_arrival_date").distinct().collect()]
    held = {day: version for day, version in current_versions(spark, root).items() if day in days}
    state = read_days(spark, root, "latest", held, STAGED).unionByName(staged)
    write_days(staging.latest_per_key(state), f"{root}/latest/{run}")
    written = dict.fromkeys(days, run)
    latest = read_days(spark, root, "latest", written, STAGED)
    models = {"staging": staged, "latest_arrivals": latest}
    for name, mart in MARTS.items():
        table = mart(latest)
        write_days(table, f"{root}/{name}/{run}", "scheduled_arrival_utc")
        models[name] = read_days(spark, root, name, written, table.schema)
    spark.createDataFrame([(run, day) for day in days], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    _register(spark, root)

    checked = checks.run_checks(models)
    report = spark.createDataFrame(checked.collect(), checked.schema)  # one row per check
    failed = [r["check_id"] for r in report.where("NOT passed").collect()] if raise_on_failure else []
    if failed:
        raise ChecksFailed(f"data checks failed: {sorted(failed)}")
    return RefreshResult(report=report, marts={name: f"{root}/{name}" for name in MARTS})


def _register(spark: SparkSession, root: str) -> None:
    for name in MARTS:
        read_mart(spark, root, name).createOrReplaceTempView(name)


# DuckDB SQL stating the delay trend after all files of a table named lake_lines are loaded.
DELAY_TREND_OF_LAKE_SQL = staging.over_rows_sql(
    marts.DELAY_TREND_SQL, f"SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM ({lake.RELOAD_RAW_FROM_LAKE_SQL})")
