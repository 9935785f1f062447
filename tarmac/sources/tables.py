"""Replace-whole-table publication without a window of partial reads.

A table root holds one folder per written version and an append-only log of
published versions under ``_published``. A writer fills a new version folder
and appends its name to the log only after the write has succeeded, so a
reader (which resolves the newest published name) never sees a half-written
table, and a failed run leaves the previous version in place.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "_published"


def new_version(root: str) -> str:
    """A fresh version folder name under ``root`` (sortable by creation time)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, version_path: str) -> str:
    """Make ``version_path`` the current version of the table at ``root``."""
    name = version_path.rstrip("/").rsplit("/", 1)[-1]
    (spark.createDataFrame([(name,)], "value STRING").coalesce(1)
     .write.mode("append").text(f"{root.rstrip('/')}/{PUBLISHED}"))
    return version_path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published version, or None when nothing was published."""
    try:
        log = spark.read.text(f"{root.rstrip('/')}/{PUBLISHED}")
    except Exception as exc:  # no log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    name = log.agg(F.max("value")).first()[0]
    return None if name is None else f"{root.rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    fs, target = _file_system(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(target) if entry.isDirectory()]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job created itself (never one passed in by a caller)."""
    fs, target = _file_system(spark, path)
    fs.delete(target, True)


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def replace_table(spark: SparkSession, df: DataFrame, root: str, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root`` and publish it."""
    path = new_version(root)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return publish(spark, root, path)


def read_current(spark: SparkSession, root: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the current version of a published table, also of one in daily folders."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    if exists(spark, f"{root.rstrip('/')}/days"):
        from tarmac.sources import day_tables  # which imports this module

        return day_tables.read(spark, root, schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
