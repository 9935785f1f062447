"""Tables in daily folders whose versions are lists of folders.

Every write puts its days into folders of its own under ``days``, which never
change afterwards. A version of the table is a small manifest that names one folder
for each day, so replacing some days means writing these and publishing a manifest
that takes all other days from where they are. A reader resolves one manifest and
sees the table before or after a change, never between; a failed write is never
listed.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.sources import tables

MANIFEST = "day STRING, version STRING"


def manifest(spark: SparkSession, root: str) -> dict[str, str]:
    """The day folders of the current version and the write that each comes from."""
    path = tables.current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    return dict(map(tuple, spark.read.schema(MANIFEST).parquet(path).collect()))  # a row for each day


def _add(spark: SparkSession, rows: DataFrame, root: str, column: str, kept: dict[str, str]) -> str:
    """Write rows to new day folders and publish them together with the kept ones."""
    path = tables.new_version(root)
    version = path.rsplit("/", 1)[-1]
    folder = f"{root.rstrip('/')}/days/version={version}"
    rows.write.partitionBy(column).parquet(folder)
    written = {name: version for name in tables.folders(spark, folder)}
    listed = spark.createDataFrame(sorted({**kept, **written}.items()), MANIFEST)
    listed.coalesce(1).write.parquet(path)
    return tables.publish(spark, root, path)


def replace_all(spark: SparkSession, rows: DataFrame, root: str, column: str) -> str:
    """Replace the whole table; ``column`` is the date that its folders are named by."""
    return _add(spark, rows, root, column, {})


def replace_days(spark: SparkSession, rows: DataFrame, root: str, column: str, days: Iterable[date]) -> str:
    """Replace the given days by ``rows``, which hold no others; a day without rows leaves the table."""
    gone = {f"{column}={day.isoformat()}" for day in days}
    return _add(spark, rows, root, column, {k: v for k, v in manifest(spark, root).items() if k not in gone})


def read(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The current version; it stays readable as it is while later ones are written.

    Without a schema the files' own is taken, which needs at least one day.
    """
    found = manifest(spark, root)
    if not found and schema is not None:
        return spark.createDataFrame([], schema)
    base = f"{root.rstrip('/')}/days"
    paths = [f"{base}/version={version}/{day}" for day, version in found.items()]
    reader = spark.read.option("basePath", base)
    if schema is None:
        return reader.parquet(*paths).drop("version")
    return reader.schema(schema).parquet(*paths).select(*schema.names)
