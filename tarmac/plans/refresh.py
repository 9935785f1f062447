"""The warehouse refresh: raw table to views, marts and checks.

Order follows the scheduled job: (optionally) reload the raw table from the
lake, define staging and latest as views, replace the three dashboard marts,
then run the eight checks on what was written. Checks do not gate: marts are
written even when a check fails; ``raise_on_failure`` turns a failed check
into an error after the report is built.

The latest state feeds all three marts and three checks, so it is computed
once: ``recent_arrivals`` holds it, is written first, and the rest is derived
from what was written. A lost executor then costs a re-read, not a
recomputation of the window over the whole raw table. After a refresh every
mart can be queried in the session under its name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import checks, marts, staging
from tarmac.schemas import SNAPSHOT_COLUMNS
from tarmac.session import ensure_utc, run_dir
from tarmac.sources import lake, tables

MART_NAMES = ("recent_arrivals", "delay_distribution", "delay_trend")


class ChecksFailed(RuntimeError):
    """Raised by a refresh with ``raise_on_failure`` when a data check fails."""


@dataclass
class RefreshResult:
    report: DataFrame
    marts: dict[str, str]


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint dir and read it back."""
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def register_views(raw: DataFrame) -> dict[str, DataFrame]:
    """Define staging and latest as session views over ``raw`` (evaluated on read)."""
    staged = staging.stage(raw)
    latest = staging.latest_per_key(staged).select(*staging.STAGED_COLUMNS)
    staged.createOrReplaceTempView("staging")
    latest.createOrReplaceTempView("latest_arrivals")
    return {"staging": staged, "latest_arrivals": latest}


def refresh(spark: SparkSession, raw: DataFrame, root: str, threshold: float | None = None,
            raise_on_failure: bool = False) -> RefreshResult:
    """Rebuild views and marts from ``raw`` under ``root`` and check them."""
    ensure_utc(spark)
    views = register_views(raw)
    staged = views["staging"]
    written = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        written[name] = tables.replace_table(spark, df, f"{root.rstrip('/')}/{name}")
        table = spark.read.parquet(written[name])
        table.createOrReplaceTempView(name)
        return table

    recent = write("recent_arrivals", staging.recent_arrivals(views["latest_arrivals"]))
    latest = staging.with_dates(recent)
    models = {
        "staging": staged,
        "latest_arrivals": latest,
        "recent_arrivals": recent,
        "delay_distribution": write("delay_distribution", marts.delay_distribution(latest, threshold)),
        "delay_trend": write("delay_trend", marts.delay_trend(latest, threshold)),
    }
    checked = checks.run_checks(models)
    report = spark.createDataFrame(checked.collect(), checked.schema)  # one row per check
    if raise_on_failure:
        failed = [r["check_id"] for r in report.where("NOT passed").select("check_id").collect()]
        if failed:
            raise ChecksFailed(f"data checks failed: {sorted(failed)}")
    return RefreshResult(report=report, marts=written)


def reload_raw(spark: SparkSession, lake_lines: DataFrame, raw_root: str,
               extra_text: tuple[str, ...] = ()) -> str:
    """Strict full reload of the raw table from the committed lines of the lake."""
    ensure_utc(spark)
    rows = lake.load_lake_lines(lake_lines, extra_text=extra_text, strict=True)
    return lake.write_raw(spark, rows, raw_root)


def scheduled_refresh(spark: SparkSession, lake_lines: DataFrame, root: str,
                      raise_on_failure: bool = False) -> RefreshResult:
    """The scheduled job: reload raw from the lake, then refresh views, marts and checks."""
    raw_root = f"{root.rstrip('/')}/arrivals_raw"
    reload_raw(spark, lake_lines, raw_root)
    raw = lake.read_raw(spark, raw_root).drop(lake.RAW_PARTITION)
    return refresh(spark, raw, root, raise_on_failure=raise_on_failure)


def _check_suite_over(rows_sql: str) -> str:
    return staging.over_rows_sql(checks.CHECK_SUITE_SQL, rows_sql)


def _lake_raw_sql() -> str:
    return f"SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM ({lake.RELOAD_RAW_FROM_LAKE_SQL})"


# DuckDB SQL stating the refresh reports: the check suite over arrivals_raw,
# and over the raw table reloaded from lake_lines.
REFRESH_WAREHOUSE_SQL = checks.CHECK_SUITE_SQL
SCHEDULED_REFRESH_FROM_LAKE_SQL = _check_suite_over(_lake_raw_sql())
