"""Data-quality checks on staging, the latest state and the marts.

A check counts failing rows and never removes any. The suite reproduces the
warehouse's eight checks; the profiles below widen them to every column or
value so a failure can be inspected. Each report is built from one
aggregation per model, so checking costs one pass over each model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.expressions import BUCKETS, STATUSES
from tarmac.operators.staging import LATEST_ARRIVALS_SQL, STAGE_SNAPSHOTS_SQL
from tarmac.schemas import STAGED_COLUMNS

# The eight checks: (check_id, model, column, kind). accepted_values checks
# the delay bucket against BUCKETS.
SUITE = (
    (1, "staging", "flight_number", "not_null"),
    (2, "staging", "ingested_at", "not_null"),
    (3, "staging", "status_bucket", "accepted_values"),
    (4, "recent_arrivals", "flight_number", "not_null"),
    (5, "latest_arrivals", "flight_number", "not_null"),
    (6, "latest_arrivals", "scheduled_arrival_utc", "not_null"),
    (7, "delay_distribution", "origin_icao", "not_null"),
    (8, "delay_trend", "scheduled_arrival_date", "not_null"),
)

REPORT_COLUMNS = ("check_id", "model", "column_name", "check", "failures", "passed")


def not_null(column: str) -> Column:
    """Failing-row predicate of a not-null check."""
    return F.col(column).isNull()


def accepted_values(column: str, values) -> Column:
    """Failing-row predicate of an accepted-values check; NULL passes."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*values)


def _failure(kind: str, column: str) -> Column:
    if kind == "not_null":
        return not_null(column)
    if kind == "accepted_values":
        return accepted_values(column, BUCKETS)
    raise ValueError(f"unknown check {kind}")


def run_checks(models: dict[str, DataFrame], suite=SUITE) -> DataFrame:
    """One report row per check: failing rows and whether the check passed.

    ``models`` maps a model name to its DataFrame. Checks of one model are
    counted in a single aggregation; the per-model rows are then unioned.
    """
    parts = []
    by_model: dict[str, list] = {}
    for check in suite:
        by_model.setdefault(check[1], []).append(check)
    for model, checks in by_model.items():
        counts = models[model].agg(
            *[F.count_if(_failure(kind, col)).alias(f"c{cid}") for cid, _, col, kind in checks]
        )
        rows = ", ".join(
            f"{cid}L, '{model}', '{col}', '{kind}', c{cid}" for cid, _, col, kind in checks
        )
        parts.append(counts.selectExpr(
            f"stack({len(checks)}, {rows}) AS (check_id, model, column_name, check, failures)"
        ))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        F.col("check_id").cast("long"), "model", "column_name", "check",
        F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed"),
    )


def null_profile(staged: DataFrame, columns=STAGED_COLUMNS) -> DataFrame:
    """NULL rows of every column in one pass; an empty string is not NULL."""
    counts = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)").select(
        "column_name", F.col("null_rows").cast("long"), (F.col("null_rows") == 0).alias("passed")
    )


def unaccepted_values(staged: DataFrame) -> DataFrame:
    """Values outside the accepted sets of status and bucket, with their row counts."""
    pairs = F.array(
        F.when(accepted_values("status", STATUSES),
               F.struct(F.lit("status").alias("column_name"), F.col("status").alias("bad_value"))),
        F.when(accepted_values("status_bucket", BUCKETS),
               F.struct(F.lit("status_bucket").alias("column_name"), F.col("status_bucket").alias("bad_value"))),
    )
    bad = staged.select(F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("b"))
    return bad.groupBy("b.column_name", "b.bad_value").agg(F.count(F.lit(1)).alias("rows"))


def failing_rows(staged: DataFrame) -> DataFrame:
    """Staged rows failing the staging checks, once per failed check."""
    ids = F.array(
        F.when(not_null("flight_number"), F.lit(1)),
        F.when(not_null("ingested_at"), F.lit(2)),
        F.when(accepted_values("status_bucket", BUCKETS), F.lit(3)),
    )
    tagged = staged.select(F.explode(F.filter(ids, lambda x: x.isNotNull())).alias("_id"), *STAGED_COLUMNS)
    return tagged.select(F.col("_id").cast("long").alias("check_id"), *STAGED_COLUMNS)


def repeated_keys(staged: DataFrame,
                  keys=("flight_number", "scheduled_arrival_utc", "ingested_at")) -> DataFrame:
    """Groups of the declared snapshot key seen more than once.

    ``copies`` counts rows and ``distinct_rows`` distinct rows (NULL equal to
    NULL). Counted in two aggregations (row, then key) so that both are
    combined map-side even when one key holds most of the rows.
    """
    per_row = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("copies") > 1)
    )


def totals_reconciliation(latest_rows: DataFrame, mart_totals: dict[str, DataFrame]) -> DataFrame:
    """Compare each mart's flight total with the number of latest rows.

    ``latest_rows`` is a one-row frame with column ``n``; each mart total a
    one-row frame with column ``total``. All are folded into one row and
    unpivoted, so no join is needed.
    """
    row = latest_rows.select(F.col("n").cast("long").alias("_latest"))
    folded = row
    for name, df in mart_totals.items():
        folded = folded.unionByName(
            df.select(F.lit(None).cast("long").alias("_latest"), F.col("total").cast("long").alias(f"m_{name}")),
            allowMissingColumns=True,
        )
    names = list(mart_totals)
    one = folded.agg(F.max("_latest").alias("_latest"), *[F.max(f"m_{n}").alias(f"m_{n}") for n in names])
    pairs = ", ".join(f"'{n}', m_{n}" for n in names)
    return one.selectExpr(f"stack({len(names)}, {pairs}) AS (mart, mart_total)", "_latest AS latest_rows").select(
        "mart", F.coalesce("mart_total", F.lit(0)).cast("long").alias("mart_total"), "latest_rows",
        (F.coalesce("mart_total", F.lit(0)) == F.col("latest_rows")).alias("consistent"),
    )


# DuckDB SQL stating the result of the profiles over a table named arrivals_raw.
CHECK_NOT_NULL_SQL = (
    f"WITH s AS ({STAGE_SNAPSHOTS_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM s"
        for c in STAGED_COLUMNS
    )
)

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH s AS ({STAGE_SNAPSHOTS_SQL})
SELECT 'status' AS column_name, status AS bad_value, CAST(count(*) AS BIGINT) AS rows FROM s
WHERE status IS NOT NULL AND status NOT IN ({", ".join(repr(v) for v in STATUSES)}) GROUP BY 1, 2
UNION ALL
SELECT 'status_bucket', status_bucket, CAST(count(*) AS BIGINT) FROM s
WHERE status_bucket IS NOT NULL AND status_bucket NOT IN ({", ".join(repr(v) for v in BUCKETS)}) GROUP BY 1, 2
"""

CHECK_FAILING_ROWS_SQL = f"""
WITH s AS ({STAGE_SNAPSHOTS_SQL})
SELECT 1::BIGINT AS check_id, * FROM s WHERE flight_number IS NULL
UNION ALL SELECT 2::BIGINT, * FROM s WHERE ingested_at IS NULL
UNION ALL SELECT 3::BIGINT, * FROM s
  WHERE status_bucket IS NOT NULL AND status_bucket NOT IN ({", ".join(repr(v) for v in BUCKETS)})
"""

CHECK_SNAPSHOT_KEY_UNIQUE_SQL = f"""
WITH s AS ({STAGE_SNAPSHOTS_SQL}),
r AS (SELECT *, count(*) AS n FROM s GROUP BY ALL)
SELECT flight_number, scheduled_arrival_utc, ingested_at, CAST(sum(n) AS BIGINT) AS copies,
  CAST(count(*) AS BIGINT) AS distinct_rows
FROM r GROUP BY 1, 2, 3 HAVING sum(n) > 1
"""

CHECK_SUITE_SQL = f"""
WITH s AS ({STAGE_SNAPSHOTS_SQL}), l AS ({LATEST_ARRIVALS_SQL}),
dist AS (SELECT scheduled_arrival_utc, origin_icao, origin_name FROM l GROUP BY ALL),
trend AS (SELECT scheduled_arrival_utc, scheduled_arrival_date, scheduled_arrival_hour FROM l GROUP BY ALL),
c AS (
  SELECT 1 AS check_id, 'staging' AS model, 'flight_number' AS column_name, 'not_null' AS "check",
         count(*) FILTER (WHERE flight_number IS NULL) AS failures FROM s
  UNION ALL SELECT 2, 'staging', 'ingested_at', 'not_null', count(*) FILTER (WHERE ingested_at IS NULL) FROM s
  UNION ALL SELECT 3, 'staging', 'status_bucket', 'accepted_values',
         count(*) FILTER (WHERE status_bucket IS NOT NULL AND status_bucket NOT IN ('on_time', 'delayed', 'unknown')) FROM s
  UNION ALL SELECT 4, 'recent_arrivals', 'flight_number', 'not_null', count(*) FILTER (WHERE flight_number IS NULL) FROM l
  UNION ALL SELECT 5, 'latest_arrivals', 'flight_number', 'not_null', count(*) FILTER (WHERE flight_number IS NULL) FROM l
  UNION ALL SELECT 6, 'latest_arrivals', 'scheduled_arrival_utc', 'not_null',
         count(*) FILTER (WHERE scheduled_arrival_utc IS NULL) FROM l
  UNION ALL SELECT 7, 'delay_distribution', 'origin_icao', 'not_null', count(*) FILTER (WHERE origin_icao IS NULL) FROM dist
  UNION ALL SELECT 8, 'delay_trend', 'scheduled_arrival_date', 'not_null',
         count(*) FILTER (WHERE scheduled_arrival_date IS NULL) FROM trend)
SELECT CAST(check_id AS BIGINT) AS check_id, model, column_name, "check", CAST(failures AS BIGINT) AS failures,
       failures = 0 AS passed FROM c
"""

DEDUPE_RAW_SNAPSHOTS_SQL = """
SELECT DISTINCT flight_number, status, airline_name, origin_name,
  scheduled_arrival_utc AT TIME ZONE 'UTC' AS scheduled_arrival_utc,
  revised_arrival_utc AT TIME ZONE 'UTC' AS revised_arrival_utc, origin_icao, airline_icao,
  delay_minutes, status_bucket, ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM arrivals_raw
"""

MART_TOTALS_RECONCILIATION_SQL = f"""
WITH l AS ({LATEST_ARRIVALS_SQL}), n AS (SELECT count(*) AS c FROM l),
m AS (
  SELECT 'recent_arrivals' AS mart, count(*) AS total FROM l
  UNION ALL SELECT 'delay_distribution', count(*) FROM l
  UNION ALL SELECT 'delay_trend', count(*) FROM l
  UNION ALL SELECT 'delay_by_origin', count(*) FROM l
  UNION ALL SELECT 'delay_by_hour', count(*) FROM l)
SELECT mart, CAST(total AS BIGINT) AS mart_total, CAST((SELECT c FROM n) AS BIGINT) AS latest_rows,
  total = (SELECT c FROM n) AS consistent FROM m
"""
