"""IATA codes for snapshots from before the lake carried them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.lake import LOAD_LAKE_WITH_IATA_SQL

#: Columns to fill, each with the column that identifies the same airport or airline.
IDENTIFIED_BY = {"origin_iata": "origin_icao", "airline_iata": "airline_icao"}


def newest_codes(raw: DataFrame, iata: str, icao: str) -> DataFrame:
    """The IATA code last ingested for every ICAO code, the greatest one on ties.

    Rows are reduced to one per pair of codes first, which is cheap before the shuffle.
    """
    pairs = raw.where(F.col(icao).isNotNull() & F.col(iata).isNotNull()).groupBy(icao, iata).agg(F.max("ingested_at").alias("at"))
    return pairs.groupBy(icao).agg(F.max(F.struct("at", iata))[iata].alias("newest"))


def fill_iata_codes(raw: DataFrame) -> DataFrame:
    """``raw`` with missing IATA codes taken from other rows with the same ICAO code.

    A code that is there stays. It stays NULL without an ICAO code or another row that has one.
    """
    columns = raw.columns
    for iata, icao in IDENTIFIED_BY.items():
        raw = raw.join(newest_codes(raw, iata, icao), icao, "left").withColumn(iata, F.coalesce(iata, "newest")).drop("newest")
    return raw.select(*columns)


def _sql_newest(iata: str, icao: str) -> str:
    return (f"SELECT {icao}, {iata} FROM raw WHERE {icao} IS NOT NULL AND {iata} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {icao} ORDER BY ingested_at DESC NULLS LAST, {iata} DESC) = 1")


# DuckDB SQL stating the result over a table named lake_lines.
FILLED_IATA_CODES_SQL = f"""
WITH raw AS ({LOAD_LAKE_WITH_IATA_SQL})
SELECT raw.* REPLACE (coalesce(raw.origin_iata, o.origin_iata) AS origin_iata, coalesce(raw.airline_iata, a.airline_iata) AS airline_iata)
FROM raw LEFT JOIN ({_sql_newest('origin_iata', 'origin_icao')}) o USING (origin_icao)
LEFT JOIN ({_sql_newest('airline_iata', 'airline_icao')}) a USING (airline_icao)
"""
