"""Column expressions and the JSON wire codec, all native Spark SQL."""

from tarmac.functions.expressions import (
    clean_key,
    delay_minutes,
    is_blank,
    iso_utc,
    nan_to_null,
    normalize_status,
    parse_utc,
    round2,
    status_bucket,
)

__all__ = [
    "clean_key", "delay_minutes", "is_blank", "iso_utc", "nan_to_null",
    "normalize_status", "parse_utc", "round2", "status_bucket",
]
