"""Shared streaming plumbing: triggers and running a query to completion."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

# Production trigger of the landing stream: checkpoint source and sink
# progress every five seconds.
LANDING_TRIGGER = {"processingTime": "5 seconds"}
# Process everything available, then stop (backfills and tests).
AVAILABLE_NOW = {"availableNow": True}


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries; a failed stream raises its error here."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
