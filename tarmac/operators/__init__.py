"""DataFrame operators: ingestion, staging and latest state, marts, checks, lake upkeep."""
