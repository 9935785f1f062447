"""tarmac: flight-arrival analytics on Spark.

Poll responses of an arrivals board are normalised into typed arrival
snapshots, landed in an append-only JSON lake, reloaded into a day-partitioned
raw table, reduced to the latest state of every flight and summarised into
delay marts with data-quality checks. Every transform is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code serves batch jobs and Structured Streaming queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
