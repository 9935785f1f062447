"""Command-line entry points, for ``spark-submit tarmac/cli.py <command> ...``.

- ``refresh``: rebuild views, marts and checks from a raw snapshot table.
- ``scheduled-refresh``: reload the raw table from the landed lake folder (or a lake-line table), then refresh.
- ``refresh-new-files``: load only the lake files that no earlier run has loaded, and update the days they touch.
- ``land``: run the landing stream from a Kafka topic (or a topic folder) into the lake.
- ``publish``: publish stored poll responses as topic messages.

Each command prints the check report or the per-poll counts it produced and
exits non-zero when ``--fail-on-checks`` is given and a check fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tarmac.plans import publish as batch_publish
from tarmac.plans import incremental, refresh
from tarmac.session import ensure_utc
from tarmac.sources import lake, polls, topic
from tarmac.streaming import landing
from tarmac.streaming.common import AVAILABLE_NOW, LANDING_TRIGGER, run_to_end


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tarmac")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="views, marts and checks from a raw table")
    r.add_argument("--raw", required=True, help="Parquet raw snapshot table")
    r.add_argument("--root", required=True, help="output folder of the marts")
    r.add_argument("--fail-on-checks", action="store_true")
    for name, text in (("scheduled-refresh", "reload raw from the lake, then refresh"),
                       ("refresh-new-files", "load new lake files and update the days they touch")):
        s = sub.add_parser(name, help=text)
        source = s.add_mutually_exclusive_group(required=True)
        source.add_argument("--lake", help="lake folder that the landing stream writes")
        source.add_argument("--lake-lines", help="Parquet table of lake lines")
        s.add_argument("--root", required=True)
        s.add_argument("--fail-on-checks", action="store_true")
    land = sub.add_parser("land", help="land topic messages into the lake")
    land.add_argument("--servers", help="Kafka bootstrap servers")
    land.add_argument("--topic", default=topic.TOPIC)
    land.add_argument("--topic-folder", help="file-backed topic folder instead of Kafka")
    land.add_argument("--lake", required=True)
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--once", action="store_true", help="process what is available, then stop")
    pub = sub.add_parser("publish", help="publish stored polls as topic messages")
    pub.add_argument("--polls", required=True)
    pub.add_argument("--servers")
    pub.add_argument("--topic", default=topic.TOPIC)
    pub.add_argument("--topic-folder")
    pub.add_argument("--quarantine", required=True)
    pub.add_argument("--report", help="where to keep the snapshot counts per poll")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = ensure_utc(spark or SparkSession.builder.appName(f"tarmac-{args.command}").getOrCreate())
    if args.command in ("refresh", "scheduled-refresh", "refresh-new-files"):
        try:
            if args.command == "refresh":
                result = refresh.refresh(spark, spark.read.parquet(args.raw), args.root,
                                         raise_on_failure=args.fail_on_checks)
            else:
                lines = lake.folder_lines(spark, args.lake) if args.lake else spark.read.parquet(args.lake_lines)
                job = refresh.scheduled_refresh if args.command == "scheduled-refresh" else incremental.refresh_new_files
                result = job(spark, lines, args.root, raise_on_failure=args.fail_on_checks)
        except refresh.ChecksFailed as exc:
            print(exc, file=sys.stderr)
            return 1
        if result is None:
            print("no new lake files")
            return 0
        result.report.orderBy("check_id").show(truncate=False)
        return 0
    if args.command == "land":
        if args.servers:
            messages = topic.read_topic(spark, args.servers, args.topic)
        else:
            messages = polls.stream_table(spark, args.topic_folder, topic.DUMP_SCHEMA)
        query = landing.land(messages, args.lake, args.checkpoint, AVAILABLE_NOW if args.once else LANDING_TRIGGER)
        if args.once:
            run_to_end(query)
        else:
            query.awaitTermination()
        return 0
    counts = batch_publish.publish_polls(spark, polls.read_polls(spark, args.polls), args.topic_folder,
                                         args.quarantine, args.report, servers=args.servers, topic_name=args.topic)
    counts.groupBy("good").sum("arrivals").show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
