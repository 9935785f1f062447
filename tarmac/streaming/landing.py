"""Topic to lake: the continuous landing stream.

A stateless query decodes each message leniently, skips malformed ones, and
appends one JSON line per kept message to the lake, with no deduplication, so
resent messages land again (the latest-state step absorbs them). The file
sink commits files through its metadata log together with the checkpoint,
so a restart resumes from the last committed offsets without landing any
message twice, and readers of the lake folder never see uncommitted files.

Rejected messages can be written to a quarantine by a second query on the
same source, with their position and the reason, instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import wire
from tarmac.streaming.common import LANDING_TRIGGER


def lake_lines(messages: DataFrame) -> DataFrame:
    """Lake line text of every kept message, foldered by the write date."""
    kept = wire.decode_events(messages, "msg_value")
    return kept.select(wire.encode_value(kept).alias("value"), F.current_date().alias("dt"))


def land(messages: DataFrame, lake_path: str, checkpoint: str,
         trigger: dict | None = None) -> StreamingQuery:
    """Start the landing query from a stream of topic records."""
    return (
        lake_lines(messages).writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .partitionBy("dt")
        .outputMode("append")
        .trigger(**(trigger or LANDING_TRIGGER))
        .start(lake_path)
    )


def rejected(messages: DataFrame) -> DataFrame:
    """Messages the decoder drops, with position and reason."""
    reason = wire.rejected_reason("msg_value")
    return messages.select("topic_partition", "msg_offset", "msg_ts", reason.alias("reason"), "msg_value") \
        .where(F.col("reason").isNotNull())


def quarantine(messages: DataFrame, path: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Start a query writing rejected messages to a Parquet quarantine."""
    return (
        rejected(messages).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or LANDING_TRIGGER))
        .start(path)
    )
