"""Restore log files from a topic archive, preserving their original line order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators import framing, ordering
from logweir.plans.intake import publish
from logweir.schemas import MESSAGE_POSITION_COLUMNS
from logweir.scratch import Snapshot, materialize
from logweir.sources.topics import Topic
from logweir.streaming.runs import RunFolder

_MESSAGES_PER_SLICE = 65_536


def restore_lines(archived: DataFrame, delimiter: str = framing.DELIMITER) -> DataFrame:
    """Return the lines of each ``file_id`` with 0-based ``message_no`` and ``line_no``.

    Ordering uses each message's origin metadata, so it is independent of partition and arrival
    time. Redelivered messages are deduplicated, keeping the copy at the highest position. A line
    that contained the delimiter is split in two. Raises if a message has no origin metadata.
    """
    messages = archived.filter(~framing.is_end_marker())
    lines = framing.split(framing.decode(F.col("msg_value")), delimiter)
    line_counts = Snapshot(
        messages.select("*", F.size(lines).alias("lines"))
        .groupBy("file_id", "message_no")
        .agg(F.max(F.struct(*MESSAGE_POSITION_COLUMNS, "lines")).alias("copy"))
        .select("file_id", "message_no", "copy.*"),
        foreign=F.count_if(F.col("file_id").isNull() | F.col("message_no").isNull()),
    )
    if line_counts.measured["foreign"]:
        raise ValueError(
            "the archive holds messages that do not say which file they came from"
        )
    slice_no = F.floor(F.col("message_no") / _MESSAGES_PER_SLICE)
    order_spec = ordering.OrderSpec(["file_id"], ["message_no"], slice_no)
    line_offsets = ordering.aggregate_before(
        line_counts.frame, order_spec, F.sum, earlier=F.col("lines")
    )
    line_no = (F.zeroifnull("earlier") + F.col("piece_no")).alias("line_no")
    return (
        messages.join(
            materialize(line_offsets.select(*MESSAGE_POSITION_COLUMNS, "earlier")),
            [*MESSAGE_POSITION_COLUMNS],
        )
        .select("*", F.posexplode(lines).alias("piece_no", "line"))
        .select("file_id", "message_no", line_no, "line")
    )


def round_trip(
    spark: SparkSession,
    input_path: str,
    topic: Topic,
    run: RunFolder,
    lines_per_message: int = framing.LINES_PER_MESSAGE,
    delimiter: str = framing.DELIMITER,
    file_id_pattern: str | None = None,
) -> DataFrame:
    """Publish log files, archive the topic in the run, and restore the lines from the archive."""
    publish.publish(
        spark, input_path, topic, lines_per_message, delimiter, file_id_pattern
    )
    return restore_lines(publish.archive(spark, topic, run), delimiter)
