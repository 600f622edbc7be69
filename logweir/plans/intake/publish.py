"""Publish log files to a topic. Messages are built and sent on the executors."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import schemas, scratch, session
from logweir.catalog import job
from logweir.operators import framing, split_framing
from logweir.sources import landed, tables
from logweir.sources.log_files import open_logs
from logweir.sources.topics import FolderTopic, KafkaTopic, Topic
from logweir.storage import Location
from logweir.streaming.runs import DRAIN, RunFolder

log = logging.getLogger(__name__)

BROKER_SETTING = "spark.logweir.broker"
TOPIC_SETTING = "spark.logweir.topic"
GROUP_SETTING = "spark.logweir.groupId"


def publish(
    spark: SparkSession,
    input_path: str,
    topic: Topic,
    lines_per_message: int = framing.LINES_PER_MESSAGE,
    delimiter: str = framing.DELIMITER,
    file_id_pattern: str | None = None,
) -> None:
    """Send text files, or a table of lines, to a topic as messages of consecutive stripped lines.

    A message never spans files. Each file is terminated by an end marker, sent only after all its
    data has been delivered. Raises on missing input or failed delivery. ``lines_per_message`` is
    clamped to a minimum of 1. ``file_id_pattern`` extracts a text file's ID from its URI.
    """
    frame_size = max(lines_per_message, 1)
    with session.settings(spark, split_framing.get_fixed_split_conf(spark)):
        for batch in open_logs(input_path, file_id_pattern).portions(spark):
            with scratch.temporary_snapshots():
                frames, files = batch.frames(spark, frame_size)
                messages = framing.data_messages(frames, delimiter)
                topic.send(messages, framing.end_markers(files, frame_size))
    log.info("published %s to topic %s", input_path, topic.name)


def archive(spark: SparkSession, topic: Topic, run: RunFolder) -> DataFrame:
    """Subscribe from the earliest offset, copy the messages to the run's folder, and return them.

    The archive is independent of broker retention and can be opened as a ``FolderTopic``. It
    preserves each message's source file and sequence number, so the files can be restored.
    """
    path = tables.path(run.root, "log_messages")
    checkpoint = run.checkpoint("log_messages")
    # A new checkpoint resets batch IDs, so the sink would skip early batches as already committed.
    if Location(spark, path).names() and not Location(spark, checkpoint).exists():
        raise ValueError(
            f"{path} belongs to another job; start a new run to archive the topic"
        )
    messages = topic.subscribe(spark, with_origin=True)
    writer = messages.writeStream.format("parquet").option("path", path)
    DRAIN.execute(spark, writer, checkpoint)
    return landed.read(spark, path, messages.schema)


@job
def publish_log_files(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish the log files to a folder topic, and return the stored messages as text."""
    topic = FolderTopic(scratch.new_scratch_path(spark, "topic"))
    publish(spark, tables.path(data_dir, "log_lines"), topic, **options)
    messages = _decode_payloads(topic.read(spark))
    return messages.select(
        "file_id", "message_no", "line_count", "msg_key", "msg_value"
    )


@job
def live_broker_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log files, subscribe from the earliest offset, and return the archived messages.

    Configure the session with ``spark.logweir.broker``, and optionally ``spark.logweir.topic`` and
    ``spark.logweir.groupId``. Without a broker the job falls back to a folder topic, which
    exercises framing and subscription but does not test Kafka.
    """
    if broker := spark.conf.get(BROKER_SETTING, None):
        topic_name = spark.conf.get(TOPIC_SETTING, f"logweir-check-{uuid.uuid4().hex}")
        topic = KafkaTopic(topic_name, broker, spark.conf.get(GROUP_SETTING, None))
    else:
        log.warning(
            "%s is not set: using a folder in place of a broker", BROKER_SETTING
        )
        topic = FolderTopic(scratch.new_scratch_path(spark, "topic"))
    publish(spark, tables.path(data_dir, "log_lines"), topic)
    messages = _decode_payloads(
        archive(spark, topic, RunFolder.in_scratch(spark, "archive"))
    )
    return messages.select(*schemas.MESSAGE_POSITION_COLUMNS, "msg_key", "msg_value")


def _decode_payloads(messages: DataFrame) -> DataFrame:
    payload_columns = ("msg_key", "msg_value")
    return messages.withColumns(
        {name: framing.decode(F.col(name)) for name in payload_columns}
    )
