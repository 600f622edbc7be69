"""End-to-end consumer: ingest a topic, stop the stream and report on the ingested records."""

from pyspark.sql import DataFrame, SparkSession

from logweir.catalog import job
from logweir.operators import framing
from logweir.plans.intake.publish import publish
from logweir.plans.reports import weekday
from logweir.sources import tables
from logweir.sources.topics import FolderTopic, Topic
from logweir.streaming.ingest import ingest
from logweir.streaming.runs import DRAIN, RunFolder, Schedule


def consume(
    spark: SparkSession,
    topic: Topic,
    run: RunFolder,
    schedule: Schedule = DRAIN,
    delimiter: str = framing.DELIMITER,
) -> DataFrame:
    """Ingest a topic into the run's table, then save and return the standard reports on it."""
    records = ingest(topic.subscribe(spark), run, schedule, delimiter)
    return weekday.save_reports(records, run.reports)


def publish_and_consume(
    spark: SparkSession,
    input_path: str,
    topic: Topic,
    run: RunFolder,
    lines_per_message: int = framing.LINES_PER_MESSAGE,
    delimiter: str = framing.DELIMITER,
) -> DataFrame:
    """Publish log files to a topic, ingest the messages, and return the standard reports."""
    publish(spark, input_path, topic, lines_per_message, delimiter)
    return consume(spark, topic, run, DRAIN, delimiter)


@job
def consume_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then report the row count and each weekday's top endpoint and 404s."""
    return consume(
        spark, tables.topic(data_dir), RunFolder.in_scratch(spark, "consume")
    )


@job
def log_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log files, ingest the messages, and produce the standard reports."""
    run = RunFolder.in_scratch(spark, "end-to-end")
    topic = FolderTopic(run.path("topic"))
    return publish_and_consume(spark, tables.path(data_dir, "log_lines"), topic, run)
