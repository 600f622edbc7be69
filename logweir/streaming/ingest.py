"""Streaming ingestion of batched log messages into a Parquet table of records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import scratch
from logweir.catalog import job
from logweir.operators import framing
from logweir.sources import landed, tables
from logweir.streaming.runs import DRAIN, FOLLOW, RunFolder, Schedule


def ingest(
    messages: DataFrame,
    run: RunFolder,
    schedule: Schedule = FOLLOW,
    delimiter: str = framing.DELIMITER,
) -> DataFrame:
    """Unpack and parse a stream of messages into the run's records table and return it.

    Lines without a valid timestamp, including end markers, are dropped. Late and duplicate lines
    are kept. The job is stateless and requires no shuffle.
    """
    return land(framing.unpack_records(messages, delimiter), run, schedule, "plain")


def land(
    records: DataFrame, run: RunFolder, schedule: Schedule, mode: str
) -> DataFrame:
    """Append a stream of records to the run's records table and return it.

    The checkpoint and the sink's commit log guarantee exactly-once writes across restarts.
    Raises ``ValueError`` if the run was started with a different ingestion ``mode``.
    """
    spark = records.sparkSession
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("path", run.records)
    )
    schedule.execute(spark, writer, run.claim_records(spark, mode))
    return landed.read(spark, run.records)


@job
def ingest_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's messages and return the records table."""
    messages = tables.topic(data_dir).subscribe(spark)
    return ingest(messages, RunFolder.in_scratch(spark, "ingest"), DRAIN)


@job
def ingest_replay_new_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, replay it into a second run, and count each run's records by weekday."""
    messages = tables.topic(data_dir).subscribe(spark)
    save_dir = scratch.new_scratch_path(spark, "replay")
    first_run_df, replay_df = (
        ingest(messages, RunFolder(save_dir), DRAIN).withColumn("run_no", F.lit(run_no))
        for run_no in (1, 2)
    )
    combined_df = first_run_df.unionByName(replay_df)
    return combined_df.groupBy("run_no", "day_of_week").agg(
        F.count("*").alias("records")
    )
