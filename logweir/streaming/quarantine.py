"""Streaming ingestion that quarantines invalid lines instead of silently dropping them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import fields
from logweir.operators import framing
from logweir.schemas import MESSAGE_POSITION_COLUMNS
from logweir.sources import landed, tables
from logweir.streaming import batches
from logweir.streaming.runs import DRAIN, FOLLOW, RunFolder, Schedule


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their topic position and rejection ``reason``."""
    line = F.col("rejected")
    reason = F.when(F.col("is_end_marker"), "end_marker").otherwise(
        fields.rejection_reason(line)
    )
    return parsed_df.filter(line.isNotNull()).select(
        *MESSAGE_POSITION_COLUMNS,
        "piece_no",
        line.alias("line"),
        reason.alias("reason")
    )


def ingest_with_quarantine(
    messages: DataFrame,
    run: RunFolder,
    schedule: Schedule = FOLLOW,
    delimiter: str = framing.DELIMITER,
) -> DataFrame:
    """Route each line to the run's records table or ``quarantine`` table, and return the latter.

    Each micro-batch is written to both tables exactly once, even if the job fails between writes.
    """
    spark = messages.sparkSession
    checkpoint = run.claim_records(spark, "quarantine")
    records_appender = landed.BatchAppender(spark, run.records)
    quarantine_appender = landed.BatchAppender(spark, run.path("quarantine"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batches.cached(
            batches.parse_message_lines(batch_df, delimiter)
        ) as parsed_df:
            records_appender.append(batches.records(parsed_df), batch_id)
            quarantine_appender.append(get_rejected_lines(parsed_df), batch_id)

    schedule.execute(
        spark, messages.writeStream.foreachBatch(process_batch), checkpoint
    )
    schema = get_rejected_lines(batches.parse_message_lines(messages)).schema
    return landed.read(spark, quarantine_appender.path, schema)


@job
def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return the quarantined lines."""
    messages = tables.topic(data_dir).subscribe(spark)
    return ingest_with_quarantine(
        messages, RunFolder.in_scratch(spark, "quarantine"), DRAIN
    )
