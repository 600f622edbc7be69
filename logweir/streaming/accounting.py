"""Streaming ingestion with an audit ledger of input and output counts per micro-batch."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import measures
from logweir.operators import framing
from logweir.sources import landed, tables
from logweir.streaming import batches
from logweir.streaming.runs import DRAIN, FOLLOW, RunFolder, Schedule

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("messages", "end_markers", "line_count", "records")


@dataclass(frozen=True)
class BatchCounts:
    """Input and output counts for one micro-batch, summed across partitions."""

    batch_id: int
    messages: int
    end_markers: int
    line_count: int
    records: int


def log_batch(counts: BatchCounts) -> None:
    """Log the counts of a completed micro-batch."""
    log.info("%s", counts)


def count_by_partition(parsed_df: DataFrame) -> DataFrame:
    """Count messages, end markers, lines and records per topic partition from parsed lines."""
    is_message_start = F.zeroifnull("piece_no") == 0
    return parsed_df.groupBy("topic", "partition_no").agg(
        F.count_if(is_message_start).alias("messages"),
        F.count_if(is_message_start & F.col("is_end_marker")).alias("end_markers"),
        F.count("piece_no").alias("line_count"),
        F.count_if(batches.is_record()).alias("records"),
        F.max("offset_no").alias("last_offset"),
    )


def ingest_with_ledger(
    messages: DataFrame,
    run: RunFolder,
    schedule: Schedule = FOLLOW,
    delimiter: str = framing.DELIMITER,
    on_batch: Callable[[BatchCounts], None] = log_batch,
) -> DataFrame:
    """Ingest a stream, write counts to the run's ``ledger``, and return totals per partition.

    ``on_batch`` is called after each micro-batch is written. A batch replayed after a restart
    triggers the callback again with the same ID, but is not written or counted twice.
    """
    spark = messages.sparkSession
    checkpoint = run.claim_records(spark, "ledger")
    records_appender = landed.BatchAppender(spark, run.records)
    ledger_appender = landed.BatchAppender(spark, run.path("ledger"))
    ledger_schema = count_by_partition(batches.parse_message_lines(messages)).schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batches.cached(
            batches.parse_message_lines(batch_df, delimiter)
        ) as parsed_df:
            records_appender.append(batches.records(parsed_df), batch_id)
            entry_path = ledger_appender.append(count_by_partition(parsed_df), batch_id)
        totals_df = landed.read(spark, entry_path, ledger_schema).agg(
            *measures.sum_columns(*_COUNT_COLUMNS)
        )
        on_batch(BatchCounts(batch_id, **totals_df.fillna(0).first().asDict()))

    schedule.execute(
        spark, messages.writeStream.foreachBatch(process_batch), checkpoint
    )
    return (
        landed.read(spark, ledger_appender.path, ledger_schema)
        .groupBy("topic", "partition_no")
        .agg(
            *measures.sum_columns(*_COUNT_COLUMNS),
            F.max("last_offset").alias("last_offset")
        )
    )


@job
def ingest_progress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return message, line and record counts per partition."""
    messages = tables.topic(data_dir).subscribe(spark)
    return ingest_with_ledger(messages, RunFolder.in_scratch(spark, "ledger"), DRAIN)
