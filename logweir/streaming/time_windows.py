"""Streaming hourly counts and error alerts over event-time windows.

No watermark is used, so a record updates its window however late it arrives. This is cheap here:
the state holds only a few rows per hour of event time regardless of traffic, and counts are
partially aggregated within each task before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import measures
from logweir.operators import framing, parsing
from logweir.sources import tables
from logweir.sources.sharded_table import ShardedTable
from logweir.streaming.runs import (
    CALENDAR_STATE_CONF,
    DRAIN,
    FOLLOW,
    RunFolder,
    Schedule,
)


def hourly_status_counts(records: DataFrame) -> DataFrame:
    """Aggregate requests and bytes by hour and status class, for batch or streaming input."""
    return (
        parsing.with_time(records)
        .groupBy(F.window("time", "1 hour"), measures.status_class())
        .agg(measures.requests(), measures.total_bytes())
        .select("window.start", "status_class", "requests", "total_bytes")
        .withColumnRenamed("start", "hour_start")
    )


def error_rate_alerts(
    records: DataFrame, min_errors: int = 5, min_error_rate: float = 0.25
) -> DataFrame:
    """Return 10-minute windows (5-minute slide) whose 404 and 5xx errors meet both thresholds."""
    is_error = measures.is_not_found() | measures.is_server_error()
    return (
        parsing.with_time(records)
        .groupBy(F.window("time", "10 minutes", "5 minutes"))
        .agg(measures.requests(), F.count_if(is_error).alias("errors"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "requests",
            "errors",
            (F.col("errors") / F.col("requests")).alias("error_share"),
        )
        .filter(
            (F.col("errors") >= min_errors) & (F.col("error_share") >= min_error_rate)
        )
    )


def track_hourly_status_counts(
    records: DataFrame, run: RunFolder, schedule: Schedule = FOLLOW
) -> DataFrame:
    """Update the run's ``hourly_status_counts`` table from a stream and return it."""
    return _maintain_result_table(
        hourly_status_counts(records), "hourly_status_counts", run, schedule
    )


def track_error_rate_alerts(
    records: DataFrame,
    run: RunFolder,
    schedule: Schedule = FOLLOW,
    min_errors: int = 5,
    min_error_rate: float = 0.25,
) -> DataFrame:
    """Update the run's ``error_rate_alerts`` table from a stream and return it.

    An alert is removed if later records bring its window's error rate back below the threshold.
    """
    alerts_df = error_rate_alerts(records, min_errors, min_error_rate)
    return _maintain_result_table(alerts_df, "error_rate_alerts", run, schedule)


def _maintain_result_table(
    result_df: DataFrame, table_name: str, run: RunFolder, schedule: Schedule
) -> DataFrame:
    spark = result_df.sparkSession
    table = ShardedTable(spark, run.path(table_name), result_df.schema.toDDL())

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_id, batch_df)

    writer = result_df.writeStream.outputMode("complete").foreachBatch(overwrite_table)
    schedule.execute(spark, writer, run.checkpoint(table_name), CALENDAR_STATE_CONF)
    return table.read()


@job
def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and maintain request and byte totals per hour and status class."""
    records = framing.unpack_records(tables.topic(data_dir).subscribe(spark))
    return track_hourly_status_counts(
        records, RunFolder.in_scratch(spark, "hourly"), DRAIN
    )


@job
def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and maintain alerts for 10-minute windows with a high error rate."""
    records = framing.unpack_records(tables.topic(data_dir).subscribe(spark))
    return track_error_rate_alerts(
        records, RunFolder.in_scratch(spark, "alerts"), DRAIN
    )
