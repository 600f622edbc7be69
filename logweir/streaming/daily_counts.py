"""Daily counts per endpoint, backfilled from history and updated incrementally from the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import framing, parsing
from logweir.sources import tables
from logweir.sources.sharded_table import ShardedTable
from logweir.streaming.runs import DRAIN, FOLLOW, RunFolder, Schedule

_COUNTS_SCHEMA = "log_date date, endpoint string, requests bigint, not_found bigint, last_seen timestamp_ntz"
_AGGREGATIONS = {"requests": "sum", "not_found": "sum", "last_seen": "max"}

# The backfill is committed with a batch ID that precedes the first micro-batch.
_HISTORY_BATCH_ID = -1


def daily_counts(records: DataFrame) -> DataFrame:
    """Aggregate the request count, 404 count and latest request time by date and endpoint."""
    return (
        parsing.with_epoch_seconds(records)
        .groupBy(clock.to_date(F.col("second")).alias("log_date"), "endpoint")
        .agg(
            measures.requests(),
            measures.not_found(),
            clock.from_epoch_seconds(F.max("second")).alias("last_seen"),
        )
    )


def track_daily_counts(
    records: DataFrame, history: DataFrame, run: RunFolder, schedule: Schedule = FOLLOW
) -> DataFrame:
    """Upsert a stream of records into the run's ``daily_counts`` table and return it.

    A new run is backfilled from ``history``. Each micro-batch writes only its own counts without
    reading the table; they are merged with earlier counts on read.
    """
    spark = records.sparkSession
    table = ShardedTable(
        spark, run.path("daily_counts"), _COUNTS_SCHEMA, totals=_AGGREGATIONS
    )
    if not table.commit.number:
        table.replace(_HISTORY_BATCH_ID, daily_counts(history))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_id, daily_counts(batch_df))

    writer = records.select("log_time", "endpoint", "status").writeStream.foreachBatch(
        upsert_batch
    )
    schedule.execute(spark, writer, run.checkpoint("daily_counts"))
    return table.read()


@job
def stream_upsert_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the records table by date and endpoint, then merge in the topic's records."""
    records = framing.unpack_records(tables.topic(data_dir).subscribe(spark))
    run = RunFolder.in_scratch(spark, "daily-counts")
    return track_daily_counts(records, tables.records(spark, data_dir), run, DRAIN)
