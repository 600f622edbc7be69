"""Streaming sessionization that extends and merges sessions as late data arrives.

Spark's built-in session windows either require a watermark, which drops late data, or re-emit every
session in each micro-batch. This job uses the output table as its state instead. The table is
sharded by session end date and duration bucket, so shards can be pruned by ID alone. Within the
remaining shards, only sessions for the batch's hosts are merged. Only changed sessions are written,
along with retractions (negated counts) for the sessions they replace.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import framing, visits
from logweir.scratch import Snapshot
from logweir.sources import tables
from logweir.sources.sharded_table import ShardedTable
from logweir.streaming.runs import DRAIN, FOLLOW, RunFolder, Schedule

_SESSIONS_SCHEMA = (
    "host string, start_time timestamp_ntz, end_time timestamp_ntz, requests bigint"
)

# A session in duration bucket b starts at most 2^b days before its end date.
_NUM_DURATION_BUCKETS = 32


def track_sessions(
    records: DataFrame,
    run: RunFolder,
    schedule: Schedule = FOLLOW,
    gap_seconds: int = visits.SESSION_GAP_SECONDS,
) -> DataFrame:
    """Update the run's ``sessions`` table from a stream of records and return it."""
    spark = records.sparkSession
    table = ShardedTable(
        spark, run.path("sessions"), _SESSIONS_SCHEMA, _shard(), {"requests": "sum"}
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_applied(batch_id):
            _upsert_sessions(table, batch_df, batch_id, gap_seconds)

    requests_df = records.select("host", "log_time")
    schedule.execute(
        spark,
        requests_df.writeStream.foreachBatch(upsert_batch),
        run.checkpoint("sessions"),
    )
    return table.read()


def _upsert_sessions(
    table: ShardedTable, records: DataFrame, batch_id: int, gap_seconds: int
) -> None:
    affected_day_range = F.array(
        clock.period_index(F.col("first_second") - gap_seconds, clock.DAY),
        clock.period_index(F.col("last_second") + gap_seconds, clock.DAY),
    )
    new_spans = Snapshot(
        visits.aggregate_slot_spans(
            visits.get_host_requests(records), gap_seconds, measures.requests()
        ),
        day_ranges=F.collect_set(affected_day_range),
    )
    if day_ranges := new_spans.measured["day_ranges"]:
        shards = {shard for shard in table.shards() if _may_overlap(shard, day_ranges)}
        existing_spans = Snapshot(
            _sessions_to_spans(table.read(shards, like=new_spans.frame.select("host")))
        )
        table.add(
            batch_id,
            _spans_to_sessions(
                _compute_session_deltas(
                    existing_spans.frame, new_spans.frame.drop("slot"), gap_seconds
                )
            ),
        )
        existing_spans.discard()
    new_spans.discard()


def _compute_session_deltas(
    existing_df: DataFrame, new_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the merged spans plus retractions of existing ones. Unchanged sessions cancel out."""
    return (
        visits.merge_spans(
            existing_df.unionByName(new_df),
            gap_seconds,
            *measures.sum_columns("requests"),
        )
        .drop("session_no")
        .unionByName(existing_df.withColumn("requests", -F.col("requests")))
        .groupBy("host", "first_second", "last_second")
        .agg(*measures.sum_columns("requests"))
        .filter(F.col("requests") != 0)
    )


def _shard() -> Column:
    start_day, end_day = (
        F.unix_date(F.col(name).cast("date")) for name in ("start_time", "end_time")
    )
    duration_bucket = F.ceil(F.log2(F.greatest(end_day - start_day, F.lit(1))))
    return end_day * _NUM_DURATION_BUCKETS + duration_bucket


def _may_overlap(shard: int, day_ranges: Collection[list[int]]) -> bool:
    end_day, duration_bucket = divmod(shard, _NUM_DURATION_BUCKETS)
    min_start_day = end_day - 2**duration_bucket
    return any(start <= end_day and min_start_day <= end for start, end in day_ranges)


def _sessions_to_spans(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.select(
        "host",
        clock.to_epoch_seconds(F.col("start_time")).alias("first_second"),
        clock.to_epoch_seconds(F.col("end_time")).alias("last_second"),
        "requests",
    )


def _spans_to_sessions(spans_df: DataFrame) -> DataFrame:
    return spans_df.select(
        "host",
        clock.from_epoch_seconds(F.col("first_second")).alias("start_time"),
        clock.from_epoch_seconds(F.col("last_second")).alias("end_time"),
        "requests",
    )


@job
def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and maintain a table of sessions per host."""
    records = framing.unpack_records(tables.topic(data_dir).subscribe(spark))
    return track_sessions(records, RunFolder.in_scratch(spark, "sessions"), DRAIN)
