"""Streaming ingestion that deduplicates messages so producer retries do not inflate reports.

Duplicates are identified using only SHA-256 digests and topic positions. Only the positions of the
few duplicates are joined back to the messages, which avoids shuffling the payloads.

Identical messages share the same first log timestamp, however late they are redelivered. Digests
are therefore sharded by that date, and each micro-batch reads only the shards for its own dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, fields
from logweir.operators import framing
from logweir.schemas import MESSAGE_POSITION_COLUMNS
from logweir.scratch import Snapshot
from logweir.sources import landed, tables
from logweir.sources.sharded_table import ShardedTable
from logweir.streaming import batches
from logweir.streaming.runs import DRAIN, FOLLOW, RunFolder, Schedule

_DIGESTS_SCHEMA = "topic string, digest binary, day int"
_DEDUP_KEYS = ["topic", "digest", "day"]


def ingest_without_resends(
    messages: DataFrame,
    run: RunFolder,
    schedule: Schedule = FOLLOW,
    delimiter: str = framing.DELIMITER,
) -> DataFrame:
    """Ingest messages deduplicated by topic and value, and return the records table.

    Deduplication holds across micro-batches and restarts. Duplicate lines within a message or
    across distinct messages are kept. The run's ``digests`` never expire, because a message can be
    redelivered at any time.
    """
    spark = messages.sparkSession
    checkpoint = run.claim_records(spark, "without-resends")
    records_appender = landed.BatchAppender(spark, run.records)
    digest_table = ShardedTable(
        spark, run.path("digests"), _DIGESTS_SCHEMA, F.col("day")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if digest_table.has_applied(batch_id):
            return
        with batches.cached(batch_df) as cached_df:
            digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
            digests_df = cached_df.select(
                *MESSAGE_POSITION_COLUMNS, digest, _first_day().alias("day")
            )
            batch_digests = Snapshot(digests_df, days=F.collect_set("day"))
            first_deliveries = Snapshot(
                _find_first_deliveries(batch_digests, digest_table)
            )
            duplicates = Snapshot(
                _exclude_messages(
                    batch_digests.frame.drop("digest"), first_deliveries.frame
                )
            )
            deduplicated_df = _exclude_messages(cached_df, duplicates.frame)
            records_appender.append(
                framing.unpack_records(deduplicated_df, delimiter), batch_id
            )
        # Commit the digests last so that a replayed batch is not deduplicated against itself.
        digest_table.add(batch_id, first_deliveries.frame)
        for snapshot in (batch_digests, first_deliveries, duplicates):
            snapshot.discard()

    non_null_df = messages.select(*MESSAGE_POSITION_COLUMNS, "msg_value").dropna(
        subset="msg_value"
    )
    schedule.execute(
        spark, non_null_df.writeStream.foreachBatch(process_batch), checkpoint
    )
    return landed.read(spark, run.records)


def _first_day() -> Column:
    """Return the epoch day of a message's first log timestamp, or 0 if missing or invalid."""
    first_timestamp = clock.parse_timestamp(
        fields.log_time(F.col("msg_value").cast("string"))
    )
    return F.zeroifnull(F.unix_date(first_timestamp.cast("date")))


def _find_first_deliveries(
    batch_digests: Snapshot, digest_table: ShardedTable
) -> DataFrame:
    """Return the digest and first position of each value not seen in an earlier micro-batch."""
    seen_df = digest_table.read(
        set(batch_digests.measured["days"]),
        like=batch_digests.frame.select(*_DEDUP_KEYS),
    )
    return (
        batch_digests.frame.groupBy(*_DEDUP_KEYS)
        .agg(F.min(F.struct("partition_no", "offset_no")).alias("first"))
        .join(seen_df, _DEDUP_KEYS, "left_anti")
        .select(*_DEDUP_KEYS, "first.*")
    )


def _exclude_messages(messages: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return messages.join(excluded_df, list(MESSAGE_POSITION_COLUMNS), "left_anti")


@job
def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, dropping redelivered messages, and return the records table."""
    messages = tables.topic(data_dir).subscribe(spark)
    return ingest_without_resends(
        messages, RunFolder.in_scratch(spark, "redelivery"), DRAIN
    )
