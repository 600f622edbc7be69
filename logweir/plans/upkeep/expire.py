"""Data retention: roll up expired records into daily counts so reports still cover all history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import schemas, scratch, storage
from logweir.catalog import job
from logweir.functions import measures
from logweir.operators import parsing
from logweir.sources import tables
from logweir.sources.sharded_table import ShardedTable

_SUMMARY_SCHEMA = "log_date date, day_of_week string, endpoint string, requests bigint, not_found bigint"
_AGGREGATIONS = {"requests": "sum", "not_found": "sum"}

# Shard for records without a valid timestamp. It sorts after every date, so they never expire.
_UNDATED_SENTINEL = 2**31 - 1


class RetainedLog:
    """A directory with retained ``records``, sharded by date, and a ``summary`` of expired records.

    Expiration reads only the expiring shards and rewrites none. It first updates the summary,
    recording the cutoff and the source commit of the records table, and then drops those shards.
    If a run is interrupted between the two steps, reopening the directory completes the drop.

    Files written by this instance are deleted when they expire. Files from earlier runs are only
    logically removed from the table; deleting them is left to the storage lifecycle policy.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        records_path, summary_path = (
            storage.join(base_path, name) for name in ("records", "summary")
        )
        shard_key = F.coalesce(
            F.unix_date(parsing.log_date()), F.lit(_UNDATED_SENTINEL)
        )
        self.records = ShardedTable(
            spark, records_path, schemas.RECORDS_SCHEMA.toDDL(), shard_key
        )
        self.summary = ShardedTable(
            spark, summary_path, _SUMMARY_SCHEMA, totals=_AGGREGATIONS
        )
        self._drop_summarised()

    def add(self, batch_id: int, records: DataFrame) -> None:
        """Append records. Batch IDs must increase, and replaying the latest batch is a no-op."""
        self._drop_summarised()
        self.records.add(batch_id, records)

    def expire(self, cutoff: date) -> None:
        """Roll up records dated before ``cutoff`` into the summary, then drop them."""
        self._drop_summarised()
        cutoff_day = (cutoff - date(1970, 1, 1)).days
        if expired_days := self._days_before(cutoff_day):
            counts = (
                self.records.read(expired_days)
                .groupBy(parsing.log_date(), "day_of_week", "endpoint")
                .agg(measures.requests(), measures.not_found())
            )
            self.summary.add(self.records.commit.number, counts, note=cutoff_day)
            self._drop_summarised()

    def weekday_report(self) -> DataFrame:
        """Return retained and expired counts per weekday, plus the top endpoint and 404s over both."""
        self._drop_summarised()
        group_keys = ["day_of_week", "endpoint"]
        retained = self.records.read().select(
            *group_keys,
            F.lit(1).alias("requests"),
            F.when(measures.is_not_found(), 1).otherwise(0).alias("not_found"),
            F.lit(1).alias("kept_records"),
        )
        expired = (
            self.summary.read().drop("log_date").withColumn("kept_records", F.lit(0))
        )
        return (
            retained.unionByName(expired)
            .groupBy(*group_keys)
            .agg(*measures.sum_columns("requests", "not_found", "kept_records"))
            .groupBy("day_of_week")
            .agg(
                *measures.sum_columns("kept_records"),
                F.sum(F.col("requests") - F.col("kept_records")).alias(
                    "expired_records"
                ),
                measures.arg_max("endpoint", by="requests").alias("endpoint"),
                F.max("requests").alias("endpoint_count"),
                *measures.sum_columns("not_found"),
            )
        )

    def _drop_summarised(self) -> None:
        if self.summary.commit.batch_id == self.records.commit.number:
            self.records.drop(self._days_before(self.summary.commit.note))
            self.records.free_superseded(retained_commits=0)

    def _days_before(self, cutoff_day: int) -> set[int]:
        return {shard for shard in self.records.shards() if shard < cutoff_day}


@job
def expire_old_records(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-02-18"
) -> DataFrame:
    """Roll up old records in a copy of the landed table into counts and report on all history."""
    log = RetainedLog(spark, scratch.new_scratch_path(spark, "retained"))
    log.add(0, tables.records(spark, data_dir))
    log.expire(date.fromisoformat(cutoff))
    return log.weekday_report()
