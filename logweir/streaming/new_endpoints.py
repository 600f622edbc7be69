"""Detection of endpoints absent from historical data, such as new content, dead links or probes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import framing, skew
from logweir.scratch import Snapshot
from logweir.sources import tables
from logweir.sources.sharded_table import ShardedTable
from logweir.streaming.runs import DRAIN, FOLLOW, RunFolder, Schedule

_ENDPOINTS_SCHEMA = (
    "endpoint string, first_seen timestamp_ntz, requests bigint, not_found bigint"
)
_AGGREGATIONS = {"first_seen": "min", "requests": "sum", "not_found": "sum"}
_MAX_BUCKETS = 65_536


def track_new_endpoints(
    records: DataFrame, history: DataFrame, run: RunFolder, schedule: Schedule = FOLLOW
) -> DataFrame:
    """Update the run's ``new_endpoints`` table from a stream of records and return it.

    A new run stores the distinct endpoints in ``history`` as a bucketed lookup table, which is
    reused unchanged on resume. Each micro-batch is aggregated by endpoint, reads only the matching
    buckets, and writes counts only for new endpoints.
    """
    spark = records.sparkSession
    table = ShardedTable(
        spark, run.path("new_endpoints"), _ENDPOINTS_SCHEMA, totals=_AGGREGATIONS
    )
    lookup_table = _load_known_endpoints(history, run)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        endpoint_stats = Snapshot(
            _aggregate_by_endpoint(batch_df),
            buckets=F.collect_set(_bucket(lookup_table.commit.note)),
        )
        bucket_ids = set(endpoint_stats.measured["buckets"])
        known_df = lookup_table.read(
            bucket_ids, endpoint_stats.frame.select("endpoint")
        )
        table.add(
            batch_id, endpoint_stats.frame.join(known_df, "endpoint", "left_anti")
        )
        endpoint_stats.discard()

    writer = records.select("endpoint", "log_time", "status").writeStream.foreachBatch(
        upsert_batch
    )
    schedule.execute(spark, writer, run.checkpoint("new_endpoints"))
    return table.read()


def _load_known_endpoints(history: DataFrame, run: RunFolder) -> ShardedTable:
    """Load or build the table of historical endpoints. Its commit note holds the bucket count."""
    path = run.path("known_endpoints")
    schema = "endpoint string, bucket bigint"
    lookup_table = ShardedTable(history.sparkSession, path, schema, F.col("bucket"))
    if not lookup_table.commit.number:
        endpoints = Snapshot(
            history.select("endpoint").distinct(), n=skew.salt_count(F.count("*"))
        )
        num_buckets = min(endpoints.measured["n"], _MAX_BUCKETS)
        lookup_table.replace(
            0,
            endpoints.frame.withColumn("bucket", _bucket(num_buckets)),
            note=num_buckets,
        )
        endpoints.discard()
    return lookup_table


def _bucket(num_buckets: int) -> Column:
    return skew.assign_salt(F.lit(num_buckets), "endpoint")


def _aggregate_by_endpoint(records: DataFrame) -> DataFrame:
    first_seen = F.min(clock.parse_timestamp(F.col("log_time"))).alias("first_seen")
    return (
        records.filter(measures.has_endpoint())
        .groupBy("endpoint")
        .agg(first_seen, measures.requests(), measures.not_found())
    )


@job
def stream_new_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and maintain a table of endpoints absent from the historical records."""
    records = framing.unpack_records(tables.topic(data_dir).subscribe(spark))
    run = RunFolder.in_scratch(spark, "new-endpoints")
    return track_new_endpoints(records, tables.records(spark, data_dir), run, DRAIN)
