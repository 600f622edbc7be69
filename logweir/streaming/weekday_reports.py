"""Streaming report of the top endpoint and 404 count for each weekday."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import measures
from logweir.operators import framing
from logweir.sources import tables
from logweir.sources.sharded_table import ShardedTable
from logweir.streaming.runs import DRAIN, FOLLOW, LARGE_STATE_CONF, RunFolder, Schedule

_REPORT_SCHEMA = "day_of_week string, requests bigint, endpoint string, endpoint_count bigint, not_found bigint"


def track_weekday_reports(
    records: DataFrame, run: RunFolder, schedule: Schedule = FOLLOW
) -> DataFrame:
    """Update the run's ``weekday_reports`` table from a stream of records and return it.

    The state store holds the running counts, and update mode emits only those that changed. Counts
    never decrease, so a weekday's top endpoint is either the previous one or among the updated
    rows. Each refresh is therefore bounded by the batch size and idempotent across restarts.
    """
    spark = records.sparkSession
    table = ShardedTable(spark, run.path("weekday_reports"), _REPORT_SCHEMA)
    is_total = F.col("endpoint").isNull()
    counts_df = (
        records.withColumn("endpoint", F.explode(F.array("endpoint", F.lit(None))))
        .groupBy("day_of_week", "endpoint")
        .agg(measures.requests(), measures.not_found())
        .withColumn("endpoint_count", F.when(is_total, 0).otherwise(F.col("requests")))
    )

    def refresh_report(updates_df: DataFrame, batch_id: int) -> None:
        report_df = (
            updates_df.unionByName(table.read())
            .groupBy("day_of_week")
            .agg(
                measures.arg_max("endpoint", by="endpoint_count").alias("endpoint"),
                *[
                    F.max(name).alias(name)
                    for name in ("requests", "endpoint_count", "not_found")
                ],
            )
        )
        table.replace(batch_id, report_df)

    writer = counts_df.writeStream.outputMode("update").foreachBatch(refresh_report)
    schedule.execute(spark, writer, run.checkpoint("weekday_reports"), LARGE_STATE_CONF)
    return table.read()


@job
def stream_weekday_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and maintain a report of requests, top endpoint and 404s per weekday."""
    records = framing.unpack_records(tables.topic(data_dir).subscribe(spark))
    return track_weekday_reports(
        records, RunFolder.in_scratch(spark, "weekday-reports"), DRAIN
    )
