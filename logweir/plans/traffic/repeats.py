"""Detection of repeated requests to an endpoint: periodic polling and redundant downloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import ordering, skew, visits
from logweir.sources import tables


def detect_polling_hosts(
    records: DataFrame,
    min_intervals: int = 10,
    min_regularity: float = 0.8,
    tolerance: float = 0.25,
    min_duration_seconds: int = 100,
) -> DataFrame:
    """Find hosts that request an endpoint at regular intervals, with no minimum period.

    An interval between a host's requests for an endpoint is regular if it differs from the median
    interval by at most ``tolerance`` times the median. ``period_seconds`` is the mean of the regular
    intervals, and ``regularity`` is their share of all ``intervals``. Requests in the same second
    count as one. Activity shorter than ``min_duration_seconds`` is treated as a burst and excluded.
    """
    interval = F.col("pause")
    frequency = F.col("count")
    # Window partitions are small: a pair's distinct intervals sum to at most the log's time span.
    pair_window = Window.partitionBy("host", "endpoint")
    in_upper_half = 2 * F.sum(frequency).over(pair_window.orderBy(interval)) >= F.sum(
        frequency
    ).over(pair_window)
    regular_count = F.when(
        F.abs(interval - F.col("median")) <= tolerance * F.col("median"), frequency
    )
    return (
        _with_request_intervals(records, "endpoint")
        .filter(interval > 0)
        .groupBy("host", "endpoint", "pause")
        .count()
        .withColumn("upper_half", F.when(in_upper_half, interval))
        .withColumn("median", F.min("upper_half").over(pair_window))
        .groupBy("host", "endpoint")
        .agg(
            F.floor(F.sum(regular_count * interval) / F.sum(regular_count) + 0.5).alias(
                "period_seconds"
            ),
            F.sum(frequency).alias("intervals"),
            (F.sum(regular_count) / F.sum(frequency)).alias("regularity"),
            F.sum(frequency * interval).alias("duration"),
        )
        .filter(F.col("duration") >= min_duration_seconds)
        .filter(
            (F.col("intervals") >= min_intervals)
            & (F.col("regularity") >= min_regularity)
        )
        .drop("duration")
    )


def count_repeat_downloads(
    records: DataFrame, within_seconds: int = clock.HOUR
) -> DataFrame:
    """Count the downloads per endpoint that client-side caching could have avoided.

    A download is a response with status 200 and a positive size. It is a repeat if the same host
    downloaded the same endpoint, with the same size, at most ``within_seconds`` earlier.
    """
    downloads = records.filter((F.col("status") == 200) & (F.col("content_size") > 0))
    repeat_count = F.col("count") - F.when(
        F.col("pause") <= within_seconds, 0
    ).otherwise(1)
    return (
        _with_request_intervals(downloads, "endpoint", "content_size")
        .withColumn(
            "repeated_bytes", F.try_multiply(repeat_count, F.col("content_size"))
        )
        .groupBy("endpoint")
        .agg(
            F.sum("count").alias("downloads"),
            F.sum(repeat_count).alias("repeats"),
            measures.sum_bytes("repeated_bytes"),
        )
        .filter(F.col("repeats") > 0)
    )


def _with_request_intervals(records: DataFrame, *key_cols: str) -> DataFrame:
    """Return request counts with ``pause``, the seconds since the host's last matching request."""
    partition_keys = ["host", *key_cols]

    def with_previous_time(host_records: DataFrame, is_hot: bool) -> DataFrame:
        requests = visits.page_requests(host_records).select(*partition_keys, "second")
        df, order = visits.prepare_time_ordering(requests, is_hot, partition_keys)
        return ordering.aggregate_before(df, order, F.max, previous=F.col("second"))

    lagged = skew.transform_with_hot_key_isolation(records, "host", with_previous_time)
    return lagged.withColumn("pause", F.col("second") - F.col("previous"))


@job
def periodic_pollers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find monitors and feed readers whose periodic polling inflates endpoint request counts."""
    return detect_polling_hosts(tables.records(spark, data_dir), **options)


@job
def repeated_downloads(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sum the bytes resent to the same host within an hour to identify caching opportunities."""
    return count_repeat_downloads(tables.records(spark, data_dir), **options)
