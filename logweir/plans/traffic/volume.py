"""Traffic volume by date, request type and response size."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import measures
from logweir.operators import parsing, timeline
from logweir.scratch import materialize
from logweir.sources import tables

# Size bins are logarithmic: each is 0.1% wide, and 44,000 of them cover every positive bigint.
_BINS_PER_LOG_UNIT = 1000


def daily_summary(records: DataFrame) -> DataFrame:
    """Aggregate daily requests, hosts, endpoints, bytes and errors, with a 7-day moving average.

    Dates without requests have no row, but count as 0 in the average. Hosts and endpoints are
    counted separately, each from its own columns, because two distinct counts in one aggregation
    expand every row into three.
    """
    dated_records = parsing.with_date(records)
    count_cols = ("requests", "not_found", "server_errors")
    daily_totals = (
        dated_records.groupBy("log_date", "host")
        .agg(
            measures.requests(),
            measures.not_found(),
            measures.server_errors(),
            measures.total_bytes(),
        )
        .groupBy("log_date")
        .agg(
            *measures.sum_columns(*count_cols),
            measures.sum_bytes(),
            F.count_if(measures.has_host()).alias("hosts"),
        )
    )
    endpoint_count = F.count_distinct(measures.null_if_empty("endpoint")).alias(
        "endpoints"
    )
    summary = daily_totals.join(
        dated_records.groupBy("log_date").agg(endpoint_count), "log_date"
    ).select(
        "log_date",
        "requests",
        "hosts",
        "endpoints",
        "total_bytes",
        "not_found",
        "server_errors",
    )
    return timeline.with_trailing_aggregates(
        summary, 7, (F.sum("requests") / 7).alias("avg_requests_7d")
    )


def build_status_cube(records: DataFrame) -> DataFrame:
    """Aggregate requests, bytes and hosts by weekday, method and status class; null marks a subtotal.

    Records are pre-aggregated by host so that the cube expands those rows instead of the raw log.
    """
    return (
        records.groupBy("day_of_week", "http_method", measures.status_class(), "host")
        .agg(measures.requests(), measures.total_bytes())
        .cube("day_of_week", "http_method", "status_class")
        .agg(*measures.sum_columns("requests"), measures.sum_bytes(), measures.hosts())
    )


def compute_size_percentiles(
    records: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of non-null response sizes by weekday and status class.

    Spark's built-in ``percentile`` collects a group's distinct values in one task. To avoid that, a
    fine-grained histogram locates the bin of each target rank, and only those bins' sizes are sorted.
    """
    group_keys = ["day_of_week", "status_class"]
    size = F.col("content_size")
    percent_by_name = {
        "min_size": 0,
        **{f"p{percent}": percent for percent in percentiles},
        "max_size": 100,
    }
    size_counts = materialize(
        records.filter(size.isNotNull())
        .groupBy("day_of_week", measures.status_class(), "content_size")
        .count()
        .withColumn("band", F.floor(F.asinh(size) * _BINS_PER_LOG_UNIT))
    )
    group_window = Window.partitionBy(*group_keys)
    bin_window = Window.partitionBy("band", *group_keys)
    target_bins = (
        size_counts.groupBy("band", *group_keys)
        .agg(*measures.sum_columns("count"))
        .withColumn("responses", F.sum("count").over(group_window))
        .withColumn(
            "smaller",
            F.sum("count").over(group_window.orderBy("band")) - F.col("count"),
        )
        .filter(reduce(or_, map(_contains_percentile, percent_by_name.values())))
    )
    offset_in_bin = F.sum("count").over(bin_window.orderBy(size)) - F.col("count")
    return (
        size_counts.join(target_bins.drop("count"), ["band", *group_keys])
        .withColumn("smaller", F.col("smaller") + offset_in_bin)
        .groupBy(*group_keys, "responses")
        .agg(
            *[
                F.max(F.when(_contains_percentile(percent_by_name[name]), size)).alias(
                    name
                )
                for name in percent_by_name
            ]
        )
    )


def _contains_percentile(percent: int) -> Column:
    """Check whether the percentile's rank falls in the range ``(smaller, smaller + count]``."""
    scaled_rank = F.greatest(F.col("responses") * percent, F.lit(1))
    lower_rank = F.col("smaller")
    upper_rank = F.col("smaller") + F.col("count")
    return (lower_rank * 100 < scaled_rank) & (scaled_rank <= upper_rank * 100)


@job
def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily traffic, distinct hosts and errors, with a trailing seven-day average."""
    return daily_summary(tables.records(spark, data_dir))


@job
def status_method_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break traffic down by weekday, method and status class, with every subtotal."""
    return build_status_cube(tables.records(spark, data_dir))


@job
def content_size_percentiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute exact percentiles of response size per weekday and status class."""
    return compute_size_percentiles(tables.records(spark, data_dir), **options)
