"""Single-pass, fixed-memory approximate aggregations and deterministic host sampling.

Each task aggregates its rows into small mergeable sketches. Only the sketches are shuffled,
regardless of the cardinality of hosts, endpoints or response sizes.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import scratch
from logweir.catalog import job
from logweir.functions import measures
from logweir.operators import parsing, timeline
from logweir.sources import tables

# HyperLogLog with 2^15 registers: a standard error of 0.6%, in at most 32 KiB.
HLL_PRECISION = 15

# KLL with k = 4096: a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

AUDIENCE_WINDOW_DAYS = (1, 7, 28)


def estimate_distinct_by_weekday(records: DataFrame) -> DataFrame:
    """Estimate distinct hosts and endpoints per weekday; a null weekday marks the grand total."""
    sketches = records.groupBy("day_of_week").agg(
        measures.requests(),
        _distinct_sketch("host").alias("hosts"),
        _distinct_sketch("endpoint").alias("endpoints"),
    )
    estimates = (
        sketches.withColumn(
            "day_of_week", F.explode(F.array("day_of_week", F.lit(None)))
        )
        .groupBy("day_of_week")
        .agg(
            *measures.sum_columns("requests"),
            _merged_estimate("hosts"),
            _merged_estimate("endpoints"),
        )
    )
    # Add a row of zeros so that empty input still produces a grand total row.
    metric_cols = ("requests", "hosts", "endpoints")
    zero_row = records.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(0).alias(name) for name in metric_cols]
    )
    with_zero_row = estimates.unionByName(zero_row, allowMissingColumns=True)
    return with_zero_row.groupBy("day_of_week").agg(*measures.sum_columns(*metric_cols))


def build_daily_host_sketches(records: DataFrame) -> DataFrame:
    """Return each date's request count and mergeable host ``sketch``, for known hosts only."""
    return (
        parsing.with_date(records.filter(measures.has_host()))
        .groupBy("log_date")
        .agg(measures.requests(), _distinct_sketch("host").alias("sketch"))
    )


def estimate_rolling_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hosts over trailing 1, 7 and 28-day windows using only daily sketches.

    A date may have several rows, so sketches of newly landed records can simply be appended.
    """
    window_totals = (
        timeline.explode_trailing_days(sketches, max(AUDIENCE_WINDOW_DAYS))
        .withColumn("days", F.explode(F.lit(list(AUDIENCE_WINDOW_DAYS))))
        .filter(F.col("age") < F.col("days"))
        .groupBy("log_date", "days")
        .agg(
            *measures.sum_columns("requests"), _merged_estimate("sketch").alias("hosts")
        )
    )

    def get_window_metric(col_name: str, days: int) -> Column:
        return F.max(F.when(F.col("days") == days, F.col(col_name)))

    return (
        window_totals.groupBy("log_date")
        .agg(
            get_window_metric("requests", 1).alias("requests"),
            *[
                get_window_metric("hosts", days).alias(f"hosts_{days}d")
                for days in AUDIENCE_WINDOW_DAYS
            ],
        )
        .filter(F.col("requests").isNotNull())
    )


def find_heavy_hitter_endpoints(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all endpoints with at least ``share`` of a weekday's requests.

    Endpoints with ``share`` / 2 or less are never returned. A frequent-items sketch with m counters
    has an error of at most 3.5 / m of the row count. With 20 / ``share`` counters, the error is
    below ``share`` / 4, so a threshold of 0.75 * ``share`` guarantees both bounds.
    """
    sketch = F.call_function(
        "approx_top_k",
        F.col("endpoint"),
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(20 / share)),
    )
    return (
        records.groupBy("day_of_week")
        .agg(F.count("*").alias("weekday_requests"), sketch.alias("heaviest"))
        .select(
            "day_of_week",
            F.inline("heaviest").alias("endpoint", "estimated_count"),
            "weekday_requests",
        )
        .filter(F.col("estimated_count") >= 0.75 * share * F.col("weekday_requests"))
    )


def estimate_daily_size_quantiles(
    records: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate daily percentiles of non-null response sizes, without interpolation."""
    return (
        parsing.with_date(records.filter(F.col("content_size").isNotNull()))
        .groupBy("log_date")
        .agg(
            F.count("*").alias("responses"),
            F.max("content_size").alias("max_size"),
            F.kll_sketch_agg_bigint("content_size", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .withColumns(
            {
                f"p{percent}": F.kll_sketch_get_quantile_bigint(
                    "sketch", F.lit(percent / 100)
                )
                for percent in percentiles
            }
        )
        .drop("sketch")
    )


def sample_by_host(records: DataFrame, percent: int = 10) -> DataFrame:
    """Return all records for about ``percent`` percent of known hosts, sampled by CRC-32 hash.

    The sample is deterministic, and a larger sample is a superset of every smaller one.
    """
    return records.filter(measures.has_host() & (F.crc32("host") % 100 < percent))


def _distinct_sketch(col_name: str) -> Column:
    return F.hll_sketch_agg(measures.null_if_empty(col_name), HLL_PRECISION)


def _merged_estimate(col_name: str) -> Column:
    # Sketches must be non-null: a task that sees only nulls emits a lower-precision sketch.
    return F.hll_sketch_estimate(F.hll_union_agg(col_name)).alias(col_name)


@job
def approx_distinct_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hosts and endpoints per weekday and for the whole table."""
    return estimate_distinct_by_weekday(tables.records(spark, data_dir))


@job
def approx_rolling_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily host sketches and use them to estimate rolling 1, 7 and 28-day distinct hosts."""
    path = scratch.new_scratch_path(spark, "host-sketches")
    sketches = build_daily_host_sketches(tables.records(spark, data_dir))
    sketches.write.parquet(path)
    return estimate_rolling_audiences(spark.read.schema(sketches.schema).parquet(path))


@job
def approx_heavy_endpoints(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find endpoints with at least 1% of a weekday's requests using a frequent-items sketch."""
    return find_heavy_hitter_endpoints(tables.records(spark, data_dir), **options)


@job
def approx_size_quantiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the median and tail percentiles of response size for each day."""
    return estimate_daily_size_quantiles(tables.records(spark, data_dir), **options)


@job
def sample_hosts_consistently(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Deterministically sample 10% of hosts, keeping all their requests to preserve sessions."""
    return sample_by_host(tables.records(spark, data_dir), **options)
