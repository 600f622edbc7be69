"""Peak request rate per host over a 60-second sliding window."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import skew, visits
from logweir.sources import tables


def compute_peak_rates(records: DataFrame, limit: int = 60) -> DataFrame:
    """Compute each host's peak request rate and count the requests it made while above ``limit``.

    The rate (``load``) is the host's request count over the trailing 60 seconds, including the
    current second. The window is partitioned by host and day to spread a hot host across tasks.
    """
    # Subtract two running totals: Spark computes those incrementally, but recomputes a sliding
    # frame for each row. With host as the first key, the groupBy can reuse the window's sort.
    window = Window.partitionBy("host", "day").orderBy("second")
    running_total, lagged_total = (
        F.sum("requests").over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -clock.MINUTE)
    )
    over_limit = F.when(F.col("load") > limit, F.col("requests")).otherwise(0)
    return (
        _partition_by_host_and_day(records)
        .withColumn("load", running_total - F.zeroifnull(lagged_total))
        .filter(F.col("day") == clock.period_index(F.col("second"), clock.DAY))
        .groupBy("host")
        .agg(
            *measures.sum_columns("requests"),
            F.max("load").alias("peak_requests"),
            clock.from_epoch_seconds(measures.arg_max("second", by="load")).alias(
                "peak_time"
            ),
            F.sum(over_limit).alias("over_limit_requests"),
        )
    )


def _partition_by_host_and_day(records: DataFrame) -> DataFrame:
    """Return ``second`` and ``requests`` rows in small partitions keyed by ``host`` and ``day``.

    Each day also includes a copy of the requests from the last 59 seconds of the previous day.
    Pre-aggregating per second costs an extra shuffle, so it is only done for hot host-days. This
    caps such a day's own requests at 86,400 rows, regardless of traffic volume.
    """
    date = F.substring("log_time", 1, len("yyyy-MM-dd"))
    keyed = records.filter(measures.has_host()).withColumn(
        "host_day", F.xxhash64("host", date)
    )
    hot_keys, row_count = skew.estimate_hot_keys_and_row_count(keyed, "host_day")
    is_hot = F.col("host_day").isin(hot_keys)
    hot = visits.get_host_requests(keyed.filter(is_hot)).groupBy("host", "second")
    non_hot = visits.get_host_requests(keyed.filter(~is_hot)).select("host", "second")
    requests = hot.agg(measures.requests()).unionByName(
        non_hot.withColumn("requests", F.lit(1))
    )

    second = F.col("second")
    overlap = clock.MINUTE - 1
    first_day, last_day = (
        clock.period_index(end, clock.DAY) for end in (second, second + overlap)
    )
    requests_by_day = requests.withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    num_tasks = skew.task_count(records.sparkSession, row_count)
    return (
        requests_by_day.repartition(num_tasks, "host", "day")
        if num_tasks
        else requests_by_day
    )


@job
def host_peak_request_rate(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find each host's peak request rate over 60 seconds, to set and check rate limits."""
    return compute_peak_rates(tables.records(spark, data_dir), **options)
