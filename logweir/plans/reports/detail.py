"""Drill-downs for the weekday reports: full rankings, single weekdays and hourly profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import ordering, timeline
from logweir.plans.reports import weekday
from logweir.sources import tables


def rank_endpoints(records: DataFrame) -> DataFrame:
    """Return the request ``count`` and 1-based ``rank`` of every endpoint within each weekday."""
    counts = weekday.count_endpoint_requests(records)
    return ordering.with_rank(counts, ["day_of_week"], [F.desc("count"), "endpoint"])


def get_busiest_endpoints(
    records: DataFrame, day: str = "Sun", limit: int = 10
) -> DataFrame:
    """Return the top endpoints for one weekday, sorted by descending request count."""
    counts = weekday.count_endpoint_requests(
        records.filter(F.col("day_of_week") == day)
    )
    return counts.orderBy(F.desc("count"), "endpoint").limit(limit)


def filter_by_weekday_and_status(
    records: DataFrame, day: str = "Sun", status: int = measures.NOT_FOUND
) -> DataFrame:
    """Return the records that match the given weekday and status."""
    return records.filter((F.col("day_of_week") == day) & (F.col("status") == status))


def build_hourly_profile(records: DataFrame) -> DataFrame:
    """Return requests, 404s and top endpoint for each of the week's 168 hours, even empty ones."""
    hour_of_week = F.pmod("hour_no", timeline.HOURS_PER_WEEK)
    hourly_stats = (
        timeline.with_hour_no(records)
        .groupBy(hour_of_week.alias("hour_no"), "endpoint")
        .agg(measures.requests(), measures.not_found())
        .groupBy("hour_no")
        .agg(
            measures.arg_max("endpoint", by="requests").alias("top_endpoint"),
            *measures.sum_columns("requests", "not_found"),
        )
    )
    all_hours = records.sparkSession.range(
        timeline.HOURS_PER_WEEK, numPartitions=1
    ).toDF("hour_no")
    return all_hours.join(F.broadcast(hourly_stats), "hour_no", "left").select(
        clock.weekday(clock.to_date(F.col("hour_no") * clock.HOUR)).alias(
            "day_of_week"
        ),
        F.pmod("hour_no", timeline.HOURS_PER_DAY).cast("int").alias("hour_of_day"),
        F.zeroifnull("requests").alias("requests"),
        F.zeroifnull("not_found").alias("not_found"),
        (F.col("not_found") / F.col("requests")).alias("not_found_share"),
        "top_endpoint",
    )


@job
def endpoint_counts_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all endpoints within each weekday by request count."""
    return rank_endpoints(tables.records(spark, data_dir))


@job
def top_endpoints_of_one_weekday(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """List one weekday's most requested endpoints for comparison (default: Sunday's top ten)."""
    return get_busiest_endpoints(tables.records(spark, data_dir), **options)


@job
def extract_weekday_status_records(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Extract the records for one weekday and status (default: Sunday's 404s)."""
    return filter_by_weekday_and_status(tables.records(spark, data_dir), **options)


@job
def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the request count, 404 count and top endpoint for each weekday and hour."""
    return build_hourly_profile(tables.records(spark, data_dir))
