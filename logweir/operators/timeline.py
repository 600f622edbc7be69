"""Calendar-based time series that account for hours and days with no requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock, measures
from logweir.operators import parsing
from logweir.scratch import Snapshot

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


@dataclass(frozen=True)
class HourlyRequestSeries:
    """Hourly request counts.

    ``counts`` has ``hour_no`` (hours since the epoch) and ``requests`` for each hour in ``hours``.
    """

    hours: range
    counts: DataFrame


def with_hour_no(records: DataFrame) -> DataFrame:
    """Keep records with a valid ``log_time`` and add ``hour_no``, in hours since the epoch."""
    hour_no = clock.period_index(F.col("second"), clock.HOUR)
    return parsing.with_epoch_seconds(records).withColumn("hour_no", hour_no)


def build_hourly_series(records: DataFrame) -> HourlyRequestSeries:
    """Count requests for every hour from the first date through the last, filling gaps with 0."""
    hourly_counts = Snapshot(
        with_hour_no(records).groupBy("hour_no").agg(measures.requests()),
        first=F.min("hour_no"),
        last=F.max("hour_no"),
    )
    first = hourly_counts.measured["first"]
    last = hourly_counts.measured["last"]
    if first is None:
        hours = range(0)
    else:
        hours = range(
            first - first % HOURS_PER_DAY, last - last % HOURS_PER_DAY + HOURS_PER_DAY
        )
    all_hours = records.sparkSession.range(hours.start, hours.stop).toDF("hour_no")
    return HourlyRequestSeries(
        hours, all_hours.join(hourly_counts.frame, "hour_no", "left").fillna(0)
    )


def explode_trailing_days(daily_df: DataFrame, days: int) -> DataFrame:
    """Replicate each row to ``days`` dates starting at its ``log_date``, with its ``age`` in days.

    Grouping the result by ``log_date`` aggregates over a trailing window of calendar days.
    """
    exploded_df = daily_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    return exploded_df.withColumn("log_date", F.date_add("log_date", "age"))


def with_trailing_aggregates(
    daily_df: DataFrame, days: int, *aggregates: Column
) -> DataFrame:
    """Add aggregates over the trailing window of ``days`` dates ending on each ``log_date``.

    ``daily_df`` must have one row per ``log_date``.
    """
    is_current_day = F.col("age") == 0
    current_day_values = [
        F.max(F.when(is_current_day, F.col(name))).alias(name)
        for name in daily_df.columns
        if name != "log_date"
    ]
    return (
        explode_trailing_days(daily_df, days)
        .groupBy("log_date")
        .agg(
            *current_day_values,
            *aggregates,
            F.bool_or(is_current_day).alias("_has_row")
        )
        .filter("_has_row")
        .drop("_has_row")
    )
