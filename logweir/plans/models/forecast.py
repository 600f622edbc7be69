"""Hourly load forecasting from weekly and daily seasonality.

An hour's forecast is the median daily total for its weekday times the trimmed mean of that hour's
share of daily traffic. Both statistics are robust to outliers, so past spikes and outages do not
distort the forecast.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock
from logweir.operators.timeline import HOURS_PER_DAY, build_hourly_series
from logweir.sources import tables

# Fraction of days trimmed from each tail when averaging an hour's share of daily traffic.
_TRIM_FRACTION = 0.1


def predict_hours(history: DataFrame, target_hours: DataFrame) -> DataFrame:
    """Add the ``predicted`` request count to rows with an ``hour_no``.

    ``history`` has ``hour_no`` and ``requests`` for complete days. Days with no requests are
    treated as missing data and excluded from training.
    """
    day_window = Window.partitionBy("day")
    active_history = (
        _with_calendar_columns(history)
        .withColumn("day_total", F.sum("requests").over(day_window))
        .filter(F.col("day_total") > 0)
    )
    weekday_levels = active_history.groupBy("weekday").agg(
        F.median("day_total").alias("level")
    )
    share_percentile = F.percent_rank().over(
        Window.partitionBy("hour").orderBy("share", "day")
    )
    is_inlier = F.col("place").between(_TRIM_FRACTION, 1 - _TRIM_FRACTION)
    hourly_shares = (
        active_history.withColumn("share", F.col("requests") / F.col("day_total"))
        .withColumn("place", share_percentile)
        .groupBy("hour")
        .agg(
            F.coalesce(F.avg(F.when(is_inlier, F.col("share"))), F.avg("share")).alias(
                "share"
            ),
            F.median("day_total").alias("any_day_level"),
        )
    )
    predicted = F.zeroifnull(F.coalesce("level", "any_day_level") * F.col("share"))
    return (
        _with_calendar_columns(target_hours)
        .join(F.broadcast(weekday_levels), "weekday", "left")
        .join(F.broadcast(hourly_shares), "hour", "left")
        .select(*target_hours.columns, predicted.alias("predicted"))
    )


def backtest(records: DataFrame, days: int = 7) -> DataFrame:
    """Forecast the last ``days`` dates from earlier dates; return no rows if there are none.

    Each hour includes its ``actual`` requests and a naive ``baseline``, the mean of training hours.
    """
    series = build_hourly_series(records)
    holdout_start = series.hours.stop - days * HOURS_PER_DAY
    is_held_out = (F.col("hour_no") >= holdout_start) & F.lit(
        holdout_start > series.hours.start
    )
    history = series.counts.filter(~is_held_out)
    return predict_hours(history, series.counts.filter(is_held_out)).select(
        clock.from_epoch_seconds(F.col("hour_no") * clock.HOUR).alias("hour_start"),
        F.col("requests").alias("actual"),
        history.agg(F.avg("requests")).scalar().alias("baseline"),
        "predicted",
    )


def _with_calendar_columns(df: DataFrame) -> DataFrame:
    day = F.floor(F.col("hour_no") / HOURS_PER_DAY)
    return df.withColumns(
        {
            "day": day,
            "weekday": F.pmod(day, 7),
            "hour": F.pmod("hour_no", HOURS_PER_DAY),
        }
    )


@job
def forecast_hourly_requests(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Fit daily and weekly seasonality, and forecast the last week's hourly load."""
    return backtest(tables.records(spark, data_dir), **options)
