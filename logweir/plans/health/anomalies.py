"""Anomaly detection for hourly traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock
from logweir.operators import timeline
from logweir.sources import tables


def detect_anomalous_hours(records: DataFrame, spreads: float = 6) -> DataFrame:
    """Return hours whose request count is an outlier for that weekday and hour.

    An outlier is more than ``spreads`` median absolute deviations (MAD, floored at 1) from the
    median. Using MAD keeps outliers from inflating the threshold. Hours with no requests count as 0.
    """
    hour_of_week_window = Window.partitionBy("hour_of_week")
    abs_deviation = F.abs(F.col("requests") - F.col("usual"))
    direction = F.when(F.col("requests") > F.col("usual"), "spike").otherwise("drop")
    hour_start = clock.from_epoch_seconds(F.col("hour_no") * clock.HOUR).alias(
        "hour_start"
    )
    hourly_counts = timeline.build_hourly_series(records).counts
    return (
        hourly_counts.withColumn(
            "hour_of_week", F.pmod("hour_no", timeline.HOURS_PER_WEEK)
        )
        .withColumn("usual", F.median("requests").over(hour_of_week_window))
        .withColumn("spread", F.median(abs_deviation).over(hour_of_week_window))
        .filter(abs_deviation > spreads * F.greatest("spread", F.lit(1)))
        .select(hour_start, "requests", "usual", "spread", direction.alias("direction"))
    )


@job
def hourly_traffic_anomalies(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Flag hours whose traffic deviates sharply from the median for that weekday and hour."""
    return detect_anomalous_hours(tables.records(spark, data_dir), **options)
