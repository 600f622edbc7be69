"""Weekly cohort retention of hosts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import parsing
from logweir.sources import tables


def compute_weekly_retention(records: DataFrame) -> DataFrame:
    """Group hosts into cohorts by first-seen week and compute weekly active hosts and retention.

    Weeks start on Sunday. Both window functions run over partitions with one row per week.
    """
    week = clock.week_start(F.col("log_date")).alias("week")
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    return (
        parsing.with_date(records.filter(measures.has_host()))
        .select("host", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("host")))
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_hosts"))
        .withColumn(
            "cohort_hosts",
            F.max("active_hosts").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_hosts") / F.col("cohort_hosts"))
    )


@job
def weekly_host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many hosts in each weekly cohort return in later weeks."""
    return compute_weekly_retention(tables.records(spark, data_dir))
