"""Availability against a service level objective (SLO), counting server errors as failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import measures
from logweir.operators import parsing, timeline
from logweir.sources import tables


def compute_error_budget(
    records: DataFrame, objective: float = 0.99, days: int = 28
) -> DataFrame:
    """Compute daily availability and error budget consumption against ``objective``.

    ``burn_rate`` is the daily error rate divided by the allowed error rate. ``budget_used`` is the
    same ratio over a trailing window of ``days`` days. A value above 1 means the SLO is breached.
    """
    if not 0 < objective < 1:
        raise ValueError("the objective must lie between 0 and 1")
    daily_counts = (
        parsing.with_date(records)
        .groupBy("log_date")
        .agg(measures.requests(), measures.server_errors())
    )
    error_rate = F.col("server_errors") / F.col("requests")
    allowed_error_rate = 1 - objective
    budget_used = F.sum("server_errors") / F.sum("requests") / allowed_error_rate
    daily_metrics = daily_counts.withColumns(
        {"availability": 1 - error_rate, "burn_rate": error_rate / allowed_error_rate}
    )
    return timeline.with_trailing_aggregates(
        daily_metrics, days, budget_used.alias("budget_used")
    )


@job
def daily_error_budget(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Track daily availability against a 99% SLO, and 28-day error budget consumption."""
    return compute_error_budget(tables.records(spark, data_dir), **options)
