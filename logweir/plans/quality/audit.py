"""Data quality audit of a landed table, to run before relying on its reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import parsing
from logweir.sources import tables


def get_quality_checks() -> dict[str, Column]:
    """Return the failure condition of each check by name, for records with a ``log_date``."""
    status = F.col("status")
    return {
        "wrong_weekday": F.col("day_of_week") != clock.weekday(F.col("log_date")),
        "no_host": ~measures.has_host(),
        "no_request": ~measures.has_endpoint(),
        "no_status": status.isNull(),
        "unknown_status": ~status.between(100, 599),
        "unsized_success": (status == 200) & F.col("content_size").isNull(),
    }


def count_quality_issues(records: DataFrame) -> DataFrame:
    """Return failure counts for :func:`get_quality_checks` and the share of valid records per date.

    A spike in a count suggests a log format change. Records without a valid timestamp are grouped
    under a null date and always count as invalid.
    """
    checks = get_quality_checks()
    is_invalid = F.greatest(F.col("log_date").isNull(), *checks.values())
    return (
        records.select("*", parsing.log_date())
        .groupBy("log_date")
        .agg(
            F.count("*").alias("records"),
            *[F.count_if(condition).alias(name) for name, condition in checks.items()],
            measures.share(~is_invalid).alias("sound_share"),
        )
    )


@job
def audit_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete and inconsistent records per date, to show when data quality degraded."""
    return count_quality_issues(tables.records(spark, data_dir))
