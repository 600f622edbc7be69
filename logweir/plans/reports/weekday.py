"""The standard reports: total row count, top endpoint per weekday and 404 count per weekday.

Records are grouped by the stored ``day_of_week`` across all weeks and are not deduplicated.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import scratch, storage
from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import ordering
from logweir.sources import tables
from logweir.sources.csv_report import write_weekday_csv

log = logging.getLogger(__name__)

TOP_ENDPOINT_CSV = "top_endpoint_by_weekday.csv"
NOT_FOUND_CSV = "not_found_by_weekday.csv"


def row_count(records: DataFrame) -> DataFrame:
    """Return the record count as a single-row DataFrame."""
    return records.agg(F.count("*").alias("row_count"))


def count_endpoint_requests(records: DataFrame) -> DataFrame:
    """Return the request ``count`` per weekday and endpoint, including the empty endpoint ``''``."""
    return records.groupBy("day_of_week", "endpoint").count()


def get_top_endpoints(records: DataFrame, limit: int = 1) -> DataFrame:
    """Return the most requested endpoints for each weekday, in a single pass over the table.

    Ties are broken by endpoint in ascending order. ``position`` runs from 1 for Sunday to 7 for
    Saturday. Weekdays without requests are omitted.
    """
    counts = count_endpoint_requests(records.filter(_is_weekday()))
    top_endpoints = ordering.top_per_group(
        counts, ["day_of_week"], [F.desc("count"), "endpoint"], limit
    )
    position = clock.weekday_number(F.col("day_of_week")).alias("position")
    return top_endpoints.select(position, "day_of_week", "endpoint", "count")


def count_status_responses(
    records: DataFrame, status: int = measures.NOT_FOUND
) -> DataFrame:
    """Count responses with the given status per weekday, omitting weekdays that have none."""
    return records.filter(F.col("status") == status).groupBy("day_of_week").count()


def summarize_by_weekday(records: DataFrame) -> DataFrame:
    """Return ``requests``, ``not_found`` and the top ``endpoint`` with its ``count`` per weekday."""
    return (
        records.groupBy("day_of_week", "endpoint")
        .agg(measures.requests(), measures.not_found())
        .groupBy("day_of_week")
        .agg(
            *measures.sum_columns("requests", "not_found"),
            measures.arg_max("endpoint", by="requests").alias("endpoint"),
            F.max("requests").alias("count"),
        )
    )


def save_top_endpoints(records: DataFrame, output_dir: str) -> DataFrame:
    """Write the :func:`get_top_endpoints` report to ``output_dir`` as CSV and return it."""
    report = scratch.checkpoint(get_top_endpoints(records))
    write_weekday_csv(
        report.drop("position"), storage.join(output_dir, TOP_ENDPOINT_CSV)
    )
    return report


def save_not_found(
    records: DataFrame, output_dir: str, status: int = measures.NOT_FOUND
) -> DataFrame:
    """Write the :func:`count_status_responses` report to ``output_dir`` as CSV and return it."""
    report = scratch.checkpoint(count_status_responses(records, status))
    write_weekday_csv(report, storage.join(output_dir, NOT_FOUND_CSV))
    return report


def save_reports(records: DataFrame, output_dir: str) -> DataFrame:
    """Log the row count, write both weekday CSV files, and return the union of all three reports.

    The ``report`` column is ``row_count``, ``top_endpoint`` or ``not_found``. All three are
    computed in a single pass over the records.
    """
    total_rows = F.zeroifnull(F.sum("requests"))
    summary = scratch.Snapshot(summarize_by_weekday(records), rows=total_rows)
    log.info("the landed table has %d rows", summary.measured["rows"])

    total = summary.frame.agg(
        F.lit("all").alias("day_of_week"), total_rows.alias("count")
    )
    top_endpoints = summary.frame.filter(_is_weekday()).select(
        "day_of_week", "endpoint", "count"
    )
    not_found = summary.frame.filter(F.col("not_found") > 0).select(
        "day_of_week", F.col("not_found").alias("count")
    )
    write_weekday_csv(top_endpoints, storage.join(output_dir, TOP_ENDPOINT_CSV))
    write_weekday_csv(not_found, storage.join(output_dir, NOT_FOUND_CSV))
    log.info("saved the weekday reports in %s", output_dir)
    return (
        _with_report_name("top_endpoint", top_endpoints)
        .unionByName(
            _with_report_name("not_found", not_found), allowMissingColumns=True
        )
        .unionByName(_with_report_name("row_count", total), allowMissingColumns=True)
    )


def sort_reports(reports: DataFrame) -> DataFrame:
    """Sort the result of :func:`save_reports` by report, then by weekday starting with Sunday."""
    return reports.orderBy("report", clock.weekday_number(F.col("day_of_week")))


def _is_weekday() -> Column:
    return F.col("day_of_week").isin(*clock.WEEKDAYS)


def _with_report_name(name: str, report: DataFrame) -> DataFrame:
    return report.select(F.lit(name).alias("report"), "*")


@job
def landed_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the landed table."""
    return row_count(tables.records(spark, data_dir))


@job
def top_endpoint_by_weekday(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each weekday's most requested endpoint, and save the report as CSV."""
    output_dir = output_dir or scratch.new_scratch_path(spark, "reports")
    return save_top_endpoints(tables.records(spark, data_dir), output_dir)


@job
def not_found_by_weekday(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    status: int = measures.NOT_FOUND,
) -> DataFrame:
    """Count each weekday's 404 responses, and save the report as CSV."""
    output_dir = output_dir or scratch.new_scratch_path(spark, "reports")
    return save_not_found(tables.records(spark, data_dir), output_dir, status)
