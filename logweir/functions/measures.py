"""Predicates and aggregate expressions over log record columns, shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_FOUND = 404


def is_not_found() -> Column:
    """Check whether the status is 404."""
    return F.col("status") == NOT_FOUND


def is_non_404_client_error() -> Column:
    """Check whether the status is 4xx, excluding 404."""
    return F.col("status").between(400, 499) & ~is_not_found()


def is_server_error() -> Column:
    """Check whether the status is 5xx."""
    return F.col("status").between(500, 599)


def has_host() -> Column:
    """Check whether the client host is non-empty."""
    return F.col("host") != ""


def has_endpoint() -> Column:
    """Check whether the endpoint is non-empty."""
    return F.col("endpoint") != ""


def status_class() -> Column:
    """Classify the status as ``1xx`` to ``5xx``, or ``other`` if it is null or out of range."""
    status = F.col("status")
    label = F.concat(F.floor(status / 100).cast("string"), F.lit("xx"))
    return (
        F.when(status.between(100, 599), label).otherwise("other").alias("status_class")
    )


def requests() -> Column:
    """Count requests, one per row."""
    return F.count("*").alias("requests")


def not_found() -> Column:
    """Count 404 responses."""
    return F.count_if(is_not_found()).alias("not_found")


def server_errors() -> Column:
    """Count 5xx responses."""
    return F.count_if(is_server_error()).alias("server_errors")


def total_bytes() -> Column:
    """Sum the bytes served, treating null sizes as 0. Return null on bigint overflow."""
    return F.try_sum(F.zeroifnull("content_size")).alias("total_bytes")


def sum_bytes(col_name: str = "total_bytes") -> Column:
    """Sum byte subtotals. Return null if the sum or any subtotal overflowed a bigint."""
    return F.when(F.count(col_name) == F.count("*"), F.try_sum(col_name)).alias(
        col_name
    )


def hosts() -> Column:
    """Return the exact count of distinct non-empty hosts."""
    return F.count_distinct(null_if_empty("host")).alias("hosts")


def approx_distinct_endpoints() -> Column:
    """Estimate distinct endpoints (~10% error), shuffling one row per group, not per endpoint."""
    return F.least(F.approx_count_distinct("endpoint", rsd=0.1), F.count("*")).alias(
        "endpoints"
    )


def count_distinct_hours(hour: Column) -> Column:
    """Count distinct hours of the day (0 to 23) using an integer bitmask."""
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour)))


def share(condition: Column) -> Column:
    """Return the fraction of rows that satisfy a condition."""
    return F.count_if(condition) / F.count("*")


def null_if_empty(col_name: str) -> Column:
    """Replace the missing-value sentinel ``''`` with null in a string column."""
    return F.nullif(F.col(col_name), F.lit(""))


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each column under its original name, for rolling counts up to a coarser grain."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def arg_max(value_col: str, by: str) -> Column:
    """Return ``value_col`` for the group's maximum ``by``, breaking ties by the smallest value."""
    return F.min(F.struct(-F.col(by), value_col))[value_col]
