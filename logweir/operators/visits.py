"""Sessionization and endpoint transitions, with skew handling for high-traffic hosts.

Functions that take ``is_hot`` are intended for use with
:func:`logweir.operators.skew.transform_with_hot_key_isolation`. Both paths return the same rows:
regular hosts need a single shuffle, while hot hosts are partitioned into time slices.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import clock, measures
from logweir.operators import ordering, parsing, skew
from logweir.scratch import Snapshot

# Inactivity timeout: a session ends once its host has been idle for longer than this.
SESSION_GAP_SECONDS = 30 * clock.MINUTE

_SLICE_SECONDS = 5 * clock.MINUTE


def get_host_requests(records: DataFrame) -> DataFrame:
    """Return records with a known host and a valid timestamp, adding epoch time as ``second``."""
    return parsing.with_epoch_seconds(records.filter(measures.has_host()))


def page_requests(records: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_host_requests` that also have a known endpoint."""
    return get_host_requests(records.filter(measures.has_endpoint()))


def prepare_time_ordering(
    requests: DataFrame,
    is_hot: bool,
    keys: Sequence[str] = ("host",),
    within_second: Sequence[Column | str] = (),
) -> tuple[DataFrame, ordering.OrderSpec]:
    """Return the requests with a ``count`` column, and an ``OrderSpec`` that sorts them by time.

    Hot hosts are partitioned into five-minute slices. If a burst or a stuck clock skews a slice,
    they are range-partitioned on sampled boundaries instead, which costs an extra shuffle. In both
    cases the number of tasks scales with the row count.
    """
    df = skew.collapse_hot_key_duplicates(requests, is_hot)
    order_by = ["second", *within_second]
    if not is_hot:
        return df, ordering.OrderSpec(keys, order_by, slice_no=None)
    # Materialize to avoid rescanning the full log, as these rows are read up to three more times.
    snapshot = Snapshot(df, rows=F.count("*"))
    df = snapshot.frame
    slice_no = clock.period_index(F.col("second"), _SLICE_SECONDS)
    num_tasks = skew.task_count(df.sparkSession, snapshot.measured["rows"])
    if skew.is_lopsided(df, slice_no):
        return ordering.slice_by_range(df, keys, order_by, num_tasks)
    return df, ordering.OrderSpec(keys, order_by, slice_no, tasks=num_tasks)


def slot(gap_seconds: int) -> Column:
    """Return a time bucket too short to contain a session gap, so its requests can be merged."""
    return clock.period_index(F.col("second"), gap_seconds + 1).alias("slot")


def aggregate_slot_spans(
    requests: DataFrame, gap_seconds: int, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate requests by host, slot and ``by``, with ``first_second`` and ``last_second``."""
    return requests.groupBy(slot(gap_seconds), "host", *by).agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        *aggregates,
    )


def assign_session_numbers(
    spans: DataFrame,
    gap_seconds: int,
    start: str = "first_second",
    end: str = "last_second",
) -> DataFrame:
    """Add a 1-based ``session_no`` per host to activity spans, which may overlap.

    All rows for a host are shuffled to one task, so pre-aggregate potentially hot hosts with
    :func:`aggregate_slot_spans`. The row count is then bounded by the time range rather than by
    traffic: 48 per day with the default gap.
    """
    host_window = Window.partitionBy("host").orderBy(start)
    active_until = F.max(end).over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_break", F.col(start) - active_until > gap_seconds)
        .withColumn("session_no", F.count_if("_break").over(host_window) + 1)
        .drop("_break")
    )


def merge_spans(spans: DataFrame, gap_seconds: int, *aggregates: Column) -> DataFrame:
    """Merge spans into one row per ``host`` and ``session_no``."""
    return (
        assign_session_numbers(spans, gap_seconds)
        .groupBy("host", "session_no")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            *aggregates,
        )
    )


def steps(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per direct transition by a ``host`` between two different endpoints.

    Requests in the same second are ordered by endpoint. ``second`` is the time of the request to
    ``to_endpoint``.
    """
    return skew.transform_with_hot_key_isolation(
        records, "host", partial(steps_of, gap_seconds=gap_seconds)
    )


def steps_of(
    records: DataFrame, is_hot: bool, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute :func:`steps` for records containing only hot hosts or only regular hosts."""
    requests = page_requests(records).select("host", "second", "endpoint")
    df, order_spec = prepare_time_ordering(requests, is_hot, within_second=["endpoint"])
    return (
        ordering.aggregate_before(
            df, order_spec, F.max, previous=F.struct("second", "endpoint")
        )
        .filter(F.col("second") - F.col("previous.second") <= gap_seconds)
        .filter(F.col("endpoint") != F.col("previous.endpoint"))
        .select(
            "host",
            "second",
            F.col("previous.endpoint").alias("from_endpoint"),
            F.col("endpoint").alias("to_endpoint"),
        )
    )
