"""Sessionization: group each host's requests into sessions separated by an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import skew, visits
from logweir.scratch import materialize
from logweir.sources import tables


def sessions(
    records: DataFrame, gap_seconds: int = visits.SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each host session's time range and its request, endpoint, 404 and byte counts."""

    def sessionize(host_records: DataFrame, is_hot_key: bool) -> DataFrame:
        strategy = _sessionize_by_slot if is_hot_key else _sessionize_by_window
        return strategy(visits.get_host_requests(host_records), gap_seconds)

    return skew.transform_with_hot_key_isolation(records, "host", sessionize)


def _sessionize_by_window(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize with a single shuffle that sends all of a host's requests to one task."""
    return (
        visits.assign_session_numbers(
            requests, gap_seconds, start="second", end="second"
        )
        .groupBy("host", "session_no")
        .agg(
            clock.from_epoch_seconds(F.min("second")).alias("start_time"),
            clock.from_epoch_seconds(F.max("second")).alias("end_time"),
            measures.requests(),
            F.count_distinct("endpoint").alias("endpoints"),
            measures.not_found(),
            measures.total_bytes(),
        )
    )


def _sessionize_by_slot(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize pre-aggregated time slots to limit skew, then join the session numbers back."""
    metrics = measures.requests(), measures.not_found(), measures.total_bytes()
    endpoint_stats = materialize(
        visits.aggregate_slot_spans(requests, gap_seconds, *metrics, by=["endpoint"])
    )
    spans = endpoint_stats.groupBy("slot", "host").agg(
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
    )
    slot_sessions = visits.assign_session_numbers(spans, gap_seconds).select(
        "slot", "host", "session_no"
    )
    return (
        endpoint_stats.join(slot_sessions, ["slot", "host"])
        .groupBy("host", "session_no")
        .agg(
            clock.from_epoch_seconds(F.min("first_second")).alias("start_time"),
            clock.from_epoch_seconds(F.max("last_second")).alias("end_time"),
            *measures.sum_columns("requests"),
            F.count_distinct("endpoint").alias("endpoints"),
            *measures.sum_columns("not_found"),
            measures.sum_bytes(),
        )
    )


def entries_and_exits(
    records: DataFrame, gap_seconds: int = visits.SESSION_GAP_SECONDS
) -> DataFrame:
    """Count session entries, exits and bounces (single-endpoint sessions) per endpoint."""

    def find_session_bounds(host_records: DataFrame, is_hot_key: bool) -> DataFrame:
        strategy = (
            _find_session_bounds_by_slot
            if is_hot_key
            else _find_session_bounds_by_window
        )
        return strategy(visits.page_requests(host_records), gap_seconds)

    return (
        skew.transform_with_hot_key_isolation(records, "host", find_session_bounds)
        .groupBy("endpoint")
        .agg(
            F.count_if("is_entry").alias("entries"),
            F.count_if("is_exit").alias("exits"),
            F.count_if(F.col("is_exit") & F.col("is_bounce")).alias("bounces"),
        )
        .withColumn("bounce_rate", F.try_divide("bounces", "entries"))
    )


def _find_session_bounds_by_window(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Find each session's first and last request using lag and lead over a per-host window."""
    window = Window.partitionBy("host").orderBy("second", "endpoint")
    second = F.col("second")
    is_entry = F.coalesce(
        second - F.lag(second).over(window) > gap_seconds, F.lit(True)
    )
    is_exit = F.coalesce(
        F.lead(second).over(window) - second > gap_seconds, F.lit(True)
    )
    endpoint_changed = F.col("endpoint") != F.lag("endpoint").over(window)
    still_at_entry = F.last(
        F.when(is_entry, True).when(endpoint_changed, False), ignorenulls=True
    )
    return requests.select(
        "endpoint",
        is_entry.alias("is_entry"),
        is_exit.alias("is_exit"),
        still_at_entry.over(window.rowsBetween(Window.unboundedPreceding, 0)).alias(
            "is_bounce"
        ),
    ).filter("is_entry OR is_exit")


def _find_session_bounds_by_slot(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Find each session's first and last request from per-slot min/max values to limit skew."""
    sort_key = F.struct("second", "endpoint")
    endpoint = F.col("endpoint")
    agg_inputs = {
        "entry": sort_key,
        "exit": sort_key,
        "smallest": endpoint,
        "largest": endpoint,
    }
    min_max_aggs = [
        *[F.min(name).alias(name) for name in ("entry", "smallest")],
        *[F.max(name).alias(name) for name in ("exit", "largest")],
    ]
    spans = visits.aggregate_slot_spans(
        requests.withColumns(agg_inputs), gap_seconds, *min_max_aggs
    )
    bounds = F.posexplode(F.array("entry.endpoint", "exit.endpoint")).alias(
        "end_no", "endpoint"
    )
    return (
        visits.merge_spans(spans, gap_seconds, *min_max_aggs)
        .select("*", bounds)
        .selectExpr(
            "endpoint",
            "end_no = 0 AS is_entry",
            "end_no = 1 AS is_exit",
            "smallest = largest AS is_bounce",
        )
    )


def compute_daily_peak_concurrency(
    records: DataFrame, gap_seconds: int = visits.SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each date's session count, peak concurrent sessions and earliest peak time.

    Sessions are split at midnight and aggregated to a net change in open sessions per second, so
    each date's running total covers at most 86,401 rows regardless of the number of sessions.
    """
    start = F.col("first_second")
    end = F.col("last_second")
    midnight = F.col("day") * clock.DAY
    days = F.sequence(
        clock.period_index(start, clock.DAY), clock.period_index(end, clock.DAY)
    )
    open_time = F.greatest(start, midnight)
    close_time = F.least(end + 1, midnight + clock.DAY)
    events = F.stack(F.lit(2), open_time, F.lit(1), close_time, F.lit(-1)).alias(
        "second", "change"
    )
    spans = visits.aggregate_slot_spans(visits.get_host_requests(records), gap_seconds)
    return (
        visits.merge_spans(spans, gap_seconds)
        .withColumn("day", F.explode(days))
        .select(clock.to_date(midnight).alias("log_date"), events)
        .groupBy("log_date", "second")
        .agg(
            *measures.sum_columns("change"),
            F.count_if(F.col("change") > 0).alias("sessions"),
        )
        .withColumn(
            "open",
            F.sum("change").over(Window.partitionBy("log_date").orderBy("second")),
        )
        .groupBy("log_date")
        .agg(
            *measures.sum_columns("sessions"),
            F.max("open").alias("peak_sessions"),
            clock.from_epoch_seconds(measures.arg_max("second", by="open")).alias(
                "peak_time"
            ),
        )
    )


@job
def host_sessions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group each host's requests into sessions that end after 30 minutes of inactivity."""
    return sessions(tables.records(spark, data_dir), **options)


@job
def entry_exit_endpoints(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report session entries, exits, bounces and bounce rate per endpoint."""
    return entries_and_exits(tables.records(spark, data_dir), **options)


@job
def peak_concurrent_sessions(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report each day's peak number of concurrent sessions, for capacity planning."""
    return compute_daily_peak_concurrency(tables.records(spark, data_dir), **options)
