"""Outage detection: server error incidents and traffic gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import ordering, parsing, skew, visits
from logweir.scratch import materialize
from logweir.sources import tables

SLOT_SECONDS = 5 * clock.MINUTE


def detect_incidents(
    records: DataFrame, min_errors: int = 5, min_share: float = 0.2
) -> DataFrame:
    """Merge adjacent five-minute slots with a high server error count and rate into incidents."""
    slot = F.col("slot")
    errors = F.col("server_errors")
    requests = parsing.with_epoch_seconds(records).withColumn(
        "slot", clock.period_index(F.col("second"), SLOT_SECONDS)
    )
    unhealthy_slots = materialize(
        requests.groupBy("slot")
        .agg(measures.requests(), measures.server_errors())
        .filter((errors >= min_errors) & (errors / F.col("requests") >= min_share))
    )
    # Gaps and islands: slot minus the count of earlier unhealthy slots is constant within a run.
    order_spec = ordering.OrderSpec(
        [], ["slot"], clock.period_index(slot * SLOT_SECONDS, clock.DAY)
    )
    indexed_slots = ordering.aggregate_before(
        unhealthy_slots, order_spec, F.sum, earlier=F.lit(1)
    )
    incident_lookup = skew.SaltedLookup(
        indexed_slots.withColumn("incident", slot - F.zeroifnull("earlier")),
        "slot",
        "server_errors",
    )
    affected_hosts = (
        requests.filter(measures.is_server_error()).select("slot", "host").distinct()
    )
    host_counts = (
        incident_lookup.attach(affected_hosts)
        .groupBy("incident")
        .agg(measures.hosts().alias("hosts_hit"))
    )
    return (
        incident_lookup.frame.groupBy("incident")
        .agg(
            clock.from_epoch_seconds(F.min(slot) * SLOT_SECONDS).alias("start_time"),
            clock.from_epoch_seconds((F.max(slot) + 1) * SLOT_SECONDS).alias(
                "end_time"
            ),
            *measures.sum_columns("requests", "server_errors"),
        )
        .join(host_counts, "incident")
        .drop("incident")
    )


def find_traffic_gaps(records: DataFrame, longer_than_seconds: int = 600) -> DataFrame:
    """Return gaps between consecutive requests that exceed ``longer_than_seconds``."""
    spans = (
        parsing.with_epoch_seconds(records)
        .groupBy(visits.slot(longer_than_seconds))
        .agg(
            F.min("second").alias("first_second"), F.max("second").alias("last_second")
        )
    )
    gap_start = F.col("previous")
    gap_end = F.col("first_second")
    order_spec = ordering.OrderSpec(
        [], [gap_end], clock.period_index(gap_end, clock.DAY)
    )
    return (
        ordering.aggregate_before(
            spans, order_spec, F.max, previous=F.col("last_second")
        )
        .filter(gap_end - gap_start > longer_than_seconds)
        .select(
            clock.from_epoch_seconds(gap_start).alias("gap_start"),
            clock.from_epoch_seconds(gap_end).alias("gap_end"),
            (gap_end - gap_start).alias("gap_seconds"),
        )
    )


@job
def server_error_incidents(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group server error bursts into incidents with a start, an end and an affected host count."""
    return detect_incidents(tables.records(spark, data_dir), **options)


@job
def logging_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find gaps of over ten minutes between requests, indicating outages or lost log data."""
    return find_traffic_gaps(tables.records(spark, data_dir), **options)
