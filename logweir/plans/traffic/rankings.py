"""Rankings of endpoints and hosts by traffic volume and week-over-week change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import ordering, parsing
from logweir.scratch import Snapshot, materialize
from logweir.sources import tables


def rank_weekly_changes(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top endpoints by week-over-week request increase (``up``) and decrease (``down``).

    Weeks start on Sunday. A week is reported only if both it and the previous week have requests.
    """
    week = F.col("week_start")
    weekly_counts = Snapshot(
        parsing.with_date(records)
        .groupBy(clock.week_start(F.col("log_date")).alias("week_start"), "endpoint")
        .count(),
        weeks=F.collect_set(F.unix_date(week)),
    )
    week_starts = set(weekly_counts.measured["weeks"])
    delta = F.col("requests") - F.col("previous_requests")
    changes = (
        weekly_counts.frame.withColumn("age", F.explode(F.lit([0, 7])))
        .withColumn("week_start", F.date_add(week, "age"))
        .filter(
            F.unix_date(week).isin(
                [day for day in week_starts if day - 7 in week_starts]
            )
        )
        .groupBy("week_start", "endpoint")
        .agg(
            *[
                F.sum(F.when(F.col("age") == age, F.col("count")).otherwise(0)).alias(
                    name
                )
                for name, age in (("requests", 0), ("previous_requests", 7))
            ]
        )
        .filter(delta != 0)
        .withColumns(
            {"delta": delta, "direction": F.when(delta > 0, "up").otherwise("down")}
        )
    )
    group_keys = ["week_start", "direction"]
    top_changes = ordering.top_per_group(
        changes, group_keys, [F.abs("delta").desc(), "endpoint"], limit
    )
    return top_changes.select(
        *group_keys, "rank", "endpoint", "requests", "previous_requests", "delta"
    )


def compute_byte_concentration(records: DataFrame) -> DataFrame:
    """Rank all endpoints by bytes served and compute their cumulative share of total bytes.

    An endpoint whose byte total overflows a bigint ranks first and is excluded from the shares.
    """
    totals = records.groupBy("endpoint").agg(
        measures.requests(), measures.total_bytes()
    )
    sort_cols = [F.desc_nulls_first("total_bytes"), "endpoint"]
    partitioned, order = ordering.slice_by_range(totals, [], sort_cols)
    decimal_bytes = F.col("total_bytes").cast("decimal(28)")
    grand_total = partitioned.agg(F.sum(decimal_bytes).cast("double")).scalar()
    prefix_sums = ordering.aggregate_before(
        partitioned, order, F.sum, ahead=F.lit(1), bytes_ahead=decimal_bytes
    )
    cumulative_bytes = (F.zeroifnull("bytes_ahead") + decimal_bytes).cast("double")
    return prefix_sums.select(
        "endpoint",
        "requests",
        "total_bytes",
        (F.zeroifnull("ahead") + 1).alias("rank"),
        F.try_divide(cumulative_bytes, grand_total).alias("cumulative_share"),
    )


def get_top_hosts_by_bytes(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return each date's top known hosts by bytes, with their share of all known hosts' bytes."""
    host_totals = materialize(
        parsing.with_date(records.filter(measures.has_host()))
        .groupBy("log_date", "host")
        .agg(measures.requests(), measures.total_bytes())
    )
    daily_totals = host_totals.groupBy("log_date").agg(
        measures.sum_bytes().alias("date_bytes")
    )
    sort_cols = [F.desc_nulls_first("total_bytes"), "host"]
    top_hosts = ordering.top_per_group(host_totals, ["log_date"], sort_cols, limit)
    share = F.try_divide("total_bytes", "date_bytes").alias("byte_share")
    return top_hosts.join(daily_totals, "log_date").select(
        "log_date", "rank", "host", "requests", "total_bytes", share
    )


@job
def weekly_endpoint_movers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find each week's top ten endpoints by request increase and top ten by request decrease."""
    return rank_weekly_changes(tables.records(spark, data_dir), **options)


@job
def endpoint_traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all endpoints by bytes served to show how concentrated bandwidth usage is."""
    return compute_byte_concentration(tables.records(spark, data_dir))


@job
def top_hosts_by_bytes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List each day's top ten hosts by bytes downloaded and their share of the daily total."""
    return get_top_hosts_by_bytes(tables.records(spark, data_dir), **options)
