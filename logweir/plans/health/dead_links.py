"""404 analysis: failing endpoints, when they broke, source pages and redirect suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures, urls
from logweir.operators import edits, ordering, parsing, skew, visits
from logweir.scratch import materialize
from logweir.sources import tables


def rank_not_found_endpoints(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top endpoints by 404 count per weekday, with their share of its 404s."""
    counts = materialize(
        records.filter(measures.is_not_found())
        .groupBy("day_of_week", "endpoint")
        .agg(F.count("*").alias("count"), measures.hosts())
    )
    ranked = ordering.top_per_group(
        counts, ["day_of_week"], [F.desc("count"), "endpoint"], limit
    )
    totals = counts.groupBy("day_of_week").agg(F.sum("count").alias("weekday_count"))
    share = (F.col("count") / F.col("weekday_count")).alias("weekday_share")
    return ranked.join(totals, "day_of_week").select(
        "day_of_week", "rank", "endpoint", "count", "hosts", share
    )


def find_broken_endpoints(records: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return endpoints with at least ``min_failures`` 404s after their last 2xx or 304 response."""
    second = F.col("second")
    is_success = F.col("status").between(200, 299) | (F.col("status") == 304)
    requests = parsing.with_epoch_seconds(records.filter(measures.has_endpoint()))
    candidates = (
        requests.groupBy("endpoint")
        .agg(
            F.max(F.when(is_success, second)).alias("last_success"),
            F.max(F.when(measures.is_not_found(), second)).alias("last_failure"),
            measures.not_found(),
        )
        .filter(F.col("last_failure") > F.col("last_success"))
        .filter(F.col("not_found") >= min_failures)
    )
    failures = (
        requests.filter(measures.is_not_found())
        .groupBy("endpoint", "host", "second")
        .count()
    )
    return (
        skew.SaltedLookup(candidates, "endpoint", size="not_found")
        .attach(failures)
        .filter(second > F.col("last_success"))
        .groupBy("endpoint")
        .agg(
            clock.from_epoch_seconds(F.max("last_success")).alias("last_success"),
            clock.from_epoch_seconds(F.min(second)).alias("first_failure"),
            clock.from_epoch_seconds(F.max(second)).alias("last_failure"),
            F.sum("count").alias("failures"),
            measures.hosts(),
        )
        .filter(F.col("failures") >= min_failures)
    )


def count_not_found_by_source_page(
    records: DataFrame, within_seconds: int = visits.SESSION_GAP_SECONDS
) -> DataFrame:
    """Count 404s by source page: the host's latest 200 response within ``within_seconds``.

    The page must be from an earlier second, and ties go to the smallest endpoint. It is
    forward-filled over each host's requests, which avoids joining 404s to pages.
    """
    recency_key = F.struct((-F.col("second")).alias("minus_second"), "endpoint")
    page = F.when(~measures.is_not_found(), recency_key)

    def with_source_page(host_records: DataFrame, is_hot: bool) -> DataFrame:
        requests = visits.page_requests(host_records).select(
            "host", "second", "status", "endpoint"
        )
        not_found_first = [F.desc("status"), "endpoint"]
        df, order_spec = visits.prepare_time_ordering(
            requests, is_hot, within_second=not_found_first
        )
        return ordering.aggregate_before(df, order_spec, F.min, page=page)

    ok_or_not_found_records = records.filter(
        F.col("status").isin(200, measures.NOT_FOUND)
    )
    return (
        skew.transform_with_hot_key_isolation(
            ok_or_not_found_records, "host", with_source_page
        )
        .filter(measures.is_not_found())
        .filter(F.col("second") + F.col("page.minus_second") <= within_seconds)
        .groupBy(
            F.col("page.endpoint").alias("source_endpoint"),
            F.col("endpoint").alias("missing_endpoint"),
        )
        .agg(F.sum("count").alias("not_found"), measures.hosts())
    )


def suggest_redirects(records: DataFrame) -> DataFrame:
    """Match each path with 404s and no 2xx response to the most served path at edit distance 1."""
    path_stats = (
        records.groupBy(urls.path(F.col("endpoint")).alias("text"))
        .agg(
            F.count_if(F.col("status").between(200, 299)).alias("weight"),
            measures.not_found(),
        )
        .withColumn("is_target", F.col("weight") > 0)
        .filter((F.col("text") != "") & (F.col("is_target") | (F.col("not_found") > 0)))
    )
    materialized_stats = materialize(path_stats)
    missing_paths = materialized_stats.filter(~F.col("is_target")).select(
        "text", "not_found"
    )
    return (
        edits.best_match_one_edit_away(materialized_stats.drop("not_found"))
        .join(missing_paths, "text")
        .select(
            F.col("text").alias("missing_path"),
            "not_found",
            "candidates",
            F.col("match").alias("suggested_path"),
            F.col("weight").alias("suggested_successes"),
        )
    )


@job
def top_not_found_endpoints(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the ten endpoints that cause the most 404s on each weekday."""
    return rank_not_found_endpoints(tables.records(spark, data_dir), **options)


@job
def newly_broken_endpoints(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find previously working endpoints with repeated 404s since their last success."""
    return find_broken_endpoints(tables.records(spark, data_dir), **options)


@job
def not_found_source_pages(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Locate dead links by attributing each 404 to the previous page loaded by the same host."""
    return count_not_found_by_source_page(tables.records(spark, data_dir), **options)


@job
def not_found_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest redirects from paths that always fail to working paths at edit distance 1."""
    return suggest_redirects(tables.records(spark, data_dir))
