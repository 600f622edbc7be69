"""Detect hosts that scan for nonexistent endpoints, and groups of coordinated hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import skew, visits
from logweir.operators.similar_sets import SetIndex
from logweir.sources import tables


def detect_scanners(
    records: DataFrame, min_endpoints: int = 10, min_share: float = 0.5
) -> DataFrame:
    """Return hosts that meet the thresholds for both distinct 404 endpoints and 404 rate."""
    not_found_endpoint = F.when(measures.is_not_found(), F.col("endpoint"))
    return (
        visits.get_host_requests(records)
        .groupBy("host")
        .agg(
            measures.requests(),
            measures.not_found(),
            F.count_distinct(not_found_endpoint).alias("missing_endpoints"),
            measures.share(measures.is_not_found()).alias("not_found_share"),
            clock.from_epoch_seconds(F.min("second")).alias("first_seen"),
            clock.from_epoch_seconds(F.max("second")).alias("last_seen"),
        )
        .filter(F.col("missing_endpoints") >= min_endpoints)
        .filter(F.col("not_found_share") >= min_share)
    )


def find_similar_hosts(
    records: DataFrame, min_endpoints: int = 20, min_similarity: float = 0.8
) -> DataFrame:
    """Return all host pairs whose endpoint sets have at least the given Jaccard similarity."""
    valid_records = records.filter(measures.has_host() & measures.has_endpoint())
    pairs = _build_endpoint_set_index(
        valid_records, min_endpoints, min_similarity
    ).similar_owners()
    return pairs.toDF("host_a", "host_b", "shared_endpoints", "similarity")


def detect_campaigns(
    records: DataFrame, min_endpoints: int = 10, min_similarity: float = 0.5
) -> DataFrame:
    """Group hosts into campaigns: connected components linked by similar sets of 404 endpoints.

    Each campaign is labelled with its minimum host. An isolated host forms its own campaign.
    """
    probes = records.filter(measures.has_host() & measures.is_not_found())
    index = _build_endpoint_set_index(probes, min_endpoints, min_similarity)
    labels = index.groups()
    campaign_hosts = labels.attach(index.owners.select("set_id", "owner"))
    campaign_endpoints = labels.attach(index.items.select("set_id", "item"))
    campaign_sizes = (
        campaign_hosts.unionByName(campaign_endpoints, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.count("owner").alias("campaign_hosts"),
            F.count_distinct("item").alias("campaign_endpoints"),
        )
    )
    return (
        skew.SaltedLookup(campaign_sizes, "label", size="campaign_hosts")
        .attach(campaign_hosts)
        .select(
            F.col("owner").alias("host"),
            F.col("label").alias("campaign"),
            "campaign_hosts",
            "campaign_endpoints",
        )
    )


def _build_endpoint_set_index(
    records: DataFrame, min_endpoints: int, min_similarity: float
) -> SetIndex:
    host_endpoints = records.select(
        F.col("host").alias("owner"), F.col("endpoint").alias("item")
    )
    return SetIndex(host_endpoints, min_endpoints, min_similarity)


@job
def scanner_hosts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List hosts that probe many nonexistent endpoints and inflate the 404 report."""
    return detect_scanners(tables.records(spark, data_dir), **options)


@job
def similar_host_pairs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find hosts with near-identical endpoint sets, suggesting one client with several addresses."""
    return find_similar_hosts(tables.records(spark, data_dir), **options)


@job
def scanner_campaigns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group hosts that probe overlapping sets of endpoints, so they can be blocked together."""
    return detect_campaigns(tables.records(spark, data_dir), **options)
