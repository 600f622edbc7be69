"""Site navigation analysis. The log has no referrer, so transitions are inferred from timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import measures
from logweir.operators import itemsets, pagerank, parsing, shortest_paths, skew, visits
from logweir.scratch import materialize
from logweir.sources import tables


def transitions(records: DataFrame) -> DataFrame:
    """Return each transition's count, distinct hosts and probability given its source endpoint."""
    counts = materialize(
        skew.transform_with_hot_key_isolation(
            records, "host", _count_transitions_per_host
        )
        .groupBy("from_endpoint", "to_endpoint")
        .agg(F.sum("count").alias("transitions"), F.count("*").alias("hosts"))
    )
    outgoing_totals = counts.groupBy("from_endpoint").agg(
        F.sum("transitions").alias("leaving"), F.count("*").alias("targets")
    )
    probability = (F.col("transitions") / F.col("leaving")).alias("probability")
    with_totals = skew.SaltedLookup(
        outgoing_totals, "from_endpoint", size="targets"
    ).attach(counts)
    return with_totals.select(*counts.columns, probability)


def compute_endpoint_pagerank(
    records: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each endpoint's PageRank ``score``, with edges weighted by transition count."""
    scores = pagerank.pagerank(_build_edges(records), iterations, damping)
    return scores.withColumnRenamed("node", "endpoint")


def compute_click_depths(records: DataFrame, start: str = "/") -> DataFrame:
    """Compute each endpoint's shortest-path depth from ``start`` and its ``parent`` on that path."""
    tree = shortest_paths.shortest_path_tree(
        _build_edges(records).drop("weight"), start
    )
    return tree.select(
        F.col("node").alias("endpoint"), F.col("depth").cast("int"), "parent"
    )


def find_frequent_endpoint_sets(
    records: DataFrame, min_baskets: int = 5, min_support: float = 0.005
) -> DataFrame:
    """Find frequent endpoint pairs and triples, using one basket per host and date."""
    valid_records = records.filter(measures.has_host() & measures.has_endpoint())
    basket_items = parsing.with_date(valid_records).select(
        "log_date", "host", F.col("endpoint").alias("item")
    )
    return itemsets.find_frequent_itemsets(
        basket_items, min_baskets, min_support
    ).select(
        *[
            F.get("items", index).alias(f"endpoint_{suffix}")
            for index, suffix in enumerate("abc")
        ],
        "baskets",
        "support",
    )


def _count_transitions_per_host(records: DataFrame, is_hot: bool) -> DataFrame:
    """Count each host's transitions while its rows are still co-located, to avoid a shuffle."""
    return (
        visits.steps_of(records, is_hot)
        .groupBy("host", "from_endpoint", "to_endpoint")
        .count()
    )


def _build_edges(records: DataFrame) -> DataFrame:
    counts = visits.steps(records).groupBy("from_endpoint", "to_endpoint").count()
    return counts.toDF("source", "target", "weight")


@job
def endpoint_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the navigation graph by counting direct transitions between endpoints."""
    return transitions(tables.records(spark, data_dir))


@job
def endpoint_pagerank(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score endpoints by their PageRank in the navigation graph."""
    return compute_endpoint_pagerank(tables.records(spark, data_dir), **options)


@job
def click_depth_from_home(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each endpoint's click depth from the home page to identify hard-to-reach content."""
    return compute_click_depths(tables.records(spark, data_dir), **options)


@job
def frequent_endpoint_sets(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Mine pairs and triples of endpoints requested on the same day, for prefetching."""
    return find_frequent_endpoint_sets(tables.records(spark, data_dir), **options)
