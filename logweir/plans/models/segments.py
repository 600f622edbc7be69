"""K-means segmentation of hosts by volume, endpoint diversity, 404 rate and active days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import measures
from logweir.operators import parsing
from logweir.scratch import Snapshot
from logweir.sources import tables

_ATTEMPTS = 8


def host_profiles(records: DataFrame) -> DataFrame:
    """Return each known host's request count, distinct endpoint ratio, 404 rate and active days."""
    host_records = parsing.with_date(records.filter(measures.has_host()))
    # Aggregate separately: two distinct counts in one aggregation would expand each row into three.
    activity = host_records.groupBy("host").agg(
        measures.requests(),
        measures.share(measures.is_not_found()).alias("not_found_share"),
        F.count_distinct("log_date").alias("active_days"),
    )
    endpoint_counts = host_records.groupBy("host").agg(
        F.count_distinct("endpoint").alias("endpoints")
    )
    endpoint_ratio = (F.col("endpoints") / F.col("requests")).alias("endpoint_ratio")
    return activity.join(endpoint_counts, "host").select(
        "host", "requests", endpoint_ratio, "not_found_share", "active_days"
    )


def segment_hosts(records: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Return the host profiles with a 0-based ``cluster_no``.

    Counts are log-transformed so that a high-volume gateway does not form its own cluster. All
    features are standardised to give them equal weight.
    """
    features = {
        "volume": F.log("requests"),
        "variety": F.col("endpoint_ratio"),
        "misses": F.col("not_found_share"),
        "loyalty": F.log("active_days"),
    }
    profiles = Snapshot(
        host_profiles(records),
        **{name: _mean_and_stddev(feature) for name, feature in features.items()},
    )
    scaled_features = [
        _standardise(feature, *profiles.measured[name])
        for name, feature in features.items()
    ]
    points = profiles.frame.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    return _fit_clusters(points, segments, seed).drop("features")


def _mean_and_stddev(feature: Column) -> Column:
    # Floating-point error can give a constant feature a tiny stddev, which scaling would amplify.
    stddev = F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)).otherwise(
        0.0
    )
    return F.array(F.avg(feature), stddev)


def _standardise(feature: Column, mean: float, stddev: float) -> Column:
    return (feature - mean) / stddev if stddev else F.lit(0.0)


def _fit_clusters(points: DataFrame, segments: int, seed: int) -> DataFrame:
    """Fit k-means on count-weighted distinct points, retrying with a new seed on empty clusters."""
    distinct_points = Snapshot(points.groupBy("features").count(), points=F.count("*"))
    k = min(segments, distinct_points.measured["points"])
    if k < 2:
        return points.withColumn("cluster_no", F.lit(0))
    # With initSteps below k, initialization can yield fewer than k centroids on a small dataset.
    kmeans = KMeans(
        k=k,
        initSteps=k,
        maxIter=100,
        tol=0.01,
        weightCol="count",
        predictionCol="cluster_no",
    )
    for attempt in range(_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(distinct_points.frame)
        if sum(map(bool, model.summary.clusterSizes)) == k:
            distinct_points.discard()
            return model.transform(points)
    raise RuntimeError(
        f"k-means left a segment empty {_ATTEMPTS} times; try another seed"
    )


@job
def cluster_host_behaviour(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster hosts into four segments by volume, endpoint diversity, 404 rate and active days."""
    return segment_hosts(tables.records(spark, data_dir), **options)
