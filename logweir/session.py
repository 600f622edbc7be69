"""SparkSession setup: defaults tuned for log jobs, and temporary config overrides.

Every job produces the same results on a caller-configured session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Logs compress about 10x and are expensive to parse, so Spark's minimum split size of 4 MiB would
# leave most cores idle on a small table or micro-batch.
SMALL_SPLITS_CONF = {"spark.sql.files.openCostInBytes": "256k"}

# For steps with materialized results: delete shuffle files eagerly instead of waiting for GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def start(
    app_name: str = "logweir", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session for log jobs. The master and its resources come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        # Capturing the Python call site of every column expression triples plan construction time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(config or {}))
        .getOrCreate()
    )
    defaults = dict(SMALL_SPLITS_CONF)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not already set in the session config."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per input partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime config overrides, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
