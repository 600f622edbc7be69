"""Tables in a data directory. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from logweir import schemas, storage
from logweir.sources import landed
from logweir.sources.log_files import LineTable
from logweir.sources.topics import FolderTopic


def path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return storage.join(data_dir, f"{table_name}.parquet")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``log_lines``: raw log files, one row per line."""
    return LineTable(path(data_dir, "log_lines")).lines(spark)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic messages in ``log_messages`` as a batch DataFrame."""
    return spark.read.schema(schemas.MESSAGES_SCHEMA).parquet(
        path(data_dir, "log_messages")
    )


def topic(data_dir: str) -> FolderTopic:
    """Return ``log_messages`` as a topic that a streaming job can subscribe to."""
    return FolderTopic(path(data_dir, "log_messages"))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed ``log_records`` table (current or legacy schema), one row per request."""
    return landed.read_external_table(spark, path(data_dir, "log_records"))


def host_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``host_labels``: labels indicating whether each host is a robot."""
    return spark.read.schema(schemas.HOST_LABELS_SCHEMA).parquet(
        path(data_dir, "host_labels")
    )
