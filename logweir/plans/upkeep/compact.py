"""Compaction of small files from short trigger intervals into larger files partitioned by date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from logweir import schemas, scratch, session
from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import parsing
from logweir.sources import landed, tables
from logweir.storage import Location

TARGET_FILE_BYTES = 128 * 1024 * 1024
DATED_RECORDS_SCHEMA = StructType(
    [*schemas.RECORDS_SCHEMA, StructField("log_date", DateType())]
)

# Approximate ratio of a record's shuffle size to its size in Parquet.
_SHUFFLE_BYTES_PER_FILE_BYTE = 3


def compact(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Rewrite a landed table partitioned by ``log_date`` and summarise the rewritten partitions.

    Uses dynamic partition overwrite, so ``dates`` can refresh individual days and reruns are
    idempotent. Rows without a valid timestamp go to the null partition. Large partitions are split
    across tasks, one per output file. The source table is not modified.
    """
    source = Location(spark, source_path)
    target = Location(spark, target_path)
    if source.contains(target) or target.contains(source):
        raise ValueError("the compacted table must lie apart from its source")
    date_filter = F.lit(True) if dates is None else F.col("log_date").isin(list(dates))
    records = (
        landed.read_external_table(spark, source_path)
        .select("*", parsing.log_date())
        .filter(date_filter)
    )
    if dates is not None:
        records = records.filter(clock.starts_with_any_date(F.col("log_time"), dates))
    expected_count = records.count()
    _write_by_date(records, target_path, target_file_bytes)

    compacted = landed.read(spark, target_path, DATED_RECORDS_SCHEMA).filter(
        date_filter
    )
    summary = scratch.Snapshot(
        _summarise(compacted), rows=F.zeroifnull(F.sum("records"))
    )
    if summary.measured["rows"] != expected_count:
        raise landed.RowCountMismatch(
            f"{source_path} has {expected_count} rows but {target_path} has {summary.measured['rows']}"
        )
    return summary.frame


def _write_by_date(records: DataFrame, path: str, target_file_bytes: int) -> None:
    partition_bytes = str(target_file_bytes * _SHUFFLE_BYTES_PER_FILE_BYTE)
    aqe_conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
    }
    with session.settings(records.sparkSession, aqe_conf):
        writer = records.hint("rebalance", "log_date").write.partitionBy("log_date")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            path
        )


def _summarise(records: DataFrame) -> DataFrame:
    aggregations = F.count("*").alias("records"), measures.total_bytes()
    return (
        parsing.with_time_range(records, ["log_date"], *aggregations)
        .groupBy("log_date")
        .agg(
            *measures.sum_columns("records"),
            measures.sum_bytes(),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


@job
def compact_landed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed table into fewer files partitioned by date and summarise each partition."""
    source_path = tables.path(data_dir, "log_records")
    return compact(spark, source_path, scratch.new_scratch_path(spark, "compacted"))
