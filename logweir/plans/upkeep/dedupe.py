"""Removal of exact duplicates caused by resends and replays from a landed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import scratch
from logweir.catalog import job
from logweir.schemas import RECORD_COLUMNS
from logweir.sources import tables


def dedupe(records: DataFrame, output_path: str) -> DataFrame:
    """Write deduplicated records to a new table and return duplicates with their ``copies`` count."""
    record_counts = scratch.Snapshot(
        records.groupBy(*RECORD_COLUMNS).agg(F.count("*").alias("copies"))
    )
    record_counts.frame.drop("copies").write.parquet(output_path)
    duplicates = scratch.materialize(record_counts.frame.filter(F.col("copies") > 1))
    record_counts.discard()
    return duplicates


@job
def dedupe_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the landed table and list the duplicate records."""
    return dedupe(
        tables.records(spark, data_dir), scratch.new_scratch_path(spark, "cleaned")
    )
