"""Batch load archived log files directly into a landed table, bypassing the topic."""

from pyspark.sql import DataFrame, SparkSession

from logweir import scratch
from logweir.catalog import job
from logweir.operators import framing, parsing
from logweir.sources import landed, tables
from logweir.sources.log_files import open_logs


def load(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Parse text files, or a table of lines, into a new landed table, and return that table.

    Lines without a valid timestamp are dropped. Raises if the input is missing or the table exists.
    """
    lines = framing.strip_lines(open_logs(input_path).lines(spark))
    parsing.to_records(lines).write.parquet(table_path)
    return landed.read(spark, table_path)


@job
def load_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log files into a landed table, and return that table."""
    return load(
        spark,
        tables.path(data_dir, "log_lines"),
        scratch.new_scratch_path(spark, "records"),
    )
