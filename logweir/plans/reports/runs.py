"""Report on all runs in a save directory, reading current and legacy table layouts in place."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions import measures
from logweir.operators import parsing
from logweir.sources import landed
from logweir.storage import Location
from logweir.streaming.runs import RunFolder

# Subdirectory that holds the landed table in legacy runs.
_LEGACY_TABLE_DIR = "parquet"


def list_landed_tables(spark: SparkSession, save_dir: str) -> list[tuple[str, str]]:
    """Return ``(run_id, path)`` per landed table, skipping runs without one, such as trackers."""
    root = Location(spark, save_dir)
    runs = [
        RunFolder(save_dir, name)
        for name in root.names()
        if not (root / name).is_file()
    ]
    candidates = [
        (run.run_id, path)
        for run in runs
        for path in (run.records, run.path(_LEGACY_TABLE_DIR))
    ]
    return [
        (run_id, path) for run_id, path in candidates if Location(spark, path).exists()
    ]


def report_on_runs(spark: SparkSession, save_dir: str) -> DataFrame:
    """Return requests, 404s, bytes and the latest timestamp per run, date and HTTP method.

    Raises an error if a table matches neither the current nor the legacy layout, or if ``save_dir``
    contains no landed tables.
    """
    run_tables = [
        landed.read_external_table(spark, path, check_every_file=True).withColumn(
            "run_id", F.lit(run_id)
        )
        for run_id, path in list_landed_tables(spark, save_dir)
    ]
    if not run_tables:
        raise FileNotFoundError(f"no run under {save_dir} has a landed table")
    group_keys = ["run_id", "log_date", "http_method"]
    return (
        parsing.with_time_range(
            reduce(DataFrame.unionByName, run_tables).select("*", parsing.log_date()),
            group_keys,
            measures.requests(),
            measures.not_found(),
            measures.total_bytes(),
        )
        .groupBy(*group_keys)
        .agg(
            *measures.sum_columns("requests", "not_found"),
            measures.sum_bytes(),
            F.max("last_time").alias("last_time"),
        )
    )
