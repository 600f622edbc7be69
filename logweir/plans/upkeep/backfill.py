"""Backfill of a landed table from the original log files after an interrupted ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import scratch
from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import framing, parsing, skew
from logweir.schemas import RECORD_COLUMNS
from logweir.scratch import Snapshot
from logweir.sources import landed, tables

_COUNT_COLUMNS = ("rows_before", "rows_offered", "rows_added", "rows_after")


def create_writable_copy(records: DataFrame, table_path: str) -> None:
    """Write records to a new Parquet table that, unlike a streaming sink, accepts batch appends."""
    records.write.parquet(table_path)


def backfill(
    lines: DataFrame, table_path: str, delimiter: str = framing.DELIMITER
) -> DataFrame:
    """Append the records in ``lines`` that are missing from a table and return row counts per date.

    Records have no primary key and duplicates are real requests, so source and target are compared
    as multisets: a record that appears f times in the files and t times in the table is appended
    max(f - t, 0) times. This makes the backfill idempotent. The table may be plain or compacted.
    Raises ``RowCountMismatch`` if a date's row count does not grow by exactly the number appended.
    """
    spark = lines.sparkSession
    existing = landed.read_external_table(spark, table_path)
    appender = landed.RecordAppender(spark, table_path)
    counts_before = scratch.materialize(_count_rows_by_date(existing, "rows_before"))
    log_time = F.col("log_time")
    incoming = Snapshot(
        _simulate_ingestion(lines, delimiter),
        days=F.collect_set(F.substring_index(log_time, " ", 1)),
    )
    existing_for_dates = existing.filter(
        clock.starts_with_any_date(log_time, incoming.measured["days"])
    )
    diff = scratch.materialize(_diff_records(incoming.frame, existing_for_dates))
    incoming.discard()

    appender.append(skew.repeat_rows(diff.drop("rows_offered"), "rows_added"))

    counts_after = _count_rows_by_date(landed.read(spark, table_path), "rows_after")
    reconciliation = Snapshot(
        diff.select(parsing.log_date(), "rows_offered", "rows_added")
        .unionByName(counts_before, allowMissingColumns=True)
        .unionByName(counts_after, allowMissingColumns=True)
        .groupBy("log_date")
        .agg(*measures.sum_columns(*_COUNT_COLUMNS))
        .fillna(0, _COUNT_COLUMNS),
        wrong=F.count_if(
            F.col("rows_after") != F.col("rows_before") + F.col("rows_added")
        ),
    )
    if mismatch_count := reconciliation.measured["wrong"]:
        raise landed.RowCountMismatch(
            f"{mismatch_count} dates of {table_path} do not add up after backfill"
        )
    return reconciliation.frame


def _simulate_ingestion(lines: DataFrame, delimiter: str) -> DataFrame:
    """Parse lines into the records that ingesting them through a topic would produce."""
    split_lines = F.explode(framing.split(F.col("line"), delimiter))
    return parsing.to_records(
        framing.strip_lines(lines).select(split_lines.alias("line"))
    )


def _diff_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each distinct incoming record with its count and the number of copies to append."""
    combined = incoming.withColumn("sign", F.lit(1)).unionByName(
        existing.withColumn("sign", F.lit(-1))
    )
    return (
        combined.groupBy(*RECORD_COLUMNS)
        .agg(
            F.count_if(F.col("sign") > 0).alias("rows_offered"),
            F.greatest(F.sum("sign"), F.lit(0)).alias("rows_added"),
        )
        .filter(F.col("rows_offered") > 0)
    )


def _count_rows_by_date(records: DataFrame, count_col: str) -> DataFrame:
    return records.groupBy(parsing.log_date()).agg(F.count("*").alias(count_col))


@job
def backfill_missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log files into a copy of the landed table, appending only missing records."""
    table_path = scratch.new_scratch_path(spark, "backfilled")
    create_writable_copy(tables.records(spark, data_dir), table_path)
    return backfill(tables.lines(spark, data_dir), table_path)
