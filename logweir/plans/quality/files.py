"""Diagnostics for raw log files: parse quality, framing round trips and out-of-order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, fields, measures
from logweir.operators import framing, ordering, parsing
from logweir.scratch import materialize
from logweir.sources import tables

# Delimiters compared by the framing round-trip check.
DELIMITERS = {"pipes": framing.DELIMITER, "newline": "\n"}


def summarize_parse_quality(lines: DataFrame) -> DataFrame:
    """Count the lines that parse as records, and the records missing each field, per file."""
    line = F.col("line")
    stripped = framing.strip_lines(lines).withColumn("is_blank", line == "")
    is_record = F.col("day_of_week").isNotNull()
    field_checks = {
        "no_host": ~measures.has_host(),
        "no_request": ~measures.has_endpoint(),
        "no_status": F.col("status").isNull(),
        "no_size": ~F.col("has_size"),
    }
    # Check the raw line: a size that overflows its column parses to null but is not missing.
    with_size_flag = stripped.withColumn("has_size", line.rlike(fields.SIZE_PATTERN))
    return (
        parsing.parse_fields(with_size_flag)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_blank").alias("blank_lines"),
            F.count_if(is_record).alias("records"),
            (F.count_if(is_record) / F.count("*")).alias("record_share"),
            *[
                F.count_if(is_record & is_missing).alias(name)
                for name, is_missing in field_checks.items()
            ],
        )
    )


def check_framing_round_trip(
    lines: DataFrame, frame_size: int = framing.LINES_PER_MESSAGE
) -> DataFrame:
    """Check whether packing and unpacking returns the original lines, per file and delimiter.

    Delimiters are not escaped, so a line that contains one is split when unpacked.
    """
    results = F.array(
        *[_round_trip_result(name, delimiter) for name, delimiter in DELIMITERS.items()]
    )
    return (
        framing.frame_lines(lines, frame_size)
        .select("file_id", F.size("lines").alias("lines_in"), results.alias("trials"))
        .select("file_id", "lines_in", F.inline_outer("trials"))
        .groupBy("file_id", "delimiter_name")
        .agg(
            F.count("*").alias("frames"),
            *measures.sum_columns("lines_in", "lines_out"),
            F.count_if("is_damaged").alias("damaged_frames"),
            F.max("frame_bytes").cast("bigint").alias("max_frame_bytes"),
        )
    )


def _round_trip_result(delimiter_name: str, delimiter: str) -> Column:
    packed = F.concat_ws(delimiter, "lines")
    unpacked = framing.split(packed, delimiter)
    return F.struct(
        F.lit(delimiter_name).alias("delimiter_name"),
        F.size(unpacked).alias("lines_out"),
        (unpacked != F.col("lines")).alias("is_damaged"),
        F.octet_length(packed).alias("frame_bytes"),
    )


def find_out_of_order_lines(lines: DataFrame) -> DataFrame:
    """Return records that appear after a later timestamp in their file, with the lag in seconds."""
    epoch_seconds = clock.to_epoch_seconds(fields.extract_timestamp(F.col("line")))
    # The running maximum scans its input twice, so materialize the timestamps without the raw text.
    timestamps = materialize(
        parsing.with_non_null_column(lines, "second", epoch_seconds).drop("line")
    )
    return (
        ordering.aggregate_before(
            timestamps, framing.file_order(), F.max, latest=F.col("second")
        )
        .filter(F.col("second") < F.col("latest"))
        .select(
            "file_id",
            "byte_offset",
            clock.from_epoch_seconds(F.col("second")).cast("string").alias("log_time"),
            (F.col("latest") - F.col("second")).alias("seconds_behind"),
        )
    )


@job
def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields of every raw line, keeping malformed lines for inspection."""
    return parsing.parse_fields(framing.strip_lines(tables.lines(spark, data_dir)))


@job
def parse_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parse quality per log file, to identify servers with a misconfigured log format."""
    return summarize_parse_quality(tables.lines(spark, data_dir))


@job
def framing_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file packs and unpacks losslessly, and report its maximum message size."""
    return check_framing_round_trip(tables.lines(spark, data_dir))


@job
def out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines with out-of-order timestamps, which indicate buffered writes or clock resets."""
    return find_out_of_order_lines(tables.lines(spark, data_dir))
