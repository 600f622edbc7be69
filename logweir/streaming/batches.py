"""Helpers to parse and cache a micro-batch once for ingestion jobs that write two tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators import framing, parsing
from logweir.schemas import MESSAGE_POSITION_COLUMNS, RECORD_COLUMNS


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lost partitions are reread from the topic."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def parse_message_lines(
    messages: DataFrame, delimiter: str = framing.DELIMITER
) -> DataFrame:
    """Return one row per line with its topic position and its parsed fields or ``rejected`` text.

    A message with a null value produces a single row with a null ``piece_no``.
    """
    line_array = framing.split(framing.decode(F.col("msg_value")), delimiter)
    lines_df = messages.select(
        *MESSAGE_POSITION_COLUMNS,
        framing.is_end_marker().alias("is_end_marker"),
        F.posexplode_outer(line_array).alias("piece_no", "line"),
    )
    parsed_df = parsing.parse_fields(lines_df.withColumn("rejected", F.col("line")))
    return parsed_df.withColumn("rejected", F.when(~is_record(), F.col("rejected")))


def is_record() -> Column:
    """Return whether a row from :func:`parse_message_lines` is a valid record."""
    return F.col("day_of_week").isNotNull()


def records(parsed_df: DataFrame) -> DataFrame:
    """Select the valid records from the output of :func:`parse_message_lines`."""
    return parsed_df.filter(is_record()).select(*RECORD_COLUMNS)
