"""Batch consecutive log lines into messages, and unpack messages back into lines."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import fields
from logweir.operators import ordering, parsing

# Wire format: lines per message, line delimiter and end-of-file marker.
LINES_PER_MESSAGE = 1000
DELIMITER = " || "
END_MARKER_KEY = b"Stop"
END_MARKER_VALUE = b"Bye...."

_SLICE_BITS = 21


def file_order() -> ordering.OrderSpec:
    """Return the spec that orders each file's lines by byte offset, in 2 MiB slices."""
    return ordering.OrderSpec(
        keys=["file_id"],
        by=["byte_offset"],
        slice_no=F.shiftright("byte_offset", _SLICE_BITS),
    )


def strip_lines(lines: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from ``line``."""
    return lines.withColumn("line", fields.strip(F.col("line")))


def frame_lines(lines: DataFrame, frame_size: int = LINES_PER_MESSAGE) -> DataFrame:
    """Build :func:`frames` from unordered ``file_id``, ``byte_offset`` and ``line`` rows.

    Lines are shuffled once into file slices, where they are numbered and grouped. Only lines in
    frames that cross a slice boundary are shuffled again.
    """
    counted = ordering.aggregate_before_in_slices(
        lines, file_order(), F.sum, line_no=F.lit(1)
    )
    slice_window = Window.partitionBy(ordering.SLICE_COLUMN, "file_id")
    line_no = F.col("line_no")
    min_line_no = F.min(line_no).over(slice_window)
    max_line_no = F.max(line_no).over(slice_window)
    fits_in_slice = (line_no - line_no % frame_size).between(
        min_line_no, max_line_no - frame_size + 1
    )
    numbered_lines = counted.withColumn("line_no", F.zeroifnull(line_no)).withColumn(
        "inside", fits_in_slice
    )
    local_frames = frames(
        numbered_lines.filter("inside"), frame_size, ordering.SLICE_COLUMN
    )
    return local_frames.unionByName(
        frames(numbered_lines.filter("NOT inside"), frame_size)
    )


def frames(
    numbered_lines: DataFrame, frame_size: int, *partition_cols: str
) -> DataFrame:
    """Strip lines and batch them by ``line_no`` into ``file_id``, ``message_no`` and ``lines`` rows.

    Every frame except a file's last has ``frame_size`` lines. ``partition_cols`` are columns that
    are constant within each frame and by which the input is already partitioned.
    """
    message_no = F.floor(F.col("line_no") / frame_size).alias("message_no")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    grouped = strip_lines(numbered_lines).groupBy(
        message_no, "file_id", *partition_cols
    )
    return grouped.agg(sorted_lines.alias("lines")).select(
        "file_id", "message_no", "lines"
    )


def data_messages(frames_df: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Serialise :func:`frames` as UTF-8 messages with null keys. The delimiter is not escaped."""
    return frames_df.select(
        "file_id",
        "message_no",
        F.size("lines").cast("bigint").alias("line_count"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.array_join("lines", _validate_delimiter(delimiter))
        .cast("binary")
        .alias("msg_value"),
    )


def end_markers(files: DataFrame, frame_size: int = LINES_PER_MESSAGE) -> DataFrame:
    """Build an end marker per ``file_id``, using its ``lines`` count to number it after the data."""
    return files.select(
        "file_id",
        F.ceil(F.col("lines") / frame_size).alias("message_no"),
        F.lit(0).cast("bigint").alias("line_count"),
        F.lit(END_MARKER_KEY).alias("msg_key"),
        F.lit(END_MARKER_VALUE).alias("msg_value"),
    )


def is_end_marker() -> Column:
    """Return whether a message is an end-of-file marker."""
    return F.col("msg_key").eqNullSafe(F.lit(END_MARKER_KEY))


def decode(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def split(text: Column, delimiter: str = DELIMITER) -> Column:
    """Split text on a literal delimiter, keeping empty strings."""
    return F.split(text, re.escape(_validate_delimiter(delimiter)))


def unpack(messages: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Explode ``msg_value`` into one row per ``line``, with its ``piece_no``. Nulls yield no rows."""
    lines = split(decode(F.col("msg_value")), delimiter)
    return messages.select("*", F.posexplode(lines).alias("piece_no", "line")).drop(
        "msg_value"
    )


def unpack_records(messages: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Unpack a batch or streaming DataFrame of messages and parse the lines into records."""
    return parsing.to_records(unpack(messages, delimiter))


def _validate_delimiter(delimiter: str) -> str:
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    return delimiter
