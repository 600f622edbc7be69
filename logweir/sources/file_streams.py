"""Shared helpers for file-based streaming sources."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from logweir.storage import Location

# By default, Spark's file source ignores files more than a week older than the newest file.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Commit a large backlog in bounded micro-batches so that a failure does not lose hours of work.
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}


def create_stream_reader(
    spark: SparkSession, options: Mapping[str, str]
) -> DataStreamReader:
    """Create a stream reader with no file age limit and bounded micro-batches.

    ``options`` override these defaults.
    """
    has_file_limit = any(name.lower() == "maxfilespertrigger" for name in options)
    defaults = (
        _UNLIMITED_FILE_AGE_OPTIONS
        if has_file_limit
        else _UNLIMITED_FILE_AGE_OPTIONS | _BATCH_LIMIT_OPTIONS
    )
    return spark.readStream.options(**defaults).options(**options)


def pattern(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, as the source only accepts directories and globs."""
    if not Location(spark, path).is_file():
        return path
    directory, separator, file_name = path.rpartition("/")
    escaped_name = re.sub(r"[,{}\[\]*?]", r"\\\g<0>", file_name)
    return f"{directory}{separator}{{{escaped_name}}}"
