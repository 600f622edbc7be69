"""Recover requests in Common or Combined Log Format, whose dates the standard parser rejects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, fields
from logweir.operators import parsing
from logweir.sources import tables

# Host, identity, user, time, request, status and size. Combined adds referrer and user agent.
COMMON_LOG_PATTERN = (
    r"^\S+ \S+ \S+ \[\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\] "
    r'"\S+ \S+ \S+" \d{3} (?:\d+|-)(?: "[^"]*" "[^"]*")?\z'
)

_MAX_UTC_OFFSET_SECONDS = 18 * clock.HOUR


def parse_common_log(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the parsed record columns (in UTC), ``referrer`` and ``user_agent``.

    Lines in any other format, or with an invalid timestamp or UTC offset, are dropped.
    """
    # A matching line has ten tokens, optionally followed by the quoted referrer and user agent.
    tokens = F.col("words")
    quoted_fields = F.split(F.get(tokens, 10), '"')
    matched = (
        lines.withColumn("line", parsing.evaluate_once(fields.strip(F.col("line"))))
        .filter(F.col("line").rlike(COMMON_LOG_PATTERN))
        .withColumn("words", parsing.evaluate_once(F.split("line", " ", 11)))
        .withColumn("stamp", F.substr(F.concat_ws(" ", tokens[3], tokens[4]), F.lit(2)))
    )
    return parsing.with_non_null_column(
        matched, "time", _parse_utc_time(F.col("stamp"))
    ).select(
        *[name for name in lines.columns if name != "line"],
        tokens[0].alias("host"),
        F.col("time").cast("string").alias("log_time"),
        F.substr(tokens[5], F.lit(2)).alias("http_method"),
        tokens[6].alias("endpoint"),
        F.left(tokens[7], F.length(tokens[7]) - 1).alias("protocol"),
        tokens[8].cast("int").alias("status"),
        F.nullif(tokens[9], F.lit("-")).try_cast("bigint").alias("content_size"),
        clock.weekday(F.col("time").cast("date")).alias("day_of_week"),
        F.get(quoted_fields, 1).alias("referrer"),
        F.get(quoted_fields, 3).alias("user_agent"),
    )


def _parse_utc_time(raw_time: Column) -> Column:
    """Convert text laid out as ``07/Jan/2024:10:15:00 +0100``; null if any part is impossible."""
    month = F.array_position(F.lit(list(clock.MONTHS)), raw_time.substr(4, 3)).cast(
        "string"
    )
    date = F.concat_ws(
        "-", raw_time.substr(8, 4), F.lpad(month, 2, "0"), raw_time.substr(1, 2)
    )
    local_time = F.concat_ws(" ", date, raw_time.substr(13, 8)).try_cast(
        "timestamp_ntz"
    )
    hours = raw_time.substr(23, 2).cast("int")
    minutes = raw_time.substr(25, 2).cast("int")
    abs_offset = hours * clock.HOUR + minutes * clock.MINUTE
    offset = F.when(raw_time.substr(22, 1) == "-", -abs_offset).otherwise(abs_offset)
    is_valid = (minutes < 60) & (abs_offset <= _MAX_UTC_OFFSET_SECONDS)
    return F.when(is_valid, local_time - offset.cast("interval second"))


@job
def recover_common_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the requests that servers logged in Common or Combined Log Format."""
    return parse_common_log(tables.lines(spark, data_dir))
