"""Parse log lines into records and derive their time columns.

All functions support both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock, fields
from logweir.schemas import RECORD_COLUMNS

# Matches lines for which splitting on spaces is guaranteed to agree with the per-field extractors.
_WELL_FORMED_LINE_PATTERN = (
    r"^[\w-]+\.[\w.-][\w.-]+ - - \[\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\] "
    r'"[A-Z]+ /[!-~]* HTTP/\d\.\d" \d\d\d (?:\d+|-)\z'
)


def parse_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the eight record columns; ``day_of_week`` is null for invalid times.

    Nearly all lines are well formed and take a fast path of one regex match and one split. The rest
    fall back to seven separate extractors, which are several times slower but equivalent.
    """
    line = F.col("line")
    tokens = F.when(line.rlike(_WELL_FORMED_LINE_PATTERN), F.split(line, " "))
    day_of_week = clock.weekday(fields.cast_log_time(F.col("log_time")).cast("date"))
    other_fields = dict(_fields())
    return (
        lines.withColumn("_words", evaluate_once(tokens))
        .withColumn("log_time", evaluate_once(other_fields.pop("log_time")))
        .withColumn("day_of_week", evaluate_once(day_of_week))
        .withColumns(other_fields)
        .select(*[name for name in lines.columns if name != "line"], *RECORD_COLUMNS)
    )


def to_records(lines: DataFrame) -> DataFrame:
    """Parse lines into the record schema, dropping those without a valid timestamp."""
    return parse_fields(lines.select("line")).filter(F.col("day_of_week").isNotNull())


def with_time(records: DataFrame) -> DataFrame:
    """Keep records with a valid ``log_time`` and add it as the timestamp column ``time``."""
    return with_non_null_column(records, "time", _parse_log_time())


def with_date(records: DataFrame) -> DataFrame:
    """Keep records with a valid ``log_time`` and add its date as ``log_date``."""
    return with_non_null_column(records, "log_date", log_date())


def with_epoch_seconds(records: DataFrame) -> DataFrame:
    """Keep records with a valid ``log_time`` and add it in epoch seconds as ``second``."""
    return with_non_null_column(
        records, "second", clock.to_epoch_seconds(_parse_log_time())
    )


def log_date() -> Column:
    """Return the date of ``log_time``, or null if it is not a valid timestamp."""
    return _parse_log_time().cast("date").alias("log_date")


def with_time_range(
    records: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute partial ``aggregates`` by ``keys``, with ``first_time`` and ``last_time`` strings.

    Min or max over strings forces a sort-based aggregation, so valid times are compared as
    timestamps and each invalid value gets its own row. Callers must aggregate by ``keys`` again.
    """
    time = F.col("_time")
    bound_names = ("first_time", "last_time")
    return (
        records.withColumn("_time", _parse_log_time())
        .groupBy(*keys, F.when(time.isNull(), F.col("log_time")).alias("_unreal"))
        .agg(
            *aggregates, F.min(time).alias("first_time"), F.max(time).alias("last_time")
        )
        .withColumns(
            {
                name: F.coalesce("_unreal", F.col(name).cast("string"))
                for name in bound_names
            }
        )
        .drop("_unreal")
    )


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Set a column to an expensive expression, evaluated once, and drop rows where it is null."""
    return df.withColumn(name, evaluate_once(expr)).filter(F.col(name).isNotNull())


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Predicate pushdown inlines the whole expression into a filter, once per reference. Spark cannot
    push the filter through a generator, so exploding a one-element array acts as a barrier.
    """
    return F.explode(F.array(expr))


@cache
def _parse_log_time() -> Column:
    return clock.parse_timestamp(F.col("log_time"))


@cache
def _fields() -> dict[str, Column]:
    """Build field expressions that use ``_words`` if set and otherwise extract from ``line``."""
    line, tokens = F.col("line"), F.col("_words")
    bracketed_time = F.concat_ws(" ", tokens[3], tokens[4])
    field_parsers = {
        "host": (fields.host, tokens[0]),
        "log_time": (fields.log_time, bracketed_time.substr(2, len(clock.TIME_FORMAT))),
        "http_method": (fields.http_method, F.substr(tokens[5], F.lit(2))),
        "endpoint": (fields.endpoint, tokens[6]),
        "protocol": (fields.protocol, tokens[7].substr(1, len("HTTP/1.1"))),
        "status": (fields.status, tokens[8].cast("int")),
        "content_size": (
            fields.content_size,
            F.nullif(tokens[9], F.lit("-")).try_cast("bigint"),
        ),
    }
    needs_fallback = tokens.isNull()
    return {
        name: F.when(needs_fallback, extract(line)).otherwise(fast_path)
        for name, (extract, fast_path) in field_parsers.items()
    }
