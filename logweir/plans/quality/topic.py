"""Topic diagnostics: message contents, offset gaps, partition load and arrival delays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, fields
from logweir.operators import framing, ordering, parsing
from logweir.schemas import MESSAGE_POSITION_COLUMNS
from logweir.sources import tables

# A partition's offsets are compared in slices of 65,536.
_SLICE_BITS = 16


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition."""
    order_spec = ordering.OrderSpec(
        keys=["topic", "partition_no"],
        by=["offset_no"],
        slice_no=F.shiftright("offset_no", _SLICE_BITS),
    )
    previous_offset = F.col("previous")
    current_offset = F.col("offset_no")
    positions = messages.select(*MESSAGE_POSITION_COLUMNS)
    return (
        ordering.aggregate_before(positions, order_spec, F.max, previous=current_offset)
        .filter(current_offset - previous_offset > 1)
        .select(
            "topic",
            "partition_no",
            (previous_offset + 1).alias("first_missing"),
            (current_offset - 1).alias("last_missing"),
            (current_offset - previous_offset - 1).alias("missing"),
        )
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per partition.

    ``relative_load`` is the partition's bytes divided by the topic's mean bytes per partition.
    """
    message_bytes = F.zeroifnull(F.octet_length("msg_value")).cast("bigint")
    topic_mean = F.avg("value_bytes").over(Window.partitionBy("topic"))
    return (
        messages.groupBy("topic", "partition_no")
        .agg(
            F.count("*").alias("messages"),
            F.sum(message_bytes).alias("value_bytes"),
            F.max(message_bytes).alias("largest_message_bytes"),
        )
        .withColumn("relative_load", F.try_divide("value_bytes", topic_mean))
    )


def count_arrival_delays(
    messages: DataFrame, delimiter: str = framing.DELIMITER
) -> DataFrame:
    """Count records by send date and arrival delay bucket.

    The delay is the message time minus the log time, which is assumed to be UTC. The buckets are
    ``early`` (negative), under a ``minute``, an ``hour`` or a ``day``, and ``later``.
    """
    sent_at = F.unix_seconds("msg_time")
    logged_at = clock.to_epoch_seconds(fields.extract_timestamp(F.col("line")))
    delay = F.col("delay")
    delay_bucket = (
        F.when(delay < 0, "early")
        .when(delay < clock.MINUTE, "minute")
        .when(delay < clock.HOUR, "hour")
        .when(delay < clock.DAY, "day")
        .otherwise("later")
    )
    return (
        parsing.with_non_null_column(
            framing.unpack(messages, delimiter), "delay", sent_at - logged_at
        )
        .groupBy(
            clock.to_date(sent_at).alias("sent_date"), delay_bucket.alias("delay_band")
        )
        .agg(F.count("*").alias("records"), F.max("delay").alias("max_delay_seconds"))
    )


@job
def unpack_messages(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Unpack messages into raw lines, each with its topic, partition and offset."""
    lines = framing.unpack(tables.messages(spark, data_dir), **options)
    return lines.select(*MESSAGE_POSITION_COLUMNS, "piece_no", "line")


@job
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of offsets missing from the topic, which may indicate lost messages."""
    return find_offset_gaps(tables.messages(spark, data_dir))


@job
def arrival_delay_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure arrival delay at the topic, to determine when a day's reports are complete."""
    return count_arrival_delays(tables.messages(spark, data_dir), **options)


@job
def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's partition skew and maximum message size."""
    return compute_partition_load(tables.messages(spark, data_dir))
