"""Schemas of the data at each stage: log files, the topic and the landed table."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

LINES_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("byte_offset", LongType())
    .add("line", StringType())
)

MESSAGES_SCHEMA = (
    StructType()
    .add("topic", StringType())
    .add("partition_no", LongType())
    .add("offset_no", LongType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
    .add("msg_time", TimestampType())
    .add("time_type", IntegerType())
)

RECORDS_SCHEMA = (
    StructType()
    .add("host", StringType())
    .add("log_time", StringType())
    .add("http_method", StringType())
    .add("endpoint", StringType())
    .add("protocol", StringType())
    .add("status", IntegerType())
    .add("content_size", LongType())
    .add("day_of_week", StringType())
)

HOST_LABELS_SCHEMA = (
    StructType().add("host", StringType()).add("is_robot", BooleanType())
)

RECORD_COLUMNS = tuple(RECORDS_SCHEMA.fieldNames())

# The columns that uniquely identify a message.
MESSAGE_POSITION_COLUMNS = ("topic", "partition_no", "offset_no")
