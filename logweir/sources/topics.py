"""Message topics backed by a Kafka broker or a Parquet directory.

Both implementations read and write the same columns, so every job can run on either:

``send(*batches)``
    Publishes DataFrames of ``msg_key``, ``msg_value`` and :data:`ORIGIN_COLUMNS`. Each batch is
    fully written before the next one starts, and a failed delivery raises an error.
``subscribe(spark, with_origin=False)``
    Streams from the earliest offset with the message schema and, optionally,
    :data:`ORIGIN_COLUMNS`.
``read(spark)``
    Reads stored messages as a batch, with :data:`ORIGIN_COLUMNS` (null for external producers).
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from logweir import schemas
from logweir.scratch import materialize
from logweir.sources import file_streams
from logweir.storage import Location

DEFAULT_BROKER = "127.0.0.1:9092"
DEFAULT_TOPIC = "access_log"
KAFKA_FORMAT = "kafka"

# Message provenance. On Kafka these columns are sent as headers, alongside the key and value.
ORIGIN_COLUMNS = ("file_id", "message_no", "line_count")
_MESSAGES_WITH_ORIGIN_SCHEMA = StructType(
    [
        *schemas.MESSAGES_SCHEMA,
        *[StructField(name, LongType()) for name in ORIGIN_COLUMNS],
    ]
)

# By default, the connector reads the entire backlog as one micro-batch, with one task per topic
# partition regardless of skew. With full-size messages, these limits allow about 1 TB per
# micro-batch and 1 GB per task.
_READ_LIMIT_OPTIONS = {
    "maxOffsetsPerTrigger": "10000000",
    "maxRecordsPerPartition": "10000",
}

# Message values are large and unique. Small row groups let many tasks read one file in parallel.
_LARGE_VALUE_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.enable.dictionary#msg_value": "false",
    "parquet.column.statistics.enabled#msg_value": "false",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Spark's Kafka connector must be on the classpath.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger``,
    ``minPartitions`` or ``kafka.security.protocol``.
    """

    name: str = DEFAULT_TOPIC
    broker: str = DEFAULT_BROKER
    group_id: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, *batches: DataFrame) -> None:
        options = {"kafka.acks": "all", "topic": self.name, **self._connection()}
        headers = F.map_entries(
            F.map_from_arrays(
                F.lit(list(ORIGIN_COLUMNS)),
                F.array(
                    *[
                        F.col(name).cast("string").cast("binary")
                        for name in ORIGIN_COLUMNS
                    ]
                ),
            )
        )
        for batch_df in batches:
            messages = batch_df.select(
                F.col("msg_key").alias("key"),
                F.col("msg_value").alias("value"),
                headers.alias("headers"),
            )
            messages.write.format(KAFKA_FORMAT).options(**options).mode("append").save()

    def subscribe(self, spark: SparkSession, with_origin: bool = False) -> DataFrame:
        return self._load(spark.readStream.options(**_READ_LIMIT_OPTIONS), with_origin)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read, with_origin=True)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, with_origin: bool
    ) -> DataFrame:
        kafka_reader = reader.format(KAFKA_FORMAT).options(**self._subscription())
        if not with_origin:
            return kafka_reader.load().select(*_kafka_message_columns())
        messages = kafka_reader.option("includeHeaders", True).load()
        return messages.select(
            *_kafka_message_columns(), *map(_numeric_header, ORIGIN_COLUMNS)
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.broker, **self.options}

    def _subscription(self) -> dict[str, str]:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }
        if self.group_id:
            options["kafka.group.id"] = self.group_id
        return options


@dataclass(frozen=True)
class FolderTopic:
    """Parquet files with the message schema, for archives and deployments without a broker.

    Each published log file gets its own topic partition, whose offsets continue from the previous
    publish. Only one producer may write at a time. ``options`` are passed to Spark's file stream
    source, for example ``maxBytesPerTrigger`` to process a backlog in smaller micro-batches.
    """

    path: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, *batches: DataFrame) -> None:
        next_offsets = self._next_offsets(batches[0].sparkSession)
        for batch_df in batches:
            with_partition_df = batch_df.withColumn("partition_no", F.col("file_id"))
            offset = F.col("message_no")
            if next_offsets is not None:
                with_partition_df = with_partition_df.join(
                    next_offsets, "partition_no", "left"
                )
                offset += F.zeroifnull("next_offset")
            messages = with_partition_df.select(
                F.lit(self.name).alias("topic"),
                "partition_no",
                offset.alias("offset_no"),
                "msg_key",
                "msg_value",
                F.current_timestamp().alias("msg_time"),
                F.lit(0).alias("time_type"),
                *ORIGIN_COLUMNS,
            )
            messages.write.options(**_LARGE_VALUE_WRITE_OPTIONS).mode("append").parquet(
                self.path
            )

    def subscribe(self, spark: SparkSession, with_origin: bool = False) -> DataFrame:
        schema = (
            _MESSAGES_WITH_ORIGIN_SCHEMA if with_origin else schemas.MESSAGES_SCHEMA
        )
        reader = file_streams.create_stream_reader(spark, self.options).schema(schema)
        return reader.parquet(file_streams.pattern(spark, self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_MESSAGES_WITH_ORIGIN_SCHEMA).parquet(self.path)

    def _next_offsets(self, spark: SparkSession) -> DataFrame | None:
        if not Location(spark, self.path).exists():
            return None
        next_offset = (F.max("offset_no") + 1).alias("next_offset")
        return materialize(self.read(spark).groupBy("partition_no").agg(next_offset))


Topic = KafkaTopic | FolderTopic


def _kafka_message_columns() -> list[Column]:
    return [
        F.col("topic"),
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
        F.col("timestampType").alias("time_type"),
    ]


def _numeric_header(name: str) -> Column:
    header = F.get(F.filter("headers", lambda entry: entry["key"] == name), 0)
    return header["value"].cast("string").try_cast("bigint").alias(name)
