"""Read and write append-only Parquet tables, primarily the landed table of log records."""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweir import schemas
from logweir.operators import parsing
from logweir.storage import Location

# Maps legacy column names to current ones. The legacy schema also has a 32-bit content_size.
COLUMN_ALIASES = {"timestamp": "log_time", "method": "http_method"}

_RECORD_TYPES = {
    field.name: field.dataType.simpleString() for field in schemas.RECORDS_SCHEMA
}


class RowCountMismatch(RuntimeError):
    """Raised when a table's row count does not match the number of rows written."""


def read(
    spark: SparkSession, path: str, schema: StructType = schemas.RECORDS_SCHEMA
) -> DataFrame:
    """Read a table's committed rows. An empty directory yields no rows; a missing one raises.

    Pass the table root rather than a glob: only then does Spark use a streaming sink's commit log
    to skip uncommitted files from interrupted micro-batches. Missing columns are read as null, so
    use :func:`read_external_table` for tables written elsewhere.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_external_table(
    spark: SparkSession, path: str, check_every_file: bool = False
) -> DataFrame:
    """Read records in place with the current or legacy schema. Any other schema raises an error.

    The schema is inferred from one file, or merged from all footers if ``check_every_file`` is set.
    """
    raw_df = _read_raw_table(spark, path, check_every_file)
    column_types = {
        COLUMN_ALIASES.get(name, name): dtype for name, dtype in raw_df.dtypes
    }
    if len(column_types) < len(raw_df.columns):
        raise ValueError(f"{path} mixes the current layout with the older one")
    if column_types.get("content_size") == "int":
        column_types["content_size"] = "bigint"
    if missing := [
        name for name, dtype in _RECORD_TYPES.items() if column_types.get(name) != dtype
    ]:
        raise ValueError(f"{path} is not a landed table: it lacks {', '.join(missing)}")
    return raw_df.withColumnsRenamed(COLUMN_ALIASES).to(schemas.RECORDS_SCHEMA)


class RecordAppender:
    """Appends records to an unpartitioned or compacted table, preserving its partitioning."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        table = Location(spark, path)
        if (table / "_spark_metadata").exists() or (table / "batch_id=0").exists():
            raise ValueError(
                f"a streaming job owns {path}; use a writable copy instead"
            )
        self._path = path
        column_types = dict(_read_raw_table(spark, path).dtypes)
        self._is_dated = any(name.startswith("log_date=") for name in table.names())
        if self._is_dated:
            del column_types["log_date"]
        if column_types != _RECORD_TYPES:
            raise ValueError(
                f"{path} is not in the current layout; use a writable copy instead"
            )

    def append(self, records: DataFrame) -> None:
        writer = records.write
        if self._is_dated:
            rebalanced_df = records.select("*", parsing.log_date()).hint(
                "rebalance", "log_date"
            )
            writer = rebalanced_df.write.partitionBy("log_date")
        writer.mode("append").parquet(self._path)


class BatchAppender:
    """Appends micro-batches to a table, for jobs that need more than Spark's one sink per query."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._table = Location(spark, path)
        self._table.make_folder()

    def append(self, batch_df: DataFrame, batch_id: int) -> str:
        """Write a micro-batch to the partition ``batch_id=<id>`` and return the partition's path.

        Rows are written to a hidden staging directory that is then renamed, so the write is atomic
        and replaying the batch after a restart is idempotent.
        """
        partition = self._table / f"batch_id={batch_id}"
        if not partition.exists():
            staging = self._table / f"_pending-{uuid.uuid4().hex}"
            batch_df.write.parquet(staging.uri)
            staging.move_to(partition)
        return partition.uri


def _read_raw_table(
    spark: SparkSession, path: str, check_every_file: bool = False
) -> DataFrame:
    """Read a table with its inferred schema, or with the record schema if it has no files."""
    try:
        return spark.read.parquet(path, mergeSchema=check_every_file)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read(spark, path)
