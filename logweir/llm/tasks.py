"""Helpers for running this package's Python code in Spark tasks, on bounded-size Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import logweir
from logweir import scratch, storage
from logweir.llm.columns import temp_column_name, to_utf8_bytes

# Target bytes of text to convert to Python objects at a time. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 20

_shipped_to: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, whether or not it is installed there."""
    context = spark.sparkContext
    package_dir = Path(logweir.__file__).parent
    if context in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            name = module.relative_to(package_dir.parent).as_posix()
            archive.writestr(name, module.read_bytes())
    target = storage.Location(
        spark, f"{scratch.new_scratch_path(spark, 'library')}.zip"
    )
    target.write_bytes(buffer.getvalue())
    target.remove_at_exit()
    context.addPyFile(target.uri)
    _shipped_to.add(context)


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert rows to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def slices(texts: pa.Array, size: int) -> list[slice]:
    """Return contiguous row slices that each hold about ``size`` bytes of text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return list(map(slice, starts, [*starts[1:], len(texts)]))


def chunks(texts: pa.Array, *extra_cols: pa.Array) -> Iterator[list[list]]:
    """Split aligned columns into chunks of about ``CHUNK_BYTES`` of text, one list per column."""
    for rows in slices(texts, CHUNK_BYTES):
        yield [column[rows].to_pylist() for column in (texts, *extra_cols)]


def add_text_columns(
    docs: DataFrame,
    func: Callable[..., Iterable[tuple]],
    columns: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in the DDL string ``columns`` to ``docs``, replacing any of the same name.

    ``func`` receives a list of texts as UTF-8 bytes, with nulls as empty, and a list for each of
    ``extra_cols``. It returns one tuple per text. No other column leaves the JVM.
    """
    ship_library(docs.sparkSession)
    schema = arrow_schema(columns)
    struct_type = pa.struct(schema)

    def process_partition(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else [batch]
            results = [
                pa.array(list(func(*chunk)), struct_type) for chunk in chunks(*arrays)
            ]
            yield pa.chunked_array(results, struct_type).combine_chunks()
        _release_arrow_memory()

    # A deterministic UDF would be inlined into every filter on its result and evaluated again.
    udf = F.arrow_udf(
        process_partition, StructType.fromDDL(columns)
    ).asNondeterministic()
    result_col = temp_column_name("result")
    return (
        docs.withColumn(result_col, udf(to_utf8_bytes(), *extra_cols))
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch], pa.Schema], Iterator[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Run ``func(batches, schema)`` on each partition, with ``columns`` as the output schema."""
    ship_library(df.sparkSession)
    schema = arrow_schema(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches, schema)
        _release_arrow_memory()

    return df.mapInArrow(process_partition, columns)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Replace each group with the rows of ``func(group)``. The caller must bound the group size."""
    ship_library(df.sparkSession)
    schema = arrow_schema(columns)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(func(group), schema)])

    return df.groupBy(*keys).applyInArrow(process_group, columns)


def _release_arrow_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
