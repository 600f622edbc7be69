"""Ranks and running aggregates within groups of any size.

A window function sends each group to one task, which fails when the data is skewed towards a single
file, host or partition. These operators split each group into slices of consecutive rows, process
the slices in parallel, and carry only one summary row from each slice to the next.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logweir.scratch import Snapshot, materialize

SLICE_COLUMN = "_slice"

# Largest k for which Spark pushes a top-k window's group limit below the shuffle.
_MAX_PUSHDOWN_LIMIT = 1000


@dataclass(frozen=True)
class OrderSpec:
    """Specifies how rows are grouped (``keys``), ordered (``by``) and sliced.

    ``slice_no`` must be non-decreasing in that order and keep each slice small enough for one task,
    e.g. a byte offset divided by a block size, or a timestamp truncated to five minutes. It may be
    None only if every group is known to fit in one task. If ``slice_count`` is set, slices are
    numbered from 0 and each gets its own partition, which hash partitioning would not guarantee.
    Otherwise they are hashed into ``tasks`` partitions, or the session default.
    """

    keys: Sequence[str]
    by: Sequence[Column | str]
    slice_no: Column | None
    slice_count: int | None = None
    tasks: int | None = None


def slice_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    num_slices: int | None = None,
) -> tuple[DataFrame, OrderSpec]:
    """Range-partition rows with no natural slice key into even slices for :func:`aggregate_before`.

    Range boundaries are sampled, so the result is materialized to keep them stable. If
    ``num_slices`` is omitted, the session determines the number of slices.
    """
    partition_args = [num_slices] if num_slices else []
    partitioned = df.repartitionByRange(*partition_args, *keys, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    snapshot = Snapshot(partitioned, slices=F.zeroifnull(F.max(SLICE_COLUMN)) + 1)
    return snapshot.frame, OrderSpec(
        keys, order_by, F.col(SLICE_COLUMN), snapshot.measured["slices"]
    )


def aggregate_before(
    df: DataFrame, order: OrderSpec, agg_func: Callable[[str], Column], **values: Column
) -> DataFrame:
    """Add a running aggregate of each named value over all preceding rows in the group.

    ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``. The result is null in a group's first row.
    Taking the maximum of the ordering columns gives their values in the previous row, like ``lag``.
    """
    if order.slice_no is None:
        group_window = Window.partitionBy(*order.keys).orderBy(*order.by)
        return _accumulate(df.withColumns(values), group_window, agg_func, values)
    return aggregate_before_in_slices(df, order, agg_func, **values).drop(SLICE_COLUMN)


def aggregate_before_in_slices(
    df: DataFrame, order: OrderSpec, agg_func: Callable[[str], Column], **values: Column
) -> DataFrame:
    """Like :func:`aggregate_before`, but keep ``SLICE_COLUMN`` and partition by it and the keys."""
    # Put the slice first because Spark sorts fastest when the leading key has high cardinality.
    slice_keys = [SLICE_COLUMN, *order.keys]
    sliced = df.withColumns(
        {SLICE_COLUMN: order.slice_no, "_carried": F.lit(False), **values}
    )
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *[agg_func(name).alias(name) for name in values]
    )
    carry_rows = _accumulate(
        slice_totals,
        Window.partitionBy(*order.keys).orderBy(SLICE_COLUMN),
        agg_func,
        values,
    )
    seeded = sliced.unionByName(
        carry_rows.withColumn("_carried", F.lit(True)), allowMissingColumns=True
    )
    if order.slice_count:
        seeded = seeded.repartitionById(order.slice_count, SLICE_COLUMN)
    elif order.tasks:
        seeded = seeded.repartition(order.tasks, *slice_keys)
    slice_window = Window.partitionBy(*slice_keys).orderBy(
        F.desc("_carried"), *order.by
    )
    return (
        _accumulate(seeded, slice_window, agg_func, values)
        .filter("NOT _carried")
        .drop("_carried")
    )


def _accumulate(
    df: DataFrame,
    window: WindowSpec,
    agg_func: Callable[[str], Column],
    columns: Iterable[str],
) -> DataFrame:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: agg_func(name).over(preceding_window) for name in columns}
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    sliced = sorted_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    return number_presorted_rows(sliced, keys, SLICE_COLUMN, "rank", first=1)


def number_presorted_rows(
    df: DataFrame, keys: Sequence[str], slice_col: str, output_col: str, first: int = 0
) -> DataFrame:
    """Replace ``slice_col`` with a per-group row number, without sorting the rows.

    The rows of each group's slice must already be contiguous within one partition. The row number
    is the position in the slice plus the row count of all preceding slices. Positions are
    materialized first because Spark may partition the data differently on recomputation.
    """
    indexed = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    slice_keys = [*keys, slice_col]
    running_count = F.sum("rows").over(Window.partitionBy(*keys).orderBy(slice_col))
    offsets = materialize(
        indexed.groupBy(*slice_keys)
        .agg(F.count("*").alias("rows"), F.max("_place").alias("last_place"))
        .select(
            F.struct(*slice_keys).alias("_slice_key"),
            (first + running_count - 1 - F.col("last_place")).alias("_shift"),
        )
    )
    return (
        indexed.join(offsets, F.struct(*slice_keys) == F.col("_slice_key"))
        .withColumn(output_col, F.col("_place") + F.col("_shift"))
        .drop(slice_col, "_slice_key", "_place", "_shift")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based ``rank``."""
    if limit <= _MAX_PUSHDOWN_LIMIT:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn("rank", F.row_number().over(group_window))
    else:
        ranked = with_rank(df, keys, order_by)
    return ranked.filter(F.col("rank") <= limit).withColumn(
        "rank", F.col("rank").cast("int")
    )
