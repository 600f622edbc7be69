"""Sort rows across the cluster and assign a rank to each run of equal keys.

Range partitioning includes the secondary sort columns, so a skewed key (say, a third of all rows)
is spread over many tasks. Each task ranks its own runs in one streaming pass. Runs that cross a
partition boundary are merged afterwards, using only the first and last run of each partition.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm import tasks
from logweir.scratch import Snapshot

_RANKS_PER_TASK = 1 << 40
# ``edge`` holds the serialized key of each partition's first and last run, and is null elsewhere.
_RANK_SCHEMA = "rank long, first boolean, edge string"


class SortedRuns(Snapshot):
    """A snapshot of ``columns`` from a DataFrame sorted by ``keys``, plus ``rank`` and ``first``.

    Keys must not be null. Equal keys share a ``rank``, which increases in key order. ``first``
    marks each run's first row by ``order``, or an arbitrary row with ``any_first``, which is
    faster. Non-first rows are always kept; a first row is kept only if its run has other rows. With
    ``rivals``, it is instead kept if another run shares its leading key, and the key columns of
    non-first rows are set to null. The first rows of each partition's boundary runs are always kept.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        columns: Sequence[str],
        any_first: bool = False,
        rivals: bool = False,
    ) -> None:
        # Spark copies binary values to compare them, but not strings. The cast preserves the bytes.
        binary_cols = [name for name, dtype in df.dtypes if dtype == "binary"]
        sorted_df = (
            df.withColumns({name: F.col(name).cast("string") for name in binary_cols})
            .repartitionByRange(*keys, *order)
            .sortWithinPartitions(*keys, *([] if any_first else order))
            .withColumns({name: F.col(name).cast("binary") for name in binary_cols})
        )
        output_ddl = (
            f"{df.select(*columns).schema.toNullable().toDDL()}, {_RANK_SCHEMA}"
        )
        super().__init__(
            tasks.map_batches(
                sorted_df, partial(_rank_batches, keys, rivals), output_ddl
            )
        )
        self.frame = _merge_split_runs(self.frame).drop("edge")

    def has_ties(self) -> bool:
        """Return whether any two rows have the same key."""
        return not self.frame.filter(~F.col("first")).isEmpty()


def _merge_split_runs(ranked: DataFrame) -> DataFrame:
    """Give runs that span partitions their lowest rank. A partition continues at most one run."""
    boundaries = (
        ranked.filter(F.col("edge").isNotNull()).select("rank", "edge").collect()
    )
    min_ranks: dict[str, int] = {}
    for rank, key in sorted(boundaries):
        min_ranks.setdefault(key, rank)
    rank_mapping = {
        rank: min_ranks[key] for rank, key in boundaries if rank > min_ranks[key]
    }
    if not rank_mapping:
        return ranked
    lookup_table = pa.table(
        {"rank": list(rank_mapping), "opened": list(rank_mapping.values())}
    )
    return (
        ranked.join(
            F.broadcast(ranked.sparkSession.createDataFrame(lookup_table)),
            "rank",
            "left",
        )
        .withColumn("first", F.col("first") & F.col("opened").isNull())
        .withColumn("rank", F.coalesce("opened", "rank"))
        .drop("opened")
    )


def _rank_batches(
    keys: Sequence[str],
    rivals: bool,
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    passthrough_cols = schema.names[:-3]

    def build_boundary_row(row: pa.RecordBatch, rank: int) -> pa.RecordBatch:
        rank_fields = [[rank], [True], [repr(row.select(keys).to_pylist())]]
        return pa.record_batch(
            [*row.select(passthrough_cols).columns, *rank_fields], schema=schema
        )

    # Buffer the first row of a batch's last run until later rows determine whether to keep it.
    pending = []
    keep_pending = False
    is_first_run = True
    rank = TaskContext.get().partitionId() * _RANKS_PER_TASK
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        equals_previous = [
            np.asarray(pc.equal(rows[key][1:], rows[key][:-1])) for key in keys
        ]
        is_first = np.r_[True, ~np.logical_and.reduce(equals_previous)]
        ranks = rank + np.cumsum(is_first) - 1
        run_starts = np.flatnonzero(is_first)
        if rivals:
            same_leading_key = equals_previous[0][run_starts[1:] - 1]
            keep_first = np.r_[same_leading_key, False] | np.r_[False, same_leading_key]
        else:
            keep_first = np.diff(run_starts, append=len(rows)) > 1
        keep_first[0] |= keep_pending

        keep_mask = ~is_first
        keep_mask[run_starts[:-1]] = keep_first[:-1]
        if is_first_run and len(run_starts) > 1:
            yield build_boundary_row(rows[:1], rank)
            keep_mask[0] = is_first_run = False
        indices = np.flatnonzero(keep_mask)
        key_indices = pa.array(indices, mask=~is_first[indices] & rivals)
        arrays = [
            rows[name].take(key_indices if name in keys else indices)
            for name in passthrough_cols
        ]
        null_edges = pa.nulls(len(indices), pa.string())
        yield pa.record_batch(
            [*arrays, ranks[indices], is_first[indices], null_edges], schema=schema
        )
        pending, keep_pending, rank = (
            [rows.slice(run_starts[-1], 1)],
            keep_first[-1],
            int(ranks[-1]),
        )
    for row in pending:
        yield build_boundary_row(row, rank)
