"""Nearest-neighbour search by inner product, as a block matrix join on int8-quantised vectors.

Queries and candidates are packed into blocks, and each pair of blocks is a *tile*. Multiplying a
tile's int8 codes estimates all its scores within known error bounds. A pair is pruned if its upper
bound is below the lower bounds of ``k`` others, and the few remaining pairs are rescored in double
precision, so the result is exact. Nothing is broadcast, so either side can be of any size.
"""

import heapq
import itertools
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir import session
from logweir.llm import tasks
from logweir.operators import ordering, skew
from logweir.scratch import Snapshot, materialize

_MAX_QUANTISED_VALUE = 127
# float32 represents every integer up to this limit, so below it BLAS multiplies codes exactly.
_MAX_EXACT_FLOAT32_INT = 1 << 24
# Widens each error bound, relative to the vector norm, to cover rounding in the bound itself.
_ROUNDING_TOLERANCE = 1e-9
# Small enough to fit in the CPU cache.
_VALUES_PER_CHUNK = 1 << 16
# Limits blocks to about 20 MB by using fewer rows for high-dimensional vectors.
_VALUES_PER_BLOCK = 1 << 22


@dataclass(frozen=True)
class TilingConfig:
    """Rows per query block and candidate block, and the maximum number of tiles per task.

    Candidates are shuffled once per query block. To bound disk usage, query blocks are processed
    in sequential waves of ``query_blocks_per_wave``.
    """

    query_rows: int = 32_768
    candidate_rows: int = 1024
    tiles_per_stripe: int = 256
    query_blocks_per_wave: int = 2


@dataclass(frozen=True)
class _Block:
    """Vectors of equal dimension, sorted by id.

    ``scales * codes`` approximates each vector, and ``errors`` bounds the norm of the residual.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> "_Block":
        scales = np.abs(vectors).max(axis=1).astype(np.float64) / _MAX_QUANTISED_VALUE
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled)
        norms = scales * np.linalg.norm(scaled, axis=1)
        errors = (
            scales * np.linalg.norm(scaled - codes, axis=1)
            + _ROUNDING_TOLERANCE * norms
        )
        return cls(ids, vectors, codes.astype(np.int8), scales, norms, errors)


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and a query never matches
    its own id. Rows are dropped if the id is null, or if the vector is null, empty, all zeros or
    contains a null or non-finite value. Only vectors of equal dimension are compared. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks, n_query_blocks = _build_blocks(queries, tiling.query_rows, None)
    # Only the first k copies of a vector can be returned, or k + 1 if one of them is the query.
    candidate_blocks, n_candidate_blocks = _build_blocks(
        candidates, tiling.candidate_rows, k + 1
    )
    spark = queries.sparkSession
    wave_size = min(tiling.query_blocks_per_wave, n_query_blocks)
    target_stripes = math.ceil(session.get_shuffle_partitions(spark) / wave_size)
    n_stripes = min(
        n_candidate_blocks,
        max(target_stripes, math.ceil(n_candidate_blocks / tiling.tiles_per_stripe)),
    )
    results = []
    with session.settings(spark, session.SHUFFLE_CLEANUP_CONF):
        for start in range(0, n_query_blocks, wave_size):
            block_ids = list(range(n_query_blocks)[start : start + wave_size])
            results.append(
                materialize(
                    _search_query_blocks(
                        query_blocks.frame,
                        block_ids,
                        candidate_blocks.frame,
                        n_stripes,
                        k,
                    )
                )
            )
    query_blocks.discard()
    candidate_blocks.discard()
    return reduce(DataFrame.unionByName, results)


def _search_query_blocks(
    query_blocks: DataFrame,
    block_ids: list[int],
    candidate_blocks: DataFrame,
    n_stripes: int,
    k: int,
) -> DataFrame:
    """Return the top ``k`` neighbours of each query in the query blocks listed in ``block_ids``."""
    # A stripe is one query block followed by a subset of the candidate blocks.
    query_side = query_blocks.filter(F.col("block").isin(block_ids)).select(
        "dimensions",
        F.col("block").alias("query_block"),
        skew.explode_salts(F.lit(n_stripes)).alias("stripe"),
        F.lit(False).alias("is_candidate"),
        "content",
    )
    candidate_side = candidate_blocks.select(
        "dimensions",
        F.explode(F.lit(block_ids)).alias("query_block"),
        (F.col("block") % n_stripes).alias("stripe"),
        F.lit(True).alias("is_candidate"),
        "content",
    )
    keys = ["query_block", "stripe", "dimensions"]
    partitioned = skew.spread(query_side.unionByName(candidate_side), *keys)
    stripe_top_k = tasks.map_batches(
        partitioned.sortWithinPartitions(*keys, "is_candidate"),
        partial(_search_stripes, k, keys),
        "query_id long, vec_id long, score double",
    )
    ranked = ordering.top_per_group(
        stripe_top_k, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _build_blocks(
    vectors: DataFrame, rows_per_block: int, max_copies: int | None
) -> tuple[Snapshot, int]:
    """Quantise the valid vectors into blocks of about ``rows_per_block`` rows.

    Returns the blocks and the number of block ids.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_non_zero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = Snapshot(
        vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_non_zero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding")),
        by_rows=skew.salt_count(F.count("*"), rows_per_block),
        by_values=skew.salt_count(F.sum(F.size("embedding")), _VALUES_PER_BLOCK),
    )
    n_blocks = max(valid_vectors.measured.values())
    keyed = valid_vectors.frame.withColumns(
        {
            "dimensions": F.size("embedding"),
            "block": skew.assign_salt(F.lit(n_blocks), "vec_id"),
        }
    )
    serialise = partial(_serialise_block, max_copies)
    schema = "dimensions int, block int, content binary"
    blocks = Snapshot(
        tasks.map_groups(keyed, ["dimensions", "block"], serialise, schema)
    )
    valid_vectors.discard()
    return blocks, n_blocks


def _serialise_block(max_copies: int | None, group: pa.Table) -> Iterator[tuple]:
    group = group.sort_by("vec_id")
    ids = group["vec_id"].to_numpy()
    vectors = (
        group["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    if max_copies:
        counters: dict[bytes, Iterator[int]] = {}
        copy_indices = [
            next(counters.setdefault(vec.tobytes(), itertools.count()))
            for vec in vectors
        ]
        keep_mask = np.array(copy_indices) < max_copies
        ids, vectors = ids[keep_mask], vectors[keep_mask]
    yield vectors.shape[1], group["block"][0].as_py(), pickle.dumps(
        _Block.quantise(ids, vectors)
    )


def _search_stripes(
    k: int, keys: list[str], batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for _, stripe in itertools.groupby(rows, lambda row: [row[key] for key in keys]):
        first_row = next(stripe)
        if first_row["is_candidate"]:
            continue
        top_k = _TopKHeap(pickle.loads(first_row["content"]), k)
        for candidate_row in stripe:
            top_k.offer(pickle.loads(candidate_row["content"]))
        yield tasks.to_batch(top_k.rows(), schema)


class _TopKHeap:
    """Tracks the top ``k`` candidates in one min-heap per query of a block."""

    def __init__(self, queries: _Block, k: int) -> None:
        self._queries = queries
        self._k = k
        # Entries are (score, -id), so the root is the worst candidate and is evicted first.
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self._to_beat = np.full(len(queries.ids), -np.inf)

    def offer(self, block: _Block) -> None:
        """Merge a block of candidates into the heaps."""
        queries = self._queries
        rows_per_chunk = max(_VALUES_PER_CHUNK // len(block.ids), 1)
        pairs_per_chunk = max(_VALUES_PER_CHUNK // block.vectors.shape[1], 1)
        for row_start in range(0, len(queries.ids), rows_per_chunk):
            pairs = np.argwhere(
                self._survivors(slice(row_start, row_start + rows_per_chunk), block)
            )
            for start in range(0, len(pairs), pairs_per_chunk):
                query_idx, candidate_idx = (
                    pairs[start : start + pairs_per_chunk] + [row_start, 0]
                ).T
                products = (
                    queries.vectors[query_idx].astype(np.float64)
                    * block.vectors[candidate_idx]
                )
                # Sum from left to right so that a pair's score does not depend on its tile.
                self._push(
                    query_idx, block.ids[candidate_idx], products.cumsum(axis=1)[:, -1]
                )

    def rows(self) -> Iterator[tuple[int, int, float]]:
        for query_id, heap in zip(self._queries.ids.tolist(), self._heaps):
            yield from ((query_id, -negated_id, score) for score, negated_id in heap)

    def _survivors(self, rows: slice, block: _Block) -> np.ndarray:
        """Return a mask of the query-candidate pairs that the error bounds cannot prune."""
        queries = self._queries
        fits_float32 = (
            block.codes.shape[1] * _MAX_QUANTISED_VALUE**2 <= _MAX_EXACT_FLOAT32_INT
        )
        dtype = np.float32 if fits_float32 else np.float64
        product = queries.codes[rows].astype(dtype) @ block.codes.astype(dtype).T
        estimate = product * queries.scales[rows, None] * block.scales
        # By Cauchy-Schwarz, |q.x - q'.x'| <= |q| |x - x'| + |q - q'| (|x| + |x - x'|).
        query_terms = np.column_stack([queries.norms[rows], queries.errors[rows]])
        error_bound = query_terms @ np.stack([block.errors, block.norms + block.errors])
        ids_differ = queries.ids[rows, None] != block.ids
        threshold = self._to_beat[rows]
        if len(block.ids) > self._k and threshold.min() == -np.inf:
            lower_bounds = np.where(ids_differ, estimate - error_bound, -np.inf)
            threshold = np.maximum(
                threshold, np.partition(lower_bounds, -self._k, axis=1)[:, -self._k]
            )
        return ids_differ & ~(estimate + error_bound < threshold[:, None])

    def _push(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        keep_mask = scores >= self._to_beat[query_indices]
        for query_idx, vec_id, score in zip(
            *(arr[keep_mask].tolist() for arr in (query_indices, ids, scores))
        ):
            heap = self._heaps[query_idx]
            push = heapq.heappush if len(heap) < self._k else heapq.heappushpop
            push(heap, (score, -vec_id))
        for query_idx in np.unique(query_indices[keep_mask]).tolist():
            if len(self._heaps[query_idx]) == self._k:
                self._to_beat[query_idx] = self._heaps[query_idx][0][0]
