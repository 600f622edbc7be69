"""Find edges between near-duplicate 64-bit fingerprints using a positional byte inverted index.

Two fingerprints within Hamming distance ``d`` have the same byte in at least ``8 - d`` of the
eight positions. The search scans the posting list of each (position, byte), counts the lists each
pair co-occurs in, and computes the Hamming distance only for pairs that reach that minimum.

There are only 2,048 posting lists, each growing with the corpus, so the index is sharded. A *shard*
is an intersection of posting lists: the fingerprints that match at the positions in its ``mask``.
An oversized shard is split on one more position. A near-duplicate pair differs in at most ``d``
positions, so both fingerprints always land in the shard keyed by their first matching positions.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logweir.llm import tasks
from logweir.operators import skew
from logweir.scratch import Snapshot, materialize

_FINGERPRINT_BYTES = 8
_SHARD_KEYS = ["mask", "shared"]
_MAX_PAIRS_PER_BLOCK = 500_000


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = 512
) -> DataFrame:
    """Return edges ``a``, ``b`` that span each connected component of near-duplicate fingerprints.

    ``fingerprints`` has one row per ``fingerprint``. Each task reduces its verified pairs to one
    edge per fingerprint to avoid emitting every pair in a dense cluster. A shard exceeds
    ``shard_size`` only when all but ``max_distance`` positions are fixed, which also bounds its size.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be between 0 and {_FINGERPRINT_BYTES - 1}")
    sharded_df = _shards(fingerprints, max_distance, shard_size)
    sorted_df = skew.spread(sharded_df, *_SHARD_KEYS).sortWithinPartitions(
        "shared", "mask"
    )
    return tasks.map_batches(sorted_df, partial(_link, max_distance), "a long, b long")


def _shards(fingerprints: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Assign fingerprints to shards, returning one row per (shard, fingerprint)."""
    pending_df = fingerprints.selectExpr("fingerprint", "0L AS mask", "-1 AS at")
    finalized_dfs = []
    for num_fixed in range(1, _FINGERPRINT_BYTES - max_distance + 1):
        next_positions = F.sequence(
            F.col("at") + 1, F.lit(num_fixed - 1 + max_distance)
        )
        pending_df = (
            pending_df.withColumn("at", F.explode(next_positions))
            .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * at)"))
            .withColumn("shared", F.expr("fingerprint & mask"))
        )
        if num_fixed == _FINGERPRINT_BYTES - max_distance:
            break
        is_oversized = F.col("count") > shard_size
        observation = Observation()
        sizes_df = (
            pending_df.groupBy(*_SHARD_KEYS)
            .count()
            .observe(observation, F.count("*").alias("n"))
        )
        oversized = Snapshot(
            sizes_df.filter(is_oversized).drop("count"), n=F.count("*")
        )
        if not oversized.measured["n"]:
            break
        if oversized.measured["n"] == observation.get["n"]:
            continue
        oversized_df = oversized.frame.withColumn("large", F.lit(True))
        flagged_df = materialize(pending_df.join(oversized_df, _SHARD_KEYS, "left"))
        finalized_dfs.append(flagged_df.filter(F.col("large").isNull()))
        pending_df = flagged_df.filter("large").drop("large")
    shard_dfs = [
        df.select(*_SHARD_KEYS, "fingerprint") for df in (*finalized_dfs, pending_df)
    ]
    return reduce(DataFrame.unionByName, shard_dfs)


def _link(
    max_distance: int, batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    min_matches = _FINGERPRINT_BYTES - max_distance
    for masks, shared, fingerprints in _rebatch_by_shard(batches):
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right, match_counts in _count_shared_bytes(
            masks, shared, fingerprints, min_matches
        ):
            left = left[match_counts >= min_matches]
            right = right[match_counts >= min_matches]
            within_distance = (
                _bit_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
            )
            roots = _union_components(
                roots, node_ids[left[within_distance]], node_ids[right[within_distance]]
            )
        child_ids = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            [nodes[roots[child_ids]], nodes[child_ids]], schema=schema
        )


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of sorted batches, rebatched so that no shard spans two batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_shard_start = np.argmax((buffer[:2] == buffer[:2, -1:]).all(axis=0))
        if last_shard_start:
            yield buffer[:, :last_shard_start]
        buffer = buffer[:, last_shard_start:]
    if buffer.size:
        yield buffer


def _postings(
    masks: np.ndarray, shared: np.ndarray, fingerprints: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the list ID, row index and weight of every posting, ordered by row.

    Each shard has a posting list for every byte value at every unmasked position. If the fixed
    positions alone reach ``min_matches``, an extra list of weight 0 makes every pair in the shard
    a candidate.
    """
    shard_ids = np.cumsum(
        np.diff(masks, prepend=masks[0]) | np.diff(shared, prepend=shared[0]) != 0
    )
    shifts = 8 * np.arange(_FINGERPRINT_BYTES)
    is_unmasked = (masks[:, None] >> shifts) & 255 == 0
    has_posting = np.column_stack([is_unmasked, _bit_count(masks) >= 8 * min_matches])
    byte_values = np.column_stack(
        [(fingerprints[:, None] >> shifts) & 255, np.zeros_like(fingerprints)]
    )
    rows, positions = np.nonzero(has_posting)
    list_ids = (
        shard_ids[rows] * (_FINGERPRINT_BYTES + 1) + positions
    ) * 256 + byte_values[rows, positions]
    return list_ids, rows, positions < _FINGERPRINT_BYTES


def _count_shared_bytes(
    masks: np.ndarray, shared: np.ndarray, fingerprints: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded blocks of row pairs that share a posting list, with matching byte counts."""
    list_ids, rows, weights = _postings(masks, shared, fingerprints, min_matches)
    sort_order = np.argsort(list_ids, kind="stable")
    ranks = np.argsort(sort_order)
    num_following = (
        np.searchsorted(list_ids[sort_order], list_ids, side="right") - ranks - 1
    )
    # Probe all postings of a row in the same block so that each block's counts are complete.
    block_ids = (np.cumsum(np.bincount(rows, num_following)) // _MAX_PAIRS_PER_BLOCK)[
        rows
    ]
    for block in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(block_ids)) + 1):
        pair_counts = num_following[block]
        probes = np.repeat(block, pair_counts)
        offsets = (
            1
            + np.arange(len(probes))
            - np.repeat(np.cumsum(pair_counts) - pair_counts, pair_counts)
        )
        candidate_rows = rows[sort_order[ranks[probes] + offsets]]
        pair_keys, pair_ids = np.unique(
            rows[probes] * len(fingerprints) + candidate_rows, return_inverse=True
        )
        left, right = np.divmod(pair_keys, len(fingerprints))
        yield left, right, _bit_count(masks[left]) // 8 + np.bincount(
            pair_ids, weights[probes]
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest node ID in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
