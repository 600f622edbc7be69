"""Split texts into segments so that identical windows fall in segments with the same label.

A *window* is a fixed-length byte string. Its *anchor* is a shorter substring, and the anchor's hash
is its *label*. The anchor depends only on the window's content, and is chosen so that adjacent
windows usually share it (a mod-minimiser; Groot Koerkamp and Pibiri, 2024). A *segment* is a run of
consecutive windows that share an anchor. Each has the anchor at a different offset, so no two of
them are identical. Longer anchors give shorter segments.

Periodic text produces a new anchor with the same label in every period. All such segments after the
first are merged. Merged segments may contain identical windows, but their label is never unique.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.llm import tasks

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Windows per chunk; small enough for their hashes to fit in the CPU cache.
_WINDOWS_AT_ONCE = 15_000

# Shorter seeds would often occur twice in one window of typical text.
_MIN_SEED_LENGTH = 8


def find_segments(texts: DataFrame, length: int, anchor_len: int) -> DataFrame:
    """Return one row per segment: ``label``, ``start`` and ``windows`` (a count, up to ``length``).

    The first column of ``texts`` holds the bytes. The others are passed through to each segment.
    """
    passthrough_ddl = texts.drop(texts.columns[0]).schema.toNullable().toDDL()
    output_ddl = f"label long, start int, windows int, {passthrough_ddl}"
    return tasks.map_batches(
        texts, partial(_segment_batches, length, anchor_len), output_ddl
    )


def segment_texts(
    texts: list[bytes], length: int, anchor_len: int
) -> tuple[np.ndarray, ...]:
    """Return arrays of each segment's label, start offset, window count and text index.

    The texts are concatenated for labelling, and windows that cross a text boundary are dropped.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = np.cumsum(sizes) - sizes
    limits = text_starts + np.maximum(sizes - length + 1, 0)
    bounds = np.union1d(text_starts, limits)
    splits, labels = _find_anchor_runs(
        b"".join([*texts, bytes(length)]), bounds, length, anchor_len
    )

    is_continuation = np.r_[False, labels[1:] == labels[:-1]]
    is_continuation[np.searchsorted(splits, bounds)] = False
    keep_mask = ~(is_continuation & np.r_[False, is_continuation[:-1]])
    splits = splits[keep_mask]
    labels = labels[keep_mask]

    text_indices = np.searchsorted(text_starts, splits[:-1], side="right") - 1
    counts = np.where(
        splits[:-1] < limits[text_indices], -(-np.diff(splits) // length), 0
    )
    run_ids = np.repeat(np.arange(len(counts)), counts)
    starts = splits[run_ids] + length * (
        np.arange(len(run_ids)) - (np.cumsum(counts) - counts)[run_ids]
    )
    window_counts = np.minimum(splits[run_ids + 1] - starts, length)
    return (
        labels[run_ids],
        starts - text_starts[text_indices[run_ids]],
        window_counts,
        text_indices[run_ids],
    )


def _segment_batches(
    length: int, anchor_len: int, batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first_row = 0
        for (texts,) in tasks.chunks(batch[0]):
            *segment_columns, text_indices = segment_texts(texts, length, anchor_len)
            passthrough = [
                column.take(first_row + text_indices) for column in batch.columns[1:]
            ]
            yield pa.record_batch([*segment_columns, *passthrough], schema=schema)
            first_row += len(texts)


def _find_anchor_runs(
    text: bytes, bounds: np.ndarray, length: int, anchor_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and labels of windows at a bound or a new anchor, up to the last bound.

    A window's anchor starts at the offset of its minimum-hash *seed*, modulo the number of possible
    anchor offsets.
    """
    num_offsets = length - anchor_len + 1
    seed_len = min(
        anchor_len, _MIN_SEED_LENGTH + (anchor_len - _MIN_SEED_LENGTH) % num_offsets
    )
    offsets = np.arange(_WINDOWS_AT_ONCE + length - seed_len)
    offset_mask = (1 << len(offsets).bit_length()) - 1
    mod_offsets = np.arange(length) % num_offsets
    # An anchor's hash combines the hashes of the seeds that cover it.
    seed_offsets = np.r_[0 : anchor_len - seed_len : seed_len, anchor_len - seed_len]
    weights = np.array(
        [
            _multiplier_power(anchor_len - seed_len - offset)
            for offset in seed_offsets.tolist()
        ]
    ).view(np.int64)
    splits, labels = [], []
    for start in range(0, bounds[-1] + 1, _WINDOWS_AT_ONCE):
        count = min(_WINDOWS_AT_ONCE, bounds[-1] + 1 - start)
        hashes = _rolling_hashes(
            np.frombuffer(text, np.uint8, count + length - 1, start), seed_len
        )
        # Pack the offset into the low bits so that the minimum hash also gives its position.
        packed = hashes & ~offset_mask | offsets[: len(hashes)]
        minima = _sliding_reduce(
            packed,
            length - seed_len + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        anchors = (
            offsets[:count] + mod_offsets[(minima & offset_mask) - offsets[:count]]
        )
        is_split = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_split[
            bounds[slice(*np.searchsorted(bounds, [start, start + count]))] - start
        ] = True
        split_indices = np.flatnonzero(is_split)
        splits.append(start + split_indices)
        labels.append(hashes[anchors[split_indices, None] + seed_offsets] @ weights)
    return np.concatenate(splits), np.concatenate(labels)


def _multiplier_power(exponent: int) -> np.uint64:
    return np.uint64(pow(_HASH_MULTIPLIER, exponent, 1 << 64))


def _rolling_hashes(content: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` bytes."""
    mixed = (content + np.uint64(1)) * _multiplier_power(1)
    hashes = _sliding_reduce(
        mixed, width, lambda left, right, span: left * _multiplier_power(span) + right
    )
    return hashes.view(np.int64)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span in each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values
