"""Group the lines of text files into frames within the tasks that read them.

Spark reads a large file as many splits, and a task cannot know where frames begin in its split
until the lines of all earlier splits have been counted. Such files are therefore scanned twice. The
first scan counts each split's lines and keeps its boundary lines. The second builds the frames that
lie entirely within a split. Only frames that span splits, built from boundary lines, are shuffled.

A file that fits in one split needs no line offsets and is scanned once.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir import session
from logweir.operators import framing
from logweir.scratch import materialize

# The first line number of every split is broadcast, so an archive is framed in batches of about
# this many splits. That covers 128 TB of large files with a broadcast of roughly 50 MB.
SPLITS_AT_ONCE = 1_000_000

_SPLIT_KEYS = ["file_id", "split_start"]
_BOUNDARY_LINES_SCHEMA = (
    "file_id bigint, split_start bigint, lines bigint, place bigint, line string"
)
_FRAMES_SCHEMA = "file_id bigint, message_no bigint, lines array<string>"

# Prevent Spark from splitting small files to occupy idle cores.
_FULL_SPLITS_CONF = {"spark.sql.files.minPartitionNum": "1"}

# Frames are large rows. Small row groups limit how many a task buffers when writing or reading.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 2**20)}

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_fixed_split_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep splits stable across scans, even if the executor count changes."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session.get_unset_defaults(
        spark, {"spark.sql.files.minPartitionNum": parallelism}
    )


def frame_small_files(scan: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Return the same frames as :func:`framing.frames`, and the number of ``lines`` per frame.

    ``scan`` is as for :func:`frame_splits`, but each file must fit in one split. The frames are
    materialized so that sending and counting them takes only one scan of the text.
    """
    frames_df = framing.strip_lines(scan).mapInArrow(
        partial(_build_file_frames, size), _FRAMES_SCHEMA
    )
    with session.settings(
        scan.sparkSession, _FULL_SPLITS_CONF | _SMALL_ROW_GROUP_OPTIONS
    ):
        stored = materialize(frames_df.withColumn("line_count", F.size("lines")))
    return stored.drop("line_count"), stored.select(
        "file_id", F.col("line_count").alias("lines")
    )


def frame_splits(scan: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Return the same frames as :func:`framing.frames`, and the number of ``lines`` per split.

    ``scan`` holds ``file_id``, ``split_start`` and ``line``, read directly from one batch of files.
    Call this function and consume the frames with :func:`get_fixed_split_conf` applied. The job
    fails if the second scan differs from the first.
    """
    boundary_lines = materialize(
        scan.mapInArrow(partial(_extract_boundary_lines, size), _BOUNDARY_LINES_SCHEMA)
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    splits = materialize(
        boundary_lines.filter(F.col("place") == 0)
        .select(*_SPLIT_KEYS, "lines")
        .withColumn("first_line", cumulative_lines - F.col("lines"))
    )
    with_offsets = framing.strip_lines(scan).join(
        F.broadcast(splits), _SPLIT_KEYS, "left"
    )
    complete_frames = with_offsets.mapInArrow(
        partial(_build_complete_frames, size), _FRAMES_SCHEMA
    )
    frame_start = F.col("place") - F.col("line_no") % size
    cross_split_lines = (
        boundary_lines.drop("lines")
        .join(F.broadcast(splits), _SPLIT_KEYS, "left")
        .withColumn("line_no", F.col("first_line") + F.col("place"))
        .filter((frame_start < 0) | (frame_start + size > F.col("lines")))
    )
    return complete_frames.unionByName(framing.frames(cross_split_lines, size)), splits


def _extract_boundary_lines(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's first and last ``size`` lines, with their positions and its line count."""
    for split, chunks in _group_by_split(batches):
        head, tail, line_count = [], [], 0
        for lines in chunks:
            head_remaining = max(size - line_count, 0)
            if head_remaining:
                head.append(lines[:head_remaining])
            tail = [pa.concat_arrays([*tail, lines[head_remaining:][-size:]])[-size:]]
            line_count += len(lines)
        boundary_lines = pa.concat_arrays([*head, *tail])
        positions = np.arange(len(boundary_lines))
        positions[size:] += line_count - len(boundary_lines)
        metadata = split | {"lines": line_count}
        split_columns = {
            name: np.full(len(boundary_lines), metadata[name])
            for name in [*_SPLIT_KEYS, "lines"]
        }
        yield pa.record_batch(
            {**split_columns, "place": positions, "line": boundary_lines}
        )


def _build_complete_frames(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the frames whose ``size`` lines all lie within one split."""
    for split, chunks in _group_by_split(batches):
        _require_unchanged(split["lines"] is not None)
        lines_to_skip = -split["first_line"] % size
        message_no = (split["first_line"] + lines_to_skip) // size
        pending, line_count = [], 0
        for lines in chunks:
            buffer = pa.concat_arrays(
                [*pending, lines[max(lines_to_skip - line_count, 0) :]]
            )
            frame_count = len(buffer) // size
            yield _pack_frames(
                buffer[: frame_count * size], size, split["file_id"], message_no
            )
            pending = [buffer[frame_count * size :]]
            message_no += frame_count
            line_count += len(lines)
        _require_unchanged(line_count == split["lines"])


def _build_file_frames(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all frames of single-split files."""
    for split, chunks in _group_by_split(batches):
        _require_unchanged(split["split_start"] == 0)
        pending, message_no = [], 0
        for lines in chunks:
            buffer = pa.concat_arrays([*pending, lines])
            frame_count = len(buffer) // size
            yield _pack_frames(
                buffer[: frame_count * size], size, split["file_id"], message_no
            )
            pending = [buffer[frame_count * size :]]
            message_no += frame_count
        yield _pack_frames(pending[0], size, split["file_id"], message_no)


def _pack_frames(
    lines: pa.Array, size: int, file_id: int, first_message_no: int
) -> pa.RecordBatch:
    """Pack consecutive lines into frames of ``size`` lines. Only the last may be shorter."""
    offsets = np.arange(0, len(lines), size)
    return pa.record_batch(
        {
            "file_id": np.full(len(offsets), file_id),
            "message_no": first_message_no + np.arange(len(offsets)),
            "lines": pa.ListArray.from_arrays(np.append(offsets, len(lines)), lines),
        }
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Group a task's batches by split, yielding each split's metadata and its arrays of lines."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch[name] for name in _SPLIT_KEYS])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def get_split_metadata(chunk: pa.RecordBatch) -> dict:
        return chunk[:1].drop_columns("line").to_pylist()[0]

    for split, chunks in groupby(slice_batches(), key=get_split_metadata):
        yield split, (chunk["line"] for chunk in chunks)


def _require_unchanged(is_unchanged: bool) -> None:
    if not is_unchanged:
        raise RuntimeError(
            "the log files, or their splits, changed while they were being read"
        )
