"""Pack documents into training sequences that each mix the sources in target proportions.

Each source is a token queue, and deficit round-robin decides how many tokens a sequence takes from
it. Texts are tokenised once and materialised. Prefix sums then give each document its queue offset,
without sorting the documents or moving a source to one partition. A single shuffle groups the
tokens into *lanes*, equal-sized ranges of consecutive sequences, and each lane's task resumes the
schedule from the deficits at the start of that lane.
"""

import bisect
import functools
import itertools
import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm import tasks, tokens
from logweir.llm.columns import let, to_utf8_bytes
from logweir.llm.round_robin import RoundRobin
from logweir.scratch import materialize

# Measured in bytes of text. Each distinct word is looked up only once per batch.
_TOKENISE_BATCH_SIZE = 6 << 20

_QUEUED_SCHEMA = "ids binary, doc_id long, source string, queue int, doc_tokens long, part int, place long"
_LANE_ASSIGNMENT_SCHEMA = (
    "lane long, queue int, place long, doc_id long, source string, doc_tokens long, start long,"
    " ids binary"
)
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, pieces array<struct<doc_id: long, source: string,"
    " doc_tokens: long, start: long, length: long, offset: long>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and resource limits for packing.

    Only the ``max_queues`` sources with the most documents get a queue each; the others share one.
    One offset per queue and tokenising task is broadcast. Partitions are coalesced if the number
    of offsets would otherwise exceed ``max_offsets``.
    """

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    max_queues: int = 256
    windows_per_lane: int = 256
    max_offsets: int = 2_000_000


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    mixture: Mapping[str | None, float] | None = None,
    layout: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack every token of ``docs`` (``doc_id``, ``text``, ``source``) exactly once.

    Returns one row per sequence: 0-based ``sequence_id``, ``n_tokens``, ``ids`` as little-endian
    unsigned 32-bit integers, and ``pieces``, which maps each token span to its document. Only the
    last sequence can be short; it is padded to the window size unless its length is a power of two.

    ``mixture`` maps sources to weights, with the key None covering all unlisted sources (0 if
    absent). When a source is exhausted, the others keep their ratios; zero-weight sources come
    last. Weights default to the sources' token counts, so every sequence matches the corpus mix.

    Documents are queued in input order, so sort or shuffle first if that matters; partitions
    coalesced into one task are queued together. Each row is a document terminated by ``end_id``,
    including duplicates and rows with a null id or text. Null sources go to the shared queue.
    Other columns are ignored, and empty input produces no sequences.
    """
    if mixture is not None and not all(
        0 <= weight < math.inf for weight in mixture.values()
    ):
        raise ValueError("weights must be finite and not negative")
    encoder = tokens.Encoder.from_file(tokenizer_path or tokens.default_vocab_path())
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    df = docs.select(
        to_utf8_bytes(), F.col("doc_id").cast("long"), F.col("source").cast("string")
    )
    sources = (
        _largest_sources(df, layout.max_queues)
        if mixture is None
        else set(mixture) - {None}
    )
    queues = [*sorted(sources), None]

    enqueue = functools.partial(_enqueue, broadcast_encoder, queues, layout.end_id)
    max_tasks = max(layout.max_offsets // len(queues), 1)
    coalesced = df.withColumn("part", F.spark_partition_id()).coalesce(max_tasks)
    queued = materialize(tasks.map_batches(coalesced, enqueue, _QUEUED_SCHEMA))
    running_total = F.sum("tokens").over(Window.partitionBy("queue").orderBy("part"))
    partition_offsets = materialize(
        queued.groupBy("queue", "part")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .withColumn("earlier", running_total - F.col("tokens"))
    )
    totals = dict(partition_offsets.groupBy("queue").sum("tokens").collect())
    lengths = [totals.get(queue, 0) for queue in range(len(queues))]
    weights = (
        lengths if mixture is None else [mixture.get(source, 0) for source in queues]
    )
    packer = _Packer(
        RoundRobin.start(layout.window, lengths, weights), layout, encoder.dtype
    )

    with_offsets = queued.join(
        F.broadcast(partition_offsets), ["queue", "part"]
    ).select(
        "ids",
        "doc_id",
        "source",
        "queue",
        "doc_tokens",
        F.col("earlier") + F.col("place"),
    )
    lane_assignments = tasks.map_batches(
        with_offsets, packer.deal, _LANE_ASSIGNMENT_SCHEMA
    )
    return tasks.map_groups(lane_assignments, ["lane"], packer.fill, _SEQUENCE_SCHEMA)


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and ``ids``."""

    def add_ids(ids: Column, piece: Column) -> Column:
        return piece.withField(
            "ids", F.substring(ids, 4 * piece.offset + 1, 4 * piece.length)
        )

    with_ids = let(
        F.col("ids"),
        lambda ids: F.transform("pieces", lambda piece: add_ids(ids, piece)),
    )
    return sequences.select("sequence_id", F.inline_outer(with_ids))


def _largest_sources(df: DataFrame, limit: int) -> set[str]:
    counts = df.filter(F.col("source").isNotNull()).groupBy("source").count()
    return {
        row["source"] for row in counts.orderBy(F.desc("count"), "source").take(limit)
    }


def _enqueue(
    shared: Broadcast,
    queues: list[str | None],
    end_id: int,
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Tokenise a task's documents and record each one's task-local offset in its queue.

    The output ``part`` is the id of the first partition that the task reads.
    """
    encoder: tokens.Encoder = shared.value
    queue_ids = {source: queue for queue, source in enumerate(queues)}
    first_partition, queue_lengths = None, Counter()

    def enqueue(
        ids: bytes, doc_id: int | None, source: str | None, partition: int
    ) -> tuple:
        nonlocal first_partition
        first_partition = partition if first_partition is None else first_partition
        ids += encoder.pack([end_id])
        queue, length = (
            queue_ids.get(source, queue_ids[None]),
            len(ids) // encoder.dtype.itemsize,
        )
        queue_lengths[queue] += length
        return (
            ids,
            doc_id,
            source,
            queue,
            length,
            first_partition,
            queue_lengths[queue] - length,
        )

    for batch in batches:
        for rows in tasks.slices(batch[0], _TOKENISE_BATCH_SIZE):
            texts, *other_columns = batch[rows].columns
            columns = encoder.encode(texts), *(
                column.to_pylist() for column in other_columns
            )
            yield tasks.to_batch(map(enqueue, *columns), schema)


@dataclass(frozen=True)
class _Packer:
    """The map-side and reduce-side packing steps, which must use the same schedule."""

    schedule: RoundRobin
    layout: PackingConfig
    dtype: np.dtype

    def deal(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Assign documents to lanes, splitting any that cross a lane boundary."""
        windows_per_lane = self.layout.windows_per_lane
        itemsize = self.dtype.itemsize
        lanes = range(
            sum(self.schedule.lengths) // (windows_per_lane * self.layout.window) + 1
        )

        @functools.lru_cache(maxsize=4096)
        def get_lane_offsets(lane: int) -> list[int]:
            return next(self.schedule.boundaries(lane * windows_per_lane))

        def split_doc(
            ids, doc_id, source, queue, length, doc_offset
        ) -> Iterator[tuple]:
            start = 0
            while start < length:
                offset = doc_offset + start
                lane = (
                    bisect.bisect_right(
                        lanes, offset, key=lambda n: get_lane_offsets(n)[queue]
                    )
                    - 1
                )
                end = min(length, get_lane_offsets(lane + 1)[queue] - doc_offset)
                piece_ids = ids[start * itemsize : end * itemsize]
                yield lane, queue, offset, doc_id, source, length, start, piece_ids
                start = end

        for batch in batches:
            for chunk in tasks.chunks(*batch.columns):
                yield tasks.to_batch(
                    itertools.chain.from_iterable(map(split_doc, *chunk)), schema
                )

    def fill(self, lane: pa.Table) -> Iterator[tuple]:
        """Build one lane's sequences by dequeuing tokens according to the round-robin schedule."""
        window = self.layout.window
        itemsize = self.dtype.itemsize
        queues = defaultdict(deque)
        for row in lane.sort_by("place").to_pylist():
            doc_info = (row["doc_id"], row["source"], row["doc_tokens"])
            queues[row["queue"]].append(
                (doc_info, row["start"], memoryview(row["ids"]))
            )

        first_id = lane["lane"][0].as_py() * self.layout.windows_per_lane
        sequence_ids = range(first_id, first_id + self.layout.windows_per_lane)
        window_bounds = itertools.pairwise(self.schedule.boundaries(first_id))
        for sequence_id, (start_offsets, end_offsets) in zip(
            sequence_ids, window_bounds
        ):
            pieces, buffers, offset = [], [], 0
            for queue, pending in sorted(queues.items()):
                remaining = end_offsets[queue] - start_offsets[queue]
                while remaining:
                    doc_info, start, ids = pending.popleft()
                    length = min(remaining, len(ids) // itemsize)
                    if len(ids) > length * itemsize:
                        pending.appendleft(
                            (doc_info, start + length, ids[length * itemsize :])
                        )
                    pieces.append((*doc_info, start, length, offset))
                    buffers.append(ids[: length * itemsize])
                    offset = offset + length
                    remaining = remaining - length
            padded_length = offset if offset.bit_count() == 1 else window
            padded = np.full(padded_length, self.layout.pad_id, "<u4")
            padded[:offset] = np.frombuffer(b"".join(buffers), self.dtype)
            yield sequence_id, offset, padded.tobytes(), pieces
