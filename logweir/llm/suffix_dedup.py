"""Exact substring deduplication, using a suffix array built by distributed prefix doubling.

A *window* of ``min_length`` bytes is a repeat if and only if its suffix matches an earlier one up
to that length. Suffixes are first ranked by a short prefix. Each round then sorts and re-ranks the
rank pairs of positions an increasing offset apart, until all are unique or the length is reached
(Manber and Myers, 1993). Positions that become unique are discarded from later rounds (Dementiev
et al., 2008).

One row per byte would make each sort thirty times the size of the corpus, so suffixes are first
grouped into segments (see :mod:`logweir.llm.segments`). A segment with a unique label contains only
unique windows. Identical segments are deduplicated to the first occurrence, since all their
suffixes tie. The rest are split into finer segments and then ranked suffix by suffix. Hashes are
only used to rule out matches; every match is verified by comparing bytes.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir import session
from logweir.llm import segments
from logweir.llm.columns import let, temp_column_name, to_utf8_bytes
from logweir.llm.sorted_runs import SortedRuns
from logweir.operators import skew
from logweir.scratch import Snapshot, materialize, snapshot_and_clean_up

_DOCUMENT_KEYS = ["id", "text_hash"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_SEGMENT_COLUMNS = ["label", *_POSITION_KEYS, "windows"]
_SEGMENT_BYTES_COLUMNS = [*_POSITION_KEYS, "windows", "bytes"]


@dataclass(frozen=True)
class PrefixDoublingConfig:
    """Minimum repeat length and performance settings. Only ``min_length`` affects the result.

    ``anchor_shares`` gives the anchor length for each segmentation pass, as a fraction of a window.
    The first round compares up to ``first_prefix`` bytes. Segments with different labels share no
    window, so labels are partitioned into at most ``max_waves`` batches (waves), each with about
    ``segments_per_task`` segments per shuffle partition. Waves are ranked sequentially to limit
    disk usage.
    """

    min_length: int = 100
    anchor_shares: tuple[float, ...] = (0.55, 0.95)
    first_prefix: int = 32
    segments_per_task: int = 150_000
    max_waves: int = 16

    @property
    def anchors(self) -> list[int]:
        """The anchor length for each segmentation pass."""
        return [
            math.ceil(fraction * self.min_length) for fraction in self.anchor_shares
        ]

    @property
    def lengths(self) -> list[int]:
        """The prefix length for each ranking round."""
        lengths = [self.min_length]
        while lengths[0] > self.first_prefix:
            lengths.insert(0, math.ceil(lengths[0] / 2))
        return lengths

    @property
    def stride(self) -> int:
        """The number of positions reserved per segment; exceeds any segment's length in bytes."""
        return 2 * self.min_length


def remove_repeats(
    docs: DataFrame, doubling: PrefixDoublingConfig = PrefixDoublingConfig()
) -> DataFrame:
    """Remove the bytes of each ``text`` that are covered by a window which also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Windows may overlap, never cross documents, and are matched against the original input. Adds or
    replaces these columns: ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans, zero-based
    and end-exclusive) and ``kept`` (the remaining text, binary as a span may split a character).

    A null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result. Different texts with the same id are ordered by hash.
    """
    if min(doubling.min_length, doubling.first_prefix) < 1:
        raise ValueError("lengths must be at least 1")
    key_columns = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64(to_utf8_bytes()).alias("text_hash"),
    ]
    join_key = temp_column_name("key")
    spans_col = temp_column_name("spans")
    texts = docs.select(to_utf8_bytes().alias("text"), *key_columns)
    with session.settings(docs.sparkSession, session.SHUFFLE_CLEANUP_CONF):
        spans_by_doc = snapshot_and_clean_up(
            _find_spans_to_remove, texts, doubling
        ).frame.toDF(join_key, spans_col)
    spans = F.coalesce(spans_col, F.array())
    return (
        docs.withColumn(join_key, F.struct(*key_columns))
        .join(spans_by_doc, join_key, "left")
        .withColumns(
            {
                "n_bytes": F.length(to_utf8_bytes()).cast("long"),
                "n_removed": F.aggregate(
                    spans,
                    F.lit(0).cast("long"),
                    lambda acc, span: acc + span["end"] - span["start"],
                ),
                "removed_spans": spans,
                "kept": let(to_utf8_bytes(), lambda text: _remove_spans(text, spans)),
            }
        )
        .drop(join_key, spans_col)
    )


def _find_spans_to_remove(
    texts: DataFrame, doubling: PrefixDoublingConfig
) -> DataFrame:
    """Return the merged spans to remove from each document that contains repeats."""
    span = F.struct("start", (F.col("last_start") + doubling.min_length).alias("end"))
    # A document's spans are spread across partitions, so map-side aggregation would not help.
    return (
        _find_repeated_windows(texts, doubling)
        .repartition(*_DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        .select(
            F.struct(*_DOCUMENT_KEYS).alias("document"),
            _merge_spans(F.col("spans")).alias("spans"),
        )
    )


def _find_repeated_windows(
    texts: DataFrame, doubling: PrefixDoublingConfig
) -> DataFrame:
    """Return each segment's first (``start``) and last (``last_start``) repeated window, if any.

    All windows in a segment overlap, so those two cover every window between them.
    """
    length, (coarsest_anchor, *finer_anchors) = doubling.min_length, doubling.anchors
    segments_df = segments.find_segments(texts, length, coarsest_anchor)
    label_runs = SortedRuns(
        segments_df, ["label"], _POSITION_KEYS, _SEGMENT_COLUMNS, any_first=True
    )
    candidates = Snapshot(
        _with_bytes(label_runs.frame, texts, length), segments=F.count("*")
    )
    label_runs.discard()
    wave_size = doubling.segments_per_task * session.get_shuffle_partitions(
        texts.sparkSession
    )
    num_waves = min(
        candidates.measured["segments"] // wave_size + 1, doubling.max_waves
    )
    last_start = (F.col("start") + F.col("windows") - 1).alias("last_start")
    repeats = []
    for wave_index in range(num_waves):
        wave = candidates.frame.filter(
            skew.assign_salt(F.lit(num_waves), "label") == wave_index
        )
        passes = [_deduplicate_segments(wave)]
        for anchor_len in finer_anchors:
            passes.append(
                _deduplicate_segments(
                    _refine_segments(passes[-1].filter("first"), length, anchor_len)
                )
            )
        repeats.append(
            _find_repeats_by_suffix_rank(passes[-1].filter("first"), doubling)
        )
        repeats += [
            df.filter("NOT first").select(*_POSITION_KEYS, last_start) for df in passes
        ]
    candidates.discard()
    return reduce(DataFrame.unionByName, repeats)


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Return duplicate segments, plus the ``first`` occurrences whose label is still shared."""
    return SortedRuns(
        segments_df,
        ["label", "bytes"],
        _POSITION_KEYS,
        _SEGMENT_BYTES_COLUMNS,
        rivals=True,
    ).frame


def _refine_segments(segments_df: DataFrame, length: int, anchor_len: int) -> DataFrame:
    parents = segments_df.selectExpr(
        "bytes AS text", *_DOCUMENT_KEYS, "start AS base", "bytes"
    )
    segment_bytes = F.substring(
        "bytes", F.col("start") + 1, F.col("windows") + length - 1
    )
    return (
        segments.find_segments(parents, length, anchor_len)
        .withColumns({"bytes": segment_bytes, "start": F.col("base") + F.col("start")})
        .select("label", *_SEGMENT_BYTES_COLUMNS)
    )


def _with_bytes(segments_df: DataFrame, texts: DataFrame, min_length: int) -> DataFrame:
    """Add each segment's ``bytes``, shuffling each text once regardless of its segment count."""
    segments_by_doc = segments_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_set(F.struct("start", "windows", "label")).alias("segments")
    )

    def add_bytes(text: Column, segment: Column) -> Column:
        segment_bytes = F.substring(
            text, segment["start"] + 1, segment["windows"] + min_length - 1
        )
        return segment.withField("bytes", segment_bytes)

    # Adjacent segments overlap, so sorting them improves compression.
    ordered = F.sort_array("segments")
    with_bytes = let(
        F.col("text"),
        lambda text: F.transform(ordered, lambda segment: add_bytes(text, segment)),
    )
    joined = texts.dropDuplicates(_DOCUMENT_KEYS).join(segments_by_doc, _DOCUMENT_KEYS)
    return joined.select(*_DOCUMENT_KEYS, F.inline_outer(with_bytes))


def _find_repeats_by_suffix_rank(
    segments_df: DataFrame, doubling: PrefixDoublingConfig
) -> DataFrame:
    """Rank the segments' suffixes by prefix doubling and return the repeated windows."""
    # Segment ids follow corpus order, so a smaller position means an earlier occurrence.
    sorted_df = segments_df.select(*_SEGMENT_BYTES_COLUMNS).orderBy(*_POSITION_KEYS)
    indexed_segments = Snapshot(
        sorted_df.withColumn("segment", F.monotonically_increasing_id())
    )
    ranks = _rank_windows(indexed_segments.frame, doubling)
    offset = (F.col("position") % doubling.stride).cast("int")
    repeats = materialize(
        ranks.frame.filter(~F.col("first"))
        .groupBy(F.expr(f"position div {doubling.stride}").alias("segment"))
        .agg(F.min(offset).alias("low"), F.max(offset).alias("high"))
        .join(indexed_segments.frame, "segment")
        .selectExpr(
            *_DOCUMENT_KEYS, "start + high AS last_start", "start + low AS start"
        )
    )
    ranks.discard()
    indexed_segments.discard()
    return repeats


def _rank_windows(
    indexed_segments: DataFrame, doubling: PrefixDoublingConfig
) -> SortedRuns:
    """Return the suffix array entries that are still tied after the final doubling round."""

    def rank_by_keys(df: DataFrame, keys: list[str], length: int) -> SortedRuns:
        is_final = length == doubling.min_length
        return SortedRuns(
            df, keys, ["position"], ["position", "windows"], any_first=not is_final
        )

    length, *remaining_lengths = doubling.lengths
    offset = F.col("offset")
    prefixes = (
        skew.spread(indexed_segments.select("segment", "windows", "bytes"), "segment")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length("bytes") - length))
        )
        .filter(_is_offset_needed(offset, length, doubling))
        .select(
            F.substring("bytes", offset + 1, length).alias("prefix"),
            (F.col("segment") * doubling.stride + offset).alias("position"),
            "windows",
        )
    )
    ranks = rank_by_keys(prefixes, ["prefix"], length)
    for next_length in remaining_lengths:
        if not ranks.has_ties():
            break
        is_needed = _is_offset_needed(
            F.col("position") % doubling.stride, next_length, doubling
        )
        step = next_length - length
        pairs = Snapshot(
            _build_rank_pairs(ranks.frame, step, doubling.stride).filter(is_needed)
        )
        ranks.discard()
        ranks = rank_by_keys(pairs.frame, ["head", "tail"], next_length)
        pairs.discard()
        length = next_length
    return ranks


def _build_rank_pairs(ranks: DataFrame, step: int, stride: int) -> DataFrame:
    """Pair each rank with the one ``step`` positions later; drop the row if that one was unique."""
    position = F.col("position")
    offset = position % stride
    window_spec = Window.partitionBy(position - offset + offset % step).orderBy(
        "position"
    )
    return (
        ranks.select(
            F.col("rank").alias("head"),
            F.lead("rank").over(window_spec).alias("tail"),
            F.lead("position").over(window_spec).alias("next"),
            "position",
            "windows",
        )
        .filter(F.col("next") == position + step)
        .drop("next")
    )


def _is_offset_needed(
    offset: Column, length: int, doubling: PrefixDoublingConfig
) -> Column:
    """Return whether later rounds need the prefix at this offset for any window of the segment."""
    remaining_lengths = doubling.lengths[doubling.lengths.index(length) :]
    shifts = {0}
    for shorter, longer in zip(remaining_lengths, remaining_lengths[1:]):
        shifts |= {shift + longer - shorter for shift in shifts}
    in_range = [
        (offset >= shift) & (offset < F.col("windows") + shift)
        for shift in sorted(shifts)
    ]
    return reduce(operator.or_, in_range)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(
            F.get(spans, index - 1)["end"] < F.get(spans, index)["start"], F.lit(True)
        )

    return F.zip_with(
        F.filter(spans, lambda _, index: has_gap_before(index)),
        F.filter(spans, lambda _, index: has_gap_before(index + 1)),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(text)),
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    # Casting between binary and string preserves the bytes.
    return F.array_join(gaps, "").cast("binary")
