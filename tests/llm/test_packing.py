"""Test sequence packing: lossless token round trips and the source mixture of each window."""

import itertools
import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logweir import session
from logweir.llm import jobs, packing, tokens
from logweir.llm.round_robin import RoundRobin
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import plan

SMALL_LAYOUT = packing.PackingConfig(window=64, windows_per_lane=5)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokens.default_vocab_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack(sequences, window):
    """Reassemble documents from packed sequences into a multiset of (doc_id, token IDs)."""
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert all(row["n_tokens"] == window for row in sequences[:-1])
    completed_docs = Counter()
    buffers_by_source = defaultdict(list)
    for row in sequences:
        token_ids = np.frombuffer(row["ids"], "<u4").tolist()
        offset = 0
        for piece in row["pieces"]:
            buffer = buffers_by_source[piece["source"]]
            assert (piece["offset"], piece["start"]) == (offset, len(buffer))
            buffer += token_ids[offset : offset + piece["length"]]
            offset += piece["length"]
            if len(buffer) == piece["doc_tokens"]:
                completed_docs[
                    piece["doc_id"], tuple(buffers_by_source.pop(piece["source"]))
                ] += 1
        assert offset == row["n_tokens"]
    assert not buffers_by_source
    return completed_docs


def by_source(sequence):
    return sum(
        (Counter({piece["source"]: piece["length"]}) for piece in sequence["pieces"]),
        Counter(),
    )


def test_sample_windows_match_corpus_source_proportions(spark, sample_dir, ids_of):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    tokens_by_doc = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in docs}
    packed_counts = Counter()
    source_counts = Counter()
    window_counts = defaultdict(Counter)
    for piece in sorted(jobs.packed_pieces(spark, sample_dir).collect()):
        doc_id, start, length, crc, doc_tokens, sequence_id, _, source = piece
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert crc == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
        source_counts[source] += length
        window_counts[sequence_id][source] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert len(window_counts) == math.ceil(packed_counts.total() / 2048)
    for window_index, (source, total) in itertools.product(
        range(len(window_counts) - 1), source_counts.items()
    ):
        assert abs(
            window_counts[window_index][source] - 2048 * total / packed_counts.total()
        ) <= len(source_counts)


def test_handles_edge_case_rows_and_more_sources_than_queues(spark, ids_of):
    docs = [
        (*row, None, [None, "a", "b", "c"][n % 4])
        for n, row in enumerate(make_edge_case_rows())
    ]
    config = packing.PackingConfig(max_queues=2, windows_per_lane=16)
    packed_df = packing.pack(
        with_clashing_columns(documents(spark, docs)), layout=config
    )
    expected = Counter((doc_id, tuple(ids_of(text))) for doc_id, text, *_ in docs)
    assert unpack(sorted(packed_df.collect()), 2048) == expected


def test_target_proportions_hold_until_source_is_exhausted(spark, ids_of):
    docs = [(n, prose(n, 30), None, "abbc"[n % 4]) for n in range(120)]
    mixture = {"a": 0.7, "b": 0.3}
    sequences = sorted(
        packing.pack(documents(spark, docs), None, mixture, SMALL_LAYOUT).collect()
    )
    assert unpack(sequences, 64) == Counter(
        (n, tuple(ids_of(text))) for n, text, *_ in docs
    )
    window_counts = [counts for counts in map(by_source, sequences) if counts["a"]][:-1]
    assert len(window_counts) > 4 * SMALL_LAYOUT.windows_per_lane
    # The deficit carries over, so rounding error does not accumulate within or across lanes.
    for num_windows, cumulative_counts in enumerate(
        itertools.accumulate(window_counts), 1
    ):
        assert (
            abs(cumulative_counts["a"] - 0.7 * 64 * num_windows) < 2
            and not cumulative_counts["c"]
        )


def test_low_max_offsets_preserves_output_and_shuffles_tokens_once(spark):
    docs_df = spark.range(120, numPartitions=12).selectExpr(
        "id AS doc_id", "repeat('word ', id % 17) AS text", "string(id % 2) AS source"
    )
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        three_task_df = packing.pack(
            docs_df, layout=replace(SMALL_LAYOUT, max_offsets=9)
        )
        assert plan(three_task_df).count("hashpartitioning") == 1
    assert sorted(three_task_df.collect()) == sorted(
        packing.pack(docs_df, layout=SMALL_LAYOUT).collect()
    )


@pytest.mark.parametrize("words, stored", [(3, 4), (4, 64), (63, 64)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, stored):
    [sequence] = packing.pack(
        documents(spark, [(1, "a " * words)]), layout=SMALL_LAYOUT
    ).collect()
    assert (sequence["n_tokens"], len(sequence["ids"])) == (words + 1, 4 * stored)


def test_handles_empty_input(spark):
    assert packing.pack(documents(spark, [])).isEmpty()


def test_schedule_matches_simulated_deficit_round_robin():
    weights = [Fraction(5, 8), Fraction(5, 16), Fraction(1, 16)]
    window = 10
    deficits, stream = [0, 0, 0], []
    for _, queue in itertools.product(range(50), range(3)):
        deficits[queue] += weights[queue] * window
        while deficits[queue] >= 1:
            deficits[queue] -= 1
            stream.append(queue)
    expected = [
        [stream[: n * window].count(queue) for queue in range(3)] for n in range(45)
    ]
    schedule = RoundRobin.start(window, [1000] * 3, weights)
    assert list(itertools.islice(schedule.boundaries(0), 45)) == expected


@pytest.mark.parametrize("weights", [[500, 37, 0, 211], [1, 3, 1, 1e-30], [0, 0, 0, 0]])
def test_schedule_resumes_from_any_window(weights):
    schedule = RoundRobin.start(7, [500, 37, 0, 211], weights)
    boundaries = list(schedule.boundaries(0))
    assert [sum(offsets) for offsets in boundaries] == [*range(0, 748, 7), 748]
    assert all(
        list(schedule.boundaries(n)) == boundaries[n:]
        for n in range(0, len(boundaries), 3)
    )


@pytest.mark.parametrize("file", [tokens.DEFAULT_VOCAB_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokens, "_WORDS_PER_GENERATION", 500)
    path = tokens.default_vocab_path().replace(tokens.DEFAULT_VOCAB_FILE, file)
    tokenizer = Tokenizer.from_file(path)
    encoder = tokens.Encoder.from_file(path)
    rng = random.Random(7)
    parts = [
        *map(chr, range(0x180)),
        *"abcÉß.,! " * 40,
        *"\u0301\u2028Σ",
        "'S",
        "<|endoftext|>",
    ]
    texts = [text or "" for _, text in make_edge_case_rows()[:-1]]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(1000)]
    for _ in range(2):
        for text, token_ids in zip(
            texts, encoder.encode(pa.array(texts).cast(pa.binary())), strict=True
        ):
            expected = tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(token_ids, encoder.dtype).tolist() == expected
