"""Test substring deduplication against a brute-force sliding-window search."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from logweir.llm import jobs, segments, suffix_dedup
from logweir.llm.sorted_runs import SortedRuns
from logweir.llm.suffix_dedup import PrefixDoublingConfig
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept")


def brute_force(texts, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(texts), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        content = (text or "").encode()
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - min_length + 1):
            window = content[start : start + min_length]
            if window in seen:
                removed_mask[start : start + min_length] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        spans = tuple(zip(boundaries[::2], boundaries[1::2]))
        results[doc_id, text] = (
            doc_id,
            len(content),
            int(removed_mask.sum()),
            spans,
            retained_bytes,
        )
    return Counter(results[row] for row in texts)


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = Counter(
        (*counts, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in brute_force(texts, 100)
    )
    assert to_multiset(jobs.repeated_passages(spark, sample_dir)) == expected


def test_handles_boundaries_frequent_passages_and_edge_case_rows(spark):
    passage = "".join(random.Random(0).choices("ABCDEFGH", k=300))
    texts = [
        (1, passage),
        (2, f"x{passage[:99]}y"),
        (3, f"x{passage[200:]}y"),
        (4, "a" * 5000),
        (5, "éñ" * 400),
        (8, "only here " * 12),
        (6, f"ë{passage[100:200]}é"),
        (7, f"ī{passage[100:200]}è"),
        *[(100 + n, f"{prose(n, 9)} {passage} {prose(-n, 9)}") for n in range(200)],
        *[(400 + n, prose(0, 200)) for n in range(200)],
        *make_edge_case_rows(),
    ]
    result_df = suffix_dedup.remove_repeats(
        with_clashing_columns(documents(spark, texts))
    )
    assert to_multiset(result_df, *RESULT_COLUMNS) == brute_force(texts, 100)


@pytest.mark.parametrize(
    "doubling",
    [
        PrefixDoublingConfig(13, first_prefix=2),
        PrefixDoublingConfig(10, first_prefix=5, segments_per_task=1, max_waves=2),
    ],
    ids=["uneven rounds", "two waves"],
)
def test_random_binary_alphabet_texts_match_brute_force(spark, doubling):
    rng = random.Random(3)
    texts = [(n, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(80)]
    result_df = suffix_dedup.remove_repeats(documents(spark, texts), doubling)
    assert to_multiset(result_df, *RESULT_COLUMNS) == brute_force(
        texts, doubling.min_length
    )


def test_periodic_and_shared_substrings_match_brute_force(spark):
    rng, texts = random.Random(8), [(0, prose(0))]
    for doc_id in range(1, 400):
        pattern = "".join(
            rng.choices("abcé", k=rng.choice([1, 2, 3, 7, 20, 45, 46, 47, 99, 101]))
        )
        sources = [
            pattern * 300,
            rng.choice(texts)[1],
            rng.choice(texts)[1],
            prose(doc_id),
        ]
        parts = [
            source[rng.randrange(len(source)) :][: rng.randint(60, 220)]
            for source in sources
        ]
        texts.append((doc_id * 7919 % 1009, "".join(rng.sample(parts, 4))))
    result_df = suffix_dedup.remove_repeats(documents(spark, texts))
    assert to_multiset(result_df, *RESULT_COLUMNS) == brute_force(texts, 100)


@pytest.mark.parametrize(
    "texts", [[], [(1, prose(1)), (2, "short")]], ids=["empty", "no repeat"]
)
def test_input_without_duplicates_is_unchanged(spark, texts):
    result_df = suffix_dedup.remove_repeats(documents(spark, texts))
    assert to_multiset(result_df, *RESULT_COLUMNS) == brute_force(texts, 100)


def test_segments_cover_each_window_once_with_content_defined_label(monkeypatch):
    monkeypatch.setattr(segments, "_WINDOWS_AT_ONCE", 70)
    texts = [b"", prose(4, 50).encode(), b"short", b"abc" * 200, b"x" * 100, b""]
    actual = [
        (text_index, offset, label)
        for label, start, num_windows, text_index in zip(
            *segments.segment_texts(texts, 100, 60)
        )
        for offset in range(start, start + num_windows)
    ]
    assert actual == [
        (
            text_index,
            offset,
            segments.segment_texts([text[offset : offset + 100]], 100, 60)[0][0],
        )
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 99)
    ]


def test_hot_key_is_ranked_consistently_across_tasks(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    isolated_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    skewed_df = isolated_session.range(600).selectExpr(
        "id", "IF(id BETWEEN 100 AND 499, 50, id div 2) AS key"
    )
    ranked = sorted(
        SortedRuns(skewed_df, ["key"], ["id"], ["key", "id"]).frame.collect()
    )
    assert len(ranked) == 600
    for prev_row, row in zip(ranked, ranked[1:]):
        assert (
            row["first"]
            == (row["key"] > prev_row["key"])
            == (row["rank"] > prev_row["rank"])
        )
        assert row["rank"] >= prev_row["rank"]
