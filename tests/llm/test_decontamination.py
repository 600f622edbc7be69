"""Test benchmark decontamination against a brute-force n-gram lookup. Benchmark items are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from logweir.llm import decontamination, jobs
from logweir.llm.decontamination import DecontaminationConfig
from tests.llm.corpus import (
    to_multiset,
    documents,
    frame,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import plan

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")
QUESTION = " ".join(f"w{n}" for n in range(13))


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowered))


def brute_force(texts, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = Counter()
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
        results[
            doc_id,
            len(words),
            len(hit_positions),
            sorted_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1
    return results


def test_sample_overlap_matches_brute_force_without_shuffle(spark, sample_dir):
    texts = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = Counter(
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in brute_force(texts, items)
    )
    result_df = jobs.benchmark_overlap(spark, sample_dir)
    assert to_multiset(result_df) == expected and any(row[-1] for row in expected)
    assert "Exchange" not in plan(result_df)


@pytest.mark.parametrize(
    "automaton_words", [10_000, 100], ids=["one pass", "several passes"]
)
def test_overlapping_and_nested_items_match_brute_force(spark, automaton_words):
    rng = random.Random(6)
    items, texts = (
        [
            (n, " ".join(rng.choices("aBc", k=rng.randint(3, max_words))))
            for n in range(count)
        ]
        for count, max_words in ((30, 14), (300, 25))
    )
    config = DecontaminationConfig(window=6, automaton_words=automaton_words)
    result_df = decontamination.flag_contamination(
        documents(spark, texts), frame(spark, items, ITEMS_SCHEMA), config
    )
    assert to_multiset(result_df, *RESULT_COLUMNS) == brute_force(
        texts, items, window=6
    )


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (2, QUESTION),
        (10, QUESTION),
        (10, "ONE!"),
        (None, prose(908)),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        *make_edge_case_rows(),
        *[(n, QUESTION + " x" * n) for n in (247, 248)],
        (1, QUESTION[3:]),
    ]
    input_dfs = documents(spark, texts), frame(spark, items, ITEMS_SCHEMA)
    result_df = decontamination.flag_contamination(
        *map(with_clashing_columns, input_dfs)
    )
    assert to_multiset(result_df, *RESULT_COLUMNS) == brute_force(texts, items)


def test_longest_match_does_not_span_items(spark):
    items_df = frame(
        spark, [(1, f"{QUESTION} a b"), (2, "c d"), (3, "x y c d z")], ITEMS_SCHEMA
    )
    texts = [(1, f"{QUESTION} a b c d"), (2, "x y c d"), (3, QUESTION[3:])]
    result_df = decontamination.flag_contamination(documents(spark, texts), items_df)
    assert to_multiset(result_df, "n_hit", "longest_match") == Counter(
        [(17, 15), (2, 2), (0, 0)]
    )


def test_drops_contaminated_documents_and_strips_matches_below_threshold(spark):
    quoted = QUESTION.upper().replace(" ", ",\n")
    texts = [
        (1, f"Q: {QUESTION}?"),
        (2, f"{prose(2, 300)} «x» {quoted}. End"),
        (3, "é"),
        (4, None),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    cleaned_df = decontamination.decontaminate(
        docs_df, frame(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    )
    assert cleaned_df.columns == docs_df.columns
    expected = [(2, f"{prose(2, 300)} «x» . End"), *texts[2:]]
    assert to_multiset(cleaned_df, "doc_id", "text", "items") == Counter(
        (*row, "own") for row in expected
    )


def test_short_item_is_stripped_only_when_it_reaches_coverage_threshold(spark):
    items_df = frame(spark, [(1, "Yes"), (2, QUESTION)], ITEMS_SCHEMA)
    filler = prose(1, 300)
    texts = [(1, f"Yes, {filler}"), (2, f"Yes, {filler} {QUESTION}"), (3, "Yes, sir")]
    result_df = decontamination.flag_contamination(documents(spark, texts), items_df)
    assert to_multiset(result_df, "n_hit", "contaminated", "clean_text") == Counter(
        [
            (1, False, f"Yes, {filler}"),
            (14, False, f"Yes, {filler} "),
            (1, True, ", sir"),
        ]
    )


def test_handles_empty_input(spark):
    empty_items_df = frame(spark, [], ITEMS_SCHEMA)
    assert decontamination.flag_contamination(
        documents(spark, []), empty_items_df
    ).isEmpty()
    result_df = decontamination.flag_contamination(
        documents(spark, [(1, "a b")]), empty_items_df
    )
    assert to_multiset(result_df, *RESULT_COLUMNS) == {(1, 2, 0, (), False): 1}
