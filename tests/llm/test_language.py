"""Test language identification: exact code lengths and accuracy on held-out documents."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from logweir import session
from logweir.llm import jobs, language, ppm, tasks
from tests.llm.corpus import (
    to_multiset,
    documents,
    frame,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import sum_shuffle_metric

OTHER_SYLLABLES = "brr sch ück pf ang zw".split()
TRAINING_ROWS = [
    *[(n, prose(n), "soft") for n in range(20)],
    *[(n, prose(n, syllables=OTHER_SYLLABLES), "hard") for n in range(20, 40)],
    (40, None, "soft"),
    (41, "no label", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        with_clashing_columns(documents(spark, TRAINING_ROWS)), order=3
    )


@pytest.fixture(scope="module")
def sharded_model(spark):
    """Train a multi-shard model that broadcasts the costs of only 20 n-grams."""
    memory_limits = language.MemoryLimits(broadcast_costs=40, rows_per_task=1000)
    return language.train(documents(spark, TRAINING_ROWS), memory=memory_limits)


def contexts(text, order):
    """Yield each byte of the text with its contexts, longest first."""
    padded = b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        yield padded[pos], [
            padded[pos - length : pos] for length in range(order, -1, -1)
        ]


def compute_reference_bits(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for byte, byte_contexts in contexts(training_text, order):
            for context in byte_contexts:
                counts_by_context[context][byte] += 1
    bits = 0
    for byte, byte_contexts in contexts(text, order):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, byte_contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("which", ["model", "sharded_model"])
def test_code_lengths_match_reference_coder(spark, request, which):
    model = request.getfixturevalue(which)
    texts = [prose(99), "", "k", "Unseen 😀 bytes", prose(98, 2000, OTHER_SYLLABLES)]
    actual = language.code_lengths(
        documents(spark, enumerate(texts * 2)), model
    ).collect()
    assert len(actual) == len(texts)
    for lang_index, lang in enumerate(["hard", "soft"]):
        training_texts = [
            text for _, text, label in TRAINING_ROWS if text and label == lang
        ]
        for text in texts:
            bits = dict(actual)[hashlib.sha256(text.encode()).digest()][lang_index]
            assert bits == pytest.approx(
                compute_reference_bits(training_texts, text, model.forest.order)
            )


@pytest.mark.parametrize("order", [0, 1, 2, ppm.MAX_ORDER])
def test_lower_order_contexts_count_duplicates_and_skip_empty_rows(spark, order):
    training_texts = [prose(1, 30), prose(1, 30), "k", "", None]
    docs_df = documents(
        spark,
        [*[(1, text, "soft") for text in training_texts], (None, "no label", None)],
    )
    model = language.train(
        docs_df, order, language.MemoryLimits(broadcast_costs=5, rows_per_task=50)
    )
    text = f"{prose(2, 30)} unseen"
    ((_, bits),) = language.code_lengths(documents(spark, [(1, text)]), model).collect()
    assert bits == pytest.approx(
        [compute_reference_bits(filter(None, training_texts), text, order)]
    )


def test_shuffles_only_highest_order_and_order_one_ngrams(spark, model):
    def count_distinct_ngrams(order):
        labelled = [
            (lang, text.encode()) for _, text, lang in TRAINING_ROWS if text and lang
        ]
        return len(
            {
                (lang, ngram)
                for lang, text in labelled
                for ngram in ppm.grams(text, order)
            }
        )

    lengths_df = model.forest.code_lengths(
        frame(spark, [(1, 0)], "owner long, gram long")
    )
    assert len(lengths_df.collect()) == 1
    ngram_count = count_distinct_ngrams(model.forest.order) + count_distinct_ngrams(1)
    assert sum_shuffle_metric(lengths_df, "shuffleRecordsWritten") == ngram_count + 1


def test_cost_lookup_does_not_shuffle_texts_without_rare_ngrams(spark, model):
    def count_shuffled_rows(texts):
        with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            lengths_df = language.code_lengths(
                documents(spark, enumerate(texts)), model
            )
            assert len(lengths_df.collect()) == len(texts)
        return sum_shuffle_metric(lengths_df, "shuffleRecordsWritten")

    assert count_shuffled_rows(
        ["Unseen", *map(prose, range(20))]
    ) == count_shuffled_rows(["Unseen"])


def test_costs_are_independent_of_chunk_size(sharded_model, monkeypatch):
    texts = [
        prose(99).encode(),
        b"",
        b"k",
        prose(98, syllables=OTHER_SYLLABLES).encode(),
    ]
    expected = [
        (pytest.approx(bits), rare_ngrams)
        for bits, rare_ngrams in sharded_model.common.add_up(texts)
    ]
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 50)
    assert expected == list(sharded_model.common.add_up(texts))


def test_sharded_model_is_normalised_and_respects_broadcast_limit(spark, sharded_model):
    assert sharded_model.common.bits[:, :-1].shape == (2, 20)
    ngrams = ppm.grams(prose(1, 5).encode() + b" schpf?", sharded_model.forest.order)
    continuations = ((ngrams[:, None] & ~255) + np.arange(256)).ravel().tolist()
    ngrams_df = frame(spark, enumerate(continuations), "owner long, gram long")
    bits = np.array(
        [
            lengths
            for _, lengths in sorted(
                sharded_model.forest.code_lengths(ngrams_df).collect()
            )
        ]
    )
    assert np.exp2(-bits).reshape(len(ngrams), 256, 2).sum(axis=1) == pytest.approx(1)


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = jobs.document_languages(spark, sample_dir).collect()
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.97


def test_handles_edge_case_rows(spark, model):
    texts = [
        *make_edge_case_rows(),
        (1, "12 + 3"),
        (2, prose(2, syllables=OTHER_SYLLABLES)),
    ]
    result_df = language.detect_language(
        with_clashing_columns(documents(spark, texts)), model
    )
    predictions = to_multiset(result_df, "doc_id", "lang_pred", "score")
    assert predictions.total() == len(texts)
    assert {row[0] for row in predictions if row[1:] == ("und", 0)} == {
        900,
        901,
        902,
        None,
        1,
    }
    assert (
        predictions[2, "hard", 1]
        == predictions[2**62, "soft", 1]
        == predictions[905, "soft", 1] / 2
        == 1
    )


def test_breaks_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    result_df = language.detect_language(docs_df, language.train(docs_df))
    assert to_multiset(result_df, "lang_pred", "score") == {("a", 0.5): 2}


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert language.detect_language(empty_df, model).isEmpty()
    result_df = language.detect_language(
        documents(spark, [(1, "text")]), language.train(empty_df)
    )
    assert to_multiset(result_df, "lang_pred") == {("und",): 1}
