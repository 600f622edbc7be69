"""Test the quality classifier and its additive model on held-out rows."""

import zlib

import numpy as np
import pytest

from logweir.llm import additive, jobs, quality
from tests.llm.corpus import (
    to_multiset,
    documents,
    frame,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed):
    """Generate low-quality text by inserting symbol noise between words."""
    return prose(seed).replace(" ", "### ")


def held_out_accuracy(label_fn, config):
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = label_fn(*features.T).astype(float)
    model = additive.fit(features[:3000], labels[:3000], config)
    return (
        np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:]),
        model,
    )


def test_main_effects_learn_nonlinear_boundary():
    accuracy, _ = held_out_accuracy(
        lambda a, b, *_: a**2 + b**2 < 0.6, additive.BoostingConfig(pairs=0)
    )
    assert accuracy > 0.96


def test_learning_xor_requires_pairwise_interaction():
    def exclusive_or(a, b, c, d, e):
        return (b > 0) != (e > 0)

    baseline_accuracy, _ = held_out_accuracy(
        exclusive_or, additive.BoostingConfig(pairs=0)
    )
    accuracy, model = held_out_accuracy(exclusive_or, additive.BoostingConfig(pairs=1))
    assert baseline_accuracy < 0.6 and accuracy > 0.95
    assert model.terms[-1].features == (1, 4)


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = jobs.quality_scores(spark, sample_dir).collect()
    for doc_id, held_out, score, predicted in predictions:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for label in (0, 1):
        class_rows = [
            row
            for row in predictions
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in class_rows]) > 0.9


def test_computes_text_features():
    features = quality.measure(b"Go go go!\n\nGo go go!\n# 12")
    assert (
        features.distinct_words,
        features.commonest_word,
        features.doubled_words,
    ) == (5 / 8, 2 / 8, 0)
    assert (features.distinct_lines, features.finished_lines) == (2 / 3, 2 / 3)
    assert (features.upper_case, features.digits, features.symbols) == pytest.approx(
        (0.08, 0.08, 0.04)
    )
    assert not any(quality.measure(b""))


def test_handles_edge_case_rows_and_labels_with_sample_limit(spark):
    texts = [
        *[(n, (junk, prose)[n % 2](n)) for n in range(200)],
        *make_edge_case_rows(),
    ]
    labels = [
        *[(n, n % 2) for n in range(150)],
        (None, 1),
        (1, None),
        (3, 7),
        (777, 0),
        (905, 1),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    model = quality.train(
        docs_df, with_clashing_columns(frame(spark, labels * 2, LABELS_SCHEMA)), 100
    )
    scores = to_multiset(quality.score(docs_df, model), "doc_id", "score")
    assert scores.total() == len(texts) and all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores.keys())
    assert score_by_id[900] == score_by_id[901]
    assert all((score_by_id[n] >= 0.5) == n % 2 for n in range(150, 200))


def test_handles_empty_input(spark):
    model = quality.train(documents(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert quality.score(documents(spark, []), model).isEmpty()
    assert to_multiset(
        quality.score(documents(spark, [(1, "text")]), model), "score"
    ) == {(0.5,): 1}
