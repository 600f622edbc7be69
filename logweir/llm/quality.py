"""A quality classifier: an additive model over language-agnostic features of the full text.

Feature extraction and scoring run map-side. Only the features of a bounded sample of the labelled
documents are collected to the driver to fit the model.
"""

import math
import operator
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm import additive, tasks

_SENTENCE_ENDS = b".!?"
_CLAUSE_MARKS = b",;:'\"()-"
_SYMBOLS = bytes(set(string.punctuation.encode()) - set(_SENTENCE_ENDS + _CLAUSE_MARKS))
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_ends": _SENTENCE_ENDS,
    "clause_marks": _CLAUSE_MARKS,
    "symbols": _SYMBOLS,
    "white_space": string.whitespace.encode(),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [np.isin(range(256), list(members)) for members in _BYTE_CLASSES.values()], float
)

# Words up to this many bytes are mostly function words in any space-delimited language.
_SHORT_WORD_LENGTH = 3
_LONG_WORD_LENGTH = 20


class TextFeatures(NamedTuple):
    """Features of a text. Fields from ``short_words`` on are fractions of words, lines or bytes."""

    log_words: float
    log_words_per_line: float
    word_length: float
    byte_entropy: float
    short_words: float
    long_words: float
    distinct_words: float
    commonest_word: float
    doubled_words: float
    distinct_lines: float
    finished_lines: float
    upper_case: float
    digits: float
    sentence_ends: float
    clause_marks: float
    symbols: float
    white_space: float
    beyond_ascii: float


def measure(text: bytes) -> TextFeatures:
    """Extract the features of a text. All features are 0 for empty text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return TextFeatures(
        log_words=math.log1p(len(words)),
        log_words_per_line=math.log1p(len(words) / n_lines),
        word_length=lengths.sum() / n_words,
        byte_entropy=nonzero_freqs @ np.log2(1 / nonzero_freqs),
        short_words=np.count_nonzero(lengths <= _SHORT_WORD_LENGTH) / n_words,
        long_words=np.count_nonzero(lengths > _LONG_WORD_LENGTH) / n_words,
        distinct_words=len(word_counts) / n_words,
        commonest_word=max(word_counts.values(), default=0) / n_words,
        doubled_words=sum(map(operator.eq, words, words[1:])) / n_words,
        distinct_lines=len(set(lines)) / n_lines,
        finished_lines=sum(line[-1] in _SENTENCE_ENDS for line in lines) / n_lines,
        **dict(zip(_BYTE_CLASSES, _BYTE_CLASS_MATRIX @ byte_freqs)),
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: additive.BoostingConfig = additive.BoostingConfig(),
) -> additive.AdditiveModel:
    """Fit the model to at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values, null ids and labels without a
    document are ignored. Multiple labels for a document are averaged, and repeated documents are
    deduplicated. With no training examples, the model scores every text 0.5.
    """
    sample = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = (
        tasks.add_text_columns(
            labelled, lambda texts: zip(map(measure, texts)), "measures array<double>"
        )
        .select("doc_id", "measures", "label")
        .distinct()
        .orderBy("doc_id", "measures")
        .limit(max_examples)
        .toArrow()
    )
    features = examples["measures"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, len(TextFeatures._fields))
    return additive.fit(features, examples["label"].to_numpy(), boosting)


def score(
    docs: DataFrame, model: additive.AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that a row's ``text`` is of good quality.

    Each score depends only on the row's text, and null text is treated as empty.
    """

    def predict_batch(texts: list[bytes]) -> zip:
        return zip(model.probabilities(np.array([measure(text) for text in texts])))

    return tasks.add_text_columns(docs, predict_batch, f"`{output_col}` double")
