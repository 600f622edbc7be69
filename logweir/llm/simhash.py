"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are reduced to 64-bit fingerprints before any shuffle. Fingerprints are deduplicated before
searching for pairs, so many exact duplicates cost no more than a single document.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm import byte_index, tasks
from logweir.llm.columns import temp_column_name, to_utf8_bytes
from logweir.operators import components
from logweir.scratch import materialize

_SEED = 42
_HASHES_PER_CHUNK = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, and the maximum Hamming distance between linked fingerprints."""

    shingle_words: int = 3
    max_distance: int = 2


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the bits set in more than half of a text's XXH64 shingle hashes, as a signed long.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Repeated shingles count
    each time. A text with too few words is a single shingle, and one with none has fingerprint 0.
    """
    words = text.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(
        b" ".join, zip(*[itertools.islice(words, offset, None) for offset in offsets])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def group(docs: DataFrame, config: SimHashConfig = SimHashConfig()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all are null.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. Sharing an id does
    not link two rows. Other columns are ignored.
    """
    labelled = _connected_components(docs, config)
    min_ids = materialize(
        labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    return labelled.join(min_ids, "label").select(
        "doc_id", "fingerprint", "component_id"
    )


def deduplicate(docs: DataFrame, config: SimHashConfig = SimHashConfig()) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`group` component, with all columns.

    Null ids sort last. If rows tie, including exact duplicates, exactly one is kept.
    """
    doc_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64(to_utf8_bytes()).alias("text_hash"),
    )
    labelled = _connected_components(
        docs.select(doc_key.alias("doc_id"), "text"), config
    )
    key_counts = materialize(labelled.groupBy("label", "doc_id").count())
    min_keys = materialize(
        key_counts.groupBy("label").agg(F.min("doc_id").alias("first"))
    )
    # Only keys to drop, and retained keys with duplicate rows, are joined back to the texts.
    join_key = temp_column_name("key")
    keep_col = temp_column_name("stays")
    keep_flags = materialize(
        key_counts.join(min_keys, "label")
        .withColumn(keep_col, F.col("doc_id") == F.col("first"))
        .filter(~F.col(keep_col) | (F.col("count") > 1))
        .select(F.col("doc_id").alias(join_key), keep_col)
    )
    keyed = docs.withColumn(join_key, doc_key)
    deduped = keyed.join(keep_flags, join_key, "left_anti")
    duplicate_keys = keep_flags.filter(F.col(keep_col))
    if not duplicate_keys.isEmpty():
        deduped = deduped.unionByName(
            keyed.join(duplicate_keys, join_key, "left_semi").dropDuplicates([join_key])
        )
    return deduped.drop(join_key)


def _connected_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and component ``label``.

    The label is the component's smallest fingerprint. Here and in the callers, both sides of a join
    are materialized first so that adaptive query execution can split skewed keys.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[tuple]:
        return [(fingerprint(text, config.shingle_words),) for text in texts]

    texts = docs.select("doc_id", "text")
    fingerprints = materialize(
        tasks.add_text_columns(texts, compute_fingerprints, "fingerprint long").drop(
            "text"
        )
    )
    vertices = materialize(fingerprints.select("fingerprint").distinct())
    edges = byte_index.find_spanning_edges(vertices, config.max_distance)
    labels = components.merge_labels(
        vertices.withColumn("label", F.col("fingerprint")), edges
    )
    return materialize(fingerprints.join(materialize(labels), "fingerprint"))
