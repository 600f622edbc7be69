"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from logweir.llm import byte_index, jobs, simhash
from tests.llm.corpus import (
    to_multiset,
    documents,
    frame,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force(texts):
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in texts
    ]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    components = find_connected_components(distinct, find_close_pairs(distinct, 2))
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return Counter(
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in fingerprints
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = brute_force(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    actual = to_multiset(jobs.near_duplicate_groups(spark, sample_dir))
    assert actual == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


def test_groups_near_duplicates_and_edge_case_rows(spark):
    texts = [
        *make_edge_case_rows(),
        *[(n, f"{prose(0, 900)} {prose(n, 3)}".title()) for n in range(60)],
    ]
    actual = simhash.group(with_clashing_columns(documents(spark, texts))).collect()
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert Counter(unsigned_rows) == brute_force(texts)


@pytest.mark.parametrize(
    "max_distance, shard_size", [(2, 512), (2, 2), (3, 40), (0, 512)]
)
def test_shard_splitting_preserves_connected_components(
    spark, max_distance, shard_size
):
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    signed = {fingerprint - 2**63 for fingerprint in fingerprints}
    fingerprints_df = frame(spark, zip(signed), "fingerprint long")
    edges = byte_index.find_spanning_edges(
        fingerprints_df, max_distance, shard_size
    ).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_close_pairs(signed, max_distance)
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    expected = [
        (1, prose(1)),
        (2, None),
        (3, prose(3)),
        (3, prose(4)),
        (None, prose(5)),
    ]
    duplicates = [
        (1, prose(1)),
        (9, prose(1)),
        (None, prose(3)),
        (8, ""),
        (None, prose(5)),
    ]
    docs_df = with_clashing_columns(documents(spark, duplicates + expected))
    result_df = simhash.deduplicate(docs_df)
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df, "doc_id", "text") == Counter(expected)


def test_handles_empty_input(spark):
    assert simhash.group(documents(spark, [])).isEmpty()
