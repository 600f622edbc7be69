"""Test nearest-neighbour search against a brute-force pairwise search."""

import itertools
import math

import numpy as np
import pytest

from logweir.llm import jobs, neighbours
from tests.llm.corpus import frame, read_sample_rows, with_clashing_columns
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
SMALL_TILES = neighbours.TilingConfig(
    query_rows=8, candidate_rows=40, tiles_per_stripe=3
)


def brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (
                -list(itertools.accumulate(a * b for a, b in zip(query, vector)))[-1],
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


def test_sample_embeddings_have_full_recall_and_exact_scores(spark, sample_dir):
    vectors = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    queries = [row for row in vectors if row[0] % 20 == 0]
    assert rows(jobs.nearest_neighbours(spark, sample_dir)) == brute_force(
        queries, vectors, 20
    )


def test_quantised_search_is_exact_for_ties_duplicates_and_extreme_norms(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=12)
    matrix = np.vstack(
        [
            rng.normal(size=(100, 12)) * 10.0 ** rng.integers(-20, 1, size=(100, 1)),
            np.tile(centre, (150, 1)),
            centre + rng.normal(size=(100, 12)) * 1e-5,
            rng.integers(1, 3, size=(50, 12)),
        ]
    )
    vectors = list(enumerate(rng.permutation(matrix).astype(np.float32).tolist(), -50))
    input_dfs = [
        frame(spark, records, VECTORS_SCHEMA) for records in (vectors[::9], vectors)
    ]
    assert rows(neighbours.search(*input_dfs, 5, SMALL_TILES)) == brute_force(
        vectors[::9], vectors, 5
    )


def test_ignores_invalid_rows_and_duplicate_ids(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-1.0, 0.0]),
        (3, [0.5, 0.5]),
        (4, [1.0]),
        (5, [2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        valid_rows[0],
        (3, [7.0, 7.0]),
    ]
    vectors_df = with_clashing_columns(
        frame(spark, valid_rows + edge_case_rows, VECTORS_SCHEMA)
    )
    assert rows(neighbours.search(vectors_df, vectors_df)) == brute_force(
        valid_rows, valid_rows, 20
    )


@pytest.mark.parametrize(
    "queries, candidates", [([], [(1, [1.0])]), ([(1, [1.0])], [])]
)
def test_empty_queries_or_candidates_return_no_rows(spark, queries, candidates):
    result_df = neighbours.search(
        frame(spark, queries, VECTORS_SCHEMA), frame(spark, candidates, VECTORS_SCHEMA)
    )
    assert result_df.isEmpty()


def test_error_bounds_prune_most_pairs():
    vectors = np.random.default_rng(2).normal(size=(1100, 64)).astype(np.float32)
    query_block, candidate_block = (
        neighbours._Block.quantise(np.arange(1100)[row_slice], vectors[row_slice])
        for row_slice in (slice(100), slice(100, None))
    )
    assert (
        neighbours._TopKHeap(query_block, 20)
        ._survivors(slice(None), candidate_block)
        .mean()
        < 0.05
    )
