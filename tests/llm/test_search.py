from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casewatch.llm.search import SortedLists, quantise, top_k_search
from tests.builders import rows
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(hits)


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 80), st.integers(1, 5), st.integers(1, 7))
def test_threshold_algorithm_matches_full_scan(seed, n_rows, n_dims, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (n_rows, n_dims))
    queries = rng.integers(-3, 4, (6, n_dims))
    query_indices, hit_indices, scores = SortedLists(vectors).best(queries, k)
    for query_index, query in enumerate(queries):
        expected_indices = np.argsort(-(vectors @ query), kind="stable")[:k]
        assert (
            hit_indices[query_indices == query_index].tolist()
            == expected_indices.tolist()
        )
        assert (
            scores[query_indices == query_index].tolist()
            == (vectors[expected_indices] @ query).tolist()
        )


def test_search_stops_early_when_upper_bound_cannot_exceed_kth_score():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    index = SortedLists(vectors)
    index.best(np.array([[5, -3]]), 5)
    assert index.n_scored < len(vectors) / 10


@pytest.mark.parametrize("block_rows", [16, 8192])
def test_result_is_invariant_to_block_size_with_duplicate_vectors(spark, block_rows):
    random_vectors = np.random.default_rng(1).integers(-9, 10, (120, 6)).tolist()
    vectors = {
        vec_id: random_vectors[vec_id * (vec_id % 3 > 0)] for vec_id in range(120)
    }
    vectors_df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    hits_df = top_k_search(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 5, block_rows=block_rows
    )
    assert rows(hits_df) == brute_force_top_k(vectors, list(range(0, 120, 4)), 5)


def test_scores_are_exact_beyond_double_precision(spark):
    vectors = {0: [2**30 + 1, 1], 1: [2**30 + 1, 0], 2: [2**30 + 1, 1]}
    vectors_df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    assert rows(top_k_search(vectors_df, vectors_df, 2)) == brute_force_top_k(
        vectors, [0, 1, 2], 2
    )


def test_handles_edge_case_vectors(spark):
    edge_cases = [
        (None, [9, 9]),
        (4, None),
        (5, [9, None]),
        (6, []),
        (7, [3]),
        (1, [0, 1]),
        (1, [0, 1]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([(0, [1, 2]), (1, [0, 0]), *edge_cases], VECTOR_SCHEMA)
    )
    hits_df = top_k_search(vectors_df.filter("vec_id IN (0, 4, 5)"), vectors_df, 5)
    assert rows(hits_df) == [(0, 1, 7, 3), (0, 2, 1, 2), (0, 3, 6, 0)]


def test_empty_input_returns_no_hits(spark):
    vectors_df = spark.createDataFrame([(0, [1])], VECTOR_SCHEMA)
    assert rows(top_k_search(vectors_df.limit(0), vectors_df, 5)) == []
    assert rows(top_k_search(vectors_df, vectors_df.limit(0), 5)) == []


def test_quantise_floors_values_and_drops_null_or_non_finite_embeddings(spark):
    embeddings = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
        [],
    ]
    embeddings_df = spark.createDataFrame(
        enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    assert rows(quantise(embeddings_df)) == [(0, [128, -1]), (5, [])]
