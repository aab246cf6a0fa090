"""Test no-random-access (NRA) top-k search against brute-force pairwise scoring."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterspark.llm.top_k import (
    SortedLists,
    group_by_magnitude,
    cast_to_exact_dtype,
    scan_top_k,
    top_k_search,
)
from tests.llm.corpora import sort_rows, collect_sorted, make_vectors_df


def brute_force_top_k(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 10 == 0):
        candidate_ids = quantized.keys() - {query_id}
        scores = [
            (
                -sum(map(int.__mul__, quantized[query_id], quantized[candidate_id])),
                candidate_id,
            )
            for candidate_id in candidate_ids
        ]
        results += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(
        (*row, score if -(2**63) <= score < 2**63 else None) for *row, score in results
    )


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 60),
    st.integers(1, 5),
    st.integers(1, 6),
    st.sampled_from([1, 3, 500]),
)
def test_scan_is_exact_with_ties_and_negative_values(seed, count, width, k, limit):
    candidates, queries = np.split(
        np.random.default_rng(seed).integers(-limit, limit + 1, (count + 3, width)),
        [count],
    )
    top_indices, scores, _ = scan_top_k(
        SortedLists(candidates.astype(float)), queries.astype(float), k
    )
    exact_scores = queries @ candidates.T
    assert np.array_equal(
        top_indices, np.argsort(-exact_scores, axis=1, kind="stable")[:, :k]
    )
    assert np.array_equal(scores, np.take_along_axis(exact_scores, top_indices, axis=1))


def test_scan_terminates_early_and_returns_exact_scores():
    candidates = np.random.default_rng(0).integers(2, 10, (1600, 4)).astype(float)
    candidates[[7, 8]] = [900, 1, 1, 1], [900, 1, 1, 2]
    top_indices, scores, depth = scan_top_k(SortedLists(candidates), np.ones((1, 4)), 2)
    assert (top_indices.tolist(), scores.tolist(), depth) == (
        [[8, 7]],
        [[904, 903]],
        100,
    )


def test_blockwise_search_with_edge_case_rows_matches_brute_force(spark):
    valid_vectors = dict(
        enumerate(
            np.random.default_rng(1).normal(size=(120, 6)).astype(np.float32).tolist()
        )
    )
    valid_vectors |= dict.fromkeys(range(200, 230), [2.0] * 6) | {
        300: [0.0] * 6,
        310: [1.5],
        320: [],
        330: [2.0**20 + 1] * 6,
    }
    valid_vectors[440] = [float(np.float32(3e38))]
    invalid_rows = [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [-math.inf]),
        (None, [9.0]),
    ]
    rows = [
        (*row, None)
        for row in [
            *valid_vectors.items(),
            (10, valid_vectors[10]),
            (310, [7.0]),
            *invalid_rows,
        ]
    ]
    results = top_k_search(
        make_vectors_df(spark, rows), F.col("vec_id") % 10 == 0, block_rows=(8, 30)
    )
    assert collect_sorted(results) == brute_force_top_k(valid_vectors, 10)


def test_ranks_are_exact_for_large_magnitude_queries_and_candidates(spark):
    vectors = {
        0: [1.0, 2.0],
        1: [4e6, 0.0],
        2: [0.0, -1.0],
        10: [5e6, 1.0],
        20: [-(2.0**100), 1.0],
    }
    vectors |= {
        3: [2.0**100, 1.0],
        4: [2.0**100, 2.0],
        5: [2.0**43],
        6: [-(2.0**43)],
        7: [-(2.0**43), -1.0],
    }
    results = collect_sorted(
        top_k_search(
            make_vectors_df(spark, [(*row, None) for row in vectors.items()]),
            F.col("vec_id") % 10 == 0,
        )
    )
    assert results == brute_force_top_k(vectors, 10)
    assert {
        (0, 1, 4, None),
        (0, 2, 3, None),
        (0, 5, 1, 4_000_000 << 20),
        (0, 7, 6, -(2**63)),
    } <= set(results)


def test_only_large_magnitude_vectors_fall_back_to_slower_dtypes():
    block = np.floor(1024 * np.random.default_rng(2).normal(size=(100, 64)))
    block[[7, 8, 9], 0] = 1024 * 20_000, 2.0**40, 2.0**80
    groups = [
        (len(ids), cast_to_exact_dtype(block[:5], vectors)[1].dtype)
        for ids, vectors in group_by_magnitude(np.arange(100), block)
    ]
    assert groups == [(97, np.float64), (1, np.float64), (2, object)]
    assert cast_to_exact_dtype(block[7:8], block[7:8])[1].dtype == np.int64


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = make_vectors_df(spark, [(0, [1.0], 0), (1, [-0.0001], 0)])
    assert collect_sorted(top_k_search(df, F.col("vec_id") == 0)) == [(0, 1, 1, -1024)]
    assert top_k_search(make_vectors_df(spark, []), F.lit(True)).isEmpty()
