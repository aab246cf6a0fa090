"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from meterspark.llm.pivot_index import (
    PivotIndexConfig,
    fit_index,
    near_duplicate_vectors,
)
from tests.llm.corpora import (
    find_connected_components,
    sort_rows,
    get_min_ids,
    collect_sorted,
    make_vectors_df,
)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so it has exactly the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("waves", [1, 3])
def test_links_and_groups_match_brute_force(spark, waves):
    rng = np.random.default_rng(0)
    background = normalize_vectors(rng.normal(size=(300, 32)))
    chain = [background[1]]
    for _ in range(8):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    dense_cluster = rotate_to_cosine(np.tile(background[0], (150, 1)), 0.99, rng)
    points = np.vstack(
        [
            background,
            dense_cluster,
            chain,
            np.tile(dense_cluster[0], (40, 1)),
            5 * background[2:9],
        ]
    ).astype(np.float32)
    ids = rng.permutation(len(points)).tolist()
    labels = (np.arange(len(points)) % 11 == 5).astype(int)
    unit_vectors = normalize_vectors(points.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    min_ids = get_min_ids(
        ids, find_connected_components(range(len(points)), lambda i, j: adjacency[i, j])
    )
    expected = [
        (vec_id, int(n) - 1, min_id, vec_id == min_id)
        for vec_id, n, min_id in zip(ids, adjacency.sum(axis=1), min_ids)
    ]
    df = make_vectors_df(spark, list(zip(ids, points.tolist(), labels.tolist())))
    assert collect_sorted(
        near_duplicate_vectors(df, PivotIndexConfig(block_rows=40, waves=waves))
    ) == sort_rows(expected)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    points = normalize_vectors(rng.normal(size=(3000, 64)))
    points = np.vstack(
        [
            points,
            rotate_to_cosine(points[:2000], 0.9301, rng),
            rotate_to_cosine(points[2000:], 0.9299, rng),
        ]
    )
    df = make_vectors_df(
        spark, [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
    )
    n_links = (
        near_duplicate_vectors(df).toPandas().sort_values("vec_id").n_links.to_numpy()
    )
    assert n_links[:2000].mean() >= 0.97 and not n_links[2000:3000].any()


def make_clustered_vectors(count: int, mean_cosine: float, axes: int = 1) -> np.ndarray:
    """Generate unit vectors clustered around axes. The last 1,000 pair with the first 1,000 at cosine 0.9301, in the same cluster."""
    rng = np.random.default_rng(count)
    orthogonal = normalize_vectors(rng.normal(size=(count - 1000, 64 - axes)))
    orthogonal = np.vstack(
        [
            orthogonal,
            rotate_to_cosine(
                orthogonal[:1000], (0.9301 - mean_cosine) / (1 - mean_cosine), rng
            ),
        ]
    )
    cluster_axes = np.eye(axes)[np.arange(count) % axes]
    return np.hstack(
        [math.sqrt(mean_cosine) * cluster_axes, math.sqrt(1 - mean_cosine) * orthogonal]
    )


@pytest.mark.parametrize(("mean_cosine", "axes"), [(0.8, 1), (0.85, 1), (0.8, 4)])
def test_finds_near_duplicates_in_tight_clusters_without_comparing_all_pairs(
    spark, mean_cosine, axes
):
    replication_factors = []
    for count in (16_000, 8000, 4000):
        points = make_clustered_vectors(count, mean_cosine, axes)
        df = make_vectors_df(
            spark, [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
        )
        pivots, index = fit_index(
            df.selectExpr("vec_id AS digest", "embedding"), PivotIndexConfig()
        )
        posting_counts = np.bincount(pivots.nearest(points, index.posted).ravel())
        assert len(posting_counts) > 3.5 * math.sqrt(count)
        replication_factors.append(
            (posting_counts * np.ceil(posting_counts / index.block_rows)).sum() / count
        )
    # With an all-pairs comparison, four times the rows would mean four times the replication factor.
    assert replication_factors[0] < 2 * replication_factors[-1]
    assert (
        near_duplicate_vectors(df).where("vec_id < 1000 AND n_links > 0").count() >= 900
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)
    ] + [(20, [1.0], None), (21, [1.0], None)]
    duplicates = [
        (30, [3e38, 0.0], 0),
        (31, [1e-40], 0),
        (31, [1e-40], 0),
        (None, [1.0, 0.0, 0.1], 0),
    ]
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicates
    ]
    assert collect_sorted(
        near_duplicate_vectors(make_vectors_df(spark, singletons + duplicates))
    ) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_vectors(make_vectors_df(spark, [])).isEmpty()
