"""Test multi-limb dot products and product quantization against Python's arbitrary-precision integer arithmetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterspark.llm.exact_products import exact_dot_products, nearest_rows
from meterspark.llm.jobs import compress_embeddings
from meterspark.llm.vector_codes import ProductCodeConfig, fit_product_code
from tests.llm.corpora import sort_rows, passed_through, collect_sorted, make_vectors_df

INVALID_VECTORS = [
    (-9, None, 1),
    (-8, [1.0, None], 1),
    (-7, [math.nan], 1),
    (-6, [math.inf, 0.0], None),
]


def matrix_strategy(max_abs: int):
    return st.lists(
        st.lists(st.integers(-max_abs, max_abs), min_size=5, max_size=5),
        min_size=1,
        max_size=4,
    )


def reference_quantize(
    rows, config: ProductCodeConfig, iterations: int = 2
) -> tuple[list, list[tuple]]:
    subspace_dim = math.ceil(max(len(vector) for _, vector, _ in rows) / config.parts)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    fixed_point = [
        [math.floor(256 * x) for x in vector] + [0] * subspace_dim * config.parts
        for _, vector, _ in sorted_rows
    ]
    subvectors = [
        [vector[subspace_dim * i : subspace_dim * (i + 1)] for vector in fixed_point]
        for i in range(config.parts)
    ]

    def find_nearest_centroid(point, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), centroid_id)
            for centroid_id, centroid in enumerate(codebook)
        )

    codebooks = [points[: config.entries] for points in subvectors]
    for codebook, points in list(zip(codebooks, subvectors)) * iterations:
        assignments = [find_nearest_centroid(point, codebook)[1] for point in points]
        for centroid_id in set(assignments):
            members = [
                point
                for point, assignment in zip(points, assignments)
                if assignment == centroid_id
            ]
            codebook[centroid_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    encoded = []
    for (vec_id, _, _), *points in zip(sorted_rows, *subvectors):
        distances, code = zip(*map(find_nearest_centroid, points, codebooks))
        encoded.append(
            (vec_id, bytes(code), sum(distances) if sum(distances) < 2**63 else None)
        )
    return codebooks, sort_rows(encoded)


@settings(deadline=None)
@given(matrix_strategy(2**30), matrix_strategy(2**30), matrix_strategy(2**140))
def test_dot_products_are_exact_beyond_float64_precision(left, right, huge):
    left, right, huge = (np.array(matrix, object) for matrix in (left, right, huge))
    assert (
        exact_dot_products(left.astype(np.int64), right.astype(np.int64)).tolist()
        == (left @ right.T).tolist()
    )
    assert exact_dot_products(huge, right).tolist() == (huge @ right.T).tolist()


def test_nearest_rows_uses_exact_distances_and_breaks_ties_by_lowest_index():
    offset = 2**29 + 12345
    centroids = np.array([[offset, 2], [offset + 1, 0], [offset, -1], [offset, 1]])
    assert [
        result.tolist()
        for result in nearest_rows(np.array([[offset, 0], [offset, 1]]), centroids)
    ] == [[1, 3], [1, 0]]


@pytest.mark.parametrize("scale", [0.01, 1.0, 3e5])
def test_codes_match_reference_k_means(spark, scale):
    matrix = (np.random.default_rng(1).normal(size=(150, 11)) * scale).astype(
        np.float32
    )
    matrix[[3, 90], 2], matrix[91, 7], matrix[100:140] = 3e38, -2e12, matrix[1]
    rows = [(n, vector, n % 3) for n, vector in enumerate(matrix.tolist())]
    rows += [rows[0], (2, [-1.0], 0), (None, [0.5] * 11, None), (200, [], 1)]
    config = ProductCodeConfig(parts=4, entries=9)
    df = make_vectors_df(spark, rows[::-1] + INVALID_VECTORS).selectExpr(
        "*", "'own' AS code"
    )
    quantizer, (codebooks, expected) = fit_product_code(df, config), reference_quantize(
        rows, config
    )
    assert quantizer.codebooks.tolist() == codebooks
    result = quantizer.decode(quantizer.encode(df)).collect()
    assert (
        sort_rows((row.vec_id, bytes(row.code), row.error) for row in result)
        == expected
    )
    assert all(passed_through(row) for row in result)
    assert all(
        row.decoded
        == [x / 256 for codebook, n in zip(codebooks, row.code) for x in codebook[n]]
        for row in result
    )


def test_null_labels_are_aggregated_as_one_group(spark, tmp_path):
    matrix = np.random.default_rng(2).normal(size=(90, 32)).astype(np.float32).tolist()
    rows = [(n, vector, n % 2 or None) for n, vector in enumerate(matrix)]
    make_vectors_df(spark, rows + INVALID_VECTORS).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    _, encoded = reference_quantize(rows, ProductCodeConfig())
    error_totals = [
        sum(error for vec_id, _, error in encoded if vec_id % 2 == parity)
        for parity in (0, 1)
    ]
    result = collect_sorted(
        compress_embeddings(spark, str(tmp_path)).drop("codebooks_sha256")
    )
    assert result == sort_rows(
        (vec_id, code.hex(), error, error_totals[vec_id % 2])
        for vec_id, code, error in encoded
    )


def test_handles_small_invalid_and_empty_inputs(spark):
    small_df = make_vectors_df(spark, [(2, [1.0] * 16, 0), (1, [-0.001] * 16, 0)])
    invalid_df = make_vectors_df(spark, INVALID_VECTORS)
    encoded = fit_product_code(small_df).encode(small_df)
    assert collect_sorted(encoded, "vec_id", "code", "error") == [
        (1, bytes(16), 0),
        (2, b"\1" * 16, 0),
    ]
    assert fit_product_code(invalid_df).encode(invalid_df).isEmpty()
    assert fit_product_code(invalid_df.limit(0)).encode(invalid_df.limit(0)).isEmpty()
