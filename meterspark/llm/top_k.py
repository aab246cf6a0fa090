"""Exact top-k inner product search using the no-random-access algorithm (Fagin, Lotem and Naor, 2001).

Candidates and queries are partitioned into blocks of bounded size. Each candidate block is indexed as one
list per dimension, sorted by descending magnitude to support both positive and negative query weights.
Each pair of blocks produces a local top k per query, and these are merged into the global top k.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from meterspark.llm.vectors import IS_FINITE_SQL, as_matrix
from meterspark.operators.relational import derive_with_pushdown_barrier, aggregate_by
from meterspark.workspace import materialize

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 16384
# Number of queries batched into one scan of the sorted lists.
QUERIES_PER_SCAN = 128
# Score bounds are updated after scanning each of these fractions of the lists.
SCAN_DEPTH_FRACTIONS = (0, 1 / 16, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 31 / 32, 1)
# Any inner product of integer-valued doubles fits in this many bytes.
_WIDE_SCORE_BYTES = 264
# Sums below these limits are exact in float64 and int64, respectively.
_EXACT_INTEGER_LIMITS = (2**53, 2**62)


class SortedLists:
    """A block of vectors stored as one sorted list per dimension, supporting sequential access only."""

    def __init__(self, vectors: np.ndarray):
        self.length, self.width = vectors.shape
        self._holders = np.argsort(-np.abs(vectors), axis=0)
        self._values = np.take_along_axis(vectors, self._holders, axis=0)

    def read(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of vector indices and values, with each list's upper bound on the remaining magnitudes."""
        for start, stop in pairwise(
            sorted(
                {math.ceil(fraction * self.length) for fraction in SCAN_DEPTH_FRACTIONS}
            )
        ):
            yield self._holders[start:stop], self._values[start:stop], np.abs(
                self._values[stop - 1]
            )


def scan_top_k(
    sorted_lists: SortedLists, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top-k candidate indices and scores, and the scan depth at which they were determined.

    Ties go to the lower index. A candidate's score is bounded by its partial sum plus or minus the maximum
    contribution of its unread components. It is pruned once its upper bound falls below the k-th highest lower
    bound. Once only the top k remain, pruning stops and the scan continues only to complete their scores.
    """
    k = min(k, sorted_lists.length)
    depth = 0
    dimensions = np.arange(sorted_lists.width)
    seen_values = np.zeros((sorted_lists.length, sorted_lists.width), queries.dtype)
    is_unread = np.ones(seen_values.shape, bool)
    active_indices = np.arange(sorted_lists.length)
    chunks = sorted_lists.read()
    for vector_indices, values, bounds in chunks:
        (
            seen_values[vector_indices, dimensions],
            is_unread[vector_indices, dimensions],
        ) = (values, False)
        depth += len(vector_indices)
        partial_scores = queries @ seen_values[active_indices].T
        error_bounds = np.abs(queries) @ (is_unread[active_indices] * bounds).T
        threshold = np.partition(partial_scores - error_bounds, -k, axis=1)[:, [-k]]
        is_viable = partial_scores + error_bounds >= threshold
        active_indices = active_indices[is_viable.any(axis=0)]
        # If more than k candidates remain but all their scores are exact, the extra ones are tied with the k-th.
        if (
            (is_viable.sum(axis=1) == k) | ~(is_viable & (error_bounds > 0)).any(axis=1)
        ).all():
            break

    is_active = np.isin(np.arange(sorted_lists.length), active_indices)
    while (is_unread[active_indices] & (bounds > 0)).any():
        vector_indices, values, bounds = next(chunks)
        entries, entry_dims = np.nonzero(is_active[vector_indices])
        entry_vectors = vector_indices[entries, entry_dims]
        seen_values[entry_vectors, entry_dims], is_unread[entry_vectors, entry_dims] = (
            values[entries, entry_dims],
            False,
        )
    scores = queries @ seen_values[active_indices].T
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return (
        active_indices[top_indices],
        np.take_along_axis(scores, top_indices, axis=1),
        depth,
    )


def _build_score_table(
    query_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Store each score as an int64 ``score`` or, on overflow, as order-preserving ``wide`` bytes centred on 0x80."""
    fits_int64 = (scores >= -(2**63)) & (scores < 2**63)
    wide_scores = [None] * len(scores)
    for index in np.flatnonzero(~fits_int64):
        wide_scores[index] = (scores[index] + 256**_WIDE_SCORE_BYTES // 2).to_bytes(
            _WIDE_SCORE_BYTES
        )
    int64_scores = pa.array(
        np.where(fits_int64, scores, 0).astype(np.int64), mask=~fits_int64
    )
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": candidate_ids,
            "score": int64_scores,
            "wide": pa.array(wide_scores, pa.binary()),
        }
    )


def group_by_magnitude(
    ids: np.ndarray, vectors: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group IDs and vectors by the dtype required for exact inner products within each group."""
    group_ids = np.searchsorted(
        np.sqrt(np.array(_EXACT_INTEGER_LIMITS) / vectors.shape[1]),
        np.abs(vectors).max(axis=1),
        "right",
    )
    return [
        (ids[group_ids == group_id], vectors[group_ids == group_id])
        for group_id in np.unique(group_ids)
    ]


def cast_to_exact_dtype(
    queries: np.ndarray, candidates: np.ndarray
) -> list[np.ndarray]:
    """Cast both matrices to the fastest dtype that computes their inner products without rounding or overflow."""
    matrices = [queries, candidates]
    score_bound = queries.shape[1] * math.prod(
        int(np.abs(matrix).max(initial=1)) for matrix in matrices
    )
    if score_bound >= _EXACT_INTEGER_LIMITS[1]:
        return list(map(np.frompyfunc(int, 1, 1), matrices))
    return (
        matrices
        if score_bound < _EXACT_INTEGER_LIMITS[0]
        else [matrix.astype(np.int64) for matrix in matrices]
    )


def _search_magnitude_group(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> pa.Table:
    weights, candidates = cast_to_exact_dtype(queries, candidates)
    sorted_lists = SortedLists(candidates)
    query_batches = np.array_split(weights, math.ceil(len(weights) / QUERIES_PER_SCAN))
    # Fetch k + 1 results, since a query may match its own row.
    results = [scan_top_k(sorted_lists, batch, k + 1) for batch in query_batches]
    top_indices, scores = (
        np.concatenate([result[field_index] for result in results])
        for field_index in (0, 1)
    )
    repeated_query_ids = np.repeat(query_ids, top_indices.shape[1])
    matched_ids = candidate_ids[top_indices].ravel()
    return _build_score_table(repeated_query_ids, matched_ids, scores.ravel()).filter(
        repeated_query_ids != matched_ids
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _build_score_table(*np.zeros((3, 0), np.int64))
    (query_ids, query_vectors), (candidate_ids, candidate_vectors) = (
        [table[name].combine_chunks().flatten() for name in ("ids", "vectors")]
        for table in (queries, candidates)
    )
    id_order = np.argsort(candidate_ids.to_numpy())
    query_ids = query_ids.to_numpy()
    candidate_ids = candidate_ids.to_numpy()[id_order]
    matrix = as_matrix(pa.concat_arrays([query_vectors, candidate_vectors]))
    # Search large-magnitude vectors separately so they do not force slower arithmetic on the rest.
    magnitude_groups = group_by_magnitude(
        query_ids, matrix[: len(query_vectors)]
    ), group_by_magnitude(candidate_ids, matrix[len(query_vectors) :][id_order])
    return pa.concat_tables(
        _search_magnitude_group(*query_group, *candidate_group, k)
        for query_group, candidate_group in product(*magnitude_groups)
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_query: Column, scale: int
) -> DataFrame:
    flagged = embeddings.select("vec_id", "embedding", is_query.alias("asks"))
    valid_embeddings = flagged.filter(f"vec_id IS NOT NULL AND {IS_FINITE_SQL}")
    # Large doubles are already integers, and floor() would clamp them to 64 bits.
    scaled_sql = f"transform(embedding, x -> {scale} * double(x))"
    vectors = derive_with_pushdown_barrier(
        valid_embeddings,
        vector=f"transform({scaled_sql}, x -> if(abs(x) < {2**53}D, double(floor(x)), x))",
    )
    return aggregate_by(vectors, ["vec_id"], vector="min(vector)", asks="any(asks)")


def _replicate_blocks(
    vectors: DataFrame,
    block_column: str,
    n_blocks: int,
    other_block_column: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash-partition vectors into blocks, and emit one row per block for each block on the other side of the join."""
    bucketed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "vector",
        f"pmod(xxhash64(vec_id), {n_blocks}) AS {block_column}",
    )
    return aggregate_by(
        bucketed, [block_column], block="collect_list(struct(vec_id, vector))"
    ).selectExpr(
        block_column,
        "block.vec_id AS ids",
        "block.vector AS vectors",
        f"explode(sequence(0L, {n_other_blocks - 1}L)) AS {other_block_column}",
    )


def top_k_search(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    block_rows: tuple[int, int] = (QUERIES_PER_BLOCK, CANDIDATES_PER_BLOCK),
) -> DataFrame:
    """Return the top k other rows for each row matching ``is_query``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each component x is quantised to ``floor(scale * x)``, and the score is the integer inner product. Ties go
    to the lower ID, and a query with fewer than k candidates returns them all. ``block_rows`` sets the query
    and candidate block sizes and does not affect the results. Ranks are exact even for large-magnitude vectors;
    a score that overflows a 64-bit integer is reported as null but keeps its rank.

    Rows with a null ID, a null vector, or null or non-finite components are excluded. Shorter vectors are
    zero-padded. Rows are deduplicated by ID, keeping the lexicographically smallest vector. Other columns
    are ignored, and empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = materialize(
        _quantise_embeddings(embeddings, is_query, scale), "quantised"
    )
    counts = vectors.selectExpr("count_if(asks)", "count(*)").first()
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(count / block_size))
        for count, block_size in zip(counts, block_rows)
    )
    block_keys = ("query_block", "candidate_block")
    queries = _replicate_blocks(
        vectors.filter("asks"),
        "query_block",
        n_query_blocks,
        "candidate_block",
        n_candidate_blocks,
    )
    candidates = _replicate_blocks(
        vectors, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )
    schema = "query_id bigint, vec_id bigint, score bigint, wide binary"
    block_results = (
        queries.groupBy(*block_keys)
        .cogroup(candidates.groupBy(*block_keys))
        .applyInArrow(
            lambda query_block, candidate_block: _search_block(
                query_block, candidate_block, k
            ),
            schema,
        )
    )
    rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY coalesce(wide, X'80') DESC, score DESC, vec_id) AS rank"
    return block_results.selectExpr("query_id", rank_sql, "vec_id", "score").filter(
        f"rank <= {k}"
    )
