"""Find near-duplicate embeddings with a pivot-permutation index.

Each vector is represented by its permutation, the ordered list of its nearest pivots, and is added to the
inverted lists of the first few. Two vectors in the same list are candidates if their permutations share enough
pivots (Tellez, Chavez and Navarro, 2011), and are linked if their exact cosine similarity meets the threshold.

Embeddings often lie in a narrow cone, so pivot distances are computed after centering on the mean
direction. Near duplicates are harder to distinguish after centering, so recall is first estimated on a sample
to choose the number of lists per vector.

Exact duplicates are merged first. Long lists are split into tiles, and each tile returns a link count per vector
and a spanning forest, so the edges of a large near-duplicate cluster are never materialized. A vector is shuffled
once for each of its lists, so tiles are verified in several passes (``waves``), with only one on disk at a time.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.llm.batches import map_groups, matrix_to_list_array
from meterspark.llm.linking import min_per_component
from meterspark.llm.vectors import IS_FINITE_SQL, as_unit_vectors
from meterspark.operators.components import connected_components, find_component_roots
from meterspark.operators.relational import derive, lookup_join, aggregate_by, union
from meterspark.workspace import materialize_and_clean_up, materialize

log = logging.getLogger(__name__)

# The pivots are broadcast, so cap the total number of elements in the pivot matrix.
MAX_PIVOT_VALUES = 8 << 20
_SIMILARITIES_PER_BATCH = 2 << 20
_VECTORS_PER_PIVOT = 64
# Maximum number of sampled vectors skipped per pivot for being close to it without being near duplicates.
_MAX_DISPLACEMENT = 2
# Number of additional sampled vectors used to estimate recall.
NUM_PROBES = 512


@dataclass(frozen=True)
class PivotIndexConfig:
    """Similarity threshold and index parameters for near-duplicate search.

    The pivots are a sample of the distinct vectors: four times the square root of their count, or one in 64
    if that is more, capped at ``max_pivots``. Every vector is indexed: it stores its ``nearest`` pivots
    and is added to the lists of the first ``posted`` of them. Both are increased, up to ``max_posted`` lists, until
    :data:`NUM_PROBES` held-out vectors reach a recall of ``min_recall`` at exactly ``min_cosine``.

    Each list is split into blocks of about ``block_rows`` rows. The shuffle holds about ``posted / waves`` copies of
    the vectors at a time. ``block_rows`` and ``waves`` do not affect results.
    """

    min_cosine: float = 0.93
    nearest: int = 16
    posted: int = 6
    min_shared: int = 4
    min_recall: float = 0.95
    max_posted: int = 32
    max_pivots: int = 32768
    block_rows: int = 1024
    waves: int = 3
    seed: int = 0


class Pivots(NamedTuple):
    """Reference points, stored as unit ``directions`` from a common ``centre``."""

    centre: np.ndarray
    directions: np.ndarray

    def nearest(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of the ``k`` nearest pivots for each unit vector, nearest first."""
        k = min(k, len(self.directions))
        distances = (self.centre - unit_vectors[:, : len(self.centre)]).astype(
            np.float32
        ) @ self.directions.T
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, top_k, axis=1), axis=1)
        return np.take_along_axis(top_k, order, axis=1).astype(np.int32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _choose_pivots(sample: np.ndarray, num_pivots: int, min_cosine: float) -> Pivots:
    """Select up to ``num_pivots`` pivots from a sample, downsampling dense regions to no less than a third.

    Multiple pivots inside a near-duplicate cluster would give each member a different permutation, so only
    the first of any near duplicates is considered.
    """
    proximity_threshold = 2 * max(min_cosine, 0) ** 2 - 1
    selected = np.empty_like(sample)
    skip_counts = np.zeros(len(sample), int)
    num_selected = 0
    for vector in sample:
        if num_selected == num_pivots:
            break
        cosines = selected[:num_selected] @ vector
        if (cosines >= min_cosine).any():
            continue
        if len(
            nearby_pivots := np.flatnonzero(
                (cosines >= proximity_threshold)
                & (skip_counts[:num_selected] < _MAX_DISPLACEMENT)
            )
        ):
            skip_counts[nearby_pivots[0]] += 1
        else:
            selected[num_selected], num_selected = vector, num_selected + 1
    centroid = selected[:num_selected].sum(axis=0) / max(num_selected, 1)
    return Pivots(centroid, _l2_normalize(selected[:num_selected] - centroid))


def _widen_index_for_recall(
    index: PivotIndexConfig, pivots: Pivots, probes: np.ndarray
) -> PivotIndexConfig:
    """Add lists until the target recall is met on probes rotated towards their nearest non-duplicate neighbor."""
    cosines = probes @ probes.T
    hard_negatives = probes[
        np.where(cosines < index.min_cosine, cosines, -1).argmax(axis=1)
    ]
    orthogonal = _l2_normalize(
        hard_negatives - (hard_negatives * probes).sum(axis=1, keepdims=True) * probes
    )
    rotated = (
        index.min_cosine * probes + math.sqrt(1 - index.min_cosine**2) * orthogonal
    )
    while True:
        probe_perms, rotated_perms = (
            pivots.nearest(vectors, index.nearest) for vectors in (probes, rotated)
        )
        matches = probe_perms[:, :, None] == rotated_perms[:, None, :]
        has_min_shared = matches.sum(axis=(1, 2)) >= min(
            index.min_shared, probe_perms.shape[1]
        )
        recall = (
            matches[:, : index.posted, : index.posted].any(axis=(1, 2)) & has_min_shared
        ).mean()
        if recall >= index.min_recall:
            return index
        if index.posted >= index.max_posted:
            log.warning(
                "Even %d lists find only %.2f of the pairs at the least cosine",
                index.posted,
                recall,
            )
            return index
        index = replace(
            index,
            posted=index.posted + 2,
            nearest=index.nearest + 2,
            waves=index.waves + 1,
        )


def fit_index(
    vectors: DataFrame, index: PivotIndexConfig
) -> tuple[Pivots, PivotIndexConfig]:
    """Return pivots and a recall-tuned index config for distinct, valid vectors with a ``digest`` column."""
    num_vectors, dim = vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    target_pivots = max(4 * math.sqrt(num_vectors), num_vectors / _VECTORS_PER_PIVOT)
    num_pivots = math.ceil(min(target_pivots, index.max_pivots, MAX_PIVOT_VALUES / dim))
    shuffled = vectors.orderBy(F.xxhash64(F.lit(index.seed), "digest"))
    sample = (
        shuffled.limit((1 + _MAX_DISPLACEMENT) * num_pivots + NUM_PROBES)
        .select("embedding")
        .toArrow()
    )
    unit_vectors = as_unit_vectors(sample["embedding"].combine_chunks()).astype(
        np.float32
    )
    candidates, probes = np.split(
        unit_vectors, [max(num_pivots, len(unit_vectors) - NUM_PROBES)]
    )
    pivots = _choose_pivots(candidates, num_pivots, index.min_cosine)
    return pivots, (
        _widen_index_for_recall(index, pivots, probes) if len(probes) else index
    )


def _add_permutations(
    vectors: DataFrame, pivots: Pivots, index: PivotIndexConfig
) -> DataFrame:
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(tuple(pivots))

    @F.arrow_udf("array<int>")
    def compute_permutations(embeddings: pa.Array) -> pa.Array:
        local_pivots = Pivots(*broadcast_pivots.value)
        unit_vectors = as_unit_vectors(embeddings, len(local_pivots.centre))
        batches = np.array_split(
            unit_vectors,
            len(unit_vectors) * len(local_pivots.directions) // _SIMILARITIES_PER_BATCH
            + 1,
        )
        return matrix_to_list_array(
            np.concatenate(
                [local_pivots.nearest(batch, index.nearest) for batch in batches]
            )
        )

    return vectors.withColumn("permutation", compute_permutations("embedding"))


def _build_tiles(indexed: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Build the inverted list entries, replicated so that each pair within a list is compared in exactly one tile."""
    exploded = indexed.selectExpr(
        "*", f"explode(slice(permutation, 1, {index.posted})) AS pivot"
    )
    entries = exploded.selectExpr(
        "xxhash64(label, pivot) AS list",
        "pivot",
        "node",
        "copies",
        "embedding",
        "permutation",
    )
    block_counts = aggregate_by(
        entries, ["list"], blocks=f"ceil(count(*) / {index.block_rows})"
    )
    assigned = derive(
        lookup_join(
            entries,
            materialize(block_counts.filter("blocks > 1"), "long-lists"),
            ["list"],
            "left",
        ),
        block="pmod(xxhash64(node), coalesce(blocks, 1))",
    )
    replicated = assigned.selectExpr(
        "*", "explode(sequence(0L, coalesce(blocks, 1) - 1)) AS partner"
    )
    return derive(
        replicated, low="least(block, partner)", high="greatest(block, partner)"
    ).drop("blocks", "partner")


def _candidate_pair_mask(
    left_perms: np.ndarray, right_perms: np.ndarray, pivot: int, index: PivotIndexConfig
) -> np.ndarray:
    """Return a mask of the permutation pairs in a pivot's list that share enough pivots and no earlier list."""
    unique_pivots, pivot_idx = np.unique(
        np.concatenate([left_perms, right_perms]), return_inverse=True
    )
    rank_lookup = np.full(
        (len(unique_pivots), len(right_perms)), index.nearest, np.int16
    )
    rank_lookup[pivot_idx[len(left_perms) :], np.arange(len(right_perms))[:, None]] = (
        np.arange(right_perms.shape[1])
    )
    # ranks[i, j, k] is the rank of left vector i's j-th pivot in right vector k's permutation.
    ranks = rank_lookup[pivot_idx[: len(left_perms)]]
    in_earlier_list = (ranks[:, : index.posted] < index.posted) & (
        left_perms[:, : index.posted, None] < pivot
    )
    shared_counts = (ranks < index.nearest).sum(axis=1, dtype=np.int16)
    return (
        shared_counts >= min(index.min_shared, left_perms.shape[1])
    ) & ~in_earlier_list.any(axis=1)


def _verify_candidates(tiles: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """For each tile, return every linked vector's number of linked rows and the smallest node in its component."""

    def verify_tiles(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        nodes, copies, pivot, block, low, high = (
            batch[name].to_numpy()
            for name in ("node", "copies", "pivot", "block", "low", "high")
        )
        unit_vectors = as_unit_vectors(batch["embedding"])
        permutations = batch["permutation"].flatten().to_numpy().reshape(len(batch), -1)
        n_links = np.zeros(len(batch), np.int64)
        parents = nodes.copy()
        for start, stop in pairwise(bounds.tolist()):
            rows = start + np.argsort(nodes[start:stop])
            left = np.flatnonzero(block[rows] == low[start])
            right = np.flatnonzero(block[rows] == high[start])
            is_candidate = _candidate_pair_mask(
                permutations[rows[left]], permutations[rows[right]], pivot[start], index
            )
            is_candidate = (
                np.triu(is_candidate, 1) if low[start] == high[start] else is_candidate
            )
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            left = left[left_mask]
            right = right[right_mask]
            is_candidate = is_candidate[left_mask][:, right_mask]
            src, dst = np.nonzero(
                is_candidate
                & (
                    unit_vectors[rows[left]] @ unit_vectors[rows[right]].T
                    >= index.min_cosine
                )
            )
            if len(src):
                src, dst = left[src], right[dst]
                np.add.at(n_links, rows[src], copies[rows[dst]])
                np.add.at(n_links, rows[dst], copies[rows[src]])
                parents[rows] = nodes[rows][find_component_roots(len(rows), src, dst)]
        yield pa.record_batch(
            {"node": nodes, "n_links": n_links, "parent": parents}
        ).filter(n_links > 0)

    return map_groups(
        tiles,
        ["list", "low", "high"],
        verify_tiles,
        "node bigint, n_links bigint, parent bigint",
    )


def _verify_candidates_in_passes(
    tiles: DataFrame, index: PivotIndexConfig
) -> DataFrame:
    tiles_by_pass = (
        tiles.filter(f"pmod(xxhash64(list, low, high), {index.waves}) = {pass_idx}")
        for pass_idx in range(index.waves)
    )
    return union(
        materialize_and_clean_up(
            tiles.sparkSession, "found", partial(_verify_candidates, pass_tiles, index)
        )
        for pass_tiles in tiles_by_pass
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct valid vector, with its number of ``copies``."""
    distinct_vectors = aggregate_by(
        df.filter("digest IS NOT NULL"),
        ["digest", "label"],
        embedding="any_value(embedding)",
        copies="count(*)",
        first_id="min(vec_id)",
    )
    return derive(distinct_vectors, node="monotonically_increasing_id()")


def _decide(embeddings: DataFrame, index: PivotIndexConfig) -> DataFrame:
    is_valid_sql = (
        f"label IS NOT NULL AND {IS_FINITE_SQL} AND exists(embedding, x -> x != 0)"
    )
    digest_sql = f"if({is_valid_sql}, struct(xxhash64(label, embedding), xxhash64(embedding, label)), NULL) AS digest"
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding", digest_sql
    )
    distinct_vectors = materialize_and_clean_up(
        embeddings.sparkSession, "vectors", lambda: _deduplicate_vectors(vectors)
    )
    pivots, index = fit_index(distinct_vectors, index)
    distinct_vectors = materialize(
        _add_permutations(distinct_vectors, pivots, index), "indexed"
    )
    matches = _verify_candidates_in_passes(_build_tiles(distinct_vectors, index), index)

    components = connected_components(
        matches.filter("parent < node").select("node", "parent")
    )
    degrees = distinct_vectors.join(
        aggregate_by(matches, ["node"], others="sum(n_links)"), "node", "left"
    )
    link_counts = degrees.selectExpr(
        "digest", "coalesce(others, 0) + copies - 1 AS n_links"
    )
    results_by_digest = link_counts.join(
        min_per_component(distinct_vectors, components, "first_id"), "digest"
    )
    return lookup_join(vectors, results_by_digest, ["digest"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(least, vec_id) AS component_id",
        "vec_id <=> coalesce(least, vec_id) AS kept",
    )


def near_duplicate_vectors(
    embeddings: DataFrame, index: PivotIndexConfig = PivotIndexConfig()
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Only rows with the same ``label`` are compared. ``n_links`` counts the other rows that are directly
    linked, ``component_id`` is the smallest id in the connected component, and the row with that id is kept.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or contains null or
    non-finite values. Shorter vectors are zero-padded. Duplicate rows link to each other and get the same
    result. A row with a null id is linked normally, but is kept only if all ids in its component are null. Other
    columns are ignored, and empty input gives an empty result.
    """
    return materialize_and_clean_up(
        embeddings.sparkSession,
        "near-duplicate-vectors",
        lambda: _decide(embeddings, index),
    )
