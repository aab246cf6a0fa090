"""Generate candidate near-duplicate lines without shuffling their text.

Lines are joined on the blocks of their SimHashes. By the pigeonhole principle, two hashes that differ in
fewer bits than they have blocks agree in a whole block. But one typo in ten characters flips about a
quarter of the bits, and blocks small enough for that would degenerate into a cross join. So lines are
also joined on :mod:`~meterspark.llm.line_seeds`, which find those less similar pairs with high probability.

Whichever key they match on, candidates are filtered by length and SimHash before their text is fetched.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterspark.llm.batches import run_bounds, text_slices
from meterspark.llm.line_seeds import compute_seed_keys
from meterspark.llm.postings import BUFFER_POSTINGS, gather_postings, unpack_records
from meterspark.llm.simhash import (
    GRAM_BYTES,
    SIMHASH_BITS,
    hamming_distances,
    compute_simhashes,
)
from meterspark.llm.words import mix64, bounds_to_indices
from meterspark.operators.components import find_component_roots
from meterspark.operators.relational import union
from meterspark.workspace import materialize

SIMHASH_BLOCKS = SIMHASH_BITS // 32
# Lines whose SimHashes differ in at most this many bits are guaranteed to share a join key.
HAMMING_RADIUS = SIMHASH_BLOCKS - 1

# Skew threshold: a bucket with more postings across the corpus is filtered in tiles instead of by one task.
CROWD = 2048
# A task receives at most this many postings per bucket, or one per buffer if that is more.
MAX_GATHERED_POSTINGS = 1 << 16
# Postings are shuffled in several passes to bound disk usage. None of these settings affects the results.
MOST_WAVES, LEAST_WAVE_BYTES = 5, 128 << 20

_SLICE_BYTES = 128 << 10
_LINE_FIELDS = [
    ("node", "i8"),
    ("simhash", "u8", (SIMHASH_BITS // 64,)),
    ("length", "u4"),
]
_POSTING_DTYPE = np.dtype([*_LINE_FIELDS, ("key", "u4")])


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold and candidate search settings for line deduplication.

    The edit similarity of two normalised lines is one minus their edit distance over the longer one's
    length. Beyond :data:`HAMMING_RADIUS`, two lines become candidates if one of their ``seeds`` is intact
    in both. More seeds improve recall for less similar pairs, so a lower ``min_percent`` needs more of them.
    Each increment of ``seed_letters`` makes random collisions about four times rarer, and an intact seed
    about 10% less likely.
    """

    min_percent: int = 90
    seeds: int = 32
    seed_letters: int = 11

    @property
    def screen(self) -> int:
        """Hamming distance cutoff, well above the mean distance when the allowed edits change the most n-grams."""
        flip_prob = (
            math.acos(max(0, 1 - GRAM_BYTES * (100 - self.min_percent) / 100)) / math.pi
        )
        return math.ceil(
            SIMHASH_BITS * flip_prob
            + 2 * math.sqrt(SIMHASH_BITS * flip_prob * (1 - flip_prob))
        )

    @property
    def signed_line(self) -> np.dtype:
        """The structured dtype of a line signature."""
        return np.dtype([*_LINE_FIELDS, ("seeds", "u4", (self.seeds,))])

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for pairs whose longer lines have the given lengths."""
        return lengths.astype(np.int64) * (100 - self.min_percent) // 100

    def sign(self, plain: pa.Array) -> np.ndarray:
        """Compute the signatures of normalised lines, leaving ``node`` unset."""
        signatures = np.zeros(len(plain), self.signed_line)
        signatures["length"] = pc.utf8_length(plain)
        for chunk in text_slices(plain, _SLICE_BYTES):
            signatures["simhash"][chunk] = compute_simhashes(plain[chunk])
            signatures["seeds"][chunk] = compute_seed_keys(
                plain[chunk], self.seeds, self.seed_letters
            )
        return signatures

    def keys(self, signed: np.ndarray) -> np.ndarray:
        """Return each line's join keys: one per SimHash block, plus its seeds.

        Zero means no key. A line too short to allow an edit has no keys.
        """
        block_keys = signed["simhash"].copy().view(np.uint32) + mix64(
            np.arange(SIMHASH_BLOCKS, dtype=np.uint64)
        ).astype(np.uint32)
        allows_edits = self.allowed_edits(signed["length"] + 1) > 0
        return (
            np.hstack([np.maximum(block_keys, 1), signed["seeds"]])
            * allows_edits[:, None]
        )

    @staticmethod
    def share_a_key(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return whether each pair of corresponding rows has a non-zero key in common."""
        return np.logical_or.reduce(
            [(others == key[:, None]).any(axis=1) & (key != 0) for key in keys.T]
        )


def assign_candidate_groups(
    keys: np.ndarray,
    lengths: np.ndarray,
    simhashes: np.ndarray,
    matching: LineMatchConfig,
) -> np.ndarray:
    """Assign group ids to postings sorted by key and length, so that any two that could match share an id."""
    # Each posting can match those after it until its bucket ends or the lines get too long.
    bucket_offsets = bounds_to_indices(run_bounds(keys)) << 32
    window_ends = np.searchsorted(
        bucket_offsets + lengths - matching.allowed_edits(lengths),
        bucket_offsets + lengths,
        "right",
    )

    # Adjacent close postings form a chain. One match links a whole chain, so near duplicates avoid all-pairs cost.
    left = np.flatnonzero(window_ends > np.arange(1, len(keys) + 1))
    is_chain_start = np.ones(len(keys), bool)
    is_chain_start[left + 1] = (
        hamming_distances(simhashes, left, left + 1) > matching.screen
    )
    chain_ids = np.cumsum(is_chain_start) - 1
    chain_ends = run_bounds(chain_ids)[1:][chain_ids]
    group_ids = np.arange(is_chain_start.sum())
    right = chain_ends[left]
    edges = []
    n_edges = 0
    while len(left):
        in_window = right < window_ends[left]
        left, right = left[in_window], right[in_window]
        is_close = hamming_distances(simhashes, left, right) <= matching.screen
        edges.append(np.stack([left[is_close], right[is_close]]))
        right = np.where(is_close, chain_ends[right], right + 1)
        n_edges = n_edges + edges[-1].shape[1]
        if n_edges > len(keys) or not len(left):
            group_ids = find_component_roots(
                len(group_ids), *group_ids[chain_ids[np.hstack(edges)]]
            )[group_ids]
            edges = []
            n_edges = 0
    return group_ids[chain_ids]


def _split_buckets(
    postings: np.ndarray, crowded: np.ndarray, matching: LineMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield skewed buckets unsplit, and split the others into groups of distinct lines that could match."""
    packed_keys = np.sort(
        postings["key"].astype(np.int64) << 31 | np.arange(len(postings))
    )
    order = packed_keys & 2**31 - 1
    bucket_sizes = np.diff(run_bounds(packed_keys >> 31))
    bucket_sizes = bucket_sizes.repeat(bucket_sizes)
    is_skewed = crowded[order] | (bucket_sizes > CROWD)
    skewed = postings.take(order[is_skewed])
    regular = postings.take(order[~is_skewed & (bucket_sizes > 1)])
    regular = regular.take(
        np.argsort(
            regular["key"].astype(np.uint64) << 32 | regular["length"], kind="stable"
        )
    )
    group_ids = assign_candidate_groups(
        regular["key"], regular["length"], regular["simhash"].copy(), matching
    )
    nodes = regular["node"].copy()
    min_nodes = np.full(len(regular), np.iinfo(np.int64).max)
    np.minimum.at(min_nodes, group_ids, nodes)
    # A group is identified by its minimum node, so all the keys that two lines share produce the same row.
    is_non_root = min_nodes[group_ids] != nodes
    for buckets, members, is_part in (
        (skewed["key"], skewed["node"], False),
        (min_nodes[group_ids], nodes, True),
    ):
        columns = {
            "bucket": buckets.astype(np.int64),
            "node": members.copy(),
            "is_part": np.full(len(members), is_part),
        }
        yield (
            pa.record_batch(columns).filter(is_non_root)
            if is_part
            else pa.record_batch(columns)
        )


def _build_postings_for_pass(
    docs: DataFrame, number: int, waves: int, expected: int, matching: LineMatchConfig
) -> DataFrame:
    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            signatures = unpack_records(batch["signed"], matching.signed_line)
            signatures = signatures.take(
                np.unique(signatures["node"], return_index=True)[1]
            )
            keys = matching.keys(signatures)
            line_records = np.empty(len(signatures), _POSTING_DTYPE)
            for name, *_ in _LINE_FIELDS:
                line_records[name] = signatures[name]
            selected = np.flatnonzero(
                (keys > (number << 32) // waves) & (keys <= (number + 1 << 32) // waves)
            )
            postings = line_records.take(selected // keys.shape[1])
            postings["key"] = keys.ravel()[selected]
            yield postings

    return gather_postings(
        docs.select("signed"),
        emit_postings,
        lambda postings, crowded: _split_buckets(postings, crowded, matching),
        posting=_POSTING_DTYPE,
        expected=expected,
        crowd=max(
            1, min(CROWD, MAX_GATHERED_POSTINGS // (expected // BUFFER_POSTINGS + 1))
        ),
        schema="bucket bigint, node bigint, is_part boolean",
    )


def build_candidate_postings(
    docs: DataFrame, n_lines: int, matching: LineMatchConfig
) -> DataFrame:
    """Build ``bucket``, ``node`` and ``rank`` postings from the packed line signatures in the ``signed`` column.

    Any two distinct lines that share a key, and whose lengths and SimHashes are close enough, share a bucket.
    """
    n_postings = n_lines * (SIMHASH_BLOCKS + matching.seeds)
    n_passes = min(
        MOST_WAVES, n_postings * _POSTING_DTYPE.itemsize // LEAST_WAVE_BYTES + 1
    )
    candidates = union(
        _build_postings_for_pass(
            docs, pass_index, n_passes, n_postings // n_passes, matching
        )
        for pass_index in range(n_passes)
    )
    members = candidates.distinct().selectExpr(
        "bucket", "explode(if(is_part, array(node, bucket), array(node))) AS node"
    )
    return materialize(members.distinct(), "postings").selectExpr("*", "node AS rank")
