"""Find near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes independent minhashes for every hash table. Here a document gets a small set of
*half keys*, and every pair of them is the key of one table (Andoni and Indyk, 2006). Twenty half
keys of three minhashes give 190 tables from 60 minhashes instead of 1,140.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from meterspark.llm.batches import (
    lengths_to_offsets,
    matrix_to_list_array,
    run_bounds,
    slice_batches,
    text_slices,
)
from meterspark.llm.linking import min_per_component, link_texts, make_sequential_linker
from meterspark.llm.rows import (
    DOCUMENT_KEY,
    alias_expressions,
    unpack_rows,
    join_decisions,
)
from meterspark.llm.words import GOLDEN_RATIO_64, mix64, bounds_to_indices, split_words
from meterspark.operators.relational import derive, lookup_join, aggregate_by
from meterspark.workspace import materialize_and_clean_up, materialize

_PARITY_BITS = 4096
# Sort order for choosing which document in a component to keep: by id, nulls last, then by text hash.
_SURVIVOR_SORT_KEY = "struct(doc_id IS NULL AS nameless, doc_id, text_hash)"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 75
    half_keys: int = 20
    hashes_per_half: int = 3
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets of this Jaccard similarity share no bucket: 0.03% at 0.75 by default."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** self.half_keys + self.half_keys * match_prob * (
            1 - match_prob
        ) ** (self.half_keys - 1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form one shingle."""
    words = split_words(texts)
    # Pad each text with zeros so that shingles do not cross into the next one.
    padded = np.zeros(len(words.hashes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.hashes)) + width * bounds_to_indices(words.bounds)] = (
        words.hashes
    )
    shingles = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        shingles = mix64(shingles + padded[position : position - width])
    sets = []
    for index, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        n_shingles = max(stop - start - width + 1, min(stop - start, 1))
        text_shingles = np.sort(shingles[start + index * width :][:n_shingles])
        sets.append(text_shingles[run_bounds(text_shingles)[:-1]])
    return sets


def half_keys(sets: list[np.ndarray], config: MinHashConfig) -> np.ndarray:
    """Return a row of half keys per set, each built from minhashes specific to its position. Empty sets get zeros."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    n_hashes = config.half_keys * config.hashes_per_half
    multipliers = (
        mix64(
            (np.arange(1, n_hashes + 1) + config.seed * n_hashes).astype(np.uint64)
            * GOLDEN_RATIO_64
        )
        | 1
    )
    minhashes = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    keys = np.zeros((len(sets), config.half_keys), np.uint64)
    keys[sizes > 0] = (
        mix64(minhashes)
        .reshape(-1, config.half_keys, config.hashes_per_half)
        .sum(axis=2)
    )
    return keys


class _JaccardComparator:
    """Compares texts by exact Jaccard similarity, using a bitmap prefilter that has no false negatives."""

    def __init__(self, texts: pa.Array, config: MinHashConfig):
        self._percent = config.min_percent
        self._sets = [
            shingles
            for chunk in text_slices(texts)
            for shingles in shingle_sets(texts[chunk], config.shingle_words)
        ]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        counts = (
            np.bincount(
                (shingles % _PARITY_BITS).astype(np.intp), minlength=_PARITY_BITS
            )
            for shingles in self._sets
        )
        self._parities = np.stack(
            [np.packbits(count.astype(np.uint8) & 1) for count in counts]
        ).view(np.uint64)

    def screen(self, index: int, others: np.ndarray) -> np.ndarray:
        # Each differing parity bit implies at least one shingle in the symmetric difference of the two sets.
        min_difference = np.bitwise_count(
            self._parities[others] ^ self._parities[index]
        ).sum(axis=1, dtype=np.int64)
        min_difference = np.maximum(
            min_difference, np.abs(self._sizes[others] - self._sizes[index])
        )
        total_sizes = self._sizes[others] + self._sizes[index]
        is_candidate = 100 * (total_sizes - min_difference) >= self._percent * (
            total_sizes + min_difference
        )
        return others[is_candidate][np.argsort(min_difference[is_candidate])]

    def confirm(self, index: int, other_index: int) -> bool:
        n_shared = len(
            np.intersect1d(
                self._sets[index], self._sets[other_index], assume_unique=True
            )
        )
        return 100 * n_shared >= self._percent * (
            self._sizes[index] + self._sizes[other_index] - n_shared
        )


def _compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "halves": matrix_to_list_array(half_keys(sets, config)),
                }
            )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, halves array<bigint>"
    return docs.selectExpr(*alias_expressions(DOCUMENT_KEY), "text").mapInArrow(
        sketch_batches, schema
    )


def _build_lsh_postings(distinct_sets: DataFrame) -> DataFrame:
    """Build one posting per pair of half keys, skipping half keys that are unique to one set and so cannot match."""
    halves = distinct_sets.selectExpr(
        "node", "xxhash64(digest) AS lot", "explode(halves) AS half"
    )
    shared_halves = aggregate_by(halves, ["half"], holders="count(*)").filter(
        "holders > 1"
    )
    # The set with the most frequent half keys is central to its cluster, so rank it first to make it the leader.
    ranked_sets = aggregate_by(
        lookup_join(halves, shared_halves, ["half"]),
        ["node", "lot"],
        halves="sort_array(collect_list(half))",
        rank="shiftrightunsigned(lot, 18) - shiftleft(floor(1024 * log2(sum(holders))), 46)",
    )
    return (
        ranked_sets.selectExpr("*", "posexplode(halves) AS (position, half)")
        .selectExpr(
            "node", "rank", "half", "explode(slice(halves, 1, position)) AS earlier"
        )
        .selectExpr("xxhash64(earlier, half) AS bucket", "node", "rank")
    )


def _decide(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    sketches = materialize(_compute_sketches(docs, config), "sketches")
    distinct_sets = aggregate_by(
        sketches.filter("n_shingles > 0"),
        ["digest"],
        copies="count(*)",
        holder=f"min({_SURVIVOR_SORT_KEY})",
        halves="any_value(halves)",
    )
    distinct_sets = materialize(
        derive(distinct_sets, node="monotonically_increasing_id()"), "sets"
    )

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        return join_decisions(
            docs, distinct_sets.join(nodes, "node").select("node", "holder.*")
        ).select("node", "row.text")

    links = link_texts(
        _build_lsh_postings(distinct_sets),
        fetch_texts,
        make_sequential_linker(lambda texts: _JaccardComparator(texts, config)),
    )
    return lookup_join(
        sketches, min_per_component(distinct_sets, links, "holder"), ["digest"], "left"
    ).selectExpr(
        *DOCUMENT_KEY,
        "n_shingles",
        "coalesce(least.doc_id, doc_id) AS component_id",
        "doc_id <=> coalesce(least.doc_id, doc_id) AS kept",
        f"least IS NULL OR least = {_SURVIVOR_SORT_KEY} AS leads",
    )


def _materialize_dedup_decisions(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    return materialize_and_clean_up(
        docs.sparkSession, "near-duplicates", lambda: _decide(docs, config)
    )


def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked when the Jaccard similarity of their full shingle sets reaches the threshold.
    ``component_id`` is the lowest id in the connected component, and the document with that id is kept. Identical
    sets are deduplicated before the search, so a million copies cost no more to search than one.

    Null texts and texts without words have no shingles and are never linked. Long texts are not truncated.
    Duplicate rows get the same result. A document with a null id is linked like any other, but is kept only if
    all ids in its component are null. Other columns are ignored, and an empty table gives an empty result.
    """
    return _materialize_dedup_decisions(docs, config).drop("text_hash", "leads")


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group that :func:`near_duplicate_groups` finds.

    The row with the lowest id is kept. If several rows have that id, as duplicate rows do, or all ids are null,
    a content hash breaks the tie deterministically. Null texts and texts without words are in no group and are
    all kept.
    """
    survivors = _materialize_dedup_decisions(docs, config).filter("leads")
    survivor_keys = materialize(
        aggregate_by(
            survivors, list(DOCUMENT_KEY), repeated="count_if(n_shingles > 0) > 1"
        ),
        "leaders",
    )
    unique_rows = join_decisions(
        docs, survivor_keys.filter("NOT repeated"), "left_semi"
    )
    duplicate_keys = survivor_keys.filter("repeated")
    if duplicate_keys.isEmpty():
        return unpack_rows(unique_rows)
    duplicate_rows = join_decisions(docs, duplicate_keys, "left_semi")
    return unpack_rows(
        unique_rows.unionByName(
            aggregate_by(
                duplicate_rows,
                list(DOCUMENT_KEY),
                row="min_by(row, xxhash64(to_json(row)))",
            )
        )
    )
