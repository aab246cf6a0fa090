"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised, and exact duplicates are identified by a 128-bit digest. Near-duplicate candidates come
from :mod:`~meterspark.llm.line_candidates` and are linked if their edit similarity reaches the threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from meterspark.llm.batches import lengths_to_offsets, run_bounds
from meterspark.llm.edit_distance import BatchEditDistanceChecker
from meterspark.llm.line_candidates import LineMatchConfig, build_candidate_postings
from meterspark.llm.linking import link_texts
from meterspark.llm.postings import pack_records
from meterspark.llm.rows import (
    DOCUMENT_KEY,
    alias_expressions,
    unpack_rows,
    join_decisions,
)
from meterspark.llm.simhash import hamming_distances, normalise
from meterspark.llm.words import bounds_to_indices
from meterspark.operators.components import find_component_roots
from meterspark.operators.relational import (
    derive_with_pushdown_barrier,
    lookup_join,
    prefilter_by_keys,
    aggregate_by,
    union,
)
from meterspark.workspace import materialize_and_clean_up, materialize

# A tile has two blocks, so it has at most about 130,000 pairs to verify.
LINES_PER_BLOCK = 256

_PAIRS_PER_BATCH = 1 << 18
_SPLIT_LINES_SQL = r"split(row.text, '\n')"


def _iter_cross_group_pairs(
    groups: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs in the same tile but different groups, in batches of bounded size."""
    tile_ids = bounds_to_indices(bounds)
    order = np.lexsort((groups, tile_ids))
    group_bounds = run_bounds(tile_ids, groups[order])
    partner_starts = group_bounds[1:].repeat(np.diff(group_bounds))
    pair_counts = bounds[1:][tile_ids] - partner_starts
    for start, stop in pairwise(
        run_bounds(np.cumsum(pair_counts) // _PAIRS_PER_BATCH).tolist()
    ):
        pair_bounds = lengths_to_offsets(pair_counts[start:stop])
        row = bounds_to_indices(pair_bounds)
        yield order[start + row], order[
            partner_starts[start + row] + np.arange(len(row)) - pair_bounds[row]
        ]


def link_lines(
    texts: pa.Array, roots: np.ndarray, bounds: np.ndarray, matching: LineMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the components in each tile that have similar lines; see :data:`~meterspark.llm.linking.TileLinker`.

    Each line is checked against its closest candidate first, then against growing batches of candidates, so
    a cluster of near duplicates is connected after about one check per line. Pairs must also pass the
    candidate search's filters, so that links do not depend on tile assignment.
    """
    normalised = normalise(texts)
    signatures = matching.sign(normalised)
    checker = BatchEditDistanceChecker(normalised.to_pylist())
    simhashes = signatures["simhash"].copy()
    keys = matching.keys(signatures)
    lengths = checker.lengths
    unique_roots, groups = np.unique(roots, return_inverse=True)
    components = np.arange(len(unique_roots))
    for left, right in _iter_cross_group_pairs(groups, bounds):
        max_edits = matching.allowed_edits(np.maximum(lengths[left], lengths[right]))
        distances = hamming_distances(simhashes, left, right)
        pending = np.flatnonzero(
            (np.abs(lengths[left] - lengths[right]) <= max_edits)
            & (distances <= matching.screen)
        )
        pending = pending[np.argsort(left[pending] << 16 | distances[pending])]
        checks_per_line = 1
        while len(
            pending := pending[
                components[groups[left[pending]]] != components[groups[right[pending]]]
            ]
        ):
            is_selected = (
                np.arange(len(pending)) - left[pending].searchsorted(left[pending])
                < checks_per_line
            )
            selected = pending[is_selected]
            pending = pending[~is_selected]
            checks_per_line = 4 * checks_per_line
            selected = selected[
                checker.within(left[selected], right[selected], max_edits[selected])
            ]
            selected = selected[
                matching.share_a_key(keys[left[selected]], keys[right[selected]])
            ]
            components = find_component_roots(
                len(unique_roots),
                components[groups[left[selected]]],
                components[groups[right[selected]]],
            )[components]
    is_merged = components != np.arange(len(unique_roots))
    return unique_roots[is_merged], unique_roots[components[is_merged]]


def _compute_line_signatures(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Compute digests and signatures for each document's lines that contain a letter or digit.

    ``lines`` holds the line numbers and both halves of each digest, and ``signed`` the packed signatures.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
            normalised = normalise(lines.flatten())
            line_bounds = lines.offsets.to_numpy()
            non_empty = np.flatnonzero(pc.binary_length(normalised).to_numpy())
            normalised = normalised.take(non_empty)
            bounds = non_empty.searchsorted(line_bounds)
            digests = b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    normalised.cast(pa.large_binary()).to_numpy(False),
                )
            )
            signatures, (nodes, checksums) = (
                matching.sign(normalised),
                np.frombuffer(digests, np.int64).reshape(-1, 2).T,
            )
            signatures["node"] = nodes
            line_nos = (non_empty - line_bounds[bounds_to_indices(bounds)]).astype(
                np.int32
            )
            line_structs = pa.StructArray.from_arrays(
                [line_nos, nodes, checksums], ["line_no", "node", "check"]
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    "lines": pa.ListArray.from_arrays(bounds, line_structs),
                    "signed": pack_records(signatures, bounds),
                }
            )

    schema = "doc_id long, text_hash long, lines array<struct<line_no: int, node: long, check: long>>, signed binary"
    return docs.selectExpr(
        *alias_expressions(DOCUMENT_KEY), "make_valid_utf8(text) AS text"
    ).mapInArrow(compute_signatures, schema)


def _find_duplicate_lines(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the line numbers to remove, as ``surplus``, for each document that has duplicate lines."""
    signatures = materialize(_compute_line_signatures(docs, matching), "signed-lines")
    n_lines = signatures.selectExpr("coalesce(sum(size(lines.line_no)), 0)").first()[0]
    postings = build_candidate_postings(signatures, n_lines, matching)
    occurrences = signatures.selectExpr(*DOCUMENT_KEY, "inline(lines)")
    node_refs = union(
        [signatures.selectExpr("explode(lines.node) AS node"), postings.select("node")]
    )
    # Nearly all lines occur once and have no candidate match, so filter them out early.
    candidate_nodes = materialize(
        aggregate_by(node_refs, ["node"], count="count(*)")
        .filter("count > 1")
        .select("node"),
        "notable",
    )
    candidate_lines = lookup_join(occurrences, candidate_nodes, ["node"], "left_semi")
    candidate_lines = materialize(
        candidate_lines.selectExpr(
            "node", "check", "struct(doc_id, text_hash, line_no) AS place"
        ),
        "lines",
    )
    first_occurrences = materialize(
        aggregate_by(candidate_lines, ["node", "check"], place="min(place)"), "firsts"
    )

    def get_first_occurrences(nodes: DataFrame) -> DataFrame:
        return aggregate_by(
            first_occurrences.join(nodes, "node"), nodes.columns, place="min(place)"
        )

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        locations = get_first_occurrences(nodes).select("node", "place.*")
        requested_lines = aggregate_by(
            locations, list(DOCUMENT_KEY), wanted="collect_list(struct(node, line_no))"
        )
        requested_lines = materialize(requested_lines, "wanted")
        extract_sql = "transform(wanted, line -> struct(line.node AS node, make_valid_utf8(lines[line.line_no]) AS text))"
        source_docs = join_decisions(
            prefilter_by_keys(
                docs.select("doc_id", "text"), requested_lines, ["bigint(doc_id)"]
            ),
            requested_lines,
        )
        return derive_with_pushdown_barrier(
            source_docs, lines=_SPLIT_LINES_SQL
        ).selectExpr(f"inline({extract_sql})")

    links = link_texts(
        postings, fetch_texts, partial(link_lines, matching=matching), LINES_PER_BLOCK
    )
    roots = links.selectExpr(
        "explode(array(node, parent)) AS node", "parent AS root"
    ).distinct()
    linked = materialize(get_first_occurrences(roots), "linked")
    near_duplicates = lookup_join(
        linked, aggregate_by(linked, ["root"], least="min(place)"), ["root"]
    ).filter("place != least")
    canonical_lines = first_occurrences.selectExpr("node", "check", "place AS least")
    exact_duplicates = lookup_join(
        candidate_lines, canonical_lines, ["node", "check"]
    ).filter("place != least")
    duplicates = union(
        lines.select("place.*") for lines in (near_duplicates, exact_duplicates)
    )
    return aggregate_by(duplicates, list(DOCUMENT_KEY), surplus="collect_set(line_no)")


def dedup_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return every row with duplicate lines removed from its ``text`` and counted in ``removed_lines``.

    For each connected component of lines, the first occurrence in the document with the lowest id is kept;
    null ids sort first. Lines are split on line feeds. Retained lines keep their bytes and order.

    Lines without a letter or digit are always kept, null and empty texts are unchanged, and a text that
    loses all its lines becomes empty. Long texts and lines are compared without truncation. Rows with the
    same id and text count as one document and get the same result. An empty table gives an empty result.
    Other columns pass through, and an existing ``removed_lines`` column is replaced.
    """
    duplicates = materialize_and_clean_up(
        docs.sparkSession,
        "surplus-lines",
        lambda: _find_duplicate_lines(docs, matching),
    )
    rows = derive_with_pushdown_barrier(
        join_decisions(docs, duplicates, "left"),
        lines=f"if(surplus IS NULL, NULL, {_SPLIT_LINES_SQL})",
    )
    remaining_sql = "transform(array_except(sequence(0, size(lines) - 1), surplus), line_no -> lines[line_no])"
    rewritten = derive_with_pushdown_barrier(
        rows, text=rf"if(surplus IS NULL, row.text, concat_ws('\n', {remaining_sql}))"
    )
    return unpack_rows(
        rewritten, text="text", removed_lines="coalesce(array_size(surplus), 0)"
    )
