"""Exact substring deduplication with suffix arrays: remove passages that occur in an earlier document.

A *window* is a substring of the minimum match length. Equal windows must end up in the same suffix array,
and each array must fit in one task, so the text is split into chunks (``pieces``) and partitioned by content:

1. A window's *anchor* (minimizer) is its substring with the smallest hash. Adjacent windows usually share it, so
   few anchors are shuffled. Windows whose anchor occurs in no other document cannot repeat and are filtered out.
2. Each remaining window is routed to its anchor's *owner*, the first chunk that contains the anchor. A
   copied passage has one owner, so it is shuffled as one contiguous span.
3. A suffix array is built over each block of spans. Equal windows are adjacent in it.

An owner with too many spans has them split over several blocks, and its own spans are replicated to each.
Windows that the owner does not contain may then repeat across blocks. Those few windows are repartitioned
in another pass, each as its own anchor.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterspark.llm.batches import (
    map_groups,
    lengths_to_offsets,
    run_bounds,
    slice_batches,
)
from meterspark.llm.postings import gather_postings
from meterspark.llm.rows import (
    DOCUMENT_KEY,
    alias_expressions,
    unpack_rows,
    join_decisions,
)
from meterspark.llm.suffix_array import suffix_array
from meterspark.llm.words import (
    GOLDEN_RATIO_64,
    byte_windows,
    concat_text_bytes,
    mix64,
    bounds_to_indices,
)
from meterspark.operators.relational import derive, lookup_join, aggregate_by, union
from meterspark.workspace import materialize_and_clean_up, materialize

# These three settings tune performance and do not affect results.
ANCHOR_BYTES = 24
PIECE_WINDOWS = 8192
BLOCK_BYTES = 512 << 10

_WORD_BYTES = 8
_SLICE_BYTES = 64 << 10
_CHUNK_KEY = ("doc_id", "part")
_POSTING_DTYPE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("part", "i4"), ("start", "i2"), ("stop", "i2")]
)


def _word_offsets(length: int) -> tuple[int, ...]:
    """Return the start offsets of the 8-byte words that cover a string of ``length`` bytes."""
    return *range(0, length - _WORD_BYTES, _WORD_BYTES), length - _WORD_BYTES


def _valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions in :func:`concat_text_bytes` output where a full window fits within one chunk."""
    lengths = np.column_stack(
        [np.diff(offsets) - width, np.full(len(offsets) - 1, width)]
    )
    return np.tile([True, False], len(lengths)).repeat(lengths.ravel())


def _build_anchor_postings(
    pieces: pa.RecordBatch, width: int, anchor_bytes: int, seed: int
) -> np.ndarray:
    """Build one posting per run of consecutive windows in a chunk that share an anchor."""
    data, offsets = concat_text_bytes(pieces["text"])
    word_hashes = mix64(
        byte_windows(np.concatenate([data, np.zeros(width, np.uint8)]))
        + np.uint64(seed)
    )
    anchor_hashes = np.zeros(len(word_hashes) - anchor_bytes, np.uint64)
    for shift in _word_offsets(anchor_bytes):
        anchor_hashes *= GOLDEN_RATIO_64
        anchor_hashes += word_hashes[shift : shift + len(anchor_hashes)]
    covered = 1
    while step := min(covered, width - anchor_bytes + 1 - covered):
        anchor_hashes = np.minimum(anchor_hashes[:-step], anchor_hashes[step:])
        covered = covered + step
    is_valid = _valid_window_mask(offsets, width)
    bounds = run_bounds(anchor_hashes, is_valid)
    starts = bounds[:-1][is_valid[bounds[:-1]]]
    stops = bounds[1:][is_valid[bounds[:-1]]]
    chunk_idx = bounds_to_indices(starts.searchsorted(offsets))
    postings = np.empty(len(starts), _POSTING_DTYPE)
    postings["key"] = mix64(anchor_hashes[starts])
    postings["start"], postings["stop"] = (
        starts - offsets[chunk_idx],
        stops - offsets[chunk_idx],
    )
    for name in _CHUNK_KEY:
        postings[name] = pieces[name].to_numpy()[chunk_idx]
    return postings


def _filter_repeated_postings(
    postings: np.ndarray, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    key_order = postings["key"].argsort()
    key_counts = np.diff(run_bounds(postings["key"][key_order]))
    repeated = postings.take(
        key_order[crowded[key_order] | np.repeat(key_counts > 1, key_counts)]
    )
    yield pa.record_batch(
        {
            name: repeated[name].astype(f"i{_POSTING_DTYPE[name].itemsize}")
            for name in _POSTING_DTYPE.names
        }
    )


def _find_candidate_spans(
    pieces: DataFrame, width: int, anchor_bytes: int, seed: int
) -> DataFrame:
    """Find each chunk's maximal runs of windows, ``start`` to ``stop``, whose anchors are shared and have the same ``owner``."""
    num_windows = pieces.selectExpr(
        f"coalesce(sum(length(text) - {width - 1}), 0)"
    ).first()[0]
    postings = gather_postings(
        pieces.select(*_CHUNK_KEY, "text"),
        lambda batches: (
            _build_anchor_postings(batch, width, anchor_bytes, seed)
            for batch in slice_batches(batches, _SLICE_BYTES)
        ),
        _filter_repeated_postings,
        posting=_POSTING_DTYPE,
        expected=2 * num_windows // (width - anchor_bytes + 2),
        crowd=1,
        schema="key bigint, doc_id bigint, part int, start smallint, stop smallint",
    )
    anchor_owners = aggregate_by(
        postings, ["key"], owner="min(struct(doc_id, part))", last_id="max(doc_id)"
    )
    shared_postings = lookup_join(
        postings, anchor_owners.filter("owner.doc_id < last_id"), ["key"]
    )
    endpoints = aggregate_by(
        shared_postings,
        [*_CHUNK_KEY, "owner"],
        starts="collect_set(start)",
        stops="collect_set(stop)",
    )
    merged_spans_sql = "arrays_zip(sort_array(array_except(starts, stops)), sort_array(array_except(stops, starts)))"
    return endpoints.selectExpr(
        *_CHUNK_KEY, "owner", f"inline({merged_spans_sql}) AS (start, stop)"
    )


def _assign_span_blocks(spans: DataFrame, pieces: DataFrame, width: int) -> DataFrame:
    """Assign each span's text to a ``block`` of its owner, setting ``is_split`` if the owner has several blocks."""
    block_counts = aggregate_by(
        spans, ["owner"], blocks=f"ceil(sum(stop - start + {width}) / {BLOCK_BYTES})"
    )
    assigned = derive(
        lookup_join(spans, block_counts, ["owner"]),
        block="pmod(xxhash64(doc_id, part, start), blocks)",
        is_split="blocks > 1",
    )
    split_blocks = (
        assigned.filter("is_split")
        .selectExpr("owner", "block", "false AS is_split")
        .distinct()
    )
    owner_replicas = lookup_join(
        split_blocks, spans.filter("owner = struct(doc_id, part)"), ["owner"]
    )
    return (
        lookup_join(union([assigned, owner_replicas]), pieces, _CHUNK_KEY)
        .selectExpr(
            "xxhash64(owner, block) AS block",
            "is_split",
            "doc_id > owner.doc_id AS in_doubt",
            *DOCUMENT_KEY,
            "offset + start AS offset",
            f"substr(text, start + 1, stop - start + {width - 1}) AS text",
        )
        .distinct()
    )


def min_doc_per_window(
    texts: pa.Array, holders: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest document id containing each window, by position in the concatenated texts, and the text offsets.

    ``holders`` gives the document id of each text.
    """
    data, offsets = concat_text_bytes(texts)
    suffix_order = suffix_array(data)
    starts = suffix_order[_valid_window_mask(offsets, width)[suffix_order]]
    words = byte_windows(data)
    duplicate_idx = np.arange(1, len(starts))
    for shift in reversed(_word_offsets(width)):
        duplicate_idx = duplicate_idx[
            words[starts[duplicate_idx] + shift]
            == words[starts[duplicate_idx - 1] + shift]
        ]
    bounds = np.delete(np.arange(len(starts) + 1), duplicate_idx)
    min_doc_ids = holders.repeat(np.diff(offsets))
    min_doc_ids[starts] = np.minimum.reduceat(min_doc_ids[starts], bounds[:-1]).repeat(
        np.diff(bounds)
    )
    return min_doc_ids, offsets


def _classify_windows(spans: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the runs of repeated windows, plus the unresolved runs of ``is_split`` spans with their ``text``."""
    doc_ids = spans["doc_id"].to_numpy()
    encoded = spans["text"].dictionary_encode()
    text_idx = encoded.indices.to_numpy()
    text_doc_ids = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(text_doc_ids, text_idx, doc_ids)
    min_doc_ids, offsets = min_doc_per_window(encoded.dictionary, text_doc_ids, width)

    window_bounds = lengths_to_offsets(np.diff(offsets)[text_idx] - width)
    span_idx = bounds_to_indices(window_bounds)
    positions = np.arange(len(span_idx)) - window_bounds[span_idx]
    is_repeated = (
        min_doc_ids[offsets[text_idx][span_idx] + positions] < doc_ids[span_idx]
    )
    runs = run_bounds(span_idx, is_repeated)
    should_emit = (
        is_repeated[runs[:-1]] | spans["is_split"].to_numpy(False)[span_idx[runs[:-1]]]
    )
    run_starts = runs[:-1][should_emit]
    lengths = np.diff(runs)[should_emit] + width - 1
    span_idx, positions, texts = (
        span_idx[run_starts],
        positions[run_starts],
        spans["text"].to_numpy(False),
    )
    unresolved_texts = [
        None if repeated else text[position : position + length]
        for repeated, text, position, length in zip(
            is_repeated[run_starts], texts[span_idx], positions, lengths, strict=True
        )
    ]
    return pa.record_batch(
        {
            **{
                name: spans[name].take(span_idx) for name in (*DOCUMENT_KEY, "in_doubt")
            },
            "offset": spans["offset"].to_numpy()[span_idx] + positions,
            "length": lengths,
            "text": pa.array(unresolved_texts, pa.binary()),
        }
    )


def _find_repeated_windows(
    pieces: DataFrame, width: int, anchor_bytes: int, seed: int
) -> DataFrame:
    def classify_blocks(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        # Small blocks share a suffix array.
        bucket_ids = (
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[bounds[:-1]]
            // BLOCK_BYTES
        )
        return (
            _classify_windows(batch[start:stop], width)
            for start, stop in pairwise(bounds[run_bounds(bucket_ids)].tolist())
        )

    pieces = derive(pieces, part="hash(text_hash) ^ int(offset)")
    spans = materialize(
        _find_candidate_spans(pieces, width, anchor_bytes, seed), "stretches"
    )
    schema = "doc_id bigint, text_hash bigint, in_doubt boolean, offset bigint, length bigint, text binary"
    return map_groups(
        _assign_span_blocks(spans, pieces, width), ["block"], classify_blocks, schema
    )


def _split_into_chunks(docs: DataFrame, width: int) -> DataFrame:
    """Split each text into byte chunks that overlap so that every window lies in exactly one chunk."""
    texts = docs.selectExpr(*alias_expressions(DOCUMENT_KEY), "binary(text) AS text")
    return (
        texts.filter(f"doc_id IS NOT NULL AND length(text) >= {width}")
        .selectExpr(
            "*",
            f"explode(sequence(0L, length(text) - {width}, {PIECE_WINDOWS})) AS offset",
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "offset",
            f"substr(text, int(offset) + 1, {PIECE_WINDOWS + width - 1}) AS text",
        )
    )


def _iter_repeated_runs(docs: DataFrame, width: int) -> Iterator[DataFrame]:
    """Yield the repeated runs found in each pass. A third pass is needed only after a 64-bit hash collision."""
    chunks = _split_into_chunks(docs, width)
    for pass_idx in count():
        anchor_bytes = width if pass_idx else min(ANCHOR_BYTES, width)
        classified = materialize_and_clean_up(
            docs.sparkSession,
            "windows",
            partial(_find_repeated_windows, chunks, width, anchor_bytes, pass_idx),
        )
        yield classified.filter("text IS NULL")
        if classified.filter("text IS NOT NULL AND in_doubt").isEmpty():
            return
        chunks = classified.filter("text IS NOT NULL").select(
            *DOCUMENT_KEY, "offset", "text"
        )


def _merge_runs_into_spans(runs: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent runs. Runs are never nested, so sorting by start also sorts by stop."""
    runs_by_doc = aggregate_by(
        runs,
        list(DOCUMENT_KEY),
        runs="sort_array(collect_set(struct(offset AS start, offset + length AS stop)))",
    )
    merged = derive(
        runs_by_doc,
        start="filter(runs, (run, i) -> i = 0 OR run.start > get(runs, i - 1).stop).start",
        stop="filter(runs, (run, i) -> i = size(runs) - 1 OR run.stop < get(runs, i + 1).start).stop",
    )
    return merged.selectExpr(*DOCUMENT_KEY, "arrays_zip(start, stop) AS spans")


def _join_removed_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {_WORD_BYTES}")
    spans = materialize_and_clean_up(
        docs.sparkSession,
        "repeated-spans",
        lambda: _merge_runs_into_spans(union(_iter_repeated_runs(docs, min_bytes))),
    )
    return join_decisions(docs, spans, "left")


def _remove_spans_sql(starts: str, stops: str) -> str:
    """Build SQL that removes the spans between two arrays of byte offsets from a text. Both may reference its ``bytes``."""
    gaps_sql = f"concat(array(0L), {stops}), concat({starts}, array(length(bytes)))"
    remaining_sql = f"concat_ws('', zip_with({gaps_sql}, (start, stop) -> string(substr(bytes, int(start) + 1, int(stop - start)))))"
    # Binding the bytes to a lambda argument copies them out of the row once instead of once per gap.
    return f"transform(array(binary(row.text)), bytes -> {remaining_sql})[0]"


def _align_to_char_boundaries(places: str, direction: str) -> str:
    """Build SQL that shifts each offset in ``bytes`` to a UTF-8 character boundary, skipping up to three continuation bytes."""
    when_clauses = " ".join(
        f"WHEN substr(bytes, int(place) + 1 {direction} {n}, 1) NOT BETWEEN X'80' AND X'BF' THEN {n}"
        for n in range(3)
    )
    return f"transform({places}, place -> place {direction} CASE {when_clauses} ELSE 3 END)"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add ``removed_spans`` and the remaining ``kept_bytes`` to every row, replacing existing columns with these names.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs in a document
    with a smaller id. Matches are computed on the original input and never cross document boundaries. Spans have
    ``start`` and ``stop`` byte offsets, are sorted, and neither overlap nor touch. A span boundary may split a character.

    A null text is treated as empty, and long texts are not truncated. Repeats within one id are kept, so rows
    with the same id and text get the same result. A document with a null id is left intact and does not affect
    other documents. Empty input gives an empty result.
    """
    kept_text_sql = f"if(spans IS NULL, coalesce(row.text, ''), {_remove_spans_sql('spans.start', 'spans.stop')})"
    return unpack_rows(
        _join_removed_spans(docs, min_bytes),
        removed_spans="coalesce(spans, array())",
        kept_bytes=f"binary({kept_text_sql})",
    )


def drop_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the passages found by :func:`remove_repeated_passages` from ``text``, preserving all rows and columns.

    A character is removed only if all of its bytes are, so valid UTF-8 stays valid for downstream operators.
    A null text stays null, and a fully duplicated text becomes empty.
    """
    kept_text_sql = _remove_spans_sql(
        _align_to_char_boundaries("spans.start", "+"),
        _align_to_char_boundaries("spans.stop", "-"),
    )
    return unpack_rows(
        _join_removed_spans(docs, min_bytes),
        text=f"if(spans IS NULL, row.text, {kept_text_sql})",
    )
