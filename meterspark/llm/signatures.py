"""Bit-sliced Bloom filter signatures that give an upper bound on term frequencies.

Each document has a Bloom filter of its terms. The filters in a block are stored transposed, so each
*slice* holds one bit position for every document, and ANDing a few slices tests a term against the whole
block. A term is inserted once more each time its count doubles, which gives an upper bound on the count.
Documents are grouped into blocks by size, since a filter must be sized for its number of entries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterspark.llm.batches import lengths_to_offsets, run_bounds
from meterspark.llm.words import hash_spans, concat_text_bytes, mix64, bounds_to_indices

# These values give a false positive rate of at most 1 in 400.
BITS_PER_ENTRY, PROBES = 16, 4
_MIN_SLICES = 256


class TermCounts(NamedTuple):
    """Sparse term frequencies for a batch of texts: ``terms[term[i]]`` occurs ``count[i]`` times in text ``holder[i]``."""

    terms: pa.Array
    holder: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Count terms per text. A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    data, offsets = concat_text_bytes(texts)
    lowercased = data | (data - ord("A") < 26).view(np.uint8) * np.uint8(32)
    is_term_byte = (lowercased - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    token_edges = np.flatnonzero(np.diff(is_term_byte, prepend=False))
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(token_edges[1::2] - token_edges[::2])),
        pa.py_buffer(lowercased[is_term_byte]),
    ]
    encoded_tokens = pa.Array.from_buffers(
        pa.large_binary(), len(token_edges) // 2, buffers
    ).dictionary_encode()
    text_bounds = token_edges[::2].searchsorted(offsets)
    doc_term_keys = np.sort(
        bounds_to_indices(text_bounds) << 32 | encoded_tokens.indices.to_numpy()
    )
    key_bounds = run_bounds(doc_term_keys)
    distinct_keys = doc_term_keys[key_bounds[:-1]]
    terms = encoded_tokens.dictionary.cast(pa.binary())
    return TermCounts(
        terms,
        distinct_keys >> 32,
        distinct_keys & 0xFFFFFFFF,
        np.diff(key_bounds),
        np.diff(text_bounds),
    )


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Hash terms for Bloom filter insertion and lookup."""
    data, offsets = concat_text_bytes(terms)
    return hash_spans(data, offsets[:-1], np.diff(offsets) - 1)


def _probed_slices(
    hashes: np.ndarray, levels: np.ndarray | int, n_slices: int
) -> Iterator[np.ndarray]:
    mixed_hashes = mix64(hashes + np.asarray(levels, np.uint64)).view(np.int64)
    stride = mixed_hashes >> 32 | 1
    return ((mixed_hashes + probe * stride) & n_slices - 1 for probe in range(PROBES))


def sign(counts: TermCounts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signature blocks as ``(text indices, slices)``, with one bit per text in each slice. Skip texts with no terms."""
    # A term is inserted at level n if its count exceeds 2 ** (n - 1).
    entry_bounds = lengths_to_offsets(np.frexp(counts.count - 1)[1] + 1)
    pair_indices = bounds_to_indices(entry_bounds)
    doc_indices = counts.holder[pair_indices]
    levels = np.arange(len(pair_indices)) - entry_bounds[pair_indices]
    hashes = hash_terms(counts.terms)[counts.term[pair_indices]]
    required_bits = BITS_PER_ENTRY * np.bincount(
        doc_indices, minlength=len(counts.lengths)
    )
    size_classes = np.frexp(np.maximum(required_bits, _MIN_SLICES) - 1)[1].astype(
        np.int8
    ) * (required_bits > 0)
    entry_classes = size_classes[doc_indices]
    for size_class in np.unique(size_classes[size_classes > 0]).tolist():
        block_docs = np.flatnonzero(size_classes == size_class)
        block_entries = np.flatnonzero(entry_classes == size_class)
        columns = (np.cumsum(size_classes == size_class) - 1)[
            doc_indices[block_entries]
        ]
        bits = np.zeros((1 << size_class, len(block_docs)), bool)
        for rows in _probed_slices(
            hashes[block_entries], levels[block_entries], len(bits)
        ):
            bits.ravel()[rows * len(block_docs) + columns] = True
        yield block_docs, np.packbits(bits, axis=1)


def estimate_max_term_counts(
    slices: np.ndarray, hashes: np.ndarray, doc_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the term indices, document indices and term frequency upper bounds of all possible matches."""
    levels = np.zeros((len(hashes), len(doc_lengths)), np.uint8)
    active_terms = np.arange(len(hashes))
    match_bits = np.uint8(255)
    for level in range(int(doc_lengths.max() - 1).bit_length() + 1):
        for rows in _probed_slices(hashes[active_terms], level, len(slices)):
            match_bits = match_bits & slices[rows]
        has_match = match_bits.any(axis=1)
        active_terms = active_terms[has_match]
        match_bits = match_bits[has_match]
        levels[active_terms] += np.unpackbits(
            match_bits, axis=1, count=len(doc_lengths)
        )
    term_indices, doc_indices = np.divmod(np.flatnonzero(levels > 0), len(doc_lengths))
    return (
        term_indices,
        doc_indices,
        np.minimum(
            1 << levels[term_indices, doc_indices].astype(np.int64) - 1,
            doc_lengths[doc_indices],
        ),
    )
