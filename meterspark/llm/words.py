"""Vectorised tokenisation of text batches, representing each word as a 64-bit hash."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterspark.llm.batches import lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# The mask at index n keeps the first n bytes of a little-endian 64-bit value.
BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words(NamedTuple):
    """The words of a batch of texts, as flat arrays. Text i spans the offsets ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def bounds_to_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element, given the segment offsets."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each newline-terminated, and their offsets.

    Nulls are treated as empty strings.
    """
    empty, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(terminated) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each byte span."""
    windows = byte_windows(data)
    hashes = (
        mix64(windows[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    bounds = lengths_to_offsets((lengths[long_spans] - 1) // 8)
    segment_ids = bounds_to_indices(bounds)
    span_ids = long_spans[segment_ids]
    byte_offsets = 8 * (np.arange(len(segment_ids)) - bounds[segment_ids] + 1)
    tail_blocks = (
        windows[starts[span_ids] + byte_offsets]
        & BYTE_PREFIX_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        bounds[:-1],
    )
    return hashes


def split_words(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace and hash the words, lowercasing only A to Z."""
    data, offsets = concat_text_bytes(texts)
    lowercased = data | (data - ord("A") < 26).view(np.uint8) * np.uint8(32)
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return Words(
        hash_spans(lowercased, starts, lengths),
        lengths,
        np.searchsorted(starts, offsets),
    )
