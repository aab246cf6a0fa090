"""Normalise lines and compute a SimHash over the byte n-grams of each.

Every n-gram contributes to every bit, so the normalised Hamming distance between two hashes estimates the
angle between the lines' n-gram vectors (Charikar, 2002). Each contribution is rotated gradually with the
n-gram's position in the line. Edits barely shift those positions, while n-grams common to all lines of a
language occur at arbitrary positions and cancel out.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterspark.llm.words import GOLDEN_RATIO_64, byte_windows, concat_text_bytes

GRAM_BYTES = 3
SIMHASH_BITS = 256

# An n-gram's weights on its two projections, for each of 32 line segments. Integer weights keep all sums exact.
_ANGLES = np.linspace(0, 1.7 * np.pi, 32)
ROTATION_VECTORS = np.rint(16 * np.array([np.cos(_ANGLES), np.sin(_ANGLES)]))

# Hadamard matrix (orthogonal rows of 1 and -1). An n-gram's hash selects a sign and one row from each half.
_BIT_INDICES = np.arange(SIMHASH_BITS)
PROJECTIONS = 1 - 2 * (
    np.bitwise_count(_BIT_INDICES[:, None] & _BIT_INDICES) & 1
).astype(np.int8)

_LINES_PER_BATCH = 256
# Both weights are accumulated in a single double, with the second scaled by this factor.
_SECOND_COMPONENT_SCALE = 2.0**26
_NON_ASCII_SYMBOLS = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"


def normalise(lines: pa.Array) -> pa.LargeStringArray:
    """Lowercase each line and keep only letters and digits, collapsing anything between them to a single space."""
    data, offsets = concat_text_bytes(
        pc.replace_substring_regex(pc.utf8_lower(lines), _NON_ASCII_SYMBOLS, " ")
    )
    is_alphanumeric = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    keep_mask = is_alphanumeric | np.roll(is_alphanumeric, 1)
    normalised_bytes = np.maximum(data * is_alphanumeric, ord(" "))[keep_mask]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    normalised_lines = pa.LargeStringArray.from_buffers(
        len(lines), pa.py_buffer(offsets), pa.py_buffer(normalised_bytes)
    )
    return pc.ascii_rtrim(normalised_lines, " ")


def padded_bytes(lines: pa.Array, n_line_feeds: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lines' bytes and offsets, padding each with ``n_line_feeds`` line feeds so no window spans two lines."""
    padding, separator = (
        pa.scalar(value, pa.large_binary())
        for value in (b"\n" * (n_line_feeds - 1), b"")
    )
    return concat_text_bytes(
        pc.binary_join_element_wise(lines.cast(pa.large_binary()), padding, separator)
    )


def _sum_projection_weights(lines: pa.Array) -> np.ndarray:
    """Sum the signed n-gram weights for each line and projection."""
    data, offsets = padded_bytes(lines, GRAM_BYTES - 1)
    windows = byte_windows(np.concatenate([data[1 - GRAM_BYTES :], data]))[: len(data)]
    line_lengths = np.diff(offsets)
    bins = ((windows & 256**GRAM_BYTES - 1) * GOLDEN_RATIO_64 >> 56).view(np.int64)
    bins += (256 * np.arange(len(lines))).repeat(line_lengths)
    segment_lengths = np.diff(
        line_lengths[:, None] * np.arange(len(_ANGLES) + 1) // len(_ANGLES)
    ).ravel()
    weights = np.tile(
        ROTATION_VECTORS[0] + _SECOND_COMPONENT_SCALE * ROTATION_VECTORS[1], len(lines)
    ).repeat(segment_lengths)
    sums_by_sign = np.bincount(bins, weights, 256 * len(lines)).reshape(
        len(lines), 2, -1
    )
    packed_sums = sums_by_sign[:, 0] - sums_by_sign[:, 1]
    second_component = np.rint(packed_sums / _SECOND_COMPONENT_SCALE)
    return np.hstack(
        [packed_sums - _SECOND_COMPONENT_SCALE * second_component, second_component],
        dtype=np.float32,
    )


def compute_simhashes(lines: pa.Array) -> np.ndarray:
    """Return the SimHash of each normalised line as a row of 64-bit words."""
    projections = PROJECTIONS.astype(np.float32)
    bits = np.empty((len(lines), SIMHASH_BITS), bool)
    for start in range(0, len(lines), _LINES_PER_BATCH):
        bits[start : start + _LINES_PER_BATCH] = (
            _sum_projection_weights(lines[start : start + _LINES_PER_BATCH])
            @ projections
            > 0
        )
    return np.packbits(bits, axis=1).view(np.uint64)


def hamming_distances(
    hashes: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance between the hashes at each pair of indices."""
    bit_counts = np.bitwise_count(
        hashes.take(left_indices, axis=0) ^ hashes.take(right_indices, axis=0)
    )
    return sum(bit_counts.T, np.int16(0))
