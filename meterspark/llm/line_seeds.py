"""Build typo-tolerant join keys from short substrings (seeds) of each line.

Seeds start at the 5-grams with the smallest hashes, so similar lines select the same ones. A long seed
skips two letters, which lets it span a typo when scattered typos leave no long substring intact.
A key also encodes the approximate line length and seed position, which keeps most unrelated lines from
colliding. Bin boundaries are randomised per seed, so no pair loses all its shared keys to one boundary.
"""

import numpy as np
import pyarrow as pa

from meterspark.llm.simhash import padded_bytes
from meterspark.llm.words import (
    BYTE_PREFIX_MASKS,
    GOLDEN_RATIO_64,
    byte_windows,
    mix64,
    bounds_to_indices,
)

# Width of a length bin on a log2 scale, then the maximum position bins per line and minimum letters per bin.
_LENGTH_CLASS_WIDTH = 0.43
_MOST_PARTS, _LEAST_PART = 8, 8
_PADDING, _SHORTEST_SEED = 4, 3
# Seeds of at least _GAPPED letters skip _GAP letters after the first _HEAD.
_GAPPED, _HEAD, _GAP = 9, 5, 2
_PRIORITY_BITS = 28


def _candidate_starts(
    windows: np.ndarray, offsets: np.ndarray, n_seeds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return seed start offsets, oversampled by about a third, and their line indices, ordered by line and hash."""
    line_lengths = np.diff(offsets)
    hashes = (
        windows * (GOLDEN_RATIO_64 << 64 - 8 * _HEAD) >> 64 - _PRIORITY_BITS
    ).view(np.int64)
    thresholds = (4 * n_seeds << _PRIORITY_BITS) // np.maximum(
        3 * (line_lengths - _PADDING), 1
    )
    starts = np.flatnonzero(hashes < thresholds.repeat(line_lengths))
    line_ids = bounds_to_indices(starts.searchsorted(offsets))
    # Only each line's smallest hashes remain, so their upper 15 bits are precise enough for sorting.
    sort_keys = np.sort(
        (line_ids << 15 | (hashes[starts] << 15) // thresholds[line_ids]) << 31 | starts
    )
    return sort_keys & 2**31 - 1, line_ids


def compute_seed_keys(
    lines: pa.Array, n_seeds: int, max_seed_length: int
) -> np.ndarray:
    """Return up to ``n_seeds`` keys, padded with zeros, for each of at most 2 ** 17 normalised lines.

    A seed has ``max_seed_length`` bytes, excluding spaces, or fewer in a short line.
    """
    if not _SHORTEST_SEED <= max_seed_length <= _HEAD + 8:
        raise ValueError(f"A seed has from {_SHORTEST_SEED} to {_HEAD + 8} letters")
    padded, _ = padded_bytes(lines, _PADDING)
    data = np.frombuffer(padded.tobytes().translate(None, b" "), np.uint8)
    offsets = np.append(
        0, np.flatnonzero(data == ord("\n"))[_PADDING - 1 :: _PADDING] + 1
    )
    windows = byte_windows(data)
    line_lengths = np.maximum(np.diff(offsets) - _PADDING, 1)
    starts, line_ids = _candidate_starts(windows, offsets, n_seeds)

    jitter = (
        mix64(windows[starts] & 256**_SHORTEST_SEED - 1)
        .view(np.uint32)
        .reshape(-1, 2)
        .T
        / 2**32
    )
    length_bins = np.floor(
        (np.log2(line_lengths) / _LENGTH_CLASS_WIDTH)[line_ids] + jitter[0]
    )
    log2_lengths = (length_bins - jitter[0] + 0.5) * _LENGTH_CLASS_WIDTH
    seed_lengths = (
        (2 * log2_lengths - 2.3).astype(np.int64).clip(_SHORTEST_SEED, max_seed_length)
    )
    positions = starts - offsets[line_ids]
    line_lengths = line_lengths[line_ids]
    position_bins = (
        positions
        / line_lengths
        * (np.exp2(log2_lengths) / _LEAST_PART).clip(1, _MOST_PARTS)
        + jitter[1]
    )
    bin_ids = (2 * _MOST_PARTS * length_bins + position_bins).astype(np.uint64)

    gaps = _GAP * (seed_lengths >= _GAPPED)
    in_bounds = np.flatnonzero(positions + seed_lengths + gaps <= line_lengths)
    bounds = line_ids[in_bounds].searchsorted(np.arange(len(lines) + 1))
    ranks = np.arange(len(in_bounds)) - bounds[:-1].repeat(np.diff(bounds))
    selected = in_bounds[ranks < n_seeds]
    ranks = ranks[ranks < n_seeds]
    starts = starts[selected]
    seed_lengths = seed_lengths[selected]
    heads = windows[starts] & BYTE_PREFIX_MASKS[np.minimum(seed_lengths, _HEAD)]
    tails = (
        windows[starts + _HEAD + gaps[selected]]
        & BYTE_PREFIX_MASKS[np.maximum(seed_lengths - _HEAD, 0)]
    )
    keys = np.zeros((len(lines), n_seeds), np.uint32)
    keys[line_ids[selected], ranks] = (
        mix64((bin_ids[selected] << 8 * _HEAD | heads) * GOLDEN_RATIO_64 + tails) >> 32
    )
    return keys
