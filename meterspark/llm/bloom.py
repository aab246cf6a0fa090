"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each key's count is quantised to a level on a logarithmic scale, and the key is inserted once for every
level up to its own. A lookup probes successive levels until the first miss. The filter overestimates
the level in about 1% of lookups, but never underestimates it.
"""

import numpy as np

from meterspark.llm.words import GOLDEN_RATIO_64, mix64

BITS_PER_ENTRY = 12
BITS_PER_PROBE = 5

# Minimum count for each level: 1, 2, 3, 4, 6, 8, 12, 16, 24 and so on.
LEVEL_FLOORS = np.array(
    sorted({factor << power for factor in (1, 3) for power in range(60)})
)
# Estimated count for each level, starting at level zero: the geometric mean of the level's bounds.
_LEVEL_COUNT_ESTIMATES = np.concatenate(
    [[0], np.sqrt(LEVEL_FLOORS[:-1] * (LEVEL_FLOORS[1:] - 1.0)), LEVEL_FLOORS[-1:]]
)
_LEVEL_SALTS = np.arange(1, len(LEVEL_FLOORS) + 1, dtype=np.uint64) * GOLDEN_RATIO_64


def _bit_addresses(
    entries: np.ndarray, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's word index and bitmask. Its bits share one 64-bit word, so a probe is one memory access."""
    hashes = mix64(entries)
    masks = np.zeros(len(entries), np.uint64)
    for bit in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * np.uint64(num_words) >> 32).astype(np.intp), masks


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the bit array of a filter sized for the given keys and counts."""
    levels = np.searchsorted(LEVEL_FLOORS, counts, "right")
    bits = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level, salt in enumerate(_LEVEL_SALTS[: levels.max(initial=0)]):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(bits, *_bit_addresses(keys + salt, len(bits)))
    return bits


def probe_counts(
    bits: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray | int = 0,
    stops: np.ndarray | int | None = None,
) -> np.ndarray:
    """Return the approximate count of each key, or zero if the key is absent.

    ``bits`` may hold several concatenated filters; ``starts`` and ``stops`` then give the offsets of each key's filter.
    """
    starts, stops = (
        np.broadcast_to(bound, keys.shape)
        for bound in (starts, len(bits) if stops is None else stops)
    )
    levels = np.zeros(len(keys), np.intp)
    active_indices = np.arange(len(keys))
    for level, salt in enumerate(_LEVEL_SALTS, 1):
        filter_starts = starts[active_indices]
        word_indices, masks = _bit_addresses(
            keys[active_indices] + salt, stops[active_indices] - filter_starts
        )
        active_indices = active_indices[
            bits[filter_starts + word_indices] & masks == masks
        ]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return _LEVEL_COUNT_ESTIMATES[levels]
