"""Check whether two strings are within a given Levenshtein distance (insertions, deletions and substitutions)."""

from collections.abc import Sequence
from itertools import batched, pairwise

import numpy as np

from meterspark.llm.batches import lengths_to_offsets, run_bounds

_ANCHOR, _SHORT = 8, 40
# Pairs with a higher edit limit are checked individually, which lets similar pairs skip the full DP table.
_LARGE_EDIT_THRESHOLD = 400
_DIAGONALS_PER_BATCH = 1 << 15
_LOOKAHEAD_WORDS = 32
# Resolved pairs are dropped from the batch each time this many edits have been processed.
_EDITS_PER_SWEEP = 8


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the common prefix, XORing the strings as integers to avoid a loop."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length].encode("utf-32-be")) ^ int.from_bytes(
        right[:length].encode("utf-32-be")
    )
    return length - (diff_bits.bit_length() + 31) // 32


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    if not left or not right:
        return len(left) + len(right)
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(left)) - 1
    vertical_pos, vertical_neg = full_mask, 0
    for character in right:
        matches = char_masks.get(character, 0) | vertical_neg
        diagonal_zero = (
            (matches & vertical_pos) + vertical_pos ^ vertical_pos
        ) | matches
        horizontal_pos = (
            vertical_neg | full_mask ^ (diagonal_zero | vertical_pos)
        ) << 1 | 1
        vertical_pos = (
            (diagonal_zero & vertical_pos) << 1
            | full_mask ^ (diagonal_zero | horizontal_pos)
        ) & full_mask
        vertical_neg = diagonal_zero & horizontal_pos & full_mask
    return len(right) + vertical_pos.bit_count() - vertical_neg.bit_count()


def _distance_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the edit distance by recursively splitting both strings at a shared anchor."""
    if left == right:
        return 0
    if min(len(left), len(right)) <= _SHORT:
        return edit_distance(left, right)
    left_mid = len(left) // 2
    right_mid = len(right) // 2
    anchor = left[left_mid : left_mid + _ANCHOR]
    matches = [
        pos
        for pos in (
            right.find(anchor, right_mid),
            right.rfind(anchor, 0, right_mid + _ANCHOR),
        )
        if pos >= 0
    ]
    split = min(matches, key=lambda pos: abs(pos - right_mid), default=right_mid)
    return _distance_upper_bound(
        left[:left_mid], right[:split]
    ) + _distance_upper_bound(left[left_mid:], right[split:])


def _count_unmatched_segments(left: str, right: str, max_shift: int) -> int:
    """Count the fixed-size segments of ``left`` with no match in ``right`` within ``max_shift`` of their position."""
    n_unmatched = shift = 0
    for start in range(0, len(left) - _ANCHOR + 1, _ANCHOR):
        segment = left[start : start + _ANCHOR]
        if right.startswith(segment, start + shift):
            continue
        if (
            pos := right.find(
                segment, max(start - max_shift, 0), start + _ANCHOR + max_shift
            )
        ) < 0:
            n_unmatched += 1
        else:
            shift = pos - start
    return n_unmatched


def passes_edit_prefilter(left: str, right: str, max_edits: int) -> bool:
    """Run a cheap prefilter with no false negatives, since each unmatched segment costs at least one edit."""
    return _count_unmatched_segments(left, right, max_edits) <= max_edits


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check that the distance is at most ``max_edits``. Very similar and unrelated strings skip the full comparison."""
    if not passes_edit_prefilter(left, right, max_edits):
        return False
    return (
        _distance_upper_bound(left, right) <= max_edits
        or edit_distance(left, right) <= max_edits
    )


class BatchEditDistanceChecker:
    """Vectorized edit distance check for many string pairs, using the furthest-reaching diagonals of Ukkonen (1985).

    After each edit, every diagonal of a pair's DP table is extended for as long as the characters match. The
    cost is quadratic in the number of edits and nearly independent of string length.
    """

    def __init__(self, strings: Sequence[str]):
        self._strings = strings
        self.lengths = np.array(list(map(len, strings)), np.int64)
        self._starts = lengths_to_offsets(self.lengths + 1)
        code_points = np.frombuffer(
            " ".join([*strings, "   "]).encode("utf-32-le"), np.uint32
        )
        symbols = code_points.astype(np.min_scalar_type(code_points.max()))
        self._per_word = 4 // symbols.itemsize

        def pack_words(sentinel: int) -> np.ndarray:
            symbols[self._starts[1:] - 1] = sentinel
            return np.ndarray(
                len(symbols) - 3, "<u4", symbols, strides=symbols.strides
            ).copy()

        # Pack the symbols at each position into a 32-bit word. Each side has its own sentinel, so matches stop there.
        self._down = pack_words(0)
        self._across = pack_words(1)

    def _differences(self, rows: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return self._down.take(rows, mode="clip") ^ self._across.take(
            rows + shifts, mode="clip"
        )

    def _agreeing(self, diff_bits: np.ndarray) -> np.ndarray:
        return np.bitwise_count(~diff_bits & diff_bits - 1) // (32 // self._per_word)

    def _follow(self, rows: np.ndarray, shifts: np.ndarray) -> None:
        """Advance each position in ``rows`` in place while its character matches the one at offset ``shifts``."""
        diff_bits = self._differences(rows, shifts)
        rows += self._agreeing(diff_bits)
        active = np.flatnonzero(diff_bits == 0)
        offsets = self._per_word * np.arange(_LOOKAHEAD_WORDS)
        while len(active):
            lookahead = self._differences(
                rows[active, None] + offsets, shifts[active, None]
            )
            stop_mask = lookahead != 0
            stop_mask[:, -1] = True
            word_index = stop_mask.argmax(axis=1)
            diff_bits = lookahead[np.arange(len(active)), word_index]
            rows[active] += offsets[word_index] + self._agreeing(diff_bits)
            active = active[diff_bits == 0]

    def _decide(
        self, left_indices: np.ndarray, right_indices: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check a batch of pairs. Frontiers can safely overrun a string, as distances never decrease on a diagonal."""
        main_diag = max_edits.max() + 1
        starts = self._starts[left_indices]
        target_diags = (
            main_diag + self.lengths[right_indices] - self.lengths[left_indices]
        )
        ends = starts + self.lengths[left_indices]
        shifts = (
            self._starts[right_indices]
            - starts
            + np.arange(-main_diag, main_diag + 1)[:, None]
        )
        frontiers = np.tile(starts - 1, (len(shifts), 1))
        pairs = np.arange(len(left_indices))
        is_within = np.zeros(len(left_indices), bool)
        for edit_counts in batched(range(main_diag), _EDITS_PER_SWEEP):
            target_indices = target_diags * len(pairs) + np.arange(len(pairs))
            min_diag = int((target_diags - max_edits).min())
            max_diag = int((target_diags + max_edits).max())
            for edits in edit_counts:
                # Limit the band to diagonals that are reachable so far and can still reach a target diagonal.
                low = max(main_diag - edits, min_diag + edits)
                high = min(main_diag + edits, max_diag - edits) + 1
                band = (
                    np.maximum(frontiers[low:high], frontiers[low + 1 : high + 1]) + 1
                )
                np.maximum(band, frontiers[low - 1 : high - 1], out=frontiers[low:high])
                self._follow(frontiers[low:high].ravel(), shifts[low:high].ravel())
                is_within[
                    pairs[
                        (frontiers.take(target_indices) >= ends) & (max_edits >= edits)
                    ]
                ] = True
            is_pending = ~is_within[pairs] & (max_edits > edit_counts[-1])
            if not is_pending.any():
                break
            state = (pairs, max_edits, target_diags, ends, shifts, frontiers)
            pairs, max_edits, target_diags, ends, shifts, frontiers = (
                values.compress(is_pending, axis=-1) for values in state
            )
        return is_within

    def within(
        self, left_indices: np.ndarray, right_indices: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the index pairs whose strings are at most ``max_edits`` edits apart."""
        length_diffs = self.lengths[right_indices] - self.lengths[left_indices]
        shorter = np.where(length_diffs >= 0, left_indices, right_indices)
        longer = np.where(length_diffs >= 0, right_indices, left_indices)
        is_within = np.abs(length_diffs) <= max_edits
        batchable = np.flatnonzero(is_within & (max_edits <= _LARGE_EDIT_THRESHOLD))
        for pair in np.flatnonzero(is_within & (max_edits > _LARGE_EDIT_THRESHOLD)):
            is_within[pair] = is_within_edit_distance(
                self._strings[left_indices[pair]],
                self._strings[right_indices[pair]],
                int(max_edits[pair]),
            )
        # Group pairs with similar edit limits and length differences, since they need the same diagonals.
        batchable = batchable[
            np.lexsort(
                (
                    np.abs(length_diffs[batchable]),
                    np.sqrt(max_edits[batchable]).astype(int),
                )
            )
        ]
        for start, stop in pairwise(
            run_bounds(
                np.cumsum(max_edits[batchable] + 1) // _DIAGONALS_PER_BATCH
            ).tolist()
        ):
            batch = batchable[start:stop]
            is_within[batch] = self._decide(
                shorter[batch], longer[batch], max_edits[batch]
            )
        return is_within
