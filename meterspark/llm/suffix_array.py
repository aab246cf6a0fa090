"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

A suffix's Lyndon prefix extends to the next smaller suffix. The first phase sorts suffixes into groups
with equal Lyndon prefixes, and the second sorts each group by the suffix that follows the prefix.

Groups are processed strictly in order. Consecutive independent groups are batched into one vectorised
step, so a megabyte of text takes a few thousand steps.
"""

import numpy as np

from meterspark.llm.batches import lengths_to_offsets

_MIN_LOOKAHEAD = 64


def _run_starts_and_stops(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of runs, given a run-start flag for every element except the first."""
    bounds = np.concatenate(([True], is_run_start, [True])).nonzero()[0]
    return bounds[:-1], bounds[1:]


class LyndonGroups:
    """The suffixes of a text, grouped and sorted by their Lyndon prefixes.

    ``order`` lists the suffixes by group, and ``group`` maps each suffix to its group's first slot in
    ``order``. A suffix starts with ``repeats`` copies of its prefix, and ``after`` is the smaller suffix that
    follows them. Position ``len(text)`` represents the empty suffix, which sorts before all others.
    """

    def __init__(self, text: np.ndarray):
        size = len(text)
        bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
        self.order = np.argsort(text, kind="stable")
        self.group = np.append(bucket_offsets[text], -1)
        self.after = np.arange(1, size + 2)
        self.repeats = np.ones(size, np.int32)
        # For a suffix in the highest unprocessed group, points to its previous smaller suffix or an equal sibling.
        self._before = np.append(size, np.arange(size))
        self._slot = np.empty(size, np.int32)
        self._slot[self.order] = np.arange(size)
        self._stop = np.empty(size + 1, np.int32)
        self._stop[bucket_offsets[:-1]] = bucket_offsets[1:]

        n_remaining, lookahead = size, _MIN_LOOKAHEAD
        while n_remaining:
            suffixes = self._highest_groups(n_remaining, lookahead)
            self._close(np.sort(suffixes))
            n_remaining = n_remaining - len(suffixes)
            lookahead = max(
                lookahead // 2 + min(len(suffixes), lookahead), _MIN_LOOKAHEAD
            )

    def _highest_groups(self, n_remaining: int, lookahead: int) -> np.ndarray:
        """Return the suffixes of the highest unprocessed groups, stopping at one adjacent to a higher group in the text."""
        group_start = self.group[self.order[n_remaining - 1]]
        window_start = max(n_remaining - lookahead, 0)
        if group_start <= window_start:
            return self.order[group_start:n_remaining]
        suffixes = self.order[window_start:n_remaining]
        group_ids = self.group[suffixes]
        neighbour_groups = np.maximum(
            self.group[self._before[suffixes]], self.group[self.after[suffixes]]
        )
        return suffixes[
            group_ids.searchsorted(
                group_ids[neighbour_groups > group_ids].max(initial=window_start - 1),
                "right",
            ) :
        ]

    def _close(self, suffixes: np.ndarray) -> None:
        """Append the finalised prefixes of ``suffixes`` (in text order) to those of their previous smaller suffixes."""
        predecessors = self._before[suffixes]
        starts, stops = _run_starts_and_stops(predecessors[1:] != suffixes[:-1])
        parents = predecessors[starts]
        ends = self.after[suffixes[stops - 1]]
        repeat_counts = stops - starts
        if len(starts) < len(suffixes):
            self.after[suffixes] = ends.repeat(repeat_counts)
            self.repeats[suffixes] = stops.repeat(repeat_counts) - np.arange(
                len(suffixes)
            )
        self.after[parents], self._before[ends] = ends, parents
        # A group has one slot per repeat, so this sum orders the extensions by prefix and then by repeat count.
        extension_keys = self.group[suffixes[starts]] + repeat_counts
        first_valid = int(parents[0] == len(self.order))
        if len(parents) > first_valid:
            self._promote(parents[first_valid:], extension_keys[first_valid:])

    def _promote(self, parents: np.ndarray, extension_keys: np.ndarray) -> None:
        """Move suffixes whose prefix was extended into new groups at the upper end of their old groups."""
        keys = self.group[parents] << 32 | extension_keys
        sort_order = keys.argsort()
        parents = parents[sort_order]
        keys = keys[sort_order]
        old_groups = keys >> 32
        starts, stops = _run_starts_and_stops(old_groups[1:] != old_groups[:-1])
        moved_counts = stops - starts
        new_stops = self._stop[old_groups[starts]] - moved_counts
        target_slots = (new_stops - starts).repeat(moved_counts) + np.arange(
            len(parents)
        )

        freed_slots = np.sort(self._slot[parents])
        freed_slots = freed_slots[freed_slots < new_stops.repeat(moved_counts)]
        self._slot[parents] = -1
        displaced = self.order[target_slots]
        displaced = displaced[self._slot[displaced] >= 0]
        self.order[freed_slots], self._slot[displaced] = displaced, freed_slots
        self.order[target_slots], self._slot[parents] = parents, target_slots

        self._stop[old_groups[starts]] = new_stops
        starts, stops = _run_starts_and_stops(keys[1:] != keys[:-1])
        group_starts = target_slots[starts]
        group_sizes = stops - starts
        self.group[parents], self._stop[group_starts] = (
            group_starts.repeat(group_sizes),
            group_starts + group_sizes,
        )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. ``text`` must be shorter than 2 ** 31 bytes."""
    groups = LyndonGroups(text)
    order, rank = groups.order, groups.group
    has_ties = np.bincount(rank[:-1], minlength=len(rank)) > 1
    slots = np.flatnonzero(has_ties[rank[order]])
    suffixes = order[slots]
    group_ids = rank[suffixes]
    next_smaller = groups.after[suffixes]
    # The suffix after a prefix is in a lower group, so a group can be sorted once all such dependencies are sorted.
    max_dependency = np.maximum.accumulate(
        np.where(has_ties[rank[next_smaller]], rank[next_smaller], -1)
    )
    keys = (group_ids + groups.repeats[suffixes] << 32) + 1
    start = 0
    while start < len(slots):
        stop = max_dependency.searchsorted(group_ids[start])
        stop = group_ids.searchsorted(group_ids[stop]) if stop < len(slots) else stop
        sorted_suffixes = suffixes[start:stop][
            (keys[start:stop] + rank[next_smaller[start:stop]]).argsort()
        ]
        order[slots[start:stop]], rank[sorted_suffixes] = (
            sorted_suffixes,
            slots[start:stop],
        )
        start = stop
    return order
