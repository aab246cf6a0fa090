"""BPE merging: repeatedly merge the lowest-ranked adjacent pair, leftmost on ties, until no pair forms a token.

A segment tree has a leaf per byte position, which holds ``rank * size + position`` for the pair of
current tokens that starts there. Its root is therefore the next merge. A merge updates three leaves, so a
piece of n bytes takes O(n log n) steps.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from meterspark.llm.batches import to_list_array, lengths_to_offsets

# Exclusive upper bound on ranks, and the sentinel rank for a pair that forms no token.
MAX_TOKENS = 1_000_000
# With at least this many pieces of the same length, vectorized merging is faster than sequential merging.
_MIN_VECTORIZED_PIECES = 32


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids for a single piece of any length."""
    size = len(piece)
    no_pair = MAX_TOKENS * size
    tree = [no_pair] * (2 * size)
    tree[size:-1] = [
        ranks.get(piece[start : start + 2], MAX_TOKENS) * size + start
        for start in range(size - 1)
    ]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(position: int, value: int) -> None:
        node = size + position
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    while tree[1] < no_pair:
        start = tree[1] % size
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        update(right_start, no_pair)
        update(
            start,
            (
                ranks.get(piece[start : next_pos[end]], MAX_TOKENS) * size + start
                if end < size
                else no_pair
            ),
        )
        if start:
            prev_start = prev_pos[start]
            update(
                prev_start,
                ranks.get(piece[prev_start:end], MAX_TOKENS) * size + prev_start,
            )

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class BatchMerger:
    """Applies BPE merges to a batch of pieces. Equal-length pieces share an array with one segment tree per row."""

    def __init__(self, ranks: Mapping[bytes, int], pairs: np.ndarray):
        self._ranks = ranks
        self._pair_keys, self._pair_ranks = np.divmod(pairs, MAX_TOKENS)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    @staticmethod
    def pair_table(ranks: Mapping[bytes, int]) -> np.ndarray:
        """Return all (left, right, merged) rank triples as sorted base-``MAX_TOKENS`` integers, plus a sentinel."""
        triples = [
            (ranks[token[:split]] * MAX_TOKENS + ranks[token[split:]]) * MAX_TOKENS
            + rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return np.sort([*triples, MAX_TOKENS**3])

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * MAX_TOKENS + right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], MAX_TOKENS
        )

    def _merge_side_by_side(self, pieces: Sequence[bytes], size: int) -> pa.ListArray:
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)].reshape(
            -1, size
        )
        no_pair = MAX_TOKENS * size
        rows = np.arange(len(ids))
        trees = np.full((len(ids), 2 * size), no_pair)
        trees[:, size:-1] = self._rank_of(ids[:, :-1], ids[:, 1:]) * size + np.arange(
            size - 1
        )
        for node in range(size - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        flat_trees = trees.ravel()

        def update(
            row: np.ndarray, position: np.ndarray, value: np.ndarray | int
        ) -> None:
            # For shallower leaves the last iteration writes to node 0, which is unused.
            row_offset, node = 2 * size * row, size + position
            for _ in range((2 * size - 1).bit_length()):
                flat_trees[row_offset + node] = value
                value = np.minimum(value, flat_trees[row_offset + (node ^ 1)])
                node = node >> 1

        next_pos, prev_pos = (
            np.tile(np.arange(size + 1) + step, (len(ids), 1)) for step in (1, -1)
        )
        while len(rows := rows[trees[rows, 1] < no_pair]):
            merged_ids, start = np.divmod(trees[rows, 1], size)
            right_start = next_pos[rows, start]
            end = next_pos[rows, start] = next_pos[rows, right_start]
            prev_pos[rows, end], ids[rows, start], ids[rows, right_start] = (
                start,
                merged_ids,
                -1,
            )
            update(rows, right_start, no_pair)
            next_ranks = np.where(
                end < size, self._rank_of(merged_ids, ids[rows, end % size]), MAX_TOKENS
            )
            update(rows, start, next_ranks * size + start)
            rows_with_prev = rows[start > 0]
            prev_start = prev_pos[rows, start][start > 0]
            update(
                rows_with_prev,
                prev_start,
                self._rank_of(ids[rows_with_prev, prev_start], merged_ids[start > 0])
                * size
                + prev_start,
            )
        return to_list_array(
            ids[ids >= 0].astype(np.int32), lengths_to_offsets((ids >= 0).sum(axis=1))
        )

    def merge(self, pieces: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids for each piece. A piece that is in the vocabulary maps directly to its token."""
        vocab_ids = np.array([self._ranks.get(piece, -1) for piece in pieces], np.int32)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) * (vocab_ids < 0)
        id_lists = [
            to_list_array(
                vocab_ids[vocab_ids >= 0],
                lengths_to_offsets(vocab_ids[sizes == 0] >= 0),
            )
        ]
        for size in np.unique(sizes[sizes > 0]).tolist():
            same_size_pieces = [
                pieces[index] for index in np.flatnonzero(sizes == size).tolist()
            ]
            if len(same_size_pieces) >= _MIN_VECTORIZED_PIECES:
                id_lists.append(self._merge_side_by_side(same_size_pieces, size))
            else:
                id_lists.append(
                    pa.array(
                        [merge_bytes(piece, self._ranks) for piece in same_size_pieces],
                        id_lists[0].type,
                    )
                )
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.argsort(sizes, kind="stable"))
        )
