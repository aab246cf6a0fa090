"""Document-level statistics that distinguish prose from all-caps, symbol-heavy, tabular or repetitive text."""

import string

import numpy as np
import pyarrow as pa

from meterspark.llm.batches import run_bounds, text_slices
from meterspark.llm.words import (
    GOLDEN_RATIO_64,
    hash_spans,
    concat_text_bytes,
    mix64,
    bounds_to_indices,
    split_words,
)

# Character classes by byte value. Unlisted ASCII bytes are symbols; the last class is UTF-8 continuation bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:",
    b"!?",
    b"'\"()-",
    bytes(range(0xC0, 0x100)),
    bytes(range(0x80, 0xC0)),
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (n for n, char_class in enumerate(_CHAR_CLASSES, 1) if byte in char_class),
            0,
        )
        for byte in range(256)
    ]
)

STATISTIC_NAMES = (
    *(
        "symbols",
        "lower_case",
        "upper_case",
        "digits",
        "spaces",
        "stops",
        "exclamations",
        "quotes",
        "non_ascii",
    ),
    *(
        "repeated_words",
        "commonest_word",
        "repeated_pairs",
        "stutter",
        "repeated_lines",
        "unfinished_lines",
    ),
    *("words", "word_length", "word_length_spread", "words_per_line"),
)


def _count_repetitions(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total duplicate count and the duplicate count of its most frequent item."""
    keys = np.sort(text_indices.astype(np.uint64) << 40 | hashes >> 24)
    bounds = run_bounds(keys)
    run_text_indices = (keys[bounds[:-1]] >> 40).astype(np.intp)
    duplicate_counts = np.diff(bounds) - 1
    max_duplicates = np.zeros(n_texts, np.int64)
    np.maximum.at(max_duplicates, run_text_indices, duplicate_counts)
    return np.bincount(run_text_indices, duplicate_counts, n_texts), max_duplicates


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    n_texts = len(texts)
    n_classes = len(_CHAR_CLASSES) + 1
    data, offsets = concat_text_bytes(texts)
    bins = np.repeat(
        np.arange(n_texts) * n_classes, np.diff(offsets)
    ) + _BYTE_TO_CHAR_CLASS.take(data)
    char_counts = np.bincount(bins, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )[:, :-1]

    words = split_words(texts)
    word_text_indices = bounds_to_indices(words.bounds)
    n_words = np.diff(words.bounds)
    is_bigram = word_text_indices[1:] == word_text_indices[:-1]
    left_hashes = words.hashes[:-1][is_bigram]
    right_hashes = words.hashes[1:][is_bigram]
    bigram_text_indices = word_text_indices[1:][is_bigram]
    per_word_stats = np.column_stack(
        [
            *_count_repetitions(words.hashes, word_text_indices, n_texts),
            _count_repetitions(
                mix64(left_hashes * GOLDEN_RATIO_64 + right_hashes),
                bigram_text_indices,
                n_texts,
            )[0],
            np.bincount(
                bigram_text_indices[left_hashes == right_hashes], minlength=n_texts
            ),
            np.bincount(word_text_indices, words.lengths, n_texts),
            np.bincount(word_text_indices, words.lengths**2, n_texts),
        ]
    ) / np.maximum(n_words[:, None], 1)
    mean_length, mean_squared_length = per_word_stats[:, -2:].T

    line_ends = np.flatnonzero(data == ord("\n"))
    line_lengths = np.diff(line_ends, prepend=-1) - 1
    line_ends = line_ends[line_lengths > 0]
    line_lengths = line_lengths[line_lengths > 0]
    line_text_indices = np.searchsorted(offsets, line_ends, "right") - 1
    n_lines = np.maximum(np.bincount(line_text_indices, minlength=n_texts), 1)
    repeated_lines = _count_repetitions(
        hash_spans(data, line_ends - line_lengths, line_lengths),
        line_text_indices,
        n_texts,
    )[0]
    last_bytes = data[line_ends - 1 - (data[line_ends - 1] == ord("\r"))]
    unfinished_lines = np.bincount(
        line_text_indices[~np.isin(last_bytes, list(b'.?"'))], minlength=n_texts
    )

    ratios = [
        char_counts / char_counts.sum(axis=1, keepdims=True),
        per_word_stats[:, :-2],
    ]
    ratios += [repeated_lines / n_lines, unfinished_lines / n_lines]
    sizes = [
        n_words,
        mean_length,
        np.sqrt(np.maximum(mean_squared_length - mean_length**2, 0)),
        n_words / n_lines,
    ]
    return np.hstack(
        [np.sqrt(np.column_stack(ratios)), np.log1p(np.column_stack(sizes))]
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`STATISTIC_NAMES` per text: sqrt of ratios, then log1p of sizes. Nulls count as empty."""
    return np.concatenate(
        [
            _compute_batch_statistics(texts[batch_slice])
            for batch_slice in text_slices(texts)
        ]
    )
