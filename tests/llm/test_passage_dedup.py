"""Test suffix arrays against naive sorting, and passage removal against a brute-force sliding window lookup."""

import random
import re
from itertools import accumulate, compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterspark.llm import passage_dedup, postings
from meterspark.llm.passage_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from meterspark.llm.suffix_array import LyndonGroups, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    passed_through,
    random_text,
    replace_random_words,
    collect_sorted,
)

REPETITIVE_BYTES = st.builds(
    lambda text, repeats: text.encode() * repeats,
    st.text("ab \0é", max_size=90),
    st.integers(1, 4),
)


def reference_passage_removal(rows, width: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    result = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"x" * width
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        result.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, removed in zip(data, removal_mask, strict=True)
                    if not removed
                ),
            )
        )
    return sort_rows(result)


def run_passage_removal(spark, rows, width: int = 50) -> list[tuple]:
    docs = documents(spark, rows).selectExpr(
        "*", "'own' AS spans", "'own' AS offset", "'own' AS kept_bytes"
    )
    result = remove_repeated_passages(docs, width).collect()
    assert all(
        passed_through(row) and row.spans == row.offset == "own" for row in result
    )
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result
    )


@settings(deadline=None)
@given(st.one_of(REPETITIVE_BYTES, st.binary(max_size=300)))
def test_suffix_array_matches_naive_sort(data):
    assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_suffix_array_handles_repeated_text_and_ascending_numbers():
    data = f"{random_text(1, 900)} {' '.join(map(str, range(300)))} {'a' * 200}b {replace_random_words(random_text(1, 900), 2, 9)}".encode()
    assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@settings(deadline=None)
@given(REPETITIVE_BYTES)
def test_suffixes_are_grouped_by_lyndon_prefix_in_ascending_order(data):
    ends = [
        next(
            end for end in range(start + 1, len(data) + 1) if data[end:] < data[start:]
        )
        for start in range(len(data))
    ]
    prefixes = [data[start:end] for start, end in enumerate(ends)]
    groups = LyndonGroups(np.frombuffer(data, np.uint8))
    assert groups.group[:-1].tolist() == list(map(sorted(prefixes).index, prefixes))


def test_removes_passages_of_at_least_50_bytes_from_later_documents_only(spark):
    passage = random_text("fifty")[:50]
    other_passage = random_text("other")[:50]
    rows = [
        (1, f"<{passage}><{passage}>{other_passage}", None),
        (2, f"[{passage}]", None),
        (3, f"({passage[:49]})", None),
        (4, f"{other_passage}{passage}|{other_passage}", None),
        (5, passage[:30], None),
        (6, passage[30:], None),
    ]
    spans = {doc_id: spans for doc_id, spans, _ in run_passage_removal(spark, rows)}
    assert spans == {
        1: [],
        2: [(1, 51)],
        3: [],
        4: [(0, 100), (101, 151)],
        5: [],
        6: [],
    }


@pytest.mark.parametrize("width", [50, 11])
def test_passage_removal_matches_brute_force(spark, width):
    long_text = EDGE_CASE_DOCUMENTS[5][1]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9100, replace_random_words(long_text, 1, 40), None),
        (9101, "z" * 20_000 + "y", None),
        (9102, random_text("no id"), None),
        (
            9103,
            random_text("two texts")[7:]
            + random_text("twice")
            + random_text("one id")[:90],
            None,
        ),
        (None, random_text("twice"), None),
        (1, "é" + "漢字" * 20 + "é", None),
        (2, "ũ" + "漢字" * 20 + "è", None),
        (2, "ũ" + "漢字" * 20 + "è", None),
        (3, random_text("negative"), None),
    ]
    assert run_passage_removal(spark, rows, width) == reference_passage_removal(
        rows, width
    )


def test_finds_duplicates_when_frequent_passage_spans_multiple_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(passage_dedup, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(passage_dedup, "PIECE_WINDOWS", 200)
    monkeypatch.setattr(postings, "RANGE_POSTINGS", 2000)
    common_passage = random_text("common", 70)
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{random_text(n, 9)} {replace_random_words(common_passage, rng.randrange(150), 2)}",
            None,
        )
        for n in range(300)
    ]
    rows += [(n, common_passage, None) for n in range(300, 450)]
    assert run_passage_removal(spark, rows) == reference_passage_removal(rows, 50)


def test_passage_removal_respects_utf8_character_boundaries(spark):
    # Every second delimiter pair shares one, two or three UTF-8 bytes with the previous pair, adjacent to the passage.
    delimiters = [
        "éé",
        "ũè",
        "\u4e00\u4e00",
        "\u5e00\u4e01",
        "\U0001f642\U0001f642",
        "\U0005f642\U0001f643",
    ]
    rows = [
        (n, left + random_text("shared", 12) + right, None)
        for n, (left, right) in enumerate(delimiters)
    ]
    rows += [(6, rows[0][1], None), (7, f"{rows[3][1]}, and {rows[5][1]}!", None)]
    expected = [row[:2] for row in EDGE_CASE_DOCUMENTS]
    for (doc_id, text, _), (_, spans, _) in zip(
        rows, reference_passage_removal(rows, 50), strict=True
    ):
        byte_ranges = pairwise(
            accumulate((len(character.encode()) for character in text), initial=0)
        )
        keep_mask = [
            not any(start <= char_start and char_stop <= stop for start, stop in spans)
            for char_start, char_stop in byte_ranges
        ]
        expected.append((doc_id, "".join(compress(text, keep_mask))))
    assert [text for _, text in expected[-7:-2]] == delimiters[1:]
    docs = documents(spark, rows + EDGE_CASE_DOCUMENTS)
    cleaned = drop_repeated_passages(docs)
    assert cleaned.dtypes == docs.dtypes and collect_sorted(
        cleaned, "doc_id", "text"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert run_passage_removal(spark, []) == []
