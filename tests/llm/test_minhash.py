"""Test near-duplicate document detection against a brute-force pairwise comparison of shingle sets."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterspark.llm import linking
from meterspark.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    half_keys,
    near_duplicate_groups,
    shingle_sets,
)
from meterspark.operators.relational import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    find_connected_components,
    sort_rows,
    get_min_ids,
    passed_through,
    random_text,
    replace_random_words,
    collect_sorted,
    split_words,
)


def shingles_of(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    doc_shingles = [shingles_of(row[1]) for row in rows]
    min_ids = get_min_ids(
        ids,
        find_connected_components(
            doc_shingles, lambda a, b: a & b and 100 * len(a & b) >= 75 * len(a | b)
        ),
    )
    return sort_rows(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, doc_shingles, min_ids)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé\x00 \n\x0b\x1c", max_size=60), min_size=2, max_size=4
    )
)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hashed = shingle_sets(pa.array(texts, pa.string()), 5)
    expected = list(map(shingles_of, texts))
    assert list(map(len, hashed)) == list(map(len, expected))
    assert len(np.intersect1d(hashed[0], hashed[1])) == len(expected[0] & expected[1])


@pytest.mark.parametrize("shared", [20, 50, 75])
def test_lsh_miss_rate_matches_theoretical_probability(shared):
    shingle_hashes = np.random.default_rng(shared).integers(
        0, 2**64, (2000, 100), np.uint64
    )
    key_matches = half_keys(list(shingle_hashes), MinHashConfig()) == half_keys(
        list(shingle_hashes[:, :shared]), MinHashConfig()
    )
    expected = MinHashConfig().miss_chance(shared / 100)
    assert (key_matches.sum(axis=1) < 2).mean() == pytest.approx(
        expected, abs=0.002 + 0.09 * (expected - expected**2) ** 0.5
    )


def test_groups_match_brute_force(spark):
    base_words = random_text("edge", 104).split()
    passage = random_text("passage", 70)
    chain = [random_text("chain", 100)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *(" ".join(words) for words in (base_words, base_words[:79], base_words[26:])),
        *chain,
        *[random_text("copied")] * 40,
        *(
            replace_random_words(random_text("hot", 120), i, 1 + i % 5)
            for i in range(300)
        ),
        *(f"{passage} {random_text(i, 5 + i)}" for i in range(40)),
        *("Two Words", "two\nwords", "two words more", "É", "é"),
    ]
    rows = [
        (i * 7919 % 1009, text, None) for i, text in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS
    assert collect_sorted(
        near_duplicate_groups(documents(spark, rows))
    ) == brute_force_clusters(rows)


def test_finds_all_links_when_bucket_spans_multiple_blocks(spark, monkeypatch):
    class ExactTextMatcher:
        def __init__(self, texts):
            self.texts = texts.to_numpy(zero_copy_only=False)

        def screen(self, index, candidates):
            return candidates

        def confirm(self, index, candidate):
            return self.texts[index] == self.texts[candidate]

    monkeypatch.setattr(linking, "SMALL_BLOCK_WEIGHT", 8 * linking.LEAST_WEIGHT)
    monkeypatch.setattr(linking, "LARGE_BLOCK_BYTES", 20 * linking.LEAST_WEIGHT)
    min_ids = {node: node % 70 if node < 140 else 0 for node in range(260)}
    texts = create_small_df(
        spark,
        [(node, str(min_id)) for node, min_id in min_ids.items()],
        "node bigint, text string",
    )
    postings = texts.selectExpr("1L AS bucket", "node", "node AS rank")
    links = linking.link_texts(
        postings,
        lambda nodes: nodes.join(texts, "node"),
        linking.make_sequential_linker(ExactTextMatcher),
        20,
    )
    assert dict(collect_sorted(links)) == {
        node: min_id for node, min_id in min_ids.items() if node != min_id
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [
        (7, random_text(1), "a"),
        (5, replace_random_words(random_text(1), 1), "b"),
        (None, random_text(1), "c"),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, duplicates + EDGE_CASE_DOCUMENTS)
    )
    assert collect_sorted(deduplicated, "doc_id", "text", "source") == sort_rows(
        {duplicates[1], *EDGE_CASE_DOCUMENTS}
    )
    assert all(map(passed_through, deduplicated.collect()))


def test_deduplication_breaks_ties_deterministically_for_duplicate_and_null_ids(spark):
    same_id = [
        (1, random_text(1), "a"),
        (1, replace_random_words(random_text(1), 1), "a"),
        (2, random_text(1), "a"),
    ]
    same_text = [(3, random_text(3), source) for source in ("a", "b", "b", None)]
    null_id = [
        (None, random_text(4), "a"),
        (None, random_text(4).upper(), "a"),
        (None, replace_random_words(random_text(4), 1), "a"),
    ]
    rows = [*same_id, *same_text, *null_id, (5, "", "a"), (5, "", "a")]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted(deduplicated, "doc_id") == sort_rows(
        [(1,), (3,), (None,), (5,), (5,)]
    )
    assert collect_sorted(
        drop_near_duplicates(documents(spark, rows[::-1]))
    ) == collect_sorted(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
