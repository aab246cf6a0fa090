"""Test fuzzy line deduplication: components against reference implementations, and end to end on injected duplicates."""

import random
import re
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterspark.llm import line_candidates, line_dedup
from meterspark.llm.edit_distance import (
    BatchEditDistanceChecker,
    edit_distance,
    is_within_edit_distance,
)
from meterspark.llm.line_candidates import (
    SIMHASH_BLOCKS,
    HAMMING_RADIUS,
    assign_candidate_groups,
)
from meterspark.llm.line_dedup import LineMatchConfig, dedup_lines, link_lines
from meterspark.llm.simhash import (
    PROJECTIONS,
    SIMHASH_BITS,
    ROTATION_VECTORS,
    hamming_distances,
    normalise,
    compute_simhashes,
)
from meterspark.llm.words import GOLDEN_RATIO_64
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    find_connected_components,
    sort_rows,
    passed_through,
    random_text,
    collect_sorted,
)


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, right_char in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left_char != right_char)
            )
    return row[-1]


def mistyped(line: str, seed: object) -> str:
    """Replace one randomly chosen character in the line with a digit."""
    rng = random.Random(str(seed))
    index = rng.randrange(len(line))
    return line[:index] + rng.choice("0123456789") + line[index + 1 :]


def add_typos(line: str, num_edits: int) -> str:
    """Apply ``num_edits`` character substitutions, deletions or insertions at random positions."""
    rng, characters = random.Random(line), list(line)
    for index in rng.sample(range(len(line)), num_edits):
        digit = rng.choice("0123456789")
        characters[index] = rng.choice([digit, "", characters[index] + digit])
    return " ".join("".join(characters).split())


@settings(deadline=None)
@given(
    st.text("a é", max_size=70),
    st.text("a é", max_size=8),
    st.text("a é", max_size=70),
    st.booleans(),
)
def test_edit_distance_matches_reference(prefix, middle, suffix, is_similar):
    left, right = (
        (prefix + middle + suffix, prefix + suffix[1:])
        if is_similar
        else (prefix, suffix)
    )
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    checker = BatchEditDistanceChecker([left, right, ""])
    distances = np.array([distance, len(left), 0, distance])
    left_indices, right_indices = np.array([[0, 0, 0, 1], [1, 2, 0, 0]])
    assert (
        checker.within(left_indices, right_indices, distances).all()
        and not checker.within(left_indices, right_indices, distances - 1).any()
    )
    assert is_within_edit_distance(
        left, right, distance
    ) and not is_within_edit_distance(left, right, distance - 1)


@settings(deadline=None)
@given(st.lists(st.text("aZ9É漢 \t\r.,_—“ "), min_size=1))
def test_normalise_keeps_letters_and_digits(lines):
    assert normalise(pa.array(lines)).to_pylist() == [
        " ".join(re.findall(r"[^\W_]+", line.lower())) for line in lines
    ]


def test_batch_checker_handles_mixed_length_pairs():
    lines = [
        add_typos(random_text(num_words, num_words), num_edits)
        for num_words in (9, 40, 1200)
        for num_edits in (0, 1, num_words // 3, num_words)
    ]
    left_indices, right_indices = np.triu_indices(len(lines))
    distances = np.array(
        [
            edit_distance(lines[i], lines[j])
            for i, j in zip(left_indices, right_indices, strict=True)
        ]
    )
    for margin in (-1, 0, 7):
        assert (
            BatchEditDistanceChecker(lines).within(
                left_indices, right_indices, distances + margin
            )
            == (margin >= 0)
        ).all()


def test_simhash_bits_match_weighted_trigram_votes():
    lines = ["", "abcdefg", "abcdéfgh", random_text(1, 8), "x", random_text(2, 900)]
    for line, simhash in zip(lines, compute_simhashes(pa.array(lines)), strict=True):
        padded, votes = f"\n\n{line}\n\n".encode(), np.zeros(SIMHASH_BITS)
        trigrams = [padded[i : i + 3] for i in range(len(padded) - 2)]
        for segment, weights in enumerate(ROTATION_VECTORS.T):
            for trigram in trigrams[
                len(trigrams) * segment // 32 : len(trigrams) * (segment + 1) // 32
            ]:
                sign_bit, row = divmod(
                    int.from_bytes(trigram, "little") * int(GOLDEN_RATIO_64) % 2**64
                    >> 56,
                    128,
                )
                votes += (-1) ** sign_bit * weights @ PROJECTIONS[[row, 128 + row]]
        assert np.unpackbits(simhash.view(np.uint8)).tolist() == (votes > 0).tolist()


@settings(deadline=None)
@given(
    st.binary(min_size=32, max_size=32),
    st.permutations(range(SIMHASH_BLOCKS)),
    st.randoms(),
)
def test_hashes_within_hamming_radius_share_lsh_key(simhash, blocks, rng):
    config = LineMatchConfig()
    bits = np.unpackbits(np.frombuffer(simhash * 3, np.uint8)).reshape(3, -1)
    bits[1, rng.sample(range(SIMHASH_BITS), HAMMING_RADIUS)] ^= 1
    bits[2, [32 * block + rng.randrange(32) for block in blocks[:HAMMING_RADIUS]]] ^= 1
    signatures = np.zeros(3, config.signed_line)
    signatures["simhash"], signatures["length"] = (
        np.packbits(bits, axis=1).view(np.uint64),
        50,
    )
    keys = config.keys(signatures)
    assert config.share_a_key(keys[[0, 0]], keys[1:]).all()


def test_lsh_keys_match_most_near_duplicates_and_no_unrelated_lines():
    lines = [random_text(i, 5 + i % 60) for i in range(600)]
    config = LineMatchConfig()
    original_indices = np.arange(600)
    # Add one typo per 60 characters, with a minimum of one.
    random_typos = [
        reduce(mistyped, [(line, n) for n in range(max(1, len(line) // 60))], line)
        for line in lines
    ]
    periodic_typos = [re.sub("(.{9}).", r"\g<1>7", line) for line in lines]
    signatures = config.sign(pa.array(lines + random_typos + periodic_typos))
    keys = config.keys(signatures)
    for variant_indices in (original_indices + 600, original_indices + 1200):
        passes_prefilter = (
            hamming_distances(signatures["simhash"], original_indices, variant_indices)
            <= config.screen
        )
        assert (
            config.share_a_key(keys[original_indices], keys[variant_indices])
            & passes_prefilter
        ).mean() >= 0.95
    assert not config.share_a_key(
        keys[original_indices[1:]], keys[original_indices[:-1]]
    ).any()
    assert (
        config.sign(pa.array(lines[::-1]))[::-1] == signatures[original_indices]
    ).all()


def test_candidate_count_scales_linearly_with_line_count():
    words = random_text("few words", 300).split()
    config = LineMatchConfig()
    candidate_counts = []
    for num_lines in (4000, 8000):
        rng = random.Random(0)
        lines = [
            " ".join(rng.choices(words, k=rng.randint(10, 50)))
            for _ in range(num_lines)
        ]
        signatures = config.sign(
            pa.array(lines + [add_typos(line, 3) for line in lines[::10]])
        )
        line_indices, key_indices = np.nonzero(keys := config.keys(signatures))
        order = np.lexsort(
            (signatures["length"][line_indices], keys[line_indices, key_indices])
        )
        line_indices, keys = line_indices[order], keys[line_indices, key_indices][order]
        groups = assign_candidate_groups(
            keys,
            signatures["length"][line_indices],
            signatures["simhash"][line_indices],
            config,
        )
        candidate_counts.append(
            len(np.unique(line_indices[np.bincount(groups)[groups] > 1]))
        )
    assert candidate_counts == pytest.approx([800, 1600], rel=0.05)


def test_links_near_duplicates_with_about_one_comparison_each(monkeypatch):
    batch_sizes = []
    original_within = BatchEditDistanceChecker.within

    def within_spy(checker, left_indices, right_indices, max_distances):
        batch_sizes.append(len(left_indices))
        return original_within(checker, left_indices, right_indices, max_distances)

    monkeypatch.setattr(BatchEditDistanceChecker, "within", within_spy)
    lines = pa.array([mistyped(random_text("common", 25), seed) for seed in range(400)])
    larger_ids, smaller_ids = link_lines(
        lines, np.arange(400), np.array([0, 400]), LineMatchConfig()
    )
    assert (
        larger_ids.tolist() == list(range(1, 400))
        and not smaller_ids.any()
        and sum(batch_sizes) < 500
    )


def test_removes_long_and_short_lines_meeting_similarity_threshold(spark):
    cases = [
        (95, 120, 600),
        (93, 120, 600),
        (90, 120, 600),
        (90, 20, 40),
        (90, 10, 19),
        (85, 120, 600),
    ]
    rows, expected_ids_by_case = [], {}
    for doc_id in range(300 * len(cases)):
        similarity_percent, min_length, max_length = cases[doc_id // 300]
        line = (
            random_text(doc_id, 150)[
                : random.Random(doc_id).randint(min_length, max_length) - 1
            ]
            + "x"
        )
        variant = add_typos(line, len(line) * (100 - similarity_percent) // 100)
        rows.append((doc_id, f"{line}\n{variant}", None))
        if 10 * edit_distance(line, variant) <= max(len(line), len(variant)):
            expected_ids_by_case.setdefault(doc_id // 300, set()).add(doc_id)
    deduped_ids = {
        doc_id
        for (doc_id,) in collect_sorted(
            dedup_lines(documents(spark, rows)).filter("removed_lines > 0"), "doc_id"
        )
    }
    assert (
        min(
            len(deduped_ids & expected_ids_by_case[case_index]) / 300
            for case_index in range(5)
        )
        >= 0.99
    )
    assert deduped_ids <= set.union(*expected_ids_by_case.values())


@pytest.mark.parametrize("crowd", [line_candidates.CROWD, 2])
def test_duplicate_groups_match_brute_force_components(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_candidates, "CROWD", crowd)
    monkeypatch.setattr(line_candidates, "LEAST_WAVE_BYTES", 100_000)
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 5)
    lines = [random_text(("family", i), 6 + 4 * i) for i in range(6)]
    for i in range(90):
        lines.append(add_typos(lines[i], len(lines[i]) * (5 + i % 11) // 100))
    components = find_connected_components(
        lines,
        lambda left, right: 10 * edit_distance(left, right)
        <= max(len(left), len(right)),
    )
    result_df = dedup_lines(
        documents(spark, [(doc_id, line, None) for doc_id, line in enumerate(lines)])
    )
    assert collect_sorted(result_df.filter("removed_lines = 0"), "doc_id") == sort_rows(
        {(min(component),) for component in components}
    )


def test_keeps_one_line_per_connected_component(spark):
    footer = random_text("footer", 30)
    body = random_text("other", 30)
    chain = [random_text("chain", 30)]
    for step in range(40):
        chain.append(mistyped(chain[-1], step))
    assert reference_edit_distance(chain[0], chain[-1]) > len(chain[0]) / 10
    partial_match = f"{footer[:120]} {random_text('tail', 12)}"
    rows = [
        (
            2,
            f"{body}\r\n\n{footer.upper()}!\n---\n{mistyped(body, 1)}\n{partial_match}",
            None,
        ),
        (1, f"Hi!\n{footer}\n---\nhi\n{footer}\n", None),
        (3, mistyped(footer, 2), None),
        (4, "\n".join(chain), None),
    ]
    result_df = dedup_lines(
        documents(spark, rows + EDGE_CASE_DOCUMENTS).selectExpr(
            "*", "'own' AS removed_lines"
        )
    )
    expected = [
        (1, f"Hi!\n{footer}\n---\n", 2),
        (2, f"{body}\r\n\n---\n{partial_match}", 2),
    ]
    expected += [(3, "", 1), (4, chain[0], 40)]
    unchanged = [(doc_id, text, 0) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    assert collect_sorted(result_df, "doc_id", "text", "removed_lines") == sort_rows(
        expected + unchanged
    )
    assert passed_through(result_df.first())


def test_deduplicates_high_frequency_line_and_its_variants(spark):
    common_line = random_text("common", 25)
    rows = [
        (
            n,
            f"{random_text(n, 12)}\n{mistyped(common_line, n) if n % 2 else common_line}",
            None,
        )
        for n in range(1600)
    ]
    expected = [(n, text if n == 0 else random_text(n, 12)) for n, text, _ in rows]
    assert collect_sorted(
        dedup_lines(documents(spark, rows)), "doc_id", "text"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
