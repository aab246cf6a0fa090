"""Test the Bloom filter's error bounds and compare the language model with exact n-gram counts."""

import math
from collections import Counter

import numpy as np
import pytest

from meterspark.llm import language_model
from meterspark.llm.bloom import build_filter, probe_counts
from meterspark.llm.jobs import score_language
from meterspark.llm.language_model import (
    evaluate_smoothing_strengths,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    replace_random_words,
    collect_sorted,
    split_words,
)

TRAINING_DOCUMENTS = [
    (doc_id, replace_random_words(random_text(doc_id % 7), doc_id, 5), None)
    for doc_id in range(70)
] + EDGE_CASE_DOCUMENTS
UNSEEN_DOCUMENTS = [
    (100, random_text(3).upper(), None),
    (101, random_text("new"), None),
    (102, " ".join(random_text(3).split()[::-1]), None),
]


def extract_ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    tokens = (None, *split_words(text), None)
    return [
        [tokens[end - n : end] for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates_quantized_counts():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    counts = np.minimum(rng.zipf(1.5, len(keys)), 10**12)
    bloom_filter = build_filter(keys, counts)
    ratios = probe_counts(bloom_filter, keys) / counts
    assert ratios.min() > 0.81 and (ratios > 1.23).mean() < 0.02
    assert (probe_counts(bloom_filter, absent_keys) > 0).mean() < 0.02


@pytest.mark.parametrize("order", [2, 3])
def test_scores_approximate_exact_counts_with_and_without_broadcast(
    spark, monkeypatch, order
):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 5000)
    model = train_language_model(
        documents(spark, TRAINING_DOCUMENTS), order, strength=2.0
    )
    docs_df = documents(spark, TRAINING_DOCUMENTS + UNSEEN_DOCUMENTS)
    scored_rows = model.score(docs_df).collect()
    assert collect_sorted(model.score(docs_df, max_broadcast_bytes=0)) == sorted(
        map(tuple, scored_rows), key=repr
    )

    counts = Counter(
        ngram
        for _, text, _ in TRAINING_DOCUMENTS
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    assert (model.smoothing.train_tokens, model.smoothing.distinct_tokens) == (
        sum(unigram_counts),
        len(unigram_counts),
    )
    for (doc_id, text, _), row in zip(
        TRAINING_DOCUMENTS + UNSEEN_DOCUMENTS, scored_rows, strict=True
    ):
        token_ngrams, base_score, score = extract_ngrams(text, order), 0.0, 0.0
        for unigram, *higher_order_ngrams in token_ngrams:
            probability = (counts[unigram] + 0.1) / smoothed_total
            base_score += math.log10(probability)
            for ngram in higher_order_ngrams:
                probability = (counts[ngram] + 2 * probability) / (
                    counts[ngram[:-1]] + 2
                )
            score += math.log10(probability)
        assert row[:3] == (
            doc_id,
            len(token_ngrams),
            sum(ngrams[0] in counts for ngrams in token_ngrams),
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
        assert row.score == pytest.approx(score, abs=0.5 + 0.05 * len(token_ngrams))


def test_scores_match_quantized_counts_at_default_smoothing_strength(spark):
    docs_df = documents(spark, TRAINING_DOCUMENTS)
    model = train_language_model(docs_df)
    counts = Counter(
        ngram
        for _, text, _ in TRAINING_DOCUMENTS
        for ngrams in extract_ngrams(text, 2)
        for ngram in ngrams
    )
    keys = np.random.default_rng(0).integers(0, 2**64, 99, np.uint64)
    strength = model.smoothing.strength
    quantized_counts = {
        n: np.median(probe_counts(build_filter(keys, np.full(99, n)), keys))
        for n in set(counts.values())
    }
    smoothed_total = model.smoothing.train_tokens + 0.1 * (
        model.smoothing.distinct_tokens + 1
    )
    for (_, text, _), row in zip(
        TRAINING_DOCUMENTS, model.score(docs_df).collect(), strict=True
    ):
        probabilities = [
            (
                quantized_counts[counts[bigram]]
                + strength * (counts[unigram] + 0.1) / smoothed_total
            )
            / (counts[bigram[:-1]] + strength)
            for unigram, bigram in extract_ngrams(text, 2)
        ]
        assert row.score == pytest.approx(
            np.log10(probabilities).sum(), abs=0.75 + 0.004 * len(probabilities)
        )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(documents(spark, []))
    assert collect_sorted(model.score(documents(spark, [(1, "a b", None)]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, []), max_broadcast_bytes=0).isEmpty()


def test_validation_split_favors_weak_smoothing_only_when_context_is_predictive(spark):
    words = random_text("few words", 400).split()
    phrases = [
        (n, replace_random_words(random_text(n % 7), n, 2), None) for n in range(200)
    ]
    shuffled = [
        (n, " ".join(np.random.default_rng(n).choice(words, 60)), None)
        for n in range(200)
    ]
    for rows, expected_strength in ((phrases, 2.0), (shuffled, 2000.0)):
        perplexities = evaluate_smoothing_strengths(
            documents(spark, rows), [2.0, 2000.0]
        )
        assert min(perplexities, key=perplexities.get) == expected_strength
    assert evaluate_smoothing_strengths(documents(spark, []), [2.0]) == {2.0: None}


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_corpus):
    held_out = score_language(spark, sample_corpus).where("held_out").toPandas()
    assert len(held_out) > 50 and (held_out.score > held_out.base_score).mean() > 0.7
