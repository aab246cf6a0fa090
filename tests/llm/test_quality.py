"""Test the quality classifier's components against their definitions, and the full model on held-out labels."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterspark.llm.jobs import score_quality
from meterspark.llm.quality import (
    SCORE_STEP,
    FourierMap,
    KernelRidgeConfig,
    fit_quality_model,
    isotonic_fit,
)
from meterspark.llm.text_statistics import STATISTIC_NAMES, text_statistics
from meterspark.operators.relational import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    passed_through,
    random_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
# Documents with even IDs contain synthetic low-quality text.
ROWS = [
    (
        n,
        f"{random_text(n)}." if n % 2 else random_text(n).upper().replace(" ", "!! "),
        "web",
    )
    for n in range(80)
]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 5))
    features = FourierMap.draw(np.ones(5), KernelRidgeConfig(features=8000))(points)[
        :, :-1
    ]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 20)).max() < 0.05


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=8)
)
def test_isotonic_fit_matches_max_min_formula(bins):
    totals, counts = np.array(bins).T
    expected = [
        max(
            min(
                totals[a:b].sum() / counts[a:b].sum()
                for b in range(i + 1, len(bins) + 1)
            )
            for a in range(i + 1)
        )
        for i in range(len(bins))
    ]
    assert isotonic_fit(totals, counts) == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = [
        "go go GO on.\ngo go GO on.\nend",
        *(text for _, text, _ in EDGE_CASE_DOCUMENTS),
    ]
    batch_stats = text_statistics(pa.array(texts))
    assert np.array_equal(
        batch_stats,
        np.vstack([text_statistics(pa.array([text], pa.string())) for text in texts]),
    )
    ratios = dict(zip(STATISTIC_NAMES, batch_stats[0] ** 2, strict=True))
    expected = {
        "repeated_words": 6 / 9,
        "stutter": 4 / 9,
        "repeated_lines": 1 / 3,
        "unfinished_lines": 1 / 3,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


def test_model_solves_ridge_normal_equations_and_scores_edge_case_rows(spark):
    ignored_labels = [(None, 1), (9001, None), (9004, 7), (123456, 0), (3, 1)]
    labels = create_small_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(60)] + ignored_labels,
        LABEL_SCHEMA,
    )
    docs = documents(spark, ROWS + EDGE_CASE_DOCUMENTS)
    model = fit_quality_model(docs, labels)

    design = model.features(
        text_statistics(pa.array([text for _, text, _ in ROWS[:60]]))
    )
    gradient = (
        design.T @ (design @ model.weights - np.arange(60) % 2)
        + KernelRidgeConfig.penalty * model.weights
    )
    assert np.abs(gradient).max() < 1e-8

    scored = model.score(docs.selectExpr("*", "'old' AS score")).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(ROWS + EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert all(map(passed_through, scored)) and scores[9001] == scores[9002]
    assert [scores[doc_id] >= 0.7 for doc_id in range(60, 80)] == [False, True] * 10


def test_scores_match_leave_one_out_calibration(spark):
    # Flip every seventh label so that the calibrated probabilities lie between 0 and 1.
    labels = np.array([(doc_id % 2) ^ (doc_id % 7 == 0) for doc_id in range(60)])
    docs = documents(spark, ROWS)
    model = fit_quality_model(
        docs, create_small_df(spark, enumerate(labels.tolist()), LABEL_SCHEMA)
    )
    design = model.features(text_statistics(pa.array([text for _, text, _ in ROWS])))

    def fit_ridge(train_indices):
        gram = design[train_indices].T @ design[
            train_indices
        ] + KernelRidgeConfig.penalty * np.eye(design.shape[1])
        return np.linalg.solve(gram, design[train_indices].T @ labels[train_indices])

    loo_scores = np.array(
        [design[i] @ fit_ridge(np.delete(np.arange(60), i)) for i in range(60)]
    )
    bins, bin_indices = np.unique(
        np.round(loo_scores / SCORE_STEP), return_inverse=True
    )
    probabilities = isotonic_fit(
        np.bincount(bin_indices, labels), np.bincount(bin_indices)
    )
    expected = np.interp(
        design @ fit_ridge(np.arange(60)), bins * SCORE_STEP, probabilities
    )
    assert [
        row.score for row in model.score(docs).orderBy("doc_id").collect()
    ] == pytest.approx(expected, abs=1e-6)


def test_accepts_all_documents_without_training_examples(spark):
    model = fit_quality_model(
        documents(spark, []), create_small_df(spark, [(1, 0)], LABEL_SCHEMA)
    )
    assert model.score(documents(spark, [])).isEmpty()
    assert {row.score for row in model.score(documents(spark, ROWS)).collect()} == {1.0}


def test_classifies_held_out_documents_accurately(spark, sample_corpus):
    predictions = (
        score_quality(spark, sample_corpus)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_corpus}/labels.parquet"))
    )
    held_out = predictions[predictions.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.03
