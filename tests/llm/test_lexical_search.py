"""Test that signatures never underestimate term counts and that search matches brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from meterspark.llm import lexical_search
from meterspark.llm.lexical_search import Bm25, build_index
from meterspark.llm.signatures import (
    count_terms,
    hash_terms,
    estimate_max_term_counts,
    sign,
)
from meterspark.operators import relational
from meterspark.operators.relational import create_small_df
from meterspark.session import settings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
    with_conflicting_columns,
)

WORDS = random_text("vocabulary", 3000).split()


def random_skewed_text(seed: object, num_words: int) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies."""
    return " ".join(
        random.Random(str(seed)).choices(
            WORDS, [1 / (rank + 1) for rank in range(len(WORDS))], k=num_words
        )
    )


def terms_of(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_search(rows, queries, k: int, ranking: Bm25) -> list[tuple]:
    docs = [
        (doc_id, terms_of(text))
        for doc_id, text, _ in rows
        if doc_id is not None and terms_of(text)
    ]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    total_terms = sum(terms.total() for _, terms in docs)
    hits = []
    for item_id in {item_id for item_id, _ in queries} - {None}:
        query_terms, scored_docs = {
            term
            for query_id, text in queries
            if query_id == item_id
            for term in terms_of(text)
        }, []
        for doc_id, terms in docs:
            length_norm = (
                100
                - ranking.b_percent
                + ranking.b_percent * terms.total() * len(docs) // total_terms
            )
            score = sum(
                math.floor(
                    1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * terms[term]
                    // (1000 * terms[term] + ranking.k1_tenths * length_norm)
                )
                for term in query_terms & terms.keys()
            )
            scored_docs += [(-score, doc_id)] * (score > 0)
        hits += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored_docs)[:k], 1)
        ]
    return sort_rows(hits)


def benchmark(spark, queries):
    return with_conflicting_columns(
        create_small_df(spark, queries, "item_id bigint, text string")
    )


def test_signatures_upper_bound_term_counts_with_few_false_positives():
    texts = [
        None,
        "",
        "!?",
        "a " * 5000,
        *(random_skewed_text(n, 1 + n * n // 9) for n in range(150)),
    ]
    counts = count_terms(pa.array(texts))
    query_terms = sorted({word.encode() for word in [*WORDS, "a"]})
    upper_bounds = np.zeros((len(query_terms), len(texts)), np.int64)
    for doc_indices, slices in sign(counts):
        term_indices, local_indices, max_counts = estimate_max_term_counts(
            slices, hash_terms(pa.array(query_terms)), counts.lengths[doc_indices]
        )
        upper_bounds[term_indices, doc_indices[local_indices]] = max_counts
    exact_counts = np.array(
        [[terms[term] for term in query_terms] for terms in map(terms_of, texts)]
    ).T
    assert (upper_bounds >= exact_counts).all()
    assert (upper_bounds[exact_counts == 0] > 0).mean() < 0.003 and (
        upper_bounds < 2 * exact_counts
    )[exact_counts > 0].mean() > 0.99


@pytest.mark.parametrize(
    ("k", "ranking", "block_bytes"), [(10, Bm25(), 1 << 20), (3, Bm25(12, 75), 400_000)]
)
def test_search_matches_brute_force_scoring(
    spark, monkeypatch, k, ranking, block_bytes
):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", block_bytes)
    duplicates = [
        (n, random_skewed_text("copied", 40), None) for n in range(700, 400, -1)
    ]
    rows = [
        *((n, random_skewed_text(n, 3 + n % 200), None) for n in range(400)),
        *duplicates,
        *EDGE_CASE_DOCUMENTS,
    ]
    queries = [(n, random_skewed_text(("item", n), 1 + n)) for n in range(25)]
    queries += [
        (30, None),
        (31, ""),
        (32, "unheard_of"),
        (33, "ONE, one; Ünï üNï 漢字"),
        (34, random_skewed_text("copied", 9)),
    ]
    queries += [
        (35, random_text("twice", 3)),
        (35, random_text("no id")),
        (36, EDGE_CASE_DOCUMENTS[5][1]),
        (None, WORDS[0]),
    ]
    hits_df = build_index(documents(spark, rows)).search(
        benchmark(spark, queries), k, ranking
    )
    assert collect_sorted(hits_df) == reference_search(rows, queries, k, ranking)


def test_search_prunes_most_documents_without_reading_them(spark, monkeypatch):
    row_counts = {}
    original_materialize = lexical_search.materialize

    def materialize_spy(rows, label):
        materialized_df = original_materialize(rows, label)
        row_counts[label] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(lexical_search, "materialize", materialize_spy)
    index = build_index(
        documents(spark, [(n, random_skewed_text(n, 80), None) for n in range(2000)])
    )
    assert (
        index.search(
            benchmark(
                spark, [(n, random_skewed_text(("item", n), 12)) for n in range(3)]
            )
        ).count()
        == 30
    )
    assert row_counts["chosen"] < 60


def test_text_is_not_shuffled_and_saturated_bitmap_preserves_ranking(
    spark, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(relational, "BITMAP_WORDS", 1)
    rows = [(n, random_skewed_text(n, 30), None) for n in range(300)]
    queries = [(1, random_skewed_text("item", 9))]
    with settings(
        spark,
        {
            f"spark.sql.{scope}autoBroadcastJoinThreshold": "-1"
            for scope in ("", "adaptive.")
        },
    ):
        hits_df = build_index(documents(spark, rows)).search(benchmark(spark, queries))
    assert collect_sorted(hits_df) == reference_search(rows, queries, 10, Bm25())
    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]


def test_empty_inputs_return_no_hits(spark):
    assert (
        build_index(documents(spark, []))
        .search(benchmark(spark, [(1, "one")]))
        .isEmpty()
    )
    assert (
        build_index(documents(spark, EDGE_CASE_DOCUMENTS[:5]))
        .search(benchmark(spark, []))
        .isEmpty()
    )
