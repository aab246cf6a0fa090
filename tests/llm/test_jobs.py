"""Test jobs against their SQL definitions and check the output of each pipeline stage."""

import hashlib

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from meterspark.definitions import get_definition_sql, has_definition
from meterspark.llm import jobs
from meterspark.llm.bpe import decode
from meterspark.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    passed_through,
    random_text,
    collect_sorted,
)


@pytest.mark.parametrize("name", [name for name in vars(jobs) if has_definition(name)])
def test_job_matches_sql_definition(spark, sample_corpus, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(f"{sample_corpus}/{table}.parquet").create_view(table)
        expected = conn.sql(get_definition_sql(name))
        result_df = getattr(jobs, name)(spark, sample_corpus)
        assert result_df.columns == expected.columns and collect_sorted(
            result_df
        ) == sort_rows(expected.fetchall())


def test_each_stage_transforms_previous_stage_output(spark, sample_corpus):
    # Copies with different line breaks survive line deduplication, so the near-duplicate stage must catch them.
    sample = pd.read_parquet(f"{sample_corpus}/documents.parquet")
    labels = pd.read_parquet(f"{sample_corpus}/labels.parquet")
    high_quality = sample.merge(labels).query("quality == 1 and n_chars > 3000")
    rewrapped = [
        (10_000 + row.doc_id, row.text.replace("\n", " "), row.source)
        for row in high_quality.itertuples()
    ]
    rows = [*zip(sample.doc_id, sample.text, sample.source), *rewrapped]
    outputs = [
        documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    ]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sample_corpus), name))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    filtered, line_deduped, doc_deduped, mixed = (
        output.toPandas() for output in outputs[1:-1]
    )

    assert (labels.doc_id.isin(filtered.doc_id) == (labels.quality == 1)).mean() > 0.98
    assert (
        line_deduped.text.str.split("\n").explode().is_unique
        and (line_deduped.n_chars == line_deduped.text.str.len()).all()
    )
    assert (doc_deduped.doc_id >= 10_000).sum() < 0.3 * (
        line_deduped.doc_id >= 10_000
    ).sum()
    assert (doc_deduped.doc_id < 10_000).sum() > 0.98 * (
        line_deduped.doc_id < 10_000
    ).sum()
    assert (
        set(mixed.doc_id) < set(doc_deduped.doc_id)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert mixed.text.str.split().str.len().sum() == pytest.approx(
        doc_deduped.text.str.split().str.len().sum(), rel=0.05
    )
    decoded_df = decode(outputs[-1], jobs.vocabulary())
    assert collect_sorted(
        decoded_df.selectExpr("doc_id", "string(decoded)")
    ) == sort_rows(zip(mixed.doc_id.tolist(), mixed.text))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows(spark, sample_corpus, stage):
    rows = [(0, f"{random_text(0)}.", "odd"), *EDGE_CASE_DOCUMENTS]
    docs_df = documents(spark, rows).selectExpr(
        "*", "'own' AS score", "'own' AS removed_lines", "'own' AS copy_no"
    )
    result = stage(spark, docs_df, sample_corpus).collect()
    assert result and {row.doc_id for row in result} <= {row[0] for row in rows}
    assert all(
        passed_through(row) and row.score == row.removed_lines == row.copy_no == "own"
        for row in result
    )


def test_tokenize_returns_digest_of_decoded_text(spark, sample_corpus):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "'own' AS decoded", "-1 AS n_tokens", "0 AS token_ids"
    )
    result_df = corpus_pipeline.tokenize(spark, docs_df, sample_corpus)
    assert result_df.where("n_tokens != size(token_ids)").isEmpty()
    expected = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest(), "own")
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted(
        result_df, "doc_id", "decoded_sha256", "decoded"
    ) == sort_rows(expected)


def test_pipeline_handles_empty_tables(spark, sample_corpus, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{sample_corpus}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty()
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
