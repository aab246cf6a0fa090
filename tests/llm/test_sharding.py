"""Test sharding by extendible hashing against a recursive in-memory reference implementation."""

from pathlib import Path

import pytest

from meterspark.llm import sharding
from meterspark.llm.jobs import shard_documents
from meterspark.llm.sharding import assign_shards, build_shard_directory, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    passed_through,
    random_text,
    collect_sorted,
)

LIMIT = 4000
ROWS = [
    (doc_id, random_text(doc_id, doc_id % 90), "hot") for doc_id in range(300)
] + EDGE_CASE_DOCUMENTS


def split(rows: list[tuple[str, int]], prefix: str = ""):
    """Recursively split (hash bits, size) rows, yielding (shard ID, row count, bytes, oversized) per non-empty leaf bucket."""
    total_bytes = sum(size for _, size in rows)
    if total_bytes > LIMIT and len({bits for bits, _ in rows}) > 1:
        for bit in "01":
            yield from split(
                [row for row in rows if row[0].startswith(prefix + bit)], prefix + bit
            )
    elif rows:
        yield int(f"1{prefix}", 2), len(rows), total_bytes, total_bytes > LIMIT


@pytest.mark.parametrize("bits_per_pass", [4, 12])
def test_only_oversized_buckets_are_split(
    spark, monkeypatch, without_python, bits_per_pass
):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    docs = documents(spark, ROWS)
    hashed = docs.selectExpr(
        "xxhash64(doc_id)", "coalesce(octet_length(text), 0)"
    ).collect()
    expected = sort_rows(
        split([(f"{hash_value % 2**64:064b}", size) for hash_value, size in hashed])
    )
    directory = build_shard_directory(docs, LIMIT)
    assert (
        collect_sorted(directory, "shard_id", "shard_rows", "shard_bytes", "oversized")
        == expected
    )
    assert [count for _, count, _, oversized in expected if oversized] == [1, 1]
    assert collect_sorted(
        assign_shards(docs, directory).groupBy("shard_id").count()
    ) == sort_rows(row[:2] for row in expected)


def test_writes_all_rows_with_one_file_per_shard(spark, tmp_path, without_python):
    docs = (
        documents(spark, ROWS)
        .withColumnRenamed("depth", "shard_id")
        .selectExpr("*", "'depth' AS depth")
    )
    directory = build_shard_directory(docs, 30_000)
    written = write_shards(docs, directory, str(tmp_path))
    assert collect_sorted(written, "doc_id", "text", "source") == sort_rows(ROWS)
    assert passed_through(written.first())
    assert (
        len(list(Path(tmp_path, "shards").rglob("*.parquet"))) == directory.count() > 4
    )


def test_job_reports_shards_within_size_limit(spark, sample_corpus):
    report = shard_documents(spark, sample_corpus, max_bytes=200_000).toPandas()
    sizes = report.groupby(["shard_id", "shard_bytes"], as_index=False).n_bytes.sum()
    assert report.doc_id.is_unique and len(report) == 1000
    assert (sizes.n_bytes == sizes.shard_bytes).all() and sizes.n_bytes.max() <= 200_000


def test_empty_input_produces_no_shards(spark, tmp_path):
    docs = documents(spark, [])
    directory = build_shard_directory(docs)
    assert (
        directory.isEmpty() and write_shards(docs, directory, str(tmp_path)).isEmpty()
    )
