"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from meterspark.llm.jobs import mix_documents
from meterspark.llm.mixing import Mixture, mix_sources, plan_mix
from meterspark.session import settings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    passed_through,
    collect_sorted,
    split_words,
)

CYCLIC_MIXTURE = Mixture((5, 2, 1))
ROWS = [
    (i, "w " * (i * 37 % 400), "hot" if i % 3 else f"s{i % 12}") for i in range(900)
]


def make_sized_documents(spark, **sizes):
    return documents(
        spark,
        [
            (1, "w " * size, None if source == "null" else source)
            for source, size in sizes.items()
        ],
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order, Z, a, b, é and null get weights 5, 2, 1, 5 and 2. Z is capped first, and its excess pushes a to its cap.
    plan = plan_mix(
        make_sized_documents(spark, null=100, é=500, b=340, a=50, Z=10), CYCLIC_MIXTURE
    )
    expected = {"Z": 30, "a": 150, "b": 102.5, "é": 512.5, None: 205}
    assert dict(collect_sorted(plan, "source", "target")) == pytest.approx(expected)


def test_named_weights_exclude_unlisted_sources_and_respect_cap(spark):
    plan = plan_mix(
        make_sized_documents(spark, null=10, a=20, b=500), Mixture({"a": 1, None: 9})
    )
    assert collect_sorted(plan, "source", "target", "copies") == [
        ("a", 60.0, 3),
        ("b", 0.0, 0),
        (None, 30.0, 3),
    ]


def test_copies_match_reference_systematic_sampler(spark):
    docs = documents(spark, ROWS).selectExpr("*", "'own' AS copy_no")
    hash_exprs = (
        "xxhash64(0, doc_id, xxhash64(text))",
        "pmod(xxhash64(0, source), 1000000000)",
    )
    rows = docs.selectExpr("doc_id", "text", "source", *hash_exprs).collect()
    weights = {"hot": 4, "s0": 1, "s3": 1}
    total_words = sum(len(split_words(row.text)) for row in rows)
    expected = []
    for source, weight in weights.items():
        source_rows = sorted(
            (row for row in rows if row.source == source),
            key=lambda row: (len(split_words(row.text)), row[3]),
        )
        rate = Fraction(
            total_words * weight,
            6 * sum(len(split_words(row.text)) for row in source_rows),
        )
        position = Fraction(source_rows[0][4], 10**9)
        for row in source_rows:
            n_copies = math.floor(position + rate) - math.floor(position)
            expected += [(row.doc_id, copy_no + 1) for copy_no in range(n_copies)]
            position += rate
    assert collect_sorted(
        mix_sources(docs, Mixture(weights)), "doc_id", "copy_no"
    ) == sort_rows(expected)


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, without_python
):
    docs = documents(spark, ROWS)
    plan = plan_mix(docs, CYCLIC_MIXTURE)
    for _, rows in plan.toPandas().groupby("source"):
        target = rows.target.iloc[0]
        rate = rows.target.iloc[0] / rows["size"].sum()
        assert set(rows.copies) <= {math.floor(rate), math.ceil(rate)}
        assert abs(rows.copies.sum() - rate * len(rows)) < 1
        assert abs((rows.copies * rows["size"]).sum() - target) <= rows["size"].max()
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert collect_sorted(
            plan_mix(docs.repartition(5), CYCLIC_MIXTURE)
        ) == collect_sorted(plan)


def test_edge_case_rows_match_planned_copy_counts(spark):
    rows = ROWS[:50] + EDGE_CASE_DOCUMENTS + [(9100, None, "wordless")]
    docs = documents(spark, rows)
    plan = {
        (row.doc_id, row.size): row.copies
        for row in plan_mix(docs, CYCLIC_MIXTURE).where("doc_id != 9009").collect()
    }
    mixed = mix_sources(docs, CYCLIC_MIXTURE).collect()
    expected = Counter()
    for doc_id, text, _ in rows:
        expected[doc_id] += plan.get((doc_id, len(split_words(text))), 0)
    assert (
        Counter(row.doc_id for row in mixed if row.doc_id not in (None, 9009))
        == expected
    )
    assert all(passed_through(row) and 1 <= row.copy_no <= 3 for row in mixed)
    assert (plan[9004, 1], plan[9100, 0]) == (3, 0)
    assert sum(row.doc_id is None and row.source is None for row in mixed) == 3


def test_report_accounts_for_duplicate_rows(spark, tmp_path):
    rows = ROWS[:40] + 3 * ROWS[:10]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = mix_documents(spark, str(tmp_path), CYCLIC_MIXTURE).collect()
    mixed = mix_sources(documents(spark, rows), CYCLIC_MIXTURE).collect()
    assert Counter(row.doc_id for row in report) == Counter(
        doc_id for doc_id, _, _ in rows
    )
    assert sum(row.taken for row in report) == sum(
        len(split_words(row.text)) for row in mixed
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), CYCLIC_MIXTURE).isEmpty()
