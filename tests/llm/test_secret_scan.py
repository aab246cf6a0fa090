"""Test secret scanning. All credentials in this module are synthetic."""

import hashlib
import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from meterspark.llm.forest import forest_to_sql
from meterspark.llm.jobs import scan_for_secrets
from meterspark.llm.secret_scan import (
    LONGEST_WORD,
    SHORTEST_WORD,
    ForestConfig,
    build_dictionary,
    extract_candidate_features,
    find_candidates,
    train_scanner,
)
from meterspark.operators.relational import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
)

FINDING_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)
WORDS = random_text("dictionary", 80).split()


def make_synthetic_findings(seed: int) -> list[tuple]:
    """Generate secrets and hard negatives that differ from a secret only in character pattern, context or path."""
    rng = random.Random(seed)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
    )
    digest = hashlib.sha1(key.encode()).hexdigest()
    return [
        ("app/main.py", 'token = "', digest, '" next', True),
        ("app/main.py", 'commit = "', digest, '" next', False),
        ("tests/test_main.py", 'token = "', digest, '" next', False),
        ("app/main.py", "use ", key, " here", True),
        (
            "app/main.py",
            "use ",
            "".join(rng.choices(string.ascii_lowercase, k=30)),
            " here",
            True,
        ),
        ("app/main.py", "use ", "".join(rng.sample(WORDS, 12))[:30], " here", False),
    ]


@pytest.fixture(scope="module")
def scanner(spark):
    rows = [row for seed in range(60) for row in make_synthetic_findings(seed)]
    findings = create_small_df(
        spark,
        [*rows, (None, None, None, None, True), ("a", "b", "c", "d", None)],
        FINDING_SCHEMA,
    )
    return train_scanner(
        findings,
        create_small_df(spark, zip(WORDS), "word string"),
        ForestConfig(max_examples=300),
    )


def test_classifies_held_out_findings_accurately(spark, scanner):
    held_out = create_small_df(
        spark,
        [row for seed in range(100, 140) for row in make_synthetic_findings(seed)],
        FINDING_SCHEMA,
    )
    scored = scanner.judge(held_out).toPandas()
    assert (
        len(scored) == 240
        and ((scored.score >= 0.5) == scored.is_secret).mean() >= 0.97
    )


def test_candidate_offsets_and_context_match_source_text(spark):
    text = f"🙂 pw = 'hunter2!x' at db://me:s3cr3t!@host, {'Ab3' * 6}== and a short one\n{'9' * 16}"
    candidates = (
        find_candidates(documents(spark, [(1, text, None)])).orderBy("start").collect()
    )
    assert [row.candidate for row in candidates] == [
        "hunter2!x",
        "s3cr3t!",
        "Ab3" * 6 + "==",
        "9" * 16,
    ]
    for row in candidates:
        assert text[: row.start].endswith(row.before) and text[row.start :].startswith(
            row.candidate + row.after
        )


def test_extracts_unquoted_values_without_skipping_other_candidates(spark):
    expected = {
        "password=Xk29fLq8!7": ["Xk29fLq8!7"],
        "API_KEY: Keystone77zz\r\npwd:   \thunter2! next": ["Keystone77zz", "hunter2!"],
        "pwd = hunter2 unassigned": [],
        "a=b&pwd=Xk&9f=Lq8!7&user=somebody, and": ["Xk&9f=Lq8!7", "somebody"],
        "DB=postgres://me:s3cr3t!@host": ["s3cr3t!"],
        "set: api_token = 'hunter2!x' or: password: hunter3!x": [
            "hunter2!x",
            "hunter3!x",
        ],
        f"(key={'Ab3' * 6}). key={'Ab3' * 6}!7": ["Ab3" * 6, "Ab3" * 6 + "!7"],
        f"key={'a!' * 30_000}": ["a!" * 30_000],
    }
    docs = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(expected)]
    )
    candidates = find_candidates(docs).orderBy("start").collect()
    for doc_id, (text, values) in enumerate(expected.items()):
        actual = [
            (row.start, row.candidate) for row in candidates if row.doc_id == doc_id
        ]
        assert actual == [(text.index(value), value) for value in values]


def test_candidate_features_match_hand_computed_values(spark):
    findings = create_small_df(
        spark, [(None, "API_KEY: ", "Keystone77zz", None, True)], FINDING_SCHEMA
    )
    row = extract_candidate_features(
        findings, create_small_df(spark, zip(["keys", "stone", "ton"]), "word string")
    ).first()
    assert (row.n_chars, row.coverage, row.kind_changes, row.repeats) == (
        12,
        8 / 12,
        3 / 12,
        2 / 12,
    )
    assert (row.assigned, row.named_secret, row.named_harmless, row.harmless_path) == (
        1,
        1,
        0,
        0,
    )


def test_dictionary_filters_by_document_frequency(spark, without_python):
    texts = ["rare rare rare often Haus", "often to also HAUS", None, "Often"]
    docs = documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])
    assert collect_sorted(build_dictionary(docs)) == [("haus",), ("often",)]
    assert collect_sorted(build_dictionary(docs, 0.75)) == [("often",)]


def test_forest_sql_matches_trained_tree_votes(spark):
    features = ["a", "b", "c"]
    df = spark.range(150).selectExpr(
        "rand(1) * 1e-6 AS a", "randn(2) * 1e9 AS b", "double(id % 3) AS c"
    )
    labelled = df.selectExpr(
        "*", "double((a > 4e-7) = (b > 0) OR rand(3) < c / 8) AS label"
    )
    examples = VectorAssembler(inputCols=features, outputCol="features").transform(
        labelled
    )
    forest = RandomForestClassifier(numTrees=5, maxDepth=6, seed=0).fit(examples)
    scored = examples.selectExpr("features", forest_to_sql(forest, features)).collect()
    trees = forest.trees
    assert len({score for _, score in scored}) > 3
    assert all(
        score == sum(tree.predict(vector) for tree in trees) / 5
        for vector, score in scored
    )


def test_job_does_not_flag_dictionary_words_in_short_texts(spark, tmp_path):
    words = [word for word in WORDS if SHORTEST_WORD <= len(word) <= LONGEST_WORD] * 2
    texts = [
        f"use {''.join(words[n : n + 5])} here {' '.join(words[n : n + 5])}"
        for n in range(70)
    ]
    texts.append(f'token = "{hashlib.sha1(b"made up").hexdigest()}" next')
    corpus = documents(
        spark, [(doc_id, text, "app/main.py") for doc_id, text in enumerate(texts)]
    )
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    findings = create_small_df(
        spark,
        [row for seed in range(60) for row in make_synthetic_findings(seed)],
        FINDING_SCHEMA,
    )
    assert collect_sorted(
        scan_for_secrets(spark, str(tmp_path), findings), "doc_id"
    ) == [(70,)]


def test_finds_secrets_among_edge_case_rows_and_at_end_of_long_texts(
    spark, scanner, without_python
):
    secret = hashlib.sha1(b"made up").hexdigest()
    prefix = f'{random_text(0, 20_000)} commit = "{secret[::-1]}" and so on, until at long last comes the token = "'
    secret_rows = [
        (doc_id, f'{prefix}{secret}" next', path)
        for doc_id, path in ((1, "app"), (1, "app"), (None, None))
    ]
    findings = scanner.scan(
        documents(spark, [*secret_rows, *EDGE_CASE_DOCUMENTS])
    ).where("doc_id IS DISTINCT FROM 9007")
    expected = (
        len(prefix),
        len(prefix) + 40,
        hashlib.sha256(secret.encode()).hexdigest(),
    )
    assert collect_sorted(findings, "doc_id", "start", "stop", "sha256") == sort_rows(
        [(1, *expected), (None, *expected)]
    )
    assert scanner.scan(documents(spark, [])).isEmpty()


def test_reports_all_candidates_without_training_labels(spark, caplog):
    untrained = train_scanner(
        create_small_df(spark, [], FINDING_SCHEMA),
        build_dictionary(documents(spark, [])),
    )
    assert collect_sorted(
        untrained.scan(documents(spark, [(1, "x" * 20, None)])),
        "start",
        "stop",
        "score",
    ) == [(0, 20, 1.0)]
    assert "no labelled findings" in caplog.text
