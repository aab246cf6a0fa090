"""Detect keys, tokens and passwords in text using only DataFrame operations.

A high-recall regex extracts candidates. Most are false positives (long words, identifiers, checksums
or placeholders), which are filtered out by a random forest trained on labelled findings. Its features
are the candidate's length, character class transitions, dictionary coverage, path and surrounding
keywords.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterspark.functions.text import literal
from meterspark.llm.forest import fit_forest
from meterspark.llm.rows import DOCUMENT_KEY, alias_expressions, pack_rows, unpack_rows
from meterspark.operators.relational import (
    derive_with_pushdown_barrier,
    lookup_join,
    aggregate_by,
)
from meterspark.workspace import materialize_and_clean_up, materialize, scratch_scope

log = logging.getLogger(__name__)

# A candidate is a quoted or unquoted assignment value, a password in a URL, or a long token.
_QUOTED_VALUE = r"""(?<=["'])(?<=[=:] ?.)[^\s"']{8,}+(?=["'])"""
_URL_PASSWORD = r"(?<=:)[^\s:/@]{6,}+(?=@\w)"
_LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{16,}+={0,2}"
_UNQUOTED_CHAR = r"""[^\s"']"""
# A value ends at a separator followed by the next key-value pair or by whitespace.
_VALUE_CHAR = rf"(?:(?![&;,](?:[A-Za-z_][\w.-]*+[=:]|\s|$)){_UNQUOTED_CHAR})"
# An unquoted value must not consume a URL, another key name, or the punctuation after a long token.
_KEY_NAME = rf"""[^\s"'=:]{{0,8}}+[^\s"'=:&;,]*+(?: [=:]|: |://|:{_URL_PASSWORD}|[=:](?: ?["']{_UNQUOTED_CHAR}|{_VALUE_CHAR}{{8}}))"""
_UNQUOTED_VALUE = (
    rf"(?<=[=: \t])(?<!\w )(?<=[=:][ \t]{{0,40}})(?![=:]|//|{_KEY_NAME}|{_LONG_TOKEN}[.,;)\]}}>]*+(?!{_UNQUOTED_CHAR}))"
    rf"{_UNQUOTED_CHAR}{{8}}{_VALUE_CHAR}*+"
)
CANDIDATE_PATTERN = f"{_QUOTED_VALUE}|{_URL_PASSWORD}|{_UNQUOTED_VALUE}|{_LONG_TOKEN}"
# Delimiter for splitting out candidates. Unicode reserves this noncharacter for internal use.
_MATCH_MARKER = r"'\uFFFF'"

# Number of context characters captured on each side of a candidate.
CONTEXT_CHARS = 40
# Minimum fraction of documents that must contain a word for it to be included in the dictionary.
MIN_DICTIONARY_DOC_FRACTION = 0.002
SHORTEST_WORD, LONGEST_WORD = 3, 10

# Context keywords that suggest a secret or a benign value, respectively.
_SECRET_KEYWORDS = "secret|token|passw|pwd|key|credential|auth|bearer|private"
_BENIGN_KEYWORDS = r"commit|revision|checksum|digest|hash|\bsha\d|md5|etag|uuid|(?<![a-z])id\b|example|sample|dummy"
# Path patterns for files with dummy values or checksums, and for configuration files.
_BENIGN_PATHS = r"test|example|sample|fixture|mock|docs?/|\.lock$|\.sum$"
_CONFIG_PATHS = r"\.env|config|setting|secret|credential|deploy"

_CHAR_CLASS_RUNS = r"regexp_count(candidate, '[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+')"
_LAST_WORD = r"regexp_extract(lower(before), r'(\w+)\W*$')"
_FEATURES = {
    "n_chars": "length(candidate)",
    "kind_changes": f"({_CHAR_CLASS_RUNS} - 1) / length(candidate)",
    "case_changes": "regexp_count(candidate, '[a-z](?=[A-Z])') / length(candidate)",
    "digit_changes": "regexp_count(candidate, '[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])') / length(candidate)",
    "repeats": r"regexp_count(candidate, r'(.)(?=\1)') / length(candidate)",
    "digits": "regexp_count(candidate, '[0-9]') / length(candidate)",
    "separators": "regexp_count(candidate, '[_/.-]') / length(candidate)",
    "harmless_path": f"lower(path) RLIKE r'{_BENIGN_PATHS}'",
    "settings_path": f"lower(path) RLIKE r'{_CONFIG_PATHS}'",
    "assigned": r"before RLIKE r'[=:]\s*[\x22\x27]?$'",
    "named_secret": f"{_LAST_WORD} RLIKE r'{_SECRET_KEYWORDS}'",
    "named_harmless": f"{_LAST_WORD} RLIKE r'{_BENIGN_KEYWORDS}'",
    "secret_cues": f"regexp_count(lower(concat_ws(' ', before, after)), r'{_SECRET_KEYWORDS}')",
    "harmless_cues": f"regexp_count(lower(concat_ws(' ', before, after)), r'{_BENIGN_KEYWORDS}')",
}


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. Training samples at most ``max_examples`` distinct findings by seeded hash."""

    trees: int = 25
    depth: int = 8
    max_examples: int = 20_000
    seed: int = 0


def build_dictionary(
    docs: DataFrame, min_doc_fraction: float = MIN_DICTIONARY_DOC_FRACTION
) -> DataFrame:
    """Build a corpus-specific dictionary with one row per lowercase ASCII ``word`` that appears in enough documents.

    At least two documents are always required, so a secret cannot inflate its own dictionary coverage.
    """
    words_sql = f"regexp_extract_all(lower(text), '[a-z]{{{SHORTEST_WORD},}}+', 0)"
    doc_words = docs.selectExpr(f"explode(array_distinct({words_sql})) AS word").filter(
        f"length(word) <= {LONGEST_WORD}"
    )
    frequent_words = aggregate_by(doc_words, ["word"], uses="count(*)").filter(
        F.col("uses") >= max(2, min_doc_fraction * docs.count())
    )
    return materialize_and_clean_up(
        docs.sparkSession, "dictionary", lambda: frequent_words.select("word")
    )


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per match of :data:`CANDIDATE_PATTERN`, in the schema used for labelling findings.

    The columns are ``doc_id``, ``path``, ``start`` (zero-based character offset), ``before``, ``candidate`` and
    ``after``. Context is truncated at adjacent candidates. The noncharacter U+FFFF is replaced with U+FFFD.
    """
    pattern = literal(CANDIDATE_PATTERN)
    key_columns = [*DOCUMENT_KEY, "path"]
    texts = docs.selectExpr(
        *alias_expressions(DOCUMENT_KEY), f"string({path}) AS path", "text"
    )
    # Delimit both ends of every match in one regex pass, so the split alternates between gaps and candidates.
    delimited_sql = rf"regexp_replace(replace(text, {_MATCH_MARKER}, '\uFFFD'), {pattern}, {_MATCH_MARKER} || '$0' || {_MATCH_MARKER})"
    candidates = (
        derive_with_pushdown_barrier(
            texts, pieces=f"split({delimited_sql}, {_MATCH_MARKER})"
        )
        .filter("size(pieces) > 1")
        .selectExpr(
            *key_columns,
            "pieces",
            "explode(sequence(1, size(pieces) - 2, 2)) AS number",
        )
        .selectExpr(
            *key_columns,
            "number",
            "length(pieces[number - 1]) + length(pieces[number]) AS stride",
            f"right(pieces[number - 1], {CONTEXT_CHARS}) AS before",
            "pieces[number] AS candidate",
            f"left(pieces[number + 1], {CONTEXT_CHARS}) AS after",
        )
        .distinct()
    )
    start = F.sum("stride").over(
        Window.partitionBy(*key_columns).orderBy("number")
    ) - F.length("candidate")
    return candidates.select(
        "doc_id", "path", start.alias("start"), "before", "candidate", "after"
    )


def _compute_dictionary_coverage(
    candidates: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Compute the fraction of each distinct candidate covered by dictionary words, omitting those with no match."""
    # Binary values can be sliced at any offset in constant time, so the cost stays linear for very long candidates.
    candidate_bytes = candidates.selectExpr(
        "xxhash64(candidate) AS spelling", "binary(lower(candidate)) AS letters"
    )
    windows_sql = f"transform(sequence(1, length(letters)), place -> substr(letters, place, {LONGEST_WORD}))"
    substrings = (
        candidate_bytes.distinct()
        .selectExpr(
            "spelling",
            "length(letters) AS size",
            f"posexplode({windows_sql}) AS (place, ahead)",
        )
        .filter(f"length(ahead) >= {SHORTEST_WORD}")
        .selectExpr("*", f"explode(sequence({SHORTEST_WORD}, length(ahead))) AS width")
    )
    matched_words = substrings.join(
        dictionary, F.expr("string(substr(ahead, 1, width)) = word"), "left_semi"
    )
    covered_positions = matched_words.selectExpr(
        "spelling", "size", "explode(sequence(place, place + width - 1)) AS place"
    )
    return aggregate_by(
        covered_positions, ["spelling"], coverage="size(collect_set(place)) / max(size)"
    )


def extract_candidate_features(
    candidates: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Pack each candidate's columns into a ``row`` struct and add the model's numeric feature columns."""
    feature_exprs = {
        name: f"coalesce(double({expression}), 0)"
        for name, expression in _FEATURES.items()
    }
    features = pack_rows(candidates, spelling="xxhash64(candidate)", **feature_exprs)
    return lookup_join(
        features,
        _compute_dictionary_coverage(candidates, dictionary),
        ["spelling"],
        "left",
    ).fillna({"coverage": 0.0})


@dataclass(frozen=True)
class SecretScanner:
    """A trained secret scanner, consisting of a ``dictionary`` and a ``forest`` compiled to a SQL expression."""

    dictionary: DataFrame
    forest: str

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add a ``score`` column with the fraction of trees that classify each candidate as a secret."""
        scored = derive_with_pushdown_barrier(
            extract_candidate_features(candidates, self.dictionary), score=self.forest
        )
        return unpack_rows(scored, score="score")

    def scan(
        self, docs: DataFrame, path: str = "source", min_score: float = 0.5
    ) -> DataFrame:
        """Return one row per secret: ``doc_id``, ``path``, ``start``, ``stop``, ``score`` and ``sha256``.

        The plaintext secret is never returned. Texts are scanned in full regardless of length. Null and empty
        texts produce no findings, null paths are treated as neutral, and null IDs are preserved. Rows are
        deduplicated by ID, path and text. Other columns are ignored, and empty input produces no findings.
        """

        def find_secrets() -> DataFrame:
            scored = self.judge(materialize(find_candidates(docs, path), "candidates"))
            span_exprs = "start", "start + length(candidate) AS stop"
            return scored.filter(F.col("score") >= min_score).selectExpr(
                "doc_id", "path", *span_exprs, "score", "sha2(candidate, 256) AS sha256"
            )

        return materialize_and_clean_up(docs.sparkSession, "secrets", find_secrets)


def train_scanner(
    findings: DataFrame, dictionary: DataFrame, config: ForestConfig = ForestConfig()
) -> SecretScanner:
    """Train a scanner on rows with ``path``, ``before``, ``candidate``, ``after`` and the label ``is_secret``.

    ``dictionary`` has one lowercase ``word`` per row. Findings with a missing candidate or label are ignored.
    If none remain, false positives cannot be identified, so the scanner reports every candidate.
    """
    labelled = findings.selectExpr(
        "path", "before", "candidate", "after", "double(is_secret) AS label"
    )
    valid_findings = labelled.filter("candidate != '' AND label IS NOT NULL").distinct()
    sample = valid_findings.orderBy(
        F.xxhash64(F.lit(config.seed), *valid_findings.columns)
    ).limit(config.max_examples)
    with scratch_scope(findings.sparkSession):
        feature_names = [*_FEATURES, "coverage"]
        features = extract_candidate_features(
            materialize(sample, "findings"), dictionary
        ).select(*feature_names, "row.label")
        # Write the bounded sample as a single sorted file so that training is deterministic on any cluster.
        examples = materialize(
            features.repartition(1).sortWithinPartitions(*feature_names, "label"),
            "examples",
        )
        if examples.isEmpty():
            log.warning(
                "There are no labelled findings to learn from, so every candidate will be reported"
            )
            return SecretScanner(dictionary, "1D")
        forest = fit_forest(
            examples, feature_names, config.trees, config.depth, config.seed
        )
    return SecretScanner(dictionary, forest)
