"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import string
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.operators.relational import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "node",
        "digest",
        "text_hash",
        "hash",
        "size",
        "copies",
        "lines",
        "surplus",
        "depth",
        "prefix",
    ),
    *(
        "rank",
        "total",
        "target",
        "chunk",
        "segment",
        "candidate",
        "path",
        "vector",
        "kept",
        "a.b c",
    ),
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: object, num_words: int = 60) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_words: int = 1) -> str:
    """Replace ``num_words`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_words):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace, matching the operators' tokenization."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None, "odd"),
    (9002, "", "odd"),
    (9003, " \t\r\n\n", None),
    (9004, "One", None),
    (9005, "Ünï cödé 漢字 🙂 nul\x00byte \x1c x\r\nSecond LINE.", "ödd"),
    (9006, "\n".join(random_text(("long", line), 200) for line in range(150)), "odd"),
    (9007, "z" * 50_000, "odd"),
    (9008, random_text("twice"), "odd"),
    (9008, random_text("twice"), "odd"),
    (9009, random_text("one id"), "odd"),
    (9009, random_text("two texts"), "odd"),
    (None, random_text("no id"), "odd"),
    (None, None, None),
    (-5, random_text("negative"), "odd"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column holding its own name."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes the conflicting columns."""
    return with_conflicting_columns(create_small_df(spark, rows, DOCUMENT_SCHEMA))


def make_vectors_df(spark, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition embeddings DataFrame that includes the conflicting columns."""
    return with_conflicting_columns(create_small_df(spark, rows, VECTOR_SCHEMA))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list:
    """Sort rows by ``repr``, since they may contain nulls."""
    return sorted(rows, key=repr)


def passed_through(row) -> bool:
    """Return whether all the conflicting columns are unchanged in a result row."""
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def find_connected_components(
    items: Sequence, is_linked: Callable
) -> list[frozenset[int]]:
    """Return each item's connected component as a set of indices, using brute-force pairwise comparison."""
    components = [frozenset([index]) for index in range(len(items))]
    for i, j in combinations(range(len(items)), 2):
        if j not in components[i] and is_linked(items[i], items[j]):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    return components


def get_min_ids(
    ids: Sequence[int | None], components: Sequence[frozenset[int]]
) -> list[int | None]:
    """Return the minimum ID in each component, or ``None`` if all its IDs are null."""
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]
