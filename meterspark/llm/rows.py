"""Helpers for joining per-document decisions back to input rows with arbitrary schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.operators.relational import lookup_join

# A word is a sequence of characters other than ASCII whitespace.
WORD_COUNT_SQL = r"coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0)"

# IDs may be null or duplicated, so documents are keyed by both ID and text hash.
DOCUMENT_KEY = {"doc_id": "CAST(doc_id AS bigint)", "text_hash": "xxhash64(text)"}


def alias_expressions(expressions: dict[str, str]) -> list[str]:
    """Convert a mapping of column names to SQL expressions into aliased ``selectExpr`` arguments."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def pack_rows(rows: DataFrame, /, **extra_columns: str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``extra_columns`` at the top level."""
    return rows.selectExpr("struct(*) AS row", *alias_expressions(extra_columns))


def pack_except_text(docs: DataFrame, *top_level_columns: str) -> DataFrame:
    """Pack rows, exposing ``text`` and ``top_level_columns``. Blank ``row.text`` to avoid shuffling the text twice."""
    packed = pack_rows(docs, **{name: name for name in ("text", *top_level_columns)})
    return packed.withColumn("row", F.col("row").withField("text", F.lit("")))


def unpack_rows(packed: DataFrame, /, **added: str) -> DataFrame:
    """Reverse :func:`pack_rows`, adding or replacing columns with SQL expressions evaluated on the packed rows."""
    row = F.col("row")
    for name, expression in added.items():
        row = row.withField(name, F.expr(expression))
    return packed.select(row.alias("row")).select("row.*")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Pack the documents and join them to ``decisions`` on :data:`DOCUMENT_KEY`."""
    return lookup_join(
        pack_rows(docs, **DOCUMENT_KEY), decisions, list(DOCUMENT_KEY), how
    )
