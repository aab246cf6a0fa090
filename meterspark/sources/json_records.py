"""Read records from JSON exports, where each document stores its records in one array."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterspark.functions.text import (
    map_values_to_expressions,
    identifier,
    literal,
    string_literals,
    strip_bom,
)
from meterspark.layouts import Layout
from meterspark.operators.relational import derive, derive_with_pushdown_barrier

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_RECORD_TYPE = "MAP<STRING, STRING>"


def _json_array_expr(path: Sequence[str]) -> str:
    """Build a SQL expression for the array at ``path`` in ``document``, with unparsed elements, or null if missing."""
    schema = "ARRAY<STRING>"
    for key in reversed(path):
        schema = f"STRUCT<{identifier(key)}: {schema}>"
    return ".".join(
        [
            f"from_json(document, {literal(schema)}, {_STRICT_JSON_OPTIONS})",
            *map(identifier, path),
        ]
    )


def is_valid_json(document: str) -> str:
    """Build a SQL predicate that checks whether the text is exactly one JSON value.

    Spark ignores trailing content after a value, except inside an array. The text is therefore wrapped in an array
    with its own hash as a sentinel: text that closes the array early cannot supply that hash as the second element.
    """
    sentinel = f"sha2({document}, 256)"
    parsed = f"""from_json(concat('[', {document}, ', "', {sentinel}, '"]'), 'ARRAY<STRING>', {_STRICT_JSON_OPTIONS})"""
    return f"(slice({parsed}, 2, 2) <=> array({sentinel}))"


def read_json_records(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Split JSON documents into records, with the 1-based array index in ``position``."""
    elements_expr = map_values_to_expressions(
        "layout",
        {layout.name: _json_array_expr(layout.record_path) for layout in layouts},
    )
    columns_expr = map_values_to_expressions(
        "layout",
        {
            layout.name: f"array({string_literals(layout.columns)})"
            for layout in layouts
        },
    )
    validated = derive(
        derive(files, document=strip_bom("content")),
        valid=is_valid_json("document"),
        wanted=columns_expr,
    )
    parsed = derive_with_pushdown_barrier(
        validated,
        records=f"transform(if(valid, {elements_expr}, NULL), element -> from_json(element, '{_RECORD_TYPE}'))",
    )
    with_status = derive(
        parsed,
        status="""CASE
            WHEN content = '' THEN 'empty'
            WHEN NOT valid THEN 'unreadable'
            WHEN records IS NULL THEN 'wrong_structure'
            ELSE 'ok'
        END""",
        columns="filter(wanted, name -> exists(records, record -> map_contains_key(record, name)))",
        picked="coalesce(transform(records, record -> transform(wanted, name -> record[name])), array())",
    )
    return with_status.selectExpr(
        "*", "posexplode(concat(array(NULL), picked)) AS (index, cells)"
    ).selectExpr(
        *files.drop("content").columns,
        "bigint(index) AS position",
        "if(index = 0, status, NULL) AS status",
        "if(index = 0, columns, NULL) AS columns",
        "cells",
    )
