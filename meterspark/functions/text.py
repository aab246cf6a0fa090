"""Helpers for SQL quoting and for splitting text into lines and fields."""

import re
import string
from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literals(texts: Iterable[str]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, texts))


def identifier(name: str) -> str:
    """Quote a column name, which may contain spaces, dots or brackets."""
    return "`" + name.replace("`", "``") + "`"


def map_values_to_expressions(column: str, mapping: Mapping[str, object]) -> str:
    """Build a CASE expression that looks up the column's value in ``mapping``; null if there is no match."""
    values_by_expr: dict[str, list[str]] = {}
    for value, expr in mapping.items():
        values_by_expr.setdefault(str(expr), []).append(value)
    branches = (
        f"WHEN {column} IN ({string_literals(values)}) THEN {expr}"
        for expr, values in values_by_expr.items()
    )
    return f"CASE {' '.join(branches)} END"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def strip_bom(content: str) -> str:
    """Remove a leading byte-order mark, if present."""
    return f"if(startswith({content}, '\\uFEFF'), substring({content}, 2), {content})"


def split_lines(content: str) -> str:
    """Split file content on LF or CRLF line endings, keeping empty lines."""
    newline_regex = literal(r"\r?\n|\r\z")
    return f"split({strip_bom(content)}, {newline_regex})"


def split_csv_fields(line: str, separator: str) -> str:
    """Split a CSV line into fields. Unlike ``from_csv``, this does not need the field count in advance."""
    sep_regex = re.escape(separator)
    field_regex = literal(rf'{sep_regex}((?:"(?:[^"]++|"")*+"?)?[^{sep_regex}]*)')
    raw_fields = (
        f"regexp_extract_all(concat({literal(separator)}, {line}), {field_regex}, 1)"
    )
    unquote = """field -> if(startswith(field, '"'), regexp_replace(substring(field, 2), '"("?)', '$1'), field)"""
    return f"""if(contains({line}, '"'), transform({raw_fields}, {unquote}), split({line}, {literal(sep_regex)}))"""
