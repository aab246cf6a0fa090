"""Reference implementations of the jobs in plain, single-node SQL.

Most jobs have a ``.sql`` file of the same name next to them, written in the DuckDB dialect. It uses
whole-series windows and plain joins, so it is short enough to review by hand, and the tests compare the
Spark output against it. In these files, ``{{name}}`` expands to the query in ``name.sql``, in parentheses.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a job or intermediate result has a SQL definition."""
    return name in _files()


def get_definition_sql(name: str) -> str:
    """Return a self-contained query over the fleet tables for the named job or intermediate result."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_definition_sql(match[1])})", template
    )
