"""The SQLite files in which home systems record their statistics.

Those that are rows of a table are opened in memory inside tasks. For files on disk, which may be
of any size, see :mod:`~meterspark.sources.backups` and :mod:`~meterspark.sources.recorder_source`.
"""

import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame

from meterspark.functions.text import string_literals
from meterspark.operators.relational import derive
from meterspark.sources.decoding import (
    ROWS_PER_BATCH,
    Columns,
    decode_files,
    single_row_block,
)

TESTED_SCHEMA_VERSION = 43
SQLITE_SIGNATURE = b"SQLite format 3\0"

# The recorder's tables by grain, the fields needed to read one, and those that the import uses.
RECORDER_TABLES = {"hourly": "statistics", "short_term": "statistics_short_term"}
KEY_FIELDS = ("metadata_id", "start_ts")
INTEGER_FIELDS = ("id", "metadata_id")
REAL_FIELDS = ("created_ts", "start_ts", "state", "sum")
IMPORT_FIELDS = {
    "statistics": ("metadata_id", "state", "sum", "start_ts", "created_ts"),
    "statistics_short_term": ("metadata_id", "start_ts", "sum"),
}

DATABASE_METADATA_SCHEMA = (
    "schema_version bigint, fields array<string>, sound_keys boolean,"
    " catalogue array<struct<id: bigint, statistic_id: string, unit_of_measurement: string>>"
)
STATISTICS_SCHEMA = (
    "grain string, id bigint, metadata_id bigint, statistic_id string, unit string,"
    " created_ts double, start_ts double, state double, sum double, mean double"
)

_CHANGES_SCHEMA = "grain TEXT, metadata_id INTEGER, start_ts REAL, action TEXT, created_ts REAL, state REAL, sum REAL"

_LIST_FIELDS_QUERY = """
    SELECT lower(t.name || '.' || c.name)
    FROM sqlite_master t JOIN pragma_table_info(t.name) c WHERE t.type = 'table' AND t.rootpage > 0
"""


def _qualify_columns(table: str, *columns: str) -> set[str]:
    return {f"{table}.{column}" for column in columns}


def _finite_number_sql(column: str, kind: str) -> str:
    """SQLite lets any column hold text; that is no number, and neither is infinity."""
    is_finite = f"typeof({column}) IN ('integer', 'real') AND {column} > -9e999 AND {column} < 9e999"
    return f"CASE WHEN {is_finite} THEN CAST({column} AS {kind}) END"


def list_fields(database: sqlite3.Connection) -> set[str]:
    """Make a connection to an upload safe to use, and return its fields as ``table.column``."""
    database.text_factory = lambda data: data.decode(errors="replace")
    database.execute("PRAGMA trusted_schema = OFF")
    return {field for (field,) in database.execute(_LIST_FIELDS_QUERY)}


def list_fields_if_intact(database: sqlite3.Connection) -> set[str] | None:
    """The :func:`listed_fields`, or ``None`` if a check of the whole file finds it damaged."""
    try:
        fields = list_fields(database)
        return (
            fields
            if database.execute("PRAGMA quick_check(1)").fetchone() == ("ok",)
            else None
        )
    except (sqlite3.DatabaseError, UnicodeDecodeError):
        return None


def _load_database(database: sqlite3.Connection, content: bytes) -> set[str] | None:
    if not content.startswith(SQLITE_SIGNATURE):
        return None
    # Bytes 18 and 19 ask for a write-ahead log, which a database in memory cannot have.
    database.deserialize(content[:18] + b"\1\1" + content[20:])
    return list_fields_if_intact(database)


def _build_select_list(table: str, names: Iterable[str], fields: set[str]) -> str:
    """The named numbers of a statistics table; one that the file lacks is null."""
    kinds = {name: "INTEGER" if name in INTEGER_FIELDS else "REAL" for name in names}
    return ", ".join(
        f"{_finite_number_sql(f's.{name}', kind) if f'{table}.{name}' in fields else 'NULL'} AS {name}"
        for name, kind in kinds.items()
    )


def _has_valid_keys(database: sqlite3.Connection, table: str, fields: set[str]) -> bool:
    """Whether every row has a sensor and a time, and no other row has the same."""
    keys = f"SELECT DISTINCT {_build_select_list(table, KEY_FIELDS, fields)} FROM {table} s"
    usable = f"SELECT count(*) FROM ({keys}) WHERE metadata_id IS NOT NULL AND start_ts IS NOT NULL"
    all_usable = f"SELECT count(*) = ({usable}) FROM {table}"
    return f"{table}.start_ts" in fields and database.execute(
        all_usable
    ).fetchone() == (1,)


def describe_database(database: sqlite3.Connection, fields: set[str] | None) -> dict:
    """The :data:`FACTS` about an open database with these fields; none about a damaged one."""
    if fields is None:
        return {}
    latest = None
    if fields >= _qualify_columns("schema_changes", "change_id", "schema_version"):
        version = _finite_number_sql("schema_version", "INTEGER")
        latest = database.execute(
            f"SELECT {version} FROM schema_changes ORDER BY change_id DESC"
        ).fetchone()
    return {
        "fields": sorted(fields),
        "schema_version": latest and latest[0],
        "sound_keys": all(
            _has_valid_keys(database, table, fields)
            for table in RECORDER_TABLES.values()
        ),
        "catalogue": database.execute(_build_catalogue_query(fields)).fetchall(),
    }


def _describe_file(file: dict) -> Iterator[Columns]:
    with closing(sqlite3.connect(":memory:")) as database:
        facts = describe_database(database, _load_database(database, file["content"]))
        yield single_row_block(**facts) if facts else single_row_block(fields=None)


def _build_catalogue_query(fields: set[str]) -> str:
    """One row per sensor, with its ``sensor`` id, ``statistic_id`` and ``unit``."""
    if "statistics_meta.id" not in fields:
        return "SELECT NULL AS sensor, NULL AS statistic_id, NULL AS unit WHERE false"
    name, unit = (
        f"CAST({column} AS TEXT)" if f"statistics_meta.{column}" in fields else "NULL"
        for column in ("statistic_id", "unit_of_measurement")
    )
    entries = f"SELECT {_finite_number_sql('id', 'INTEGER')} AS sensor, {name} AS statistic_id, {unit} AS unit"
    return f"SELECT * FROM ({entries} FROM statistics_meta) WHERE sensor IS NOT NULL GROUP BY sensor"


def fetch_blocks(
    database: sqlite3.Connection, query: str, operands: Sequence = ()
) -> Iterator[Columns]:
    """The result of a query, a bounded number of rows at a time."""
    cursor = database.execute(query, operands)
    while rows := cursor.fetchmany(ROWS_PER_BATCH):
        yield {
            name: column
            for (name, *_), column in zip(
                cursor.description, zip(*rows, strict=True), strict=True
            )
        }


def build_statistics_query(
    grain: str, fields: set[str], required: Iterable[str], where: str = "true"
) -> str | None:
    """The query for the :data:`STATISTICS_FIELDS` of some rows ``s`` of a table, if it has the required fields."""
    table = RECORDER_TABLES[grain]
    if not fields >= _qualify_columns(table, *required):
        return None
    rows = f"SELECT {_build_select_list(table, (*INTEGER_FIELDS, *REAL_FIELDS, 'mean'), fields)} FROM {table} s WHERE {where}"
    named = f"({rows}) r LEFT JOIN ({_build_catalogue_query(fields)}) ON sensor = metadata_id"
    return f"SELECT '{grain}' AS grain, r.*, statistic_id, unit FROM {named}"


def _read_file_statistics(
    file: dict, grains: Iterable[str], required: Iterable[str]
) -> Iterator[Columns]:
    with closing(sqlite3.connect(":memory:")) as database:
        fields = _load_database(database, file["content"]) or set()
        for grain in grains:
            if query := build_statistics_query(grain, fields, required):
                yield from fetch_blocks(database, query)


def _apply_changes(database: sqlite3.Connection, grain: str, fields: set[str]) -> None:
    """Apply the rows for one table from the temporary table of changes, which is indexed by key."""
    table = RECORDER_TABLES[grain]
    own = f"temp.changes c WHERE c.grain = '{grain}'"
    same_row = f"c.metadata_id = CAST({table}.metadata_id AS INTEGER) AND c.start_ts = {table}.start_ts"
    database.execute(
        f"UPDATE {table} SET sum = c.sum FROM {own} AND c.action = 'update' AND {same_row}"
    )
    values = {name: name for name in IMPORT_FIELDS[table]}
    if f"{table}.id" in fields:
        [last_id] = database.execute(
            f"SELECT max({_finite_number_sql('id', 'INTEGER')}) FROM {table}"
        ).fetchone()
        values["id"] = (
            f"{last_id or 0} + row_number() OVER (ORDER BY metadata_id, start_ts)"
        )
    new_rows = f"SELECT {', '.join(values.values())} FROM {own} AND action = 'insert'"
    database.execute(f"INSERT INTO {table} ({', '.join(values)}) {new_rows}")


def apply_to_database(
    database: sqlite3.Connection, changes: Iterable[pa.RecordBatch]
) -> str | None:
    """Change both statistics tables in one transaction. Returns an issue if the database refuses that."""
    fields = list_fields(database)
    names = [field.split()[0] for field in _CHANGES_SCHEMA.split(",")]
    database.execute(
        f"CREATE TEMP TABLE changes ({_CHANGES_SCHEMA}, PRIMARY KEY (grain, metadata_id, start_ts))"
    )
    try:
        with database:
            for batch in changes:
                rows = zip(*(batch[name].to_pylist() for name in names), strict=True)
                database.executemany(
                    f"INSERT INTO temp.changes VALUES ({', '.join('?' * len(names))})",
                    rows,
                )
            for grain in RECORDER_TABLES:
                _apply_changes(database, grain, fields)
    except sqlite3.DatabaseError as error:
        # A failing disk is not the file's fault, so the task is to be tried again.
        if error.sqlite_errorname.startswith(("SQLITE_FULL", "SQLITE_IOERR")):
            raise
        return "refused_changes"
    return None


def _update_database_file(file: pa.Table, changes: pa.Table) -> pa.Table:
    content = file["content"][0].as_py()
    with closing(sqlite3.connect(":memory:")) as database:
        _load_database(database, content)
        if not (
            issue := apply_to_database(database, changes.to_batches(ROWS_PER_BATCH))
        ):
            updated = database.serialize()
            content = updated[:18] + content[18:20] + updated[20:]
    described = file.select(["file_id", "site_id"]).append_column(
        "content", pa.array([content])
    )
    return described.append_column("issue", pa.array([issue], pa.string()))


def update_databases(files: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of each site's one file with its ``changes`` applied to both statistics tables, or to neither.

    A change has a ``grain``, a sensor and time, and the ``action`` to ``update`` the sum or to ``insert``
    the row with an unused id. A file whose own constraints refuse that is returned as it was, with an ``issue``.
    """
    together = (
        files.select("site_id", "file_id", "content")
        .groupBy("site_id")
        .cogroup(changes.groupBy("site_id"))
    )
    return together.applyInArrow(
        _update_database_file,
        "file_id bigint, site_id bigint, content binary, issue string",
    )


def describe_databases(files: DataFrame) -> DataFrame:
    """Per file, its latest ``schema_version``, ``fields``, ``sound_keys`` and ``catalogue``; null if unreadable."""
    return decode_files(
        files.select("file_id", "site_id", "content"),
        _describe_file,
        DATABASE_METADATA_SCHEMA,
    )


def check_schemas(described: DataFrame) -> DataFrame:
    """Per described file, the import's fields that are ``missing`` and whether the import suits it."""
    required = sorted(
        field
        for table, columns in IMPORT_FIELDS.items()
        for field in _qualify_columns(table, *columns)
    )
    return derive(
        described,
        missing=f"array_join(array_except(array({string_literals(required)}), fields), ',')",
    ).selectExpr(
        "file_id",
        "site_id",
        "schema_version",
        "missing",
        f"""CASE
            WHEN fields IS NULL THEN 'unreadable'
            WHEN missing != '' THEN 'missing_fields'
            WHEN schema_version IS DISTINCT FROM {TESTED_SCHEMA_VERSION} THEN 'untested_version'
            ELSE 'ok'
        END AS status""",
    )


def skipped_tables(described: DataFrame) -> DataFrame:
    """Per described file and ``grain``, the ``issue`` for which :func:`read_databases` passes it over."""
    needs = ", ".join(
        f"'{grain}', array({string_literals(sorted(_qualify_columns(table, *INTEGER_FIELDS, *REAL_FIELDS)))})"
        for grain, table in RECORDER_TABLES.items()
    )
    return (
        described.selectExpr(
            "*", f"stack({len(RECORDER_TABLES)}, {needs}) AS (grain, needed)"
        )
        .selectExpr(
            "site_id",
            "file_id",
            "grain",
            "if(fields IS NULL, 'unreadable', 'missing_fields') AS issue",
            "array_join(array_except(needed, fields), ',') AS detail",
        )
        .filter("detail IS DISTINCT FROM ''")
    )


def read_databases(
    files: DataFrame,
    grains: tuple[str, ...] = tuple(RECORDER_TABLES),
    required: tuple[str, ...] = (*INTEGER_FIELDS, *REAL_FIELDS),
) -> DataFrame:
    """The statistics in all files as one table, each row with its sensor's name and unit in that file.

    A table that lacks a ``required`` field is passed over. Other fields that it lacks are null.
    """
    contents = files.select("file_id", "site_id", "content")
    rows = decode_files(
        contents,
        lambda file: _read_file_statistics(file, grains, required),
        STATISTICS_SCHEMA,
    )
    return rows.select(
        "file_id",
        "grain",
        "id",
        "site_id",
        "metadata_id",
        "statistic_id",
        "unit",
        *REAL_FIELDS,
        "mean",
    )
