"""Parse files of unknown layout into grids of text cells, trying every plausible set of read options.

A grid has its file's ``layout`` and ``file_id``, the detected ``container`` format, and the read options
(``accesses``) that produce it: a separator, a sheet, a JSON path, or a nested archive with a separator.
Each of its ``rows`` has a ``row_no``, its ``cells``, and ``stored`` flags marking a workbook's numeric cells.

A workbook or archive may decompress to far more than fits in a task's memory. Its grids are then split
into small chunks, each with ``is_whole`` set to false and its row offset in ``rows_before``.
"""

import io
import json
import zipfile
from collections.abc import Iterable, Iterator
from itertools import batched, chain

from pyspark.sql import DataFrame

from meterspark.functions.text import (
    map_values_to_expressions,
    split_csv_fields,
    split_lines,
    literal,
    string_literals,
)
from meterspark.operators.relational import derive, derive_with_pushdown_barrier, union
from meterspark.sources.archives import iter_text_chunks
from meterspark.sources.decoding import (
    CORRUPT_ZIP_ERRORS,
    Columns,
    decode_files,
    single_row_block,
    repartition_for_decoding,
    decode_all_or_nothing,
)
from meterspark.sources.uploads import Uploads
from meterspark.sources.workbooks import (
    CORRUPT_WORKBOOK_ERRORS,
    NumberedRows,
    Row,
    cell_text,
    open_workbook,
)

SEPARATORS = (",", ";", "\t", "|")

# Sentinel access for the first sheet, regardless of its name, and for the top level of an archive.
DIRECT_ACCESS = ""

# Files larger than WHOLE_BYTES when uncompressed are split into chunks of STRETCH_ROWS rows.
WHOLE_BYTES, STRETCH_ROWS = 2 << 20, 128

_GRIDS_AT_ONCE, _STRETCHES_AT_ONCE = 4, 40
_ROWS_TYPE = "array<struct<row_no: int, cells: array<string>, stored: array<boolean>>>"
_GRID_SCHEMA = (
    f"container string, accesses array<string>, rows {_ROWS_TYPE}, rows_before bigint"
)

# The container format, the read options (accesses), and the rows they produce.
Grid = tuple[str, list[str], NumberedRows]


def _to_row_struct(row_no: int, row: Row) -> tuple[int, list[str | None], list[bool]]:
    values = [row.get(column) for column in range(max(row, default=0) + 1)]
    return (
        row_no,
        list(map(cell_text, values)),
        [isinstance(value, float) for value in values],
    )


def _grids_to_blocks(
    grids: Iterable[Grid], stretch_rows: int | None = None
) -> Iterator[Columns]:
    for container, accesses, rows in grids:
        row_structs = (_to_row_struct(*row) for row in rows)
        row_offset = 0
        for chunk in map(
            list, batched(row_structs, stretch_rows) if stretch_rows else [row_structs]
        ):
            yield single_row_block(
                container=container,
                accesses=accesses,
                rows=chunk,
                rows_before=row_offset,
            )
            row_offset += len(chunk)


def _number_rows(header: list[str], rows: Iterable[list]) -> NumberedRows:
    return (
        (row_no, dict(enumerate(row)))
        for row_no, row in enumerate(chain([header], rows), start=1)
    )


def _find_record_arrays(node: object, path: tuple[str, ...] = ()) -> Iterator[Grid]:
    if isinstance(node, dict):
        for key, child in node.items():
            yield from _find_record_arrays(child, (*path, key))
    elif isinstance(node, list) and (
        records := [item for item in node if isinstance(item, dict)]
    ):
        field_names = sorted({name for record in records for name in record})
        yield "json", [json.dumps(path)], _number_rows(
            field_names, [list(map(record.get, field_names)) for record in records]
        )


def _read_json_grids(file: dict) -> list[Columns]:
    try:
        return list(
            _grids_to_blocks(
                _find_record_arrays(json.loads(file["content"].removeprefix("\ufeff")))
            )
        )
    except (ValueError, RecursionError):
        return []


def _list_nested_archives(archive: zipfile.ZipFile) -> list[str]:
    return [name for name in archive.namelist() if name.lower().endswith(".zip")]


def _read_member_rows(
    archive: zipfile.ZipFile, members: Iterable[str], separator: str
) -> Iterator[list[str]]:
    for name in members:
        for chunk in iter_text_chunks(archive.open(name)):
            yield from (
                [name, *line.split(separator)] for line in chunk.splitlines() if line
            )


def _read_archive_grids(
    archive: zipfile.ZipFile, nested_name: str = DIRECT_ACCESS
) -> Iterator[Grid]:
    """Yield one grid per separator, with all fields of the members that contain it. Columns are named by position."""
    nested_archives = (
        _list_nested_archives(archive) if nested_name == DIRECT_ACCESS else []
    )
    for name in nested_archives:
        yield from _read_archive_grids(zipfile.ZipFile(archive.open(name)), name)
    text_members = [
        name
        for name in dict.fromkeys(archive.namelist())
        if name not in nested_archives
    ]
    for separator in SEPARATORS:
        members = [
            name
            for name in text_members
            if any(separator in chunk for chunk in iter_text_chunks(archive.open(name)))
        ]
        if num_columns := max(
            map(len, _read_member_rows(archive, members, separator)), default=0
        ):
            header = [
                "member",
                "time",
                "value",
                *(f"value_{index}" for index in range(2, num_columns - 1)),
            ]
            yield "archive", [separator + nested_name], _number_rows(
                header, _read_member_rows(archive, members, separator)
            )


def _read_workbook_grids(content: bytes) -> Iterator[Grid]:
    sheets, _ = open_workbook(content)
    for sheet_index, (name, rows) in enumerate(sheets.items()):
        yield "workbook", [name] if sheet_index else [DIRECT_ACCESS, name], rows


def read_binary_grids(
    content: bytes, stretch_rows: int | None = None
) -> Iterable[Columns]:
    """Return the grids of a workbook or archive, whole or in chunks, or nothing if any part of it is corrupt."""
    try:
        return decode_all_or_nothing(
            lambda: _grids_to_blocks(_read_workbook_grids(content), stretch_rows)
        )
    except CORRUPT_WORKBOOK_ERRORS:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            return decode_all_or_nothing(
                lambda: _grids_to_blocks(_read_archive_grids(archive), stretch_rows)
            )
        except CORRUPT_ZIP_ERRORS:
            return []


def _get_uncompressed_size(content: bytes) -> int:
    """Sum the sizes declared in the ZIP central directories; ``zipfile`` never extracts more than these."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        nested_archives = (
            zipfile.ZipFile(archive.open(name))
            for name in _list_nested_archives(archive)
        )
        return sum(
            info.file_size
            for zip_file in chain([archive], nested_archives)
            for info in zip_file.infolist()
        )
    except CORRUPT_ZIP_ERRORS:
        return len(content)


def _read_csv_grids(files: DataFrame) -> DataFrame:
    separators_expr = f"filter(array({string_literals(SEPARATORS)}), separator -> contains(content, separator))"
    candidates = files.selectExpr("*", f"explode({separators_expr}) AS access")
    cells_expr = map_values_to_expressions(
        "access",
        {separator: split_csv_fields("line", separator) for separator in SEPARATORS},
    )
    row_expr = f"if(line = '', NULL, struct(i + 1 AS row_no, {cells_expr} AS cells, CAST(NULL AS array<boolean>) AS stored))"
    parsed = derive_with_pushdown_barrier(
        candidates,
        rows=f"array_compact(transform({split_lines('content')}, (line, i) -> {row_expr}))",
    )
    return parsed.selectExpr(
        "layout", "file_id", "'csv' AS container", "array(access) AS accesses", "rows"
    )


def read_grids(
    uploads: Uploads, whole_bytes: int = WHOLE_BYTES, stretch_rows: int = STRETCH_ROWS
) -> DataFrame:
    """Return one row per grid of each upload, or per chunk if it is large. The two sizes do not affect layout proposals."""

    def decode_small_file(file: dict) -> Iterable[Columns]:
        return (
            read_binary_grids(file["content"])
            if _get_uncompressed_size(file["content"]) <= whole_bytes
            else ()
        )

    def decode_large_file(file: dict) -> Iterable[Columns]:
        return (
            read_binary_grids(file["content"], stretch_rows)
            if _get_uncompressed_size(file["content"]) > whole_bytes
            else ()
        )

    text_files, binary_files = (
        uploads[store].select("layout", "file_id", "content")
        for store in ("text", "binary")
    )
    looks_like_json = "content RLIKE " + literal(r"^\ufeff?\s*[{\[]")
    whole_grids = [
        _read_csv_grids(
            repartition_for_decoding(text_files.filter(f"NOT {looks_like_json}"))
        ),
        decode_files(
            text_files.filter(looks_like_json), _read_json_grids, _GRID_SCHEMA
        ),
        decode_files(binary_files, decode_small_file, _GRID_SCHEMA, _GRIDS_AT_ONCE),
    ]
    chunked_grids = decode_files(
        binary_files, decode_large_file, _GRID_SCHEMA, _STRETCHES_AT_ONCE
    )
    return union(
        [
            derive(union(whole_grids), is_whole="true"),
            derive(chunked_grids, is_whole="false"),
        ]
    )
