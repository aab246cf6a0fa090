"""Read records from ZIP archives of delimited files, where each line has a timestamp followed by values.

Members and nested archives are decompressed in chunks, so memory use does not grow with their uncompressed size.
"""

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import chain
from typing import BinaryIO

from pyspark.sql import DataFrame

from meterspark.functions.text import map_values_to_expressions, literal
from meterspark.layouts import Layout
from meterspark.sources.decoding import (
    CORRUPT_ZIP_ERRORS,
    Columns,
    decode_files,
    single_row_block,
    decode_all_or_nothing,
)

CHUNK_CHARS = 128 << 10
# A member with a longer line is not a valid readings file.
MAX_LINE_LENGTH = 1 << 20


def _field_expr(column: str, separator: str) -> str:
    """Return the SQL expression for a field. Names are positional: ``time``, ``value``, ``value_2`` and so on."""
    if column == "member":
        return column
    field_number = {"time": 1, "value": 2}.get(column) or int(
        column.removeprefix("value_")
    ) + 1
    return f"split_part(line, {literal(separator)}, {field_number})"


def _matches_member_filters(member_name: str, layout: Layout) -> bool:
    return any(
        all(
            bool(re.search(row_filter.pattern, member_name)) == row_filter.include
            for row_filter in channel.filters
            if row_filter.column == "member"
        )
        for channel in layout.channels
    )


def iter_text_chunks(member: BinaryIO) -> Iterator[str]:
    """Yield a member's text in size-bounded chunks that end on line boundaries."""
    reader = io.TextIOWrapper(member, "utf-8-sig", "replace", newline="\n")
    while chunk := reader.read(CHUNK_CHARS):
        rest_of_line = reader.readline(MAX_LINE_LENGTH)
        if len(rest_of_line) == MAX_LINE_LENGTH:
            raise ValueError("The line does not end")
        yield (chunk + rest_of_line).removesuffix("\n")


def _rows_to_block(rows: list[tuple[int, str, str]]) -> Columns:
    return {
        name: [row[index] for row in rows]
        for index, name in enumerate(("position", "member", "line"))
    }


def _read_member_lines(archive: zipfile.ZipFile, layout: Layout) -> Iterator[Columns]:
    """Yield blocks of non-empty lines from members matching any channel's filters, batching small members together."""
    if layout.inner_archive:
        archive = zipfile.ZipFile(archive.open(layout.inner_archive))
    rows, buffered_chars, line_offset = [], 0, 0
    for member in archive.infolist():
        for chunk in (
            iter_text_chunks(archive.open(member))
            if _matches_member_filters(member.filename, layout)
            else ()
        ):
            lines = [line.removesuffix("\r") for line in chunk.split("\n")]
            rows += [
                (position, member.filename, line)
                for position, line in enumerate(lines, line_offset + 1)
                if line
            ]
            buffered_chars, line_offset = buffered_chars + len(
                chunk
            ), line_offset + len(lines)
            if buffered_chars >= CHUNK_CHARS:
                yield _rows_to_block(rows)
                rows, buffered_chars = [], 0
    yield _rows_to_block(rows)


def archive_records(content: bytes, layout: Layout) -> Iterable[Columns]:
    """Return the archive's status row followed by its lines, or only the status row if any part fails to decode."""
    error_status = "unreadable" if content else "empty"
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        error_status = "wrong_structure"
        blocks = decode_all_or_nothing(lambda: _read_member_lines(archive, layout))
    except (*CORRUPT_ZIP_ERRORS, KeyError):
        return [single_row_block(position=0, status=error_status)]
    return chain(
        [single_row_block(position=0, status="ok", columns=layout.columns)], blocks
    )


def read_archives(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse archives into records, where ``position`` is the running line number across an archive's members."""
    layouts_by_name = {layout.name: replace(layout, step=None) for layout in layouts}
    records = decode_files(
        files,
        lambda file: archive_records(file["content"], layouts_by_name[file["layout"]]),
        "position bigint, status string, columns array<string>, member string, line string",
    )
    cell_exprs = {
        layout.name: f"array({', '.join(_field_expr(name, layout.separator) for name in layout.columns)})"
        for layout in layouts
    }
    return records.selectExpr(
        "*", f"{map_values_to_expressions('layout', cell_exprs)} AS cells"
    ).drop("member", "line")
