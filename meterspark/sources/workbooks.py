"""Parse spreadsheet exports into records.

Office Open XML workbooks are streamed row by row with the standard library, so memory use does not
grow with sheet size. The legacy binary format requires ``xlrd`` on the executors; without it,
such files are reported as unreadable.
"""

import io
import json
import math
import posixpath
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import lru_cache, reduce
from itertools import batched
from typing import BinaryIO
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from meterspark.layouts import Layout
from meterspark.sources.decoding import (
    CORRUPT_ZIP_ERRORS,
    ROWS_PER_BATCH,
    Columns,
    decode_files,
    single_row_block,
    decode_all_or_nothing,
)

# Maps a 0-based column index to a cell value. Empty cells and rows are omitted, and row numbers are 1-based.
Row = dict[int, str | float]
NumberedRows = Iterator[tuple[int, Row]]

_STRINGS_PER_PAGE, _OPEN_PAGES = 1024, 64
_XLS_SIGNATURE = b"\xd0\xcf\x11\xe0"
_EXCEL_EPOCH = datetime(1899, 12, 30)
_EPOCH_1904_OFFSET_DAYS = 1462


class UnreadableWorkbookError(Exception):
    """Raised when the content cannot be opened as a workbook."""


CORRUPT_WORKBOOK_ERRORS = (
    *CORRUPT_ZIP_ERRORS,
    ElementTree.ParseError,
    LookupError,
    ImportError,
    UnreadableWorkbookError,
)


def _iter_child_elements(
    xml_file: BinaryIO, parent_name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield each child of the named element with its namespace. Fully parsed children are released to save memory."""
    events = ElementTree.iterparse(xml_file, ("start",))
    parent = next(
        (
            element
            for _, element in events
            if element.tag.rpartition("}")[2] == parent_name
        ),
        None,
    )
    if parent is not None:
        namespace = parent.tag.removesuffix(parent_name)
        for _ in events:
            if len(parent) > 1:
                yield from ((child, namespace) for child in parent[:-1])
                del parent[:-1]
        yield from ((child, namespace) for child in parent)


def _extract_text(element: ElementTree.Element, namespace: str) -> str:
    return "".join(
        run.findtext(f"{namespace}t", "")
        for run in (element, *element.findall(f"{namespace}r"))
    )


class _SharedStrings:
    """The shared string table that cells reference by index, stored as compressed pages behind an LRU cache."""

    def __init__(self, strings: Iterable[str]):
        pages = [
            zlib.compress(json.dumps(page).encode(), 1)
            for page in batched(strings, _STRINGS_PER_PAGE)
        ]
        self._page = lru_cache(_OPEN_PAGES)(
            lambda number: json.loads(zlib.decompress(pages[number]))
        )

    def __getitem__(self, number: int) -> str:
        return self._page(number // _STRINGS_PER_PAGE)[number % _STRINGS_PER_PAGE]


def _parse_cell_value(
    cell: ElementTree.Element,
    namespace: str,
    shared_strings: _SharedStrings,
    offset_days: int,
) -> str | float:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v", "")
    if cell_type == "inlineStr":
        return "".join(_extract_text(child, namespace) for child in cell)
    if not raw_value:
        return ""
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "true" if raw_value == "1" else "false"
    if cell_type == "d":
        return (
            datetime.fromisoformat(raw_value).replace(tzinfo=None) - _EXCEL_EPOCH
        ) / timedelta(days=1) - offset_days
    return (
        float(raw_value)
        if cell_type == "n" and math.isfinite(float(raw_value))
        else raw_value
    )


def _read_sheet_rows(
    archive: zipfile.ZipFile,
    sheet_path: str,
    shared_strings: _SharedStrings,
    offset_days: int,
) -> NumberedRows:
    row_no = 0
    for row, namespace in _iter_child_elements(archive.open(sheet_path), "sheetData"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        cells = {}
        for cell in row:
            column_letters = cell.get("r", "").rstrip("0123456789")
            column_no = (
                reduce(
                    lambda number, letter: number * 26 + ord(letter) - 64,
                    column_letters,
                    0,
                )
                or column_no + 1
            )
            if (
                value := _parse_cell_value(cell, namespace, shared_strings, offset_days)
            ) != "":
                cells[column_no - 1] = value
        if cells:
            yield row_no, cells


def _read_open_xml(
    content: bytes, wanted: str | int | None
) -> tuple[dict[str, NumberedRows], int]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    paths_by_id = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target", "")))[
            1:
        ]
        for rel in relationships
    }
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    string_entries = (
        _iter_child_elements(archive.open("xl/sharedStrings.xml"), "sst")
        if has_shared_strings
        else ()
    )
    shared_strings = _SharedStrings(_extract_text(*entry) for entry in string_entries)
    uses_1904_epoch = any(
        item.get("date1904") in ("1", "true")
        for item in workbook.iterfind("{*}workbookPr")
    )
    offset_days = _EPOCH_1904_OFFSET_DAYS * uses_1904_epoch
    sheets = {}
    for index, sheet in enumerate(workbook.iterfind("{*}sheets/{*}sheet")):
        if wanted in (None, index, sheet.get("name")):
            [rel_id] = (value for key, value in sheet.items() if key.endswith("}id"))
            sheets[sheet.get("name", "")] = _read_sheet_rows(
                archive, paths_by_id[rel_id], shared_strings, offset_days
            )
    return sheets, offset_days


def _read_xls(
    content: bytes, wanted: str | int | None
) -> tuple[dict[str, NumberedRows], int]:
    import xlrd

    try:
        workbook = xlrd.open_workbook(file_contents=content)
    except Exception as error:
        raise UnreadableWorkbookError from error

    def iter_rows(sheet) -> NumberedRows:
        for row_index in range(sheet.nrows):
            if cells := {
                column: value
                for column, value in enumerate(sheet.row_values(row_index))
                if value != ""
            }:
                yield row_index + 1, cells

    selected_sheets = (
        sheet
        for index, sheet in enumerate(workbook.sheets())
        if wanted in (None, index, sheet.name)
    )
    return {
        sheet.name: iter_rows(sheet) for sheet in selected_sheets
    }, _EPOCH_1904_OFFSET_DAYS * workbook.datemode


def open_workbook(
    content: bytes, wanted: str | int | None = None
) -> tuple[dict[str, NumberedRows], int]:
    """Return row iterators by sheet name, and the offset in days to add to the workbook's dates.

    ``wanted`` selects a sheet by name or index; by default all sheets are returned. Rows are decoded
    lazily, so iterating over them may also raise one of :data:`CORRUPT_WORKBOOK_ERRORS`.
    """
    return (_read_xls if content.startswith(_XLS_SIGNATURE) else _read_open_xml)(
        content, wanted
    )


def cell_text(value: str | float | None) -> str | None:
    """Format a cell value as text, dropping the trailing ``.0`` from whole numbers."""
    return (
        value
        if value is None or isinstance(value, str)
        else str(value).removesuffix(".0")
    )


def _rows_to_block(
    rows: Sequence[tuple[int, Row]],
    column_indices: Sequence[int | None],
    offset_days: int,
) -> Columns:
    columns = [[row.get(index) for _, row in rows] for index in column_indices]
    serial_dates, *other_columns = (
        [None if isinstance(value, str) else value for value in column]
        for column in columns
    )
    adjusted_dates = [
        None if serial is None else serial + offset_days for serial in serial_dates
    ]
    cells = zip(*(map(cell_text, column) for column in columns), strict=True)
    numbers = zip(adjusted_dates, *other_columns, strict=True)
    return {
        "position": [row_no for row_no, _ in rows],
        "cells": list(cells),
        "numbers": list(numbers),
    }


def _read_sheet_records(content: bytes, layout: Layout) -> Iterator[Columns]:
    """Yield blocks of data rows, then the file-level status row. Rows are buffered so the footer can be skipped."""
    sheets, offset_days = open_workbook(content, layout.sheet)
    header: dict[str | None, int] = {}

    def iter_data_rows() -> NumberedRows:
        buffer: deque[tuple[int, Row]] = deque()
        for row_no, row in next(iter(sheets.values()), ()):
            if row_no == layout.skip_top + 1:
                header.update(
                    (cell_text(name), column)
                    for column, name in sorted(row.items(), reverse=True)
                )
            elif row_no > layout.skip_top:
                buffer.append((row_no, row))
                if len(buffer) > layout.skip_bottom:
                    yield buffer.popleft()

    for rows in batched(iter_data_rows(), ROWS_PER_BATCH):
        if header.keys() >= set(layout.time_columns):
            yield _rows_to_block(
                rows, list(map(header.get, layout.columns)), offset_days
            )
    status = "ok" if header.keys() >= set(layout.time_columns) else "wrong_structure"
    yield single_row_block(
        position=0,
        status=status,
        columns=[name for name in layout.columns if name in header],
    )


def workbook_records(content: bytes, layout: Layout) -> Iterable[Columns]:
    """Return the rows of the layout's sheet and a file-level status row. A corrupt workbook gives only the status row."""
    try:
        return decode_all_or_nothing(lambda: _read_sheet_records(content, layout))
    except CORRUPT_WORKBOOK_ERRORS:
        return [
            single_row_block(position=0, status="unreadable" if content else "empty")
        ]


def read_workbooks(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse workbooks into records, with the row number in ``position`` and numeric cell values in ``numbers``."""
    layouts_by_name = {layout.name: replace(layout, step=None) for layout in layouts}
    return decode_files(
        files,
        lambda file: workbook_records(file["content"], layouts_by_name[file["layout"]]),
        "position bigint, status string, columns array<string>, cells array<string>, numbers array<double>",
    )
