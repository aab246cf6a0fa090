"""Build workbooks, archives and database files in memory. All content is synthetic test data."""

import io
import sqlite3
import zipfile
from collections.abc import Mapping, Sequence
from contextlib import closing
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_archive(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    inline: bool = False,
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX workbook from a mapping of sheet names to rows, omitting empty rows and ``None`` cells."""
    shared_strings: list[str] = []

    def render_cell(row_no: int, column: int, value: str | float) -> str:
        cell_ref = f"{'A' * (column // 26)}{chr(65 + column % 26)}{row_no}"
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        if inline:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    members, sheet_entries, relationships = {}, [], []
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        body = "".join(
            f'<row r="{row_no}">{"".join(render_cell(row_no, *item) for item in enumerate(row) if item[1] is not None)}</row>'
            for row_no, row in enumerate(rows, start=1)
            if row
        )
        members[f"xl/{part}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
        sheet_entries.append(
            f'<sheet name="{name}" sheetId="{index + 1}" r:id="link{index}"/>'
        )
        relationships.append(
            f'<Relationship Id="link{index}" Target="{"/xl/" * inline}{part}"/>'
        )
    header = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{from_1904:d}"/>'
    members["xl/workbook.xml"] = (
        f"{header}<sheets>{''.join(sheet_entries)}</sheets></workbook>"
    )
    members["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )
    if shared_strings:
        members["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
        )
    return make_archive(members)


def database(script: str) -> bytes:
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(script)
        return connection.serialize()


def make_recorder_file(extra_sql: str = "") -> bytes:
    return database(f"""
        CREATE TABLE schema_changes (change_id INTEGER PRIMARY KEY, schema_version);
        CREATE TABLE statistics_meta (id INTEGER PRIMARY KEY, statistic_id, unit_of_measurement);
        CREATE TABLE statistics (id INTEGER PRIMARY KEY, metadata_id, start_ts, created_ts, state, sum, note);
        CREATE TABLE statistics_short_term (metadata_id, start_ts, sum);
        INSERT INTO schema_changes VALUES (1, 43);
        INSERT INTO statistics_meta VALUES (60, 'sensor.gas', 'L'), (61, 'sensor.gas', 'm³'), (62, 'sensor.gas', 'm³');
        INSERT INTO statistics VALUES (7, 61, 10800, 1, 53, 3, 'kept'), (9, 62, 10800, 1, 53, 3, NULL);
        INSERT INTO statistics_short_term VALUES (61, 10800, 3), (61, 11100, 4);
        {extra_sql}
    """)
