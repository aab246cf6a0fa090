"""Test that workbooks and archives are decoded in bounded memory, with all-or-nothing results per file."""

import io
import zipfile
from dataclasses import replace

from meterspark.operators import inference
from meterspark.presets import THERMOSTAT_ZIP, WATER_XLSX
from meterspark.sources.archives import archive_records
from meterspark.sources.grids import STRETCH_ROWS, read_binary_grids, read_grids
from meterspark.sources.workbooks import workbook_records
from tests.support.files import SPREADSHEET_NS, make_archive, make_workbook
from tests.support.memory import run_with_peak_memory
from tests.support.tables import make_df, read_stored_rows, collect_sorted

GAS_MEMBER = "gas_quantity_5yrhours.csv"


def make_large_workbook(
    row_count: int, closing_xml: str = "</sheetData></worksheet>"
) -> bytes:
    """Build a synthetic workbook in which each row references a distinct shared string."""
    with zipfile.ZipFile(io.BytesIO(make_workbook({"first": [["x"]]}))) as template:
        members = {name: template.read(name) for name in template.namelist()}
    shared_strings = "".join(
        f"<si><t>{text}</t></si>"
        for text in (*WATER_XLSX.columns, *map("day {}".format, range(row_count)))
    )
    rows = "".join(
        f'<row><c t="s"><v>{n + 2}</v></c><c><v>{n}</v></c></row>'
        for n in range(row_count)
    )
    header = '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
    members["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
    )
    members["xl/worksheets/sheet1.xml"] = (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{header}{rows}{closing_xml}'
    )
    return make_archive(members)


def make_nested_archive(text: bytes) -> bytes:
    """Build an inner archive with an uncompressed member, so the archive compresses as well as the raw text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(GAS_MEMBER, text)
    return buffer.getvalue()


def tally(decode, content: bytes, layout) -> tuple:
    """Decode a file and return its status, data row count and last data row."""
    status, row_count, last_row = None, 0, None
    for batch in decode(content, layout):
        if "status" in batch:
            [status] = batch["status"]
        elif batch["position"]:
            row_count = row_count + len(batch["position"])
            last_row = tuple(column[-1] for column in batch.values())
    return status, row_count, last_row


def test_decodes_million_row_sheet_in_bounded_memory():
    layout = replace(WATER_XLSX, skip_bottom=2)
    result, peak_mb = run_with_peak_memory(
        tally, workbook_records, make_large_workbook(1_000_002), layout
    )
    assert result == (
        "ok",
        1_000_000,
        (1_000_001, ("day 999999", "999999"), (None, 999_999)),
    )
    assert peak_mb < 48


def test_decodes_highly_compressed_member_in_bounded_memory():
    line = "1700000000," + " " * 85 + "1.5"
    content = make_archive(
        {"usage.zip": make_nested_archive(f"{line}\r\n\n".encode() * 1_500_000)}
    )
    result, peak_mb = run_with_peak_memory(
        tally, archive_records, content, THERMOSTAT_ZIP
    )
    assert len(content) < 1 << 20 and result == (
        "ok",
        1_500_000,
        (2_999_999, GAS_MEMBER, line),
    )
    assert peak_mb < 48


def test_corruption_at_end_of_large_file_yields_no_rows():
    assert tally(workbook_records, make_large_workbook(50_000, "<row"), WATER_XLSX) == (
        "unreadable",
        0,
        None,
    )
    valid_archive = make_nested_archive(b"1,2\n" * 400_000 + b"8,9\n")
    for inner in (
        valid_archive.replace(b"8,9", b"8,0"),
        make_nested_archive(b"1,2\n" + b"0" * 2_000_000),
    ):
        assert tally(
            archive_records, make_archive({"usage.zip": inner}), THERMOSTAT_ZIP
        ) == ("wrong_structure", 0, None)


def count_grid_rows(content: bytes) -> int:
    return sum(
        len(rows)
        for batch in read_binary_grids(content, STRETCH_ROWS)
        for rows in batch["rows"]
    )


def test_reads_files_with_unknown_layout_in_bounded_memory():
    archive = make_archive(
        {"usage.zip": make_nested_archive(b"1700000000,1.5\n" * 400_000)}
    )
    for content, expected_count in (
        (make_large_workbook(150_000), 150_001),
        (archive, 400_001),
    ):
        actual_count, peak_mb = run_with_peak_memory(count_grid_rows, content)
        assert actual_count == expected_count and peak_mb < 32


def test_chunking_grids_preserves_votes_and_layout_proposals(
    spark, odd_fleet, monkeypatch
):
    materialized = {}
    materialize = inference.materialize

    def spy_materialize(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(inference, "materialize", spy_materialize)
    # The header and footer span chunk boundaries, and "Gas" appears less than once per chunk on average.
    daily_rows = [
        [f"2024-01-{day}", "Water" if day % 5 else "Gas", day % 7 + 0.5]
        for day in range(1, 29)
    ]
    sheet = [
        *[["Report"]] * 3,
        ["Made", "up"],
        ["Date", "Meter", "Used"],
        *daily_rows,
        *[["Thank you"]] * 5,
    ]
    files = [
        tuple(file.values()) for file in read_stored_rows(odd_fleet, "binary_exports")
    ]
    files.append((999, 1, "newcomer", "a.xlsx", make_workbook({"first": sheet})))
    uploads = {
        "text": make_df(spark, "text_exports", []),
        "binary": make_df(spark, "binary_exports", files),
    }

    def run_inference(**chunk_options):
        proposals = inference.infer_layout_descriptions(
            read_grids(uploads, **chunk_options)
        )
        assert materialized["grid-stretches"].isEmpty() != bool(chunk_options)
        return collect_sorted(proposals), sorted(
            map(repr, materialized["grid-counts"].collect())
        )

    proposals, votes = run_inference(whole_bytes=0, stretch_rows=3)
    assert (proposals, votes) == run_inference()
    assert [row[6:8] for row in proposals if row[0] == "newcomer"] == [(4, 5)]
