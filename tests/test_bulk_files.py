"""Test that split reads match whole-file reads, and that bulk file I/O works on any file system Spark supports."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from meterspark.cli import main
from meterspark.operators.relational import create_small_df
from meterspark.sources.named_files import write_named_files
from meterspark.sources.records import read_records
from meterspark.sources.series_files import write_series
from meterspark.sources.targets import Target
from tests.support.files import make_recorder_file
from tests.support.tables import collect_sorted

HEADER = 'Day;"Clock";Reading;Register'
ROWS = "".join(
    f"{n % 33}.1.2024;{n % 24}:00;{n},5;wäter\r\n" + "\n" * (n % 7 == 0)
    for n in range(30)
)
# Synthetic exports, most of them deliberate edge cases.
EDGE_CASE_FILES = [
    f"\ufeffTitle\n\n{HEADER}\n{ROWS}Total\nEnd",
    f"{'long title ' * 40}\nsecond\n{chr(10) * 300}{HEADER}\r\n{ROWS}Total\n{chr(10) * 300}End\r\n{chr(10) * 300}",
    f"\n\nRegister;Reading;Clock;Day\n\"po;wer\";1;0:00;1.1.2024;{'x' * 500}\na\rb;2\n1\n2\n3\r",
    f"\ufeff{HEADER}\n1.1.2024;0:00\nonly\n",
    f"one\ntwo\n{HEADER}\n",
    "\n",
]


@pytest.fixture
def remote(spark, tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path`` that can only be opened through the Hadoop FileSystem API."""
    mount_table_id = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.t{mount_table_id}.link./share", tmp_path.as_uri()
    )
    return f"viewfs://t{mount_table_id}/share"


def series_files(folder: Path) -> dict[str, str]:
    files = (
        file
        for file in folder.glob("data/series_files/*/**/*")
        if file.is_file() and file.suffix != ".crc"
    )
    return {
        "/".join(file.relative_to(folder).parts[3:]): file.read_text() for file in files
    }


def test_long_series_chunks_are_committed_in_order(spark, tmp_path, remote):
    series_exprs = (
        "1L AS site_id",
        "'gas' AS channel",
        "'high' AS resolution",
        "id * 60 AS ts",
        "id + 0.5D AS value",
    )
    series_df = spark.range(50_000).selectExpr(*series_exprs).repartition(4)
    write_series(
        Target(spark, remote).draft(), series_df, [], "true", chunk_rows=12_000
    )
    assert list(series_files(tmp_path).values()) == [
        "".join(f"{n * 60},{n}.5\n" for n in range(50_000))
    ]


@pytest.mark.parametrize("count", [6, 0])
def test_binary_files_are_committed_byte_for_byte(spark, tmp_path, remote, count):
    contents = dict(
        enumerate(
            [
                make_recorder_file(),
                bytes(range(256)),
                b"\0",
                b"\xc3\r\n",
                b"\n\x80",
                b"\xff\0",
            ][:count]
        )
    )
    files_df = create_small_df(
        spark, contents.items(), "number bigint, content binary"
    ).selectExpr("*", "0L AS chunk")
    written_df = write_named_files(
        files_df,
        ["number"],
        remote,
        "{number}.db".format_map,
        lambda rows: rows["content"],
    )
    assert written_df.count() == count
    assert {
        int(file.stem): file.read_bytes() for file in tmp_path.glob("*.db")
    } == contents


def test_rejects_missing_files_and_invalid_extensions(spark, tmp_path, target):
    with pytest.raises(FileNotFoundError, match="No file matches"):
        main(["prepare_bulk_files", "--files", f"{tmp_path}/*.csv", "--target", target])
    (tmp_path / "delivery.txt").write_text("Site")
    with pytest.raises(ValueError, match="delivery.txt does not end in .csv"):
        main(["prepare_bulk_files", "--files", f"{tmp_path}/*.*", "--target", target])
