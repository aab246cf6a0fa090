"""Series files round-trip exactly, including when they are written in chunks."""

import os
from pathlib import Path
from pyspark.sql import DataFrameReader

from meterspark.plans.recorder.snapshots import export_sensor_history
from meterspark.session import settings
from meterspark.sources.series_files import (
    parse_series_files,
    read_back_series,
    write_series,
)
from meterspark.sources.targets import Target
from meterspark.sources.uploads import read_upload_files
from tests.support.tables import collect_sorted


def read_numeric_rows(path):
    text = Path(path.removeprefix("file:")).read_text()
    assert "e" not in text.lower()
    return [
        tuple(float(field) if field else None for field in line.split(","))
        for line in text.splitlines()
    ]


def test_long_series_is_written_in_chunks_and_read_in_splits(spark, target):
    series_df = spark.range(5000).selectExpr(
        "1L AS site_id",
        "'gas' AS channel",
        "'high' AS resolution",
        "id div 2 * 600 AS ts",
        "id / 8 AS value",
        "id",
    )
    draft = Target(spark, target).draft()
    write_series(draft, series_df.repartition(4), ["id"], "true", chunk_rows=400)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        [row] = read_back_series(draft.commit()).collect()
    assert read_numeric_rows(row.path) == [(n // 2 * 600, n / 8) for n in range(5000)]
    assert row[4:] == (5000, 0, 0, 2499 * 600, 4999 / 8, sum(range(5000)) / 8)


def test_exported_history_round_trips(spark, odd_fleet, target):
    exported_df = export_sensor_history(spark, odd_fleet, target).filter(
        "channel != 'heat'"
    )
    files = read_upload_files(
        spark,
        Target(spark, target).release().folder("series_files"),
        "series_csv",
        "text",
    )
    assert collect_sorted(
        parse_series_files(files["text"]).select(exported_df.columns)
    ) == collect_sorted(exported_df)


def test_files_are_ordered_by_exact_mtime_then_path(spark, tmp_path):
    mtime_offsets_ms = {"f": 0, "e": 100, "d": 200, "a": 300, "b": 300, "c": 300}
    for name, offset_ms in mtime_offsets_ms.items():
        (tmp_path / name).write_text("1,2")
        os.utime(tmp_path / name, ns=(0, 1_700_000_000 * 10**9 + offset_ms * 10**6))
    files_df = read_upload_files(spark, str(tmp_path), "series_csv", "text", 1)["text"]
    assert list(
        dict(collect_sorted(files_df.select("file_id", "file_name"))).values()
    ) == list(mtime_offsets_ms)


def test_read_back_reflects_file_contents_without_driver_side_listing(
    spark, target, monkeypatch
):
    series_df = spark.range(4).selectExpr(
        "id AS site_id", "'gas' AS channel", "'low' AS resolution", "1 ts", "2D value"
    )
    draft = Target(spark, target).draft()
    write_series(draft, series_df, [], None)
    _, large_file, null_values_file, missing_file = sorted(Path(target).rglob("*.csv"))
    large_file.write_text("".join(f"{n},{n / 8}\n" for n in range(200_000)))
    null_values_file.write_text("5,\n6,\n")
    missing_file.unlink()
    monkeypatch.delattr(DataFrameReader, "csv")
    assert [row[4:] for row in collect_sorted(read_back_series(draft.commit()))] == [
        (1, 0, 1, 1, 2, 2),
        (200_000, 0, 0, 199_999, 199_999 / 8, sum(range(200_000)) / 8),
        (2, 2, 5, 6, None, None),
        (None,) * 6,
    ]
