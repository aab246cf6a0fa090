"""Test that incremental running totals match a full recompute, at a cost that scales with the new files."""

from dataclasses import replace

import pytest

from meterspark import presets
from meterspark.functions.times import SECONDS_PER_DAY
from meterspark.operators.preparation import prepare_records
from meterspark.plans.exports import refresh, running_totals
from meterspark.plans.exports.prepare import decode_and_materialize
from meterspark.plans.exports.running_totals import BLOCK_SECONDS, BLOCKS, RunningTotals
from meterspark.session import settings
from meterspark.sources.targets import Target
from tests.support.broadcasts import count_broadcast_rows
from tests.support.tables import START_TS, make_df, collect_sorted, write_fleet

SOLAR, GRID = "Energy Produced (Wh)", "Imported from Grid (Wh)"
DEFAULT_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "10m"}


def make_inverter_report(file_id, site, days, columns=(SOLAR,), name="a.csv"):
    lines = [f"1/{day}/2024 0:00" + f",{file_id}.0004" * len(columns) for day in days]
    return (
        file_id,
        site,
        "inverter_csv",
        name,
        "\n".join([",".join(("Date/Time", *columns)), *lines, "Total"]),
    )


def test_incremental_run_matches_full_run_and_recomputes_only_changed_blocks(
    spark, target, crowded, monkeypatch
):
    decoded_file_ids = []
    read_records = running_totals.read_records

    def spy_read_records(uploads, layouts):
        decoded_file_ids[:] = [
            file_id for (file_id,) in collect_sorted(uploads["text"].select("file_id"))
        ]
        return read_records(uploads, layouts)

    monkeypatch.setattr(running_totals, "read_records", spy_read_records)

    def run_and_get_recomputed_blocks(*files, layouts=(presets.INVERTER_CSV,)):
        draft = Target(spark, target).draft()
        uploads = {"text": make_df(spark, "text_exports", files)}
        expected_df = prepare_records(
            decode_and_materialize(uploads, layouts, None), layouts
        ).rows
        assert collect_sorted(
            RunningTotals(draft, uploads, layouts).extend().rows
        ) == collect_sorted(expected_df)
        blocks_df = draft.commit().read(BLOCKS).filter(f"summed_in = {draft.number}")
        return set(collect_sorted(blocks_df.select("site_id", "block")))

    initial_files = [
        make_inverter_report(1, 1, [*range(1, 31)] * 6),
        make_inverter_report(2, 2, range(1, 31)),
        make_inverter_report(3, 3, [1], name="a.txt"),
    ]
    assert len(run_and_get_recomputed_blocks(*initial_files)) == 11

    late_file = make_inverter_report(4, 1, [12, 13], (GRID, SOLAR))
    assert run_and_get_recomputed_blocks(*initial_files, late_file) == {
        (1, (START_TS + 11 * SECONDS_PER_DAY) // BLOCK_SECONDS)
    } and decoded_file_ids == [4]

    updated_files = [initial_files[1], late_file, make_inverter_report(5, 3, [20])]
    assert {site for site, _ in run_and_get_recomputed_blocks(*updated_files)} == {
        1,
        3,
    } and decoded_file_ids == [5]

    run_and_get_recomputed_blocks(
        *updated_files, layouts=[replace(presets.INVERTER_CSV, skip_bottom=2)]
    )
    assert decoded_file_ids == [2, 4, 5]


def test_rejects_layouts_with_dependencies_outside_the_file(spark):
    with pytest.raises(ValueError, match="daily_csv, inverter_csv"):
        RunningTotals(
            Target(spark).draft(), {}, [presets.DAILY_CSV, presets.INVERTER_LOCAL_SOLAR]
        )


def test_refresh_reads_back_only_newly_written_files(
    spark, tmp_path, target, monkeypatch
):
    read_paths = []
    read_back_files = refresh.read_back_files

    def spy_read_back_files(manifest_df):
        summary_df = read_back_files(manifest_df)
        assert not [file for file in summary_df.inputFiles() if file.endswith(".csv")]
        read_paths[:] = [row.path for row in summary_df.collect() if row.line_count]
        return summary_df

    monkeypatch.setattr(refresh, "read_back_files", spy_read_back_files)
    files = [
        make_inverter_report(1, 1, [1]),
        make_inverter_report(2, 2, [1]),
        make_inverter_report(3, 2, [2]),
    ]
    for file_count in (2, 3):
        fleet = write_fleet(tmp_path / str(file_count), text_exports=files[:file_count])
        listing_df = refresh.refresh_series(
            spark, fleet, target, [presets.INVERTER_CSV]
        )
    assert len(read_paths) == 1 and "site_id=2" in read_paths[0]
    assert collect_sorted(listing_df) == collect_sorted(
        refresh.list_published_series(Target(spark, target).release())
    )


def test_stored_totals_are_not_broadcast_even_below_threshold(spark, target):
    uploads = {
        "text": make_df(
            spark,
            "text_exports",
            [make_inverter_report(site, site, range(1, 31)) for site in (1, 2)],
        )
    }
    with settings(spark, DEFAULT_BROADCAST_CONF):
        series_df = (
            RunningTotals(
                Target(spark, target).draft(), uploads, [presets.INVERTER_CSV]
            )
            .extend()
            .rows
        )
        assert count_broadcast_rows(series_df) == 0
    assert series_df.count() == 60


def test_refresh_lists_series_without_broadcasting_control_totals(
    spark, tmp_path, target
):
    fleet = write_fleet(
        tmp_path / "fleet",
        text_exports=[
            make_inverter_report(1, 1, [1]),
            make_inverter_report(2, 2, [1, 2]),
        ],
    )
    with settings(spark, DEFAULT_BROADCAST_CONF):
        listing_df = refresh.refresh_series(
            spark, fleet, target, [presets.INVERTER_CSV]
        )
        assert count_broadcast_rows(listing_df) == 0
    assert collect_sorted(listing_df.select("site_id", "line_count")) == [
        (1, 1),
        (2, 2),
    ]
