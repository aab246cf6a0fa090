"""Tests for preparing and validating provider files: jobs that cannot be expressed in SQL, and their output.

All file contents here, including error pages, are synthetic test data.
"""

import json
import math
import sys
import zipfile
from dataclasses import replace
from io import BytesIO
from pathlib import Path
from types import SimpleNamespace

import pytest

from meterspark import presets
from meterspark.definitions import get_definition_sql
from meterspark.functions.times import MAX_VALID_TS, PeakHours
from meterspark.layouts import Layout
from meterspark.plans.exports import prepare
from meterspark.plans.exports.checks import (
    infer_export_description,
    validate_export_files,
)
from meterspark.plans.exports.refresh import refresh_series
from meterspark.sources.targets import Target
from meterspark.sources.workbooks import open_workbook
from tests.support import plain_exports
from tests.support.files import make_archive, make_workbook
from tests.support.tables import (
    START_TS,
    assert_tables_equal,
    run_sql_definition,
    sort_rows,
    run_sql,
    read_stored_rows,
    collect_sorted,
    write_fleet,
)

TEXT_LAYOUTS = (
    "daily_csv",
    "coop_csv",
    "grid_csv",
    "interval_csv",
    "inverter_csv",
    "solar_json",
    "custom_csv",
)
BINARY_LAYOUTS = (*plain_exports.WORKBOOK_LAYOUTS, "thermostat_zip")


@pytest.mark.parametrize("layout", plain_exports.WORKBOOK_LAYOUTS)
def test_workbooks(spark, odd_fleet, layout):
    expected = sort_rows(
        plain_exports.prepare_workbooks(
            read_stored_rows(odd_fleet, "binary_exports"), layout
        )
    )
    assert expected
    assert (
        collect_sorted(getattr(prepare, f"prepare_{layout}")(spark, odd_fleet))
        == expected
    )


def test_thermostat_archives(spark, any_fleet):
    expected = sort_rows(
        plain_exports.prepare_archives(read_stored_rows(any_fleet, "binary_exports"))
    )
    assert collect_sorted(prepare.prepare_thermostat_zip(spark, any_fleet)) == expected


def test_skipped_archives_are_reported(spark, odd_fleet, target):
    prepare.prepare_thermostat_zip(spark, odd_fleet, target)
    issues = (
        Target(spark, target)
        .release()
        .read("preparation_issues")
        .filter("row_count IS NULL")
    )
    assert collect_sorted(issues.select("file_id", "issue")) == [
        (14, "superseded"),
        (16, "wrong_structure"),
        (17, "wrong_structure"),
        (18, "unreadable"),
    ]


def test_workbooks_with_1904_date_system(spark, tmp_path):
    content = make_workbook(
        {"first": [["TIMESTAMP", "VERBR_IN_M3_TOTAAL"], [45292 - 1462, 7]]},
        from_1904=True,
    )
    fleet = write_fleet(
        tmp_path, binary_exports=[(1, 1, "water_xlsx", "a.xlsx", content)]
    )
    assert collect_sorted(prepare.prepare_water_xlsx(spark, fleet)) == [
        (1, "water", START_TS, 7)
    ]


def test_xls_workbooks_use_xlrd_when_installed(monkeypatch):
    rows = [["Time", ""], ["", ""], [45292.0, "1,5"]]
    sheet = SimpleNamespace(name="first", nrows=len(rows), row_values=rows.__getitem__)
    workbook = SimpleNamespace(sheets=lambda: [sheet], datemode=0)
    monkeypatch.setitem(
        sys.modules,
        "xlrd",
        SimpleNamespace(open_workbook=lambda file_contents: workbook),
    )
    sheets, day_offset = open_workbook(b"\xd0\xcf\x11\xe0", 0)
    assert {name: dict(rows) for name, rows in sheets.items()} == {
        "first": {1: {0: "Time"}, 3: {0: 45292.0, 1: "1,5"}}
    }
    assert day_offset == 0


def test_skipped_input_is_reported(spark, odd_fleet, target, caplog):
    unmatched_layout = replace(presets.DAILY_CSV, name="nobodys_csv")
    prepare.prepare_all_exports(
        spark, odd_fleet, target, [presets.DAILY_CSV, unmatched_layout]
    )
    issues = Target(spark, target).release().read("preparation_issues")
    assert collect_sorted(
        issues.filter("site_id != 3").select(
            "site_id", "issue", "file_id", "row_count", "channel"
        )
    ) == [
        (1, "invalid_time", 4, 2, None),
        (1, "missing_time", 4, 2, None),
        (1, "out_of_range", 3, 1, None),
        (1, "out_of_range", 4, 1, None),
        (1, "skipped_channel", None, None, "elec_feed_out_tariff_1"),
        (2, "refused_site", None, None, None),
        (2, "wrong_extension", 6, None, None),
        (4, "unknown_layout", 34, None, None),
        (4, "unknown_layout", 35, None, None),
    ]
    assert collect_sorted(
        issues.filter("site_id = 3 AND file_id > 0").select("issue")
    ) == [("empty",), ("wrong_structure",)]
    assert "No file matches the layouts nobodys_csv" in caplog.text
    assert "1 x refused_site" in caplog.text


def read_published_files(spark, target):
    manifest = Target(spark, target).release().read("series_manifest").collect()
    return {
        row.path: Path(row.folder.removeprefix("file:"), row.path).read_text()
        for row in manifest
    }


def test_runs_upsert_only_their_own_site_and_layout_partitions(
    spark, odd_fleet, tmp_path, target
):
    def prepare_one_day(site):
        upload = (1, site, "daily_csv", "a.csv", "OpnameDatum;StandDal\n2024-1-1;5\n")
        prepare.prepare_daily_csv(
            spark, write_fleet(tmp_path / str(site), text_exports=[upload]), target
        )
        return {
            f"layout=daily_csv/site_id={site}/elec_feed_in_tariff_2_high_resolution.csv": f"{START_TS},5\n"
        }

    prepare.prepare_daily_csv(spark, odd_fleet, target)
    electricity_files = read_published_files(spark, target)
    assert electricity_files[
        "layout=daily_csv/site_id=1/elec_feed_in_tariff_1_high_resolution.csv"
    ] == (
        "0,\n1704412800,10\n1704412800,10\n1704499200,11\n1704499200,12\n1704499200,11\n1704499200,12\n"
        "1704585600,\n1704672000,\n4102358400,\n"
    )
    prepare.prepare_water_xlsx(spark, odd_fleet, target)
    expected_files = {
        "layout=water_xlsx/site_id=1/water_high_resolution.csv": "1704416400,1.5\n1704420000,\n"
    }
    expected_files |= prepare_one_day(9)
    assert read_published_files(spark, target) == electricity_files | expected_files

    expected_files |= {
        path: text
        for path, text in electricity_files.items()
        if "site_id=1/" not in path
    } | prepare_one_day(1)
    assert read_published_files(spark, target) == expected_files
    assert Target(spark, target).release().read("series").count() == "".join(
        expected_files.values()
    ).count("\n")


def test_refresh_reprocesses_only_series_affected_by_new_uploads(
    spark, tmp_path, target
):
    def make_upload(file_id, site, hour, file_name="a.csv"):
        return (
            file_id,
            site,
            "inverter_csv",
            file_name,
            f"Date/Time,Energy Produced (Wh)\n1/1/2024 {hour}:00,10\nTotal,10\n",
        )

    def run_refresh(*files):
        fleet = write_fleet(tmp_path / str(len(files)), text_exports=files)
        published = refresh_series(spark, fleet, target, [presets.INVERTER_CSV])
        return collect_sorted(
            published.select(
                "site_id", "run_no", "line_count", "first_ts", "value_total"
            )
        )

    initial_uploads = [make_upload(site, site, 1) for site in (1, 2, 3)]
    new_uploads = [make_upload(4, 1, 0), make_upload(5, 2, 0, "misnamed.txt")]
    assert run_refresh(*initial_uploads) == [
        (site, 1, 1, START_TS + 3600, 10) for site in (1, 2, 3)
    ]
    expected = [
        (1, 2, 2, START_TS, 30),
        (2, 1, 1, START_TS + 3600, 10),
        (3, 1, 1, START_TS + 3600, 10),
    ]
    assert run_refresh(*initial_uploads, *new_uploads) == expected
    assert (
        run_refresh(*initial_uploads, *new_uploads) == expected
        and Target(spark, target).release().number == 2
    )


def test_invalid_years_and_malformed_json_do_not_affect_valid_rows(
    spark, tmp_path, target
):
    days = ("+999999-1-1", "-999999-1-1", "+2024-1-1", "20240-1-1", "2024-1-1")
    document = json.dumps(
        {"energy": {"values": [{"date": f"{day} 0:00:00", "value": 7} for day in days]}}
    )
    sheet = [
        ["TIMESTAMP", "VERBR_IN_M3_TOTAAL"],
        *([f"{day} 0:00:00", 7] for day in days),
    ]
    malformed = (
        f"{document},{document}]",
        f"{document}, 0]",
        f'{document}, "x"',
        f"{document}]",
    )
    fleet = write_fleet(
        tmp_path / "fleet",
        text_exports=[
            (
                1,
                1,
                "daily_csv",
                "a.csv",
                "OpnameDatum;StandDal\n" + "".join(f"{day};7\n" for day in days),
            ),
            *(
                (site, site, "solar_json", "a.json", text)
                for site, text in enumerate((document, *malformed), start=3)
            ),
        ],
        binary_exports=[
            (2, 2, "water_xlsx", "a.xlsx", make_workbook({"first": sheet}))
        ],
    )
    layouts = [presets.DAILY_CSV, presets.SOLAR_JSON, presets.WATER_XLSX]
    prepared = prepare.prepare_all_exports(spark, fleet, target, layouts)
    assert collect_sorted(prepared.select("site_id", "ts", "value")) == [
        (site, START_TS, 7) for site in (1, 2, 3)
    ]
    issues = (
        Target(spark, target)
        .release()
        .read("preparation_issues")
        .filter("file_id IS NOT NULL")
    )
    assert collect_sorted(issues.select("site_id", "issue", "row_count")) == [
        *((site, "invalid_time", 4) for site in (1, 2, 3)),
        *((site, "unreadable", None) for site in (4, 5, 6, 7)),
    ]


def test_peak_hours_determine_tariff(spark, odd_fleet):
    always_peak = prepare.prepare_inverter_dual_tariff(
        spark, odd_fleet, peak=PeakHours(tuple(range(7)), 0, 24)
    )
    assert_tables_equal(
        always_peak, run_sql_definition("prepare_inverter_csv", odd_fleet)
    )


def expected_status(file, store, csv_ids_with_time_columns):
    layout, content = file["layout"], file["content"]
    if layout not in (TEXT_LAYOUTS if store == "text" else BINARY_LAYOUTS):
        return "unknown_layout"
    if not plain_exports.has_valid_extension(file):
        return "wrong_extension"
    if not content:
        return "empty"
    if layout == "solar_json":
        try:
            is_readable, has_valid_structure = True, isinstance(
                json.loads(content).get("energy", {}).get("values"), list
            )
        except ValueError:
            is_readable, has_valid_structure = False, False
    elif layout == "thermostat_zip":
        is_readable = zipfile.is_zipfile(BytesIO(content))
        has_valid_structure = plain_exports.open_usage_archive(content)
    elif store == "binary":
        sheet, header_index, _, time_column, *_ = plain_exports.WORKBOOK_LAYOUTS[layout]
        rows = plain_exports.read_sheet_rows(content, sheet)
        is_readable = rows is not None
        has_valid_structure = rows and time_column in rows[header_index].values()
    else:
        is_readable = True
        has_valid_structure = (file["file_id"],) in csv_ids_with_time_columns
    return (
        "ok"
        if has_valid_structure
        else "wrong_structure" if is_readable else "unreadable"
    )


def test_validation_reports_file_status_and_duplicates(spark, any_fleet):
    csv_ids_with_time_columns = set(
        collect_sorted(
            run_sql(
                f"SELECT file_id FROM ({get_definition_sql('csv_rows')}) WHERE has_time_columns",
                any_fleet,
            )
        )
    )
    expected, first_id_by_key = [], {}
    for store in ("text", "binary"):
        for file in sorted(
            read_stored_rows(any_fleet, f"{store}_exports"),
            key=lambda file: file["file_id"],
        ):
            dedup_key = (store, file["site_id"], file["layout"], file["content"])
            expected.append(
                (
                    store,
                    file["file_id"],
                    *dedup_key[1:3],
                    expected_status(file, store, csv_ids_with_time_columns),
                    first_id_by_key.get(dedup_key),
                )
            )
            first_id_by_key.setdefault(dedup_key, file["file_id"])
    assert collect_sorted(validate_export_files(spark, any_fleet)) == sort_rows(
        row for row in expected if row[3] != "series_csv"
    )


def test_inferred_layouts_match_presets(spark, sample_fleet):
    def summarize_layout(layout):
        option_names = (
            "container",
            "separator",
            "decimal",
            "thousands",
            "skip_top",
            "skip_bottom",
            "sheet",
            "record_path",
            "inner_archive",
        )
        channels = {
            (channel.name, channel.resolution, channel.column, channel.accumulate)
            for channel in layout.channels
        }
        return [
            getattr(layout, name)
            for name in (*option_names, "time_columns", "time_pattern")
        ], channels

    inferred_layouts = {
        row.layout: Layout.from_json(row.description)
        for row in infer_export_description(spark, sample_fleet).collect()
    }
    assert inferred_layouts.keys() == presets.LAYOUTS.keys()
    for name, preset in presets.LAYOUTS.items():
        (options, channels), (preset_options, preset_channels) = summarize_layout(
            inferred_layouts[name]
        ), summarize_layout(preset)
        assert options == preset_options, name
        # Two layouts give no way to distinguish a gas column from a water column, so it is left unassigned.
        ambiguous = {
            channel
            for channel in preset_channels
            if channel[0] == "gas" and name in ("supplier_xlsx", "direction_xlsx")
        }
        unassigned = {
            channel for channel in channels if channel[0].startswith("unassigned_")
        }
        assert (
            channels >= preset_channels - ambiguous
            and len(channels - unassigned) <= len(preset_channels) + 2
        ), name
        assert {channel[1:] for channel in unassigned} >= {
            channel[1:] for channel in ambiguous
        }, name


def test_inferred_layout_includes_all_numeric_columns(spark, tmp_path):
    quarter_hour_lines = [
        f"2024-01-{1 + n // 96} {n // 4 % 24}:{n % 4 * 15:02d},Electricity,{n}"
        for n in range(288)
    ]
    daily_lines = [f"2024-01-{day} 0:00,Gas,{day}" for day in (1, 2, 3)]
    csv_by_layout = {
        "mixed": "\n".join(["Date,Type,Value", *quarter_hour_lines, *daily_lines]),
        "plain": "Date,Consumption,Meter reading\n2024-01-01,5,5\n2024-01-02,2,7\n2024-01-03,4,11\n",
        "twins": "Date,Gas A,Gas B\n2024-01-01,1,1\n2024-01-02,2,1\n",
    }
    archived_csv = "".join(
        f"{START_TS + n * 3600};{n};{2 * n};{3 * n}\n" for n in range(3)
    )
    fleet = write_fleet(
        tmp_path,
        text_exports=[
            (n, 1, layout, "a.csv", text)
            for n, (layout, text) in enumerate(csv_by_layout.items())
        ],
        binary_exports=[
            (1, 1, "packed", "a.zip", make_archive({"export.csv": archived_csv}))
        ],
    )
    inferred = {
        row.layout: row for row in infer_export_description(spark, fleet).collect()
    }
    layouts = {
        name: Layout.from_json(row.description) for name, row in inferred.items()
    }
    assert {
        name: [(c.name, c.column, c.accumulate) for c in layout.channels]
        for name, layout in layouts.items()
    } == {
        "mixed": [("elec_feed_in_tariff_1", "Value", False), ("gas", "Value", False)],
        "plain": [
            ("unassigned_1", "Consumption", True),
            ("unassigned_2", "Meter reading", False),
        ],
        "twins": [("gas", "Gas A", False), ("unassigned_1", "Gas B", False)],
        "packed": [
            (f"unassigned_{n}", column, False)
            for n, column in enumerate(("value", "value_2", "value_3"), 1)
        ],
    }
    assert [
        candidate["row_count"] for candidate in json.loads(inferred["mixed"].candidates)
    ] == [288, 3]
    assert collect_sorted(prepare.prepare_layout(spark, fleet, layouts["packed"]))[
        -1
    ] == (1, "unassigned_3", START_TS + 7200, 6)


def test_inferred_layout_for_new_provider_works_unmodified(spark, tmp_path):
    rows = "".join(
        f"{day}/1/2024|{kind}|1.{day:03d},5\n"
        for day in range(10, 20)
        for kind in ("Water (cold)", "Gas")
    )
    files = [
        (
            n,
            n,
            "newcomer",
            "a.csv",
            f"Statement\nWhen|Meter|Index\n{rows}Thank you\nPage 1\n",
        )
        for n in (1, 2)
    ]
    fleet = write_fleet(
        tmp_path,
        text_exports=[*files, (3, 3, "newcomer", "a.csv", "<html>Oops, sorry</html>")],
    )
    layout = Layout.from_json(
        infer_export_description(spark, fleet).first().description
    )
    assert (
        layout.separator,
        layout.skip_top,
        layout.skip_bottom,
        layout.time_pattern,
    ) == ("|", 1, 2, "d/M/yyyy")
    assert collect_sorted(prepare.prepare_layout(spark, fleet, layout)) == [
        (site, channel, START_TS + (day - 1) * 86400, 1000.5 + day)
        for site in (1, 2)
        for channel in ("gas", "water")
        for day in range(10, 20)
    ]
