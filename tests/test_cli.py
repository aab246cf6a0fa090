"""End-to-end CLI tests for a single household, from downloaded files to updated statistics."""

import json
from pathlib import Path

import pytest

from meterspark.cli import find_jobs, main
from meterspark.sources.tables import read_table
from tests.support.tables import START_TS, collect_sorted, write_fleet

LAYOUT_CONFIG = {
    "name": "my_supplier",
    "container": "csv",
    "separator": ";",
    "decimal": ",",
    "time_columns": ["When"],
    "time_pattern": "d.M.yyyy",
    "step": {"Used": "`Day (m3)` + `Night (m3)`"},
    "step_numbers": ["Day (m3)", "Night (m3)"],
    "step_adds": ["Used"],
    "channels": [
        {
            "name": "gas",
            "column": "Used",
            "accumulate": True,
            "filters": [{"column": "Kind", "pattern": "guess", "include": False}],
        }
    ],
}


@pytest.fixture
def household(tmp_path):
    downloads = tmp_path / "downloads"
    downloads.mkdir()
    (downloads / "a.csv").write_text(
        "When;Kind;Day (m3);Night (m3)\n1.1.2024;read;1;1\n2.1.2024;read;1,5;1\n3.1.2024;guess;9;9\n"
    )
    (downloads / "b.csv").write_text("Night (m3);Day (m3);When\n2;2;4.1.2024\n")
    (tmp_path / "layout.json").write_text(json.dumps(LAYOUT_CONFIG))
    data_dir = write_fleet(
        tmp_path / "data", sensors=[(5, "gas", 6, 1.0, 25.0, 1000.0)]
    )
    return data_dir, [
        "--data",
        data_dir,
        "--target",
        data_dir,
        "--layout",
        str(tmp_path / "layout.json"),
        "--site",
        "5",
        "--files",
        f"{downloads}/*.csv",
    ]


def test_dry_run_then_import(spark, household, tmp_path):
    data_dir, cli_args = household
    expected = [(START_TS + 86400, 4.5, 2.5), (START_TS + 3 * 86400, 8.5, 6.5)]
    main(
        [
            "import_exports_end_to_end",
            *cli_args,
            "--dry-run",
            "--output",
            str(tmp_path / "preview"),
        ]
    )
    assert (
        collect_sorted(
            spark.read.parquet(str(tmp_path / "preview")).select(
                "start_ts", "state", "sum"
            )
        )
        == expected
    )
    assert not Path(data_dir, "releases").exists()

    main(["import_exports_end_to_end", *cli_args])
    assert (
        collect_sorted(
            read_table(spark, data_dir, "hourly_stats").select(
                "start_ts", "state", "sum"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            "prepare_inverter_dual_tariff",
            [
                ("elec_feed_in_tariff_2", START_TS + 3600, 2),
                ("elec_solar", START_TS + 3600, 1),
            ],
        ),
        ("prepare_local_times", [("elec_solar", START_TS, 1)]),
    ],
)
def test_inverter_jobs_accept_downloaded_files(spark, tmp_path, target, job, expected):
    report = tmp_path / "report.csv"
    report.write_text(
        "Date/Time,Energy Produced (Wh),Imported from Grid (Wh)\n1/1/2024 1:00,1,2\nTotal,1,2\n"
    )
    data_dir = write_fleet(tmp_path / "data", sites=[(5, None, None, "Europe/Paris")])
    output_dir = str(tmp_path / "output")
    file_args = ["--files", str(report), "--layout", "inverter_csv", "--site", "5"]
    main(
        [
            job,
            "--data",
            data_dir,
            "--target",
            target,
            "--output",
            output_dir,
            *file_args,
        ]
    )
    assert collect_sorted(spark.read.parquet(output_dir).drop("site_id")) == expected


def test_unmatched_glob_raises_error(spark, household):
    with pytest.raises(FileNotFoundError, match="No file matches"):
        main(
            ["prepare_all_exports", *household[1], "--files", f"{household[0]}/*.xlsx"]
        )


def test_unknown_layout_exits_with_error(spark, target):
    with pytest.raises(SystemExit, match="Unknown layout weekly_csv"):
        main(["prepare_all_exports", "--target", target, "--layout", "weekly_csv"])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())
