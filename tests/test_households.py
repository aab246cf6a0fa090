"""Test that SQL scripts and updated recorder files give a household's database the same result as the fleet import."""

import sqlite3
from contextlib import closing
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest

from meterspark.operators.relational import create_small_df
from meterspark.plans.backfill.imports import backfill_hourly_stats
from meterspark.plans.recorder.households import (
    import_into_recorder_files,
    write_recorder_scripts,
)
from meterspark.sources import recorder_scripts
from meterspark.sources.targets import Target
from tests.support.files import make_recorder_file
from tests.support.tables import collect_sorted, write_fleet


def test_run_overwrites_only_scripts_for_its_own_sites(spark, tmp_path, target):
    for site, dialect in ((1, "sqlite"), (2, "mariadb")):
        readings = [(n, site, "gas", "high", n * 3600, n, 1) for n in (1, 2)]
        fleet = write_fleet(
            tmp_path / dialect,
            readings=readings,
            sensors=[(site, "gas", 6, 1.0, 25.0, 1000.0)],
        )
        write_recorder_scripts(spark, fleet, target, dialect=dialect)
    manifest = (
        Target(spark, target)
        .release()
        .read("script_manifest")
        .orderBy("site_id")
        .collect()
    )
    sqlite_script, mariadb_script = (
        Path(row.folder.removeprefix("file:"), row.path).read_text() for row in manifest
    )
    assert "ON CONFLICT" in sqlite_script
    assert mariadb_script.splitlines() == [
        "/* 1 */ BEGIN;",
        "/* 2 */ INSERT INTO statistics (metadata_id, start_ts, created_ts, state, sum)"
        " VALUES (6, 7200, 7200, 2, 1) ON DUPLICATE KEY UPDATE sum = VALUES(sum);",
        "/* 3 */ COMMIT;",
    ]


def test_rejects_unknown_dialect(spark):
    with pytest.raises(ValueError, match="sqlite, mariadb"):
        recorder_scripts.build_script_statements(
            create_small_df(spark, [], "site_id bigint"), "other"
        )


def test_imports_into_latest_valid_file(spark, tmp_path, target):
    abort_trigger_sql = "CREATE TRIGGER guard BEFORE UPDATE ON statistics_short_term BEGIN SELECT RAISE(ABORT, 'no'); END"
    files = [
        (1, 1, make_recorder_file("DELETE FROM statistics")),
        (2, 1, make_recorder_file("UPDATE schema_changes SET schema_version = 50")),
        (
            3,
            1,
            make_recorder_file(
                "INSERT INTO statistics_short_term VALUES (61, 11100.0, 4)"
            ),
        ),
        (
            4,
            1,
            make_recorder_file("UPDATE statistics SET metadata_id = NULL WHERE id = 9"),
        ),
        (5, 2, b"no database"),
        (6, 3, make_recorder_file(abort_trigger_sql)),
    ]
    fleet = write_fleet(
        tmp_path / "fleet",
        recorder_files=files,
        readings=[
            (site * 9 + n, site, "gas", "high", n * 3600, 30 + 5 * n, 1)
            for site in (1, 2, 3)
            for n in range(3)
        ],
        sensors=[(site, "gas", 6, 1.0, 25.0, 1000.0) for site in (1, 2, 3)]
        + [(1, "water", 62, 1.0, 25.0, 1000.0)],
        stats_meta=[(site, 6, "sensor.gas", "m³") for site in (1, 2, 3)],
    )
    result_df = import_into_recorder_files(spark, fleet, target)
    assert collect_sorted(result_df.filter("site_id < 3 OR inserted")) == [
        (1, 2, "hourly", 61, 3600, 3600, 35, 5, True),
        (1, 2, "hourly", 61, 7200, 7200, 40, 10, True),
        (1, 2, "hourly", 61, 10800, 1, 53, 13, False),
        (1, 2, "hourly", 62, 10800, 1, 53, 3, False),
        (1, 2, "short_term", 61, 10800, None, None, 13, False),
        (1, 2, "short_term", 61, 11100, None, None, 14, False),
    ]

    release = Target(spark, target).release()
    folder = Path(release.folder("database_files").removeprefix("file:"))
    with closing(sqlite3.connect(folder / "site_id=1/recorder.db")) as conn:
        rows = conn.execute(
            "SELECT id, sum, note FROM statistics ORDER BY id"
        ).fetchall()
        assert rows == [(7, 13, "kept"), (9, 3, None), (10, 5, None), (11, 10, None)]
        assert conn.execute("SELECT count(*) FROM sqlite_master").fetchone() == (4,)
    assert (folder / "site_id=3/recorder.db").read_bytes() == files[-1][-1]
    report_tables = ("file_issues", "unchanged_files", "unmatched_settings")
    assert [
        collect_sorted(release.read(name).select("site_id", "issue"))
        for name in report_tables
    ] == [
        [
            (1, "unsound_keys"),
            (1, "unsound_keys"),
            (1, "untested_version"),
            (2, "unreadable"),
        ],
        [(3, "refused_changes")],
        [(1, "sensor_not_in_file")],
    ]
    backfilled_df = backfill_hourly_stats(spark, f"{target}/recorded").filter(
        "site_id = 1 AND metadata_id = 61"
    )
    assert collect_sorted(backfilled_df.select("sum")) == [(5,), (10,), (13,)]
