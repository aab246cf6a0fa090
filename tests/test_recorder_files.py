"""Compare the recorder database jobs with the results of querying each SQLite file directly."""

import sqlite3
from contextlib import closing, suppress

import pyarrow as pa
import pyarrow.compute as pc

from meterspark.plans.recorder.databases import (
    migrate_recorder_history,
    read_recorder_files,
    validate_recorder_schema,
)
from meterspark.schemas import STATISTICS_COLUMNS
from meterspark.sources.targets import Target
from tests.support.tables import (
    assert_tables_equal,
    run_sql_definition,
    sort_rows,
    run_sql,
    read_stored_rows,
    collect_sorted,
    write_fleet,
)

COLUMNS = "file_id grain id site_id metadata_id statistic_id unit created_ts start_ts state sum".split()


def query_database(content, query):
    with closing(sqlite3.connect(":memory:")) as conn, suppress(sqlite3.DatabaseError):
        conn.deserialize(content or b"empty")
        return conn.execute(query).fetchall()
    return []


def read_recorder_rows(fleet):
    for file in read_stored_rows(fleet, "recorder_files"):
        metadata = {
            row[0]: row[1:]
            for row in query_database(
                file["content"],
                "SELECT id, statistic_id, unit_of_measurement FROM statistics_meta",
            )
        }
        for grain, table in (
            ("hourly", "statistics"),
            ("short_term", "statistics_short_term"),
        ):
            for row_id, metadata_id, *rest in query_database(
                file["content"],
                f"SELECT id, metadata_id, created_ts, start_ts, state, sum FROM {table}",
            ):
                yield file["file_id"], grain, row_id, file[
                    "site_id"
                ], metadata_id, *metadata.get(metadata_id, (None, None)), *rest


def test_loads_all_readable_tables(spark, any_fleet):
    result_df = read_recorder_files(spark, any_fleet)
    assert result_df.columns == COLUMNS
    assert collect_sorted(result_df) == sort_rows(read_recorder_rows(any_fleet))


def test_skipped_tables_are_reported(spark, odd_fleet, target):
    read_recorder_files(spark, odd_fleet, target)
    skipped_df = (
        Target(spark, target)
        .release()
        .read("skipped_tables")
        .filter("grain = 'hourly'")
    )
    assert collect_sorted(skipped_df.select("file_id", "issue", "detail")) == [
        (3, "missing_fields", "statistics.start_ts"),
        *((file_id, "unreadable", None) for file_id in (4, 5, 6)),
    ]


def test_schema_validation_reports_status_per_file(spark, odd_fleet):
    missing_fields = ",".join(
        f"statistics_short_term.{name}" for name in ("metadata_id", "start_ts", "sum")
    )
    assert collect_sorted(validate_recorder_schema(spark, odd_fleet)) == [
        (1, 1, 43, "", "ok"),
        (2, 1, 41, "", "untested_version"),
        (3, 1, None, "statistics.start_ts", "missing_fields"),
        (4, 1, None, None, "unreadable"),
        (5, 2, None, None, "unreadable"),
        (6, 2, None, None, "unreadable"),
        (7, 2, None, "", "untested_version"),
        (8, 3, 43, "", "ok"),
        (9, 4, 43, missing_fields, "missing_fields"),
    ]


def test_wal_mode_file_is_readable(spark, odd_fleet, tmp_path):
    path = tmp_path / "home.db"
    path.write_bytes(read_stored_rows(odd_fleet, "recorder_files")[0]["content"])
    with closing(sqlite3.connect(path)) as conn:
        assert conn.execute("PRAGMA journal_mode = WAL").fetchone() == ("wal",)
    fleet = write_fleet(tmp_path, recorder_files=[(1, 1, path.read_bytes())])
    assert validate_recorder_schema(spark, fleet).first().status == "ok"


def test_migration_matches_import_of_latest_file(spark, any_fleet, target):
    source_stats = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row, strict=True)) for row in read_recorder_rows(any_fleet)]
    )
    matched_readings_sql = """
        SELECT f.id AS reading_id, s.site_id, channel, sensor_id, 'high' AS resolution,
            trunc(start_ts) AS ts, state AS value
        FROM (SELECT * FROM readings WHERE grain = 'hourly'
            QUALIFY file_id = max(file_id) OVER (PARTITION BY site_id)) f
        JOIN stats_meta m ON m.site_id = f.site_id AND m.statistic_id = f.statistic_id AND unit_of_measurement = unit
        JOIN sensors s ON s.site_id = m.site_id AND sensor_id = m.id
        WHERE start_ts IS NOT NULL AND state IS NOT NULL
    """
    readings = run_sql(matched_readings_sql, any_fleet, readings=source_stats)
    unique_sensors_sql = """
        SELECT * REPLACE (1::DOUBLE AS correction) FROM sensors SEMI JOIN readings USING (site_id, sensor_id)
        QUALIFY count(*) OVER (PARTITION BY site_id, sensor_id) = 1
    """
    sensors = run_sql(unique_sensors_sql, any_fleet, readings=readings)
    expected_hourly = run_sql_definition(
        "backfill_hourly_stats", any_fleet, readings=readings, sensors=sensors
    )
    migrated_rows_sql = """
        SELECT r.site_id, metadata_id, start_ts, r.state, r.sum, h.id IS NULL AS inserted
        FROM readings r LEFT JOIN hourly_stats h USING (site_id, metadata_id, start_ts)
        SEMI JOIN sensors s ON s.site_id = r.site_id AND sensor_id = r.metadata_id
    """
    expected = run_sql(
        migrated_rows_sql, any_fleet, readings=expected_hourly, sensors=sensors
    )
    assert pc.any(expected["inserted"]).as_py()
    assert_tables_equal(migrate_recorder_history(spark, any_fleet, target), expected)
    release = Target(spark, target).release()
    assert_tables_equal(
        release.read("hourly_stats").select(*STATISTICS_COLUMNS), expected_hourly
    )
    assert (
        not release.read("unmatched_sensors").isEmpty()
        and not release.read("unusable_files").isEmpty()
    )
