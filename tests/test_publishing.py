"""Test that imports are published atomically, can be rolled back, and resume after an interruption."""

from contextlib import closing
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from meterspark.operators.timeline import ImportRules
from meterspark.plans.backfill import transaction
from meterspark.plans.backfill.batches import BatchedImport
from meterspark.plans.backfill.imports import (
    backfill_hourly_stats,
    backfill_short_term_stats,
    backfill_without_spikes,
)
from meterspark.plans.backfill.previews import backfill_dry_run
from meterspark.plans.backfill.transaction import (
    apply_staged,
    backfill_last_load_wins,
    stage_changes,
)
from meterspark.plans.recorder.settings import resolve_sensor_settings
from meterspark.plans.recorder.snapshots import (
    compare_snapshots,
    restore_from_snapshot,
    snapshot_sensor_stats,
)
from meterspark.schemas import GRAIN_TABLES
from meterspark.sources.jdbc import STAGED_OFFSETS, STAGED_UPSERTS, build_apply_script
from meterspark.sources.tables import MissingFieldsError, read_table, read_tables
from meterspark.sources.targets import Draft, Target
from meterspark.workspace import materialize, scratch_scope, get_checkpoint_folder
from tests.support.households import (
    RECORDED_FIELDS,
    make_household_database,
    read_recorder_tables,
)
from tests.support.tables import START_TS, make_df, collect_sorted, write_fleet

SITES = range(1, 5)
HOURLY_ROWS = [
    (site * 10 + hour, site, 6, START_TS + hour * 3600, 1.0, 50.0 + hour, hour, 0.5)
    for site in SITES
    for hour in (3, 4)
]
SHORT_TERM_ROWS = [
    (site * 10 + n, site, 6, START_TS + 4 * 3600 + n * 300, 1.0, 54.0, 4 + n, None)
    for site in SITES
    for n in (0, 1)
]


@pytest.fixture
def fleet(tmp_path):
    """Write four similar sites. The import inserts two hours and offsets existing sums by 10 (20 if the last load wins)."""
    staged = [
        (site, hour, value)
        for site in SITES
        for hour, value in ((0, 30), (1, 35), (2, 40), (2, 50))
    ]
    return write_fleet(
        tmp_path / "fleet",
        readings=[
            (n, site, "gas", "high", START_TS + hour * 3600, value, 1)
            for n, (site, hour, value) in enumerate(staged)
        ],
        sensors=[(site, "gas", 6, 1.0, 25.0, 1000.0) for site in SITES]
        + [(1, "water", 7, 0.0, 25.0, 1000.0)],
        sensor_requests=[
            (n, 2, "gas", "sensor.gas", unit, None, None, None)
            for n, unit in enumerate(("m³", "L", "kWh"))
        ],
        stats_meta=[(2, 6, "sensor.gas", "m³")],
        hourly_stats=HOURLY_ROWS,
        short_term_stats=SHORT_TERM_ROWS,
    )


def read_sums(release, table):
    return [
        total
        for _, total in collect_sorted(
            release.read(table).select("start_ts", "sum").distinct()
        )
    ]


def assert_ids_are_valid(hourly_df):
    keys_by_id = {
        row[0]: row[1:]
        for row in collect_sorted(
            hourly_df.select("id", "site_id", "metadata_id", "start_ts")
        )
    }
    assert None not in keys_by_id and len(keys_by_id) == hourly_df.count()
    assert all(keys_by_id[row[0]] == row[1:4] for row in HOURLY_ROWS)


def test_import_publishes_both_tables_and_supports_rollback(
    spark, fleet, target, caplog
):
    backfill_short_term_stats(spark, fleet, target)
    release = Target(spark, target).release()
    assert (
        read_sums(release, "hourly_stats"),
        read_sums(release, "short_term_stats"),
    ) == ([5, 10, 13, 14], [14, 15])
    assert_ids_are_valid(release.read("hourly_stats"))
    assert collect_sorted(release.read("unhandled_settings")) == [
        (1, "water", 7, "bad_correction")
    ]
    assert "1 x bad_correction" in caplog.text

    Target(spark, target).roll_back(release.number - 1)
    restored = Target(spark, target).release()
    assert [
        collect_sorted(restored.read(table)) for table in GRAIN_TABLES.values()
    ] == [HOURLY_ROWS, SHORT_TERM_ROWS]


def test_removing_spikes_and_dips_before_import_preserves_usage(spark, tmp_path):
    values = (100, 101, 9000, 103, 0, 105)
    readings = [
        (n, 1, "gas", "high", n + 0.25, value, 1) for n, value in enumerate(values)
    ]
    fleet = write_fleet(
        tmp_path, readings=readings, sensors=[(1, "gas", 6, 1.0, 25.0, 1000.0)]
    )
    assert collect_sorted(
        backfill_hourly_stats(spark, fleet).select("start_ts", "sum")
    )[-1] == (5, 106)
    assert collect_sorted(
        backfill_without_spikes(spark, fleet).select("start_ts", "sum")
    ) == [(1, 1), (3, 3), (5, 5)]


def test_failure_between_table_writes_publishes_neither(
    spark, fleet, target, monkeypatch
):
    write = Draft.write

    def fail_on_second_table(draft, table, df):
        if table == "short_term_stats":
            raise OSError("disk full")
        return write(draft, table, df)

    monkeypatch.setattr(Draft, "write", fail_on_second_table)
    with pytest.raises(OSError, match="disk full"):
        backfill_short_term_stats(spark, fleet, target)
    assert (
        collect_sorted(Target(spark, target).release().read("hourly_stats"))
        == HOURLY_ROWS
    )


@pytest.mark.parametrize(
    "job", [backfill_hourly_stats, backfill_dry_run, backfill_last_load_wins]
)
def test_import_fails_on_missing_fields(spark, fleet, job):
    path = f"{fleet}/hourly_stats.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["sum", "created_ts"]), path)
    with pytest.raises(MissingFieldsError, match="created_ts, sum"):
        job(spark, fleet)


def test_only_first_concurrent_writer_commits(spark, target):
    first_draft = Target(spark, target).draft()
    second_draft = Target(spark, target).draft()
    first_draft.commit(writer="first")
    with pytest.raises(FileExistsError):
        second_draft.commit(writer="second")
    for release_number in range(2, 12):
        assert Target(spark, target).draft().commit().number == release_number
    assert Target(spark, target).release().notes == {"writer": "first"}


def test_incomplete_transaction_is_discarded(spark, fleet, target, caplog):
    readings_df, sensors_df, hourly_df, short_term_df = read_tables(
        spark, fleet, "readings", "sensors", *GRAIN_TABLES.values()
    )
    stage_changes(
        Target(spark, target),
        readings_df,
        sensors_df,
        hourly_df,
        short_term_df,
        ImportRules(),
    )
    backfill_last_load_wins(spark, fleet, target)
    assert "Discarding" in caplog.text
    release = Target(spark, target).release()
    assert (
        read_sums(release, "hourly_stats"),
        read_sums(release, "short_term_stats"),
    ) == ([5, 20, 23, 24], [24, 25])
    assert_ids_are_valid(release.read("hourly_stats"))
    with pytest.raises(ValueError, match="No staged changes"):
        apply_staged(Target(spark, target), hourly_df, short_term_df)


def test_jdbc_import_stages_changes_and_applies_them_idempotently(
    spark, fleet, target, monkeypatch
):
    # Use an in-memory database in place of the server and Spark's JDBC connection to it.
    def fake_read(session, options, source, table, site_id):
        assert options == {"url": "made up"}
        return make_df(
            session,
            table,
            conn.execute(f"SELECT id, {site_id}, {RECORDED_FIELDS} FROM {source}"),
        )

    def fake_load(staged, options, site_id):
        for name in (STAGED_UPSERTS, STAGED_OFFSETS):
            staged.read(name).drop("site_id").toArrow().to_pandas().to_sql(
                name, conn, index=False
            )

    monkeypatch.setattr(transaction, "read_database_table", fake_read)
    monkeypatch.setattr(transaction, "load_staging_tables", fake_load)
    with closing(make_household_database(fleet, 2)) as conn:
        backfill_last_load_wins(
            spark, fleet, target, database={"url": "made up", "site_id": "2"}
        )
        conn.executescript(build_apply_script("sqlite") * 2)
        actual_sums = [[row[-2] for row in rows] for rows in read_recorder_tables(conn)]
    assert actual_sums == [[5, 20, 23, 24], [24, 25]]


def test_interrupted_import_exposes_only_committed_batches_and_resumes(
    spark, fleet, target
):
    import_target = Target(spark, target)
    partial_release = BatchedImport(import_target, fleet, 2).run(
        stop_at=(1, "half written")
    )
    for table in GRAIN_TABLES.values():
        assert collect_sorted(
            partial_release.read(table).select("site_id").distinct()
        ) == [(1,), (2,)]

    resumed_import = BatchedImport(import_target, fleet, 7, ImportRules(keep="last"))
    assert list(resumed_import.steps()) == [(1, "half written"), (1, "committed")]
    final_release = import_target.release()
    assert (
        final_release.parts("hourly_stats")["0"]
        == partial_release.parts("hourly_stats")["0"]
    )
    assert (
        read_sums(final_release, "hourly_stats"),
        read_sums(final_release, "short_term_stats"),
    ) == ([5, 10, 13, 14], [14, 15])
    assert_ids_are_valid(final_release.read("hourly_stats"))
    assert list(resumed_import.steps()) == []


def test_jobs_chain_in_place_from_settings_to_restore(spark, fleet, target):
    resolve_sensor_settings(spark, fleet, fleet)
    corrections_df = (
        read_table(spark, fleet, "sensors")
        .where("channel = 'gas'")
        .select("site_id", "correction")
    )
    assert collect_sorted(corrections_df) == [(1, 1), (2, 1000), (3, 1), (4, 1)]
    snapshot_sensor_stats(spark, fleet, target)
    assert compare_snapshots(spark, fleet, target).isEmpty()

    backfill_short_term_stats(spark, fleet, fleet)
    diff_counts_df = compare_snapshots(spark, fleet, target).groupBy("side").count()
    assert collect_sorted(diff_counts_df) == [
        ("new_only", 6 * len(SITES)),
        ("old_only", 4 * len(SITES)),
    ]

    restore_from_snapshot(spark, fleet, fleet, target)
    assert [
        collect_sorted(df) for df in read_tables(spark, fleet, *GRAIN_TABLES.values())
    ] == [HOURLY_ROWS, SHORT_TERM_ROWS]


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(get_checkpoint_folder(make_fake_session("local[2]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_folder(make_fake_session(master))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_table_dir(materialize(spark.range(1), "outside"))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(1), "inside"))
    assert outer_dir.is_relative_to(get_checkpoint_folder(spark).removeprefix("file:"))
    assert outer_dir.exists() and not scoped_dir.exists()
