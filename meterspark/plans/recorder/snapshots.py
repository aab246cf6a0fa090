"""Snapshot, compare, restore and export recorded statistics."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.crowding import detect_skewed_sites
from meterspark.operators.relational import derive
from meterspark.operators.snapshots import (
    changes_since,
    current_rows,
    plan_restore,
    recorded_series,
    select_sensors,
)
from meterspark.operators.upsert import apply_changes, measure_offsets
from meterspark.plans.publishing import open_target
from meterspark.schemas import CHANNEL_KEYS, GRAIN_TABLES, get_table_ddl
from meterspark.sources.series_files import write_series
from meterspark.sources.tables import read_table, read_tables
from meterspark.sources.targets import Target
from meterspark.workspace import scratch_scope


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files of a snapshot."""
    return spark.read.csv(
        folder,
        get_table_ddl("stats_snapshot"),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_snapshot(
    spark: SparkSession, data_dir: str, snapshot_target: str | None
) -> DataFrame:
    """Read the snapshot in ``snapshot_target``, or the fleet's ``stats_snapshot`` table if no target is given."""
    if snapshot_target is None:
        return read_table(spark, data_dir, "stats_snapshot")
    return read_snapshot_files(
        spark, Target(spark, snapshot_target).release().folder("snapshot_files")
    )


def snapshot_sensor_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Back up the configured sensors' rows in both statistics tables to CSV before an import; return the snapshot."""
    current_stats = current_rows(*read_tables(spark, data_dir, *GRAIN_TABLES.values()))
    draft = Target(spark, target).draft()
    snapshot = select_sensors(current_stats, read_table(spark, data_dir, "sensors"))
    snapshot.write.csv(draft.reserve("snapshot_files"), header=True)
    return read_snapshot_files(spark, draft.commit().folder("snapshot_files"))


def compare_snapshots(
    spark: SparkSession, data_dir: str, snapshot_target: str | None = None
) -> DataFrame:
    """List the rows that differ between a snapshot and the current statistics, including rows missing from either.

    The snapshot is the fleet's table, or the one that :func:`snapshot_sensor_stats` wrote to a target.
    """
    current_stats = current_rows(*read_tables(spark, data_dir, *GRAIN_TABLES.values()))
    return changes_since(read_snapshot(spark, data_dir, snapshot_target), current_stats)


def restore_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    snapshot_target: str | None = None,
) -> DataFrame:
    """Roll back the snapshot's sensors in both statistics tables, publish them, and return the action per row."""
    tables = {name: read_table(spark, data_dir, name) for name in GRAIN_TABLES.values()}
    snapshot = read_snapshot(spark, data_dir, snapshot_target)
    draft = open_target(spark, target, data_dir, **tables).draft()
    actions = draft.write(
        "restore_actions", plan_restore(snapshot, current_rows(*tables.values()))
    )
    for grain, name in GRAIN_TABLES.items():
        draft.write(
            name, apply_changes(tables[name], actions.filter(f"grain = '{grain}'"))
        )
    return draft.commit().read("restore_actions")


def export_sensor_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the configured sensors' recorded readings as series files that another installation can import."""
    hourly, sensors = read_tables(spark, data_dir, "hourly_stats", "sensors")
    history = recorded_series(hourly, sensors)
    draft = Target(spark, target).draft()
    with scratch_scope(spark):
        write_series(
            draft,
            derive(history, resolution="'high'"),
            ["start_ts"],
            detect_skewed_sites(hourly),
        )
    draft.commit()
    return history.select(*CHANNEL_KEYS, "ts", "value")


def short_term_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sensor's offset between the five-minute and hourly sums, before any import."""
    return measure_offsets(*read_tables(spark, data_dir, *GRAIN_TABLES.values()))
