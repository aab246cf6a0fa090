"""Deliver an import to each household as a replacement database file or a SQL script."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.text import literal
from meterspark.layouts import Layout
from meterspark.operators.migration import map_settings_to_files
from meterspark.operators.relational import derive, lookup_join, aggregate_by, union
from meterspark.operators.settings import unhandled_settings
from meterspark.operators.staging import DEFAULT_NOW
from meterspark.operators.timeline import ImportRules
from meterspark.operators.upsert import ROW_KEYS, compute_import_changes
from meterspark.plans.backfill.end_to_end import prepare_readings
from meterspark.plans.exports.prepare import ALL_LAYOUTS
from meterspark.plans.publishing import register_source_tables, report_issues
from meterspark.schemas import CHANNEL_KEYS, GRAIN_TABLES, TABLE_SCHEMAS
from meterspark.sources.backups import find_databases, write_updated_databases
from meterspark.sources.named_files import write_named_files
from meterspark.sources.recorder_files import (
    KEY_FIELDS,
    check_schemas,
    describe_databases,
    read_databases,
    update_databases,
)
from meterspark.sources.recorder_scripts import read_scripts, write_change_scripts
from meterspark.sources.recorder_source import scan_databases
from meterspark.sources.storage import Folder
from meterspark.sources.tables import read_table, read_tables
from meterspark.sources.targets import Draft, Target
from meterspark.sources.uploads import SITE_ID_PATTERN, Uploads
from meterspark.workspace import materialize, scratch_scope

_FILE_KEYS = ["site_id", "file_id"]


def _select_latest_usable_files(draft: Draft, file_metadata: DataFrame) -> DataFrame:
    """Return the metadata of each site's latest file that is usable for an import.

    Unusable files and untested schema versions are reported.
    """
    file_metadata = materialize(file_metadata, "described-files")
    validation_results = derive(
        check_schemas(file_metadata).join(
            file_metadata.select(*_FILE_KEYS, "sound_keys"), _FILE_KEYS
        ),
        issue="if(status IN ('ok', 'untested_version') AND NOT sound_keys, 'unsound_keys', status)",
    )
    report_issues(
        draft,
        "file_issues",
        validation_results.filter("issue != 'ok'").drop("status", "sound_keys"),
    )
    latest_files = aggregate_by(
        validation_results.filter("issue IN ('ok', 'untested_version')"),
        ["site_id"],
        file_id="max(file_id)",
    )
    return materialize(
        file_metadata.join(latest_files, _FILE_KEYS, "left_semi"), "chosen-files"
    )


def _extract_file_catalogues(selected_files: DataFrame) -> DataFrame:
    return selected_files.selectExpr("site_id", "inline(catalogue)")


def _resolve_file_settings(
    draft: Draft, selected_files: DataFrame, data_dir: str
) -> DataFrame:
    """Map the fleet's settings to the sensor ids in the selected files, and report unusable settings."""
    sensors, catalogue = read_tables(
        selected_files.sparkSession, data_dir, "sensors", "stats_meta"
    )
    settings = map_settings_to_files(
        sensors.join(selected_files, "site_id", "left_semi"),
        catalogue,
        _extract_file_catalogues(selected_files),
    )
    settings = materialize(settings, "own-settings")
    unmatched = settings.filter("sensor_id IS NULL").selectExpr(
        *CHANNEL_KEYS, "'sensor_not_in_file' AS issue"
    )
    report_issues(draft, "unmatched_settings", unmatched)
    matched = settings.filter("sensor_id IS NOT NULL")
    report_issues(draft, "unhandled_settings", unhandled_settings(matched))
    return matched


def _publish_inputs(
    draft: Draft, files: DataFrame, selected_files: DataFrame, data_dir: str
) -> str:
    """Publish the files' tables and the fleet's readings and settings as a data directory, and return its path."""
    spark = files.sparkSession
    inputs_draft = Target(spark, f"{draft.target.location}/recorded").draft()
    register_source_tables(
        inputs_draft, data_dir, readings=read_table(spark, data_dir, "readings")
    )
    for grain, table in GRAIN_TABLES.items():
        inputs_draft.write(
            table,
            read_databases(files, (grain,), KEY_FIELDS).select(*TABLE_SCHEMAS[table]),
        )
    inputs_draft.write("stats_meta", _extract_file_catalogues(selected_files))
    inputs_draft.write(
        "sensors", _resolve_file_settings(draft, selected_files, data_dir)
    )
    return inputs_draft.commit().target.location


def _mark_inserted(
    updated_stats: DataFrame, changes: DataFrame, *file_columns: str
) -> DataFrame:
    inserted_rows = changes.filter("action = 'insert'").selectExpr(
        "grain", *ROW_KEYS, "true AS inserted"
    )
    value_exprs = (
        "created_ts",
        "state",
        "sum",
        "coalesce(inserted, false) AS inserted",
    )
    flagged_stats = updated_stats.join(inserted_rows, ["grain", *ROW_KEYS], "left")
    return flagged_stats.selectExpr(
        *_FILE_KEYS, *file_columns, "grain", *KEY_FIELDS, *value_exprs
    )


def import_into_recorder_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Import into a copy of each household's database file, producing a drop-in replacement for the original.

    Sensors are matched by name and unit. The file's tables are published as the data directory
    ``<target>/recorded``, which all other import jobs can also use. The copies are listed in
    ``database_manifest``, and the uploads are not modified. Returns both statistics tables of every
    copy, with new rows flagged as ``inserted``.
    """
    draft = Target(spark, target).draft()
    with scratch_scope(spark):
        uploads = read_table(spark, data_dir, "recorder_files")
        selected_files = _select_latest_usable_files(draft, describe_databases(uploads))
        files = materialize(
            uploads.join(selected_files, _FILE_KEYS, "left_semi"), "chosen-contents"
        )
        recorded_dir = _publish_inputs(draft, files, selected_files, data_dir)
        readings, sensors, *statistics = read_tables(
            spark, recorded_dir, "readings", "sensors", *GRAIN_TABLES.values()
        )
        changes = draft.write(
            "changes",
            compute_import_changes(readings, sensors, *statistics, ImportRules(now)),
        )
        updated_files = draft.write("updated_files", update_databases(files, changes))
        report_issues(
            draft,
            "unchanged_files",
            updated_files.filter("issue IS NOT NULL").drop("content"),
        )
        folder = draft.reserve("database_files")
        manifest = write_named_files(
            derive(updated_files, chunk="0L"),
            _FILE_KEYS,
            folder,
            lambda key: f"site_id={key['site_id']}/recorder.db",
            lambda rows: rows["content"],
        )
        draft.write(
            "database_manifest",
            derive(manifest, folder=literal(folder)).drop("line_count"),
        )
        draft.commit(now=now)
    return _mark_inserted(read_databases(updated_files, required=KEY_FIELDS), changes)


def import_into_backups(
    spark: SparkSession,
    data_dir: str,
    backups: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
    layouts: Sequence[Layout] = ALL_LAYOUTS,
    uploads: Uploads | None = None,
    site: int | str = SITE_ID_PATTERN,
) -> DataFrame:
    """Build replacement databases by importing provider exports into copies of backups or database files on disk.

    ``backups`` is a path or glob pattern; each site's latest usable file is used. Settings and sensor names
    are read from ``data_dir``, as are the exports unless ``uploads`` is given. Databases are never loaded into
    memory or modified in place. The copies are plain database files, listed in ``database_manifest``. Returns
    both statistics tables as read back from every copy, with new rows flagged as ``inserted``.
    """
    draft = Target(spark, target).draft()
    extract_dir = Folder(spark, draft.new_folder("unpacked"))
    with scratch_scope(spark):
        selected_files = _select_latest_usable_files(
            draft, find_databases(spark, backups, extract_dir.location, site)
        )
        sensors = _resolve_file_settings(draft, selected_files, data_dir)
        statistics = [
            materialize(
                scan_databases(selected_files, f"grain = '{grain}'").select(
                    *TABLE_SCHEMAS[table]
                ),
                table,
            )
            for grain, table in GRAIN_TABLES.items()
        ]
        readings = prepare_readings(draft, data_dir, layouts, uploads)
        changes = draft.write(
            "changes",
            compute_import_changes(readings, sensors, *statistics, ImportRules(now)),
        )
        updated_files = write_updated_databases(
            selected_files, changes, draft.reserve("database_files")
        )
        manifest = draft.write("database_manifest", updated_files)
        report_issues(draft, "unchanged_files", manifest.filter("issue IS NOT NULL"))
        draft.commit(now=now)
    extract_dir.remove()
    updated_stats = lookup_join(
        scan_databases(manifest), manifest.select("site_id", "packaging"), ["site_id"]
    )
    return _mark_inserted(updated_stats, changes, "packaging")


def write_recorder_scripts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
    dialect: str = "sqlite",
) -> DataFrame:
    """Write the import as one SQL script per household, and return the statements read back from the scripts.

    The fleet's tables are not modified. ``script_manifest`` lists each site's latest script, so a run
    on a subset of sites keeps the other sites' scripts.
    """
    readings, sensors, *statistics = read_tables(
        spark, data_dir, "readings", "sensors", *GRAIN_TABLES.values()
    )
    draft = Target(spark, target).draft()
    with scratch_scope(spark):
        report_issues(draft, "unhandled_settings", unhandled_settings(sensors))
        changes = compute_import_changes(
            readings, sensors, *statistics, ImportRules(now)
        )
        folder = draft.reserve("scripts")
        # The hourly changes are already materialized.
        materialized_changes = union(
            [
                changes.filter("grain = 'hourly'"),
                materialize(changes.filter("grain != 'hourly'"), "changes"),
            ]
        )
        written_scripts = draft.upsert(
            "script_manifest",
            write_change_scripts(materialized_changes, folder, dialect),
            ["site_id"],
        )
        draft.commit(now=now)
    return read_scripts(spark, [] if written_scripts.isEmpty() else [folder])
