"""Ingest, validate and migrate database files from households' legacy installations."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.crowding import detect_skewed_sites, salted_join
from meterspark.operators.migration import extract_legacy_readings
from meterspark.operators.relational import derive, aggregate_by
from meterspark.operators.settings import handled_sensors
from meterspark.operators.staging import DEFAULT_NOW
from meterspark.operators.timeline import ImportRules
from meterspark.plans.backfill.imports import StatisticsImport
from meterspark.plans.publishing import report_issues
from meterspark.schemas import CHANNEL_KEYS, SENSOR_KEYS
from meterspark.sources.recorder_files import (
    check_schemas,
    describe_databases,
    read_databases,
    skipped_tables,
)
from meterspark.sources.tables import read_table, read_tables
from meterspark.sources.targets import Target
from meterspark.workspace import materialize, scratch_scope


def validate_recorder_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every database file has the tested schema version and the columns required by the import."""
    return check_schemas(
        describe_databases(read_table(spark, data_dir, "recorder_files"))
    )


def read_recorder_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the statistics from all database files as one fleet-wide table, and report skipped tables."""
    files = read_table(spark, data_dir, "recorder_files")
    draft = Target(spark, target).draft()
    draft.write("recorded_statistics", read_databases(files).drop("mean"))
    report_issues(draft, "skipped_tables", skipped_tables(describe_databases(files)))
    return draft.commit().read("recorded_statistics")


def migrate_recorder_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Import each sensor's hourly history from its site's legacy database, and return those sensors' hourly rows.

    Sensors with no history in the file are reported and left unchanged.
    """
    job = StatisticsImport(spark, data_dir, target, short_term=False)
    files, catalogue = read_tables(spark, data_dir, "recorder_files", "stats_meta")
    report_issues(
        job.draft,
        "unusable_files",
        skipped_tables(describe_databases(files)).filter("grain = 'hourly'"),
    )
    with scratch_scope(spark):
        legacy_hourly = materialize(read_databases(files, ("hourly",)), "former-hours")
        readings = materialize(
            extract_legacy_readings(legacy_hourly, job.sensors, catalogue),
            "former-readings",
        )
        sensors_with_counts = job.sensors.join(
            aggregate_by(readings, CHANNEL_KEYS, hours="count(*)"),
            list(CHANNEL_KEYS),
            "left",
        )
        unmatched = sensors_with_counts.filter("hours IS NULL").selectExpr(
            *CHANNEL_KEYS, "sensor_id", "'no_former_history' AS issue"
        )
        report_issues(job.draft, "unmatched_sensors", unmatched)

        # Both installations use the same unit, so no correction is needed. Keep every channel that
        # references a matched sensor, so that sensors shared between channels are still detected.
        affected_sensors = job.sensors.join(
            sensors_with_counts.filter("hours > 0"),
            ["site_id", "sensor_id"],
            "left_semi",
        )
        settings = job.draft.write(
            "migration_settings", derive(affected_sensors, correction="1D")
        )
        release = job.publish(readings, ImportRules(now), settings)
    hourly = release.read("hourly_stats")
    return salted_join(
        hourly,
        handled_sensors(settings),
        SENSOR_KEYS,
        detect_skewed_sites(hourly),
        "left_semi",
    ).selectExpr(
        *SENSOR_KEYS,
        "start_ts",
        "state",
        "sum",
        f"id >= {job.first_new_id} AS inserted",
    )
