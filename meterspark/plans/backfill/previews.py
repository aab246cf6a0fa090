"""Preview and audit an import without publishing anything."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.accounting import count_reading_outcomes
from meterspark.operators.staging import DEFAULT_NOW
from meterspark.operators.timeline import (
    TIMELINE_INPUT_COLUMNS,
    ImportRules,
    build_timeline,
    profile_import,
)
from meterspark.operators.upsert import (
    backfill_hourly,
    summarize_hourly_changes,
    preview_import,
    preview_rerun,
)
from meterspark.schemas import CHANNEL_KEYS, SENSOR_KEYS
from meterspark.sources.tables import read_tables
from meterspark.workspace import materialize


def backfill_dry_run(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Count the rows that the import would insert, update and shift for each configured channel."""
    readings, sensors, hourly, short_term = read_tables(
        spark, data_dir, "readings", "sensors", "hourly_stats", "short_term_stats"
    )
    timeline = build_timeline(
        readings, sensors, hourly.select(*TIMELINE_INPUT_COLUMNS), ImportRules(now)
    )
    change_summary = materialize(
        summarize_hourly_changes(timeline, short_term), "import-effects"
    )
    return preview_import(change_summary, sensors, hourly, short_term)


def import_boundaries(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Return each handled channel's first daily, high-resolution and recorded timestamps, and its baseline timestamp."""
    readings, sensors, hourly = read_tables(
        spark, data_dir, "readings", "sensors", "hourly_stats"
    )
    first_ts_exprs = (
        f"first_{origin} AS first_{origin}_ts" for origin in ("low", "high", "recorded")
    )
    bounds = profile_import(readings, sensors, hourly, ImportRules(now)).bounds
    return bounds.selectExpr(
        *CHANNEL_KEYS, "metadata_id AS sensor_id", *first_ts_exprs, "baseline_ts"
    )


def backfill_rerun_check(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Check idempotency by reporting, per sensor, whether a second import would add or change any rows."""
    readings, sensors, hourly = read_tables(
        spark, data_dir, "readings", "sensors", "hourly_stats"
    )
    rules = ImportRules(now)
    first_import = backfill_hourly(
        readings, sensors, hourly.select(*TIMELINE_INPUT_COLUMNS), rules
    )
    return preview_rerun(
        readings, sensors, materialize(first_import, "first-import"), rules
    )


def timeline_repair_audit(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Return a row-level audit of the import: origin, usage before and after repair, and the rule applied."""
    readings, sensors, hourly = read_tables(
        spark, data_dir, "readings", "sensors", "hourly_stats"
    )
    return build_timeline(
        readings, sensors, hourly.select(*TIMELINE_INPUT_COLUMNS), ImportRules(now)
    ).selectExpr(
        *SENSOR_KEYS,
        "start_ts AS ts",
        "origin",
        "state AS value",
        "raw_delta",
        "delta",
        "repair",
        "new_sum",
    )


def import_row_accounting(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Count each channel's staged readings by outcome: inserted, or the reason they are skipped."""
    return count_reading_outcomes(
        *read_tables(spark, data_dir, "readings", "sensors", "hourly_stats"), now
    )
