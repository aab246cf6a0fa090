"""Transactional import for server databases: stage the changes, then apply them atomically.

The two staging tables use flat schemas with primitive types. This module applies them to a target's tables.
A single household's rows can also be loaded into its database and applied there by the SQL script
published alongside the staging tables.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.numbers import difference
from meterspark.operators.relational import derive
from meterspark.operators.settings import unhandled_settings
from meterspark.operators.staging import DEFAULT_NOW
from meterspark.operators.timeline import (
    TIMELINE_INPUT_COLUMNS,
    ImportRules,
    build_timeline,
)
from meterspark.operators.upsert import (
    ROW_KEYS,
    apply_changes,
    find_anchors,
    rebuild_hourly_rows,
    shift_short_term,
)
from meterspark.plans.publishing import open_target, report_issues
from meterspark.schemas import GRAIN_TABLES
from meterspark.sources.jdbc import (
    STAGED_OFFSETS,
    STAGED_UPSERTS,
    build_apply_script,
    load_staging_tables,
    read_database_table,
)
from meterspark.sources.recorder_files import RECORDER_TABLES
from meterspark.sources.storage import Folder
from meterspark.sources.tables import read_tables
from meterspark.sources.targets import Release, Target
from meterspark.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def discard_pending_changes(target: Target) -> None:
    """Discard changes that a previous attempt staged but never applied."""
    draft = target.draft()
    if draft.notes.get("transaction") == "staged":
        log.warning(
            "Discarding the changes that an unfinished import staged in %s",
            target.location,
        )
        draft.withdraw(STAGED_UPSERTS, STAGED_OFFSETS)
        draft.commit(transaction="discarded")


def stage_changes(
    target: Target,
    readings: DataFrame,
    sensors: DataFrame,
    hourly: DataFrame,
    short_term: DataFrame,
    rules: ImportRules,
) -> Release:
    """Stage the hourly upserts and each sensor's five-minute offset without modifying the statistics tables."""
    draft = target.draft()
    with scratch_scope(target.spark):
        timeline = build_timeline(
            readings,
            sensors,
            hourly.select(*TIMELINE_INPUT_COLUMNS, "created_ts"),
            rules,
        )
        changed = rebuild_hourly_rows(timeline, rules).filter("action != 'keep'")
        upserts = draft.write(
            STAGED_UPSERTS,
            changed.select(*ROW_KEYS, "action", "created_ts", "state", "sum"),
        )
    offsets = derive(
        find_anchors(upserts, short_term),
        sum_offset=difference("hourly_sum", "short_term_sum", 6),
    )
    draft.write(STAGED_OFFSETS, offsets.filter("sum_offset IS NOT NULL"))
    Folder(target.spark, draft.reserve("staging_script")).create_text(
        "apply.sql", build_apply_script()
    )
    report_issues(draft, "unhandled_settings", unhandled_settings(sensors))
    return draft.commit(transaction="staged", now=rules.now)


def apply_staged(target: Target, hourly: DataFrame, short_term: DataFrame) -> Release:
    """Apply the staged changes and publish both statistics tables atomically."""
    draft = target.draft()
    if draft.notes.get("transaction") != "staged":
        raise ValueError(f"No staged changes wait in {target.location}")
    draft.write(
        "hourly_stats",
        apply_changes(hourly, draft.read(STAGED_UPSERTS), updated=["sum"]),
    )
    draft.write(
        "short_term_stats", shift_short_term(short_term, draft.read(STAGED_OFFSETS))
    )
    return draft.commit(transaction="applied")


def _stage_in_database(
    target: Target,
    readings: DataFrame,
    sensors: DataFrame,
    rules: ImportRules,
    database: Mapping[str, str],
) -> Release:
    jdbc_options = dict(database)
    site_id = int(jdbc_options.pop("site_id"))
    recorded_tables = [
        read_database_table(
            target.spark, jdbc_options, RECORDER_TABLES[grain], table, site_id
        )
        for grain, table in GRAIN_TABLES.items()
    ]
    discard_pending_changes(target)
    with scratch_scope(target.spark):
        hourly, short_term = (materialize(df, "recorded") for df in recorded_tables)
        site_filter = f"site_id = {site_id}"
        staged_release = stage_changes(
            target,
            readings.filter(site_filter),
            sensors.filter(site_filter),
            hourly,
            short_term,
            rules,
        )
    load_staging_tables(staged_release, jdbc_options, site_id)
    return staged_release


def backfill_last_load_wins(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
    database: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import in one transaction, with later loads overriding earlier ones, and return the upserted rows.

    To import into a household's server database instead of the fleet's tables, pass its JDBC options and
    ``site_id`` as ``database``. The statistics are then read from that database and the staging tables are
    loaded into it, to be applied by the published script.
    """
    readings, sensors = read_tables(spark, data_dir, "readings", "sensors")
    rules = ImportRules(now, keep="last", baseline="leading")
    if database:
        return _stage_in_database(
            Target(spark, target), readings, sensors, rules, database
        ).read(STAGED_UPSERTS)
    hourly, short_term = read_tables(spark, data_dir, *GRAIN_TABLES.values())
    output_target = open_target(
        spark, target, data_dir, hourly_stats=hourly, short_term_stats=short_term
    )
    discard_pending_changes(output_target)
    stage_changes(output_target, readings, sensors, hourly, short_term, rules)
    return apply_staged(output_target, hourly, short_term).read(STAGED_UPSERTS)
