"""Load raw uploads into the staging table, or import them end to end into the statistics tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.text import map_values_to_expressions
from meterspark.layouts import Layout
from meterspark.operators.relational import derive, aggregate_by, union
from meterspark.operators.staging import DEFAULT_NOW, append_sources, assign_reading_ids
from meterspark.operators.timeline import ImportRules
from meterspark.plans.backfill.imports import StatisticsImport
from meterspark.plans.exports.prepare import (
    ALL_LAYOUTS,
    prepare_uploads,
    read_sites_if_needed,
)
from meterspark.plans.publishing import union_grains, open_target
from meterspark.plans.staging.delivery import stage_series_files
from meterspark.schemas import SERIES_KEYS, STATISTICS_COLUMNS, TABLE_SCHEMAS
from meterspark.sources.tables import read_table
from meterspark.sources.targets import Draft
from meterspark.sources.uploads import STORES, Uploads, read_uploads
from meterspark.workspace import allocate_scratch_folder, scratch_scope

STAGED_FILES = "staged_files"


def _prepare_lines(
    draft: Draft, data_dir: str, layouts: Sequence[Layout], uploads: Uploads | None
) -> list[DataFrame]:
    """Prepare exports and series files in a draft, and return their lines split into text and binary uploads."""
    spark = draft.target.spark
    uploads = uploads or read_uploads(spark, data_dir, STORES)
    export_lines = prepare_uploads(
        draft, uploads, layouts, read_sites_if_needed(spark, data_dir, layouts)
    )
    series_lines = stage_series_files(draft, uploads["text"]).withColumnRenamed(
        "line_no", "position"
    )
    lines = union([export_lines, series_lines]).selectExpr(
        *SERIES_KEYS, "double(ts) AS ts", "value", "layout", "file_id", "position"
    )
    is_binary = map_values_to_expressions(
        "layout", {layout.name: layout.store == "binary" for layout in layouts}
    )
    return [lines.filter(f"({is_binary}) IS NOT TRUE"), lines.filter(is_binary)]


def prepare_readings(
    draft: Draft, data_dir: str, layouts: Sequence[Layout], uploads: Uploads | None
) -> DataFrame:
    """Prepare uploads in a draft and return readings in load order: text before binary, then by file and position."""
    lines_by_store = _prepare_lines(draft, data_dir, layouts, uploads)
    return append_sources(
        *(
            derive(lines, reading_id="struct(file_id, position)")
            for lines in lines_by_store
        )
    )


def _register_unstaged_lines(draft: Draft, lines: DataFrame) -> DataFrame:
    """Return the lines of files whose fingerprint no earlier run has staged, and record those files as staged."""
    row_hash = f"xxhash64({', '.join(SERIES_KEYS)}, layout, position, ts, value)"
    fingerprints = aggregate_by(
        lines, ["site_id", "file_id"], fingerprint=f"bit_xor({row_hash})"
    )
    if STAGED_FILES in draft:
        fingerprints = fingerprints.join(
            draft.read(STAGED_FILES), ["site_id", "fingerprint"], "left_anti"
        )
    return lines.join(
        draft.upsert(STAGED_FILES, fingerprints, keys=()),
        ["site_id", "file_id"],
        "left_semi",
    )


def stage_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    layouts: Sequence[Layout] = ALL_LAYOUTS,
    uploads: Uploads | None = None,
) -> DataFrame:
    """Prepare uploads and append them to the ``readings`` staging table for validation before import.

    Each file becomes one load, with text uploads before binary uploads. Returns the new readings. The
    ``staged_files`` table stores a fingerprint of each file's lines, so later runs append only files that
    are new, or whose lines have changed because an older file shifted their running total.
    """
    existing_readings = read_table(spark, data_dir, "readings")
    draft = open_target(spark, target, data_dir, readings=existing_readings).draft()
    max_id_exprs = ("coalesce(max(reading_id), 0)", "coalesce(max(load_id), 0)")
    appended = []
    with scratch_scope(spark):
        for lines in _prepare_lines(draft, data_dir, layouts, uploads):
            last_reading_id, last_load_id = (
                draft.read("readings").selectExpr(*max_id_exprs).first()
            )
            readings = assign_reading_ids(
                _register_unstaged_lines(draft, lines), last_reading_id, last_load_id
            )
            timestamped = readings.selectExpr(
                *TABLE_SCHEMAS["readings"], "current_timestamp() AS loaded_at"
            )
            appended.append(
                draft.append(
                    "readings", union([existing_readings.filter("false"), timestamped])
                )
            )
        draft.commit()
    return union(appended).select(*TABLE_SCHEMAS["readings"])


def import_exports_end_to_end(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
    dry_run: bool = False,
    layouts: Sequence[Layout] = ALL_LAYOUTS,
    uploads: Uploads | None = None,
) -> DataFrame:
    """Prepare uploads, import them, and publish series, reports and both statistics tables as one release.

    Readings with the same timestamp are deduplicated by keeping the first: text uploads before binary, then by
    file and position. Returns both tables. A dry run writes to a scratch folder and does not modify ``target``.
    """
    job = StatisticsImport(
        spark,
        data_dir,
        allocate_scratch_folder(spark, "dry-run") if dry_run else target,
    )
    readings = prepare_readings(job.draft, data_dir, layouts, uploads)
    return union_grains(job.publish(readings, ImportRules(now))).select(
        "grain", *STATISTICS_COLUMNS
    )
