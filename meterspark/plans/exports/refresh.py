"""Incrementally refresh a target's prepared series, so that cost scales with the new uploads."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterspark.layouts import Layout
from meterspark.operators.preparation import (
    PREPARED_SERIES_KEYS,
    SOURCE_KEYS,
    Prepared,
    prepare_records,
)
from meterspark.operators.relational import lookup_join, union
from meterspark.operators.upload_checks import find_unknown_layouts
from meterspark.plans.exports.prepare import (
    ALL_LAYOUTS,
    decode_and_materialize,
    publish_series,
    read_sites_if_needed,
)
from meterspark.plans.exports.running_totals import (
    RunningTotals,
    supports_incremental_update,
)
from meterspark.sources.series_files import (
    MANIFEST_TABLE,
    read_back_files,
    read_back_series,
)
from meterspark.sources.targets import Draft, Release, Target
from meterspark.sources.uploads import STORES, Uploads, read_uploads
from meterspark.workspace import materialize, scratch_scope

SEEN_FILES = "seen_files"
CONTROL_TOTALS = "control_totals"


def _prepare_affected_uploads(
    draft: Draft, uploads: Uploads, layouts: Sequence[Layout], sites: DataFrame | None
) -> Prepared:
    """Update the stored running totals for incremental layouts, and fully reprocess the other layouts."""
    results = []
    if incremental_layouts := [
        layout for layout in layouts if supports_incremental_update(layout)
    ]:
        results.append(RunningTotals(draft, uploads, incremental_layouts).extend())
    if full_refresh_layouts := [
        layout for layout in layouts if not supports_incremental_update(layout)
    ]:
        results.append(
            prepare_records(
                decode_and_materialize(uploads, full_refresh_layouts, sites),
                full_refresh_layouts,
            )
        )
    return reduce(Prepared.along_with, results).with_issues(
        find_unknown_layouts(uploads, [*layouts, *ALL_LAYOUTS])
    )


def _select_control_totals(file_stats: DataFrame) -> DataFrame:
    ts_exprs = ("bigint(first_ts) AS first_ts", "bigint(last_ts) AS last_ts")
    return file_stats.selectExpr(
        *PREPARED_SERIES_KEYS, "run_no", "line_count", *ts_exprs, "value_total"
    )


def _read_control_totals(release: Release) -> DataFrame:
    """Read the control totals with a sort-merge join hint; at one row per series, they are too large to broadcast."""
    return release.read(CONTROL_TOTALS).hint("merge")


def _record_control_totals(draft: Draft) -> None:
    """Compute and upsert control totals, reading only the files that have none stored yet."""
    pending_files = draft.read(MANIFEST_TABLE)
    if CONTROL_TOTALS in draft:
        pending_files = pending_files.join(
            _read_control_totals(draft), [*PREPARED_SERIES_KEYS, "run_no"], "left_anti"
        )
    draft.upsert(
        CONTROL_TOTALS,
        _select_control_totals(read_back_files(materialize(pending_files, "unread"))),
        PREPARED_SERIES_KEYS,
    )


def refresh_target(
    target: Target,
    uploads: Uploads,
    layouts: Sequence[Layout] = ALL_LAYOUTS,
    sites: DataFrame | None = None,
    run_no: int | None = None,
) -> Release:
    """Reprocess each site and layout that has a file not seen by an earlier run on the target.

    All of their files are included, so running totals span runs. Only series with output rows are replaced;
    the rest are unchanged, even if their site is now rejected. Nothing is published if there are no new files.
    The run number increments from the previous run unless a scheduler passes its own ``run_no``.
    """
    draft = target.draft()
    new_files = union(
        files.selectExpr(f"'{store}' AS store", "file_id", *SOURCE_KEYS)
        for store, files in uploads.items()
    )
    if SEEN_FILES in draft:
        new_files = new_files.join(
            draft.read(SEEN_FILES), new_files.columns, "left_anti"
        )
        if CONTROL_TOTALS in draft and new_files.isEmpty():
            return target.release()
    affected_sources = (
        draft.upsert(SEEN_FILES, new_files, keys=()).select(*SOURCE_KEYS).distinct()
    )
    if run_no is not None:
        draft.notes["run_no"] = run_no - 1
    affected_uploads = {
        store: lookup_join(files, affected_sources, SOURCE_KEYS, "left_semi")
        for store, files in uploads.items()
    }
    with scratch_scope(target.spark):
        publish_series(
            draft,
            _prepare_affected_uploads(draft, affected_uploads, layouts, sites),
            keep_vanished=True,
        )
        _record_control_totals(draft)
    return draft.commit()


def list_published_series(release: Release) -> DataFrame:
    """List each series file in a release with its run number and control totals computed from the file."""
    return _select_control_totals(read_back_series(release))


def refresh_series(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    layouts: Sequence[Layout] = ALL_LAYOUTS,
    uploads: Uploads | None = None,
) -> DataFrame:
    """Rebuild only the series affected by new uploads, then list all published series.

    Each file's control totals are computed once, by reading it back in the run that wrote it.
    """
    uploads = uploads or read_uploads(spark, data_dir, STORES)
    sites = read_sites_if_needed(spark, data_dir, layouts)
    release = refresh_target(Target(spark, target), uploads, layouts, sites)
    manifest = release.read(MANIFEST_TABLE).select(*PREPARED_SERIES_KEYS, "run_no")
    return manifest.join(_read_control_totals(release), manifest.columns, "left")
