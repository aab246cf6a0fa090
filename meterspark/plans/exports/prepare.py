"""Convert provider exports to cumulative series and publish them with their CSV files and an issue report.

Each release contains the ``series`` table, one ``epoch,value`` file per series (listed with its folder in
``series_manifest``) and ``preparation_issues``, which records what the last run skipped and why.
Runs against the same target are incremental: each replaces only the sites and layouts it produces output for.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterspark import presets
from meterspark.functions.times import PeakHours
from meterspark.layouts import Layout
from meterspark.operators.preparation import (
    FILE_ORDER,
    PREPARED_SERIES_KEYS,
    SOURCE_KEYS,
    Prepared,
    aggregate_hourly_intervals,
    prepare_records,
)
from meterspark.operators.relational import derive
from meterspark.operators.upload_checks import find_unknown_layouts
from meterspark.plans.publishing import report_issues
from meterspark.schemas import CHANNEL_KEYS, SERIES_KEYS
from meterspark.sources.records import read_records
from meterspark.sources.series_files import MANIFEST_TABLE, write_series_folder
from meterspark.sources.tables import read_table
from meterspark.sources.targets import Draft, Target
from meterspark.sources.uploads import Uploads, read_uploads
from meterspark.workspace import materialize, scratch_scope

ALL_LAYOUTS = tuple(presets.LAYOUTS.values())


def publish_series(
    draft: Draft, prepared: Prepared, keep_vanished: bool = False
) -> DataFrame:
    """Upsert prepared series and their files into a draft as one run, report issues, and return the written rows.

    If a site and layout produce fewer series than in an earlier run, the stale series are deleted unless
    ``keep_vanished`` is set.
    """
    if not draft.has_runs(MANIFEST_TABLE):
        draft.withdraw("series", MANIFEST_TABLE)
    run_no = draft.notes["run_no"] = draft.notes.get("run_no", 0) + 1
    series = draft.upsert(
        "series", derive(prepared.rows, ts="double(ts)"), PREPARED_SERIES_KEYS
    )
    files = derive(
        write_series_folder(draft, series, FILE_ORDER, prepared.crowded),
        run_no=str(run_no),
    )
    had_series = MANIFEST_TABLE in draft
    written_files = draft.upsert(MANIFEST_TABLE, files, PREPARED_SERIES_KEYS)
    if had_series and not keep_vanished:
        stale_series = (
            draft.read(MANIFEST_TABLE)
            .filter(f"run_no < {run_no}")
            .join(written_files, list(SOURCE_KEYS), "left_semi")
        )
        for table in ("series", MANIFEST_TABLE):
            draft.upsert(
                table,
                draft.read(table, "false"),
                PREPARED_SERIES_KEYS,
                outdated=stale_series,
            )
    report_issues(draft, "preparation_issues", prepared.issues)
    return series


def decode_and_materialize(
    uploads: Uploads, layouts: Sequence[Layout], sites: DataFrame | None
) -> DataFrame:
    """Decode the uploads of the given layouts and materialize the records."""
    records = read_records(uploads, layouts, sites).drop("line")
    return materialize(
        records, "records", partition_by="layout" if len(layouts) > 1 else None
    )


def prepare_uploads(
    draft: Draft,
    uploads: Uploads,
    layouts: Sequence[Layout],
    sites: DataFrame | None = None,
    raw_times: bool = False,
) -> DataFrame:
    """Prepare the uploads of the given layouts, write them to a draft, and return the new series."""
    with scratch_scope(draft.target.spark):
        prepared = prepare_records(
            decode_and_materialize(uploads, layouts, sites), layouts, raw_times
        )
        series = publish_series(
            draft,
            prepared.with_issues(
                find_unknown_layouts(uploads, [*layouts, *ALL_LAYOUTS])
            ),
        )
    return series if raw_times else derive(series, ts="bigint(ts)")


def read_sites_if_needed(
    spark: SparkSession, data_dir: str, layouts: Sequence[Layout]
) -> DataFrame | None:
    """Read the sites table if any layout uses local time; otherwise return None."""
    return (
        read_table(spark, data_dir, "sites")
        if any(layout.local_time for layout in layouts)
        else None
    )


def _prepare(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    layouts: Sequence[Layout],
    uploads: Uploads | None = None,
    raw_times: bool = False,
) -> DataFrame:
    uploads = uploads or read_uploads(
        spark, data_dir, (layout.store for layout in layouts)
    )
    draft = Target(spark, target).draft()
    series = prepare_uploads(
        draft,
        uploads,
        layouts,
        read_sites_if_needed(spark, data_dir, layouts),
        raw_times,
    )
    draft.commit()
    return series


def prepare_layout(
    spark: SparkSession,
    data_dir: str,
    layout: Layout,
    target: str | None = None,
    uploads: Uploads | None = None,
) -> DataFrame:
    """Prepare the uploads of one layout, reading them from ``data_dir`` unless ``uploads`` is given."""
    return _prepare(spark, data_dir, target, [layout], uploads).select(
        *CHANNEL_KEYS, "ts", "value"
    )


def prepare_all_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    layouts: Sequence[Layout] = ALL_LAYOUTS,
    uploads: Uploads | None = None,
) -> DataFrame:
    """Prepare a fleet's mixed uploads in one run, parsing each according to its layout.

    To prepare files that match a pattern instead of the fleet's tables, pass ``read_upload_files(...)`` as ``uploads``.
    """
    return _prepare(spark, data_dir, target, layouts, uploads).select(
        *PREPARED_SERIES_KEYS, "ts", "value"
    )


def prepare_daily_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Prepare a supplier's semicolon-delimited files with daily readings of the four electricity registers."""
    return prepare_layout(spark, data_dir, presets.DAILY_CSV, target)


def prepare_coop_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Prepare a cooperative's daily register files, which have quoted headers and extra columns."""
    return prepare_layout(spark, data_dir, presets.COOP_CSV, target)


def prepare_grid_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Prepare a grid operator's files, in which the meter number distinguishes electricity from gas."""
    return prepare_layout(spark, data_dir, presets.GRID_CSV, target)


def prepare_interval_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert labelled hourly usage rows to one cumulative series per electricity tariff and one for gas."""
    return prepare_layout(spark, data_dir, presets.INTERVAL_CSV, target)


def prepare_inverter_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert hourly inverter reports to a cumulative solar series, plus two grid series where measured."""
    return prepare_layout(spark, data_dir, presets.INVERTER_CSV, target)


def prepare_inverter_dual_tariff(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    peak: PeakHours = PeakHours(),
    uploads: Uploads | None = None,
) -> DataFrame:
    """Convert hourly inverter reports to cumulative series, splitting grid usage into peak and off-peak."""
    return prepare_layout(
        spark, data_dir, presets.inverter_dual_tariff(peak), target, uploads
    )


def prepare_local_times(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    uploads: Uploads | None = None,
) -> DataFrame:
    """Convert solar reports in each site's local time to cumulative series aligned with the recorded UTC hours."""
    return prepare_layout(
        spark, data_dir, presets.INVERTER_LOCAL_SOLAR, target, uploads
    )


def prepare_solar_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert the 15-minute yields in a solar portal's JSON documents to a cumulative series."""
    return prepare_layout(spark, data_dir, presets.SOLAR_JSON, target)


def prepare_custom_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    description: Layout = presets.CUSTOM_CSV,
) -> DataFrame:
    """Prepare an export with a user-defined layout; the default is a meter log with a per-row multiplier."""
    return prepare_layout(spark, data_dir, description, target)


def prepare_supplier_xlsx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Prepare the workbooks of daily electricity and gas register readings exported by two suppliers."""
    return prepare_layout(spark, data_dir, presets.SUPPLIER_XLSX, target)


def prepare_direction_xlsx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Prepare workbooks with a single reading column, where unit and direction determine the channel."""
    return prepare_layout(spark, data_dir, presets.DIRECTION_XLSX, target)


def prepare_logger_xlsx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Prepare the hourly electricity and gas sheet of a home meter logger's workbooks."""
    return prepare_layout(spark, data_dir, presets.LOGGER_XLSX, target)


def prepare_water_xlsx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Prepare a home meter logger's water workbooks."""
    return prepare_layout(spark, data_dir, presets.WATER_XLSX, target)


def prepare_solar_xlsx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute cumulative daily solar yields across a site's monthly workbooks, regardless of upload order."""
    return prepare_layout(spark, data_dir, presets.SOLAR_XLSX, target)


def prepare_thermostat_zip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract hourly and daily series from each site's latest thermostat archive, one row per input line."""
    return _prepare(
        spark, data_dir, target, [presets.THERMOSTAT_ZIP], raw_times=True
    ).select(*SERIES_KEYS, "ts", "value")


def consolidate_hourly_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 15-minute solar yields into an hourly running total, deduplicating overlapping uploads."""
    layout = presets.SOLAR_JSON
    return aggregate_hourly_intervals(
        read_records(read_uploads(spark, data_dir, [layout.store]), [layout]),
        layout,
        "value",
    )
