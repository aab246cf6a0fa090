"""Validate uploaded files and report data quality issues to uploaders."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.inference import infer_layout_descriptions
from meterspark.operators.upload_checks import (
    find_invalid_lines,
    find_overlapping_files,
    validate_files,
)
from meterspark.plans.exports.prepare import ALL_LAYOUTS
from meterspark.presets import INTERVAL_CSV, INVERTER_CSV, SOLAR_JSON
from meterspark.sources.grids import read_grids
from meterspark.sources.records import read_records
from meterspark.sources.series_files import SERIES_LAYOUT
from meterspark.sources.targets import Target
from meterspark.sources.uploads import STORES, read_uploads


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each provider file can be prepared, and whether it duplicates an earlier upload."""
    return validate_files(read_uploads(spark, data_dir, STORES), ALL_LAYOUTS)


def quarantine_export_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine CSV lines with invalid timestamps or numbers, with the reason, so that owners can fix them."""
    csv_layouts = [layout for layout in ALL_LAYOUTS if layout.container == "csv"]
    draft = Target(spark, target).draft()
    draft.write(
        "quarantine",
        find_invalid_lines(
            read_records(read_uploads(spark, data_dir, ["text"]), csv_layouts),
            csv_layouts,
        ),
    )
    return draft.commit().read("quarantine")


def overlapping_interval_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage files that overlap in time and would be double-counted when summed."""
    uploads = read_uploads(spark, data_dir, ["text"])
    return find_overlapping_files(
        read_records(uploads, [INTERVAL_CSV, INVERTER_CSV, SOLAR_JSON])
    )


def infer_export_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each provider's layout description from its files alone, as a starting point for a new layout."""
    uploads = read_uploads(spark, data_dir, STORES)
    return infer_layout_descriptions(
        read_grids(
            {
                store: uploads[store].filter(f"layout != '{SERIES_LAYOUT}'")
                for store in STORES
            }
        )
    )
