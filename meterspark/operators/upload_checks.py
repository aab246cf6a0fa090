"""Validate uploads: detect unusable files, invalid lines, and overlapping files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterspark.functions.text import (
    map_values_to_expressions,
    literal,
    string_literals,
)
from meterspark.layouts import Layout
from meterspark.operators.cohorts import join_cohort_members, with_cohort
from meterspark.operators.relational import (
    derive,
    derive_with_pushdown_barrier,
    lookup_join,
    aggregate_by,
    union,
)
from meterspark.sources.records import (
    IS_DATA_ROW,
    IS_FILE_ROW,
    HAS_VALID_TIME,
    number_cell_expr,
    read_file_records,
    text_cell_expr,
)
from meterspark.sources.series_files import SERIES_LAYOUT
from meterspark.sources.uploads import Uploads
from meterspark.workspace import materialize

UPLOAD_SOURCE_KEYS = ("store", "site_id", "layout")


def find_unknown_layouts(uploads: Uploads, layouts: Sequence[Layout]) -> DataFrame:
    """Return the files whose layout is not defined for their store, excluding series files."""
    unknown_files = []
    for store, files in uploads.items():
        known_layouts = [
            SERIES_LAYOUT,
            *(layout.name for layout in layouts if layout.store == store),
        ]
        unknown_files.append(
            files.filter(f"layout NOT IN ({string_literals(known_layouts)})").select(
                "site_id", "layout", "file_id"
            )
        )
    return derive(union(unknown_files), issue="'unknown_layout'")


def validate_files(uploads: Uploads, layouts: Sequence[Layout]) -> DataFrame:
    """Return each provider file's ``status`` and ``duplicate_of``, the first identical file of its site and layout."""
    digests = union(
        files.filter(f"layout != '{SERIES_LAYOUT}'").selectExpr(
            f"'{store}' AS store",
            "file_id",
            "site_id",
            "layout",
            "sha2(content, 256) AS digest",
        )
        for store, files in uploads.items()
    )
    digests = materialize(digests, "file-digests")
    originals = aggregate_by(
        digests, [*UPLOAD_SOURCE_KEYS, "digest"], original="min(file_id)"
    )
    file_statuses = (
        read_file_records(uploads, layouts)
        .filter(IS_FILE_ROW)
        .selectExpr(
            f"{map_values_to_expressions('layout', {layout.name: literal(layout.store) for layout in layouts})} AS store",
            "file_id",
            "if(misnamed, 'wrong_extension', status) AS status",
        )
    )
    return (
        lookup_join(digests, originals, [*UPLOAD_SOURCE_KEYS, "digest"])
        .join(file_statuses, ["store", "file_id"], "left")
        .selectExpr(
            "store",
            "file_id",
            "site_id",
            "layout",
            "coalesce(status, 'unknown_layout') AS status",
            "nullif(original, file_id) AS duplicate_of",
        )
    )


def find_invalid_lines(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the CSV lines with an invalid timestamp or a non-blank value that is not numeric."""

    def has_invalid_number(layout: Layout) -> str:
        return " OR ".join(
            f"(trim({text_cell_expr(layout, name)}) != '' AND {number_cell_expr(layout, name)} IS NULL)"
            for name in layout.value_columns
        )

    invalid_number_expr = map_values_to_expressions(
        "layout", {layout.name: has_invalid_number(layout) for layout in layouts}
    )
    validated = derive_with_pushdown_barrier(
        records.filter(IS_DATA_ROW),
        reason=f"coalesce(time_fault, if({invalid_number_expr}, 'bad_number', NULL))",
    )
    return validated.filter("reason IS NOT NULL").selectExpr(
        "file_id", "position AS line_no", "site_id", "layout", "reason", "line"
    )


def find_overlapping_files(records: DataFrame) -> DataFrame:
    """Return one row per pair of files that have the same site and layout and share a timestamp.

    Timestamps that occur in the same set of files are aggregated first, so the self-join produces pairs
    per cohort rather than per timestamp, and disjoint files are never compared.
    """
    file_timestamps = (
        records.filter(HAS_VALID_TIME)
        .selectExpr("site_id", "layout", "file_id", "bigint(ts) AS ts")
        .distinct()
    )
    file_timestamps = materialize(file_timestamps, "file-times")
    overlaps = aggregate_by(
        with_cohort(file_timestamps, ["site_id", "layout", "ts"], "file_id"),
        ["cohort", "site_id", "layout", "file_id"],
        times="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    overlaps = materialize(overlaps, "shared-stretches")
    pairs = aggregate_by(
        join_cohort_members(overlaps, overlaps, "file_id").filter(
            "file_id < other_file_id"
        ),
        ["file_id", "other_file_id", "site_id", "layout"],
        shared_times="sum(times)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
    )
    timestamp_counts = aggregate_by(file_timestamps, ["file_id"], size="count(*)")
    pairs_with_counts = lookup_join(
        lookup_join(pairs, timestamp_counts, ["file_id"]),
        timestamp_counts.toDF("other_file_id", "other_size"),
        ["other_file_id"],
    )
    return derive(
        pairs_with_counts,
        same_times="shared_times = size AND shared_times = other_size",
    ).drop("size", "other_size")
