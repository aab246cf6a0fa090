"""Incrementally maintain running totals of interval usage without re-reading or re-aggregating history.

Each series is stored in time blocks. A row holds the cumulative sum within its block, and each block has
a subtotal. A reading is the row's cumulative sum plus the subtotals of all preceding blocks. A new file,
even one with late-arriving data, therefore only requires decoding that file and recomputing the blocks
it overlaps. Totals are stored as integers, so the result is identical to a full recompute.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterspark.functions.numbers import from_parts, rest_part, whole_part
from meterspark.functions.text import map_values_to_expressions
from meterspark.functions.times import SECONDS_PER_DAY, HOUR
from meterspark.layouts import Layout
from meterspark.operators.crowding import detect_skewed_sites
from meterspark.operators.preparation import (
    FILE_ORDER,
    PREPARED_SERIES_KEYS,
    SOURCE_KEYS,
    Prepared,
    validate_sources,
    parse_layout_rows,
    preparation_issues,
    split_channels,
)
from meterspark.operators.relational import (
    derive,
    lookup_join,
    build_range_filter,
    aggregate_by,
    union,
)
from meterspark.operators.series import TimeSeries
from meterspark.sources.records import IS_DATA_ROW, IS_FILE_ROW, read_records
from meterspark.sources.targets import Draft
from meterspark.sources.uploads import Uploads
from meterspark.workspace import materialize

FILES = "summed_files"
ROWS = "summed_rows"
BLOCKS = "summed_blocks"
BLOCK_SECONDS = 7 * SECONDS_PER_DAY

_FILE_KEYS = (*SOURCE_KEYS, "file_id")
_BLOCK_KEYS = (*PREPARED_SERIES_KEYS, "value_column", "block")
_VALUE_PARTS = {"whole": whole_part("coalesce(value, 0)"), "rest": rest_part("value")}


def supports_incremental_update(layout: Layout) -> bool:
    """Return whether all of a layout's series are cumulative sums of rows that depend only on their own file."""
    cumulative_series = {
        (channel.name, channel.resolution)
        for channel in layout.channels
        if channel.accumulate
    }
    return len(cumulative_series) == len(layout.channels) and not (
        layout.whole_history or layout.local_time or layout.step
    )


class RunningTotals:
    """A draft's stored running totals, restricted to the sites and layouts of the given uploads.

    The uploads must include every file of those sites and layouts.
    """

    def __init__(self, draft: Draft, uploads: Uploads, layouts: Sequence[Layout]):
        if unsupported_layouts := [
            layout.name for layout in layouts if not supports_incremental_update(layout)
        ]:
            raise ValueError(
                f"The totals of {', '.join(unsupported_layouts)} cannot be extended file by file"
            )
        self._draft = draft
        self._uploads = uploads
        self._layouts = layouts
        # Include a layout checksum in the file key so that files are reprocessed when their layout definition changes.
        layout_checksum = map_values_to_expressions(
            "layout",
            {
                layout.name: f"{zlib.crc32(repr(layout).encode())}L"
                for layout in layouts
            },
        )
        self._file_key = (*_FILE_KEYS, f"{layout_checksum} AS rules")
        matching_uploads = (
            files.filter(
                files["layout"].isin(
                    [layout.name for layout in layouts if layout.store == store]
                )
            )
            for store, files in uploads.items()
        )
        self._files = materialize(
            union(files.selectExpr(*self._file_key) for files in matching_uploads),
            "files",
        )
        self._stretches = build_range_filter(self._files, "site_id")

    def _stored(self, table: str) -> DataFrame:
        sources = self._files.select(*SOURCE_KEYS).distinct()
        return materialize(
            lookup_join(
                self._draft.read(table, self._stretches),
                sources,
                SOURCE_KEYS,
                "left_semi",
            ),
            table,
        )

    def _new_records(self) -> tuple[DataFrame, DataFrame]:
        """Return the records of unprocessed files, and the previously processed files that have been removed."""
        join_keys = self._files.columns
        processed_files = (
            self._stored(FILES).select(join_keys)
            if FILES in self._draft
            else self._files.filter("false")
        )
        new_files = self._files.join(processed_files, join_keys, "left_anti")
        removed_files = processed_files.join(self._files, join_keys, "left_anti")
        new_uploads = {
            store: lookup_join(files, new_files, _FILE_KEYS, "left_semi")
            for store, files in self._uploads.items()
        }
        records = materialize(
            read_records(new_uploads, self._layouts).drop("line"), "records"
        )
        file_metadata = records.filter(IS_FILE_ROW).selectExpr(
            *self._file_key, "position", "misnamed", "status", "columns"
        )
        self._draft.upsert(FILES, file_metadata, join_keys, outdated=removed_files)
        return records, removed_files

    def _sum_blocks(self, records: DataFrame, removed_files: DataFrame) -> str | None:
        """Recompute the blocks that gain or may lose rows, and return the SQL predicate for skewed sites."""
        usage = union(
            split_channels(parse_layout_rows(records, layout), layout, layout.channels)
            for layout in self._layouts
        )
        usage = derive(usage, block=f"ts div {BLOCK_SECONDS}")
        row_counts = derive(records, n_rows="1L")
        affected_blocks = None
        if BLOCKS in self._draft:
            blocks = self._stored(BLOCKS)
            affected_blocks = (
                union(
                    [usage, blocks.join(removed_files, list(SOURCE_KEYS), "left_semi")]
                )
                .select(*_BLOCK_KEYS)
                .distinct()
            )
            affected_blocks = materialize(affected_blocks, "touched")
            existing_rows = lookup_join(
                self._draft.read(ROWS, self._stretches),
                affected_blocks,
                _BLOCK_KEYS,
                "left_semi",
            )
            usage = union(
                [
                    usage,
                    lookup_join(
                        existing_rows, removed_files, _FILE_KEYS, "left_anti"
                    ).select(*usage.columns),
                ]
            )
            row_counts = union([row_counts, blocks])
        skew_predicate = detect_skewed_sites(row_counts, "n_rows")
        running_totals = TimeSeries(
            usage, _BLOCK_KEYS, "ts", skew_predicate, FILE_ORDER, block_width=HOUR
        ).with_totals(**_VALUE_PARTS)
        rows = self._draft.upsert(
            ROWS,
            running_totals.select(*usage.columns, *_VALUE_PARTS),
            _BLOCK_KEYS,
            outdated=affected_blocks,
        )
        subtotals = aggregate_by(
            rows,
            _BLOCK_KEYS,
            n_rows="count(*)",
            **{name: f"sum({part})" for name, part in _VALUE_PARTS.items()},
        )
        self._draft.upsert(
            BLOCKS,
            derive(subtotals, summed_in=str(self._draft.number)),
            _BLOCK_KEYS,
            outdated=affected_blocks,
        )
        return skew_predicate

    def extend(self) -> Prepared:
        """Sync the stored totals with the uploads and return the full series of their sites.

        Dropped rows are reported only for the files read in this run.
        """
        records, removed_files = self._new_records()
        skew_predicate = self._sum_blocks(records, removed_files)
        files = self._stored(FILES)
        sources = validate_sources(files, self._layouts)
        cumulative_window = (
            f"OVER (PARTITION BY {', '.join(PREPARED_SERIES_KEYS)} ORDER BY block)"
        )
        # Force sort-merge joins: the stored totals compress so well that Spark would otherwise broadcast them.
        block_offsets = (
            lookup_join(self._stored(BLOCKS), sources.hint("merge"), SOURCE_KEYS)
            .filter("NOT refused AND array_contains(found, value_column)")
            .selectExpr(
                *_BLOCK_KEYS,
                *(
                    f"sum({part}) {cumulative_window} - {part} AS {part}_before"
                    for part in _VALUE_PARTS
                ),
            )
        )
        reading_expr = from_parts("(whole_before + whole)", "(rest_before + rest)")
        rows = lookup_join(
            self._draft.read(ROWS, self._stretches),
            block_offsets.hint("merge"),
            _BLOCK_KEYS,
        )
        return Prepared(
            rows.selectExpr(
                *PREPARED_SERIES_KEYS, "ts", f"{reading_expr} AS value", *FILE_ORDER
            ),
            preparation_issues(
                union([files, records.filter(IS_DATA_ROW)]), sources, self._layouts
            ),
            skew_predicate,
        )
