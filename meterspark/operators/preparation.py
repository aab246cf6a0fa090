"""Convert provider export records to cumulative series and report the data that was excluded."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from meterspark.functions.numbers import from_parts, rest_part, whole_part
from meterspark.functions.text import (
    map_values_to_expressions,
    identifier,
    literal,
    string_literals,
)
from meterspark.functions.times import HOUR, hour_start, round_to_seconds
from meterspark.layouts import Channel, Layout
from meterspark.operators.crowding import (
    ALL_SITES,
    could_be_skewed,
    detect_skewed_sites,
    salted_join,
)
from meterspark.operators.relational import derive, lookup_join, aggregate_by, union
from meterspark.operators.series import TimeSeries
from meterspark.sources.records import (
    IS_DATA_ROW,
    IS_FILE_ROW,
    HAS_VALID_TIME,
    number_cell_expr,
    text_cell_expr,
)
from meterspark.workspace import materialize

log = logging.getLogger(__name__)

SOURCE_KEYS = ("site_id", "layout")
PREPARED_SERIES_KEYS = (*SOURCE_KEYS, "channel", "resolution")
FILE_ORDER = ("file_id", "position")
FILE_ERROR_EXPR = (
    "CASE WHEN misnamed THEN 'wrong_extension' WHEN status != 'ok' THEN status END"
)


class Prepared(NamedTuple):
    """Prepared series ``rows``, their data quality ``issues``, and the SQL condition for skewed sites (``crowded``)."""

    rows: DataFrame
    issues: DataFrame
    crowded: str | None

    def along_with(self, other: "Prepared") -> "Prepared":
        """Union the rows and issues of both results and combine their skew conditions."""
        skew_condition = " OR ".join(filter(None, (self.crowded, other.crowded)))
        rows = union([self.rows, other.rows])
        issues = union([self.issues, other.issues])
        return Prepared(rows, issues, f"({skew_condition})" if skew_condition else None)

    def with_issues(self, extra_issues: DataFrame) -> "Prepared":
        """Return a copy with ``extra_issues`` appended to its issues."""
        return self._replace(issues=union([self.issues, extra_issues]))


def parse_layout_rows(
    records: DataFrame, layout: Layout, raw_times: bool = False
) -> DataFrame:
    """Parse one layout's data rows into named columns and apply its ``step`` transform, if any.

    Unless ``raw_times`` is set, drop rows with invalid timestamps and round the rest to whole seconds.
    """
    rows = records.filter(
        f"layout = {literal(layout.name)} AND {IS_DATA_ROW if raw_times else HAS_VALID_TIME}"
    ).selectExpr(
        "site_id",
        *FILE_ORDER,
        "ts" if raw_times else f"try_cast({round_to_seconds('ts')} AS BIGINT) AS ts",
        *(
            f"{number_cell_expr(layout, name)} AS {identifier(name)}"
            for name in layout.number_columns
        ),
        *(
            f"{text_cell_expr(layout, name)} AS {identifier(name)}"
            for name in layout.label_columns
        ),
    )
    return layout.step(rows) if layout.step else rows


def split_channels(
    rows: DataFrame, layout: Layout, channels: Sequence[Channel]
) -> DataFrame:
    """Unpivot each data row into one row per channel whose filters it matches, in a single pass.

    If ``rows`` has a ``_found`` column listing the site's available columns, skip channels whose column is not in it.
    """

    def build_stack_args(channel: Channel) -> str:
        conditions = [row_filter.condition for row_filter in channel.filters]
        conditions.append(
            f"array_contains(_found, {literal(channel.column)})"
            if "_found" in rows.columns
            else "true"
        )
        channel_literals = string_literals(
            (channel.name, channel.resolution, channel.column)
        )
        return f"{channel_literals}, double({identifier(channel.column)}), {' AND '.join(conditions)}"

    stack_args = ", ".join(map(build_stack_args, channels))
    return (
        rows.selectExpr(
            "site_id",
            f"{literal(layout.name)} AS layout",
            *FILE_ORDER,
            "ts",
            f"stack({len(channels)}, {stack_args}) AS (channel, resolution, value_column, value, passes)",
        )
        .filter("passes")
        .drop("passes")
    )


def accumulate(usage: DataFrame, skew_condition: str | None = ALL_SITES) -> DataFrame:
    """Convert each series' interval usage to a running total across all its files, treating nulls as 0.

    Overlapping files produce duplicate timestamps, so skewed sites use hourly rather than daily blocks.
    """
    series = TimeSeries(
        usage,
        PREPARED_SERIES_KEYS,
        "ts",
        skew_condition,
        ties=FILE_ORDER,
        block_width=HOUR,
    )
    totals = series.with_totals(
        whole=whole_part("coalesce(value, 0)"), rest=rest_part("value")
    )
    return derive(totals, value=from_parts("whole", "rest")).select(*usage.columns)


def _whole_history_expr(layouts: Sequence[Layout]) -> str:
    return map_values_to_expressions(
        "layout", {layout.name: layout.whole_history for layout in layouts}
    )


def validate_sources(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return one validation result per site and layout.

    Each has a rejection flag (``refused``), the available columns (``found``), the file to use for
    a whole-history layout (``only_file``) and the record count (``n_records``).
    """
    whole_history = _whole_history_expr(layouts)
    added_columns = map_values_to_expressions(
        "layout",
        {
            layout.name: f"array({string_literals(layout.step_adds)})"
            for layout in layouts
        },
    )
    return aggregate_by(
        records,
        SOURCE_KEYS,
        n_records="count(*)",
        refused=f"max(misnamed) AND NOT {whole_history}",
        found=f"array_union(flatten(collect_set(columns)), {added_columns})",
        only_file=f"max(file_id) FILTER (WHERE status = 'ok' AND {whole_history})",
    )


def _accepted_rows(
    records: DataFrame,
    sources: DataFrame,
    layout: Layout,
    skew_condition: str | None,
    raw_times: bool,
) -> DataFrame:
    """Filter :func:`parse_layout_rows` to accepted sources and files. The join runs before rows fan out into channels."""
    accepted_sources = sources.filter(
        f"layout = {literal(layout.name)} AND NOT refused"
    )
    source_metadata = accepted_sources.selectExpr(
        "site_id", "found AS _found", "only_file AS _only_file"
    )
    rows = parse_layout_rows(records, layout, raw_times)
    joined = salted_join(
        rows,
        source_metadata,
        ["site_id"],
        skew_condition,
        spread_by=", ".join(FILE_ORDER),
    )
    return joined.filter("coalesce(file_id = _only_file, true)")


def prepare_series(
    records: DataFrame,
    sources: DataFrame,
    layouts: Sequence[Layout],
    skew_condition: str | None = ALL_SITES,
    raw_times: bool = False,
) -> DataFrame:
    """Build cumulative series from the records, keeping duplicates and each reading's file and position.

    A site is skipped for a layout if any of its files is misnamed, since a missing file would make
    all later running totals wrong. A channel is skipped if none of the site's files has its column.
    Both checks use ``sources``, the output of :func:`validate_sources`.
    """
    series_dfs = []
    for needs_accumulation in (False, True):
        channel_dfs = [
            split_channels(
                _accepted_rows(records, sources, layout, skew_condition, raw_times),
                layout,
                channels,
            )
            for layout in layouts
            if (
                channels := [
                    channel
                    for channel in layout.channels
                    if channel.accumulate == needs_accumulation
                ]
            )
        ]
        if channel_dfs:
            rows = union(channel_dfs).select(
                *PREPARED_SERIES_KEYS, "ts", "value", *FILE_ORDER
            )
            series_dfs.append(
                accumulate(rows, skew_condition) if needs_accumulation else rows
            )
    return union(series_dfs)


def preparation_issues(
    records: DataFrame, sources: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Report the files, sites and channels that :func:`prepare_series` excludes, and row counts per timestamp error."""
    file_issue_expr = f"""CASE
        WHEN NOT {_whole_history_expr(layouts)} THEN {FILE_ERROR_EXPR}
        WHEN status != 'ok' THEN status
        WHEN file_id < only_file THEN 'superseded'
    END"""
    if any(layout.whole_history for layout in layouts):
        files = derive(
            lookup_join(records.filter(IS_FILE_ROW), sources, SOURCE_KEYS),
            issue=file_issue_expr,
        )
    else:
        files = derive(records.filter(IS_FILE_ROW), issue=FILE_ERROR_EXPR)
    flagged_records = union(
        [files, derive(records.filter(IS_DATA_ROW), issue="time_fault")]
    ).filter("issue IS NOT NULL")
    file_issues = aggregate_by(
        flagged_records,
        [*SOURCE_KEYS, "file_id", "issue"],
        row_count=f"nullif(count_if({IS_DATA_ROW}), 0)",
    )

    def skipped_channels_expr(layout: Layout) -> str:
        channel_exprs = (
            f"if(array_contains(found, {literal(channel.column)}), NULL, {literal(channel.name)})"
            for channel in layout.channels
        )
        return f"array({', '.join(channel_exprs)})"

    skipped_channels = f"array_distinct({map_values_to_expressions('layout', {layout.name: skipped_channels_expr(layout) for layout in layouts})})"
    source_issues = (
        sources.selectExpr(
            *SOURCE_KEYS,
            "refused",
            f"explode(if(refused, array(NULL), {skipped_channels})) AS channel",
        )
        .filter("refused OR channel IS NOT NULL")
        .selectExpr(
            *SOURCE_KEYS,
            "if(refused, 'refused_site', 'skipped_channel') AS issue",
            "channel",
        )
    )
    return union([file_issues, source_issues])


def prepare_records(
    records: DataFrame, layouts: Sequence[Layout], raw_times: bool = False
) -> Prepared:
    """Validate stored records and prepare their series.

    A single pass computes the validation results, the layouts present and the record count per site.
    """
    sources = materialize(validate_sources(records, layouts), "sources")
    max_records_by_layout = dict(
        aggregate_by(sources, ["layout"], n_records="max(n_records)").collect()
    )
    if missing_layouts := [
        layout.name for layout in layouts if layout.name not in max_records_by_layout
    ]:
        log.warning("No file matches the layouts %s", ", ".join(missing_layouts))
    needs_skew_check = could_be_skewed(
        records.sparkSession, sum(max_records_by_layout.values())
    )
    skew_condition = (
        detect_skewed_sites(sources.dropna(subset="site_id"), "n_records")
        if needs_skew_check
        else None
    )
    series = prepare_series(records, sources, layouts, skew_condition, raw_times)
    return Prepared(
        series, preparation_issues(records, sources, layouts), skew_condition
    )


def aggregate_hourly_intervals(
    records: DataFrame, layout: Layout, column: str
) -> DataFrame:
    """Aggregate a column of interval data into ``usage`` and its running total, ``value``, per site and UTC hour.

    If a timestamp appears in several files, use only the rows from the most recently uploaded one.
    """
    intervals = derive(
        parse_layout_rows(records, layout), used=f"coalesce({identifier(column)}, 0)"
    )
    amounts = derive(
        intervals, interval_count="1L", whole=whole_part("used"), rest=rest_part("used")
    )
    measures = ("interval_count", "whole", "rest")
    per_file = aggregate_by(
        amounts,
        ["site_id", "ts", "file_id"],
        **{name: f"sum({name})" for name in measures},
    )
    per_timestamp = aggregate_by(
        per_file,
        ["site_id", "ts"],
        **{name: f"max_by({name}, file_id)" for name in measures},
    )
    per_hour = aggregate_by(
        derive(per_timestamp, hour_ts=hour_start("ts")),
        ["site_id", "hour_ts"],
        **{name: f"sum({name})" for name in measures},
    )
    # Each site's window partition has at most one row per hour, so no skew handling is needed.
    running_totals = TimeSeries(
        per_hour, ("site_id",), "hour_ts", crowded=None
    ).with_totals(all_whole="whole", all_rest="rest")
    return running_totals.selectExpr(
        "site_id",
        "hour_ts",
        "interval_count",
        f"{from_parts('whole', 'rest')} AS usage",
        f"{from_parts('all_whole', 'all_rest')} AS value",
    )
