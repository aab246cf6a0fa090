"""Infer a layout's description from its files.

Inference uses a majority vote over all cells of all files, so it tolerates error pages, corrupt files
and dirty values. File structure is detected from the cells alone. The column-to-channel mapping is a
heuristic based on common English and Dutch keywords and needs manual review; columns that match no
keyword are still proposed.
"""

from pyspark.sql import DataFrame

from meterspark.functions.text import literal
from meterspark.functions.times import SPREADSHEET_EPOCH_DAY
from meterspark.operators.relational import (
    derive,
    derive_with_pushdown_barrier,
    lookup_join,
    aggregate_by,
    union,
)
from meterspark.sources.grids import DIRECT_ACCESS
from meterspark.workspace import materialize

READ_METHOD_KEYS = ("layout", "container", "access")

# Registers are monotonic; a column counts as one if at least this share of its changes go in the same direction.
ONE_DIRECTION_SHARE = 0.85

UNASSIGNED_PREFIX = "unassigned_"

_GRID_KEY = ("layout", "container", "accesses", "file_id")
_GRID_COLUMNS = (*_GRID_KEY, "header_no", "footer_rows")
_CHANNEL_FIELDS = ("name", "resolution", "column", "filters", "accumulate")

_CLOCK_REGEX = r"\d\d?:\d\d(:\d\d)?(Z|[+-]\d\d:?\d\d)?"
_CELL_KIND_PATTERNS = {
    "date": rf"^(\d{{4}}([-./]\d\d?){{2}}|(\d\d?[-./]){{2}}\d{{4}})([ T]{_CLOCK_REGEX})?$",
    "clock": rf"^{_CLOCK_REGEX}$",
    "number": r"^[+-]?\d[\d.,]*([eE][+-]?\d+)?$",
    "word": r"\p{L}",
}

# Regex replacements that turn a timestamp string into its datetime pattern, assuming day-first order.
_TIME_PATTERN_REPLACEMENTS = (
    (r"(?<=:\d\d)(Z|[+-]\d\d:?\d\d)$", "XX"),
    (r"\d\d?:\d\d", "H:mm"),
    (r":\d\d", ":ss"),
    (r"^\d{4}(.)\d+(.)\d+", "yyyy$1M$2d"),
    (r"^\d+(.)\d+(.)\d{4}", "d$1M$2yyyy"),
    ("T", "'T'"),
)

# Keywords in headers and labels. Meters number their registers 1.8.1, 1.8.2, 2.8.1 and 2.8.2, or 1 to 4:
# off-peak import, peak import, off-peak export and peak export.
_HINT_PATTERNS = {
    "time": r"date|datum|time|tijd",
    "water": r"water",
    "gas": r"gas|\bg\d{4}",
    "volume": r"m3|m³",
    "solar": r"solar|\bpv\b|produced|yield|opwek",
    "electricity": r"wh\b|kwh|ele[ck]|power|stroom|tarie?f|normaal|dal\b|levering|\be\d{4}",
    "returned": r"terug|invoed|export|return|gelvr|_produ|\D28[12]$|\D[34]\)?$",
    "off_peak": r"dal\b|laag|\blow\b|off.?peak|false|_lt_|\D[12]81$|\D[13]\)?$",
    "daily": r"days",
    "peak": r"true|peak",
}


def _matches_hints(text: str, *topics: str) -> str:
    return f"(lower({text}) RLIKE {literal('|'.join(_HINT_PATTERNS[topic] for topic in topics))})"


def _detect_grid_structure(grids: DataFrame) -> DataFrame:
    """Add the cell types as ``kinds``, the widest text-only row as ``header``, and the number of ``footer_rows``."""
    kind_cases = " ".join(
        f"WHEN trim(cell) RLIKE {literal(regex)} THEN '{name}'"
        for name, regex in _CELL_KIND_PATTERNS.items()
    )
    classified = derive_with_pushdown_barrier(
        derive_with_pushdown_barrier(
            grids,
            kinds=f"transform(rows, one -> transform(one.cells, cell -> CASE {kind_cases} ELSE 'none' END))",
        ),
        words="transform(kinds, own -> size(filter(own, kind -> kind = 'word')))",
        is_data="transform(kinds, own -> exists(own, kind -> kind IN ('date', 'number')))",
    )
    header_candidate = (
        "struct(-n AS rank, rows[i].row_no AS row_no, rows[i].cells AS names)"
    )
    return derive_with_pushdown_barrier(
        classified,
        header=f"array_min(transform(words, (n, i) -> if(is_data[i] OR n < 2, NULL, {header_candidate})))",
        footer_rows="int(array_position(reverse(is_data), true)) - 1",
    )


def _rows_below_header(structured_grids: DataFrame) -> DataFrame:
    """Return the data rows of each grid or chunk. ``is_edge`` marks its first and last row for each set of labels."""
    with_header = derive_with_pushdown_barrier(
        structured_grids.filter("header IS NOT NULL"),
        names="header.names",
        header_no="header.row_no",
    )
    label_expr = (
        "if(kinds[i][j] = 'word', struct(get(names, j) AS column, cell AS text), NULL)"
    )
    entry_expr = f"struct(array_compact(transform(one.cells, (cell, j) -> {label_expr})) AS labels, i AS place)"
    entries_expr = f"array_compact(transform(rows, (one, i) -> if(is_data[i] AND one.row_no > header_no, {entry_expr}, NULL)))"
    with_entries = derive_with_pushdown_barrier(
        with_header, entries=f"sort_array({entries_expr})"
    )
    matches_previous, matches_next = (
        f"get(entries, k {offset}).labels = entry.labels" for offset in ("- 1", "+ 1")
    )
    row_expr = f"""struct(
        entry.labels AS labels,
        rows[entry.place] AS own,
        kinds[entry.place] AS kinds,
        if({matches_previous}, get(rows, get(entries, k - 1).place).cells, NULL) AS before,
        ({matches_previous} AND {matches_next}) IS NOT TRUE AS is_edge
    )"""
    return with_entries.selectExpr(
        *_GRID_COLUMNS, "names", f"inline(transform(entries, (entry, k) -> {row_expr}))"
    )


def _extract_data_rows(grids: DataFrame) -> DataFrame:
    """Return the rows below each grid's header that contain a date or number.

    ``labels`` holds a row's text cells, and ``before`` the cells of the previous row with the same labels.
    Unsplit grids are processed with array functions, which avoids a shuffle. For a grid split into chunks, the
    header and footer are first aggregated across chunks, and a window then links the rows at chunk boundaries.
    """
    chunks = materialize(
        _detect_grid_structure(grids.filter("NOT is_whole")), "grid-stretches"
    )
    chunk_end = "rows_before + size(is_data)"
    footer_rows = f"int(max({chunk_end}) - max({chunk_end} - footer_rows) FILTER (WHERE footer_rows >= 0))"
    grid_structures = aggregate_by(
        chunks, _GRID_KEY, header="min(header)", footer_rows=footer_rows
    )
    rows = _rows_below_header(
        lookup_join(chunks.drop("header", "footer_rows"), grid_structures, _GRID_KEY)
    )
    previous_cells = f"lag(own.cells) OVER (PARTITION BY {', '.join(_GRID_KEY)}, labels ORDER BY own.row_no)"
    boundary_rows = derive(
        rows.filter("is_edge"), before=f"coalesce(before, {previous_cells})"
    )
    return union(
        [
            _rows_below_header(_detect_grid_structure(grids.filter("is_whole"))),
            rows.filter("NOT is_edge"),
            boundary_rows,
        ]
    )


def _approx_magnitude(text: str) -> str:
    """Build SQL that parses a number of unknown format, treating its last separator as the decimal separator."""
    normalized = f"replace({text}, ',', '.')"
    grouping_regex = literal(r"\.(?=.*\.)")
    ungrouped = f"regexp_replace({normalized}, {grouping_regex}, '')"
    return (
        f"coalesce(try_cast({normalized} AS DOUBLE), try_cast({ungrouped} AS DOUBLE))"
    )


def _count_cells(rows: DataFrame) -> DataFrame:
    """Count each grid's time and numeric cells, and their increases and decreases, by column, hint labels and masked text.

    Masking preserves only the leading digits, which can distinguish a day from a month.
    """
    is_hint = _matches_hints(
        "label.text",
        *(topic for topic in _HINT_PATTERNS if topic not in ("time", "daily")),
    )
    with_hints = derive_with_pushdown_barrier(
        rows,
        clues=f"sort_array(filter(labels, label -> label.column IS NOT NULL AND {is_hint}))",
    )
    cells = with_hints.selectExpr(
        "*", "posexplode(own.cells) AS (place, text)"
    ).selectExpr(
        *_GRID_COLUMNS,
        "clues",
        "get(names, place) AS column",
        "trim(text) AS text",
        "kinds[place] AS kind",
        "coalesce(own.stored[place], false) AS stored",
        "get(before, place) AS before",
    )
    with_magnitude = derive(
        cells.filter("column IS NOT NULL AND kind IN ('date', 'clock', 'number')"),
        size=f"if(kind = 'number', {_approx_magnitude('text')}, NULL)",
    )
    is_serial_date = f"stored AND size BETWEEN {SPREADSHEET_EPOCH_DAY} AND 3 * {SPREADSHEET_EPOCH_DAY}"
    is_numeric_time = f"(size BETWEEN 1e9 AND 4e9 OR ({is_serial_date})) AND {_matches_hints('column', 'time')}"
    prefix_length = "if(kind = 'date', 5, 1)"
    masked_text = f"concat(left(text, {prefix_length}), translate(substring(text, {prefix_length} + 1), '012345678', '999999999'))"
    masked_cells = derive(
        with_magnitude,
        kind=f"if({is_numeric_time}, 'counted_time', kind)",
        text=f"if(stored, NULL, {masked_text})",
        move=f"size - {_approx_magnitude('before')}",
    )
    aggregates = {
        "cells": "count(*)",
        "rises": "count_if(move > 0)",
        "falls": "count_if(move < 0)",
    }
    cell_counts = aggregate_by(
        masked_cells, [*_GRID_COLUMNS, "clues", "column", "kind", "text"], **aggregates
    )
    return cell_counts.selectExpr("*", "explode(accesses) AS access").drop("accesses")


def _select_read_methods(counts: DataFrame) -> DataFrame:
    """Select each layout's read method that yields the most time and numeric cells, with its most common skip counts."""
    read_methods = aggregate_by(
        aggregate_by(
            counts,
            [*READ_METHOD_KEYS, "file_id", "header_no", "footer_rows"],
            found="sum(cells)",
        ),
        READ_METHOD_KEYS,
        found="sum(found)",
        usable_files="count(*)",
        skip_top="mode(header_no, true) - 1",
        skip_bottom="mode(footer_rows, true)",
    )
    best_methods = aggregate_by(
        read_methods,
        ["layout"],
        way="min(struct(-found AS rank, container, access, usable_files, skip_top, skip_bottom))",
    )
    return best_methods.select("layout", "way.*").drop("rank")


def _infer_formats(counts: DataFrame) -> DataFrame:
    """Infer each layout's time columns, datetime pattern, and decimal and thousands separators."""

    def count_matches(kind: str, regex: str) -> str:
        return f"sum(if(kind = '{kind}' AND text RLIKE {literal(regex)}, cells, 0))"

    pattern_expr = "text"
    for regex, replacement in _TIME_PATTERN_REPLACEMENTS:
        pattern_expr = (
            f"regexp_replace({pattern_expr}, {literal(regex)}, {literal(replacement)})"
        )
    above_12 = r"(1[3-9]|[23]\d)"
    comma_grouped = r"^[+-]?[1-9]\d{0,2}(,\d{3})+(\.\d+)?$"
    month_first = rf"^\d\d?\D{above_12}\D"
    day_first = rf"^{above_12}\D"
    column_stats = aggregate_by(
        counts,
        ["layout", "column"],
        dates="sum(if(kind IN ('date', 'counted_time'), cells, 0))",
        clocks="sum(if(kind = 'clock', cells, 0))",
        pattern=f"max_by({pattern_expr}, struct(cells, text)) FILTER (WHERE kind IN ('date', 'clock'))",
        month_first=f"{count_matches('date', month_first)} > {count_matches('date', day_first)}",
        decimal_commas=count_matches("number", rf"^(?!{comma_grouped}).*,\d+$"),
        decimal_points=count_matches("number", r"\.\d+$"),
        grouping_commas=count_matches("number", comma_grouped),
        grouping_points=count_matches("number", r"\.\d{3},"),
        whole=count_matches("number", r"^[+-]?\d+$|,.*,"),
    )
    with_date_order = derive(
        column_stats,
        pattern="if(month_first, regexp_replace(pattern, '^d(.)M', 'M$1d'), pattern)",
    )
    # "1,234" is ambiguous. Treat it as an integer if the layout has other integers, and as a decimal otherwise.
    decimal_comma_count = (
        "sum(decimal_commas) + if(sum(whole) = 0, sum(grouping_commas), 0)"
    )
    layout_stats = aggregate_by(
        with_date_order,
        ["layout"],
        date="max(struct(dates, column, pattern)) FILTER (WHERE dates > 0)",
        clock="max(struct(clocks, column, pattern)) FILTER (WHERE clocks > 0)",
        decimal=f"if({decimal_comma_count} > sum(decimal_points), ',', '.')",
        grouping_commas="sum(grouping_commas)",
        grouping_points="sum(grouping_points)",
    )
    return derive(
        layout_stats, clock="if(contains(date.pattern, 'H'), NULL, clock)"
    ).selectExpr(
        "layout",
        "array_compact(array(date.column, clock.column)) AS time_columns",
        "nullif(concat_ws(' ', date.pattern, clock.pattern), '') AS time_pattern",
        "decimal",
        """CASE
            WHEN decimal = '.' AND grouping_commas > 0 THEN ','
            WHEN decimal = ',' AND grouping_points > 0 THEN '.'
        END AS thousands""",
    )


def _infer_channel_name(words: str) -> str:
    """Build SQL that infers a channel from keywords in a column's name and labels, falling back to the layout name."""
    direction = f"if({_matches_hints(words, 'returned')}, 'out', 'in')"
    tariff = f"if({_matches_hints(words, 'off_peak')}, 2, 1)"
    return f"""CASE
        WHEN {_matches_hints(words, "water")} THEN 'water'
        WHEN {_matches_hints(words, "gas")} THEN 'gas'
        WHEN {_matches_hints(words, "volume")}
            THEN CASE WHEN {_matches_hints("layout", "water")} THEN 'water' WHEN {_matches_hints("layout", "gas")} THEN 'gas' END
        WHEN {_matches_hints(words, "solar")} THEN 'elec_solar'
        WHEN {_matches_hints(words, "electricity")} THEN concat('elec_feed_', {direction}, '_tariff_', {tariff})
        WHEN {_matches_hints("layout", "solar")} THEN 'elec_solar'
    END"""


def _find_candidate_channels(counts: DataFrame) -> DataFrame:
    """List each layout's candidate channels: one per numeric column and set of hint labels, regardless of row count.

    If several suggest the same channel, it goes to the one that changes most often, weighted in favour of registers.
    The rest, and those without a suggestion, are named ``unassigned_1``, ``unassigned_2`` and so on.
    """
    metachar_regex = literal(r"[\\^$.|?*+()\[\]{}]")
    serial_number_regex = literal(r"\d{4,}")
    escape_replacement = literal(r"\\$0")
    digits_replacement = literal(r"\\d+")
    escaped_label = (
        f"regexp_replace(label.text, {metachar_regex}, {escape_replacement})"
    )
    label_pattern = f"concat('^', regexp_replace({escaped_label}, {serial_number_regex}, {digits_replacement}), '$')"
    change_counts = aggregate_by(
        counts.filter("kind = 'number'"),
        ["layout", "file_id", "column", "clues"],
        **{name: f"sum({name})" for name in ("cells", "rises", "falls")},
    )
    with_suggestions = derive(
        derive(change_counts, words="concat_ws(' ', clues.text, column)"),
        suggested=_infer_channel_name("words"),
        resolution=f"if({_matches_hints('words', 'daily')}, 'low', 'high')",
        filters=f"transform(clues, label -> struct(label.column AS column, {label_pattern} AS pattern))",
    )
    candidates = aggregate_by(
        with_suggestions,
        ["layout", "suggested", "resolution", "column", "filters"],
        row_count="sum(cells)",
        moves="sum(rises + falls)",
        accumulate=f"sum(greatest(rises, falls)) < {ONE_DIRECTION_SHARE} * sum(rises + falls)",
    )
    ranking_window = "PARTITION BY layout, suggested, resolution ORDER BY moves * if(accumulate, 1, 3) DESC, column, filters"
    with_assignment = derive(
        candidates,
        assigned=f"suggested IS NOT NULL AND row_number() OVER ({ranking_window}) = 1",
    )
    unassigned_no = "row_number() OVER (PARTITION BY layout, assigned ORDER BY column, filters, suggested, resolution)"
    return aggregate_by(
        derive(
            with_assignment,
            name=f"if(assigned, suggested, concat('{UNASSIGNED_PREFIX}', {unassigned_no}))",
        ),
        ["layout"],
        candidates=f"sort_array(collect_list(struct(struct({', '.join(_CHANNEL_FIELDS)}) AS channel, suggested, row_count)))",
    )


def infer_layout_descriptions(grids: DataFrame) -> DataFrame:
    """Return one row per layout in which a table was detected.

    ``description`` is JSON for ``Layout.from_json``, or null if the table has no time or no numeric columns. It
    includes a channel for every candidate, so no data is dropped before a reviewer has renamed or removed the
    unassigned ones. ``candidates`` also lists them as JSON, each with its suggested channel and row count.
    """
    counts = materialize(_count_cells(_extract_data_rows(grids)), "grid-counts")
    read_methods = materialize(_select_read_methods(counts), "grid-ways")
    selected_counts = lookup_join(counts, read_methods, READ_METHOD_KEYS, "left_semi")
    formats = materialize(_infer_formats(selected_counts), "grid-notations")
    value_counts = lookup_join(
        selected_counts, formats.select("layout", "time_columns"), ["layout"]
    ).filter("NOT array_contains(time_columns, column)")
    layouts = derive(
        read_methods.join(formats, "layout").join(
            _find_candidate_channels(value_counts), "layout", "left"
        ),
        name="layout",
        channels="candidates.channel",
        separator="if(container IN ('csv', 'archive'), left(access, 1), NULL)",
        sheet=f"if(container = 'workbook', nullif(access, '{DIRECT_ACCESS}'), NULL)",
        record_path="if(container = 'json', from_json(access, 'ARRAY<STRING>'), NULL)",
        inner_archive=f"if(container = 'archive', nullif(substring(access, 2), '{DIRECT_ACCESS}'), NULL)",
    )
    summary_columns = (
        "container",
        "separator",
        "decimal",
        "thousands",
        "skip_top",
        "skip_bottom",
        "time_pattern",
    )
    description_fields = ", ".join(
        (
            "name",
            *summary_columns,
            "time_columns",
            "sheet",
            "record_path",
            "inner_archive",
            "channels",
        )
    )
    description = (
        f"to_json(struct({description_fields}), map('ignoreNullFields', 'true'))"
    )
    assigned_channels = f"filter(channels, channel -> NOT startswith(channel.name, '{UNASSIGNED_PREFIX}'))"
    return layouts.selectExpr(
        "layout",
        "usable_files",
        *summary_columns,
        "array_join(time_columns, ' + ') AS time_column",
        "array_join(array_distinct(channels.name), ',') AS channel_names",
        f"NOT exists(if(size({assigned_channels}) > 0, {assigned_channels}, channels), channel -> channel.accumulate) AS cumulative",
        f"if(size(time_columns) > 0 AND channels IS NOT NULL, {description}, NULL) AS description",
        "to_json(candidates) AS candidates",
    )
