"""Read uploads of any layout into a common schema.

Every row has its file's ``layout``, ``site_id`` and ``file_id``, plus a ``misnamed`` flag for an
unexpected extension. Each file has one metadata row at ``position`` 0, with its ``status`` (ok, empty,
unreadable or wrong_structure) and the layout ``columns`` it contains. Data rows follow at positive
positions. Their ``cells`` hold the text of ``Layout.columns``, in that order, and their ``numbers``
hold the values of numeric workbook cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterspark.functions.numbers import parse_number
from meterspark.functions.text import (
    map_values_to_expressions,
    literal,
    string_literals,
)
from meterspark.functions.times import (
    local_to_utc,
    from_spreadsheet_days,
    is_valid_timestamp,
    parse_time,
    round_to_seconds,
)
from meterspark.layouts import Layout
from meterspark.operators.relational import derive, derive_with_pushdown_barrier, union
from meterspark.operators.sites import with_time_zone
from meterspark.sources.archives import read_archives
from meterspark.sources.delimited import read_delimited
from meterspark.sources.json_records import read_json_records
from meterspark.sources.uploads import Uploads
from meterspark.sources.workbooks import read_workbooks

READERS = {
    "csv": read_delimited,
    "json": read_json_records,
    "workbook": read_workbooks,
    "archive": read_archives,
}

IS_FILE_ROW = "position = 0"
IS_DATA_ROW = "position > 0"
HAS_VALID_TIME = "position > 0 AND time_fault IS NULL"


def has_wrong_extension(layout: Layout) -> str:
    """Build a predicate that is true when ``file_name`` has none of the layout's allowed extensions."""
    return " AND ".join(
        f"NOT endswith(file_name, {literal(extension)})"
        for extension in layout.allowed_extensions
    )


def read_file_records(
    uploads: Uploads, layouts: Sequence[Layout], sites: DataFrame | None = None
) -> DataFrame:
    """Read the records from all files of the given layouts, with one scan per container format.

    If ``sites`` is given, ``time_zone`` is joined to local-time files before they are exploded into rows.
    """
    record_dfs = []
    for container, reader in READERS.items():
        if container_layouts := [
            layout for layout in layouts if layout.container == container
        ]:
            misnamed_expr = map_values_to_expressions(
                "layout",
                {
                    layout.name: has_wrong_extension(layout)
                    for layout in container_layouts
                },
            )
            files_df = uploads[container_layouts[0].store].filter(
                f"layout IN ({string_literals(layout.name for layout in container_layouts)})"
            )
            flagged_df = files_df.selectExpr(
                "layout",
                "site_id",
                "file_id",
                f"{misnamed_expr} AS misnamed",
                "content",
            )
            uses_local_time = any(layout.local_time for layout in container_layouts)
            record_dfs.append(
                reader(
                    (
                        with_time_zone(flagged_df, sites)
                        if uses_local_time and sites
                        else flagged_df
                    ),
                    container_layouts,
                )
            )
    records_df = union(record_dfs)
    return (
        records_df
        if "numbers" in records_df.columns
        else derive(records_df, numbers="CAST(NULL AS ARRAY<DOUBLE>)")
    )


def text_cell_expr(layout: Layout, column: str) -> str:
    """Build an expression for a column's text value in a record."""
    return f"get(cells, {layout.columns.index(column)})"


def number_cell_expr(layout: Layout, column: str) -> str:
    """Build an expression for a column's numeric value in a record; null if missing or not numeric."""
    parsed_expr = parse_number(
        text_cell_expr(layout, column), layout.decimal, layout.thousands
    )
    stored_expr = f"get(numbers, {layout.columns.index(column)})"
    return (
        f"coalesce({stored_expr}, {parsed_expr})"
        if layout.container == "workbook"
        else parsed_expr
    )


def _timestamp_expr(layout: Layout) -> str:
    if layout.time_pattern is None:
        return number_cell_expr(layout, layout.time_columns[0])
    text_expr = " || ' ' || ".join(
        text_cell_expr(layout, column) for column in layout.time_columns
    )
    parsed_expr = f"double({parse_time(text_expr, layout.time_pattern)})"
    days_expr = " + ".join(
        f"get(numbers, {index})" for index in range(len(layout.time_columns))
    )
    return (
        f"coalesce({from_spreadsheet_days(f'({days_expr})')}, {parsed_expr})"
        if layout.container == "workbook"
        else parsed_expr
    )


def with_timestamps(records_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add each data row's timestamp ``ts`` and its ``time_fault``, if any. Local times require a ``time_zone`` column."""
    timestamped_df = derive_with_pushdown_barrier(
        records_df,
        ts=map_values_to_expressions(
            "layout", {layout.name: _timestamp_expr(layout) for layout in layouts}
        ),
    )
    if local_time_layouts := [layout.name for layout in layouts if layout.local_time]:
        if "time_zone" not in records_df.columns:
            raise ValueError(
                f"The sites table is needed to read {', '.join(local_time_layouts)} in local time"
            )
        is_convertible = (
            f"layout IN ({string_literals(local_time_layouts)}) AND abs(ts) < 1e12"
        )
        timestamped_df = derive(
            timestamped_df,
            ts=f"if({is_convertible}, {local_to_utc('ts', 'time_zone')}, ts)",
        )
    missing_time_exprs = {
        layout.name: " OR ".join(
            f"coalesce({text_cell_expr(layout, column)}, '') = ''"
            for column in layout.time_columns
        )
        for layout in layouts
    }
    return derive(
        timestamped_df.drop("time_zone"),
        time_fault=f"""CASE
            WHEN {IS_FILE_ROW} THEN NULL
            WHEN ts IS NULL THEN if({map_values_to_expressions("layout", missing_time_exprs)}, 'missing_time', 'invalid_time')
            WHEN NOT {is_valid_timestamp(round_to_seconds("ts"))} THEN 'out_of_range'
        END""",
    )


def read_records(
    uploads: Uploads, layouts: Sequence[Layout], sites: DataFrame | None = None
) -> DataFrame:
    """Run :func:`read_file_records`, then :func:`with_timestamps`. ``sites`` is required only for local-time layouts."""
    return with_timestamps(read_file_records(uploads, layouts, sites), layouts)
