"""Read records from CSV exports. Each file is parsed using its own header, which Spark's CSV source cannot do."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from meterspark.functions.text import (
    map_values_to_expressions,
    split_csv_fields,
    split_lines,
    string_literals,
)
from meterspark.layouts import Layout
from meterspark.operators.relational import derive, derive_with_pushdown_barrier


def read_delimited(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Split CSV files into records, with the line number in ``position`` and the raw text in ``line``."""

    def per_layout_expr(get_setting: Callable[[Layout], object]) -> str:
        return map_values_to_expressions(
            "layout", {layout.name: get_setting(layout) for layout in layouts}
        )

    def split_fields_expr(line: str) -> str:
        return per_layout_expr(lambda layout: split_csv_fields(line, layout.separator))

    skip_top = per_layout_expr(lambda layout: layout.skip_top)
    skip_bottom = per_layout_expr(lambda layout: layout.skip_bottom)
    num_time_columns = per_layout_expr(lambda layout: len(layout.time_columns))
    with_lines = derive(
        files,
        lines=split_lines("content"),
        wanted=per_layout_expr(
            lambda layout: f"array({string_literals(layout.columns)})"
        ),
    )
    with_line_numbers = derive(
        with_lines,
        filled=f"filter(sequence(1, size(lines)), no -> no > {skip_top} AND lines[no - 1] != '')",
    )
    with_header = derive(
        with_line_numbers, header=split_fields_expr("get(lines, get(filled, 0) - 1)")
    )
    with_column_indices = derive(
        with_header,
        places="transform(wanted, name -> int(coalesce(array_position(header, name), 0)) - 1)",
    )
    with_status = derive_with_pushdown_barrier(
        with_column_indices,
        status=f"""CASE
            WHEN content = '' THEN 'empty'
            WHEN array_min(slice(places, 1, {num_time_columns})) < 0 THEN 'wrong_structure'
            ELSE 'ok'
        END""",
        columns="filter(wanted, (name, i) -> places[i] >= 0)",
        header_no="coalesce(get(filled, 0), 1)",
        last_no=f"get(filled, size(filled) - 1 - {skip_bottom})",
    )

    exploded = with_status.selectExpr(
        "*", "posexplode_outer(lines) AS (index, line)"
    ).filter(
        "index + 1 = header_no OR (status = 'ok' AND index >= header_no AND index < last_no AND line != '')"
    )
    max_columns = max(len(layout.columns) for layout in layouts)
    cell_exprs = ", ".join(
        f"get(fields, get(places, {index}))" for index in range(max_columns)
    )
    return derive_with_pushdown_barrier(
        derive(exploded, fields=split_fields_expr("line")), cells=f"array({cell_exprs})"
    ).selectExpr(
        *files.drop("content").columns,
        "if(index + 1 = header_no, 0L, index + 1L) AS position",
        "if(index + 1 = header_no, status, NULL) AS status",
        "if(index + 1 = header_no, columns, NULL) AS columns",
        "cells",
        "line",
    )
