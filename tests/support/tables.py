"""Write small fleet datasets, query them with DuckDB, and compare results."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterspark.definitions import get_definition_sql
from meterspark.schemas import TABLE_SCHEMAS

START_TS = 1704067200
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
}


def make_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples that follow the column order of the given fleet table."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_fleet(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every fleet table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(TABLE_SCHEMAS[table])
    ).to_pylist()


def run_sql(query: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against the fleet tables, reading stored NaN and infinite values as null."""
    with duckdb.connect() as connection:
        for table, columns in TABLE_SCHEMAS.items():
            if table in overrides:
                connection.register(table, overrides[table])
                continue
            select_exprs = [
                (
                    f"if(isfinite({name}), {name}, NULL) AS {name}"
                    if dtype == "double"
                    else name
                )
                for name, dtype in columns.items()
            ]
            quoted_path = f"'{data_dir}/{table}.parquet'"
            if table == "readings":
                has_loaded_at = (
                    "loaded_at" in connection.sql(f"FROM {quoted_path}").columns
                )
                select_exprs.append(
                    "loaded_at" if has_loaded_at else "NULL::TIMESTAMP AS loaded_at"
                )
            connection.execute(
                f"CREATE VIEW {table} AS SELECT {', '.join(select_exprs)} FROM {quoted_path}"
            )
        return pa.table(connection.sql(query))


def run_sql_definition(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run one of the library's SQL definitions and return the result."""
    return run_sql(get_definition_sql(name), data_dir, **overrides)


def collect_sorted(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a small tolerance for doubles."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == [
        pa.string() if "string" in str(dtype) else dtype
        for dtype in expected.schema.types
    ]
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual = actual.sort_by(sort_keys)
    expected = expected.cast(
        pa.schema(zip(actual.column_names, actual.schema.types, strict=True))
    ).sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-13,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
