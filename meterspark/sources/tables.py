"""Read the fleet's input tables, each stored as ``<data_dir>/<name>.parquet``.

A data folder may also be a job's output target. A table published there takes precedence over the file,
so one job's output becomes the next job's input.
"""

import re
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.numbers import finite_or_null
from meterspark.functions.text import identifier
from meterspark.schemas import TABLE_SCHEMAS, get_table_ddl
from meterspark.sources.storage import Folder
from meterspark.sources.targets import Target


class MissingFieldsError(ValueError):
    """Raised when a table is missing required columns."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate that ``df`` has the table's required columns, and cast them to the schema's types.

    NaN and infinite measures become null. Extra columns pass through unchanged.
    """
    schema = TABLE_SCHEMAS[table]
    input_columns = df.columns
    missing_columns = [
        name for name in schema if name not in map(str.lower, input_columns)
    ]
    if missing_columns:
        raise MissingFieldsError(
            f"Table {table} lacks the required fields {', '.join(missing_columns)}"
        )

    def cast_column(name: str, data_type: str) -> str:
        cast_expr = f"CAST({name} AS {data_type})"
        # start_ts is a key column; skip the finite check so filters on it can be pushed down to the scan.
        return f"{finite_or_null(cast_expr) if data_type == 'double' and name != 'start_ts' else cast_expr} AS {name}"

    extra_columns = [
        identifier(name) for name in input_columns if name.lower() not in schema
    ]
    return df.selectExpr(
        *(cast_column(name, data_type) for name, data_type in schema.items()),
        *extra_columns,
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether a table exists in ``data_dir``, either as a Parquet file or as a published table."""
    return (
        Folder(spark, data_dir).has(f"{table}.parquet")
        or table in Target(spark, data_dir).release()
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and conform it to its schema."""
    release = Target(spark, data_dir).release()
    return conform_to_schema(
        (
            release.read(table)
            if table in release
            else spark.read.parquet(table_path(data_dir, table))
        ),
        table,
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def list_append_folders(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """Return the paths of a table's published parts, excluding keyed writes, or else its own Parquet path."""
    release = Target(spark, data_dir).release()
    folders = sorted(release.plain_parts(table).values())
    if release.has_runs(table) and not folders:
        raise ValueError(
            f"{table} in {data_dir} is only written by key, so it has no files for a stream to follow"
        )
    return folders or [table_path(release.target.location, table)]


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\{},\[\]*?]", r"\\\g<0>", path)


def stream_folders(
    spark: SparkSession,
    table: str,
    folders: Sequence[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive in the given folders."""
    reader = spark.readStream.schema(get_table_ddl(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source accepts a single glob pattern, whose alternatives may also be individual files.
    root = commonprefix(list(folders)).rpartition("/")[0]
    alternatives = ",".join(
        _escape_glob(folder.removeprefix(f"{root}/")) for folder in folders
    )
    return conform_to_schema(
        reader.parquet(f"{_escape_glob(root)}/{{{alternatives}}}"), table
    )
