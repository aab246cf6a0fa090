"""A Spark data source for the statistics in recorder databases of any size.

Large files are split across tasks by row id range, and small files share a task. Rows are fetched in
batches, so memory use is independent of file size. Filters on site, file and grain prune tables before
they are opened, and filters on other columns are pushed down to SQLite.
"""

import math
import operator
import sqlite3
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterspark.sources.backups import open_read_only
from meterspark.sources.named_files import resolve_filesystem
from meterspark.sources.recorder_files import (
    KEY_FIELDS,
    RECORDER_TABLES,
    STATISTICS_SCHEMA,
    fetch_blocks,
    list_fields,
    build_statistics_query,
)
from meterspark.sources.storage import Folder
from meterspark.workspace import allocate_scratch_folder

SLICE_BYTES = 64 << 20

_COMPARISONS = {
    datasource.EqualTo: ("=", operator.eq),
    datasource.GreaterThan: (">", operator.gt),
    datasource.GreaterThanOrEqual: (">=", operator.ge),
    datasource.LessThan: ("<", operator.lt),
    datasource.LessThanOrEqual: ("<=", operator.le),
    datasource.In: ("IN", lambda value, *allowed: value in allowed),
    datasource.IsNull: ("IS", operator.is_),
    datasource.IsNotNull: ("IS NOT", operator.is_not),
}
_CONSTANT_COLUMNS = ("site_id", "file_id", "grain")


def _get_operands(predicate: datasource.Filter) -> tuple:
    return (
        tuple(predicate.value)
        if isinstance(predicate, datasource.In)
        else (getattr(predicate, "value", None),)
    )


def _evaluate_filter(predicate: datasource.Filter, values: dict) -> bool:
    return _COMPARISONS[type(predicate)][1](
        values[predicate.attribute[0]], *_get_operands(predicate)
    )


def _can_push_down(offered: datasource.Filter) -> bool:
    """Return whether a filter supports pushdown. NaN is excluded: Spark orders it highest, but SQLite treats it as null."""
    return type(offered) in _COMPARISONS and not any(
        isinstance(operand, float) and math.isnan(operand)
        for operand in _get_operands(offered)
    )


def _build_slice_predicate(
    conn: sqlite3.Connection, table: str, slice_index: int, num_slices: int
) -> str:
    """Build the predicate for one of ``num_slices`` equal row id ranges. Slice 0 reads all of a table without row ids."""
    try:
        min_rowid, max_rowid = (
            conn.execute(f"SELECT {agg}(_rowid_) FROM {table}").fetchone()[0]
            for agg in ("min", "max")
        )
    except sqlite3.OperationalError as error:
        if error.sqlite_errorname != "SQLITE_ERROR":
            raise
        min_rowid = max_rowid = None
    if min_rowid is None:
        return f"{slice_index} = 0"
    start, stop = (
        min_rowid + (max_rowid - min_rowid + 1) * boundary // num_slices
        for boundary in (slice_index, slice_index + 1)
    )
    return f"s._rowid_ BETWEEN {start} AND {stop - 1}"


class RecorderReader(datasource.DataSourceReader):
    """Reads the database slices listed in a folder of Parquet files, with one input partition per Parquet file."""

    def __init__(self, listing: str, schema: pa.Schema):
        self._listing, self._schema = listing, schema
        self._on_tables: list[datasource.Filter] = []
        self._on_rows: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        for predicate in filter(_can_push_down, filters):
            (
                self._on_tables
                if predicate.attribute[0] in _CONSTANT_COLUMNS
                else self._on_rows
            ).append(predicate)
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        filesystem, root = resolve_filesystem(self._listing)
        paths = (
            entry.path
            for entry in filesystem.get_file_info(fs.FileSelector(root))
            if entry.extension == "parquet"
        )
        return list(map(datasource.InputPartition, sorted(paths)))

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        for file_slice in (
            pq.ParquetFile(
                partition.value, filesystem=resolve_filesystem(self._listing)[0]
            )
            .read()
            .to_pylist()
        ):
            for table_slice in (
                file_slice | {"grain": grain} for grain in RECORDER_TABLES
            ):
                if all(
                    _evaluate_filter(predicate, table_slice)
                    for predicate in self._on_tables
                ):
                    yield from self.read_slice(table_slice)

    def read_slice(self, table_slice: dict) -> Iterator[pa.RecordBatch]:
        """Yield record batches for one ``grain`` and ``slice`` of the database at ``path``."""
        conditions = [
            f"{predicate.attribute[0]} {_COMPARISONS[type(predicate)][0]} ({', '.join('?' * len(_get_operands(predicate)))})"
            for predicate in self._on_rows
        ]
        params = [
            operand
            for predicate in self._on_rows
            for operand in _get_operands(predicate)
        ]
        with open_read_only(table_slice["path"]) as conn:
            fields = list_fields(conn)
            slice_predicate = _build_slice_predicate(
                conn,
                RECORDER_TABLES[table_slice["grain"]],
                table_slice["slice"],
                table_slice["slices"],
            )
            if subquery := build_statistics_query(
                table_slice["grain"], fields, KEY_FIELDS, slice_predicate
            ):
                query = f"SELECT ? AS site_id, ? AS file_id, * FROM ({subquery}) WHERE {' AND '.join(conditions) or 'true'}"
                for block in fetch_blocks(
                    conn,
                    query,
                    [table_slice["site_id"], table_slice["file_id"], *params],
                ):
                    yield pa.RecordBatch.from_pydict(block, self._schema)


class RecorderSource(datasource.DataSource):
    """Data source for the ``recorder`` format; see :func:`scan_databases`."""

    @classmethod
    def name(cls) -> str:
        return "recorder"

    def schema(self) -> str:
        return f"site_id bigint, file_id bigint, {STATISTICS_SCHEMA}"

    def reader(self, schema: StructType) -> RecorderReader:
        return RecorderReader(self.options["listing"], to_arrow_schema(schema))


def scan_databases(
    files_df: DataFrame, predicate: str = "true", slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Read the statistics matching ``predicate`` from intact databases listed by ``site_id``, ``file_id``, ``path`` and ``size``.

    Tables missing ``metadata_id`` or ``start_ts`` are skipped. Other missing fields are null.
    """
    spark = files_df.sparkSession
    slice_counts_df = files_df.selectExpr(
        "site_id",
        "file_id",
        "path",
        f"greatest(ceil(size / {slice_bytes}), 1) AS slices",
    )
    num_files, total_bytes = files_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    num_partitions = max(
        math.ceil(total_bytes / slice_bytes),
        min(num_files, spark.sparkContext.defaultParallelism),
        1,
    )
    listing = Folder(spark, allocate_scratch_folder(spark, "database-slices")).location
    slice_counts_df.selectExpr(
        "*", "explode(sequence(0, slices - 1)) AS slice"
    ).repartition(num_partitions).write.parquet(listing)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(RecorderSource)
    statistics_df = (
        spark.read.format(RecorderSource.name()).load(listing=listing).where(predicate)
    )
    # Python data sources retain pushed filters across queries. This always-true predicate blocks further pushdown.
    return statistics_df.where("monotonically_increasing_id() >= 0")
