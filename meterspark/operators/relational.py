"""Helpers for the DataFrame operations shared by all jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BITMAP_WORDS = 1 << 19
# Approximate limit on the number of ranges in a range filter. Scans use these ranges for data skipping.
MAX_FILTER_RANGES = 16


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model parameters, using Arrow to avoid Python workers."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as an SQL expression over the existing ones."""
    return (
        rows.withColumns(
            {name: F.expr(expression) for name, expression in columns.items()}
        )
        if columns
        else rows
    )


def derive_with_pushdown_barrier(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a column's expression into every filter that references it. Passing the
    columns through a single-row generator prevents those filters from being pushed down.
    """
    temp_columns = {f"_once_{name}": expression for name, expression in columns.items()}
    generator = f"stack(1, {', '.join(temp_columns)}) AS ({', '.join(columns)})"
    return derive(rows, **temp_columns).selectExpr("*", generator).drop(*temp_columns)


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as SQL expressions."""
    return rows.groupBy(*keys).agg(
        *(
            F.expr(f"{expression} AS `{name}`")
            for name, expression in aggregates.items()
        )
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a ``lookup_table`` with few rows per join key.

    Lookup tables grow with the fleet, so there is no broadcast hint; Spark broadcasts one only below
    its size threshold. Above it, adaptive query execution splits a skewed key across tasks, but only
    if no other operator reuses either of the join's shuffles. Null-safe key equality ensures this:
    no aggregate before or after the join shares its partitioning.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(
        lookup_table.withColumnsRenamed(aliases), join_condition, how
    ).drop(*aliases.values())


def _join_bitmap(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {64 * BITMAP_WORDS})"
    word_index = f"{bit_index} div 64"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = aggregate_by(
        derive(wanted, _word=word_index), ["_word"], _bits=f"bit_or({bit_mask})"
    )
    return rows.join(
        F.broadcast(bitmap),
        F.expr(f"{word_index} = _word AND ({bit_mask} & _bits) != 0"),
        how,
    )


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose keys are in ``wanted``, plus some false positives, without shuffling ``rows``.

    The keys are broadcast as a hash bitmap of bounded size, like a Bloom filter. The false positive
    rate rises as the key count grows into the tens of millions. Keys are SQL expressions that must have
    the same types on both sides.
    """
    return _join_bitmap(rows, wanted, keys, "left_semi")


def exclude_keys(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose keys are not in ``excluded``. Key types must match on both sides.

    This anti join scans ``rows`` twice and shuffles only those that pass :func:`prefilter_by_keys`.
    """
    false_positives = lookup_join(
        prefilter_by_keys(rows, excluded, keys), excluded, keys, "left_anti"
    )
    return union([_join_bitmap(rows, excluded, keys, "left_anti"), false_positives])


def build_range_filter(wanted: DataFrame, column: str) -> str:
    """Build an SQL predicate that covers every value of a numeric column in ``wanted`` with a few tight ranges."""
    floor_expr = f"floor({column})"
    bucket_width = wanted.selectExpr(
        f"coalesce(max({floor_expr}) div {MAX_FILTER_RANGES} - min({floor_expr}) div {MAX_FILTER_RANGES}, 0) + 1"
    ).first()[0]
    bucketed = derive(wanted, slot=f"{floor_expr} div {bucket_width}")
    ranges = aggregate_by(
        bucketed, ["slot"], low=f"min({floor_expr})", high=f"max(ceil({column}))"
    )
    return (
        " OR ".join(
            f"({column} >= {low} AND {column} <= {high})"
            for _, low, high in ranges.collect()
        )
        or "false"
    )
