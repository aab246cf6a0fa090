"""Find holders that share items, without generating a pair for every shared item.

Items with exactly the same set of holders form a cohort, so a thousand readings shared by two sites
produce one pair rather than a thousand.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterspark.operators.relational import derive, lookup_join, aggregate_by

HOLDERS_PER_TILE = 64

# The fingerprint of the empty set.
EMPTY_COHORT = "struct(0L AS size, 0L AS high, 0L AS low)"


def fingerprint(*columns: str) -> str:
    """Build a SQL aggregate that identifies a set of distinct rows by its ``size`` and an order-independent 128-bit hash."""
    column_list = ", ".join(columns)
    return f"struct(count(*) AS size, bit_xor(xxhash64(1, {column_list})) AS high, bit_xor(xxhash64(2, {column_list})) AS low)"


def with_cohort(df: DataFrame, item_keys: Sequence[str], holder_col: str) -> DataFrame:
    """Add each item's ``cohort`` to distinct item-holder rows, keeping only items with more than one holder."""
    cohorts = aggregate_by(df, item_keys, cohort=fingerprint(holder_col)).filter(
        "cohort.size > 1"
    )
    return lookup_join(df, cohorts, item_keys)


def join_cohort_members(
    probes: DataFrame,
    members: DataFrame,
    holder_col: str,
    keys: Sequence[str] = ("cohort",),
) -> DataFrame:
    """Join each probe row to the other members with the same ``keys``, adding ``other_<holder_col>``.

    ``keys`` must include the cohort. The join is salted to spread a large cohort over many tasks: probe rows
    are hashed into tiles, and the members are replicated to every tile. The partition count is set explicitly
    because the input is far smaller than the output.
    """
    num_tiles = f"ceil(cohort.size / {HOLDERS_PER_TILE})"
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = derive(
        probes, _tile=f"pmod(xxhash64({holder_col}), {num_tiles})"
    ).repartition(num_partitions, *keys, "_tile")
    replicated = members.selectExpr(
        *keys,
        f"{holder_col} AS other_{holder_col}",
        f"explode(sequence(0L, {num_tiles} - 1)) AS _tile",
    )
    return (
        salted.join(replicated.hint("merge"), [*keys, "_tile"])
        .filter(f"{holder_col} != other_{holder_col}")
        .drop("_tile")
    )
