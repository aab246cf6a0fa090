"""Partition a corpus into size-bounded shards with extendible hashing, using only DataFrame operations.

Each shard contains the rows whose key hashes start with its prefix. Only oversized buckets are split
on an additional bit, so shards within the size limit keep their ID and rows as the corpus grows, and
a key's shard can be looked up without scanning the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.llm.rows import pack_rows, unpack_rows
from meterspark.operators.relational import derive, aggregate_by, union
from meterspark.workspace import materialize_and_clean_up, materialize

SHARD_BYTES = 64 << 20
HASH_BITS = 62
# Number of additional prefix bits for which bucket sizes are computed in each aggregation pass.
BITS_PER_PASS = 12

TEXT_BYTES_SQL = "CAST(coalesce(octet_length(text), 0) AS bigint)"


def _hash_key_sql(key: str) -> str:
    return f"shiftrightunsigned(xxhash64({key}), {64 - HASH_BITS})"


def _hash_prefix_sql(depth: int | str) -> str:
    return f"shiftright(hash, {HASH_BITS} - {depth})"


def _compute_bucket_sizes(rows: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Compute the size of every non-empty bucket at each depth from ``min_depth`` to ``max_depth`` inclusive."""
    aggregations = {
        "n_rows": "sum(n_rows)",
        "n_bytes": "sum(n_bytes)",
        "low": "min(low)",
        "high": "max(high)",
    }
    leaf_buckets = aggregate_by(
        derive(
            rows, cell=_hash_prefix_sql(max_depth), n_rows="1", low="hash", high="hash"
        ),
        ["cell"],
        **aggregations,
    )
    leaves_by_depth = leaf_buckets.selectExpr(
        "*", f"explode(sequence({min_depth}, {max_depth})) AS depth"
    )
    return aggregate_by(
        derive(leaves_by_depth, prefix=f"shiftright(cell, {max_depth} - depth)"),
        ["depth", "prefix"],
        **aggregations,
    )


def _split_oversized_buckets(docs: DataFrame, max_bytes: int, key: str) -> DataFrame:
    rows = materialize(
        docs.selectExpr(
            f"{_hash_key_sql(key)} AS hash", f"{TEXT_BYTES_SQL} AS n_bytes"
        ),
        "row-sizes",
    )
    shards = []
    for min_depth in range(0, HASH_BITS, BITS_PER_PASS):
        max_depth = min(min_depth + BITS_PER_PASS, HASH_BITS)
        bucket_sizes = derive(
            _compute_bucket_sizes(rows, min_depth, max_depth),
            splits=f"n_bytes > {max_bytes} AND low < high",
        )
        buckets = materialize(bucket_sizes, "buckets")
        child_buckets = buckets.filter("splits").selectExpr(
            "depth + 1 AS depth", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
        )
        unsplit_buckets = buckets.filter("NOT splits")
        shards += [
            unsplit_buckets.filter("depth = 0"),
            unsplit_buckets.join(child_buckets, ["depth", "prefix"], "left_semi"),
        ]
        pending_prefixes = buckets.filter(f"splits AND depth = {max_depth}").select(
            "prefix"
        )
        if pending_prefixes.isEmpty():
            break
        rows = rows.join(
            pending_prefixes,
            F.expr(f"{_hash_prefix_sql(max_depth)} = prefix"),
            "left_semi",
        )
    return union(shards).selectExpr(
        "shiftleft(1L, depth) + prefix AS shard_id",
        "depth",
        "prefix",
        "n_rows AS shard_rows",
        "n_bytes AS shard_bytes",
        f"n_bytes > {max_bytes} AS oversized",
    )


def build_shard_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Return one row per shard: ``shard_id``, ``depth``, ``prefix``, ``shard_rows``, ``shard_bytes``, ``oversized``.

    Row size is the UTF-8 byte length of ``text``, or zero if null. ``key`` is a comma-separated list of SQL
    expressions. Rows with equal keys, including nulls and duplicates, always share a shard. A single key or
    very long text that exceeds ``max_bytes`` gets a dedicated shard flagged ``oversized``; all other shards
    are within the limit. Empty buckets are omitted, so empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    return materialize_and_clean_up(
        docs.sparkSession,
        "shard-directory",
        lambda: _split_oversized_buckets(docs, max_bytes, key),
    )


def assign_shards(
    docs: DataFrame, directory: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Add a ``shard_id`` to every row. It is null only for a new key that hashes to a previously empty bucket.

    An existing ``shard_id`` column is replaced, and all other columns are preserved.
    """
    # Use roughly one slot per shard as the join key: shallow shards span several slots, and deep ones may share one.
    slot_depth = directory.count().bit_length()
    first_slot_sql = (
        f"shiftright(shiftleft(prefix, {HASH_BITS} - depth), {HASH_BITS - slot_depth})"
    )
    last_slot_sql = f"shiftright(shiftleft(prefix + 1, {HASH_BITS} - depth) - 1, {HASH_BITS - slot_depth})"
    slots = directory.selectExpr(
        "shard_id",
        "depth",
        "prefix",
        f"explode(sequence({first_slot_sql}, {last_slot_sql})) AS slot",
    )
    join_condition = F.expr(
        f"{_hash_prefix_sql(slot_depth)} = slot AND {_hash_prefix_sql('depth')} = prefix"
    )
    return unpack_rows(
        pack_rows(docs, hash=_hash_key_sql(key)).join(slots, join_condition, "left"),
        shard_id="shard_id",
    )


def write_shards(
    docs: DataFrame, directory: DataFrame, folder: str, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard to ``shards``, then write ``directory``, and return the written rows.

    Both output paths are created under ``folder`` and must not already exist.
    """
    sharded_docs = assign_shards(docs, directory, key)
    sharded_docs.repartition("shard_id").write.parquet(
        f"{folder}/shards", partitionBy="shard_id"
    )
    directory.write.parquet(f"{folder}/directory")
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        f"{folder}/shards"
    )
