"""Detect skewed sites, which have too many rows for one task, and salt their joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.relational import derive, lookup_join, aggregate_by
from meterspark.operators.sizing import repartition_by_size

SKEW_THRESHOLD_KEY = "spark.meterspark.crowdedSiteRows"
MIN_SKEW_THRESHOLD = 100_000
MAX_SKEW_THRESHOLD = 5_000_000
ALL_SITES = "true"
# A skew condition lists up to MOST_LISTED site IDs. Beyond that, it lists their hash buckets (out of SLOTS).
MOST_LISTED, SLOTS = 4096, 1 << 18

# Salts are hashed to tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 8


def could_be_skewed(spark: SparkSession, most_rows: int) -> bool:
    """Return whether a site with at most ``most_rows`` rows could exceed the skew threshold."""
    return most_rows > int(
        spark.conf.get(SKEW_THRESHOLD_KEY, None) or MIN_SKEW_THRESHOLD
    )


def detect_skewed_sites(rows: DataFrame, weight_expr: str = "1") -> str | None:
    """Return a SQL condition on ``site_id`` that matches every skewed site, or ``None`` if there are none.

    A site is skewed if its row count exceeds ``spark.meterspark.crowdedSiteRows`` or, if that is unset,
    the average shuffle partition size clamped to between 100,000 and 5 million rows.
    If there are too many to list, the condition also matches other sites in the same hash buckets, which does
    not affect results. Counting scans one column once. Callers can pass pre-aggregated rows
    instead, with ``weight_expr`` giving the number of source rows that each one represents.
    """
    conf = rows.sparkSession.conf
    site_counts = aggregate_by(rows, ["site_id"], count=f"sum({weight_expr})")
    avg_partition_rows = f"sum(count) / {int(conf.get('spark.sql.shuffle.partitions'))}"
    default_threshold = site_counts.selectExpr(
        f"least(greatest({avg_partition_rows}, {MIN_SKEW_THRESHOLD}), {MAX_SKEW_THRESHOLD})"
    ).scalar()
    configured_threshold = conf.get(SKEW_THRESHOLD_KEY, None)
    skewed_sites = site_counts.filter(
        site_counts["count"]
        > (int(configured_threshold) if configured_threshold else default_threshold)
    )
    key_expr, skewed_keys = (
        "site_id",
        skewed_sites.select("site_id")
        .orderBy("site_id")
        .limit(MOST_LISTED + 1)
        .collect(),
    )
    if len(skewed_keys) > MOST_LISTED:
        key_expr = f"pmod(xxhash64(site_id), {SLOTS})"
        skewed_keys = skewed_sites.selectExpr(key_expr).distinct().collect()
    return (
        f"{key_expr} IN ({', '.join(str(value) for (value,) in skewed_keys)})"
        if skewed_keys
        else None
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    crowded: str | None,
    how: str = "inner",
    spread_by: str = "start_ts",
    keep_salt: bool = False,
    row_count: int = 0,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has few rows per site, salting the sites that match ``crowded``.

    Only the lookup rows of skewed sites are replicated. If skew has not been measured
    (``ALL_SITES``), handling it is left to :func:`lookup_join`. With ``keep_salt``, a window that is
    partitioned by the keys and ``_salt`` can reuse the join's shuffle. ``row_count`` is used to size the partitions.
    """
    if crowded in (None, ALL_SITES):
        rows = rows if crowded else repartition_by_size(rows, keys, row_count)
        joined = (
            lookup_join(rows, lookup_df, keys, how)
            if crowded
            else rows.join(lookup_df, list(keys), how)
        )
        return derive(joined, _salt="0") if keep_salt else joined
    num_salts = SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = derive(
        rows, _salt=f"if({crowded}, pmod(xxhash64({spread_by}), {num_salts}), 0)"
    )
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, if({crowded}, {num_salts - 1}, 0))) AS _salt"
    )
    joined = repartition_by_size(salted, [*keys, "_salt"], row_count).join(
        replicated, [*keys, "_salt"], how
    )
    return joined if keep_salt else joined.drop("_salt")
