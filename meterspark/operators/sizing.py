"""Size partitions by row count.

Spark sizes partitions by compressed bytes, and never creates more than the session's shuffle partition count. Meter
data compresses more than tenfold, so a default-sized partition can take gigabytes of memory to sort or aggregate.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from meterspark.session import settings

ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(row_count: int) -> int:
    """Return the number of partitions needed for ``row_count`` rows."""
    return math.ceil(row_count / ROWS_PER_TASK)


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` into partitions of bounded size, unless they fit in one.

    Joins on these keys, and aggregates and windows whose keys include them, reuse the shuffle.
    """
    if (tasks := estimate_num_partitions(row_count)) <= 1:
        return rows
    return rows.repartition(
        max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def min_shuffle_partitions(
    spark: SparkSession, tasks: int
) -> AbstractContextManager[None]:
    """Return a context in which shuffles start with at least ``tasks`` partitions and AQE coalesces only small ones."""
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current_partitions = int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    size_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "32m",
    }
    return settings(
        spark,
        {
            initial_partitions_key: str(max(tasks, current_partitions)),
            "spark.sql.files.openCostInBytes": "512k",
            **size_conf,
        },
    )
