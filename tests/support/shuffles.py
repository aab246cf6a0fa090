"""Collect shuffle metrics from a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _iter_exchanges(node) -> Iterator[tuple[int, int]]:
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield node.metrics().apply(
            "shuffleRecordsWritten"
        ).value(), node.numPartitions()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_exchanges(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        yield from _iter_exchanges(node.plan())
    for index in range(node.children().size()):
        yield from _iter_exchanges(node.children().apply(index))


def collect_shuffle_stats(df: DataFrame) -> list[tuple[int, int]]:
    """Run the query and return the row count and partition count of each shuffle."""
    df.collect()
    return list(_iter_exchanges(df._jdf.queryExecution().executedPlan()))


def max_rows_per_task(df: DataFrame) -> float:
    return max(
        num_rows / num_partitions
        for num_rows, num_partitions in collect_shuffle_stats(df)
    )


def count_shuffled_rows(df: DataFrame) -> int:
    return sum(num_rows for num_rows, _ in collect_shuffle_stats(df))
