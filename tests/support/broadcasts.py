"""Inspect executed query plans to count broadcast rows, which pass through the Spark driver."""

from pyspark.sql import DataFrame


def _count_plan_broadcast_rows(node) -> int:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_plan_broadcast_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_plan_broadcast_rows(node.plan())
    row_count = (
        node.metrics().apply("numOutputRows").value()
        if node_type == "BroadcastExchangeExec"
        else 0
    )
    return row_count + sum(
        _count_plan_broadcast_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def count_broadcast_rows(df: DataFrame) -> int:
    """Execute the query and return the total row count across its broadcast exchanges."""
    df.collect()
    return _count_plan_broadcast_rows(df._jdf.queryExecution().executedPlan())
