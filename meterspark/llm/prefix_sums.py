"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterspark.operators.relational import lookup_join
from meterspark.workspace import materialize


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], value: Column
) -> DataFrame:
    """Add ``total``, the cumulative sum of ``value`` within each key, up to and including the current row.

    A plain window would send all rows for a key to one task. Instead the rows are range-partitioned by the sort
    order, and each partition is offset by the subtotals of the preceding ones. With a unique ordering and an exact
    numeric type, the result does not depend on the partition boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range", F.spark_partition_id()
        ),
        "ranges",
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(*keys, "range").agg(F.sum(value).alias("subtotal"))
    offsets = subtotals.select(
        *keys,
        "range",
        F.coalesce(F.sum("subtotal").over(preceding_window), F.lit(0)).alias("carried")
    )
    running_window = (
        Window.partitionBy(*keys, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("carried").cast(subtotals.schema["subtotal"].dataType) + F.sum(
        value
    ).over(running_window)
    return (
        lookup_join(partitioned, offsets, [*keys, "range"])
        .withColumn("total", total)
        .drop("range", "carried")
    )
