"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterspark.operators.crowding import ALL_SITES, salted_join
from meterspark.operators.relational import derive, aggregate_by

# The sketch's relative rank error is at most 1 / accuracy, a fifth of the bracket's half-width.
SKETCH_ACCURACY = 10_000
MEDIAN_BRACKET = (0.4995, 0.5005)


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value_expr: str,
    skew_condition: str | None = ALL_SITES,
    **aggregates: str,
) -> DataFrame:
    """Return one row per key with the exact median of a non-null ``value_expr`` as ``output_col``, plus ``aggregates``.

    Spark's ``median`` keeps all distinct values of a group in memory. For groups that match
    ``skew_condition``, a quantile sketch first finds bounds around the median, and all values are clamped
    to them. This preserves the median while keeping about a thousandth of the distinct values.
    If the condition lists specific sites, their rows are salted by ``start_ts``.
    """
    if skew_condition:
        bracket_expr = (
            f"approx_percentile({value_expr}, array{MEDIAN_BRACKET}, {SKETCH_ACCURACY})"
        )
        df = salted_join(
            df,
            aggregate_by(df.filter(skew_condition), keys, _bracket=bracket_expr),
            keys,
            skew_condition,
            "left",
        )
        value_expr = f"greatest(_bracket[0], least(_bracket[1], {value_expr}))"
    return aggregate_by(df, keys, **aggregates, **{output_col: f"median({value_expr})"})


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value_expr: str,
    skew_condition: str | None = ALL_SITES,
) -> DataFrame:
    """Add the exact median of each row's group as ``output_col``."""
    if skew_condition:
        return salted_join(
            df,
            aggregate_with_median(df, keys, output_col, value_expr, skew_condition),
            keys,
            skew_condition,
        )
    return derive(
        df,
        **{output_col: f"median({value_expr}) OVER (PARTITION BY {', '.join(keys)})"},
    )
