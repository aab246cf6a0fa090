"""Detect level shifts in each channel's daily usage with binary segmentation.

Spark reduces each history to one row per day. The valid date range limits that to 47,481 rows, so
a channel's change points can be computed in a single task.
"""

from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterspark.functions.numbers import difference
from meterspark.functions.times import SECONDS_PER_DAY, date_of
from meterspark.operators.series import TimeSeries
from meterspark.schemas import CHANNEL_KEYS

AT_MIDNIGHT = f"ts % {SECONDS_PER_DAY} = 0"
SEGMENT_SCHEMA = "site_id bigint, channel string, first_day date, last_day date, day_count bigint, mean_usage double"


def daily_usage(history: TimeSeries) -> DataFrame:
    """Return the ``usage`` of each UTC ``day`` that has readings at both midnights and a valid change between them."""
    midnight_readings = TimeSeries(
        history.rows.filter(AT_MIDNIGHT), CHANNEL_KEYS, crowded=None
    ).with_previous("value")
    return (
        midnight_readings.filter(f"ts - previous_ts = {SECONDS_PER_DAY}")
        .selectExpr(
            "*",
            f"{date_of('previous_ts')} AS day",
            f"{difference('value', 'previous_value')} AS usage",
        )
        .filter("usage >= 0 AND usage <= cutoff_invalid_value")
        .select(*CHANNEL_KEYS, "day", "usage")
    )


def _find_change_points(
    prefix_sums: list[int],
    prefix_squares: list[int],
    shortest: int,
    error_share: Fraction,
) -> list[int]:
    """Return the segment boundaries, given prefix sums of the usage values and of their squares."""

    def squared_error(start: int, end: int) -> Fraction:
        return (
            prefix_squares[end]
            - prefix_squares[start]
            - Fraction((prefix_sums[end] - prefix_sums[start]) ** 2, end - start)
        )

    float_sums = np.array(prefix_sums, float)
    boundaries = [0, len(prefix_sums) - 1]
    pending = [(0, len(prefix_sums) - 1)]
    while pending:
        start, end = pending.pop()
        splits = np.arange(start + shortest, end - shortest + 1)
        if not len(splits) or not squared_error(start, end):
            continue
        left_sums = float_sums[splits] - float_sums[start]
        right_sums = float_sums[end] - float_sums[splits]
        scores = left_sums**2 / (splits - start) + right_sums**2 / (end - splits)
        # Shortlist splits in floating point, then break near-ties with exact fractions.
        shortlist = splits[scores >= scores.max() * (1 - 1e-12)].tolist()
        min_error, best_split = min(
            (squared_error(start, split) + squared_error(split, end), split)
            for split in shortlist
        )
        if min_error < error_share * squared_error(start, end):
            boundaries.append(best_split)
            pending += [(start, best_split), (best_split, end)]
    return sorted(boundaries)


def _segment_days(shortest: int, error_share: Fraction, days: pa.Table) -> pa.Table:
    days = days.sort_by("day")
    thousandths = [round(usage * 1000) for usage in days["usage"].to_pylist()]
    prefix_sums = [0, *accumulate(thousandths)]
    boundaries = _find_change_points(
        prefix_sums,
        [0, *accumulate(usage**2 for usage in thousandths)],
        shortest,
        error_share,
    )
    means = [
        (prefix_sums[end] - prefix_sums[start]) / (1000 * (end - start))
        for start, end in pairwise(boundaries)
    ]
    return (
        days.select(CHANNEL_KEYS)
        .take(boundaries[:-1])
        .append_column("first_day", days["day"].take(boundaries[:-1]))
        .append_column(
            "last_day", days["day"].take([end - 1 for end in boundaries[1:]])
        )
        .append_column("day_count", pa.array(np.diff(boundaries), pa.int64()))
        .append_column("mean_usage", pa.array(means, pa.float64()))
    )


def find_steady_periods(
    days: DataFrame, shortest: int = 14, error_share: float = 0.7
) -> DataFrame:
    """Split each channel's :func:`daily_usage` into segments with a stable mean.

    A segment is split at the earliest point that minimizes the squared error and leaves at least ``shortest``
    days on each side, provided the error drops below ``error_share`` times the unsplit error.
    """
    segment_channel = partial(_segment_days, shortest, Fraction(str(error_share)))
    return days.groupBy(*CHANNEL_KEYS).applyInArrow(
        lambda table: segment_channel(table), SEGMENT_SCHEMA
    )
