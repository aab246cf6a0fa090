"""Compare spike removal, downsampling and segmentation with sequential reference implementations."""

from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest

from meterspark.definitions import get_definition_sql
from meterspark.functions.times import SECONDS_PER_DAY
from meterspark.operators import peeling
from meterspark.operators.level_shifts import daily_usage, find_steady_periods
from meterspark.operators.peeling import detect_spikes
from meterspark.operators.relational import create_small_df
from meterspark.operators.series import TimeSeries
from meterspark.operators.thinning import downsample_history
from meterspark.plans.history.cleaning import peel_reading_spikes, thin_series_bounded
from meterspark.plans.history.inspection import usage_level_shifts
from meterspark.schemas import CHANNEL_KEYS
from tests.support.tables import sort_rows, run_sql, collect_sorted


def peeled(rows, cutoff):
    for pass_no in range(1, len(rows)):
        outliers = {}
        for (_, prev_value), (ts, value), (_, next_value) in zip(
            rows, rows[1:], rows[2:], strict=False
        ):
            if round(value - prev_value, 3) > cutoff and value > next_value:
                outliers[ts] = (ts, value, "spike", pass_no)
            elif value < prev_value <= next_value:
                outliers[ts] = (ts, value, "dip", pass_no)
        if not outliers:
            return
        yield from outliers.values()
        rows = [row for row in rows if row[0] not in outliers]


def thinned(rows, cutoff):
    retained_rows = rows[:1]
    for row in rows[1:]:
        if (
            round(abs(row[1] - retained_rows[-1][1]), 3) > cutoff / 1000
            or row == rows[-1]
        ):
            retained_rows.append(row)
    return retained_rows


def segmented(rows, cutoff):
    def squared_error(days):
        return sum(usage**2 for _, usage in days) - Fraction(
            sum(usage for _, usage in days) ** 2, len(days)
        )

    def split(days):
        if not days:
            return []
        candidates = [
            (squared_error(days[:i]) + squared_error(days[i:]), i)
            for i in range(14, len(days) - 13)
        ]
        if candidates and min(candidates)[0] < Fraction(7, 10) * squared_error(days):
            return split(days[: min(candidates)[1]]) + split(days[min(candidates)[1] :])
        return [
            (
                days[0][0],
                days[-1][0],
                len(days),
                sum(usage for _, usage in days) / (1000 * len(days)),
            )
        ]

    values = dict(rows)
    daily_deltas = [
        (ts, round((values[ts + SECONDS_PER_DAY] - value) * 1000))
        for ts, value in rows
        if ts % SECONDS_PER_DAY == 0 and ts + SECONDS_PER_DAY in values
    ]
    return split(
        [
            (date(1970, 1, 1) + timedelta(seconds=ts), usage)
            for ts, usage in daily_deltas
            if 0 <= usage / 1000 <= cutoff
        ]
    )


def apply_per_history(history_rows, reference_fn):
    histories = defaultdict(list)
    for site, channel, ts, value, cutoff in sorted(history_rows):
        histories[site, channel, cutoff].append((ts, value))
    return sort_rows(
        (site, channel, *row)
        for (site, channel, cutoff), rows in histories.items()
        for row in reference_fn(rows, cutoff)
    )


def make_daily_histories(spark, cutoff, *value_lists):
    rows = [
        (site, "gas", day * SECONDS_PER_DAY, value, cutoff)
        for site, values in enumerate(value_lists)
        for day, value in enumerate(values)
    ]
    schema = "site_id bigint, channel string, ts bigint, value double, cutoff_invalid_value double"
    return rows, TimeSeries(create_small_df(spark, rows, schema), CHANNEL_KEYS)


@pytest.mark.parametrize(
    ("job", "walk"),
    [
        (peel_reading_spikes, peeled),
        (thin_series_bounded, thinned),
        (usage_level_shifts, segmented),
    ],
)
def test_job_matches_sequential_reference(spark, any_fleet, job, walk):
    history = run_sql(
        f"SELECT site_id, channel, ts, value, cutoff_invalid_value FROM ({get_definition_sql('clean_history')})",
        any_fleet,
    )
    expected = apply_per_history(collect_sorted(history), walk)
    assert expected
    assert collect_sorted(job(spark, any_fleet)) == expected


def test_detects_spikes_across_chunk_boundaries(spark):
    rng = Random(4)
    descending_spikes = [1, 2, 3, 4, *range(900, 100, -100), 5, 6, 7]
    rows, history = make_daily_histories(
        spark,
        10.0,
        descending_spikes,
        rng.choices((0, 5, 6, 50, 90), k=60),
        [7],
        [7, 99, 1],
    )
    expected = apply_per_history(rows, peeled)
    assert max(row[-1] for row in expected) == 8
    assert collect_sorted(detect_spikes(history, chunk_rows=7)) == expected


def test_long_spike_run_across_chunk_boundary_materializes_once(spark, monkeypatch):
    values = [*range(2500), *range(900_000, 800_000, -100), *range(2500, 5000)]
    _, history = make_daily_histories(spark, 10.0, values)
    labels, materialize = [], peeling.materialize
    monkeypatch.setattr(
        peeling,
        "materialize",
        lambda rows, label: labels.append(label) or materialize(rows, label),
    )
    spikes = collect_sorted(
        detect_spikes(history, chunk_rows=3000).select("ts", "kind", "round_no")
    )
    assert spikes == [
        ((2499 + round_no) * SECONDS_PER_DAY, "spike", round_no)
        for round_no in range(1, 1001)
    ]
    assert labels.count("peeled") == 1


@pytest.mark.parametrize("cutoff", [1000.0, 0.0, -1.0])
def test_chunked_downsampling_matches_sequential_reference(spark, cutoff):
    rng = Random(5)
    random_walks = [
        list(accumulate(rng.choices(steps, k=200)))
        for steps in ((0, 0.125), (-0.5, 0.5), (-3, 0, 0.25, 1))
    ]
    rows, history = make_daily_histories(
        spark, cutoff, *random_walks, [0, *[1, -1] * 50], [4] * 60, [7]
    )
    assert collect_sorted(
        downsample_history(history, chunk_rows=14)
    ) == apply_per_history(rows, thinned)


def test_segmentation_breaks_ties_by_earliest_split(spark):
    usages = ([1] * 14 + [2] + [3] * 14, [0.1] * 60, [1] * 20 + [9] * 20 + [20] * 20)
    rows, history = make_daily_histories(
        spark,
        1000.0,
        *(
            [round(total, 3) for total in accumulate(days, initial=0)]
            for days in usages
        ),
    )
    actual = collect_sorted(find_steady_periods(daily_usage(history)))
    assert [row[4] for row in actual] == [14, 15, 60, 20, 20, 20]
    assert actual == apply_per_history(rows, segmented)
