"""Data quality checks on raw staged series, in the provider's unit and before any settings apply."""

from pyspark.sql import DataFrame

from meterspark.functions.numbers import difference
from meterspark.operators.crowding import detect_skewed_sites, salted_join
from meterspark.operators.relational import derive, prefilter_by_keys, aggregate_by
from meterspark.operators.series import TimeSeries
from meterspark.operators.staging import (
    dedupe_readings,
    repartition_by_time_bucket,
    filter_plausible_readings,
    staged_series,
)
from meterspark.schemas import SERIES_KEYS
from meterspark.workspace import materialize

LOAD_KEYS = (*SERIES_KEYS, "load_id")
SERIES_TIME_KEYS = (*SERIES_KEYS, "ts")


def _with_time_steps(series: TimeSeries) -> DataFrame:
    return derive(series.with_previous("value"), step="ts - previous_ts")


def _summarize_time_steps(steps: DataFrame) -> DataFrame:
    """Return each series' timestamp count, time range and most frequent time step (the smallest on a tie)."""
    step_counts = aggregate_by(
        steps,
        [*SERIES_KEYS, "step"],
        times="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    return aggregate_by(
        step_counts,
        SERIES_KEYS,
        time_count="sum(times)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        usual_step="min_by(step, struct(-times, step)) FILTER (WHERE step IS NOT NULL)",
    )


def profile_series(readings: DataFrame) -> DataFrame:
    """Return each series' line and load counts, plus the time range and most frequent step of its valid readings."""
    distinct_lines = readings.selectExpr(
        *LOAD_KEYS, "reading_id", "ts IS NULL OR value IS NULL AS lacking"
    ).distinct()
    load_counts = aggregate_by(
        distinct_lines, LOAD_KEYS, lines="count(*)", incomplete="count_if(lacking)"
    )
    series_counts = aggregate_by(
        load_counts,
        SERIES_KEYS,
        line_count="sum(lines)",
        incomplete="sum(incomplete)",
        load_count="count(*)",
    )
    return series_counts.join(
        _summarize_time_steps(_with_time_steps(staged_series(readings))),
        list(SERIES_KEYS),
        "left",
    ).fillna(0, ["time_count"])


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find consecutive readings more than 1.5 times ``usual_step`` apart and count the ``missing`` readings."""
    series = staged_series(readings)
    usual_steps = materialize(
        _summarize_time_steps(_with_time_steps(series)).select(
            *SERIES_KEYS, "usual_step"
        ),
        "usual-steps",
    )
    return (
        _with_time_steps(series.join(series.per_block(usual_steps)))
        .filter("2 * step > 3 * usual_step")
        .selectExpr(
            *SERIES_KEYS,
            "previous_ts AS from_ts",
            "ts AS to_ts",
            "usual_step",
            "(2 * step + usual_step) div (2 * usual_step) - 1 AS missing",
            f"{difference('value', 'previous_value')} AS value_change",
        )
    )


def find_conflicts(readings: DataFrame) -> DataFrame:
    """Find timestamps in a series that were staged with conflicting values.

    A window over partitions of bounded size detects the conflicts, so the exact distinct count
    only runs on the few affected rows.
    """
    bucketed = repartition_by_time_bucket(
        filter_plausible_readings(readings), readings.count()
    )
    timestamp_keys = (*SERIES_KEYS, "stretch", "ts")
    over_timestamp = f"OVER (PARTITION BY {', '.join(timestamp_keys)})"
    conflicting_values = aggregate_by(
        derive(
            bucketed,
            disputed=f"min(value) {over_timestamp} < max(value) {over_timestamp}",
        ).filter("disputed"),
        [*timestamp_keys, "value"],
        lines="count(DISTINCT reading_id)",
        first_id="min(reading_id)",
        last_id="max(reading_id)",
    )
    return aggregate_by(
        conflicting_values,
        timestamp_keys,
        reading_count="sum(lines)",
        value_count="count(*)",
        first_loaded="min_by(value, first_id)",
        last_loaded="max_by(value, last_id)",
        spread=difference("max(value)", "min(value)"),
    ).drop("stretch")


def _count_overlapping_times(
    plausible_readings: DataFrame, transitions: DataFrame, row_count: int
) -> DataFrame:
    """Count the timestamps each load shares with the previous load, skipping loads that do not overlap."""
    overlap_ranges = transitions.filter("first_ts <= previous_last_ts").selectExpr(
        *SERIES_KEYS,
        "explode(array(load_id, previous_load_id)) AS load_id",
        "load_id AS later_load_id",
        "first_ts",
        "least(last_ts, previous_last_ts) AS last_ts",
    )
    candidates = prefilter_by_keys(plausible_readings, overlap_ranges, LOAD_KEYS)
    skew_condition = detect_skewed_sites(plausible_readings)
    joined = salted_join(
        candidates,
        overlap_ranges,
        LOAD_KEYS,
        skew_condition,
        spread_by="reading_id",
        row_count=row_count,
    )
    overlapping = joined.filter("ts >= first_ts AND ts <= last_ts")
    per_timestamp = aggregate_by(
        overlapping,
        [*SERIES_TIME_KEYS, "later_load_id"],
        in_both="min(load_id) < max(load_id)",
    )
    shared_counts = aggregate_by(
        per_timestamp, [*SERIES_KEYS, "later_load_id"], shared_times="count_if(in_both)"
    )
    return shared_counts.withColumnRenamed("later_load_id", "load_id")


def find_load_transitions(readings: DataFrame) -> DataFrame:
    """Return the time gap, value jump and overlap between consecutive loads of a series, ordered by first timestamp."""
    plausible_readings = filter_plausible_readings(readings)
    row_count = readings.count()
    loads = aggregate_by(
        dedupe_readings(
            repartition_by_time_bucket(plausible_readings, row_count),
            [*LOAD_KEYS, "stretch"],
        ),
        LOAD_KEYS,
        first_ts="min(ts)",
        last_ts="max(ts)",
        first_value="min_by(value, ts)",
        last_value="max_by(value, ts)",
    )
    loads = materialize(loads, "loads")
    load_series = TimeSeries(
        loads, SERIES_KEYS, "first_ts", detect_skewed_sites(loads), ties=("load_id",)
    )
    transitions = load_series.with_previous("load_id", "last_ts", "last_value").filter(
        "previous_load_id IS NOT NULL"
    )
    return transitions.join(
        _count_overlapping_times(plausible_readings, transitions, row_count),
        list(LOAD_KEYS),
        "left",
    ).selectExpr(
        *LOAD_KEYS,
        "previous_load_id",
        "first_ts - previous_last_ts AS gap_seconds",
        f"{difference('first_value', 'previous_last_value')} AS value_jump",
        "coalesce(shared_times, 0) AS shared_times",
    )
