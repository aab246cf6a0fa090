"""Backfill gaps in the hourly statistics from provider readings, preserving the sums before and after each gap."""

from pyspark.sql import DataFrame

from meterspark.functions.numbers import net_total, difference, whole_part
from meterspark.functions.times import HOUR, MAX_VALID_TS, epoch_day
from meterspark.operators.relational import derive, aggregate_by
from meterspark.operators.series import TimeSeries
from meterspark.operators.upsert import ROW_KEYS
from meterspark.schemas import CHANNEL_KEYS, SENSOR_KEYS

GAP_KEYS = (*CHANNEL_KEYS, "from_ts")


def _readings_in_gaps(history: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the readings at or after a gap's first missing hour whose hour starts before the gap ends.

    The range join is binned by day: gaps are exploded to one row per day, so a reading is only compared with that day's gaps.
    """
    first_day, last_day = (
        epoch_day(f"least(greatest({ts}, 0), {MAX_VALID_TS})")
        for ts in ("from_ts", f"to_ts + {HOUR}")
    )
    gap_days = gaps.selectExpr(
        "*", f"explode(sequence({first_day}, {last_day})) AS day"
    )
    binned_readings = derive(
        history,
        day=epoch_day("ts"),
        start_ts=f"double((ceil(ts / {HOUR}) - 1) * {HOUR})",
    )
    return binned_readings.join(gap_days, [*CHANNEL_KEYS, "day"]).filter(
        f"ts >= from_ts + {HOUR} AND start_ts < to_ts"
    )


def _with_usage(rows: DataFrame) -> DataFrame:
    with_change = derive(rows, change=difference("value", "previous_value"))
    reset_adjusted = derive(
        with_change, change="if(change < 0 AND value < cutoff_new_meter, value, change)"
    )
    is_invalid = "change IS NULL OR change < 0 OR change > cutoff_invalid_value"
    return derive(reset_adjusted, used=f"if({is_invalid}, 0, {whole_part('change')})")


def fill_gaps(history: TimeSeries, gaps: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return a new hourly row, with its gap's key, for each hour in a gap that has a reading but no existing row.

    A gap's first reading is only a baseline. Subsequent usage, corrected as in an import, is added to the
    gap's opening sum and capped at its closing sum. Gaps over which the sum decreases are not filled.
    """
    readings = history.rows.select(
        *CHANNEL_KEYS, "ts", "value", "cutoff_new_meter", "cutoff_invalid_value"
    )
    gap_readings = _readings_in_gaps(
        readings, gaps.filter("closing_sum >= opening_sum")
    )
    cumulative_usage = TimeSeries(gap_readings, GAP_KEYS, "ts", history.crowded).scan(
        ["value"], _with_usage, thousandths="used"
    )
    gap_hours = aggregate_by(
        cumulative_usage.filter("previous_ts IS NOT NULL"),
        [*SENSOR_KEYS, "channel", "from_ts", "opening_sum", "closing_sum", "start_ts"],
        state="max_by(value, ts)",
        used="max_by(thousandths, ts) / 1e3",
    )
    clamped_sum = f"least(greatest({net_total(['opening_sum', 'used'], [])}, opening_sum), closing_sum)"
    return gap_hours.join(hourly, list(ROW_KEYS), "left_anti").selectExpr(
        *GAP_KEYS,
        "metadata_id",
        "start_ts",
        "start_ts AS created_ts",
        "state",
        f"{clamped_sum} AS sum",
    )


def open_gaps(gaps: DataFrame, filled: DataFrame) -> DataFrame:
    """Return the gaps that still have ``open_hours`` after filling, with the reason in ``issue``."""
    with_fill_counts = gaps.join(
        aggregate_by(filled, GAP_KEYS, filled_hours="count(*)"), list(GAP_KEYS), "left"
    ).fillna(0, ["filled_hours"])
    return derive(
        with_fill_counts.select(
            *GAP_KEYS, "to_ts", "filled_hours", "opening_sum", "closing_sum"
        ),
        open_hours=f"ceil(to_ts / {HOUR}) - floor(from_ts / {HOUR}) - 1 - filled_hours",
        issue="""CASE
            WHEN closing_sum < opening_sum THEN 'falling_sum'
            WHEN filled_hours = 0 THEN 'no_readings'
            ELSE 'partly_filled'
        END""",
    ).filter("open_hours > 0")
