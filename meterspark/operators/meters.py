"""Derive meter periods, tariff checks and resampled readings from a channel's cleaned history."""

from pyspark.sql import DataFrame

from meterspark.functions.numbers import difference, total
from meterspark.functions.times import (
    SECONDS_PER_DAY,
    HOUR,
    PeakHours,
    utc_midnight,
    month_of,
    is_on_the_hour,
    utc_to_local,
)
from meterspark.operators.relational import derive, aggregate_by
from meterspark.operators.series import TimeSeries
from meterspark.schemas import CHANNEL_KEYS

TARIFF_CHANNELS = ("elec_feed_in_tariff_1", "elec_feed_in_tariff_2")


def _with_change(rows: DataFrame) -> DataFrame:
    return derive(rows, change=difference("value", "previous_value"))


def split_into_meters(history: TimeSeries) -> DataFrame:
    """Return one row per period between meter replacements or resets, with its corrected usage."""
    is_reset = "(change < 0 AND value < cutoff_new_meter)"
    with_meter_no = history.scan(
        ["value"], _with_change, meter_no=f"if(previous_ts IS NULL OR {is_reset}, 1, 0)"
    )
    return aggregate_by(
        derive(with_meter_no, used=f"if({is_reset}, value, change)"),
        [*CHANNEL_KEYS, "meter_no"],
        first_ts="min(ts)",
        last_ts="max(ts)",
        start_value="min_by(value, ts)",
        end_value="max_by(value, ts)",
        row_count="count(*)",
        usage=total("if(used >= 0 AND used <= cutoff_invalid_value, used, 0)"),
    )


def compare_tariff_registers(
    history: TimeSeries, peak_hours: PeakHours = PeakHours()
) -> DataFrame:
    """Return, per site, the share of each tariff register's increments that start in local peak hours.

    The registers are flagged as ``swapped`` if the off-peak register has the greater share. The history
    must have been built from settings with a ``time_zone``.
    """
    increments = _with_change(history.with_previous("value")).filter(
        f"ts - previous_ts <= {HOUR} AND previous_value > 0 AND change > 0 AND change <= cutoff_invalid_value"
    )
    with_local_time = derive(increments, clock=utc_to_local("previous_ts", "time_zone"))
    share_exprs = {
        f"peak_share_{tariff}": f"avg(int({peak_hours.contains('clock')})) FILTER (WHERE channel = '{channel}')"
        for tariff, channel in enumerate(TARIFF_CHANNELS, start=1)
    }
    peak_shares = derive(
        aggregate_by(with_local_time, ["site_id"], **share_exprs),
        swapped="peak_share_2 > peak_share_1",
    )
    return peak_shares.filter("swapped IS NOT NULL")


def readings_at_month_start(history: TimeSeries) -> DataFrame:
    """Return the latest reading at or before each UTC month start within a channel's history.

    Readings are pre-aggregated to the latest one per month, so the window processes only one row per month.
    """
    monthly_latest = aggregate_by(
        derive(history.rows, due=f"add_months({month_of('(ts - 1)')}, 1)"),
        [*CHANNEL_KEYS, "due"],
        reading_ts="max(ts)",
        value="max_by(value, ts)",
    )
    month_number = "year(due) * 12 + month(due)"
    months_until_next = f"lead({month_number}) OVER (PARTITION BY site_id, channel ORDER BY due) - ({month_number})"
    # A channel's final reading is not forward-filled; it only counts if it falls exactly on a month start.
    spans = derive(
        monthly_latest,
        months=f"coalesce({months_until_next}, int(reading_ts = {utc_midnight('due')}))",
    ).filter("months > 0")
    forward_filled = spans.selectExpr(
        "*", "explode(sequence(0, months - 1)) AS later"
    ).selectExpr(
        *CHANNEL_KEYS, "add_months(due, later) AS month_start", "reading_ts", "value"
    )
    return derive(
        forward_filled, age_seconds=f"{utc_midnight('month_start')} - reading_ts"
    )


def interpolate_hours(
    history: TimeSeries, max_gap_seconds: int = 2 * SECONDS_PER_DAY
) -> DataFrame:
    """Resample to whole UTC hours, linearly interpolating hours without a reading and flagging them as ``estimated``.

    Values are not interpolated across a gap longer than ``max_gap_seconds``, a decrease or a spike.
    """
    can_interpolate = f"ts - previous_ts <= {max_gap_seconds} AND change >= 0 AND change <= cutoff_invalid_value"
    spans = derive(
        _with_change(history.with_previous("value")),
        first_hour=f"""CASE
            WHEN {can_interpolate} THEN previous_ts div {HOUR} + 1
            WHEN {is_on_the_hour("ts")} THEN ts div {HOUR}
        END""",
        last_hour=f"ts div {HOUR}",
    )
    hours = spans.filter("first_hour <= last_hour").selectExpr(
        "*",
        f"explode(sequence(first_hour * {HOUR}, last_hour * {HOUR}, {HOUR})) AS hour_ts",
    )
    interpolated_value = "previous_value + (value - previous_value) * (hour_ts - previous_ts) / (ts - previous_ts)"
    return hours.selectExpr(
        *CHANNEL_KEYS,
        "hour_ts",
        f"if(hour_ts = ts, value, {interpolated_value}) AS value",
        "hour_ts != ts AS estimated",
    )
