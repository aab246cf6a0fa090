"""Hourly usage profiles for disaggregating histories that have only daily readings.

A profile gives each hour's share of the daily total on a workday, a Saturday and a Sunday; the two
weekend days are separate because their tariffs differ. Each channel with recorded days has its own
profile, and other households fall back to the fleet-wide profile for that channel.
"""

from pyspark.sql import DataFrame

from meterspark.functions.numbers import difference, round_to_places
from meterspark.functions.times import SECONDS_PER_DAY, HOUR, date_of, utc_midnight
from meterspark.operators.relational import derive, lookup_join, aggregate_by
from meterspark.operators.series import TimeSeries
from meterspark.schemas import CHANNEL_KEYS

MIN_DAYS_FOR_HOLDOUT = 5

# Rarely observed day types are shrunk towards the mean of all days. This is the weight of that prior, in days.
PRIOR_DAYS = 0.25

_DAY_TYPES = range(3)
_DAY_TYPE_SQL = "greatest(weekday(usage_date) - 4, 0)"


def hold_out_latest(days: DataFrame) -> DataFrame:
    """Flag each channel's latest complete day as ``held_out``, if it has at least ``MIN_DAYS_FOR_HOLDOUT`` days."""
    channel_window = "(PARTITION BY site_id, channel)"
    has_enough_days = f"count(*) OVER {channel_window} >= {MIN_DAYS_FOR_HOLDOUT}"
    return derive(
        days,
        held_out=f"{has_enough_days} AND usage_date = max(usage_date) OVER {channel_window}",
    )


def fit_profiles(days: DataFrame, keys: tuple[str, ...] = CHANNEL_KEYS) -> DataFrame:
    """Fit ``shares[hour][day type]`` per key from complete days with a positive total. Shares sum to 1 per day type."""
    hourly_usage = days.selectExpr(
        *keys,
        f"{_DAY_TYPE_SQL} AS kind",
        "day_total",
        "posexplode(by_hour) AS (hour, used)",
    )
    share_exprs = ", ".join(
        f"(sum(if(kind = {day_type}, share, 0)) + {PRIOR_DAYS}D * avg(share)) / (count_if(kind = {day_type}) + {PRIOR_DAYS}D)"
        for day_type in _DAY_TYPES
    )
    hourly_shares = aggregate_by(
        derive(hourly_usage, share="used / day_total"),
        [*keys, "hour"],
        by_kind=f"array({share_exprs})",
    )
    return aggregate_by(
        hourly_shares,
        keys,
        shares="sort_array(collect_list(struct(hour, by_kind))).by_kind",
    )


def disaggregate_daily_totals(
    days: DataFrame, site_profiles: DataFrame, fleet_profiles: DataFrame
) -> DataFrame:
    """Add ``spread``, each ``day_total`` split over 24 hours by the site profile, else the fleet profile, else evenly."""
    fleet_shares = fleet_profiles.selectExpr("channel", "shares AS fleet_shares")
    with_profiles = lookup_join(
        lookup_join(days, site_profiles, CHANNEL_KEYS, "left"),
        fleet_shares,
        ["channel"],
        "left",
    )
    hourly_usage_expr = f"transform(coalesce(shares, fleet_shares), by_kind -> by_kind[{_DAY_TYPE_SQL}] * day_total)"
    disaggregated = derive(
        with_profiles,
        spread=f"coalesce({hourly_usage_expr}, array_repeat(day_total / 24, 24))",
    )
    return disaggregated.drop("shares", "fleet_shares")


def compare_hourly_usage(disaggregated_days: DataFrame) -> DataFrame:
    """Explode disaggregated complete days into one row per hour, with ``actual`` and ``predicted`` usage."""
    return disaggregated_days.selectExpr(
        "*", "posexplode(by_hour) AS (hour, actual)"
    ).selectExpr(
        *CHANNEL_KEYS,
        f"{utc_midnight('usage_date')} + hour * {HOUR} AS hour_ts",
        "actual",
        "spread[hour] AS predicted",
    )


def find_daily_resolution_days(history: TimeSeries) -> DataFrame:
    """Return UTC days with readings only at their two midnights, with the ``opening`` reading and a valid ``day_total``."""
    return (
        history.with_previous("value")
        .filter(f"ts % {SECONDS_PER_DAY} = 0 AND ts - previous_ts = {SECONDS_PER_DAY}")
        .selectExpr("*", f"{difference('value', 'previous_value')} AS day_total")
        .filter("day_total >= 0 AND day_total <= cutoff_invalid_value")
        .selectExpr(
            *CHANNEL_KEYS,
            f"{date_of('previous_ts')} AS usage_date",
            "previous_value AS opening",
            "day_total",
        )
    )


def estimate_hourly_readings(disaggregated_days: DataFrame) -> DataFrame:
    """Estimate the meter readings at 01:00 through 23:00 of each disaggregated daily-resolution day."""
    days = derive(disaggregated_days, _used_0="0D")
    cumulative_cols = [f"_used_{hour}" for hour in range(1, 24)]
    for hour, col_name in enumerate(cumulative_cols):
        days = days.selectExpr("*", f"_used_{hour} + spread[{hour}] AS {col_name}")
    hours = days.selectExpr(
        "*", f"posexplode(array({', '.join(cumulative_cols)})) AS (hour, used_so_far)"
    )
    return derive(hours, value="opening + used_so_far").selectExpr(
        *CHANNEL_KEYS,
        f"{utc_midnight('usage_date')} + (hour + 1) * {HOUR} AS hour_ts",
        f"{round_to_places('value')} AS value",
    )
