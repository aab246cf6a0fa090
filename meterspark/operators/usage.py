"""Compute hourly and daily usage from the recorded cumulative sums."""

from pyspark.sql import DataFrame

from meterspark.functions.numbers import difference, total
from meterspark.functions.times import (
    HOUR,
    date_of,
    epoch_day,
    hour_of_day,
    is_on_the_hour,
)
from meterspark.functions.units import to_billing_unit, is_energy_unit
from meterspark.operators.crowding import detect_skewed_sites, salted_join
from meterspark.operators.relational import derive, lookup_join, aggregate_by
from meterspark.operators.settings import key_by_sensor, with_catalogue
from meterspark.schemas import SENSOR_KEYS
from meterspark.workspace import materialize

FROM_GRID = "startswith(channel, 'elec_feed_in')"
TO_GRID = "startswith(channel, 'elec_feed_out')"


def _bucket_by_day(hourly: DataFrame) -> DataFrame:
    """Bucket non-null sums by ``_day``, duplicating each day's last hour into the next day's bucket."""
    days_expr = (
        f"sequence({epoch_day('start_ts')}, {epoch_day(f'(start_ts + {HOUR})')})"
    )
    return hourly.filter("sum IS NOT NULL").selectExpr(
        *SENSOR_KEYS, "start_ts", "sum", f"explode({days_expr}) AS _day"
    )


def _subtract_previous_hour(bucketed: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Compute ``usage`` as the difference from the previous hour's sum within each day bucket.

    An hour duplicated into the next bucket has no predecessor there, so it produces no duplicate output.
    Ordering by offset within the hour keeps rows one hour apart adjacent, even if unaligned rows fall between them.
    """
    window = f"(PARTITION BY {', '.join(keys)}, _day ORDER BY pmod(start_ts, {HOUR}), start_ts)"
    previous_sum = f"if(lag(start_ts) OVER {window} = start_ts - {HOUR}, lag(sum) OVER {window}, NULL)"
    with_previous = derive(bucketed, _sum_before=previous_sum).filter(
        "_sum_before IS NOT NULL"
    )
    return derive(with_previous, usage=difference("sum", "_sum_before")).drop(
        "_day", "_sum_before"
    )


def hourly_usage(hourly: DataFrame) -> DataFrame:
    """Return each sensor's ``usage``: its sum minus the sum exactly one hour earlier, where both exist."""
    return _subtract_previous_hour(_bucket_by_day(hourly), SENSOR_KEYS)


def channel_usage(hourly: DataFrame, settings: DataFrame) -> DataFrame:
    """Return hourly usage for each settings row's sensor, including the settings columns."""
    skewed_sites = detect_skewed_sites(hourly)
    row_count = hourly.count()
    bucketed = salted_join(
        _bucket_by_day(hourly),
        settings,
        SENSOR_KEYS,
        skewed_sites,
        spread_by="_day",
        keep_salt=True,
        row_count=row_count,
    )
    return _subtract_previous_hour(bucketed, (*SENSOR_KEYS, "_salt", "channel")).drop(
        "_salt"
    )


def counted_usage(hourly: DataFrame, settings: DataFrame) -> DataFrame:
    """Return :func:`channel_usage`, excluding negative values and values above the channel's cutoff."""
    return channel_usage(hourly, settings).filter(
        "usage >= 0 AND usage <= cutoff_invalid_value"
    )


def whole_hour_usage(hourly: DataFrame, settings: DataFrame) -> DataFrame:
    """Return :func:`counted_usage` for rows aligned to a UTC hour, with the start time as ``hour_ts``."""
    return derive(
        counted_usage(hourly.filter(is_on_the_hour("start_ts")), settings),
        hour_ts="try_cast(start_ts AS BIGINT)",
    )


def energy_settings(
    sensors: DataFrame, catalogue: DataFrame, channel_filter: str
) -> DataFrame:
    """Return the settings rows that match ``channel_filter`` and whose sensor has an energy ``unit``."""
    settings = with_catalogue(
        key_by_sensor(sensors).filter(channel_filter), catalogue
    ).filter(is_energy_unit("unit"))
    return materialize(
        settings.select(*SENSOR_KEYS, "channel", "cutoff_invalid_value", "unit"),
        "energy-settings",
    )


def with_kwh(usage: DataFrame) -> DataFrame:
    """Add a ``kwh`` column with the usage converted to kWh."""
    return derive(usage, kwh=to_billing_unit("usage", "unit"))


def site_loads(
    hourly: DataFrame, sensors: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return each site's grid ``load`` in kWh, for hours in which all its grid import channels have valid usage."""
    settings = energy_settings(sensors, catalogue, FROM_GRID)
    hourly_loads = aggregate_by(
        with_kwh(whole_hour_usage(hourly, settings)),
        ["site_id", "hour_ts"],
        load=total("kwh", 6),
        channels="count(*)",
    )
    expected_counts = aggregate_by(settings, ["site_id"], channels="count(*)")
    return lookup_join(
        hourly_loads, expected_counts, ["site_id", "channels"], "left_semi"
    ).drop("channels")


def complete_days(
    usage: DataFrame, keys: tuple[str, ...], value_column: str = "usage", scale: int = 3
) -> DataFrame:
    """Return ``usage_date``, ``day_total`` and a ``by_hour`` array per key, for UTC days with all 24 hours."""
    daily = aggregate_by(
        derive(usage, usage_date=date_of("hour_ts")),
        [*keys, "usage_date"],
        hour_count="count(*)",
        day_total=total(value_column, scale),
        by_hour=f"sort_array(collect_list(struct({hour_of_day('hour_ts')}, {value_column}))).{value_column}",
    )
    return daily.filter("hour_count = 24").drop("hour_count")
