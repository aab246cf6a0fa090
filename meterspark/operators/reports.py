"""Usage reports by day, month, tariff, district and dwelling type."""

from pyspark.sql import DataFrame

from meterspark.functions.numbers import (
    net_total,
    difference,
    from_parts,
    rest_part,
    total,
    whole_part,
)
from meterspark.functions.times import (
    HOUR,
    PeakHours,
    date_of,
    is_valid_timestamp,
    month_of,
    utc_to_local,
)
from meterspark.functions.units import to_billing_unit, unit_matches_channel
from meterspark.operators.crowding import detect_skewed_sites
from meterspark.operators.medians import aggregate_with_median
from meterspark.operators.relational import derive, aggregate_by
from meterspark.operators.settings import key_by_sensor, handled_sensors, with_catalogue
from meterspark.operators.sites import with_site_attributes, with_time_zone
from meterspark.operators.usage import (
    FROM_GRID,
    TO_GRID,
    counted_usage,
    energy_settings,
    whole_hour_usage,
    with_kwh,
)
from meterspark.schemas import CHANNEL_KEYS, SENSOR_KEYS
from meterspark.workspace import materialize

BALANCE_ITEMS = {
    "grid_in": "channel IN ('elec_feed_in_tariff_1', 'elec_feed_in_tariff_2')",
    "grid_out": "channel IN ('elec_feed_out_tariff_1', 'elec_feed_out_tariff_2')",
    "solar": "channel = 'elec_solar'",
    "gas": "channel = 'gas'",
    "water": "channel = 'water'",
}


def usage_per_local_day(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the uncorrected change in the cumulative sum per sensor and local calendar day.

    The deltas between consecutive sums add up to the last sum minus the one preceding the first. Rows are
    therefore pre-aggregated into segments by day and UTC offset, and the window runs only over those segments.
    """
    sums = with_time_zone(
        hourly.filter(f"sum IS NOT NULL AND {is_valid_timestamp('start_ts')}"),
        sites,
        detect_skewed_sites(hourly),
    )
    localized = derive(sums, clock=utc_to_local("start_ts", "time_zone"))
    segments = aggregate_by(
        derive(
            localized,
            usage_date=date_of("clock"),
            clock_offset="clock - floor(start_ts)",
        ),
        [*SENSOR_KEYS, "usage_date", "clock_offset"],
        row_count="count(*)",
        last_ts="max(start_ts)",
        first_sum="min_by(sum, start_ts)",
        end_sum="max_by(sum, start_ts)",
    )
    with_opening_sum = derive(
        segments,
        opening="coalesce(lag(end_sum) OVER (PARTITION BY site_id, metadata_id ORDER BY last_ts), first_sum)",
    )
    whole_delta, rest_delta = (
        f"sum({part_fn('end_sum')} - {part_fn('opening')})"
        for part_fn in (whole_part, rest_part)
    )
    return aggregate_by(
        with_opening_sum,
        [*SENSOR_KEYS, "usage_date"],
        row_count="sum(row_count)",
        usage=from_parts(whole_delta, rest_delta),
        end_sum="max_by(end_sum, last_ts)",
    )


def usage_per_month(timeline: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute ``usage`` and ``days_covered`` per handled channel and UTC month from the post-import timeline."""
    sums = timeline.filter(f"new_sum IS NOT NULL AND {is_valid_timestamp('start_ts')}")
    monthly_sums = aggregate_by(
        derive(sums, month_start=month_of("start_ts")),
        [*SENSOR_KEYS, "month_start"],
        end_sum="max_by(new_sum, start_ts)",
        days_covered=f"bigint(bit_count(bit_or(shiftleft(1L, day({date_of('start_ts')})))))",
    )
    with_opening_sum = derive(
        monthly_sums,
        opening="lag(end_sum, 1, 0) OVER (PARTITION BY site_id, metadata_id ORDER BY month_start)",
    )
    return with_opening_sum.join(
        handled_sensors(sensors), list(SENSOR_KEYS)
    ).selectExpr(
        *SENSOR_KEYS,
        "channel",
        "month_start",
        f"{difference('end_sum', 'opening')} AS usage",
        "days_covered",
    )


def energy_balance(monthly_usage: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`usage_per_month` per site and month.

    Grid, solar and home use are in kWh; gas and water are in cubic meters.
    """
    is_balance_channel = " OR ".join(BALANCE_ITEMS.values())
    balance_usage = with_catalogue(monthly_usage, catalogue).filter(
        f"({is_balance_channel}) AND {unit_matches_channel('channel', 'unit')}"
    )
    item_totals = aggregate_by(
        derive(balance_usage, amount=to_billing_unit("usage", "unit")),
        ["site_id", "month_start"],
        **{
            item: total(f"if({condition}, amount, 0)", 6)
            for item, condition in BALANCE_ITEMS.items()
        },
    )
    return derive(
        item_totals, home_use=net_total(["grid_in", "solar"], ["grid_out"], 6)
    )


def compare_with_prior_year(monthly_usage: DataFrame) -> DataFrame:
    """Add the prior year's usage for the same month and the year-over-year ``ratio`` to :func:`usage_per_month` rows."""
    prior_year_window = """(
        PARTITION BY site_id, metadata_id ORDER BY year(month_start) * 12 + month(month_start)
        RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING
    )"""
    with_prior_year = derive(
        monthly_usage,
        prior_usage=f"max(usage) OVER {prior_year_window}",
        prior_days_covered=f"max(days_covered) OVER {prior_year_window}",
    )
    return derive(with_prior_year, ratio="try_divide(usage, prior_usage)").drop(
        "metadata_id"
    )


def district_load_curve(
    hourly: DataFrame, sensors: DataFrame, catalogue: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute grid consumption and export in kWh per district and hour, with a 24-hour rolling mean of consumption."""
    settings = energy_settings(sensors, catalogue, f"{FROM_GRID} OR {TO_GRID}")
    site_hours = aggregate_by(
        with_kwh(whole_hour_usage(hourly, settings)),
        ["site_id", "hour_ts"],
        kwh_in=total(f"if({FROM_GRID}, kwh, 0)", 6),
        kwh_out=total(f"if({TO_GRID}, kwh, 0)", 6),
    )
    district_hours = aggregate_by(
        with_site_attributes(site_hours, sites, "district"),
        ["district", "hour_ts"],
        site_count="count(*)",
        kwh_in=total("kwh_in", 6),
        kwh_out=total("kwh_out", 6),
    )
    # Each window partition has one row per hour, regardless of the number of sites in the district.
    trailing_window = f"(PARTITION BY district ORDER BY hour_ts RANGE BETWEEN {23 * HOUR} PRECEDING AND CURRENT ROW)"
    return derive(
        district_hours,
        net_kwh=difference("kwh_in", "kwh_out", 6),
        trailing_kwh_in=f"avg(kwh_in) OVER {trailing_window}",
    )


def consumption_benchmark(
    hourly: DataFrame, sensors: DataFrame, catalogue: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute total and median daily grid consumption by district and dwelling type, by each alone, and overall."""
    usage = with_kwh(
        counted_usage(hourly, energy_settings(sensors, catalogue, FROM_GRID))
    )
    households = aggregate_by(
        usage, ["site_id"], kwh=total("kwh", 6), hours="count(DISTINCT start_ts)"
    )
    households_by_scope = materialize(
        with_site_attributes(households, sites, "district", "dwelling"), "households"
    ).selectExpr(
        """stack(4,
            'both', district, dwelling,
            'district', district, 'all',
            'dwelling', 'all', dwelling,
            'fleet', 'all', 'all'
        ) AS (scope, district, dwelling)""",
        "kwh",
        "24 * kwh / hours AS daily_kwh",
    )
    return aggregate_with_median(
        households_by_scope,
        ["scope", "district", "dwelling"],
        "median_daily_kwh",
        "daily_kwh",
        site_count="count(*)",
        total_kwh=total("kwh", 6),
    )


def top_usage_hours(
    hourly: DataFrame, sensors: DataFrame, catalogue: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` hours by grid consumption per site and UTC month, breaking ties by earliest hour."""
    usage = whole_hour_usage(
        hourly.filter(is_valid_timestamp("start_ts")),
        energy_settings(sensors, catalogue, FROM_GRID),
    )
    site_hours = derive(
        aggregate_by(with_kwh(usage), ["site_id", "hour_ts"], kwh=total("kwh", 6)),
        month_start=month_of("hour_ts"),
    )
    ranked = derive(
        site_hours,
        place="row_number() OVER (PARTITION BY site_id, month_start ORDER BY kwh DESC, hour_ts)",
    )
    return ranked.filter(f"place <= {top_n}").select(
        "site_id", "month_start", "place", "hour_ts", "kwh"
    )


def split_by_tariff(
    hourly: DataFrame,
    sensors: DataFrame,
    sites: DataFrame,
    peak_hours: PeakHours = PeakHours(),
) -> DataFrame:
    """Compute peak and off-peak usage per electricity channel and local month."""
    settings = with_time_zone(
        key_by_sensor(sensors).filter("startswith(channel, 'elec_')"), sites
    )
    usage = counted_usage(
        hourly.filter(is_valid_timestamp("start_ts")),
        materialize(settings, "zoned-settings"),
    )
    localized = derive(usage, clock=utc_to_local("start_ts", "time_zone"))
    monthly_usage = aggregate_by(
        derive(
            localized,
            month_start=month_of("clock"),
            is_peak=peak_hours.contains("clock"),
        ),
        [*CHANNEL_KEYS, "month_start"],
        peak_usage=total("if(is_peak, usage, 0)"),
        offpeak_usage=total("if(is_peak, 0, usage)"),
    )
    return derive(
        monthly_usage, peak_share="try_divide(peak_usage, peak_usage + offpeak_usage)"
    )
