"""Day-ahead forecasts of a household's hourly load, based on its own load profile.

The model holds an expected load for each hour of a workday and of a weekend day. Each is the
squared weighted mean of the square roots of past loads at that hour, which stops an outlier such
as a laundry day from inflating the forecast. Recent days and days of the same type get more weight.
"""

from pyspark.sql import DataFrame

from meterspark.functions.times import SECONDS_PER_DAY, hour_of_day, weekday
from meterspark.operators.relational import derive, lookup_join, aggregate_by

HALF_LIFE_DAYS = 28
SAME_DAY_TYPE_WEIGHT = 3
MIN_HISTORY_HOURS = 168

_HOUR_OF_DAY_SQL = hour_of_day("hour_ts")
_IS_WEEKEND_SQL = f"{weekday('hour_ts')} >= 5"


def hold_out_last_day(loads: DataFrame) -> DataFrame:
    """Add ``age``, in days before the site's latest load, and flag loads under a day old as ``held_out``."""
    latest_per_site = aggregate_by(loads, ["site_id"], latest_ts="max(hour_ts)")
    with_age = derive(
        lookup_join(loads, latest_per_site, ["site_id"]),
        age=f"(latest_ts - hour_ts) / {SECONDS_PER_DAY}",
    )
    return derive(with_age, held_out="age < 1").drop("latest_ts")


def fit_load_profiles(loads: DataFrame) -> DataFrame:
    """Fit hourly ``workday`` and ``weekend`` profiles and the ``mean_load`` for each site with at least a week of loads."""

    def expected_load_expr(is_same_day_type: str) -> str:
        weight = f"recency * if({is_same_day_type}, {SAME_DAY_TYPE_WEIGHT}, 1)"
        return f"pow(sum({weight} * sqrt(load)) / sum({weight}), 2)"

    hourly_stats = aggregate_by(
        derive(
            loads,
            hour=_HOUR_OF_DAY_SQL,
            is_weekend=_IS_WEEKEND_SQL,
            recency=f"greatest(pow(0.5, age / {HALF_LIFE_DAYS}), 1e-12)",
        ),
        ["site_id", "hour"],
        loads="count(*)",
        load_total="sum(load)",
        workday=expected_load_expr("NOT is_weekend"),
        weekend=expected_load_expr("is_weekend"),
    )
    profiles = aggregate_by(
        hourly_stats,
        ["site_id"],
        load_count="sum(loads)",
        mean_load="sum(load_total) / sum(loads)",
        **{
            day_type: f"map_from_entries(collect_list(struct(hour, {day_type})))"
            for day_type in ("workday", "weekend")
        },
    )
    return profiles.filter(f"load_count >= {MIN_HISTORY_HOURS}")


def predict_load(hours: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the ``predicted`` load to rows with ``site_id`` and ``hour_ts``, dropping sites without a profile."""
    prediction_expr = f"coalesce(if({_IS_WEEKEND_SQL}, weekend, workday)[{_HOUR_OF_DAY_SQL}], mean_load)"
    return lookup_join(hours, profiles, ["site_id"]).selectExpr(
        *hours.columns, f"{prediction_expr} AS predicted"
    )


def forecast_errors(
    predictions: DataFrame, history: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the total absolute error of the forecasts and of a naive baseline that repeats the previous day's load."""
    previous_day = history.selectExpr(
        "site_id", f"hour_ts + {SECONDS_PER_DAY} AS hour_ts", "load AS day_before"
    )
    with_baseline = predictions.join(previous_day, ["site_id", "hour_ts"], "left").join(
        profiles, "site_id"
    )
    return aggregate_by(
        with_baseline,
        [],
        hour_count="count(*)",
        model_error="sum(abs(predicted - actual))",
        yardstick_error="sum(abs(coalesce(day_before, mean_load) - actual))",
    )
