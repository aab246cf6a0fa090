"""Detect flatlined meters, water leaks and usage outliers in the hourly statistics."""

from pyspark.sql import DataFrame

from meterspark.functions.numbers import total
from meterspark.functions.times import SECONDS_PER_DAY, HOUR, hour_of_day
from meterspark.operators.crowding import detect_skewed_sites
from meterspark.operators.medians import with_median
from meterspark.operators.relational import derive, lookup_join, aggregate_by, union
from meterspark.operators.series import TimeSeries
from meterspark.operators.settings import key_by_sensor
from meterspark.operators.usage import hourly_usage, whole_hour_usage
from meterspark.schemas import SENSOR_KEYS
from meterspark.workspace import materialize

# Scale factor and outlier threshold of the modified z-score (Iglewicz and Hoaglin).
MODIFIED_Z_FACTOR = 0.6745
MODIFIED_Z_THRESHOLD = 3.5


def find_flatlines(
    hourly: DataFrame, min_seconds: int = 2 * SECONDS_PER_DAY
) -> DataFrame:
    """Return uninterrupted runs of a constant non-zero state that last at least ``min_seconds``."""
    states = hourly.filter("state IS NOT NULL").select(
        *SENSOR_KEYS, "start_ts", "state"
    )
    continues_run = f"state = previous_state AND start_ts - previous_start_ts <= {HOUR}"
    with_run_no = TimeSeries(
        states, SENSOR_KEYS, "start_ts", detect_skewed_sites(hourly)
    ).scan(["state"], run_no=f"if({continues_run}, 0, 1)")
    # Aggregate only the rows that continue a run; previous_start_ts still gives the run's start.
    runs = aggregate_by(
        with_run_no.filter(f"{continues_run} AND state != 0"),
        [*SENSOR_KEYS, "run_no"],
        from_ts="min(previous_start_ts)",
        to_ts="max(start_ts)",
        state="max(state)",
        row_count="count(*) + 1",
    ).filter(f"to_ts - from_ts >= {min_seconds}")
    last_timestamps = aggregate_by(states, SENSOR_KEYS, last_ts="max(start_ts)")
    return derive(
        lookup_join(runs, last_timestamps, SENSOR_KEYS), ongoing="to_ts = last_ts"
    ).drop("run_no", "last_ts")


def find_leaks(hourly: DataFrame, sensors: DataFrame, min_hours: int = 24) -> DataFrame:
    """Return runs of at least ``min_hours`` consecutive hours with positive water usage."""
    water_usage = whole_hour_usage(
        hourly, key_by_sensor(sensors).filter("channel = 'water'")
    ).filter("usage > 0")
    series = TimeSeries(
        water_usage.select("site_id", "hour_ts", "usage"),
        ("site_id",),
        "hour_ts",
        detect_skewed_sites(hourly),
    )
    with_run_no = series.scan(run_no=f"if(hour_ts - previous_hour_ts = {HOUR}, 0, 1)")
    runs = aggregate_by(
        with_run_no,
        ["site_id", "run_no"],
        from_ts="min(hour_ts)",
        to_ts="max(hour_ts)",
        hour_count="count(*)",
        total_usage=total("usage"),
        least_usage="min(usage)",
    )
    return runs.filter(f"hour_count >= {min_hours}").drop("run_no")


def _find_usage_outliers(
    usage: DataFrame, skew_condition: str | None, min_samples: int
) -> DataFrame:
    group_keys = [*SENSOR_KEYS, "hour"]
    if skew_condition:
        with_counts = lookup_join(
            usage, aggregate_by(usage, group_keys, usages="count(*)"), group_keys
        )
    else:
        with_counts = derive(
            usage, usages=f"count(*) OVER (PARTITION BY {', '.join(group_keys)})"
        )
    with_typical = with_median(
        with_counts.filter(f"usages >= {min_samples}"),
        group_keys,
        "typical",
        "level",
        skew_condition,
    )
    if skew_condition:
        with_typical = materialize(with_typical, "centred-usage")
    return (
        with_median(
            with_typical, group_keys, "spread", "abs(level - typical)", skew_condition
        )
        .filter(
            f"spread > 0 AND {MODIFIED_Z_FACTOR}e4 * abs(level - typical) > {MODIFIED_Z_THRESHOLD}e4 * spread"
        )
        .selectExpr(
            *SENSOR_KEYS,
            "start_ts",
            "usage",
            "typical / 1000 AS typical",
            "spread / 1000 AS spread",
            f"{MODIFIED_Z_FACTOR}D * (level - typical) / spread AS score",
        )
    )


def find_outlier_hours(hourly: DataFrame, min_samples: int = 7) -> DataFrame:
    """Return usage outliers per sensor and UTC hour of day, scored by median absolute deviation."""
    # Scale to thousandths so that medians and deviations are exact in floating point.
    usage = hourly_usage(hourly).selectExpr(
        *SENSOR_KEYS,
        "start_ts",
        "usage",
        f"{hour_of_day('start_ts')} AS hour",
        "rint(usage * 1000) AS level",
    )
    skew_condition = detect_skewed_sites(hourly)
    if not skew_condition:
        return _find_usage_outliers(usage, None, min_samples)
    unskewed_outliers = _find_usage_outliers(
        usage.filter(f"NOT ({skew_condition})"), None, min_samples
    )
    return union(
        [
            unskewed_outliers,
            _find_usage_outliers(
                materialize(usage.filter(skew_condition), "crowded-usage"),
                skew_condition,
                min_samples,
            ),
        ]
    )
