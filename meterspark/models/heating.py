"""Linear regression of daily gas usage on heating degree days."""

from pyspark.sql import DataFrame

from meterspark.functions.times import date_of
from meterspark.operators.crowding import detect_skewed_sites, salted_join
from meterspark.operators.relational import derive, aggregate_by
from meterspark.schemas import SENSOR_KEYS

HEATING_BASE_CELSIUS = 18


def compute_heating_degree_days(hourly: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute heating ``degrees`` per site and UTC day: how far the mean temperature is below ``HEATING_BASE_CELSIUS``."""
    temperature_sensors = catalogue.filter("unit_of_measurement = '°C'").selectExpr(
        "site_id", "id AS metadata_id"
    )
    hourly_means = hourly.filter("mean IS NOT NULL")
    temperatures = salted_join(
        hourly_means,
        temperature_sensors,
        SENSOR_KEYS,
        detect_skewed_sites(hourly_means),
        "left_semi",
    )
    return aggregate_by(
        derive(temperatures, usage_date=date_of("start_ts")),
        ["site_id", "usage_date"],
        degrees=f"greatest({HEATING_BASE_CELSIUS} - avg(mean), 0)",
    )


def fit_heating_regressions(
    gas_days: DataFrame, degree_days: DataFrame, min_days: int = 7
) -> DataFrame:
    """Fit a least-squares regression per site, returning ``base_use``, ``per_degree`` and ``rmse``.

    Sites with fewer than ``min_days`` days or with near-constant heating degrees are dropped.
    """
    site_window = "(PARTITION BY site_id)"
    # The window holds one row per day. Computing residuals row by row keeps the RMSE accurate for a close fit.
    fitted = derive(
        gas_days.join(degree_days, ["site_id", "usage_date"]),
        base_use=f"regr_intercept(day_total, degrees) OVER {site_window}",
        per_degree=f"regr_slope(day_total, degrees) OVER {site_window}",
    )
    regressions = aggregate_by(
        fitted,
        ["site_id"],
        day_count="count(*)",
        base_use="max(base_use)",
        per_degree="max(per_degree)",
        rmse="sqrt(avg(pow(day_total - base_use - per_degree * degrees, 2)))",
        span="max(degrees) - min(degrees)",
    )
    return regressions.filter(f"day_count >= {min_days} AND span > 0.001D").drop("span")
