"""Train models on the hourly statistics, evaluate them on holdout data, and publish them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from meterspark.models import (
    day_profiles,
    heating,
    load_forecast,
    load_shapes,
    sensor_kinds,
    solar_yield,
)
from meterspark.operators.relational import lookup_join, create_small_df
from meterspark.operators.settings import key_by_sensor
from meterspark.operators.staging import DEFAULT_NOW
from meterspark.operators.usage import complete_days, site_loads, whole_hour_usage
from meterspark.plans.history.cleaning import read_history
from meterspark.schemas import CHANNEL_KEYS
from meterspark.sources.tables import read_tables
from meterspark.sources.targets import Draft, Target
from meterspark.workspace import materialize

log = logging.getLogger(__name__)


def _read_site_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_loads(
        *read_tables(spark, data_dir, "hourly_stats", "sensors", "stats_meta")
    )


def _complete_days(hourly: DataFrame, sensors: DataFrame) -> DataFrame:
    return complete_days(whole_hour_usage(hourly, key_by_sensor(sensors)), CHANNEL_KEYS)


def cluster_load_shapes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group daily household load shapes into four clusters and publish the centroids as ``mean_shapes``."""
    shapes = materialize(
        load_shapes.compute_daily_shapes(_read_site_loads(spark, data_dir)),
        "day-shapes",
    )
    clusters = load_shapes.fit_clusters(shapes)
    draft = Target(spark, target).draft()
    draft.write(
        "mean_shapes",
        create_small_df(
            spark, clusters.means.items(), "cluster_id int, shape array<double>"
        ),
    )
    draft.commit()
    return clusters.assign(shapes).drop("shape")


def forecast_next_day_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Forecast each household's last recorded day from prior days; publish the profiles (``routines``) and errors."""
    loads = load_forecast.hold_out_last_day(
        materialize(_read_site_loads(spark, data_dir), "site-loads")
    )
    train_df = loads.filter("NOT held_out")
    draft = Target(spark, target).draft()
    profiles = draft.write("routines", load_forecast.fit_load_profiles(train_df))
    test_df = loads.filter("held_out").selectExpr(
        "site_id", "hour_ts", "load AS actual"
    )
    forecasts = draft.write("forecasts", load_forecast.predict_load(test_df, profiles))
    errors = draft.write(
        "forecast_errors",
        load_forecast.forecast_errors(forecasts, train_df.filter("age < 2"), profiles),
    )
    log.info(
        "Absolute error over %s hours: %s kWh, against %s kWh for repeating the day before",
        *errors.first()
    )
    draft.commit()
    return forecasts


def classify_sensor_kind(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each sensor's kind using other sites' settings as labels; publish the classifier and its accuracy."""
    hourly, sensors = read_tables(spark, data_dir, "hourly_stats", "sensors")
    labelled = materialize(
        sensor_kinds.with_labels(sensor_kinds.extract_usage_features(hourly), sensors),
        "sensor-features",
    )
    draft = Target(spark, target).draft()
    model = draft.write("classifier", sensor_kinds.fit_classifier(labelled))
    predictions = draft.write("sensor_kinds", sensor_kinds.classify(labelled, model))
    for kind, count, accuracy in sorted(
        draft.write("accuracy", sensor_kinds.accuracy_by_kind(predictions)).collect()
    ):
        log.info("%s: %.0f%% of %d sensors recognized", kind, 100 * accuracy, count)
    draft.commit()
    return predictions


def gas_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each household's daily gas usage on heating degree days to separate base load from heating."""
    hourly, sensors, stats_meta = read_tables(
        spark, data_dir, "hourly_stats", "sensors", "stats_meta"
    )
    gas_days = _complete_days(hourly, sensors.filter("channel = 'gas'"))
    return heating.fit_heating_regressions(
        gas_days, heating.compute_heating_degree_days(hourly, stats_meta)
    )


def solar_yield_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's daily solar yield with the expected yield for its system size and district weather."""
    hourly, sensors, sites = read_tables(
        spark, data_dir, "hourly_stats", "sensors", "sites"
    )
    days = _complete_days(hourly, sensors.filter("channel = 'elec_solar'")).filter(
        "day_total > 0"
    )
    yields = lookup_join(
        days,
        sites.filter("district IS NOT NULL").select("site_id", "district"),
        ["site_id"],
    )
    return solar_yield.fit_expected_yields(
        materialize(
            yields.selectExpr(
                "site_id", "usage_date", "district", "day_total AS actual"
            ),
            "yields",
        )
    )


def _write_profiles(draft: Draft, days: DataFrame) -> None:
    draft.write("own_profiles", day_profiles.fit_profiles(days))
    draft.write("fleet_profiles", day_profiles.fit_profiles(days, ("channel",)))
    draft.commit()


def spread_daily_usage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit and publish hourly disaggregation profiles; return their evaluation on each channel's latest day."""
    days = _complete_days(
        *read_tables(spark, data_dir, "hourly_stats", "sensors")
    ).filter("day_total > 0")
    days = materialize(day_profiles.hold_out_latest(days), "complete-days")
    draft = Target(spark, target).draft()
    _write_profiles(draft, days.filter("NOT held_out"))
    disaggregated = day_profiles.disaggregate_daily_totals(
        days.filter("held_out"),
        draft.read("own_profiles"),
        draft.read("fleet_profiles"),
    )
    return day_profiles.compare_hourly_usage(disaggregated)


def spread_daily_imports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Estimate hourly readings for staged days that only have a daily reading.

    Uses the profiles that :func:`spread_daily_usage` published to ``target``, or fits them first if they are missing.
    """
    draft = Target(spark, target).draft()
    if "own_profiles" not in draft:
        days = _complete_days(
            *read_tables(spark, data_dir, "hourly_stats", "sensors")
        ).filter("day_total > 0")
        _write_profiles(draft, materialize(days, "complete-days"))
    low_resolution_days = day_profiles.find_daily_resolution_days(
        read_history(spark, data_dir, now)
    )
    return day_profiles.estimate_hourly_readings(
        day_profiles.disaggregate_daily_totals(
            low_resolution_days,
            draft.read("own_profiles"),
            draft.read("fleet_profiles"),
        )
    )
