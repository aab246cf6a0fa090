"""Match the statistics of a legacy installation to the sensors of the current one."""

from pyspark.sql import DataFrame

from meterspark.operators.relational import lookup_join, aggregate_by
from meterspark.operators.settings import key_by_sensor, with_catalogue
from meterspark.schemas import CHANNEL_KEYS, TABLE_SCHEMAS


def extract_legacy_readings(
    legacy_hourly: DataFrame, sensors: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Convert the states in each site's latest database file to readings of the configured channels.

    Incomplete rows are dropped. IDs differ between installations, so sensors are matched by exact name and unit.
    """
    latest_files = aggregate_by(legacy_hourly, ["site_id"], file_id="max(file_id)")
    named_sensors = with_catalogue(key_by_sensor(sensors), catalogue).filter(
        "statistic_id IS NOT NULL AND unit IS NOT NULL"
    )
    channel_lookup = named_sensors.join(latest_files, "site_id").select(
        "file_id", "statistic_id", "unit", "channel"
    )
    complete_rows = legacy_hourly.filter("start_ts IS NOT NULL AND state IS NOT NULL")
    return lookup_join(
        complete_rows, channel_lookup, ["file_id", "statistic_id", "unit"]
    ).selectExpr(
        "id AS reading_id",
        *CHANNEL_KEYS,
        "'high' AS resolution",
        "start_ts - start_ts % 1 AS ts",
        "state AS value"
    )


def map_settings_to_files(
    sensors: DataFrame, catalogue: DataFrame, file_catalogue: DataFrame
) -> DataFrame:
    """Remap each setting's ``sensor_id`` to the lowest ID with the same name and unit in the site's file, or null."""
    file_sensor_ids = aggregate_by(
        file_catalogue,
        ["site_id", "statistic_id", "unit_of_measurement"],
        sensor_id="min(id)",
    )
    named_sensors = with_catalogue(key_by_sensor(sensors), catalogue).withColumnRenamed(
        "unit", "unit_of_measurement"
    )
    return named_sensors.join(
        file_sensor_ids, file_sensor_ids.columns[:-1], "left"
    ).select(*TABLE_SCHEMAS["sensors"])
