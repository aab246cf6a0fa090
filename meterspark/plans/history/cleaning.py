"""Build and clean each configured channel's history for import."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.meters import interpolate_hours
from meterspark.operators.peeling import detect_spikes
from meterspark.operators.series import TimeSeries
from meterspark.operators.staging import DEFAULT_NOW, clean_history
from meterspark.operators.thinning import downsample_history
from meterspark.schemas import CHANNEL_KEYS
from meterspark.sources.tables import read_tables


def read_history(spark: SparkSession, data_dir: str, now: int) -> TimeSeries:
    """Read and clean the history of the fleet in ``data_dir``."""
    return clean_history(*read_tables(spark, data_dir, "readings", "sensors"), now)


def stage_import_readings(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Return each configured channel's readings, deduplicated and converted to the sensor's unit.

    Low-resolution readings are kept only before the first high-resolution reading.
    """
    return read_history(spark, data_dir, now).rows.select(
        *CHANNEL_KEYS, "ts", "sensor_id", "resolution", "value"
    )


def peel_reading_spikes(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """List the outliers (spikes and dips) to remove so that the import preserves the real usage around them."""
    return detect_spikes(read_history(spark, data_dir, now))


def interpolate_hourly(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Interpolate daily and irregular history to whole hours, so that a day's usage is not charted in one hour."""
    return interpolate_hours(read_history(spark, data_dir, now))


def thin_series_bounded(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Downsample high-resolution history so that every dropped reading is within an error bound of a retained one."""
    return downsample_history(read_history(spark, data_dir, now))
