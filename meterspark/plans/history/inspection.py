"""Run data quality checks on the history to be imported and reconcile it with the recorded statistics."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.text import string_literals
from meterspark.functions.times import PeakHours
from meterspark.operators.level_shifts import (
    AT_MIDNIGHT,
    daily_usage,
    find_steady_periods,
)
from meterspark.operators.meters import (
    TARIFF_CHANNELS,
    compare_tariff_registers,
    readings_at_month_start,
    split_into_meters,
)
from meterspark.operators.reconciliation import (
    count_staged_within,
    find_outages,
    measure_import_boundaries,
    propose_corrections,
    reconcile_overlap,
    with_first_hour,
)
from meterspark.operators.sites import with_time_zone
from meterspark.operators.staging import DEFAULT_NOW, clean_history
from meterspark.plans.history.cleaning import read_history
from meterspark.sources.tables import read_table, read_tables
from meterspark.workspace import materialize


def meter_lifetimes(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Split each history at meter replacements and resets, and sum the usage per meter."""
    return split_into_meters(read_history(spark, data_dir, now))


def month_start_readings(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Return the reading as of the start of each month, for checking the history against bills."""
    return readings_at_month_start(read_history(spark, data_dir, now))


def swapped_tariffs(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_NOW,
    peak: PeakHours = PeakHours(),
) -> DataFrame:
    """Detect swapped peak and off-peak series; providers number the two registers differently."""
    readings, sensors, sites = read_tables(
        spark, data_dir, "readings", "sensors", "sites"
    )
    tariff_readings = readings.filter(
        f"channel IN ({string_literals(TARIFF_CHANNELS)})"
    )
    return compare_tariff_registers(
        clean_history(tariff_readings, with_time_zone(sensors, sites), now), peak
    )


def usage_level_shifts(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Segment each history into periods of steady daily usage, to reveal changes in occupancy, season or unit."""
    readings, sensors = read_tables(spark, data_dir, "readings", "sensors")
    return find_steady_periods(
        daily_usage(clean_history(readings, sensors, now, AT_MIDNIGHT))
    )


def overlap_reconciliation(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Reconcile overlapping provider and recorder data to catch a wrong divisor or sensor before the import."""
    return reconcile_overlap(
        read_history(spark, data_dir, now), read_table(spark, data_dir, "hourly_stats")
    )


def suggest_corrections(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Suggest a corrected divisor for each channel whose overlap shows a unit mismatch."""
    return propose_corrections(
        overlap_reconciliation(spark, data_dir, now),
        read_table(spark, data_dir, "sensors"),
    )


def seam_report(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Measure the usage that is lost or overcounted at the boundary between imported and recorded history."""
    readings, sensors, hourly = read_tables(
        spark, data_dir, "readings", "sensors", "hourly_stats"
    )
    return measure_import_boundaries(
        clean_history(readings, with_first_hour(sensors, hourly), now)
    )


def recorded_gaps_fillable(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in the hourly statistics, which the import does not fill, and count the provider readings in each."""
    readings, sensors, hourly = read_tables(
        spark, data_dir, "readings", "sensors", "hourly_stats"
    )
    return count_staged_within(
        materialize(find_outages(sensors, hourly), "outages"), readings
    )
