"""Household-level and fleet-level usage reports."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.times import PeakHours
from meterspark.operators import reports
from meterspark.operators.sketches import usage_quantiles
from meterspark.operators.staging import DEFAULT_NOW
from meterspark.operators.timeline import (
    TIMELINE_INPUT_COLUMNS,
    ImportRules,
    build_timeline,
)
from meterspark.sources.tables import read_table, read_tables


def _compute_monthly_usage(spark: SparkSession, data_dir: str, now: int) -> DataFrame:
    readings, sensors, hourly = read_tables(
        spark, data_dir, "readings", "sensors", "hourly_stats"
    )
    timeline = build_timeline(
        readings, sensors, hourly.select(*TIMELINE_INPUT_COLUMNS), ImportRules(now)
    )
    return reports.usage_per_month(timeline, sensors)


def daily_usage_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by sensor and local calendar day, giving the dashboard's daily view for the whole fleet."""
    return reports.usage_per_local_day(
        *read_tables(spark, data_dir, "hourly_stats", "sites")
    )


def monthly_energy_balance(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Compute each household's monthly grid, solar, gas and water totals from imported and recorded history."""
    return reports.energy_balance(
        _compute_monthly_usage(spark, data_dir, now),
        read_table(spark, data_dir, "stats_meta"),
    )


def year_over_year_usage(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW
) -> DataFrame:
    """Compare each channel's monthly usage, imported and recorded, with the same month of the prior year."""
    return reports.compare_with_prior_year(_compute_monthly_usage(spark, data_dir, now))


def fleet_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly grid import and export per district, with a trailing daily average."""
    return reports.district_load_curve(
        *read_tables(spark, data_dir, "hourly_stats", "sensors", "stats_meta", "sites")
    )


def usage_by_district_and_dwelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark grid consumption by district and dwelling type, with all subtotals."""
    return reports.consumption_benchmark(
        *read_tables(spark, data_dir, "hourly_stats", "sensors", "stats_meta", "sites")
    )


def monthly_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's top three hours of grid import per month, which determine capacity charges."""
    return reports.top_usage_hours(
        *read_tables(spark, data_dir, "hourly_stats", "sensors", "stats_meta")
    )


def tariff_split_usage(
    spark: SparkSession, data_dir: str, peak: PeakHours = PeakHours()
) -> DataFrame:
    """Split recorded electricity usage into peak and off-peak hours to assess whether a dual tariff is cheaper."""
    return reports.split_by_tariff(
        *read_tables(spark, data_dir, "hourly_stats", "sensors", "sites"), peak
    )


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly usage quantiles per channel and unit, as a basis for the invalid-value cutoff."""
    return usage_quantiles(
        *read_tables(spark, data_dir, "hourly_stats", "sensors", "stats_meta")
    )
