"""Fault and anomaly detection reports on the recorded statistics."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.faults import find_leaks, find_flatlines, find_outlier_hours
from meterspark.sources.tables import read_table, read_tables


def stuck_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose reading stayed constant for at least two days."""
    return find_flatlines(read_table(spark, data_dir, "hourly_stats"))


def water_leak_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of continuous water flow lasting at least one day."""
    return find_leaks(*read_tables(spark, data_dir, "hourly_stats", "sensors"))


def unusual_usage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly outliers that the fixed cutoff misses, relative to each sensor's usage at that time of day."""
    return find_outlier_hours(read_table(spark, data_dir, "hourly_stats"))
