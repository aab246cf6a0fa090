"""Profiling and data quality checks to run on the staging table before import."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.profiling import (
    find_conflicts,
    find_gaps,
    find_load_transitions,
    profile_series,
)
from meterspark.operators.shared_meters import group_shared_meters
from meterspark.operators.sketches import (
    estimate_sites,
    find_heavy_hitter_series,
    monthly_site_sketches,
)
from meterspark.sources.tables import read_table
from meterspark.sources.targets import Target


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged series: time range, row count, typical interval and incomplete rows."""
    return profile_series(read_table(spark, data_dir, "readings"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in the staged series so that the missing periods can be requested from the provider."""
    return find_gaps(read_table(spark, data_dir, "readings"))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List timestamps with conflicting values across loads, where keep-first and keep-last deduplication differ."""
    return find_conflicts(read_table(spark, data_dir, "readings"))


def provider_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time gap or overlap and the reading delta between consecutive loads of a series."""
    return find_load_transitions(read_table(spark, data_dir, "readings"))


def link_shared_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that staged the same meter's history so that fleet totals can avoid double counting."""
    return group_shared_meters(read_table(spark, data_dir, "readings"))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter series (at least 1% of the staging table), which are candidates for consolidation."""
    return find_heavy_hitter_series(read_table(spark, data_dir, "readings"))


def approx_reporting_sites(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store distinct-site sketches per channel and month, and use them to estimate site counts for all periods."""
    draft = Target(spark, target).draft()
    draft.write(
        "site_sketches", monthly_site_sketches(read_table(spark, data_dir, "readings"))
    )
    return estimate_sites(draft.commit().read("site_sketches"))
