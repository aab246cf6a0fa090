"""Resolve and validate import settings against each site's sensor catalogue."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.relational import union
from meterspark.operators.settings import (
    audit_settings,
    latest_settings,
    resolve_requests,
    suggest_sensors,
)
from meterspark.plans.publishing import open_target
from meterspark.schemas import CHANNEL_KEYS
from meterspark.sources.tables import has_table, read_table, read_tables
from meterspark.sources.targets import Target


def resolve_sensor_settings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Resolve requested sensor names and units, upsert them into ``sensors``, and return each request's outcome.

    The target's existing settings for other channels are preserved.
    """
    requests, catalogue = read_tables(spark, data_dir, "sensor_requests", "stats_meta")
    location = Target(spark, target).location
    existing_tables = (
        {"sensors": read_table(spark, location, "sensors")}
        if has_table(spark, location, "sensors")
        else {}
    )
    draft = open_target(spark, location, location, **existing_tables).draft()
    resolved_requests = draft.write(
        "resolved_requests", resolve_requests(requests, catalogue)
    )
    settings = latest_settings(resolved_requests)
    unchanged_settings = [
        table.join(settings, list(CHANNEL_KEYS), "left_anti")
        for table in existing_tables.values()
    ]
    draft.write("sensors", union([settings, *unchanged_settings]))
    draft.commit()
    return resolved_requests


def search_sensor_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely matches for each requested sensor name that is not in the catalogue."""
    return suggest_sensors(
        *read_tables(spark, data_dir, "sensor_requests", "stats_meta")
    )


def audit_sensor_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List issues in manually entered settings before an import uses them to rewrite history."""
    return audit_settings(*read_tables(spark, data_dir, "sensors", "stats_meta"))
