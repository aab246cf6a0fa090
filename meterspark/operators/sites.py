"""Enrich rows with attributes from the sites table."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.text import string_literals
from meterspark.operators.crowding import ALL_SITES, salted_join
from meterspark.operators.relational import derive, lookup_join


def _supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA time zone names that Spark supports; any other raises an error, even in ``try_`` functions."""
    zone_ids = getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds()
    return sorted(zone_ids.toString().strip("[]").split(", "))


def with_time_zone(
    df: DataFrame,
    sites: DataFrame,
    skew_condition: str | None = ALL_SITES,
    salt_by: str = "start_ts",
) -> DataFrame:
    """Add the site's ``time_zone``, defaulting to UTC if the site or its zone is unknown."""
    zones = sites.filter(
        f"time_zone IN ({string_literals(_supported_time_zones(df.sparkSession))})"
    ).select("site_id", "time_zone")
    joined = salted_join(df, zones, ["site_id"], skew_condition, "left", salt_by)
    return derive(joined, time_zone="coalesce(time_zone, 'UTC')")


def with_site_attributes(df: DataFrame, sites: DataFrame, *columns: str) -> DataFrame:
    """Add string columns from ``sites``, such as ``district``, filling missing values with 'unknown'."""
    joined = lookup_join(df, sites.select("site_id", *columns), ["site_id"], "left")
    return derive(
        joined, **{column: f"coalesce({column}, 'unknown')" for column in columns}
    )
