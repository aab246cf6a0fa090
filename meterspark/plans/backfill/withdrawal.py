"""Roll back an incorrect import that has no backup, so that corrected history can be imported."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.crowding import detect_skewed_sites
from meterspark.operators.relational import union
from meterspark.operators.settings import unhandled_settings
from meterspark.operators.withdrawal import plan_rollback, withdraw
from meterspark.plans.publishing import open_target, report_issues
from meterspark.schemas import GRAIN_TABLES
from meterspark.sources.tables import read_table
from meterspark.sources.targets import Release

ROLLED_BACK_SENSORS = "withdrawn_sensors"


def withdraw_history(
    spark: SparkSession, data_dir: str, sensors: DataFrame, target: str | None = None
) -> Release:
    """Roll back the imported history of ``sensors`` and publish both statistics tables from ``data_dir``.

    Recorded rows, their ids and the import's repairs are preserved. The previous release serves as the
    backup, ``withdrawn_sensors`` summarizes what was removed, and the rollback is idempotent.
    """
    tables = {name: read_table(spark, data_dir, name) for name in GRAIN_TABLES.values()}
    draft = open_target(spark, target, data_dir, **tables).draft()
    skewed_sites = detect_skewed_sites(
        union(table.select("site_id") for table in tables.values())
    )
    report_issues(draft, "unhandled_settings", unhandled_settings(sensors))
    plan = draft.write(
        ROLLED_BACK_SENSORS, plan_rollback(*tables.values(), sensors, skewed_sites)
    )
    for grain, name in GRAIN_TABLES.items():
        draft.write(name, withdraw(tables[name], grain, plan, skewed_sites))
    return draft.commit()


def withdraw_sites(
    spark: SparkSession, data_dir: str, sites: Sequence[int], target: str | None = None
) -> DataFrame:
    """Roll back the given sites' imported history in both tables, and return a per-sensor summary of what was removed."""
    sensors = read_table(spark, data_dir, "sensors")
    return withdraw_history(
        spark, data_dir, sensors.filter(sensors["site_id"].isin(*sites)), target
    ).read(ROLLED_BACK_SENSORS)
