"""Shared helpers for jobs that publish tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.relational import derive, union
from meterspark.schemas import GRAIN_TABLES
from meterspark.sources.tables import table_path
from meterspark.sources.targets import Draft, Release, Target

log = logging.getLogger(__name__)


def register_source_tables(
    draft: Draft, data_dir: str, **source_tables: DataFrame
) -> None:
    """Register tables from ``data_dir`` in a draft by reference, without copying their data."""
    source_release = Target(draft.target.spark, data_dir).release()
    for table, df in source_tables.items():
        draft.withdraw(table)
        if table in source_release:
            draft.inherit(table, source_release)
        else:
            draft.adopt(
                table, table_path(source_release.target.location, table), df.schema
            )


def open_target(
    spark: SparkSession, location: str | None, data_dir: str, **source_tables: DataFrame
) -> Target:
    """Open a target for writing new versions of the tables in ``data_dir``.

    Source tables that are not yet in the target are first committed as a separate release, which
    serves as the rollback point. The source tables themselves are never modified.
    """
    target = Target(spark, location)
    draft = target.draft()
    if unregistered_tables := {
        table: df for table, df in source_tables.items() if table not in draft
    }:
        register_source_tables(draft, data_dir, **unregistered_tables)
        draft.commit()
    return target


def log_issues(name: str, issues: DataFrame) -> None:
    """Log one warning per ``issue`` type. A job has only a few types, so the counts are safe to collect."""
    for issue, count in sorted(issues.groupBy("issue").count().collect()):
        log.warning("%s: %d x %s", name, count, issue)


def report_issues(draft: Draft, name: str, issues: DataFrame) -> None:
    """Write a job's issues to a table alongside its results, and log a summary."""
    log_issues(name, draft.write(name, issues))


def union_grains(release: Release) -> DataFrame:
    """Union both published statistics tables, adding a ``grain`` column to identify the source table."""
    return union(
        derive(release.read(table), grain=f"'{grain}'")
        for grain, table in GRAIN_TABLES.items()
    )
