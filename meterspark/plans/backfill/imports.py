"""Import staged readings and publish the updated statistics."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.gap_filling import fill_gaps, open_gaps
from meterspark.operators.peeling import detect_spikes
from meterspark.operators.reconciliation import find_recorded_gaps
from meterspark.operators.relational import derive, union, exclude_keys
from meterspark.operators.settings import handled_sensors, unhandled_settings
from meterspark.operators.staging import (
    DEFAULT_NOW,
    clean_history,
    filter_complete_readings,
)
from meterspark.operators.timeline import ImportRules
from meterspark.operators.upsert import (
    backfill_hourly,
    first_free_id,
    find_import_anchors,
    shift_short_term,
    with_new_ids,
)
from meterspark.plans.publishing import (
    register_source_tables,
    open_target,
    report_issues,
)
from meterspark.schemas import CHANNEL_KEYS, STATISTICS_COLUMNS
from meterspark.sources.tables import conform_to_schema, read_table
from meterspark.sources.targets import Release
from meterspark.workspace import materialize, scratch_scope


class StatisticsImport:
    """A single import into the statistics tables in ``data_dir``. Schemas are validated up front, on construction."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target: str | None = None,
        short_term: bool = True,
    ):
        table_names = (
            ["hourly_stats", "short_term_stats"] if short_term else ["hourly_stats"]
        )
        self.recorded = {
            name: read_table(spark, data_dir, name) for name in table_names
        }
        self.sensors = read_table(spark, data_dir, "sensors")
        self.first_new_id = first_free_id(self.recorded["hourly_stats"])
        self.draft = open_target(spark, target, data_dir, **self.recorded).draft()

    def publish(
        self,
        readings: DataFrame,
        rules: ImportRules = ImportRules(),
        sensors: DataFrame | None = None,
    ) -> Release:
        """Import ``readings`` using the fleet's settings, or ``sensors`` if provided, and commit the draft.

        The release contains ``hourly_stats``, ``unhandled_settings`` and, unless disabled, the shifted
        ``short_term_stats``. The previous release serves as the backup.
        """
        sensors = self.sensors if sensors is None else sensors
        hourly = self.recorded["hourly_stats"]
        short_term = self.recorded.get("short_term_stats")
        with scratch_scope(readings.sparkSession):
            report_issues(self.draft, "unhandled_settings", unhandled_settings(sensors))
            imported = with_new_ids(
                backfill_hourly(readings, sensors, hourly, rules), self.first_new_id
            )
            written = self.draft.write("hourly_stats", imported)
            if short_term is not None:
                anchors = find_import_anchors(written, sensors, short_term)
                self.draft.write(
                    "short_term_stats", shift_short_term(short_term, anchors)
                )
            return self.draft.commit(now=rules.now)


def _import_hourly(
    spark: SparkSession, data_dir: str, target: str | None, rules: ImportRules
) -> DataFrame:
    job = StatisticsImport(spark, data_dir, target, short_term=False)
    return (
        job.publish(read_table(spark, data_dir, "readings"), rules)
        .read("hourly_stats")
        .select(*STATISTICS_COLUMNS)
    )


def backfill_hourly_stats(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Backfill staged history before the recorded hours, repair it, rebuild the sums and return the new table."""
    return _import_hourly(spark, data_dir, target, ImportRules(now))


def backfill_legacy_state(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Run the hourly import using the rebuilt sum as the state of inserted rows, so that state never decreases."""
    return _import_hourly(spark, data_dir, target, ImportRules(now, state_from="sum"))


def backfill_short_term_stats(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Import into both tables so that recording continues from the new sums, and return the five-minute table."""
    release = StatisticsImport(spark, data_dir, target).publish(
        read_table(spark, data_dir, "readings"), ImportRules(now)
    )
    return release.read("short_term_stats").select("id", *STATISTICS_COLUMNS)


def backfill_without_spikes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Remove spikes and dips from the readings, import into both tables and return the hourly table.

    The standard import records no usage on either side of a spike, and treats a dip to zero as a meter
    replacement. Removing these outliers preserves the actual usage across them.
    """
    job = StatisticsImport(spark, data_dir, target)
    readings = read_table(spark, data_dir, "readings")
    with scratch_scope(spark):
        outliers = job.draft.write(
            "peeled_readings", detect_spikes(clean_history(readings, job.sensors, now))
        )
    valid_readings = exclude_keys(
        filter_complete_readings(readings),
        derive(outliers, ts="double(ts)"),
        [*CHANNEL_KEYS, "ts"],
    )
    return (
        job.publish(valid_readings, ImportRules(now))
        .read("hourly_stats")
        .select(*STATISTICS_COLUMNS)
    )


def fill_recorded_gaps(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
) -> DataFrame:
    """Fill gaps in the recorded history from provider data, and return the new hourly table.

    Recorded rows are never modified, so only new rows are written, and the job is idempotent.
    Gaps that remain fully or partially unfilled are reported in ``open_gaps``.
    """
    job = StatisticsImport(spark, data_dir, target, short_term=False)
    hourly = job.recorded["hourly_stats"]
    register_source_tables(job.draft, data_dir, hourly_stats=hourly)
    with scratch_scope(spark):
        gaps = materialize(
            find_recorded_gaps(handled_sensors(job.sensors), hourly), "gaps"
        )
        affected_sensors = job.sensors.join(gaps, list(CHANNEL_KEYS), "left_semi")
        history = clean_history(
            read_table(spark, data_dir, "readings"), affected_sensors, now
        )
        filled = materialize(fill_gaps(history, gaps, hourly), "filled-hours")
        new_rows = union([hourly.filter("false"), filled.drop("channel", "from_ts")])
        job.draft.append("hourly_stats", with_new_ids(new_rows, job.first_new_id))
        report_issues(job.draft, "open_gaps", open_gaps(gaps, filled))
        release = job.draft.commit(now=now)
    published = conform_to_schema(release.read("hourly_stats"), "hourly_stats")
    return published.selectExpr(
        *STATISTICS_COLUMNS, f"id >= {job.first_new_id} AS inserted"
    )
