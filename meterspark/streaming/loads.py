"""Ingest uploads and staged loads incrementally, handling out-of-order and duplicate delivery."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.times import is_valid_timestamp, round_to_seconds
from meterspark.operators.preparation import (
    FILE_ERROR_EXPR,
    parse_layout_rows,
    split_channels,
)
from meterspark.operators.relational import derive, aggregate_by, union
from meterspark.operators.settings import handled_sensors
from meterspark.operators.staging import (
    DEFAULT_NOW,
    filter_complete_readings,
    dedupe_readings,
    repartition_by_time_bucket,
    filter_plausible_readings,
)
from meterspark.operators.timeline import ImportRules
from meterspark.operators.upsert import backfill_hourly
from meterspark.presets import COOP_CSV, DAILY_CSV, GRID_CSV
from meterspark.schemas import (
    CHANNEL_KEYS,
    SENSOR_KEYS,
    SERIES_KEYS,
    STATISTICS_COLUMNS,
)
from meterspark.sources.records import IS_FILE_ROW, read_records
from meterspark.sources.tables import read_tables
from meterspark.sources.targets import Draft, Target
from meterspark.streaming.upserts import (
    StreamOptions,
    apply_batches,
    read_matching_rows,
)
from meterspark.workspace import materialize

REGISTER_LAYOUTS = (DAILY_CSV, COOP_CSV, GRID_CSV)
IMPORTED_TABLE = "imported_hourly_stats"
READING_KEY = (*SERIES_KEYS, "ts")
FIRST_LOADED_PRECEDENCE = "~reading_id"


def _deduplicate_by_latest_upload(readings: DataFrame) -> DataFrame:
    latest_readings = aggregate_by(
        readings, [*CHANNEL_KEYS, "ts"], winner="max(struct(file_id, position, value))"
    )
    return latest_readings.select(*CHANNEL_KEYS, "ts", "winner.*")


def _apply_uploads(draft: Draft, files: DataFrame) -> None:
    records = materialize(
        read_records({"text": files}, REGISTER_LAYOUTS).drop("line"), "records"
    )
    file_issues = records.filter(IS_FILE_ROW).selectExpr(
        "site_id", "layout", "file_id", f"{FILE_ERROR_EXPR} AS issue"
    )
    draft.upsert("skipped_files", file_issues.filter("issue IS NOT NULL"), keys=())
    accepted_records = records.filter("NOT misnamed")
    readings = union(
        split_channels(
            parse_layout_rows(accepted_records, layout), layout, layout.channels
        )
        for layout in REGISTER_LAYOUTS
    )
    readings = readings.filter("value IS NOT NULL").select(
        *CHANNEL_KEYS, "ts", "file_id", "position", "value"
    )
    draft.upsert(
        "series",
        _deduplicate_by_latest_upload(readings),
        [*CHANNEL_KEYS, "ts"],
        precedence="file_id",
    )


def stream_prepare_uploads(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Prepare daily register files as they are uploaded, keeping the latest upload's reading for each day.

    Each file is validated independently, and invalid files are recorded in ``skipped_files``.
    """
    release = apply_batches(
        data_dir, ["text_exports"], Target(spark, target), _apply_uploads, options
    )
    return release.read("series").select(*CHANNEL_KEYS, "ts", "value", "file_id")


def _deduplicate_by_first_load(readings: DataFrame) -> DataFrame:
    return aggregate_by(
        readings,
        [*SERIES_KEYS, "ts"],
        value="min_by(value, reading_id)",
        reading_id="min(reading_id)",
        load_id="min_by(load_id, reading_id)",
    )


def _apply_loads(draft: Draft, readings: DataFrame) -> None:
    reject_reason_expr = f"""CASE
        WHEN ts IS NULL THEN 'missing_time'
        WHEN value IS NULL THEN 'missing_value'
        WHEN NOT {is_valid_timestamp(round_to_seconds("ts"))} THEN 'out_of_range'
    END"""
    draft.upsert(
        "quarantine",
        derive(readings, reason=reject_reason_expr).filter("reason IS NOT NULL"),
        keys=(),
    )
    draft.upsert(
        "staged_readings",
        _deduplicate_by_first_load(filter_plausible_readings(readings)),
        READING_KEY,
        precedence=FIRST_LOADED_PRECEDENCE,
    )


def stream_stage_readings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stage the first loaded reading for each series and timestamp, writing rejected rows to ``quarantine``."""
    return apply_batches(
        data_dir, ["readings"], Target(spark, target), _apply_loads, options
    ).read("staged_readings")


def stream_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: int = DEFAULT_NOW,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Backfill the hourly table incrementally, rebuilding only the sensors affected by each load.

    The result matches a full import of all readings received so far. Recorded rows retain their
    ``id`` and ``recorded_sum`` in the table, so each rebuild starts from the original recorded data
    and never from rows inserted by an earlier batch.
    """
    sensors, hourly = read_tables(spark, data_dir, "sensors", "hourly_stats")

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        rules = ImportRules(draft.notes.setdefault("now", now))
        bucketed_readings = repartition_by_time_bucket(
            filter_complete_readings(batch), batch.count()
        )
        deduped_readings = dedupe_readings(
            bucketed_readings, [*SERIES_KEYS, "stretch"]
        ).drop("stretch")
        new_readings = draft.upsert(
            "received_readings",
            deduped_readings,
            READING_KEY,
            precedence=FIRST_LOADED_PRECEDENCE,
        )
        if IMPORTED_TABLE not in draft:
            draft.upsert(
                IMPORTED_TABLE,
                backfill_hourly(
                    new_readings, sensors, derive(hourly, recorded_sum="sum"), rules
                ),
                SENSOR_KEYS,
            )
            return
        affected_sensors = handled_sensors(sensors).join(
            new_readings.select(*CHANNEL_KEYS).distinct(), list(CHANNEL_KEYS)
        )
        affected_sensors = materialize(affected_sensors, "affected-sensors")
        received_readings = read_matching_rows(
            draft, "received_readings", affected_sensors.select(*CHANNEL_KEYS)
        )
        recorded_stats = read_matching_rows(
            draft, IMPORTED_TABLE, affected_sensors.select(*SENSOR_KEYS)
        ).filter("id IS NOT NULL")
        rebuilt_stats = backfill_hourly(
            materialize(received_readings, "received"),
            affected_sensors.withColumnRenamed("metadata_id", "sensor_id"),
            materialize(derive(recorded_stats, sum="recorded_sum"), "recorded"),
            rules,
        )
        draft.upsert(
            IMPORTED_TABLE, rebuilt_stats, SENSOR_KEYS, outdated=affected_sensors
        )

    release = apply_batches(
        data_dir, ["readings"], Target(spark, target), apply_batch, options
    )
    return release.read(IMPORTED_TABLE).select(*STATISTICS_COLUMNS)
