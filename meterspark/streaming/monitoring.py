"""Monitor live statistics for meter faults and recording outages."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.numbers import difference
from meterspark.functions.times import HOUR, epoch_day
from meterspark.operators.crowding import detect_skewed_sites, salted_join
from meterspark.operators.relational import derive, lookup_join, aggregate_by, union
from meterspark.operators.series import TimeSeries
from meterspark.operators.settings import key_by_sensor
from meterspark.schemas import CHANNEL_KEYS, SENSOR_KEYS
from meterspark.sources.tables import read_table
from meterspark.sources.targets import Draft, Target
from meterspark.streaming.upserts import (
    StreamOptions,
    apply_batches,
    read_matching_rows,
    union_with_stored,
)
from meterspark.workspace import materialize

SENSOR_DAY_KEY = (*SENSOR_KEYS, "day")
ALERT_KEY = (*CHANNEL_KEYS, "start_ts")


def _get_daily_boundary_states(states: DataFrame) -> DataFrame:
    return aggregate_by(
        states,
        SENSOR_DAY_KEY,
        first_ts="min(start_ts)",
        first_state="min_by(state, start_ts)",
        last_ts="max(start_ts)",
        last_state="max_by(state, start_ts)",
    )


def _get_rows_to_evaluate(draft: Draft, new_states: DataFrame) -> DataFrame:
    """Return each row whose predecessor may have changed because of ``new_states``, with its ``previous_state``.

    Only days with new rows are read in full. On a sensor's other days, only the first and last rows
    can be adjacent to a new row, and those are stored separately in ``day_edges``.
    """
    affected_days = new_states.select(*SENSOR_DAY_KEY).distinct()
    states = materialize(
        read_matching_rows(draft, "states", affected_days, along="day").distinct(),
        "revisited-states",
    )
    draft.upsert("day_edges", _get_daily_boundary_states(states), SENSOR_DAY_KEY)
    other_days = read_matching_rows(
        draft, "day_edges", affected_days.select(*SENSOR_KEYS)
    ).join(affected_days, list(SENSOR_DAY_KEY), "left_anti")
    boundary_structs = ", ".join(
        f"struct({boundary}_ts AS start_ts, {boundary}_state AS state)"
        for boundary in ("first", "last")
    )
    boundary_states = other_days.selectExpr(
        *SENSOR_KEYS,
        f"inline(array_distinct(array({boundary_structs})))",
        "false AS revisited",
    )
    affected_states = derive(states.drop("day"), revisited="true")
    series = TimeSeries(
        union([affected_states, boundary_states]),
        SENSOR_KEYS,
        "start_ts",
        detect_skewed_sites(states),
    )
    return series.with_previous("state", "revisited").filter(
        "revisited OR previous_revisited"
    )


def stream_meter_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a table of alerts for resets, decreases and implausible increases in live five-minute readings.

    Rows are evaluated in event-time order, so a late row can update or retract the alert for the next row.
    """
    settings = key_by_sensor(read_table(spark, data_dir, "sensors"))
    alert_kind_expr = """CASE
        WHEN delta < 0 THEN if(state < cutoff_new_meter, 'reset', 'negative')
        WHEN delta > cutoff_invalid_value THEN 'too_large'
    END"""

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        skewed_sites = detect_skewed_sites(batch)
        new_states = salted_join(
            batch.filter("state IS NOT NULL"),
            settings,
            SENSOR_KEYS,
            skewed_sites,
            "left_semi",
        ).selectExpr(
            *SENSOR_KEYS, f"{epoch_day('start_ts')} AS day", "start_ts", "state"
        )
        written_states = draft.upsert(
            "states", new_states.sortWithinPartitions("day"), keys=()
        )
        deltas = derive(
            _get_rows_to_evaluate(draft, written_states),
            delta=difference("state", "previous_state"),
        )
        classified_states = salted_join(
            deltas, settings, SENSOR_KEYS, skewed_sites
        ).selectExpr(
            *CHANNEL_KEYS, "start_ts", "state", "delta", f"{alert_kind_expr} AS kind"
        )
        classified_states = materialize(classified_states, "judged-states")
        existing_alerts = (
            read_matching_rows(
                draft, "alerts", classified_states.select(*ALERT_KEY), along="start_ts"
            )
            if "alerts" in draft
            else None
        )
        draft.upsert(
            "alerts",
            classified_states.filter("kind IS NOT NULL"),
            ALERT_KEY,
            outdated=existing_alerts,
        )

    return apply_batches(
        data_dir, ["short_term_stats"], Target(spark, target), apply_batch, options
    ).read("alerts")


def _merge_spans_into_sessions(spans: DataFrame) -> DataFrame:
    """Sessionize each site's spans with a maximum gap of one hour, returning one row per session and sensor.

    Spans that start in the same hour always belong to the same session. They are pre-aggregated, so
    the window functions process at most one row per site and hour, regardless of the sensor count.
    """
    bucketed_spans = derive(spans, slot=f"floor(from_ts / {HOUR})")
    hourly_buckets = aggregate_by(
        bucketed_spans, ["site_id", "slot"], opens="min(from_ts)", closes="max(to_ts)"
    )
    window_spec = "PARTITION BY site_id ORDER BY slot"
    with_previous_end = derive(
        hourly_buckets,
        reach=f"max(closes) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    with_session_start = derive(
        with_previous_end,
        from_ts=f"max(if(opens - reach <= {HOUR}, NULL, opens)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
    )
    sessions = with_session_start.selectExpr(
        "site_id",
        "slot",
        "from_ts",
        "max(closes) OVER (PARTITION BY site_id, from_ts) AS to_ts",
    )
    return aggregate_by(
        lookup_join(
            bucketed_spans.drop("from_ts", "to_ts"), sessions, ["site_id", "slot"]
        ),
        [*SENSOR_KEYS, "from_ts", "to_ts"],
        row_count="sum(row_count)",
    )


def _apply_recorded_hours(draft: Draft, batch: DataFrame) -> None:
    spans = batch.selectExpr(
        *SENSOR_KEYS, "start_ts AS from_ts", "start_ts AS to_ts", "1L AS row_count"
    )
    merged_sessions = _merge_spans_into_sessions(
        union_with_stored(draft, "session_sensors", spans, ["site_id"])
    )
    session_sensors = draft.upsert("session_sensors", merged_sessions, ["site_id"])
    sessions = aggregate_by(
        session_sensors,
        ["site_id", "from_ts", "to_ts"],
        row_count="sum(row_count)",
        sensor_count="count(*)",
    )
    draft.upsert("sessions", sessions, ["site_id"])


def _ignore_revisions(draft: Draft, revised: DataFrame) -> None:
    """Do nothing: a revised hour has already been counted, and its timestamp is unchanged."""


def stream_recording_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a table of each site's continuous recording sessions. A late row may merge two sessions."""
    output_target = Target(spark, target)
    release = apply_batches(
        data_dir,
        ["hourly_stats"],
        output_target,
        _apply_recorded_hours,
        options,
        _ignore_revisions,
    )
    return release.read("sessions")
