"""Keep the hourly and five-minute tables in sync while both are being recorded."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.numbers import difference
from meterspark.functions.times import HOUR, hour_start
from meterspark.operators.relational import derive, aggregate_by, union
from meterspark.operators.upsert import ROW_KEYS, first_free_id, with_new_ids
from meterspark.plans.publishing import open_target
from meterspark.schemas import GRAIN_TABLES, SENSOR_KEYS, TABLE_SCHEMAS
from meterspark.sources.tables import read_table
from meterspark.sources.targets import Draft, Target
from meterspark.streaming.upserts import (
    StreamOptions,
    apply_batches,
    read_matching_rows,
    union_with_stored,
)
from meterspark.workspace import materialize

LAST_INTERVAL_OFFSET = HOUR - 300

# The timestamp comes first so that runs are sorted by time and each batch scans only its own time range.
SENSOR_HOUR_KEY = ("hour_ts", *SENSOR_KEYS)
SENSOR_TIME_KEY = ("start_ts", *SENSOR_KEYS)


def _merge_hourly_partials(pieces: DataFrame) -> DataFrame:
    """Merge partial aggregates, either single rows or earlier results, into one row per sensor and hour."""
    return aggregate_by(
        pieces,
        SENSOR_HOUR_KEY,
        id="max(id)",
        row_count="sum(row_count)",
        state="max_by(state, state_ts)",
        sum="max_by(sum, sum_ts)",
        mean="try_divide(sum(mean_total), sum(mean_count))",
        state_ts="max(state_ts)",
        sum_ts="max(sum_ts)",
        mean_total="sum(mean_total)",
        mean_count="sum(mean_count)",
    )


def stream_hourly_rollover(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Aggregate five-minute rows into the hours missing from the hourly table. Late rows update their hour.

    The target's ``hourly_stats`` contains both recorded and new hours. New hours are assigned unused
    ids that remain stable across updates. Returns the new hours.
    """
    hourly = read_table(spark, data_dir, "hourly_stats")

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        partials = batch.selectExpr(
            *SENSOR_KEYS,
            f"{hour_start('start_ts')} AS hour_ts",
            "bigint(NULL) AS id",
            "1L AS row_count",
            "state",
            "sum",
            "if(state IS NULL, NULL, start_ts) AS state_ts",
            "if(sum IS NULL, NULL, start_ts) AS sum_ts",
            "mean AS mean_total",
            "bigint(mean IS NOT NULL) AS mean_count",
        )
        min_hour_ts, max_hour_ts = partials.selectExpr(
            "coalesce(min(hour_ts), 0)", "coalesce(max(hour_ts), 0)"
        ).first()
        recorded_hours = hourly.filter(
            f"start_ts >= {min_hour_ts} AND start_ts <= {max_hour_ts} AND start_ts % {HOUR} = 0"
        ).selectExpr(*SENSOR_KEYS, "bigint(start_ts) AS hour_ts")
        merged_hours = _merge_hourly_partials(
            union_with_stored(
                draft, "new_hours", partials, SENSOR_HOUR_KEY, along="hour_ts"
            )
        )
        missing_hours = merged_hours.filter("id IS NULL").join(
            recorded_hours, list(SENSOR_HOUR_KEY), "left_anti"
        )
        next_id = draft.notes.get("next_id") or first_free_id(hourly)
        changed_hours = with_new_ids(
            union([merged_hours.filter("id IS NOT NULL"), missing_hours]), next_id
        )
        upserted_hours = draft.upsert("new_hours", changed_hours, SENSOR_HOUR_KEY)
        hourly_updates = derive(
            upserted_hours, start_ts="double(hour_ts)", created_ts="double(hour_ts)"
        ).select(*TABLE_SCHEMAS["hourly_stats"])
        draft.upsert(
            "hourly_stats",
            union([hourly.filter("false"), hourly_updates]),
            SENSOR_TIME_KEY,
        )
        draft.notes["next_id"] = max(next_id, first_free_id(upserted_hours))

    output_target = open_target(spark, target, data_dir, hourly_stats=hourly)
    release = apply_batches(
        data_dir, ["short_term_stats"], output_target, apply_batch, options
    )
    return release.read("new_hours").select(
        *SENSOR_KEYS, "hour_ts", "row_count", "state", "sum", "mean"
    )


def _match_with_stored_sums(draft: Draft, rows: DataFrame, *state_tables: str) -> None:
    """Match rows to the sums in ``state_tables`` by sensor and hour. A new sum replaces a stored one of the same grain."""
    sum_conditions = {
        f"{grain}_sum": f"from_table = '{table}'"
        for grain, table in GRAIN_TABLES.items()
    }
    incoming_sums = rows.selectExpr(
        *SENSOR_KEYS,
        f"if(from_table = 'hourly_stats', start_ts, start_ts - {LAST_INTERVAL_OFFSET}) AS start_ts",
        *(
            f"if({condition}, sum, NULL) AS {name}"
            for name, condition in sum_conditions.items()
        ),
        "from_table",
    )
    stored_sums = [
        derive(
            read_matching_rows(
                draft,
                state_table,
                incoming_sums.select(*SENSOR_TIME_KEY),
                along="start_ts",
            ),
            from_table=f"'{state_table}'",
        )
        for state_table in state_tables
        if state_table in draft
    ]
    paired_sums = aggregate_by(
        union([incoming_sums, *stored_sums]),
        ROW_KEYS,
        **{
            name: f"if(any({condition}), max({name}) FILTER (WHERE {condition}), max({name}))"
            for name, condition in sum_conditions.items()
        },
        waited="any(from_table = 'unmatched')",
        was_matched="any(from_table = 'matches')",
    )
    paired_sums = materialize(
        derive(paired_sums, difference=difference(*sum_conditions)), "paired-sums"
    )
    matched = paired_sums.filter("difference IS NOT NULL")
    unmatched = paired_sums.filter("difference IS NULL")
    drift_results = matched.selectExpr(
        *ROW_KEYS, *sum_conditions, "difference", "difference != 0 AS drifted"
    )
    draft.upsert(
        "matches",
        drift_results,
        SENSOR_TIME_KEY,
        outdated=unmatched.filter("was_matched"),
    )
    draft.upsert(
        "unmatched",
        unmatched.select(*ROW_KEYS, *sum_conditions),
        SENSOR_TIME_KEY,
        outdated=matched.filter("waited"),
    )


def _apply_new_sums(draft: Draft, batch: DataFrame) -> None:
    _match_with_stored_sums(draft, batch.filter("sum IS NOT NULL"), "unmatched")


def _apply_revised_sums(draft: Draft, revised: DataFrame) -> None:
    _match_with_stored_sums(draft, revised, "unmatched", "matches")


def stream_rollover_check(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Reconcile each hourly sum with that of the hour's last five-minute interval, flagging differences as ``drifted``.

    Matched pairs are written to ``matches``. Either row may be arbitrarily late, so a row is buffered in
    ``unmatched`` until its counterpart arrives. Hours revised by the rollover are re-evaluated.
    """
    release = apply_batches(
        data_dir,
        list(GRAIN_TABLES.values()),
        Target(spark, target),
        _apply_new_sums,
        options,
        _apply_revised_sums,
    )
    return release.read("matches")
