"""Audit the import outcome of every staged reading."""

from pyspark.sql import DataFrame

from meterspark.functions.text import string_literals
from meterspark.functions.times import round_to_seconds
from meterspark.operators.crowding import salted_join
from meterspark.operators.relational import aggregate_by
from meterspark.operators.staging import DEFAULT_NOW
from meterspark.operators.timeline import ImportRules, profile_import
from meterspark.schemas import CHANNEL_KEYS, RESOLUTIONS, SERIES_KEYS


def count_reading_outcomes(
    readings: DataFrame, sensors: DataFrame, hourly: DataFrame, now: int = DEFAULT_NOW
) -> DataFrame:
    """Count distinct readings per site, channel and ``outcome``.

    Outcomes in order of precedence: ``no_settings``, ``incomplete``, ``duplicate`` (an earlier row has the
    same timestamp), ``low_superseded``, ``already_recorded``, ``baseline`` and ``inserted``.
    """
    is_valid = f"value IS NOT NULL AND resolution IN ({string_literals(RESOLUTIONS)})"
    distinct_readings = readings.selectExpr(
        "reading_id",
        *SERIES_KEYS,
        f"if({is_valid}, {round_to_seconds('ts')}, NULL) AS ts",
    ).distinct()
    profile = profile_import(readings, sensors, hourly, ImportRules(now))

    # Rows of a series with the same timestamp are classified together: one is kept and the rest are duplicates.
    counts_by_ts = aggregate_by(
        distinct_readings, [*SERIES_KEYS, "ts"], lines="count(*)"
    )
    classified = salted_join(
        counts_by_ts,
        profile.bounds,
        CHANNEL_KEYS,
        profile.crowded,
        "left",
        spread_by="ts",
    ).selectExpr(
        *CHANNEL_KEYS,
        "lines",
        "if(metadata_id IS NULL OR ts IS NULL, 0, lines - 1) AS duplicates",
        f"""CASE
            WHEN metadata_id IS NULL THEN 'no_settings'
            WHEN ts IS NULL THEN 'incomplete'
            WHEN resolution = 'low' AND ts >= coalesce(first_high, {now}) THEN 'low_superseded'
            WHEN ts >= high_before THEN 'already_recorded'
            WHEN ts = baseline_ts THEN 'baseline'
            ELSE 'inserted'
        END AS fate""",
    )
    outcomes = classified.selectExpr(
        *CHANNEL_KEYS,
        "stack(2, fate, lines - duplicates, 'duplicate', duplicates) AS (outcome, lines)",
    )
    return aggregate_by(
        outcomes.filter("lines > 0"), [*CHANNEL_KEYS, "outcome"], row_count="sum(lines)"
    )
