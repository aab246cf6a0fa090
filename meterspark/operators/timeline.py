"""Core import logic: build one repaired timeline per sensor.

Imported readings are prepended to the recorded hourly rows. Each row's usage is then computed,
meter replacements and outliers are repaired, and the running sum is recomputed from the start.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal, get_args, get_type_hints

from pyspark.sql import DataFrame

from meterspark.functions.numbers import (
    INFINITY,
    difference,
    from_parts,
    quotient,
    rest_part,
    increase_exceeds,
    whole_part,
)
from meterspark.functions.text import identifier, string_literals
from meterspark.operators.crowding import detect_skewed_sites, salted_join
from meterspark.operators.relational import derive, aggregate_by, union
from meterspark.operators.series import TimeSeries
from meterspark.operators.settings import handled_sensors
from meterspark.operators.staging import (
    DEFAULT_NOW,
    KeepStrategy,
    filter_complete_readings,
    dedupe_skewed_sites,
    series_starts,
)
from meterspark.schemas import CHANNEL_KEYS, RESOLUTIONS, SENSOR_KEYS
from meterspark.workspace import materialize

# Required columns of the hourly table. Any other columns are passed through unchanged.
TIMELINE_INPUT_COLUMNS = (*SENSOR_KEYS, "start_ts", "state", "sum")


@dataclass(frozen=True)
class ImportRules:
    """Options that distinguish the import variants.

    now
        Cutoff time for low-resolution readings in channels that have no high-resolution ones.
    keep
        Whether deduplication keeps the first or the last loaded reading for a timestamp.
    baseline
        A row without a stored sum needs a previous reading to compute its usage, so one such row only
        serves as the baseline: the ``earliest`` at any position, or only a ``leading`` one.
    state_from
        Whether inserted rows use the meter ``reading`` or the recomputed ``sum`` as their state.
    """

    now: int = DEFAULT_NOW
    keep: KeepStrategy = "first"
    baseline: Literal["earliest", "leading"] = "earliest"
    state_from: Literal["reading", "sum"] = "reading"

    def __post_init__(self) -> None:
        for name, type_hint in get_type_hints(ImportRules).items():
            choices = get_args(type_hint)
            if choices and getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )


@dataclass(frozen=True)
class ImportProfile:
    """Input statistics collected before the import runs.

    bounds
        One row per handled sensor, with its settings, the time range of each resolution, and its baseline timestamp.
    crowded
        SQL predicate that matches skewed sites, based on their combined count of readings and recorded hours.
    row_count
        Total number of readings and recorded hours.
    """

    bounds: DataFrame
    crowded: str | None
    row_count: int = 0


def profile_import(
    readings: DataFrame, sensors: DataFrame, hourly: DataFrame, rules: ImportRules
) -> ImportProfile:
    """Profile ``readings`` and ``hourly`` in one pass each. Unhandled series still count towards their site's size."""
    recorded_stats = aggregate_by(
        hourly,
        SENSOR_KEYS,
        first_recorded="min(start_ts)",
        first_sumless="min(start_ts) FILTER (WHERE sum IS NULL)",
        n_hours="count(*)",
    )
    series_stats = derive(
        derive(handled_sensors(sensors), _handled="true")
        .join(recorded_stats, list(SENSOR_KEYS), "full")
        .join(
            series_starts(filter_complete_readings(readings)),
            list(CHANNEL_KEYS),
            "full",
        ),
        high_before=f"coalesce(first_recorded, {INFINITY})",
        low_before=f"least(coalesce(first_high, {rules.now}), first_recorded)",
    )
    use_recorded_baseline = (
        "true" if rules.baseline == "earliest" else "first_sumless = first_recorded"
    )
    baseline_expr = f"""CASE
        WHEN first_low < low_before THEN first_low
        WHEN first_high < high_before THEN first_high
        WHEN {use_recorded_baseline} THEN first_sumless
    END"""
    series_stats = materialize(
        derive(series_stats, baseline_ts=baseline_expr), "import-outline"
    )
    row_count_expr = "coalesce(n_hours, 0) + coalesce(n_readings, 0)"
    return ImportProfile(
        series_stats.filter("_handled").drop("_handled", "n_hours", "n_readings"),
        detect_skewed_sites(series_stats, row_count_expr),
        series_stats.selectExpr(f"coalesce(sum({row_count_expr}), 0)").first()[0],
    )


def merge_timeline(
    readings: DataFrame, hourly: DataFrame, profile: ImportProfile, rules: ImportRules
) -> TimeSeries:
    """Union the handled sensors' recorded rows with the readings that precede them, aligned to the same schema."""
    complete_readings = filter_complete_readings(
        readings.filter(f"resolution IN ({string_literals(RESOLUTIONS)})")
    )
    bounds = profile.bounds
    skew_condition = profile.crowded
    by_channel = salted_join(
        hourly, bounds.select(*SENSOR_KEYS, "channel"), SENSOR_KEYS, skew_condition
    ).drop("metadata_id")
    recorded = derive(
        by_channel, origin="'recorded'", _crowded=skew_condition or "false"
    )
    imported = dedupe_skewed_sites(
        complete_readings, skew_condition, rules.keep
    ).withColumnsRenamed({"ts": "start_ts", "value": "state", "resolution": "origin"})
    combined = TimeSeries(
        union([recorded, imported]),
        CHANNEL_KEYS,
        "start_ts",
        skew_condition,
        row_count=profile.row_count,
    )

    def filter_and_convert_units(rows: DataFrame) -> DataFrame:
        in_range = rows.filter(
            "origin = 'recorded' OR start_ts < if(origin = 'high', high_before, low_before)"
        )
        return derive(
            in_range,
            state=f"if(origin = 'recorded', state, {quotient('state', 'correction')})",
        )

    return (
        combined.join(combined.per_block(bounds))
        .transform(filter_and_convert_units)
        .one_per_time(
            "reading_id" if rules.keep == "first" else "reading_id DESC",
            exempt="origin = 'recorded'",
        )
    )


def repair_usage(rows: DataFrame) -> DataFrame:
    """Add each row's ``raw_delta``, the matching ``repair`` rule, and the repaired usage as whole part and remainder.

    Usage is the change in the stored sum where a row has one, and otherwise the change in the
    reading. A decrease to a low reading indicates a meter replacement, so the reading itself is the usage
    since installation. Any other decrease, and any increase above the cutoff, is invalid and counts as zero.
    """
    with_levels = derive(
        rows,
        _level="coalesce(sum, state)",
        _level_before="if(sum IS NULL, previous_state, coalesce(previous_sum, 0))",
    )
    classified = derive(
        with_levels,
        repair=f"""CASE
            WHEN start_ts = baseline_ts THEN 'baseline'
            WHEN _level IS NULL OR _level_before IS NULL THEN 'undefined'
            WHEN _level < _level_before THEN if(state < cutoff_new_meter, 'reset', 'negative')
            WHEN {increase_exceeds("_level", "_level_before", "cutoff_invalid_value")} THEN 'too_large'
            WHEN sum IS NOT NULL AND previous_start_ts IS NOT NULL AND previous_sum IS NULL THEN 'seam'
            ELSE 'none'
        END""",
    )

    def usage_expr(extract_part: Callable[[str], str]) -> str:
        return f"""CASE
            WHEN repair IN ('none', 'seam') AND _level > _level_before THEN {extract_part("_level")} - {extract_part("_level_before")}
            WHEN repair = 'reset' AND state >= 0 AND (state > cutoff_invalid_value) IS NOT TRUE THEN {extract_part("state")}
            ELSE 0
        END"""

    return derive(
        classified,
        raw_delta=f"if(repair = 'baseline', NULL, {difference('_level', '_level_before')})",
        whole_usage=usage_expr(whole_part),
        rest_usage=usage_expr(rest_part),
    ).drop("_level", "_level_before")


def build_timeline(
    readings: DataFrame,
    sensors: DataFrame,
    hourly: DataFrame,
    rules: ImportRules = ImportRules(),
    profile: ImportProfile | None = None,
) -> DataFrame:
    """Return one row per handled sensor and imported or recorded timestamp.

    The columns are those of ``hourly``, where ``sum`` is the stored one, plus ``origin`` (low, high
    or recorded), ``raw_delta``, ``repair``, ``delta`` and ``new_sum``. The baseline row has null
    deltas and a null new sum. Pass a precomputed ``profile`` of these inputs to avoid an extra scan.
    """
    profile = profile or profile_import(readings, sensors, hourly, rules)
    repaired = merge_timeline(readings, hourly, profile, rules).scan(
        ["state", "sum"], repair_usage, whole_sum="whole_usage", rest_sum="rest_usage"
    )
    return repaired.selectExpr(
        *map(identifier, hourly.columns),
        "origin",
        "raw_delta",
        "repair",
        f"if(repair = 'baseline', NULL, {from_parts('whole_usage', 'rest_usage')}) AS delta",
        f"if(repair = 'baseline', NULL, {from_parts('whole_sum', 'rest_sum')}) AS new_sum",
    )
