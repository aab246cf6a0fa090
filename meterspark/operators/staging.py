"""Clean staged readings: drop incomplete rows, deduplicate, and convert to the sensor's unit."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from meterspark.functions.numbers import quotient
from meterspark.functions.times import (
    epoch_day,
    hour_start,
    is_valid_timestamp,
    round_to_seconds,
)
from meterspark.operators.crowding import detect_skewed_sites
from meterspark.operators.relational import derive, aggregate_by, union
from meterspark.operators.series import TimeSeries
from meterspark.operators.sizing import repartition_by_size, estimate_num_partitions
from meterspark.schemas import CHANNEL_KEYS, SERIES_KEYS
from meterspark.workspace import materialize

# Default for a job's "now", 2024-04-15. It is fixed so that results are
# reproducible; the CLI passes the current time.
DEFAULT_NOW = 1713139200

KeepStrategy = Literal["first", "last"]


def append_sources(*sources: DataFrame) -> DataFrame:
    """Union several providers' readings, so that each source's ``reading_id`` sorts after the previous source's."""
    return union(
        derive(df, reading_id=f"struct({source_index} AS source, reading_id AS within)")
        for source_index, df in enumerate(sources)
    )


def assign_reading_ids(
    lines: DataFrame, last_reading_id: int, last_load_id: int
) -> DataFrame:
    """Assign each line a ``reading_id`` in order of ``file_id`` and ``position``, and each file a ``load_id``.

    Both sequences continue from the given ids. Lines are numbered within their file, and only the
    files are ranked globally, in a few thousand blocks of ids.
    """
    files = materialize(
        aggregate_by(lines, ["file_id"], length="count(*)", fleet="0"), "file-lengths"
    )
    block_width = files.selectExpr(
        "coalesce(max(file_id) div 4096 - min(file_id) div 4096, 0) + 1"
    ).first()[0]
    ranked = TimeSeries(
        files, ("fleet",), "file_id", block_width=block_width
    ).with_totals(so_far="length", rank="1")
    file_offsets = ranked.selectExpr(
        "file_id",
        "so_far - length AS lines_before",
        f"{last_load_id} + rank AS load_id",
    )
    line_no = "row_number() OVER (PARTITION BY file_id ORDER BY position, channel, resolution)"
    numbered = derive(
        lines.join(file_offsets, "file_id"),
        reading_id=f"{last_reading_id} + lines_before + {line_no}",
    )
    return numbered.drop("lines_before")


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null timestamp and value, and round the timestamp to whole seconds."""
    return derive(
        readings.filter("ts IS NOT NULL AND value IS NOT NULL"),
        ts=round_to_seconds("ts"),
    )


def filter_plausible_readings(readings: DataFrame) -> DataFrame:
    """Keep complete readings with a valid timestamp, and cast it to ``bigint``."""
    return derive(
        filter_complete_readings(readings).filter(is_valid_timestamp("ts")),
        ts="try_cast(ts AS BIGINT)",
    )


def repartition_by_time_bucket(readings: DataFrame, row_count: int) -> DataFrame:
    """Repartition about ``row_count`` readings by series and time bucket (``stretch``).

    Skewed sites get one bucket per day; all other sites get a single bucket. Nearly every timestamp is staged
    only once, so map-side aggregation by timestamp would hold a whole scan in memory without reducing the
    shuffle. Operations keyed by series and bucket run after this shuffle instead.
    """
    if estimate_num_partitions(row_count) > 1 and (
        skew_condition := detect_skewed_sites(readings)
    ):
        bucketed = derive(
            readings, stretch=f"if({skew_condition}, {epoch_day('ts')}, 0)"
        )
        return repartition_by_size(bucketed, [*SERIES_KEYS, "stretch"], row_count)
    return repartition_by_size(derive(readings, stretch="0L"), SERIES_KEYS, row_count)


def dedupe_readings(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS, keep: KeepStrategy = "first"
) -> DataFrame:
    """Deduplicate by key and timestamp, keeping the lowest (``first``) or highest (``last``) ``reading_id``."""
    agg_func = {"first": "min", "last": "max"}[keep]
    return aggregate_by(
        readings,
        [*keys, "ts"],
        value=f"{agg_func}_by(value, reading_id)",
        reading_id=f"{agg_func}(reading_id)",
    )


def dedupe_skewed_sites(
    readings: DataFrame, skew_condition: str | None, keep: KeepStrategy = "first"
) -> DataFrame:
    """Deduplicate only the skewed sites, whose duplicates must be combined map-side before any shuffle.

    Their rows are materialized once for all later passes and flagged with ``_crowded``. For the other
    sites it is cheaper to drop duplicates later, once the rows are sorted by time anyway.
    """
    projected = readings.select(*SERIES_KEYS, "ts", "value", "reading_id")
    if not skew_condition:
        return derive(projected, _crowded="false")
    deduped = materialize(
        dedupe_readings(projected.filter(skew_condition), keep=keep), "crowded-readings"
    )
    return union(
        [
            derive(projected.filter(f"NOT ({skew_condition})"), _crowded="false"),
            derive(deduped, _crowded="true"),
        ]
    )


def staged_series(readings: DataFrame) -> TimeSeries:
    """Return the staged series in the provider's unit, keeping the first loaded reading per valid timestamp."""
    skew_condition = detect_skewed_sites(readings)
    valid_readings = dedupe_skewed_sites(
        filter_plausible_readings(readings), skew_condition
    )
    return TimeSeries(valid_readings, SERIES_KEYS, "ts", skew_condition).one_per_time(
        "reading_id"
    )


def series_starts(readings: DataFrame) -> DataFrame:
    """Return the ``first_high`` and ``first_low`` reading timestamps and ``n_readings`` per site and channel."""
    return aggregate_by(
        readings,
        CHANNEL_KEYS,
        first_high="min(ts) FILTER (WHERE resolution = 'high')",
        first_low="min(ts) FILTER (WHERE resolution = 'low')",
        n_readings="count(*)",
    )


def convert_units(readings: DataFrame) -> DataFrame:
    """Convert values from the provider's unit to the sensor's by dividing by the ``correction`` column."""
    return derive(readings, value=quotient("value", "correction")).drop("correction")


def clean_history(
    readings: DataFrame,
    sensors: DataFrame,
    now: int = DEFAULT_NOW,
    time_filter: str = "true",
) -> TimeSeries:
    """Return one reading per configured channel and timestamp, joined with the channel's settings.

    All high-resolution readings are kept. Low-resolution ones only backfill the history: they are
    kept before the first high-resolution one or, if there is none, before ``now``. Invalid values are
    not repaired. ``time_filter`` is a SQL predicate on ``ts`` that is applied before the shuffle.
    """
    valid_readings = filter_plausible_readings(readings)
    starts = series_starts(valid_readings).selectExpr(
        *CHANNEL_KEYS, f"coalesce(first_high, {now}) AS low_before", "n_readings"
    )
    channels = materialize(
        sensors.join(starts, list(CHANNEL_KEYS), "right"), "channels"
    )
    settings = channels.filter("correction > 0").drop("n_readings")
    skew_condition = detect_skewed_sites(channels, "n_readings")
    row_count = channels.selectExpr("coalesce(sum(n_readings), 0)").first()[0]
    series = TimeSeries(
        dedupe_skewed_sites(valid_readings.filter(time_filter), skew_condition),
        CHANNEL_KEYS,
        "ts",
        skew_condition,
        row_count=row_count,
    )
    resolution_filter = (
        "resolution = 'high' OR (resolution = 'low' AND ts < low_before)"
    )
    return (
        series.join(series.per_block(settings))
        .transform(
            lambda df: convert_units(df.filter(resolution_filter)).drop("low_before")
        )
        .one_per_time("reading_id")
    )


def hourly_registers(readings: DataFrame) -> DataFrame:
    """Return the latest reading and the number of distinct timestamps per series and UTC hour."""
    with_hour = derive(
        dedupe_readings(filter_plausible_readings(readings)), hour_ts=hour_start("ts")
    )
    return aggregate_by(
        with_hour,
        [*SERIES_KEYS, "hour_ts"],
        value="max_by(value, ts)",
        last_ts="max(ts)",
        reading_count="count(*)",
    )
