"""Reconcile a provider's history with the data recorded by the home system."""

from pyspark.sql import DataFrame

from meterspark.functions.numbers import difference, product, round_to_places
from meterspark.functions.times import HOUR
from meterspark.operators.crowding import detect_skewed_sites, salted_join
from meterspark.operators.medians import aggregate_with_median
from meterspark.operators.relational import derive, aggregate_by, union
from meterspark.operators.series import TimeSeries
from meterspark.operators.settings import key_by_sensor
from meterspark.operators.staging import filter_complete_readings
from meterspark.schemas import CHANNEL_KEYS, SENSOR_KEYS
from meterspark.workspace import materialize


def reconcile_overlap(history: TimeSeries, hourly: DataFrame) -> DataFrame:
    """Compare each channel's imported readings with the recorded states of the hours ending at the same timestamps.

    ``verdict`` is ``agrees`` if the median ratio is within 1% of 1, ``wrong_unit`` if it is off by
    a factor of 500 or more, and ``differs`` otherwise.
    """
    states = hourly.filter("state > 0").selectExpr(
        "site_id",
        "metadata_id AS sensor_id",
        f"start_ts + {HOUR} AS ts",
        "start_ts",
        "state",
    )
    pairs = derive(history.rows.filter("value > 0"), ts="double(ts)").join(
        states.hint("merge"), ["site_id", "sensor_id", "ts"]
    )
    channel_stats = aggregate_with_median(
        (
            materialize(
                pairs.select(*CHANNEL_KEYS, "start_ts", "value", "state"), "overlap"
            )
            if history.crowded
            else pairs
        ),
        CHANNEL_KEYS,
        "median_ratio",
        "value / state",
        history.crowded,
        pairs="count(*)",
        max_difference=f"max(abs({difference('value', 'state')}))",
    )
    return derive(
        channel_stats,
        verdict="""CASE
            WHEN median_ratio >= 0.99D AND median_ratio <= 1.01D THEN 'agrees'
            WHEN median_ratio >= 500D OR median_ratio <= 0.002D THEN 'wrong_unit'
            ELSE 'differs'
        END""",
    )


def propose_corrections(reconciled: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find channels whose imported readings match the recorded states only after scaling by a power of 1000.

    ``suggested_correction`` is the divisor that corrects the mismatch.
    """
    with_factor = derive(
        reconciled.join(sensors, list(CHANNEL_KEYS)),
        factor="pow(1000, round(log10(median_ratio) / 3))",
    )
    return with_factor.filter(
        "factor != 1 AND abs(median_ratio / factor - 1) <= 0.01D"
    ).selectExpr(
        *CHANNEL_KEYS,
        "sensor_id",
        "pairs",
        "correction",
        f"{product('correction', 'factor')} AS suggested_correction",
    )


def with_first_hour(sensors: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add the first recorded hour's timestamp, ``state`` and ``sum`` to sensor settings, dropping sensors with no data."""
    first_hours = aggregate_by(
        hourly.withColumnRenamed("metadata_id", "sensor_id"),
        ["site_id", "sensor_id"],
        first_recorded_ts="min(start_ts)",
        state="min_by(state, start_ts)",
        sum="min_by(sum, start_ts)",
    )
    return sensors.join(first_hours, ["site_id", "sensor_id"])


def measure_import_boundaries(history: TimeSeries) -> DataFrame:
    """Compute each channel's meter change between the last imported reading and the first recorded hour.

    The import only accounts for that hour's own stored sum (``counted``); the remainder is ``unbooked``.
    ``history`` must be built from settings returned by :func:`with_first_hour`.
    """
    boundaries = aggregate_by(
        history.rows.filter("ts < first_recorded_ts"),
        [*CHANNEL_KEYS, "first_recorded_ts", "state", "sum", "cutoff_invalid_value"],
        last_import_ts="max(ts)",
        value="max_by(value, ts)",
    )
    boundary_changes = boundaries.selectExpr(
        *CHANNEL_KEYS,
        "last_import_ts",
        "first_recorded_ts",
        f"{difference('state', 'value')} AS meter_change",
        f"CASE WHEN sum >= 0 THEN if(sum > cutoff_invalid_value, 0, {round_to_places('sum')}) END AS counted",
    )
    return derive(boundary_changes, unbooked=difference("meter_change", "counted"))


def find_recorded_gaps(settings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Find consecutive recorded sums more than an hour apart for each channel in ``settings`` (keyed by sensor)."""
    channels = settings.select(*SENSOR_KEYS, "channel")
    skew_condition = detect_skewed_sites(hourly)
    sums = salted_join(
        hourly.filter("sum IS NOT NULL").select(*SENSOR_KEYS, "start_ts", "sum"),
        channels,
        SENSOR_KEYS,
        skew_condition,
    )
    return (
        TimeSeries(sums, (*SENSOR_KEYS, "channel"), "start_ts", skew_condition)
        .with_previous("sum")
        .filter(f"start_ts - previous_start_ts > {HOUR}")
        .selectExpr(
            *CHANNEL_KEYS,
            "previous_start_ts AS from_ts",
            "start_ts AS to_ts",
            "metadata_id",
            "previous_sum AS opening_sum",
            "sum AS closing_sum",
        )
    )


def find_outages(sensors: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return each configured channel's gaps from :func:`find_recorded_gaps`, with the change in sum across each gap."""
    return find_recorded_gaps(key_by_sensor(sensors), hourly).selectExpr(
        *CHANNEL_KEYS,
        "from_ts",
        "to_ts",
        f"{difference('closing_sum', 'opening_sum')} AS sum_change",
    )


def count_staged_within(outages: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``staged_readings``, the channel's number of distinct timestamps strictly between ``from_ts`` and ``to_ts``.

    A range join would compare every reading of a channel with each of its outages. Instead, sort the
    outage boundaries together with the readings and subtract the running count at the start from that at the end.
    """
    skew_condition = detect_skewed_sites(
        union(table.select("site_id") for table in (readings, outages))
    )
    channels = outages.select(*CHANNEL_KEYS).distinct()
    channel_readings = salted_join(
        filter_complete_readings(readings),
        channels,
        CHANNEL_KEYS,
        skew_condition,
        "left_semi",
        spread_by="reading_id",
    )
    reading_events = channel_readings.selectExpr(
        *CHANNEL_KEYS, "ts", "0 AS edge"
    ).distinct()
    # On equal timestamps, an outage's end sorts before the reading and its start after it, so both bounds are exclusive.
    boundary_events = outages.selectExpr(
        "*", "stack(2, to_ts, -1, from_ts, 1) AS (ts, edge)"
    )
    running_counts = TimeSeries(
        union([reading_events, boundary_events]),
        CHANNEL_KEYS,
        "ts",
        skew_condition,
        ties=("edge",),
    ).with_totals(seen="if(edge = 0, 1, 0)")
    return aggregate_by(
        running_counts.filter("edge != 0"),
        outages.columns,
        staged_readings="sum(-edge * seen)",
    )
