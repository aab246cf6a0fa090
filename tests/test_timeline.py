"""Test import rules against hand-calculated cases and invariants that must hold for any input."""

import pytest

from meterspark.operators.crowding import SKEW_THRESHOLD_KEY
from meterspark.operators.relational import derive
from meterspark.operators.staging import append_sources
from meterspark.operators.timeline import ImportRules, build_timeline
from meterspark.operators.upsert import (
    backfill_hourly,
    find_import_anchors,
    shift_short_term,
)
from meterspark.session import settings
from meterspark.sources.tables import read_tables
from tests.support.tables import START_TS, make_df, collect_sorted


def at(hour):
    return START_TS + hour * 3600


def tables(spark, cases, correction=1.0):
    """Build input tables with one site per case of (resolution, hour, value) readings and (hour, state, sum) recorded rows."""
    readings = [
        (n, site, "gas", resolution, at(hour), value, 1)
        for site, (staged, _) in enumerate(cases)
        for n, (resolution, hour, value) in enumerate(staged)
    ]
    hourly = [
        (site * 100 + hour, site, 6, at(hour), None, state, total, None)
        for site, (_, recorded) in enumerate(cases)
        for hour, state, total in recorded
    ]
    sensors = [(site, "gas", 6, correction, 25.0, 1000.0) for site in range(len(cases))]
    return (
        make_df(spark, "readings", readings),
        make_df(spark, "sensors", sensors),
        make_df(spark, "hourly_stats", hourly),
    )


def make_high_readings(*values):
    return [("high", hour, value) for hour, value in enumerate(values)]


def test_worked_example(spark):
    staged = [("low", -48, 90000), ("low", -24, 95000), ("low", 0, 99999)]
    staged += [
        *make_high_readings(
            100000, 101500, None, 2000, 30000, 5000000, 32000, 33000, 34000
        ),
        ("high", 1, 777),
    ]
    readings_df, sensors_df, hourly_df = tables(
        spark, [(staged, [(8, 34, 0.5), (9, 35.5, 2)])], correction=1000.0
    )

    timeline_df = build_timeline(readings_df, sensors_df, hourly_df)
    assert collect_sorted(
        timeline_df.select(
            "start_ts", "origin", "state", "raw_delta", "repair", "new_sum"
        )
    ) == [
        (at(-48), "low", 90, None, "baseline", None),
        (at(-24), "low", 95, 5, "none", 5),
        (at(0), "high", 100, 5, "none", 10),
        (at(1), "high", 101.5, 1.5, "none", 11.5),
        (at(3), "high", 2, -99.5, "reset", 13.5),
        (at(4), "high", 30, 28, "none", 41.5),
        (at(5), "high", 5000, 4970, "too_large", 41.5),
        (at(6), "high", 32, -4968, "negative", 41.5),
        (at(7), "high", 33, 1, "none", 42.5),
        (at(8), "recorded", 34, 0.5, "seam", 43),
        (at(9), "recorded", 35.5, 1.5, "none", 44.5),
    ]

    short_term_sums = [
        (at(8), 0.1),
        (at(9), 0.7),
        (at(9) + 300, 0.9),
        (at(9) + 600, None),
    ]
    short_term_df = make_df(
        spark,
        "short_term_stats",
        [(ts, 0, 6, ts, None, 1, total, None) for ts, total in short_term_sums],
    )
    anchors_df = find_import_anchors(
        backfill_hourly(readings_df, sensors_df, hourly_df), sensors_df, short_term_df
    )
    assert [
        total
        for _, total in collect_sorted(
            shift_short_term(short_term_df, anchors_df).select("id", "sum")
        )
    ] == [43.9, 44.5, 44.7, None]


EDGE_CASES = {
    "meter swapped": (make_high_readings(13261, 0, 7), [], [0, 7]),
    "trailing zero": (make_high_readings(19490, 0), [], [0]),
    "flat zero series": (make_high_readings(0, 0, 0), [], [0, 0]),
    "fall to exactly the new-meter cutoff": (
        make_high_readings(100, 25, 24),
        [],
        [0, 24],
    ),
    "rise of exactly the invalid cutoff": (
        make_high_readings(24.4, 1024.4, 2024.401),
        [],
        [1000, 1000],
    ),
    "negative reading": (make_high_readings(5, -3, 1), [], [0, 4]),
    "absurd reading": (make_high_readings(5, 1e300, 30, 31), [], [0, 0, 1]),
    "absurd time": ([*make_high_readings(5, 6), ("high", 1e250, 8)], [], [1, 3]),
    "one imported row": (make_high_readings(5), [], []),
    "low resolution only up to now": (
        [("low", 0, 1), ("low", 24, 2), ("low", 48, 4)],
        [],
        [1],
    ),
    "stored sum at the seam too large": (
        make_high_readings(1, 2),
        [(5, 3, 1001), (6, 4, 1002)],
        [1, 1, 2],
    ),
    "nothing imported, still repaired": (
        [],
        [(0, 50, 1.0004), (1, 51, 5000), (2, 52, 5001)],
        [1, 1, 2],
    ),
    "recorded row without a sum": (
        [],
        [(0, 50, 1), (1, 52, None), (2, 53, 4), (3, 55, None)],
        [1, None, 5, 7],
    ),
    "recorded row without a state": (
        make_high_readings(1, 2),
        [(5, None, None), (6, 4, None)],
        [1, 1, 1],
    ),
}


@pytest.mark.parametrize("limit", [None, "0"])
def test_edge_cases(spark, limit):
    input_dfs = tables(spark, [case[:2] for case in EDGE_CASES.values()])
    with settings(spark, {SKEW_THRESHOLD_KEY: limit} if limit else {}):
        rows = collect_sorted(
            backfill_hourly(*input_dfs, ImportRules(now=at(48))).select(
                "site_id", "start_ts", "sum"
            )
        )
    actual = {
        name: [total for site_id, _, total in rows if site_id == site]
        for site, name in enumerate(EDGE_CASES)
    }
    assert actual == {name: case[2] for name, case in EDGE_CASES.items()}


@pytest.mark.parametrize(("keep", "states"), [("first", [2, 30]), ("last", [20, 30])])
def test_appended_sources_load_in_order(spark, keep, states):
    earlier_df, sensors_df, hourly_df = tables(spark, [(make_high_readings(1, 2), [])])
    later_df = derive(
        tables(spark, [(make_high_readings(10, 20, 30), [])])[0],
        reading_id="reading_id - 9",
    )
    imported_df = backfill_hourly(
        append_sources(earlier_df, later_df),
        sensors_df,
        hourly_df,
        ImportRules(keep=keep),
    )
    assert collect_sorted(imported_df.select("state")) == list(zip(states))


def test_preserves_recorded_rows_with_duplicate_timestamps(spark):
    readings_df, sensors_df, hourly_df = tables(
        spark, [([], [(0, 5, 1), (0, 5, 1), (1, 6, 2)])]
    )
    assert collect_sorted(
        backfill_hourly(readings_df, sensors_df, hourly_df)
    ) == collect_sorted(hourly_df)


def test_rejects_unknown_keep_policy():
    with pytest.raises(ValueError, match="keep"):
        ImportRules(keep="latest")


def test_sums_are_non_decreasing_and_other_recorded_columns_are_preserved(
    spark, odd_fleet
):
    readings_df, sensors_df, hourly_df = read_tables(
        spark, odd_fleet, "readings", "sensors", "hourly_stats"
    )
    hourly_df = derive(hourly_df, note="concat('row ', id)")
    deltas_df = derive(
        build_timeline(readings_df, sensors_df, hourly_df).filter(
            "repair != 'baseline'"
        ),
        step="new_sum - lag(new_sum, 1, 0) OVER (PARTITION BY site_id, metadata_id ORDER BY start_ts)",
    )
    assert deltas_df.filter("step IS NULL OR step < 0").isEmpty()
    imported_df = backfill_hourly(readings_df, sensors_df, hourly_df)
    assert collect_sorted(
        imported_df.filter("id IS NOT NULL").drop("sum")
    ) == collect_sorted(hourly_df.drop("sum"))


def test_import_is_idempotent_when_no_sums_are_null(spark):
    readings_df, sensors_df, hourly_df = tables(
        spark,
        [
            (
                make_high_readings(5, 6, 2, 9000, 4),
                [(7, 5, 0.25), (8, 6, 0.1), (9, 7, 1.1)],
            )
        ],
    )
    first_import_df = backfill_hourly(readings_df, sensors_df, hourly_df)
    assert collect_sorted(
        backfill_hourly(readings_df, sensors_df, first_import_df)
    ) == collect_sorted(first_import_df)
