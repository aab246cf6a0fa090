"""Scalability tests: larger inputs increase task count rather than task size, and irrelevant rows are not shuffled."""

from itertools import combinations

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from meterspark.layouts import RowFilter
from meterspark.models.day_profiles import estimate_hourly_readings
from meterspark.operators import relational, sizing
from meterspark.operators.crowding import SKEW_THRESHOLD_KEY
from meterspark.operators.relational import derive, create_small_df, exclude_keys
from meterspark.operators.settings import key_by_sensor
from meterspark.operators.shared_meters import group_shared_meters
from meterspark.operators.upsert import apply_changes, find_anchors
from meterspark.operators.usage import channel_usage
from meterspark.operators.withdrawal import plan_rollback, withdraw
from meterspark.plans.exports.refresh import refresh_series
from meterspark.plans.history.cleaning import peel_reading_spikes, thin_series_bounded
from meterspark.plans.recorder.households import write_recorder_scripts
from meterspark.plans.staging.checks import conflicting_readings, provider_handovers
from meterspark.presets import DAILY_CSV
from meterspark.schemas import SERIES_KEYS
from meterspark.session import settings
from meterspark.sources.catalog import CatalogTables
from meterspark.sources.tables import read_table
from meterspark.sources.targets import Target
from meterspark.streaming.loads import stream_backfill
from tests.support.shuffles import (
    max_rows_per_task,
    count_shuffled_rows,
    collect_shuffle_stats,
)
from tests.support.tables import (
    START_TS,
    assert_tables_equal,
    run_sql_definition,
    make_df,
    collect_sorted,
    write_fleet,
)

TASK_ROWS = 500
SITES = range(40)
HOURS = range(100)


@pytest.fixture
def fleet(tmp_path, monkeypatch):
    """Write a fleet far too large for four tasks. Each site has two overlapping loads, followed by hourly stats."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)
    reading_rows = [
        (
            site,
            "gas",
            "high",
            START_TS + 3600 * (hour + 90 * load),
            1000 * site + hour + 91 * load,
            load,
        )
        for site in SITES
        for load in (0, 1)
        for hour in HOURS
    ]
    hourly_rows = [
        (site, 6, START_TS + 3600 * (200 + hour), 1, hour, hour, None)
        for site in SITES
        for hour in HOURS
    ]
    return write_fleet(
        tmp_path / "fleet",
        sensors=[(site, "gas", 6, 1.0, 25.0, 1000.0) for site in SITES],
        readings=[(n, *row) for n, row in enumerate(reading_rows)],
        hourly_stats=[(n, *row) for n, row in enumerate(hourly_rows)],
        short_term_stats=[(n, *row) for n, row in enumerate(hourly_rows[99::100])],
    )


@pytest.fixture
def shuffle_widths(spark, monkeypatch):
    """Record the configured number of shuffle partitions each time `CatalogTables` logs a run's changes."""
    partition_counts = []
    original_log = CatalogTables._log

    def record_and_log(*args):
        partition_counts.append(
            spark._jsparkSession.sessionState().conf().numShufflePartitions()
        )
        return original_log(*args)

    monkeypatch.setattr(CatalogTables, "_log", record_and_log)
    return partition_counts


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate a fleet whose settings are too large to broadcast."""
    with settings(
        spark,
        {
            f"spark.sql.{prefix}autoBroadcastJoinThreshold": "-1"
            for prefix in ("", "adaptive.")
        },
    ):
        yield


@pytest.fixture(params=["100", "100000"], ids=["crowded", "ordinary"])
def any_crowding(spark, request, no_broadcasts):
    with settings(spark, {SKEW_THRESHOLD_KEY: request.param}):
        yield


def test_provider_handovers_has_bounded_task_size(spark, fleet, any_crowding):
    result = provider_handovers(spark, fleet)
    assert max_rows_per_task(result) <= TASK_ROWS
    assert_tables_equal(result, run_sql_definition("provider_handovers", fleet))


@pytest.fixture
def written(monkeypatch, no_broadcasts):
    """Record the output path and shuffle stats of each Parquet write."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        writes.append((path, collect_shuffle_stats(writer._df)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return writes


def test_coincidental_matches_do_not_fan_out_over_site_histories(spark, written):
    """Each pair among 60 sites matches on one reading unique to that pair. Two sites also share a meter."""
    pairs = enumerate(combinations(range(60), 2), start=100)
    coincidental_rows = [(site, "gas", ts, ts) for ts, pair in pairs for site in pair]
    shared_meter_rows = [
        (site, "gas", ts, ts) for ts in range(1, 24) for site in (0, 1)
    ]
    readings = create_small_df(
        spark,
        coincidental_rows + shared_meter_rows,
        "site_id bigint, channel string, ts double, value double",
    )
    assert collect_sorted(group_shared_meters(readings)) == [(0, 0, 2, 1), (1, 0, 2, 1)]
    assert (
        max(row_count for _, shuffles in written for row_count, _ in shuffles)
        < 2 * readings.count()
    )


def test_refresh_computes_control_totals_without_listing_files_on_driver(
    spark, odd_fleet, target, monkeypatch
):
    monkeypatch.delattr(DataFrameReader, "csv")
    totals = refresh_series(spark, odd_fleet, target, [DAILY_CSV]).select(
        *SERIES_KEYS, "line_count"
    )
    expected = collect_sorted(
        Target(spark, target).release().read("series").groupBy(*SERIES_KEYS).count()
    )
    assert expected and collect_sorted(totals) == expected


def test_literal_filters_avoid_regex_and_match_rlike_results(spark):
    labels = create_small_df(
        spark,
        [(text,) for text in ("gas", "gas\n", "a\ngas", "Gas", "", None)],
        "label string",
    )
    for pattern in ("gas", "^gas", r"gas\z", r"^gas\z", "^gas$", "g.s"):
        condition = RowFilter("label", pattern).condition
        assert ("RLIKE" in condition) == (pattern in ("^gas$", "g.s"))
        assert collect_sorted(labels.filter(condition)) == collect_sorted(
            labels.filter(labels["label"].rlike(pattern))
        )


def test_unskewed_recorder_scripts_use_one_shuffle_and_match_skewed_output(
    spark, fleet, written
):
    unskewed_result = collect_sorted(write_recorder_scripts(spark, fleet))
    [shuffles] = [shuffles for path, shuffles in written if "script_manifest" in path]
    assert len([row_count for row_count, _ in shuffles if row_count > len(SITES)]) == 1
    with settings(spark, {SKEW_THRESHOLD_KEY: "100"}):
        assert collect_sorted(write_recorder_scripts(spark, fleet)) == unskewed_result


def test_find_anchors_does_not_shuffle_hourly_history(spark, fleet, no_broadcasts):
    anchors = find_anchors(
        read_table(spark, fleet, "hourly_stats"),
        read_table(spark, fleet, "short_term_stats"),
    )
    assert count_shuffled_rows(anchors) < 1000
    assert collect_sorted(anchors) == [
        (site, 6, START_TS + 3600 * 299, 99, 99) for site in SITES
    ]


def test_cumulative_usage_is_computed_once_per_day_before_explode(spark):
    days = spark.range(1).selectExpr(
        "id AS site_id", "'gas' AS channel", "DATE '1970-01-02' AS usage_date"
    )
    hourly = estimate_hourly_readings(
        derive(
            days,
            opening="5D",
            spread="cast(sequence(site_id + 1, 24) AS array<double>)",
        )
    )
    assert collect_sorted(hourly) == [
        (0, "gas", 3600 * (24 + hour), 5 + sum(range(hour + 1)))
        for hour in range(1, 24)
    ]
    per_hour_plan, _, per_day_plan = (
        hourly._jdf.queryExecution().optimizedPlan().toString().partition("Generate")
    )
    assert "spread" not in per_hour_plan and "spread" in per_day_plan


def test_spike_removal_has_bounded_task_size(spark, fleet, no_broadcasts):
    assert max_rows_per_task(peel_reading_spikes(spark, fleet)) <= TASK_ROWS


def test_spike_removal_is_independent_of_task_size(
    spark, odd_fleet, crowded, monkeypatch
):
    expected = collect_sorted(peel_reading_spikes(spark, odd_fleet))
    monkeypatch.setattr(
        sizing, "ROWS_PER_TASK", read_table(spark, odd_fleet, "readings").count() // 8
    )
    assert (
        expected and collect_sorted(peel_reading_spikes(spark, odd_fleet)) == expected
    )


def test_downsampling_has_bounded_task_size(spark, fleet, any_crowding, monkeypatch):
    downsampled = thin_series_bounded(spark, fleet)
    assert collect_shuffle_stats(downsampled)[0][1] == 8000 / TASK_ROWS
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 8000)
    assert collect_sorted(downsampled) == collect_sorted(
        thin_series_bounded(spark, fleet)
    )


@pytest.mark.parametrize("bitmap_words", [1, 1024])
def test_exclude_keys_is_exact_and_avoids_full_shuffle(
    spark, no_broadcasts, monkeypatch, bitmap_words
):
    monkeypatch.setattr(relational, "BITMAP_WORDS", bitmap_words)
    df = spark.range(4000).selectExpr("nullif(id % 2000, 0) AS key")
    remaining = exclude_keys(
        df, create_small_df(spark, [(None,), (1,), (1,)], "key bigint"), ["key"]
    )
    assert count_shuffled_rows(remaining) < 400
    assert collect_sorted(remaining) == [
        (key,) for key in range(2, 2000) for _ in range(2)
    ]


def test_upsert_updates_only_specified_columns(spark):
    table = make_df(spark, "hourly_stats", [(1, 1, 6, 0, 10, 20, 30, 40)])
    changes = make_df(
        spark, "hourly_stats", [(None, 1, 6, ts, 11, 21, 31, None) for ts in (0, 3600)]
    ).drop("id", "mean")
    result = apply_changes(
        table,
        derive(changes, action="if(start_ts = 0, 'update', 'insert')"),
        updated=["sum"],
    )
    assert collect_sorted(result.drop("id")) == [
        (1, 6, 0, 10, 20, 31, 40),
        (1, 6, 3600, 11, 21, 31, None),
    ]


def test_rollback_does_not_shuffle_imported_rows(spark, no_broadcasts):
    """Site 1 has a long import, site 2 has an import and a backfilled outage, and site 3 has no sensor settings."""
    imported_flags = {
        1: [True] * 2000 + [False],
        2: [True, True, False, True],
        3: [True, False],
    }
    rows = [
        (site, 6, ts, ts + (not is_imported), ts, ts, None)
        for site in imported_flags
        for ts, is_imported in enumerate(imported_flags[site])
    ]
    hourly = make_df(spark, "hourly_stats", [(n, *row) for n, row in enumerate(rows)])
    sensors = make_df(
        spark, "sensors", [(site, "gas", 6, 1.0, 25.0, 1000.0) for site in (1, 2)]
    )
    remaining = withdraw(
        hourly,
        "hourly",
        plan_rollback(hourly, hourly.filter("false"), sensors, None),
        None,
    )
    assert count_shuffled_rows(remaining) < 200
    expected = [(1, 2000, 1), (2, 2, 1), (2, 3, 2), (3, 0, 0), (3, 1, 1)]
    assert collect_sorted(remaining.select("site_id", "start_ts", "sum")) == expected


def test_hourly_usage_has_bounded_task_size(spark, fleet, any_crowding):
    usage = channel_usage(
        read_table(spark, fleet, "hourly_stats"),
        key_by_sensor(read_table(spark, fleet, "sensors")),
    )
    # Allow 25 rows per 24 hours, since each day also gets a copy of the preceding hour's row.
    assert max_rows_per_task(usage) <= TASK_ROWS * 25 / 24
    assert collect_sorted(usage.groupBy("usage").count()) == [(1, 99 * len(SITES))]


def test_conflict_detection_has_bounded_task_size(spark, fleet, any_crowding):
    result = conflicting_readings(spark, fleet)
    assert max_rows_per_task(result) <= TASK_ROWS
    assert_tables_equal(result, run_sql_definition("conflicting_readings", fleet))


def test_stream_backfill_of_large_batch_has_bounded_task_size(spark, fleet, written):
    assert_tables_equal(
        stream_backfill(spark, fleet), run_sql_definition("stream_backfill", fleet)
    )
    for table in ("received_readings", "imported_hourly_stats"):
        [(row_count, partition_count)] = [
            max(shuffles) for path, shuffles in written if table in path
        ]
        assert row_count / partition_count <= TASK_ROWS
