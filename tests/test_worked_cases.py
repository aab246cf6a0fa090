"""Boundary-value tests for report rules, using small inputs and hand-calculated results."""

from datetime import date
from itertools import accumulate

import pytest

from meterspark.cli import find_jobs
from meterspark.functions.times import SECONDS_PER_DAY, HOUR
from meterspark.sources.targets import Target
from tests.support.tables import START_TS, collect_sorted, write_fleet

GRID_PEAK = "elec_feed_in_tariff_1"
GRID_OFF_PEAK = "elec_feed_in_tariff_2"
RETURNED = "elec_feed_out_tariff_1"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a fleet built from the given tables. Readings and statistics get sequential IDs in input order."""

    def run_job(job_name, *args, **tables):
        for name in tables.keys() & {"readings", "hourly_stats", "short_term_stats"}:
            tables[name] = [
                (row_id, *row) for row_id, row in enumerate(tables[name], start=1)
            ]
        return collect_sorted(
            find_jobs()[job_name](spark, write_fleet(tmp_path, **tables), *args)
        )

    return run_job


def staged(values_by_ts, site=1, channel="gas", resolution="high", load=1):
    return [
        (site, channel, resolution, ts, value, load)
        for ts, value in values_by_ts.items()
    ]


def recorded(ts, state=None, total=None, site=1, sensor=6):
    return site, sensor, ts, None, state, total, None


def make_sensor_setting(site=1, channel="gas", sensor=6, correction=1.0, cutoff=10.0):
    return site, channel, sensor, correction, 5.0, cutoff


def test_seam_report_counts_first_sum_between_zero_and_cutoff(run):
    first_sums = {1: 10.0, 2: 10.001, 3: -0.001, 4: None}
    assert run(
        "seam_report",
        readings=[
            row
            for site in first_sums
            for row in staged({HOUR - 1: 100, HOUR: 999}, site)
        ],
        sensors=[make_sensor_setting(site) for site in first_sums],
        hourly_stats=[
            recorded(HOUR, 112.5, total, site) for site, total in first_sums.items()
        ],
    ) == [
        (1, "gas", HOUR - 1, HOUR, 12.5, 10, 2.5),
        (2, "gas", HOUR - 1, HOUR, 12.5, 0, 12.5),
        (3, "gas", HOUR - 1, HOUR, 12.5, None, None),
        (4, "gas", HOUR - 1, HOUR, 12.5, None, None),
    ]


def test_provider_handovers_use_event_time_not_arrival_order(run):
    loads = (
        staged({200: 2.5, 300: 3}, load=1)
        + staged({100: 1, 199.5: 2}, load=2)
        + staged({301: 1}, load=3)
    )
    assert run("provider_handovers", readings=loads) == [
        (1, "gas", "high", 1, 2, 0, 0.5, 1),
        (1, "gas", "high", 3, 1, 1, -2, 0),
    ]


def test_peak_hours_are_7_to_23_local_time_except_sunday(run):
    def make_interval_readings(channel, *start_offsets):
        timestamps = [
            START_TS - HOUR + start + step
            for start in start_offsets
            for step in (0, HOUR)
        ]
        return staged(
            {ts: value for value, ts in enumerate(timestamps, start=1)}, channel=channel
        )

    readings = make_interval_readings(
        GRID_PEAK,
        7 * HOUR - 1,
        23 * HOUR,
        SECONDS_PER_DAY + 7 * HOUR,
        6 * SECONDS_PER_DAY + 12 * HOUR,
    )
    readings += make_interval_readings(
        GRID_OFF_PEAK, 23 * HOUR - 1, 5 * SECONDS_PER_DAY + 12 * HOUR
    )
    sensors = [
        make_sensor_setting(channel=GRID_PEAK),
        make_sensor_setting(channel=GRID_OFF_PEAK, sensor=7),
    ]
    sites = [(1, None, None, "Europe/Paris")]
    assert run("swapped_tariffs", readings=readings, sensors=sensors, sites=sites) == [
        (1, 0.25, 1, True)
    ]


def test_meter_is_stuck_after_two_days_of_constant_positive_state(run):
    states = {
        1: [5] * 49,
        2: [5] * 48,
        3: [0] * 49,
        4: [5] * 49 + [6],
        5: [5] * 30 + [None] + [5] * 30,
    }
    rows = [
        recorded(n * HOUR, state, sensor=sensor)
        for sensor in states
        for n, state in enumerate(states[sensor])
    ]
    assert run("stuck_meters", hourly_stats=rows) == [
        (1, 1, 0, 2 * SECONDS_PER_DAY, 5, 49, True),
        (1, 4, 0, 2 * SECONDS_PER_DAY, 5, 49, False),
    ]


def test_detects_gaps_longer_than_one_and_a_half_typical_intervals(run):
    readings = staged({0: 0, 10: 1, 20: 2, 35: 3, 51: 2.5, 76: 9, 101: 9}) + staged(
        {0: 0, 900: 1}, site=2
    )
    assert [row[3:] for row in run("reading_gaps", readings=readings)] == [
        (35, 51, 10, 1, -0.5),
        (51, 76, 10, 2, 6.5),
        (76, 101, 10, 2, 0),
    ]


def test_assigns_first_matching_outcome_to_each_reading(run):
    readings = staged({100: 1, 100.4: 2, 200: None, 299: 3, 299.5: 4}) + staged(
        {99: 0, 100: 1}, resolution="low"
    )
    tables = {
        "readings": readings + staged({1: None}, site=2),
        "hourly_stats": [recorded(300, 4, 0)],
    }
    assert run(
        "import_row_accounting",
        sensors=[make_sensor_setting(), make_sensor_setting(site=2, correction=0.0)],
        **tables,
    ) == [
        (1, "gas", "already_recorded", 1),
        (1, "gas", "baseline", 1),
        (1, "gas", "duplicate", 1),
        (1, "gas", "incomplete", 1),
        (1, "gas", "inserted", 2),
        (1, "gas", "low_superseded", 1),
        (2, "gas", "no_settings", 1),
    ]


def test_trailing_load_averages_available_hours_in_one_day_window(run):
    consumption_sums = {0: 0, 1: 10, 2: 20.001, 23: 30, 24: 32, 25: 36}
    rows = [
        recorded(hour * HOUR, total=total) for hour, total in consumption_sums.items()
    ]
    assert run(
        "fleet_load_curve",
        hourly_stats=[
            *rows,
            recorded(0, total=0, sensor=7),
            recorded(HOUR, total=500, sensor=7),
        ],
        sensors=[
            make_sensor_setting(channel=GRID_PEAK),
            make_sensor_setting(channel=RETURNED, sensor=7, cutoff=1000.0),
        ],
        stats_meta=[(1, 6, "taken", "kWh"), (1, 7, "given", "Wh")],
    ) == [
        ("unknown", HOUR, 1, 10, 0.5, 9.5, 10),
        ("unknown", 24 * HOUR, 1, 2, 0, 2, 6),
        ("unknown", 25 * HOUR, 1, 4, 0, 4, 3),
    ]


def test_usage_is_assigned_to_month_by_hour_start(run):
    sums = {6: (2, 5), 7: (4000, 4500), 8: (250, 250), 9: (1, 2)}
    channels = {
        6: (GRID_PEAK, "kWh"),
        7: (RETURNED, "Wh"),
        8: ("water", "L"),
        9: ("gas", "kWh"),
    }
    assert run(
        "monthly_energy_balance",
        hourly_stats=[
            recorded(START_TS + (n - 1) * HOUR, 99, sums[sensor][n], sensor=sensor)
            for sensor in sums
            for n in (0, 1)
        ],
        sensors=[
            make_sensor_setting(channel=channel, sensor=sensor, cutoff=1e6)
            for sensor, (channel, _) in channels.items()
        ],
        stats_meta=[
            (1, sensor, channel, unit) for sensor, (channel, unit) in channels.items()
        ],
    ) == [
        (1, date(2023, 12, 1), 2, 4, 0, 0, 0.25, -2),
        (1, date(2024, 1, 1), 3, 0.5, 0, 0, 0, 2.5),
    ]


def test_suggests_correction_when_ratio_is_within_one_percent_of_power_of_1000(run):
    values = {1: 2_018_000, 2: 2_022_000, 3: 2000, 4: 2}
    assert run(
        "suggest_corrections",
        readings=[
            row for site, value in values.items() for row in staged({HOUR: value}, site)
        ],
        sensors=[make_sensor_setting(site, correction=2.0) for site in values],
        hourly_stats=[recorded(0, 1000, site=site) for site in values],
    ) == [(1, "gas", 6, 1, 2, 2000), (4, "gas", 6, 1, 2, 0.002)]


def test_gap_filling_is_capped_at_closing_sum_and_idempotent(spark, tmp_path, run):
    # After the baseline at hour 1: an increase of 1, a meter reset to 2, a spike, a decrease, and an increase of 9.
    values = {
        HOUR - 1: 90,
        HOUR: 100,
        2 * HOUR: 101,
        2 * HOUR + 1: 2,
        3 * HOUR + 5: 50,
        4 * HOUR: 6,
        7 * HOUR: 15,
    }
    tables = {
        "readings": [
            row for site in (1, 2) for row in staged({**values, 5 * HOUR: 6}, site)
        ],
        "sensors": [make_sensor_setting(1), make_sensor_setting(2)],
        "hourly_stats": [
            *(
                recorded(hour * HOUR, total=total)
                for hour, total in ((0, 20), (4, None), (7, 25))
            ),
            *(
                recorded(hour * HOUR, total=total, site=2)
                for hour, total in ((0, 20), (7, 19))
            ),
        ],
    }
    first_result = run("fill_recorded_gaps", str(tmp_path), **tables)
    inserted = [
        (site, ts // HOUR, state, total)
        for site, _, ts, _, state, total, _, is_new in first_result
        if is_new
    ]
    assert inserted == [(1, 1, 101, 21), (1, 2, 2, 23), (1, 3, 6, 23), (1, 6, 15, 25)]
    unfilled_gaps_df = (
        Target(spark, str(tmp_path))
        .release()
        .read("open_gaps")
        .select("site_id", "open_hours", "issue")
    )
    assert collect_sorted(unfilled_gaps_df) == [
        (1, 2, "partly_filled"),
        (2, 6, "falling_sum"),
    ]
    assert run("fill_recorded_gaps", str(tmp_path), **tables) == [
        (*row[:-1], False) for row in first_result
    ]


def make_hourly_rows(sums, start_ts=START_TS, **sensor):
    """Build consecutive hourly statistics rows with the given sums."""
    return [
        recorded(start_ts + hour * HOUR, None, total, **sensor)
        for hour, total in enumerate(sums)
    ]


def test_rerun_double_counts_sum_following_null_sum(run):
    hourly_with_null_sums = [
        row for site in (2, 3) for row in make_hourly_rows([2, None, 3], 0, site=site)
    ]
    assert run(
        "backfill_rerun_check",
        readings=staged({0: 100, HOUR: 102}),
        sensors=[
            make_sensor_setting(1),
            make_sensor_setting(2),
            make_sensor_setting(3, correction=0.0),
        ],
        hourly_stats=[recorded(2 * HOUR, 105, 3), *hourly_with_null_sums],
    ) == [(1, 6, 2, 0, 0, None), (2, 6, 3, 0, 1, 2 * HOUR), (3, 6, 3, 0, 0, None)]


def test_offset_is_computed_only_at_latest_common_timestamp(run):
    hourly = (
        make_hourly_rows([10, 12.0000015], 0, sensor=1)
        + make_hourly_rows([10, None], 0, sensor=2)
        + make_hourly_rows([1], 0, sensor=4)
    )
    short_term = make_hourly_rows([1, 2, 3], 0, sensor=1) + make_hourly_rows(
        [1, 2], 0, sensor=2
    )
    short_term += make_hourly_rows([1], 300, sensor=3) + make_hourly_rows(
        [None], 0, sensor=4
    )
    assert run(
        "short_term_offsets", hourly_stats=hourly, short_term_stats=short_term
    ) == [
        (1, 1, HOUR, 12.0000015, 2, 10.000002, 3),
        (1, 2, HOUR, None, 2, None, 2),
        (1, 3, None, None, None, None, 1),
    ]


def test_coverage_counts_all_rows_and_picks_smaller_typical_interval_on_tie(run):
    readings = staged(
        {0: 1, 10: 2, 20: 3, 25: 4, 30: 5, None: 6, 40: None, -1: 7}
    ) + staged({29.5: 9}, load=2)
    assert run(
        "series_coverage", readings=readings + staged({None: None}, resolution="low")
    ) == [
        (1, "gas", "high", 9, 2, 2, 5, 0, 30, 5),
        (1, "gas", "low", 1, 1, 1, 0, None, None, None),
    ]


def test_duplicate_readings_conflict_only_when_values_differ(run):
    readings = (
        staged({10: 1, 20: 5})
        + staged({9.5: 1.0005, 20: 5, 10.5: 7})
        + staged({10.4: 1, 10: None})
    )
    assert run("conflicting_readings", readings=readings) == [
        (1, "gas", "high", 10, 3, 2, 1, 1, 0.001)
    ]


def test_reconciliation_tolerates_one_percent_and_flags_wrong_unit_at_500x(run):
    values = dict(enumerate([99, 101, 101.001, 50_000, 0.2, 0.201, 0], start=1))
    result = run(
        "overlap_reconciliation",
        readings=[
            row
            for site, value in values.items()
            for row in staged({0: 5, HOUR: value}, site)
        ],
        sensors=[make_sensor_setting(site) for site in values],
        hourly_stats=[recorded(0, 100, site=site) for site in values],
    )
    assert [
        (site, pair_count, abs_diff, verdict)
        for site, _, pair_count, abs_diff, _, verdict in result
    ] == [
        *((1, 1, 1, "agrees"), (2, 1, 1, "agrees"), (3, 1, 1.001, "differs")),
        *(
            (4, 1, 49_900, "wrong_unit"),
            (5, 1, 99.8, "wrong_unit"),
            (6, 1, 99.799, "differs"),
        ),
    ]


def test_counts_staged_timestamps_strictly_inside_each_gap(run):
    readings = staged(
        {HOUR + 0.4: 1, HOUR + 0.5: 1, 2 * HOUR: 1, 2 * HOUR + 1: None, 3 * HOUR: 1}
    )
    assert run(
        "recorded_gaps_fillable",
        readings=readings + staged({2 * HOUR: 1}, resolution="low"),
        sensors=[make_sensor_setting()],
        hourly_stats=[
            *make_hourly_rows([1, 2, None, 4.5], 0),
            recorded(4 * HOUR + 1, None, 5),
        ],
    ) == [
        (1, "gas", HOUR, 3 * HOUR, 2.5, 2),
        (1, "gas", 3 * HOUR, 4 * HOUR + 1, 0.5, 0),
    ]


def test_settings_audit_returns_one_row_per_issue(run):
    sensors = [
        (1, "gas", 1, 1),
        (1, "water", 2, 0),
        (1, GRID_PEAK, 3, 1),
        (1, GRID_OFF_PEAK, 3, 1),
        (2, "gas", 1, 1),
    ]
    catalogue = [(1, 1, "a", "m³"), (1, 2, "b", "L"), (1, 3, "c", "kwh")]
    assert run(
        "audit_sensor_settings",
        sensors=[(*row, 25, 1000) for row in sensors],
        stats_meta=catalogue,
    ) == [
        *(
            (1, GRID_PEAK, "shared_sensor", 3, "kwh"),
            (1, GRID_PEAK, "wrong_unit", 3, "kwh"),
        ),
        *(
            (1, GRID_OFF_PEAK, "shared_sensor", 3, "kwh"),
            (1, GRID_OFF_PEAK, "wrong_unit", 3, "kwh"),
        ),
        *(
            (1, "water", "bad_correction", 2, "L"),
            (1, "water", "unusual_cutoffs", 2, "L"),
        ),
        (2, "gas", "not_in_catalogue", 1, None),
    ]


def test_upload_overlap_is_detected_per_site_and_ignores_footers(run):
    def make_upload(file_id, site, *hours):
        lines = "".join(f"1/1/2024 {hour}:00,1\n" for hour in (*hours, 9))
        return (
            file_id,
            site,
            "inverter_csv",
            "a.txt",
            f"Date/Time,Energy Produced (Wh)\n{lines}",
        )

    files = [
        make_upload(1, 1, 1, 2),
        make_upload(2, 1, 2, 1, 1),
        make_upload(3, 1, 2, 3),
        make_upload(4, 2, 1, 2),
        make_upload(5, 1, 4),
    ]
    assert run("overlapping_interval_uploads", text_exports=files) == [
        (1, 2, 1, "inverter_csv", 2, START_TS + HOUR, START_TS + 2 * HOUR, True),
        *(
            (
                file_id,
                3,
                1,
                "inverter_csv",
                1,
                START_TS + 2 * HOUR,
                START_TS + 2 * HOUR,
                False,
            )
            for file_id in (1, 2)
        ),
    ]


def test_search_suggests_shortest_name_containing_query(run):
    catalogue = [
        (1, 1, "sensor.Gas_total", "m³"),
        (1, 2, "sensor.gas_b", "L"),
        (1, 3, "sensor.gas_a", "m³"),
    ]
    queries = [" GAS ", "sensor.gas_a", "g_s", None, "  "]
    requests = [
        (request_id, 1, "gas", query, None, None, None, None)
        for request_id, query in enumerate(queries, start=1)
    ]
    assert run(
        "search_sensor_catalogue",
        sensor_requests=requests,
        stats_meta=[*catalogue, (2, 1, "gas", "L")],
    ) == [
        (1, 1, 3, 2, "sensor.gas_b", "L"),
        *((request_id, 1, 0, None, None, None) for request_id in (3, 4, 5)),
    ]


def test_year_over_year_ratio_is_null_without_prior_year_usage(run):
    sums = {
        -365 * SECONDS_PER_DAY: 4,
        -365 * SECONDS_PER_DAY + HOUR: 6,
        -334 * SECONDS_PER_DAY: 6,
        0: 9,
        SECONDS_PER_DAY: 15,
        31 * SECONDS_PER_DAY: 16,
    }
    hourly = [
        recorded(START_TS + offset, None, total) for offset, total in sums.items()
    ]
    assert run(
        "year_over_year_usage", sensors=[make_sensor_setting()], hourly_stats=hourly
    ) == [
        (1, "gas", date(2023, 1, 1), 6, 1, None, None, None),
        (1, "gas", date(2023, 2, 1), 0, 1, None, None, None),
        (1, "gas", date(2024, 1, 1), 9, 2, 6, 1, 1.5),
        (1, "gas", date(2024, 2, 1), 1, 1, 0, 1, None),
    ]


def test_usage_by_district_and_dwelling_includes_all_subtotals(run):
    assert run(
        "usage_by_district_and_dwelling",
        sites=[(1, "N", "flat", None), (2, "N", None, None)],
        sensors=[
            make_sensor_setting(1, GRID_PEAK),
            make_sensor_setting(2, GRID_PEAK, cutoff=500.0),
            make_sensor_setting(3, GRID_PEAK),
        ],
        stats_meta=[(1, 6, "a", "kWh"), (2, 6, "a", "Wh"), (3, 6, "a", "kWh")],
        hourly_stats=make_hourly_rows([0, 1, 3])
        + make_hourly_rows([0, 500], site=2)
        + make_hourly_rows([0, 10, 20.001], site=3),
    ) == [
        ("both", "N", "flat", 1, 3, 36),
        ("both", "N", "unknown", 1, 0.5, 12),
        ("both", "unknown", "unknown", 1, 10, 240),
        ("district", "N", "all", 2, 3.5, 24),
        ("district", "unknown", "all", 1, 10, 240),
        ("dwelling", "all", "flat", 1, 3, 36),
        ("dwelling", "all", "unknown", 2, 10.5, 126),
        ("fleet", "all", "all", 3, 13.5, 36),
    ]


def test_peak_hours_sum_both_tariffs_and_break_ties_by_earliest_hour(run):
    hourly = make_hourly_rows(
        [0, 9, 11, 14, 17, 28, 29], START_TS - 2 * HOUR
    ) + make_hourly_rows([0, 1.5], START_TS - HOUR, sensor=7)
    assert run(
        "monthly_peak_hours",
        sensors=[
            make_sensor_setting(channel=GRID_PEAK),
            make_sensor_setting(channel=GRID_OFF_PEAK, sensor=7),
        ],
        stats_meta=[(1, 6, "a", "kWh"), (1, 7, "b", "kWh")],
        hourly_stats=hourly,
    ) == [
        (1, date(2023, 12, 1), 1, START_TS - HOUR, 9),
        (1, date(2024, 1, 1), 1, START_TS, 3.5),
        (1, date(2024, 1, 1), 2, START_TS + HOUR, 3),
        (1, date(2024, 1, 1), 3, START_TS + 2 * HOUR, 3),
    ]


def test_month_start_uses_latest_reading_at_or_before_midnight(run):
    february = START_TS + 31 * SECONDS_PER_DAY
    march = START_TS + 60 * SECONDS_PER_DAY
    readings = staged({START_TS: 1, february + 1: 2, march: 3}) + staged(
        {START_TS + 1: 1, february - 1: 2}, site=2
    )
    assert run(
        "month_start_readings",
        readings=readings,
        sensors=[make_sensor_setting(1), make_sensor_setting(2)],
    ) == [
        (1, "gas", date(2024, 1, 1), START_TS, 1, 0),
        (1, "gas", date(2024, 2, 1), START_TS, 1, 31 * SECONDS_PER_DAY),
        (1, "gas", date(2024, 3, 1), march, 3, 0),
    ]


def test_series_with_at_least_one_percent_of_rows_is_heavy_hitter(run):
    readings = (
        staged({None: None}) * 983
        + staged({0: 1}, site=2) * 10
        + staged({0: 1}, site=3) * 7
    )
    heavy_hitters = run("approx_heavy_series", readings=readings)
    assert heavy_hitters == [
        (1, "gas", "high", 983, 1000),
        (2, "gas", "high", 10, 1000),
    ]


def test_heating_model_requires_seven_complete_days_and_uses_18_degree_base(run):
    sums = list(accumulate((1 + hour // 24 / 2 for hour in range(7 * 24)), initial=0))
    hourly = make_hourly_rows(sums, START_TS - HOUR) + make_hourly_rows(
        sums[:-1], START_TS - HOUR, site=2
    )
    for day, mean in enumerate([25, 17, 16, 15, 14, 13, 12]):
        hourly += [
            (site, 20, START_TS + day * SECONDS_PER_DAY, None, None, None, mean)
            for site in (1, 2)
        ]
    catalogue = [(site, 20, "outside", "°C") for site in (1, 2)]
    [fit] = run(
        "gas_temperature_model",
        sensors=[make_sensor_setting(1), make_sensor_setting(2)],
        stats_meta=catalogue,
        hourly_stats=hourly,
    )
    assert fit == pytest.approx((1, 7, 24, 12, 0), abs=1e-6)


def test_flags_hours_with_modified_z_score_above_three_and_a_half(run):
    usages_by_sensor = {
        6: [1, 2, 3, 4, 5, 14.378, 14.379],
        7: [1, 2, 3, 4, 5, 999],
        8: [1] * 6 + [999],
    }
    hourly = [
        row
        for sensor, usages in usages_by_sensor.items()
        for day, usage in enumerate(usages)
        for row in make_hourly_rows(
            [0, usage], START_TS + day * SECONDS_PER_DAY, sensor=sensor
        )
    ]
    [outlier] = run("unusual_usage_hours", hourly_stats=hourly)
    assert outlier == pytest.approx(
        (
            1,
            6,
            START_TS + 6 * SECONDS_PER_DAY + HOUR,
            14.379,
            4,
            2,
            0.6745 * 10.379 / 2,
        ),
        abs=1e-6,
    )


def test_invalid_line_is_quarantined_with_first_matching_reason(run):
    lines = [
        "OpnameDatum;StandDal",
        "2024-1-1;1",
        "",
        ";x",
        "2024-2-30;x",
        "2100-1-1;x",
        "2099-12-31;1,5",
        "2024-1-2;",
    ]
    files = [
        (1, 1, "daily_csv", "a.txt", "\r\n".join(lines)),
        (2, 1, "daily_csv", "b.csv", "Other;StandDal\n;x"),
    ]
    reasons = enumerate(
        ["missing_time", "invalid_time", "out_of_range", "bad_number"], start=4
    )
    expected = [
        (1, line_no, 1, "daily_csv", reason, lines[line_no - 1])
        for line_no, reason in reasons
    ]
    assert run("quarantine_export_rows", text_exports=files) == expected


def test_baseline_is_first_imported_reading_or_falls_back_to_first_null_sum_hour(run):
    readings = staged({0: 1}, resolution="low") + staged({HOUR: 2})
    readings += staged({2 * HOUR: 1}, 2, resolution="low") + staged({HOUR: 2}, 2)
    assert run(
        "import_boundaries",
        readings=readings,
        sensors=[
            make_sensor_setting(1),
            make_sensor_setting(2),
            make_sensor_setting(3),
            make_sensor_setting(4, correction=0.0),
        ],
        hourly_stats=make_hourly_rows([1], 5 * HOUR)
        + make_hourly_rows([1, None], HOUR, site=2),
    ) == [
        (1, "gas", 6, 0, HOUR, 5 * HOUR, 0),
        (2, "gas", 6, 2 * HOUR, HOUR, HOUR, 2 * HOUR),
        (3, "gas", 6, None, None, None, None),
    ]
