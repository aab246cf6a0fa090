"""Generate a small synthetic fleet with many edge cases: ties, gaps, nulls and deliberately corrupt files."""

import json
import math
from collections.abc import Iterator
from pathlib import Path
from random import Random

from meterspark.functions.times import SECONDS_PER_DAY, HOUR, MAX_VALID_TS
from meterspark.operators.crowding import SKEW_THRESHOLD_KEY
from meterspark.schemas import CHANNELS
from tests.support.files import make_archive, database, make_workbook
from tests.support.tables import write_fleet

# This threshold marks the larger sites as skewed, so both the skewed and non-skewed code paths are exercised.
SKEW_CONF = {SKEW_THRESHOLD_KEY: "150"}

# Recording starts on 2024-03-24 so that the data spans a month boundary and a DST transition.
RECORDING_START_TS = 1711238400
THERMOMETER_ID = 20
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)

SITES = [
    (1, "Noord", "flat", "Europe/Amsterdam"),
    (2, "Noord", None, "Asia/Kolkata"),
    (3, None, "flat", "Atlantis/Capital"),
    (4, "all", "unknown", None),
    (6, "Zuid-Oost", "terraced", "America/New_York"),
]
SENSORS = [
    *(
        (1, channel, sensor, 1000.0, 25.0, 1000.0)
        for sensor, channel in enumerate(CHANNELS, start=1)
    ),
    (2, "elec_feed_in_tariff_1", 1, 1.0, 25.0, 2.5),
    (2, "elec_feed_in_tariff_2", 2, 8.0, 1000.0, 25.0),
    (2, "elec_solar", 5, 1.0, 25.0, 1000.0),
    (2, "gas", 6, 0.001, 25000.0, 1000000.0),
    (2, "heat", 9, 3.0, 25.0, 1000.0),
    (3, "elec_feed_in_tariff_1", 1, 1.0, 25.0, 1000.0),
    (3, "elec_feed_in_tariff_2", 1, 1.0, 25.0, 1000.0),
    (3, "water", 7, 0.0, 25.0, 1000.0),
    (4, "gas", 6, 1.0, 25.0, 1000.0),
    (4, "water", 99, -1.0, 25.0, 1000.0),
    (5, "elec_feed_in_tariff_1", 1, 1.0, 0.025, 1.0),
    (6, "gas", 6, 1.0, 25.0, 1000.0),
]
WRONG_UNIT_SENSOR = (14, "water", 7, 1.0, 25.0, 1000.0)
UNITS = {
    1: "kWh",
    2: "Wh",
    3: "MWh",
    4: "kwh",
    5: "kWh",
    6: "m³",
    7: "L",
    9: None,
    THERMOMETER_ID: "°C",
}
SENSOR_NAMES = {
    1: "sensor.grid_1",
    2: "sensor.Grid_2",
    3: "sensor.grid_1",
    5: "sensor.ÉCO_100%",
    6: "sensor.gas",
    7: "sensor.tap",
}
CATALOGUE = [
    (site, sensor, SENSOR_NAMES.get(sensor), unit)
    for site in range(1, 6)
    for sensor, unit in UNITS.items()
]
SENSOR_SEARCH_TERMS = (
    "sensor.grid_1",
    "sensor.gas",
    "sensor.tap",
    " GRID_ ",
    "grid.1",
    "éco",
    "ÉCO",
    "%",
    "_",
    " ",
    None,
    "sensor.gas.old",
)


def _simulate_meter(
    rng: Random, start: float, steps: tuple[float, ...], anomaly_rate: float
) -> Iterator[float | None]:
    """Yield cumulative meter readings with random resets, spikes, dips and missing values."""
    reading = start
    while True:
        reading = round(reading + rng.choice(steps), 4)
        if rng.random() > anomaly_rate:
            yield reading
        elif rng.random() < 0.2:
            reading = rng.choice((0.0, 3.5, 25.0))
            yield reading
        else:
            yield rng.choice(
                (
                    *MISSING_VALUES,
                    0.0,
                    -4.0,
                    round(reading + 1000, 4),
                    round(reading + 5e6, 4),
                    round(reading - 1, 4),
                )
            )


def _make_readings(rng: Random) -> list[tuple]:
    rows = []
    for site, channel, _, correction, *_ in [*SENSORS, (7, "_odd/name 1+1.", 0, 1.0)]:
        num_points = 110 if site < 3 else 25
        meter = _simulate_meter(
            rng, 100.0, (0.0, 0.0005, 0.5, 1.2345, 2.5, 0.5 * max(correction, 1)), 0.12
        )
        ts = RECORDING_START_TS - 500 * SECONDS_PER_DAY
        for resolution, intervals in (
            (
                "low",
                (
                    SECONDS_PER_DAY,
                    SECONDS_PER_DAY,
                    SECONDS_PER_DAY,
                    2 * SECONDS_PER_DAY,
                    10 * SECONDS_PER_DAY,
                ),
            ),
            ("high", (1800, HOUR, HOUR, HOUR, 5400)),
        ):
            if resolution == "high":
                ts = RECORDING_START_TS - num_points * HOUR // 2
            if site == 6 and resolution == "high":
                resolution, ts = "low", 1713139200 - 5 * HOUR
            for _ in range(num_points):
                ts += rng.choice(intervals)
                for _ in range(rng.choice((1, 1, 1, 1, 2, 3))):
                    jitter = rng.choice((0, 0, 0, 0, 0.25, 0.5, -0.5))
                    rows.append(
                        (
                            site,
                            channel,
                            resolution,
                            ts + jitter,
                            next(meter),
                            rng.choice((1, 1, 2, 3)),
                        )
                    )
        rows += [
            (site, channel, "low", edge_ts, 7.0, 4)
            for edge_ts in (*MISSING_VALUES, -0.5, -0.25, RECORDING_START_TS)
        ]
        rows += [
            (site, channel, "high", future_ts, 8.0, 5)
            for future_ts in (MAX_VALID_TS + 0.5, RECORDING_START_TS * 1000)
            if site < 3
        ]
        rows.append(
            (
                site,
                channel,
                "mid_dle",
                RECORDING_START_TS - 900 * SECONDS_PER_DAY,
                9.0,
                6,
            )
        )
    for sites, start, count in (
        ((1, 8), 0, 24),
        ((8, 9), 30, 30),
        ((10, 11, 12), 70, 25),
        ((9, 13), 100, 23),
    ):
        rows += [
            (site, "gas", "mid_dle", 1e9 + n, 1.0 + n, 7)
            for site in sites
            for n in range(start, start + count)
        ]
    rows += [
        (*WRONG_UNIT_SENSOR[:2], "high", RECORDING_START_TS + n * HOUR, 5000.0 + n, 8)
        for n in range(4)
    ]
    rng.shuffle(rows)
    rows_with_ids = [(reading_id, *row) for reading_id, row in enumerate(rows)]
    return rows_with_ids + rng.sample(rows_with_ids, 60)


def _make_statistics(rng: Random) -> tuple[list[tuple], list[tuple]]:
    hourly, short_term = [], []
    for site, sensor in sorted(
        {(site, sensor) for site, _, sensor, *_ in SENSORS if site != 6} | {(1, 30)}
    ):
        anomaly_rate, num_hours = (0.004, 290) if site == 1 else (0.15, 60)
        states = _simulate_meter(
            rng, 120.0, (0.0,) if sensor == 30 else (0.0, 0.25, 1.5), anomaly_rate
        )
        sums = _simulate_meter(
            rng, rng.choice((0.0, 2000.0)), (0.001, 0.0105, 0.4, 0.7, 2.5), anomaly_rate
        )
        for hour in range(num_hours):
            add_unaligned_row = rng.random() < 0.04 or hour in (8, 9)
            if not add_unaligned_row and rng.random() < anomaly_rate:
                continue
            for minutes in (0, 30) if add_unaligned_row else (0,):
                ts = RECORDING_START_TS + hour * HOUR + minutes * 60.0125
                hourly.append(
                    (
                        site,
                        sensor,
                        ts,
                        rng.choice((ts + HOUR, None)),
                        next(states),
                        next(sums),
                        None,
                    )
                )
        start_ts = (
            RECORDING_START_TS + (num_hours - 3) * HOUR + (7 if sensor == 2 else 0)
        )
        for ts in (
            *range(start_ts - 3 * SECONDS_PER_DAY, start_ts, 7 * HOUR),
            *range(start_ts, start_ts + 5 * HOUR, 300),
        ):
            if rng.random() > 0.1:
                state = rng.choice(
                    (next(states), next(states), next(states), 1.0, 5000.0)
                )
                short_term.append(
                    (
                        site,
                        sensor,
                        ts,
                        ts + 300,
                        state,
                        next(sums),
                        rng.choice((None, 1.5, 4.0)),
                    )
                )
    hourly += [
        (14, 7, RECORDING_START_TS + hour * HOUR, None, 5.0, 0.0, None)
        for hour in range(2)
    ]
    for hour in range(290):
        hourly.append(
            (
                1,
                THERMOMETER_ID,
                RECORDING_START_TS + hour * HOUR,
                None,
                None,
                None,
                hour / 12 - rng.random(),
            )
        )
    return tuple(
        [(3 * row_id, *row) for row_id, row in enumerate(rows)]
        for rows in (hourly, short_term)
    )


def _make_snapshot(
    rng: Random, hourly: list[tuple], short_term: list[tuple]
) -> list[tuple]:
    snapshot = [
        (4, 6, "weekly", 1.0, None, None, None),
        (9, 9, "hourly", 1.0, None, None, None),
    ]
    for grain, rows in (("hourly", hourly), ("short_term", short_term)):
        for _, site, sensor, ts, created_ts, state, total, _ in rows:
            if (
                site == 2
                and (sensor, grain) != (1, "short_term")
                and rng.random() < 0.9
            ):
                ts -= rng.choice((0, 0, 0, 0, 1))
                snapshot.append(
                    (
                        site,
                        sensor,
                        grain,
                        ts,
                        created_ts,
                        state,
                        rng.choice((total, total, None, 0.1)),
                    )
                )
    return snapshot + snapshot[::7]


def _make_solar_json(*elements: object) -> str:
    return json.dumps({"energy": {"values": elements}}, indent=1)


def _make_text_exports() -> list[tuple]:
    daily = "OpnameDatum;StandNormaal;StandDal\n2024-1-5;10;20\n2024-01-06; 11 ;n/a\n2024-1-6;12\n"
    dst_rows = "".join(
        f'{day} {hour}:30,"1,00{hour}",3\n'
        for day in ("3/26/2023", "10/29/2023")
        for hour in (1, 2, 2, 3)
    )
    hourly_rows = "".join(
        f"1/{day}/2024 {hour}:00,0.0005,{hour}\n"
        for day in range(1, 9)
        for hour in range(24)
    )
    inverter_template = (
        "Date/Time,Energy Produced (Wh),Imported from Grid (Wh)\n{}Total,-,-\n\n"
    )
    noon_rows = [
        {"date": f"2024-1-5 12:{minute}:00", "value": 0.1}
        for minute in (15, 30, 30, 45)
    ]
    return [
        (1, "daily_csv", "a.csv", daily),
        (1, "daily_csv", "again.csv", daily),
        (
            1,
            "daily_csv",
            "b.csv",
            "\ufeff\r\nTerugleveringDal;OpnameDatum\r\n\r\n1e3;2099-12-31\r\n1e999;1970-1-1\r\n1;2100-1-1\r",
        ),
        (
            1,
            "daily_csv",
            "c.csv",
            "OpnameDatum;StandDal\n;1\n2023-2-29;1\n24-1-1;1\n1969-12-31;1\n2024-1-7;1d\n2024-1-8; \n;\n",
        ),
        (2, "daily_csv", "a.csv", daily),
        (2, "daily_csv", "b.CSV", ""),
        (3, "daily_csv", "a.csv", "<html>Sign in again</html>"),
        (3, "daily_csv", "b.csv", ""),
        (
            1,
            "coop_csv",
            "a.csv",
            '"saldo; dag";datum;"afname stand dal"\n"say ""a;b""";5-1-2024;"7"\n;06-01-2024;NaN',
        ),
        (1, "coop_csv", "header.csv", 'datum;"invoeding stand dal"'),
        (
            2,
            "grid_csv",
            "a.csv",
            "meternummer,meterreadingdate,reading1,reading2\n"
            "E1,5-1-2024,1,2\nG1,5-1-2024,.5,\n G1,5-1-2024,4,\n,5-1-2024,5,x\n",
        ),
        (
            1,
            "interval_csv",
            "a.csv",
            "Datum,Type,Piek,Verbruik\n2024-01-05T01:00:00+01:00,Elektriciteit,TRUE,0.1\n"
            "2024-01-05T00:00:00Z,Elektriciteit en Gas,true or false,0.2\n2024-01-05T06:30:00+0530,Gas,,--\n"
            "2024-01-05T02:00:00,Gas,,1\n1970-01-01T00:30:00+01:00,Gas,,1\n2024-01-05T03:00:00-00:30,gas,,1\n",
        ),
        *(
            (site, "inverter_csv", "a.csv", inverter_template.format(dst_rows))
            for site in (1, 2, 3, 5)
        ),
        *(
            (1, "inverter_csv", f"{stem}.csv", inverter_template.format(hourly_rows))
            for stem in "bcd"
        ),
        (1, "inverter_csv", "cut off.csv", inverter_template.format(hourly_rows)[:200]),
        (
            1,
            "custom_csv",
            "a.csv",
            "Log\n\nDay;Clock;Register;Status;Reading;Factor\n5.1.2024;0:00;power and water;;1,1;0,1\n"
            "5.1.2024;1:00;power;re-estimated;2;1\n5.1.2024;;water;ok;3;1\n5.1.2024;2:00;water;Void;4,5;x\n"
            "5.1.2024;3:00;water;ok;4.5;1\n5.1.2024;25:00;water;ok;5;1\nEnd\n",
        ),
        (
            1,
            "solar_json",
            "a.json",
            _make_solar_json(
                *noon_rows, {"date": "2024-1-5 13:00:00"}, {"date": None}, 7, None
            ),
        ),
        (
            1,
            "solar_json",
            "b.json",
            _make_solar_json(noon_rows[1], {"date": "2024-1-5 14:00:00", "value": [1]}),
        ),
        (1, "solar_json", "trailing.json", _make_solar_json(*noon_rows) + "}"),
        (1, "solar_json", "cut off.json", _make_solar_json(*noon_rows)[:-3]),
        (
            1,
            "solar_json",
            "quotes.json",
            _make_solar_json(*noon_rows).replace('"', "'"),
        ),
        (1, "solar_json", "error.json", '{"energy": {"values": "none"}}'),
        (2, "solar_json", "a.json", _make_solar_json({"date": "2024-1-5 13:00:00"})),
        (
            3,
            "solar_json",
            "a.json",
            _make_solar_json({"date": "2024-1-5 13:00:00", "value": None}),
        ),
        (4, "solar_json", "a.txt", _make_solar_json(*noon_rows)),
        (
            4,
            "series_csv",
            "gas_high_resolution.csv",
            "\ufefftime,value\r\n\r\n100.5, 1.5E+2\r\n200\r\n,3,4\r\n300,NaN\r\n400,151",
        ),
        (4, "series_csv", "gas_high_resolution.csv", "400,160\n86400,170\n"),
        (4, "series_csv", "Gas_high_resolution.csv", "1,2\n"),
        (4, "water_xlsx", "wrong table.xlsx", "x"),
        (4, "mystery", "a.csv", daily),
    ]


def _make_binary_exports() -> list[tuple]:
    water = [
        ["TIMESTAMP", *[None] * 26, "VERBR_IN_M3_TOTAAL"],
        [45296.041666666664, *[None] * 26, "1.5"],
        [],
        ["2024-1-5 2:00:00"],
        [-5.0],
    ]
    supplier = [
        [],
        ["Meterstand", "Datum"],
        ["1,5", "5-1-2024"],
        [2.5, 45297],
        ["--", "7-1-2024"],
        [3, "30-2-2024"],
        [4],
    ]
    direction_rows = [["Date Time UTC", "Unit", "Direction", "Reading Start"]] + [
        ["5-1-2024 1:00:00", unit, direction, "1,25"]
        for unit in ("kWh", "m3", None)
        for direction in ("levering", "teruglevering", "Levering", None)
    ]
    logger_rows = [
        ["TIMESTAMP", "VERBR_KWH_181", "VERBR_GAS_2421"],
        ["2024-01-05 01:00:00", 1, " 2.5 "],
    ]
    solar = [["Plant"], [], [], ["Time", "PV Yield Energy (kWh)"]]
    hourly_csv = (
        "100.5, 1\r\n\r\n,2\r\n300\r\ntime,value\r\n400,1.5e2\r\n-7,3\r\n172800,180\r\n"
    )
    usage_zip = make_archive(
        {
            "gas_quantity_x_5yrhours.csv": hourly_csv,
            "gas_quantity_x_10yrdays.csv": "0,5\n",
            "Gas_quantity_x_5yrhours.csv": "1,1\n",
        }
    )
    return [
        (
            1,
            "water_xlsx",
            "a.xlsx",
            make_workbook({"first": water, "second": water[:2]}),
        ),
        (1, "water_xlsx", "cut off.xlsx", make_workbook({"first": water})[:300]),
        (1, "water_xlsx", "empty.xlsx", b""),
        (1, "water_xlsx", "plain zip.xlsx", usage_zip),
        (2, "water_xlsx", "a.xls", make_workbook({"first": water})),
        (1, "supplier_xlsx", "a.xlsx", make_workbook({"first": supplier}, inline=True)),
        (
            1,
            "supplier_xlsx",
            "header too high.xlsx",
            make_workbook({"first": supplier[1:]}),
        ),
        (1, "direction_xlsx", "a.xlsx", make_workbook({"first": direction_rows})),
        (
            1,
            "logger_xlsx",
            "a.xlsx",
            make_workbook(
                {"e_history_min": logger_rows * 2, "e_history_uur": logger_rows}
            ),
        ),
        (
            1,
            "logger_xlsx",
            "no such sheet.xlsx",
            make_workbook({"e_history_min": logger_rows}),
        ),
        (
            1,
            "solar_xlsx",
            "february.xls",
            make_workbook(
                {"first": [*solar, ["2024-2-1", "0,2"], ["2024-2-2", "n/a"]]}
            ),
        ),
        (
            1,
            "solar_xlsx",
            "january.xlsx",
            make_workbook({"first": [*solar, ["2024-1-31", 0.1]]}),
        ),
        (1, "solar_xlsx", "binary.xls", b"\xd0\xcf\x11\xe0 and nothing more"),
        (
            4,
            "thermostat_zip",
            "old.zip",
            make_archive(
                {"usage.zip": make_archive({"elec_solar_quantity_5yrhours.csv": "1,1"})}
            ),
        ),
        (
            4,
            "thermostat_zip",
            "latest.download",
            make_archive({"usage.zip": usage_zip}),
        ),
        (
            4,
            "thermostat_zip",
            "damaged inside.zip",
            make_archive({"usage.zip": usage_zip[:50]}),
        ),
        (4, "thermostat_zip", "no usage.zip", make_archive({"schedule.json": "{}"})),
        (
            4,
            "thermostat_zip",
            "cut off.zip",
            make_archive({"usage.zip": usage_zip})[:50],
        ),
    ]


def _make_recorder_files() -> list[tuple]:
    def make_source_db(
        version: int = 43, state: float = 50.0, extra_sql: str = ""
    ) -> bytes:
        return database(f"""
            CREATE TABLE schema_changes (change_id INTEGER PRIMARY KEY, schema_version INTEGER);
            CREATE TABLE statistics_meta (id INTEGER PRIMARY KEY, statistic_id, unit_of_measurement);
            CREATE TABLE Statistics
                (id INTEGER PRIMARY KEY, SUM FLOAT, state FLOAT, start_ts FLOAT, metadata_id, created_ts, extra);
            CREATE TABLE statistics_short_term (id INTEGER PRIMARY KEY, created_ts, metadata_id, start_ts, state, sum);
            INSERT INTO schema_changes VALUES (1, 99), (2, {version});
            INSERT INTO statistics_meta VALUES
                (61, 'sensor.gas', 'm³'), (62, 'sensor.tap', 'm³'), (63, 'sensor.grid_1', 'kWh');
            INSERT INTO statistics (id, metadata_id, start_ts, state) VALUES
                (1, 61, 3600.9, {state}), (3, 61, 7200.9, {state} + 1), (2, 61, 7200.1, {state} + 2),
                (4, 61, 9000, NULL),
                (5, 62, 3600, 1), (6, 62, 7200, 2), (7, 63, 3600, 1), (8, 63, 7200, 1.5), (9, 64, NULL, 1);
            INSERT INTO statistics_short_term VALUES (1, 2, 61, 3, 4, 5);
            {extra_sql}
        """)

    return [
        (1, make_source_db()),
        (1, make_source_db(41, 60.0)),
        (
            1,
            make_source_db(
                extra_sql="ALTER TABLE statistics RENAME start_ts TO start; DROP TABLE schema_changes"
            ),
        ),
        (1, make_source_db()[:5000]),
        (2, b"encrypted" * 100),
        (2, b""),
        (
            2,
            make_source_db(
                extra_sql="DROP TABLE statistics_meta; DELETE FROM schema_changes"
            ),
        ),
        (3, make_source_db()),
        (4, make_source_db(extra_sql="DROP TABLE statistics_short_term")),
    ]


def write_edge_case_fleet(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    hourly, short_term = _make_statistics(rng)
    sensor_requests = [
        (
            site,
            "gas",
            name,
            unit,
            correction,
            rng.choice((None, 40.0)),
            rng.choice((None, math.nan, 300.0)),
        )
        for site in (1, 6)
        for name in SENSOR_SEARCH_TERMS
        for unit, correction in (
            ("MWh", None),
            ("L", None),
            ("therm", None),
            (None, 0.0),
        )
    ]
    tables_without_ids = {
        "sensor_requests": sensor_requests,
        "text_exports": _make_text_exports(),
        "binary_exports": _make_binary_exports(),
        "recorder_files": _make_recorder_files(),
    }
    return write_fleet(
        folder,
        sites=SITES,
        sensors=[*SENSORS, WRONG_UNIT_SENSOR],
        stats_meta=CATALOGUE,
        readings=_make_readings(rng),
        hourly_stats=hourly,
        short_term_stats=short_term,
        stats_snapshot=_make_snapshot(rng, hourly, short_term),
        **{
            table: [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
            for table, rows in tables_without_ids.items()
        },
    )
