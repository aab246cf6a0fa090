"""Preset layouts for known provider exports: column names, timestamp formats and row filters."""

from dataclasses import replace

from pyspark.sql import DataFrame

from meterspark.functions.numbers import product
from meterspark.functions.times import PeakHours
from meterspark.layouts import FILE_NAME, Channel, Layout, RowFilter
from meterspark.operators.relational import derive
from meterspark.schemas import CHANNELS, RESOLUTIONS

IN_PEAK, IN_OFFPEAK, OUT_PEAK, OUT_OFFPEAK, SOLAR, GAS, WATER = CHANNELS

DAILY_CSV = Layout(
    "daily_csv",
    "csv",
    time_columns=("OpnameDatum",),
    time_pattern="yyyy-M-d",
    separator=";",
    channels=(
        Channel(IN_PEAK, "StandNormaal"),
        Channel(IN_OFFPEAK, "StandDal"),
        Channel(OUT_PEAK, "TerugleveringNormaal"),
        Channel(OUT_OFFPEAK, "TerugleveringDal"),
    ),
)

COOP_CSV = Layout(
    "coop_csv",
    "csv",
    time_columns=("datum",),
    time_pattern="d-M-yyyy",
    separator=";",
    channels=(
        Channel(IN_PEAK, "afname stand normaal"),
        Channel(IN_OFFPEAK, "afname stand dal"),
        Channel(OUT_PEAK, "invoeding stand normaal"),
        Channel(OUT_OFFPEAK, "invoeding stand dal"),
    ),
)

_ELECTRICITY_METER = (RowFilter("meternummer", "^E"),)
GRID_CSV = Layout(
    "grid_csv",
    "csv",
    time_columns=("meterreadingdate",),
    time_pattern="d-M-yyyy",
    channels=(
        Channel(IN_PEAK, "reading2", _ELECTRICITY_METER),
        Channel(IN_OFFPEAK, "reading1", _ELECTRICITY_METER),
        Channel(OUT_PEAK, "reading4", _ELECTRICITY_METER),
        Channel(OUT_OFFPEAK, "reading3", _ELECTRICITY_METER),
        Channel(GAS, "reading1", (RowFilter("meternummer", "^G"),)),
    ),
)

_ELECTRICITY_ROW = RowFilter("Type", "Elektriciteit")
INTERVAL_CSV = Layout(
    "interval_csv",
    "csv",
    time_columns=("Datum",),
    time_pattern="yyyy-M-d'T'H:mm:ssXX",
    channels=(
        Channel(
            IN_PEAK,
            "Verbruik",
            (_ELECTRICITY_ROW, RowFilter("Piek", "(?i)true")),
            accumulate=True,
        ),
        Channel(
            IN_OFFPEAK,
            "Verbruik",
            (_ELECTRICITY_ROW, RowFilter("Piek", "(?i)false")),
            accumulate=True,
        ),
        Channel(GAS, "Verbruik", (RowFilter("Type", "Gas"),), accumulate=True),
    ),
)

INVERTER_CSV = Layout(
    "inverter_csv",
    "csv",
    time_columns=("Date/Time",),
    time_pattern="M/d/yyyy H:mm",
    thousands=",",
    skip_bottom=1,
    channels=(
        Channel(SOLAR, "Energy Produced (Wh)", accumulate=True),
        Channel(IN_PEAK, "Imported from Grid (Wh)", accumulate=True),
        Channel(OUT_PEAK, "Exported to Grid (Wh)", accumulate=True),
    ),
)

INVERTER_LOCAL_SOLAR = replace(
    INVERTER_CSV, local_time=True, channels=INVERTER_CSV.channels[:1]
)


def inverter_dual_tariff(peak: PeakHours = PeakHours()) -> Layout:
    """Return the inverter layout with grid import and export split into peak and off-peak by row timestamp."""
    peak_filters = (RowFilter("tariff", "1"),)
    off_peak_filters = (RowFilter("tariff", "2"),)
    solar, grid_import, grid_export = INVERTER_CSV.channels
    return replace(
        INVERTER_CSV,
        step=lambda rows: derive(rows, tariff=f"if({peak.contains('ts')}, 1, 2)"),
        step_adds=("tariff",),
        channels=(
            solar,
            replace(grid_import, name=IN_PEAK, filters=peak_filters),
            replace(grid_import, name=IN_OFFPEAK, filters=off_peak_filters),
            replace(grid_export, name=OUT_PEAK, filters=peak_filters),
            replace(grid_export, name=OUT_OFFPEAK, filters=off_peak_filters),
        ),
    )


SOLAR_JSON = Layout(
    "solar_json",
    "json",
    record_path=("energy", "values"),
    time_columns=("date",),
    time_pattern="yyyy-M-d H:mm:ss",
    channels=(Channel(SOLAR, "value", accumulate=True),),
)


def _apply_meter_factor(rows: DataFrame) -> DataFrame:
    return derive(rows, Reading=product("Reading", "coalesce(Factor, 1)"))


_MEASURED = RowFilter("Status", "estimated|void", include=False)
CUSTOM_CSV = Layout(
    "custom_csv",
    "csv",
    time_columns=("Day", "Clock"),
    time_pattern="d.M.yyyy H:mm",
    separator=";",
    decimal=",",
    skip_top=2,
    skip_bottom=1,
    step=_apply_meter_factor,
    step_numbers=("Factor",),
    channels=(
        Channel(IN_PEAK, "Reading", (_MEASURED, RowFilter("Register", "^power"))),
        Channel(WATER, "Reading", (_MEASURED, RowFilter("Register", "water"))),
    ),
)

SUPPLIER_XLSX = Layout(
    "supplier_xlsx",
    "workbook",
    time_columns=("Datum",),
    time_pattern="d-M-yyyy",
    decimal=",",
    skip_top=1,
    channels=(
        Channel(IN_PEAK, "Meterstand hoogtarief (El 2)"),
        Channel(IN_OFFPEAK, "Meterstand laagtarief (El 1)"),
        Channel(OUT_PEAK, "Meterstand hoogtarief (El 4)"),
        Channel(OUT_OFFPEAK, "Meterstand laagtarief (El 3)"),
        Channel(GAS, "Meterstand"),
    ),
)

# The regex is not anchored, so a Direction of "teruglevering" also matches as delivered.
_DELIVERED = RowFilter("Direction", "levering")
_IN_CUBIC_METRES = RowFilter("Unit", "m3")
_RETURNED = replace(_DELIVERED, include=False)
_IN_OTHER_UNITS = replace(_IN_CUBIC_METRES, include=False)
DIRECTION_XLSX = Layout(
    "direction_xlsx",
    "workbook",
    time_columns=("Date Time UTC",),
    time_pattern="d-M-yyyy H:mm:ss",
    decimal=",",
    channels=(
        Channel(IN_PEAK, "Reading Start", (_IN_OTHER_UNITS, _DELIVERED)),
        Channel(OUT_PEAK, "Reading Start", (_IN_OTHER_UNITS, _RETURNED)),
        Channel(GAS, "Reading Start", (_IN_CUBIC_METRES, _DELIVERED)),
    ),
)

LOGGER_XLSX = Layout(
    "logger_xlsx",
    "workbook",
    sheet="e_history_uur",
    time_columns=("TIMESTAMP",),
    time_pattern="yyyy-M-d H:mm:ss",
    channels=(
        Channel(IN_PEAK, "VERBR_KWH_182"),
        Channel(IN_OFFPEAK, "VERBR_KWH_181"),
        Channel(OUT_PEAK, "GELVR_KWH_282"),
        Channel(OUT_OFFPEAK, "GELVR_KWH_281"),
        Channel(GAS, "VERBR_GAS_2421"),
    ),
)

WATER_XLSX = Layout(
    "water_xlsx",
    "workbook",
    time_columns=("TIMESTAMP",),
    time_pattern="yyyy-M-d H:mm:ss",
    channels=(Channel(WATER, "VERBR_IN_M3_TOTAAL"),),
)

SOLAR_XLSX = Layout(
    "solar_xlsx",
    "workbook",
    extensions=(".xlsx", ".xls"),
    time_columns=("Time",),
    time_pattern="yyyy-M-d",
    decimal=",",
    skip_top=3,
    channels=(Channel(SOLAR, "PV Yield Energy (kWh)", accumulate=True),),
)

# File name prefixes (by channel) and suffixes (by resolution) of thermostat archive members.
_MEMBER_PREFIXES = {
    IN_PEAK: "elec_quantity_nt_orig",
    IN_OFFPEAK: "elec_quantity_lt_orig",
    OUT_PEAK: "elec_quantity_nt_produ",
    OUT_OFFPEAK: "elec_quantity_lt_produ",
    SOLAR: "elec_solar_quantity",
    GAS: "gas_quantity",
}
_MEMBER_SUFFIXES = {"high": "_5yrhours", "low": "_10yrdays"}
THERMOSTAT_ZIP = Layout(
    "thermostat_zip",
    "archive",
    inner_archive="usage.zip",
    whole_history=True,
    time_columns=("time",),
    time_pattern=None,
    channels=tuple(
        Channel(
            channel,
            "value",
            (RowFilter("member", rf"^{prefix}.*{suffix}\.csv$"),),
            resolution=resolution,
        )
        for channel, prefix in _MEMBER_PREFIXES.items()
        for resolution, suffix in _MEMBER_SUFFIXES.items()
    ),
)

BULK_CSV = Layout(
    "bulk_csv",
    "csv",
    site_column="Site",
    time_columns=("Time",),
    time_pattern="yyyy-M-d H:mm:ss",
    separator=";",
    decimal=",",
    skip_top=2,
    skip_bottom=1,
    channels=tuple(
        Channel(
            channel,
            "Reading",
            (
                RowFilter("Register", rf"^{channel}\z"),
                RowFilter(FILE_NAME, f"{resolution}_resolution"),
            ),
            resolution=resolution,
        )
        for channel in CHANNELS
        for resolution in RESOLUTIONS
    ),
)

# Layouts supported for household uploads, keyed by name.
LAYOUTS = {
    layout.name: layout
    for layout in (
        DAILY_CSV,
        COOP_CSV,
        GRID_CSV,
        INTERVAL_CSV,
        INVERTER_CSV,
        SOLAR_JSON,
        CUSTOM_CSV,
        SUPPLIER_XLSX,
        DIRECTION_XLSX,
        LOGGER_XLSX,
        WATER_XLSX,
        SOLAR_XLSX,
        THERMOSTAT_ZIP,
    )
}
