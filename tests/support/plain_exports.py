"""Plain Python reference implementation for workbooks and archives, with provider rules defined independently."""

import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from html import unescape

from meterspark.schemas import CHANNELS

IN_1, IN_2, OUT_1, OUT_2, SOLAR, GAS, WATER = CHANNELS

# Per layout: sheet name, header row, decimal separator, time column, time format, and channel-to-column mapping.
WORKBOOK_LAYOUTS = {
    "supplier_xlsx": (
        *(None, 2, ",", "Datum", "%d-%m-%Y"),
        {
            IN_1: "Meterstand hoogtarief (El 2)",
            IN_2: "Meterstand laagtarief (El 1)",
            OUT_1: "Meterstand hoogtarief (El 4)",
            OUT_2: "Meterstand laagtarief (El 3)",
            GAS: "Meterstand",
        },
    ),
    "direction_xlsx": (
        None,
        1,
        ",",
        "Date Time UTC",
        "%d-%m-%Y %H:%M:%S",
        dict.fromkeys((IN_1, OUT_1, GAS), "Reading Start"),
    ),
    "logger_xlsx": (
        *("e_history_uur", 1, ".", "TIMESTAMP", "%Y-%m-%d %H:%M:%S"),
        {
            IN_1: "VERBR_KWH_182",
            IN_2: "VERBR_KWH_181",
            OUT_1: "GELVR_KWH_282",
            OUT_2: "GELVR_KWH_281",
            GAS: "VERBR_GAS_2421",
        },
    ),
    "water_xlsx": (
        None,
        1,
        ".",
        "TIMESTAMP",
        "%Y-%m-%d %H:%M:%S",
        {WATER: "VERBR_IN_M3_TOTAAL"},
    ),
    "solar_xlsx": (None, 4, ",", "Time", "%Y-%m-%d", {SOLAR: "PV Yield Energy (kWh)"}),
}
MEMBER_CHANNELS = {
    "elec_quantity_nt_orig": IN_1,
    "elec_quantity_lt_orig": IN_2,
    "elec_quantity_nt_produ": OUT_1,
    "elec_quantity_lt_produ": OUT_2,
    "elec_solar_quantity": SOLAR,
    "gas_quantity": GAS,
}


def number(cell, decimal="."):
    try:
        value = float(cell.replace(decimal, ".") if isinstance(cell, str) else cell)
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def read_sheet_rows(content, sheet_name):
    """Return ``{row number: {column letters: value}}``, or ``None`` if the content is not a valid workbook."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
        sheets = dict(
            re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"])
        )
    except (zipfile.BadZipFile, KeyError):
        return None
    rel_id = sheets.get(sheet_name or next(iter(sheets)))
    target = re.search(
        rf'Id="{rel_id}".*?Target="(?:/xl/)?(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )
    shared_strings = [
        re.sub("<.*?>", "", item)
        for item in re.findall("<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""))
    ]
    rows = defaultdict(dict)
    for column, row, attrs, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>',
        parts[f"xl/{target[1]}"] if rel_id else "",
    ):
        text = unescape(re.sub("<.*?>", "", body))
        rows[int(row)][column] = (
            shared_strings[int(text)]
            if 't="s"' in attrs
            else text if "t=" in attrs else float(text)
        )
    return rows


def parse_epoch_seconds(cell, time_format):
    if isinstance(cell, float):
        return round((cell - 25569) * 86400)
    try:
        return int(
            datetime.strptime(cell or "", time_format).replace(tzinfo=UTC).timestamp()
        )
    except ValueError:
        return None


def get_direction_channel(row):
    is_delivery = "levering" in row.get("Direction", "")
    if "m3" in row.get("Unit", ""):
        return GAS if is_delivery else None
    return IN_1 if is_delivery else OUT_1


def has_valid_extension(file):
    extensions = (
        "." + file["layout"].split("_")[-1],
        *[".xls"] * (file["layout"] == "solar_xlsx"),
    )
    return file["file_name"].endswith(extensions)


def prepare_workbooks(files, layout):
    """Yield ``(site, channel, ts, value)`` rows from the workbooks with the given layout."""
    sheet_name, header_row_no, decimal, time_column, time_format, channels = (
        WORKBOOK_LAYOUTS[layout]
    )
    files = [file for file in files if file["layout"] == layout]
    rejected_sites = {
        file["site_id"] for file in files if not has_valid_extension(file)
    }
    site_columns, valid_rows = set(), []
    for file in files:
        rows = read_sheet_rows(file["content"], sheet_name) or {}
        header = rows.get(header_row_no, {})
        site_columns |= {(file["site_id"], name) for name in header.values()}
        for row_no, cells in rows.items():
            row = {header.get(column): value for column, value in cells.items()}
            ts = parse_epoch_seconds(row.get(time_column), time_format)
            if (
                row_no > header_row_no
                and ts is not None
                and 0 <= ts <= 4102358400
                and file["site_id"] not in rejected_sites
            ):
                valid_rows.append((file["site_id"], ts, file["file_id"], row_no, row))
    totals = defaultdict(Decimal)
    for site, ts, _, _, row in sorted(valid_rows):
        for channel, column in channels.items():
            if (site, column) in site_columns and (
                layout != "direction_xlsx" or channel == get_direction_channel(row)
            ):
                value = number(row.get(column), decimal)
                if layout == "solar_xlsx":
                    totals[site] += Decimal(repr(value or 0))
                    value = float(
                        totals[site].quantize(Decimal("0.001"), ROUND_HALF_UP)
                    )
                yield site, channel, ts, value


def open_usage_archive(content):
    try:
        return zipfile.ZipFile(
            io.BytesIO(zipfile.ZipFile(io.BytesIO(content)).read("usage.zip"))
        )
    except (zipfile.BadZipFile, KeyError):
        return None


def prepare_archives(files):
    """Yield ``(site, channel, resolution, ts, value)`` rows from each site's latest readable thermostat archive."""
    archives = [
        (file["file_id"], file["site_id"], open_usage_archive(file["content"]))
        for file in files
        if file["layout"] == "thermostat_zip"
    ]
    for site, usage_zip in {
        site: usage_zip for _, site, usage_zip in sorted(archives) if usage_zip
    }.items():
        for name in usage_zip.namelist():
            if match := re.fullmatch(
                rf"({'|'.join(MEMBER_CHANNELS)}).*_(5yrhours|10yrdays)\.csv", name
            ):
                for line in filter(None, usage_zip.read(name).decode().splitlines()):
                    ts, value = map(number, f"{line},".split(",")[:2])
                    yield site, MEMBER_CHANNELS[match[1]], (
                        "high" if match[2] == "5yrhours" else "low"
                    ), ts, value
