"""Schemas and key columns of the input tables.

The ``ts``, ``start_ts`` and ``created_ts`` columns are in epoch seconds.
"""

# Sensor ids are only unique within a site, so the key includes site_id.
SENSOR_KEYS = ("site_id", "metadata_id")
CHANNEL_KEYS = ("site_id", "channel")
SERIES_KEYS = ("site_id", "channel", "resolution")

# Channels supported for import. "Feed in" is drawn from the grid, "feed out" is exported to it,
# and tariff 1 is the peak rate.
CHANNELS = (
    "elec_feed_in_tariff_1",
    "elec_feed_in_tariff_2",
    "elec_feed_out_tariff_1",
    "elec_feed_out_tariff_2",
    "elec_solar",
    "gas",
    "water",
)
RESOLUTIONS = ("high", "low")

# Maps each snapshot grain to its statistics table.
GRAIN_TABLES = {"hourly": "hourly_stats", "short_term": "short_term_stats"}

STATISTICS_COLUMNS = (*SENSOR_KEYS, "start_ts", "created_ts", "state", "sum", "mean")

_STATISTICS_SCHEMA = {
    "id": "bigint",
    "site_id": "bigint",
    "metadata_id": "bigint",
    "start_ts": "double",
    "created_ts": "double",
    "state": "double",
    "sum": "double",
    "mean": "double",
}
_UPLOAD_SCHEMA = {
    "file_id": "bigint",
    "site_id": "bigint",
    "layout": "string",
    "file_name": "string",
}

TABLE_SCHEMAS = {
    "sites": {
        "site_id": "bigint",
        "district": "string",
        "dwelling": "string",
        "time_zone": "string",
    },
    "readings": {
        "reading_id": "bigint",
        "site_id": "bigint",
        "channel": "string",
        "resolution": "string",
        "ts": "double",
        "value": "double",
        "load_id": "bigint",
    },
    "sensors": {
        "site_id": "bigint",
        "channel": "string",
        "sensor_id": "bigint",
        "correction": "double",
        "cutoff_new_meter": "double",
        "cutoff_invalid_value": "double",
    },
    "sensor_requests": {
        "request_id": "bigint",
        "site_id": "bigint",
        "channel": "string",
        "statistic_id": "string",
        "source_unit": "string",
        "correction": "double",
        "cutoff_new_meter": "double",
        "cutoff_invalid_value": "double",
    },
    "stats_meta": {
        "site_id": "bigint",
        "id": "bigint",
        "statistic_id": "string",
        "unit_of_measurement": "string",
    },
    "hourly_stats": _STATISTICS_SCHEMA,
    "short_term_stats": _STATISTICS_SCHEMA,
    "stats_snapshot": {
        "site_id": "bigint",
        "metadata_id": "bigint",
        "grain": "string",
        "start_ts": "double",
        "created_ts": "double",
        "state": "double",
        "sum": "double",
    },
    "recorder_files": {"file_id": "bigint", "site_id": "bigint", "content": "binary"},
    "text_exports": {**_UPLOAD_SCHEMA, "content": "string"},
    "binary_exports": {**_UPLOAD_SCHEMA, "content": "binary"},
}


def get_table_ddl(table: str) -> str:
    """Return a table's required columns as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[table].items()
    )
