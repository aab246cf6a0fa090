"""Build and read an in-memory recorder database for a single household."""

import sqlite3

import pyarrow.parquet as pq

from meterspark.schemas import GRAIN_TABLES
from meterspark.sources.recorder_files import RECORDER_TABLES

RECORDED_FIELDS = "metadata_id, start_ts, created_ts, state, sum, mean"
_COLUMN_DEFINITIONS = """
    id INTEGER PRIMARY KEY, metadata_id INTEGER, start_ts FLOAT, created_ts FLOAT, state FLOAT, sum FLOAT, mean FLOAT,
    UNIQUE (metadata_id, start_ts)
"""


def make_household_database(data_dir: str, site_id: int) -> sqlite3.Connection:
    """Load one site's rows from both statistics tables into SQLite, without the ``site_id`` column."""
    connection = sqlite3.connect(":memory:", isolation_level=None)
    for grain, table in RECORDER_TABLES.items():
        columns = ["id", *RECORDED_FIELDS.split(", ")]
        filters = [("site_id", "=", site_id)]
        rows = pq.read_table(
            f"{data_dir}/{GRAIN_TABLES[grain]}.parquet",
            columns=columns,
            filters=filters,
        ).to_pylist()
        connection.execute(f"CREATE TABLE {table} ({_COLUMN_DEFINITIONS})")
        connection.executemany(
            f"INSERT INTO {table} VALUES (?, ?, ?, ?, ?, ?, ?)",
            [list(row.values()) for row in rows],
        )
    return connection


def read_recorder_tables(connection: sqlite3.Connection) -> list[list[tuple]]:
    """Return the sorted hourly and five-minute rows, without row IDs and with infinities replaced by null."""
    select_list = ", ".join(
        f"iif(abs({name}) < 9e999, {name}, NULL)"
        for name in RECORDED_FIELDS.split(", ")
    )
    return [
        list(connection.execute(f"SELECT {select_list} FROM {name} ORDER BY 1, 2"))
        for name in RECORDER_TABLES.values()
    ]
