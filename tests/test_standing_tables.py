"""Imports into catalog tables are atomic and modify only the partitions of the imported sites."""

import re
import uuid
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from meterspark.sources.catalog import CatalogTables, TableNames
from meterspark.sources.tables import MissingFieldsError, read_table
from tests.support.tables import make_arrow_table, collect_sorted, write_fleet


@pytest.fixture
def names():
    return TableNames(*(f"{name}_{uuid.uuid4().hex}" for name in TableNames()))


@pytest.fixture
def small_fleet(tmp_path):
    """Each site has two hours to import and one recorded. Site 1 has no five-minute rows; site 5 has no readings."""
    midnight = datetime(2024, 4, 11, tzinfo=UTC)
    sites = range(1, 7)
    load_offset_seconds = {1: -9, 2: -5, 3: -5, 4: 0, 6: -1e-6}
    fleet = write_fleet(
        tmp_path / "fleet",
        sensors=[(site, "gas", 6, 1.0, 25.0, 1000.0) for site in sites],
        hourly_stats=[(site, site, 6, 7200, 7300, 9, 1.0004, None) for site in sites],
        short_term_stats=[
            (site, site, 6, 7200, 7250, 8, 1 + 2 * (site != 2), None)
            for site in sites[1:]
        ],
    )
    rows = [
        (2 * site + n, site, "gas", "high", 3600 * n, 5 + 2 * n, 1)
        for site in load_offset_seconds
        for n in (0, 1)
    ]
    load_times = [
        midnight + timedelta(seconds=load_offset_seconds[site] - 99 * n)
        for site in load_offset_seconds
        for n in (0, 1)
    ]
    readings = make_arrow_table("readings", rows).append_column(
        "loaded_at", pa.array(load_times)
    )
    pq.write_table(readings, f"{fleet}/readings.parquet")
    return fleet


def collect_tables(spark, table_names):
    return [collect_sorted(spark.table(name)) for name in table_names]


def test_rejects_missing_fields_and_conflicting_catalog_tables(
    spark, small_fleet, tmp_path, target, names
):
    hourly_df = read_table(spark, small_fleet, "hourly_stats")
    with pytest.raises(MissingFieldsError, match="sum"):
        CatalogTables(spark, names, target).load(hourly_df, hourly_df.drop("sum"))
    hourly_df.write.saveAsTable(names.hourly, path=str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="already has other tables"):
        CatalogTables(spark, names, target)
