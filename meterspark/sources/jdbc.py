"""Read statistics from a database server in parallel over JDBC, and write imported changes back."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from meterspark.operators.relational import derive
from meterspark.sources.recorder_files import RECORDER_TABLES
from meterspark.sources.recorder_scripts import (
    ON_CONFLICT_UPDATE_SUM,
    INSERT_HOURLY_SQL,
)
from meterspark.sources.tables import conform_to_schema
from meterspark.sources.targets import Release

STAGED_UPSERTS = "staged_upserts"
STAGED_OFFSETS = "staged_offsets"


def read_database_table(
    spark: SparkSession,
    options: Mapping[str, str],
    source_table: str,
    table: str,
    site_id: int | None = None,
    num_connections: int = 8,
) -> DataFrame:
    """Read ``source_table`` with the schema of the fleet table ``table``, range-partitioned on ``id``.

    ``options`` are passed to Spark's JDBC source, e.g. ``url`` and ``user``. Pass ``site_id`` for
    a single household's database, which has no such column.
    """

    def read_jdbc(**extra_options: object) -> DataFrame:
        return spark.read.format("jdbc").options(**options, **extra_options).load()

    min_id, max_id = read_jdbc(
        query=f"SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {source_table}"
    ).first()
    df = read_jdbc(
        dbtable=source_table,
        partitionColumn="id",
        lowerBound=min_id or 0,
        upperBound=max_id or 0,
        numPartitions=num_connections,
    )
    return conform_to_schema(
        df if site_id is None else derive(df, site_id=f"{site_id:d}"), table
    )


def load_staging_tables(
    staged: Release, options: Mapping[str, str], site_id: int, num_connections: int = 8
) -> None:
    """Write one household's staged changes to its database, overwriting those of any earlier attempt."""
    for table, type_options in (
        (STAGED_UPSERTS, {"createTableColumnTypes": "action VARCHAR(6)"}),
        (STAGED_OFFSETS, {}),
    ):
        site_changes = (
            staged.read(table).filter(f"site_id = {site_id:d}").drop("site_id")
        )
        writer = site_changes.write.format("jdbc").options(**options, **type_options)
        writer.save(mode="overwrite", dbtable=table, numPartitions=num_connections)


def build_apply_script(dialect: str = "mariadb") -> str:
    """Build the SQL script that atomically applies one household's loaded staging tables to its recorder tables.

    The staged rows are deleted in the same transaction, so the script is idempotent.
    """
    short_term_table = RECORDER_TABLES["short_term"]
    join_condition = f"o.metadata_id = {short_term_table}.metadata_id"
    offset_updates = {
        "sqlite": f"UPDATE {short_term_table} SET sum = sum + o.sum_offset FROM {STAGED_OFFSETS} o WHERE {join_condition}",
        "mariadb": f"UPDATE {short_term_table} JOIN {STAGED_OFFSETS} o ON {join_condition} SET sum = sum + o.sum_offset",
    }
    staging_query = f"SELECT metadata_id, start_ts, created_ts, state, sum AS new_sum FROM {STAGED_UPSERTS}"
    upsert = f"{INSERT_HOURLY_SQL} SELECT * FROM ({staging_query}) u WHERE true {ON_CONFLICT_UPDATE_SUM[dialect]}"
    cleanup_statements = (
        f"DELETE FROM {table}" for table in (STAGED_UPSERTS, STAGED_OFFSETS)
    )
    return "".join(
        f"{statement};\n"
        for statement in (
            "BEGIN",
            upsert,
            offset_updates[dialect],
            *cleanup_statements,
            "COMMIT",
        )
    )
