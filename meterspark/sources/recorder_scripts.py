"""Generate one SQL import script per household, to run against that household's database.

Each script is a single transaction that sets absolute values, so it is atomic and idempotent.
Each line holds one statement, prefixed with a comment containing the statement number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.text import literal
from meterspark.operators.crowding import detect_skewed_sites
from meterspark.operators.relational import derive, lookup_join, aggregate_by, union
from meterspark.operators.series import TimeSeries
from meterspark.operators.sizing import repartition_by_size
from meterspark.schemas import SENSOR_KEYS
from meterspark.sources.named_files import write_named_files
from meterspark.sources.recorder_files import RECORDER_TABLES

ROWS_PER_STATEMENT = 250
STATEMENTS_PER_CHUNK = 400

INSERT_HOURLY_SQL = f"INSERT INTO {RECORDER_TABLES['hourly']} (metadata_id, start_ts, created_ts, state, sum)"
# Upsert clause for each dialect. On a key conflict, only the sum is updated.
ON_CONFLICT_UPDATE_SUM = {
    "sqlite": "ON CONFLICT (metadata_id, start_ts) DO UPDATE SET sum = excluded.sum",
    "mariadb": "ON DUPLICATE KEY UPDATE sum = VALUES(sum)",
}

_PARTITION_KEY = (*SENSOR_KEYS, "grain")


def _sql_number_expr(column: str) -> str:
    """Build an expression that formats a number as a SQL literal without losing precision."""
    is_integer = f"{column} = rint({column}) AND abs({column}) < 1e15"
    return f"coalesce(if({is_integer}, string(try_cast({column} AS bigint)), string({column})), 'NULL')"


def _statement_expr(dialect: str) -> str:
    """Build an expression that renders the upsert or update statement for a ``batch`` of one sensor's rows."""
    if dialect not in ON_CONFLICT_UPDATE_SUM:
        raise ValueError(
            f"The dialect must be one of {', '.join(ON_CONFLICT_UPDATE_SUM)}, not {dialect!r}"
        )
    fields = ", ".join(
        _sql_number_expr(f"item.{name}")
        for name in ("start_ts", "created_ts", "state", "sum")
    )
    values = f"array_join(transform(batch, item -> '(' || concat_ws(', ', string(metadata_id), {fields}) || ')'), ', ')"
    when_clauses = f"transform(batch, item -> concat_ws(' ', 'WHEN', {_sql_number_expr('item.start_ts')}, 'THEN', {_sql_number_expr('item.sum')}))"
    timestamps = f"array_join(transform(batch, item -> {_sql_number_expr('item.start_ts')}), ', ')"
    upsert = f"concat_ws(' ', {literal(INSERT_HOURLY_SQL)}, 'VALUES', {values}, {literal(ON_CONFLICT_UPDATE_SUM[dialect])})"
    update = (
        f"concat_ws(' ', 'UPDATE {RECORDER_TABLES['short_term']} SET sum = CASE start_ts', {when_clauses},"
        f" 'END WHERE metadata_id =', string(metadata_id), 'AND start_ts IN (' || {timestamps} || ')')"
    )
    return f"if(grain = 'hourly', {upsert}, {update}) || ';'"


def _batch_changes(changes_df: DataFrame, skew_predicate: str | None) -> DataFrame:
    numbered_df = TimeSeries(
        changes_df, _PARTITION_KEY, "start_ts", skew_predicate
    ).with_totals(place="1")
    return aggregate_by(
        derive(numbered_df, number=f"ceil(place / {ROWS_PER_STATEMENT})"),
        [*_PARTITION_KEY, "number"],
        batch="sort_array(collect_list(struct(start_ts, created_ts, state, sum)))",
    )


def build_script_statements(
    changes_df: DataFrame, dialect: str = "sqlite"
) -> DataFrame:
    """Return each site's ``statement`` rows, with a 1-based ``statement_no`` and the site's total ``count``.

    ``changes_df`` holds the hourly rows to upsert and the five-minute rows to update, distinguished by ``grain``.
    The per-site window runs only over per-sensor counts, so a skewed site's rows stay distributed.
    """
    statement_expr = _statement_expr(dialect)
    offsets_df = derive(
        aggregate_by(
            changes_df, _PARTITION_KEY, own=f"ceil(count(*) / {ROWS_PER_STATEMENT})"
        ),
        before="1 + sum(own) OVER (PARTITION BY site_id ORDER BY grain, metadata_id) - own",
        count="2 + sum(own) OVER (PARTITION BY site_id)",
    )
    body_df = lookup_join(
        _batch_changes(changes_df, detect_skewed_sites(changes_df)),
        offsets_df,
        _PARTITION_KEY,
    ).selectExpr(
        "site_id",
        "count",
        "before + number AS statement_no",
        f"{statement_expr} AS statement",
    )
    begin_commit_expr = (
        "stack(2, 1L, 'BEGIN;', count, 'COMMIT;') AS (statement_no, statement)"
    )
    return union(
        [
            body_df,
            offsets_df.filter("before = 1").selectExpr(
                "site_id", "count", begin_commit_expr
            ),
        ]
    )


def _build_unskewed_scripts(changes_df: DataFrame, dialect: str) -> DataFrame:
    """Build the statements for sites that fit in one task, using a single shuffle that keeps each script in one partition."""
    partitioned_df = repartition_by_size(
        changes_df.repartition("site_id"), ["site_id"], changes_df.count()
    )
    window = "OVER (PARTITION BY site_id ORDER BY grain, metadata_id, number)"
    body_df = derive(
        _batch_changes(partitioned_df, None),
        place=f"1L + row_number() {window}",
        closes=f"lead(number) {window} IS NULL",
    )
    transaction_expr = "stack(3, if(place = 2, 1L, NULL), 'BEGIN;', place, text, if(closes, place + 1, NULL), 'COMMIT;')"
    statements_df = derive(body_df, text=_statement_expr(dialect)).selectExpr(
        "site_id", f"{transaction_expr} AS (statement_no, statement)"
    )
    return derive(statements_df.filter("statement_no IS NOT NULL"), chunk="0L")


def write_change_scripts(
    changes_df: DataFrame, folder: str, dialect: str = "sqlite"
) -> DataFrame:
    """Build scripts from changes and write them as :func:`write_scripts` does. Only skewed sites are split and merged."""
    skew_predicate = detect_skewed_sites(changes_df)
    unskewed_manifest = _write_chunks(
        _build_unskewed_scripts(
            changes_df.filter(f"({skew_predicate or 'false'}) IS NOT TRUE"), dialect
        ),
        folder,
    )
    if not skew_predicate:
        return unskewed_manifest
    return union(
        [
            unskewed_manifest,
            write_scripts(
                build_script_statements(changes_df.filter(skew_predicate), dialect),
                folder,
            ),
        ]
    )


def write_scripts(statements_df: DataFrame, folder: str) -> DataFrame:
    """Return a lazy manifest that, when written, creates ``site_id=<site>/import.sql`` in ``folder`` for each site."""
    chunk_expr = f"if(count > {STATEMENTS_PER_CHUNK}, ceil(statement_no / {STATEMENTS_PER_CHUNK}), 0)"
    return _write_chunks(
        derive(statements_df, chunk=chunk_expr).repartition("site_id", "chunk"), folder
    )


def _write_chunks(chunks_df: DataFrame, folder: str) -> DataFrame:
    lines_df = derive(
        chunks_df, statement=r"concat('/* ', statement_no, ' */ ', statement, '\n')"
    )
    sorted_df = lines_df.sortWithinPartitions("site_id", "statement_no")
    manifest = write_named_files(
        sorted_df,
        ["site_id"],
        folder,
        lambda key: f"site_id={key['site_id']}/import.sql",
        lambda batch: batch["statement"],
        chunked=True,
    )
    return derive(manifest, folder=literal(folder))


def read_scripts(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the numbered statements from all scripts under the given folders."""
    return spark.read.text(list(folders), recursiveFileLookup=True).selectExpr(
        r"bigint(regexp_extract(_metadata.file_path, r'site_id=(-?\d+)/[^/]+$')) AS site_id",
        "bigint(split_part(value, ' ', 2)) AS statement_no",
        "substring_index(value, ' */ ', -1) AS statement",
    )
