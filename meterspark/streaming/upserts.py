"""Apply micro-batches to a target's tables exactly once, at a cost proportional to the batch size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterspark.operators.relational import (
    derive,
    lookup_join,
    build_range_filter,
    create_small_df,
    union,
)
from meterspark.schemas import TABLE_SCHEMAS
from meterspark.sources.tables import (
    conform_to_schema,
    list_append_folders,
    stream_folders,
)
from meterspark.sources.targets import Draft, Release, Target
from meterspark.workspace import materialize, scratch_scope

# How often a running stream polls its source for newly published parts and upserts.
POLL_SECONDS = 30

ApplyBatch = Callable[[Draft, DataFrame], None]


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger options for a streaming job.

    files_per_batch
        Maximum number of input files per micro-batch.
    interval
        Processing-time trigger interval, such as ``"5 minutes"``. If unset, the job processes
        all available data and returns.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_matching_rows(
    draft: Draft, table: str, keys_df: DataFrame, along: str = "site_id"
) -> DataFrame:
    """Read the table rows that match ``keys_df``, whose columns must be a subset of the table's keys.

    A range filter on the key column ``along`` limits the scan to the requested key ranges.
    """
    return lookup_join(
        draft.read(table, build_range_filter(keys_df, along)),
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
    )


def union_with_stored(
    draft: Draft,
    table: str,
    new_df: DataFrame,
    keys: Sequence[str],
    along: str = "site_id",
) -> DataFrame:
    """Union new rows with stored rows that share their keys (see :func:`read_matching_rows`), if the table exists."""
    return (
        union([new_df, read_matching_rows(draft, table, new_df.select(*keys), along)])
        if table in draft
        else new_df
    )


def _get_last_applied_release(
    source: Target, target_release: Release, tables: Sequence[str]
) -> Release:
    """Return the last source release whose upserts were applied. Raise if they have since been rolled back or replaced."""
    applied_number = target_release.notes.get("followed_release", 0)
    latest_number = source.release().number
    if applied_number > latest_number:
        raise RuntimeError(
            f"{source.location} was replaced since this stream began; give it a new target"
        )
    applied_release = source.release(applied_number)
    for release in map(
        source.release,
        range(applied_number + 1, latest_number + 1) if applied_number else (),
    ):
        if rolled_back := [
            table
            for table in tables
            if release.version(table) < applied_release.version(table)
        ]:
            raise RuntimeError(
                f"{', '.join(rolled_back)} was rolled back or replaced; give this stream a new target"
            )
    return applied_release


def _apply_upserts(
    source: Target,
    tables: Sequence[str],
    target: Target,
    on_insert: ApplyBatch,
    on_update: ApplyBatch | None,
) -> None:
    """Apply pending upserts from upstream jobs in a single commit that also records the source release number."""
    draft = target.draft()
    current_release = source.release()
    applied_release = _get_last_applied_release(source, draft, tables)
    change_dfs = [
        conform_to_schema(
            current_release.changes_since(applied_release, table), table
        ).selectExpr(*TABLE_SCHEMAS[table], f"'{table}' AS from_table", "revised")
        for table in tables
        if current_release.version(table) > applied_release.version(table)
    ]
    if not change_dfs:
        return
    with scratch_scope(target.spark):
        upserts_df = materialize(union(change_dfs), "upserts")
        if not (updates_df := upserts_df.filter("revised").drop("revised")).isEmpty():
            if on_update is None:
                raise ValueError(
                    f"Rows in {source.location} were revised, and this stream can follow only new ones"
                )
            on_update(draft, updates_df)
        on_insert(draft, upserts_df.filter("NOT revised").drop("revised"))
        draft.commit(followed_release=current_release.number)


def apply_batches(
    data_dir: str,
    tables: Sequence[str],
    target: Target,
    on_insert: ApplyBatch,
    options: StreamOptions,
    on_update: ApplyBatch | None = None,
) -> Release:
    """Stream the source tables, apply each micro-batch to a draft with ``on_insert``, and return the latest release.

    With multiple tables, ``from_table`` holds each row's source table. The batch ID is committed together
    with the batch's changes, which makes writes idempotent: if the job stops before Spark checkpoints the
    batch, the replay is detected and skipped.

    Upserts from other streams are also consumed, so streams can be chained. ``on_insert`` receives each key
    once, with its row at that time, and ``on_update`` receives the row again after any later update.
    """
    spark = target.spark
    source = Target(target.spark, data_dir)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )

    def list_input_folders() -> dict[str, list[str]]:
        return {table: list_append_folders(spark, data_dir, table) for table in tables}

    def get_source_versions() -> list[int]:
        return list(map(source.release().version, tables))

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = target.draft()
        last_batch_id = draft.notes.get("batch_id")
        if last_batch_id == batch_id:
            return
        if last_batch_id != batch_id - 1 and (
            last_batch_id is not None or batch_id > 0
        ):
            raise RuntimeError(
                f"The checkpoint and the tables in {target.location} are out of step"
            )
        # A republished source table would deliver all its rows a second time.
        initial_folders = draft.notes.setdefault(
            "began_with",
            {table: folders[0] for table, folders in input_folders.items()},
        )
        if replaced := [
            table
            for table in tables
            if initial_folders[table] not in input_folders[table]
        ]:
            raise RuntimeError(
                f"{', '.join(replaced)} was replaced since this stream began; give it a new target"
            )
        with scratch_scope(spark):
            on_insert(draft, batch_df)
            draft.commit(batch_id=batch_id)

    source_changed = True
    while source_changed:
        input_folders, source_versions, source_changed = (
            list_input_folders(),
            get_source_versions(),
            False,
        )
        _apply_upserts(source, tables, target, on_insert, on_update)
        streams = {
            table: stream_folders(
                spark, table, input_folders[table], options.files_per_batch
            )
            for table in tables
        }
        tagged_df = union(
            derive(df, from_table=f"'{table}'") for table, df in streams.items()
        )
        stream_df = tagged_df if len(tables) > 1 else streams[tables[0]]
        writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
        query = writer.start(checkpointLocation=f"{target.location}/checkpoint")
        try:
            while not source_changed and not query.awaitTermination(POLL_SECONDS):
                source_changed = (list_input_folders(), get_source_versions()) != (
                    input_folders,
                    source_versions,
                ) and not query.status["isTriggerActive"]
        finally:
            query.stop()
    if "batch_id" not in target.release().notes:
        # No data has arrived yet; commit an empty batch to create the tables.
        commit_batch(create_small_df(spark, [], stream_df.schema), -1)
    return target.release()
