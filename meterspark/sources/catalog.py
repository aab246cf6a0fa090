"""Catalog tables for the fleet's statistics, updated incrementally by partition.

Both tables are partitioned by site group, so a change to some households reads and rewrites only
their partitions. Within a partition, rows are bucketed and sorted by sensor and day. Changes are
therefore merged without shuffling the stored rows, and a very large site is spread across all buckets.
One task merges a bucket across all partitions, so the bucket count scales with the row count.

The data files belong to a :class:`~meterspark.sources.targets.Target`, whose releases map each partition
to a folder. The catalog only mirrors the current release. As a result, the tables survive the loss of the
catalog, earlier releases act as backups, and any other job can use the target as a data folder.
"""

import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterspark.functions.text import identifier, literal
from meterspark.functions.times import epoch_day
from meterspark.operators.relational import derive, aggregate_by, union
from meterspark.operators.sizing import min_shuffle_partitions, estimate_num_partitions
from meterspark.operators.upsert import ROW_KEYS, first_free_id
from meterspark.schemas import GRAIN_TABLES, SENSOR_KEYS, TABLE_SCHEMAS
from meterspark.session import settings
from meterspark.sources.tables import conform_to_schema
from meterspark.sources.targets import Draft, Release, Target
from meterspark.workspace import materialize, scratch_scope

CHANGE_LOG_TABLE = "statistics_changes"
ROWS_PER_FILE = 4_000_000
LEAST_GROUPS, LEAST_BUCKETS = 8, 4

_BUCKET_KEY = (*SENSOR_KEYS, "start_day")
_ROW_KEY = (*_BUCKET_KEY, "start_ts")
_CHANGE_LOG_SCHEMA = (
    "run_no int, grain string, site_id bigint, metadata_id bigint, start_ts double, action string,"
    " created_ts double, state double, old_sum double, sum double, new_id bigint"
)
_LOCATION = "meterspark.target"
_RELEASE = "meterspark.release"
# Allow a bucketed join when the bucket columns are only a subset of the join keys.
_BUCKET_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class TableNames(NamedTuple):
    """Catalog names of the two statistics tables and their change log."""

    hourly: str = GRAIN_TABLES["hourly"]
    short_term: str = GRAIN_TABLES["short_term"]
    log: str = CHANGE_LOG_TABLE


def _site_group_expr(release: Release) -> str:
    return f"int(pmod(xxhash64(bigint(site_id)), {release.notes['groups']}))"


def _merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    keyed_changes = changes.selectExpr(
        *ROW_KEYS,
        f"{epoch_day('start_ts')} AS start_day",
        "struct(action, new_id AS id, created_ts, state, sum) AS _new",
    )
    merged = derive(
        stored.join(keyed_changes, list(_ROW_KEY), "full"),
        sum="if(_new IS NULL, sum, _new.sum)",
        **{
            name: f"if(_new.action = 'insert', _new.{name}, {name})"
            for name in ("id", "created_ts", "state")
        },
    )
    return merged.selectExpr(*map(identifier, stored.columns))


def _differences(old: DataFrame, new: DataFrame, grain: str, next_id: int) -> DataFrame:
    """Return one change per key whose rows differ, including the full ``new`` row. Extra columns are not compared."""
    old_structs = old.selectExpr(
        *ROW_KEYS, f"struct({', '.join(TABLE_SCHEMAS[GRAIN_TABLES[grain]])}) AS old"
    )
    joined = old_structs.join(
        new.selectExpr(*ROW_KEYS, "struct(*) AS new"), list(ROW_KEYS), "full"
    )
    is_changed = " OR ".join(
        f"old.{name} IS DISTINCT FROM new.{name}"
        for name in TABLE_SCHEMAS[GRAIN_TABLES[grain]]
    )
    return joined.filter(is_changed).selectExpr(
        f"'{grain}' AS grain",
        *ROW_KEYS,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action",
        *(
            f"if(new IS NULL, old.{name}, new.{name}) AS {name}"
            for name in ("created_ts", "state")
        ),
        "old.sum AS old_sum",
        "new.sum AS sum",
        f"if(old IS NULL, coalesce(new.id, {next_id} + monotonically_increasing_id()), NULL) AS new_id",
        "new",
    )


def _replace(stored: DataFrame, changes: DataFrame) -> DataFrame:
    keyed_changes = changes.selectExpr(
        *ROW_KEYS,
        f"{epoch_day('start_ts')} AS start_day",
        "action AS _action",
        "new_id AS _new_id",
        "new AS _new",
    )
    merged = stored.join(keyed_changes, list(_ROW_KEY), "full").filter(
        "_action IS DISTINCT FROM 'delete'"
    )
    value_columns = {
        name: identifier(name) for name in stored.columns if name not in _ROW_KEY
    }
    replaced = derive(
        merged,
        **{
            name: f"if(_new IS NULL, {field}, _new.{field})"
            for name, field in value_columns.items()
        },
    )
    return derive(replaced, id="coalesce(_new_id, id)").selectExpr(
        *map(identifier, stored.columns)
    )


class CatalogTables:
    """Manage both statistics tables and their change log. Supports only one writer at a time.

    ``location`` is required only if the tables are not yet registered in the catalog. Opening the tables
    syncs the catalog with the current release, which also rolls back a run that was killed midway.
    """

    def __init__(
        self, spark: SparkSession, names: TableNames, location: str | None = None
    ):
        self.spark = spark
        self._names = dict(
            zip((*GRAIN_TABLES.values(), CHANGE_LOG_TABLE), names, strict=True)
        )
        table_properties = {
            name: self._properties(name)
            for name in names
            if spark.catalog.tableExists(name)
        }
        location = location or table_properties.get(names.hourly, {}).get(_LOCATION)
        if not location:
            raise ValueError(
                f"{names.hourly} is no standing table yet; say where its files are to lie"
            )
        self.target = Target(spark, location)
        if conflicts := [
            name
            for name, props in table_properties.items()
            if props.get(_LOCATION) != self.target.location
        ]:
            raise ValueError(
                f"The catalog already has other tables named {', '.join(conflicts)}"
            )
        self.release = self.target.release()
        catalog_releases = {
            table_properties.get(name, {}).get(_RELEASE) for name in names
        }
        if self.loaded and catalog_releases != {str(self.release.number)}:
            self._restore()

    @property
    def loaded(self) -> bool:
        """Whether the initial load has completed."""
        return CHANGE_LOG_TABLE in self.release

    def load(
        self, hourly: DataFrame, short_term: DataFrame, expected_rows: int = 0
    ) -> None:
        """Create and load the tables, sized for ``expected_rows`` in the larger one. Extra columns are preserved."""
        if self.loaded:
            raise ValueError(f"{self.target.location} holds standing tables already")
        tables = {
            name: conform_to_schema(df, name)
            for name, df in zip(
                GRAIN_TABLES.values(), (hourly, short_term), strict=True
            )
        }
        num_groups = math.isqrt(expected_rows // ROWS_PER_FILE)
        draft = self.target.draft()
        draft.withdraw(*tables)
        draft.notes.update(
            groups=max(num_groups, LEAST_GROUPS),
            buckets=max(estimate_num_partitions(expected_rows), LEAST_BUCKETS),
        )
        for table, df in tables.items():
            with_start_day = derive(df, start_day=epoch_day("start_ts"))
            self._write_groups(
                draft,
                table,
                with_start_day.repartition(draft.notes["buckets"], *_BUCKET_KEY),
            )
        draft.adopt_parts(CHANGE_LOG_TABLE, {}, StructType.fromDDL(_CHANGE_LOG_SCHEMA))
        self._commit(draft, runs=0, next_id=max(map(first_free_id, tables.values())))

    @contextmanager
    def run_scope(self) -> Iterator[None]:
        """Open the scratch scope for one run, with at least as many shuffle partitions as the tables have buckets."""
        with scratch_scope(self.spark), min_shuffle_partitions(
            self.spark, self.release.notes["buckets"]
        ):
            yield

    def groups_of(self, sites: DataFrame) -> list[int]:
        """Return the partitions (site groups) that contain the given sites."""
        return sorted(
            sites.selectExpr(f"collect_set({_site_group_expr(self.release)})").first()[
                0
            ]
        )

    def read(
        self, grain: str, groups: Collection[int], as_of: Release | None = None
    ) -> DataFrame:
        """Read the given partitions of a table, optionally as of an earlier release, and validate the schema."""
        table = GRAIN_TABLES[grain]
        if as_of:
            df = as_of.read_parts(table, as_of.parts(table).keys() & map(str, groups))
            return conform_to_schema(
                derive(
                    df,
                    start_day=epoch_day("start_ts"),
                    site_group=_site_group_expr(as_of),
                ),
                table,
            )
        df = self.spark.read.table(self._names[table])
        return conform_to_schema(df.filter(df["site_group"].isin(list(groups))), table)

    def entries(self, run_no: int | None = None) -> DataFrame:
        """Return the change log entries of a run, by default the latest."""
        run_no = self.release.notes["runs"] if run_no is None else run_no
        return (
            self.spark.read.table(self._names[CHANGE_LOG_TABLE])
            .filter(f"run = {run_no:d}")
            .drop("run")
        )

    def releases_around(self, run_no: int) -> tuple[Release, Release]:
        """Return the releases immediately before and after a run."""
        release_number = self.release.notes.get("release_of_run", {}).get(str(run_no))
        if release_number is None:
            raise ValueError(f"{self.target.location} has no run {run_no}")
        return self.target.release(release_number - 1), self.target.release(
            release_number
        )

    def apply(self, draft: Draft, changes: DataFrame) -> None:
        """Log the changes as a new run, upsert them into the affected partitions, and commit the draft.

        Each change has a ``grain``, the row's key and measures, its ``old_sum``, and an ``action``: ``insert``
        the row or ``update`` its sum. On failure, both tables and the change log are left unchanged.
        """
        new_id_expr = f"if(action = 'insert', {draft.notes['next_id']} + monotonically_increasing_id(), NULL)"
        change_log = self._log(draft, derive(changes, new_id=new_id_expr))
        self._rewrite(
            draft,
            change_log,
            lambda stored, grain: _merge_changes(
                stored, change_log.filter(f"grain = '{grain}'")
            ),
        )

    def revise(
        self, draft: Draft, old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
    ) -> None:
        """Replace the ``old`` rows of each grain with the ``new`` ones as a new run, and commit the draft.

        Both have the columns of :meth:`read`, and ``old`` must include every stored row whose key is in ``new``.
        Only changed rows are logged, and only their partitions are rewritten. An inserted row without an
        ``id`` is assigned an unused one. A deleted row is logged with the action ``delete`` and no new sum.
        """
        changes = {
            grain: materialize(
                _differences(df, new[grain], grain, draft.notes["next_id"]),
                "differences",
            )
            for grain, df in old.items()
        }
        change_log = self._log(draft, union(df.drop("new") for df in changes.values()))
        self._rewrite(
            draft, change_log, lambda stored, grain: _replace(stored, changes[grain])
        )

    def _log(self, draft: Draft, changes: DataFrame) -> DataFrame:
        run_no = draft.notes["runs"] = draft.notes["runs"] + 1
        draft.notes.setdefault("release_of_run", {})[str(run_no)] = draft.number
        return draft.write(
            CHANGE_LOG_TABLE,
            derive(changes, run_no=str(run_no)).select(
                *draft.schema(CHANGE_LOG_TABLE).names
            ),
            part=run_no,
        )

    def _rewrite(
        self,
        draft: Draft,
        change_log: DataFrame,
        merge: Callable[[DataFrame, str], DataFrame],
    ) -> None:
        next_id = draft.notes["next_id"]
        affected_groups = aggregate_by(
            change_log,
            ["grain"],
            groups=f"collect_set({_site_group_expr(draft)})",
            last_id="max(new_id)",
        )
        with settings(self.spark, _BUCKET_JOIN_CONF):
            for grain, groups, last_id in affected_groups.collect():
                # A partition whose rows are all deleted gets no new folder, so its old one must be dropped.
                draft.withdraw_parts(GRAIN_TABLES[grain], map(str, groups))
                self._write_groups(
                    draft, GRAIN_TABLES[grain], merge(self.read(grain, groups), grain)
                )
                next_id = max(next_id, (last_id or 0) + 1)
        self._commit(draft, next_id=next_id)

    def _properties(self, name: str) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())

    def _partitions(self, name: str) -> set[str]:
        return {
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }

    def _write_groups(self, draft: Draft, table: str, df: DataFrame) -> None:
        """Write whole partitions to a new folder via a temporary table, as Spark only supports bucketing for tables."""
        folder = draft.new_folder(table)
        temp_table = f"meterspark_{uuid.uuid4().hex}"
        writer = derive(df, site_group=_site_group_expr(draft)).write.bucketBy(
            draft.notes["buckets"], *_BUCKET_KEY
        )
        writer.sortBy(*_ROW_KEY).saveAsTable(
            temp_table, "parquet", partitionBy="site_group", path=folder
        )
        try:
            partition_paths = {
                group: f"{folder}/site_group={group}"
                for group in self._partitions(temp_table)
            }
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")
        draft.adopt_parts(
            table, partition_paths, df.drop("start_day", "site_group").schema
        )

    def _declare(self, table: str, release: Release) -> None:
        columns_ddl = release.schema(table).toDDL()
        bucket_columns = ", ".join(_BUCKET_KEY)
        table_ddl = (
            f"({columns_ddl}, run int) USING parquet PARTITIONED BY (run)"
            if table == CHANGE_LOG_TABLE
            else f"({columns_ddl}, start_day bigint, site_group int) USING parquet PARTITIONED BY (site_group)"
            f" CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}, start_ts) INTO {release.notes['buckets']} BUCKETS"
        )
        table_location = literal(f"{self.target.location}/catalog/{table}")
        target_location = literal(self.target.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._names[table]} {table_ddl}"
            f" LOCATION {table_location} TBLPROPERTIES ('{_LOCATION}' = {target_location})"
        )

    def _mark(self, release_marker: object) -> None:
        for name in self._names.values():
            self.spark.sql(
                f"ALTER TABLE {name} SET TBLPROPERTIES ('{_RELEASE}' = '{release_marker}')"
            )

    def _point(
        self, table: str, new_paths: dict[str, str], current_paths: dict[str, str]
    ) -> None:
        name = self._names[table]
        partition_column = "run" if table == CHANGE_LOG_TABLE else "site_group"
        existing_partitions = self._partitions(name)
        add_clauses = []
        for partition in existing_partitions | new_paths.keys():
            partition_spec = f"PARTITION ({partition_column} = {partition})"
            if partition not in new_paths:
                self.spark.sql(f"ALTER TABLE {name} DROP {partition_spec}")
            elif partition not in existing_partitions:
                add_clauses.append(
                    f"{partition_spec} LOCATION {literal(new_paths[partition])}"
                )
            elif new_paths[partition] != current_paths.get(partition):
                self.spark.sql(
                    f"ALTER TABLE {name} {partition_spec} SET LOCATION {literal(new_paths[partition])}"
                )
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")

    def _show(self, release: Release, current_release: Release | None = None) -> None:
        """Point the catalog's partitions at a release's folders. The tables are external, so no files are modified."""
        for table in self._names:
            if not all(map(str.isdigit, release.parts(table))):
                raise ValueError(
                    f"Another job has replaced {table} in {self.target.location}; roll that back"
                )
            self._declare(table, release)
        self._mark("changing")
        for table in self._names:
            self._point(
                table,
                release.parts(table),
                current_release.parts(table) if current_release else {},
            )

    def _restore(self) -> None:
        self.release = self.target.release()
        self._show(self.release)
        self._mark(self.release.number)

    def _commit(self, draft: Draft, **metadata: int) -> None:
        try:
            self._show(draft, self.release)
            self.release = draft.commit(**metadata)
        except BaseException:
            if self.loaded:
                self._restore()
            raise
        self._mark(self.release.number)
