"""Publish multiple tables atomically.

Every write goes to a new folder under ``<target>/data``. A numbered release manifest under
``<target>/releases`` lists the folders that make up each table. Readers use the latest release,
so they never see partial writes, and earlier releases remain available as backups. Nothing is
overwritten or deleted. A target supports a single writer at a time.

Frequently updated tables are stored as *runs*, as in an LSM tree: each change is written to its own
small folder, and readers resolve each key by precedence and version (merge-on-read). A run is
compacted with the previous one when it approaches that run's size, which keeps both the number of
runs and write amplification low.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterspark.operators.relational import (
    derive,
    lookup_join,
    build_range_filter,
    create_small_df,
    aggregate_by,
    union,
)
from meterspark.sources.storage import Folder
from meterspark.workspace import new_folder

log = logging.getLogger(__name__)

DEFAULT_PART = "all"

# Extra columns on every row in a run: the version that wrote it, and a tombstone flag marking its key as deleted.
_RUN_METADATA_SCHEMA = "_version bigint, _withdrawn boolean"


@dataclass
class _ReleaseMetadata:
    """Contents of a release manifest: each table's folders by part, its schema, and the job's progress metadata.

    For each table stored as runs, ``runs`` holds its ``keys``, its ``precedence`` and the run ``sizes``.
    """

    folders: dict[str, dict[str, str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    runs: dict[str, dict] = field(default_factory=dict)


class Release:
    """A snapshot of a target's tables. Release 0 is the empty state before the first commit."""

    def __init__(self, target: "Target", number: int, metadata: _ReleaseMetadata):
        self.target = target
        self.number = number
        self._contents = metadata

    def __contains__(self, table: str) -> bool:
        return table in self._contents.folders

    @property
    def notes(self) -> dict:
        """Progress metadata recorded by the job."""
        return self._contents.notes

    def parts(self, table: str) -> dict[str, str]:
        """Return a table's folders by part name, or an empty dict if the table does not exist."""
        return self._contents.folders.get(table, {})

    def folder(self, table: str) -> str:
        """Return the folder of a table or file set that was written as a single part."""
        return self._contents.folders[table][DEFAULT_PART]

    def schema(self, table: str) -> StructType:
        """Return the schema of a table."""
        return StructType.fromJson(self._contents.schemas[table])

    def has_runs(self, table: str) -> bool:
        """Return whether a table is stored as runs, which later releases may compact or supersede."""
        return table in self._contents.runs

    def plain_parts(self, table: str) -> dict[str, str]:
        """Return a table's folders by part name, excluding runs."""
        runs = self._contents.runs[table]["sizes"] if self.has_runs(table) else {}
        return {
            part: folder
            for part, folder in self.parts(table).items()
            if part not in runs
        }

    def _scan(
        self, table: str, parts: Collection[str], extra_fields_ddl: str | None = None
    ) -> DataFrame:
        spark = self.target.spark
        extra_fields = StructType.fromDDL(extra_fields_ddl) if extra_fields_ddl else ()
        schema = StructType([*self.schema(table), *extra_fields])
        folders = [self.parts(table)[part] for part in parts]
        return (
            spark.read.schema(schema).parquet(*folders)
            if folders
            else create_small_df(spark, [], schema)
        )

    def _winners(
        self, table: str, runs: Collection[str], where: str = "true"
    ) -> DataFrame:
        rows = self._scan(table, runs, _RUN_METADATA_SCHEMA).filter(where)
        run_metadata = self._contents.runs[table]
        if len(runs) < 2 or not run_metadata["keys"]:
            return rows
        current_versions = aggregate_by(
            rows,
            run_metadata["keys"],
            _version=f"max_by(_version, struct({run_metadata['precedence']}, _version))",
        )
        return lookup_join(
            rows, current_versions, [*run_metadata["keys"], "_version"], "left_semi"
        )

    def read_parts(self, table: str, parts: Collection[str]) -> DataFrame:
        """Read the given parts of a table."""
        return self._scan(table, parts)

    def read(self, table: str, where: str = "true") -> DataFrame:
        """Read a table. Pass key-only predicates as ``where`` to filter each run before merging."""
        runs = self._contents.runs[table]["sizes"] if self.has_runs(table) else {}
        base_rows = self._scan(table, self.plain_parts(table)).filter(where)
        if not runs:
            return base_rows
        return base_rows.union(
            self._winners(table, runs, where)
            .filter("NOT _withdrawn")
            .drop("_version", "_withdrawn")
        )

    def version(self, table: str) -> int:
        """Return the number of upserts applied to a table."""
        return self._contents.runs[table]["version"] if self.has_runs(table) else 0

    def changes_since(self, base_release: "Release", table: str) -> DataFrame:
        """Return the current rows upserted after ``base_release``; ``revised`` flags keys that already existed in it.

        Compaction preserves row versions, so scans can skip files with no newer rows.
        """
        run_metadata = self._contents.runs[table]
        version_filter = f"_version > {base_release.version(table)}"
        # An older row can only take priority over a newer one if a precedence is set.
        current_rows = self._winners(
            table,
            run_metadata["sizes"],
            version_filter if run_metadata["precedence"] == "0" else "true",
        )
        changed_rows = current_rows.filter(f"{version_filter} AND NOT _withdrawn").drop(
            "_version", "_withdrawn"
        )
        if not (run_metadata["keys"] and base_release.has_runs(table)):
            return derive(changed_rows, revised="false")
        existing_keys = base_release.read(
            table, build_range_filter(changed_rows, run_metadata["keys"][0])
        ).selectExpr(*run_metadata["keys"], "true AS revised")
        return lookup_join(
            changed_rows, existing_keys.distinct(), run_metadata["keys"], "left"
        ).fillna(False, ["revised"])


class Draft(Release):
    """An uncommitted release. It starts as a copy of the current one and is invisible to readers until committed."""

    def new_folder(self, table: str) -> str:
        """Return a unique path for new table data."""
        return f"{self.target.location}/data/{table}/{self.number:08d}-{uuid.uuid4().hex[:12]}"

    def _record(self, table: str, schema: StructType, folders: dict[str, str]) -> None:
        self._contents.schemas[table] = schema.toNullable().jsonValue()
        self._contents.folders[table] = folders

    def adopt(self, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as a table without copying it."""
        self._record(table, schema, {DEFAULT_PART: path})

    def adopt_parts(
        self, table: str, folders: dict[str, str], schema: StructType
    ) -> None:
        """Register existing Parquet folders as new or replacement parts of a table."""
        self._record(table, schema, self.parts(table) | folders)

    def inherit(self, table: str, source: Release) -> None:
        """Shallow-clone a table from another target's release, without copying its data."""
        self._record(table, source.schema(table), dict(source.parts(table)))
        if source.has_runs(table):
            self._contents.runs[table] = deepcopy(source._contents.runs[table])

    def reserve(self, name: str) -> str:
        """Allocate a new folder for the caller to write to, replacing any earlier one registered under ``name``."""
        self._contents.folders[name] = {DEFAULT_PART: self.new_folder(name)}
        return self.folder(name)

    def write(
        self, table: str, rows: DataFrame, part: object | None = None
    ) -> DataFrame:
        """Replace a table, or add or replace one named part of it. Returns a scan of the written rows."""
        folder = self.new_folder(table)
        rows.write.parquet(folder)
        if part is None:
            self.withdraw(table)
        part_name = DEFAULT_PART if part is None else str(part)
        self._record(table, rows.schema, {**self.parts(table), part_name: folder})
        return self._scan(table, [part_name])

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table. Returns a scan of the appended rows."""
        return self.write(table, rows, part=uuid.uuid4().hex)

    def _write_run(self, table: str, rows: DataFrame) -> str:
        folder = self.new_folder(table)
        run_id = uuid.uuid4().hex
        rows.write.parquet(folder)
        self._contents.folders[table][run_id] = folder
        self._contents.runs[table]["sizes"][run_id] = Folder(
            self.target.spark, folder
        ).size()
        return run_id

    def _compact(self, table: str) -> None:
        """Merge the newest runs, including each older run while it is less than twice their combined size."""
        keys, sizes = (
            self._contents.runs[table][field_name] for field_name in ("keys", "sizes")
        )
        runs_to_merge: list[str] = []
        for run_id in reversed(sizes):
            if runs_to_merge and sizes[run_id] >= 2 * sum(
                sizes[run] for run in runs_to_merge
            ):
                break
            runs_to_merge.append(run_id)
        if len(runs_to_merge) > 1:
            merged = self._winners(table, runs_to_merge).filter(
                "NOT _withdrawn" if len(runs_to_merge) == len(sizes) else "true"
            )
            self._write_run(table, merged.sort(*keys) if keys else merged)
            for run_id in runs_to_merge:
                del sizes[run_id], self._contents.folders[table][run_id]

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        outdated: DataFrame | None = None,
        precedence: str = "0",
    ) -> DataFrame:
        """Replace all stored rows whose keys appear in ``rows`` or ``outdated``. Returns a scan of ``rows``.

        Only the delta is written, apart from occasional compaction. Stored rows with a higher
        ``precedence`` are retained instead. Without keys, the rows are appended. Parts written or
        registered by other methods are never replaced, so they must not contain these keys.
        """
        run_metadata = self._contents.runs.setdefault(
            table, {"keys": list(keys), "precedence": precedence, "sizes": {}}
        )
        run_metadata["version"] = run_metadata.get("version", 0) + 1
        self._record(table, rows.schema, self.parts(table))
        tombstones = (
            []
            if outdated is None
            else [outdated.selectExpr(*keys, "true AS _withdrawn")]
        )
        changes = derive(
            union([derive(rows, _withdrawn="false"), *tombstones]),
            _version=f"{run_metadata['version']}L",
        )
        run_id = self._write_run(
            table, changes.sortWithinPartitions(*keys) if keys else changes
        )
        written_rows = self._winners(table, [run_id], "NOT _withdrawn").drop(
            "_version", "_withdrawn"
        )
        self._compact(table)
        return written_rows

    def withdraw(self, *tables: str) -> None:
        """Drop tables from this release. Earlier releases are unaffected."""
        for table in tables:
            self._contents.folders.pop(table, None)
            self._contents.schemas.pop(table, None)
            self._contents.runs.pop(table, None)

    def withdraw_parts(self, table: str, parts: Iterable[str]) -> None:
        """Drop the given parts of a table from this release, if they exist."""
        for part in parts:
            self.parts(table).pop(part, None)

    def commit(self, **notes: object) -> Release:
        """Publish the draft atomically. Fails if another release was committed first."""
        self.notes.update(notes)
        self.target.releases.create_text(
            _release_file_name(self.number),
            json.dumps(asdict(self._contents), indent=1),
        )
        log.info(
            "Published %s/%s",
            self.target.releases.location,
            _release_file_name(self.number),
        )
        return Release(self.target, self.number, deepcopy(self._contents))


def _release_file_name(number: int) -> str:
    return f"{number:08d}.json"


class Target:
    """The output folder that a job publishes to. Defaults to a new location in the shared folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = Folder(
            spark, location or new_folder(spark, "results/job")
        ).location
        self.releases = Folder(spark, f"{self.location}/releases")

    def _latest_number(self) -> int:
        upper_bound = 1
        while self.releases.has(_release_file_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self.releases.has(_release_file_name(number)),
        )

    def _contents(self, number: int) -> _ReleaseMetadata:
        return (
            _ReleaseMetadata(
                **json.loads(self.releases.read_text(_release_file_name(number)))
            )
            if number
            else _ReleaseMetadata()
        )

    def release(self, number: int | None = None) -> Release:
        """Return the release with the given number, or the latest by default."""
        number = self._latest_number() if number is None else number
        return Release(self, number, self._contents(number))

    def draft(self) -> Draft:
        """Start a draft of the next release."""
        latest_number = self._latest_number()
        return Draft(self, latest_number + 1, self._contents(latest_number))

    def roll_back(self, number: int) -> Release:
        """Restore an earlier release by republishing it as the latest one."""
        return Draft(self, self._latest_number() + 1, self._contents(number)).commit()
