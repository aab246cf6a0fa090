"""Read and update recorder databases supplied as standalone ``.db`` files or inside system backups.

A backup is a tar archive of compressed tar archives, one of which contains the database in its ``data`` directory.
Files of any size are extracted, validated and updated in streaming fashion, each by a single task. SQLite can only
open mounted files, so the uploads and the output must be on a file system mounted on every executor.
"""

import gzip
import shutil
import sqlite3
import tarfile
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from pathlib import Path, PurePosixPath
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.text import literal
from meterspark.sources.decoding import Columns, decode_files, single_row_block
from meterspark.sources.recorder_files import (
    DATABASE_METADATA_SCHEMA,
    SQLITE_SIGNATURE,
    apply_to_database,
    describe_database,
    list_fields_if_intact,
)
from meterspark.sources.storage import Folder
from meterspark.sources.uploads import SITE_ID_PATTERN, list_files, site_id_expr

FILE_ID_PATTERN = r"/file_id=(-?\d+)\b"
FILES_PER_TASK = 64

_CORRUPT_ARCHIVE_ERRORS = (tarfile.TarError, gzip.BadGzipFile, zlib.error, EOFError)
_CHUNK_BYTES = 1 << 20


def resolve_local_path(spark: SparkSession, location: str) -> str:
    """Resolve a location to a local file system path, raising ``ValueError`` for any other URI scheme."""
    scheme, _, path = Folder(spark, location).location.partition(":")
    if scheme != "file":
        raise ValueError(
            f"Databases must lie on a mounted file system, and {location} does not"
        )
    return path


def open_read_only(path: str | Path) -> closing[sqlite3.Connection]:
    """Open a database read-only, without locking it or creating a journal file."""
    return closing(
        sqlite3.connect(f"{Path(path).as_uri()}?mode=ro&immutable=1", uri=True)
    )


@contextmanager
def _temporary_path(beside: Path) -> Iterator[Path]:
    """Yield a temporary sibling path for an atomic write, so that failed or duplicate task attempts are safe."""
    beside.parent.mkdir(parents=True, exist_ok=True)
    temp_path = beside.with_name(f".pending-{uuid.uuid4().hex}")
    try:
        yield temp_path
    finally:
        temp_path.unlink(missing_ok=True)


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a truncated or corrupt header, which ``tarfile`` would otherwise treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except (
            tarfile.EmptyHeaderError,
            tarfile.TruncatedHeaderError,
            tarfile.InvalidHeaderError,
        ) as error:
            raise tarfile.ReadError(error) from error


def _iter_tar_files(
    archive: tarfile.TarFile,
) -> Iterator[tuple[PurePosixPath, BinaryIO]]:
    return (
        (PurePosixPath(member.name), archive.extractfile(member))
        for member in archive
        if member.isfile()
    )


def _iter_backup_databases(backup_path: Path) -> Iterator[BinaryIO]:
    with tarfile.open(backup_path, "r|*", tarinfo=_StrictTarInfo) as outer:
        for name, compressed in _iter_tar_files(outer):
            if name.match("*.tar.gz"):
                with gzip.open(compressed) as stream, tarfile.open(
                    fileobj=stream, mode="r|"
                ) as inner:
                    yield from (
                        content
                        for path, content in _iter_tar_files(inner)
                        if path.match("data/*.db")
                    )
                    # Drain the stream: gzip only verifies the checksum at EOF.
                    while stream.read(_CHUNK_BYTES):
                        pass


def _describe_database_file(path: Path) -> dict:
    with path.open("rb") as file, open_read_only(path) as connection:
        return describe_database(
            connection,
            (
                list_fields_if_intact(connection)
                if file.read(len(SQLITE_SIGNATURE)) == SQLITE_SIGNATURE
                else None
            ),
        )


def unpack_backup(backup_path: Path, output_path: Path) -> dict:
    """Extract a backup's database and return its metadata. If there are several, use the first with statistics."""
    metadata = {}
    try:
        for content in _iter_backup_databases(backup_path):
            if "statistics.start_ts" not in metadata.get("fields", ()):
                with _temporary_path(output_path) as temp_path:
                    with temp_path.open("wb") as file:
                        shutil.copyfileobj(content, file, _CHUNK_BYTES)
                    metadata = _describe_database_file(temp_path)
                    temp_path.replace(output_path)
    except _CORRUPT_ARCHIVE_ERRORS:
        return {}
    return metadata


def _repartition_by_file_count(
    files: DataFrame, file_count: int, *keys: str
) -> DataFrame:
    """Repartition by file count rather than data size, since each small row represents a whole file to process."""
    return files.repartition(
        max(
            file_count // FILES_PER_TASK,
            files.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def find_databases(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    site: int | str = SITE_ID_PATTERN,
) -> DataFrame:
    """Return metadata for each non-empty matching file, with ``packaging`` and its database's ``path`` and ``size``.

    Evaluating the result extracts the backups into ``output_dir``. A backup that is corrupt or has no database
    is reported as unreadable. File ids come from ``file_id=`` in the path, or else are assigned by file age.
    """
    uploads = list_files(
        spark, f"file:{resolve_local_path(spark, pattern)}"
    ).selectExpr(
        f"coalesce(try_cast(regexp_extract(path, {literal(FILE_ID_PATTERN)}) AS bigint), file_id) AS file_id",
        f"{site_id_expr(site)} AS site_id",
        "path AS upload",
    )
    output_root = resolve_local_path(spark, output_dir)

    def inspect_upload(file: dict) -> Iterator[Columns]:
        db_path = upload_path = Path(file["upload"].removeprefix("file:"))
        if upload_path.suffix == ".db":
            packaging = "bare"
            metadata = _describe_database_file(upload_path)
        else:
            db_path = Path(output_root, f"{file['site_id']}_{file['file_id']}.db")
            packaging = "backup"
            metadata = unpack_backup(upload_path, db_path)
        yield single_row_block(
            packaging=packaging,
            path=str(db_path),
            size=db_path.stat().st_size if metadata else None,
            **metadata,
        )

    schema = f"packaging string, path string, size bigint, {DATABASE_METADATA_SCHEMA}"
    return decode_files(
        _repartition_by_file_count(uploads, uploads.count()), inspect_upload, schema
    )


def write_updated_copy(
    source_path: Path, output_path: Path, changes: Iterable[pa.RecordBatch]
) -> str | None:
    """Copy a database and apply the changes atomically. If one is rejected, apply none and return the issue."""
    with _temporary_path(output_path) as temp_path:
        shutil.copyfile(source_path, temp_path)
        with closing(sqlite3.connect(temp_path)) as connection:
            connection.executescript(
                "PRAGMA locking_mode = EXCLUSIVE; PRAGMA synchronous = OFF"
            )
            issue = apply_to_database(connection, changes)
        temp_path.replace(output_path)
    return issue


def write_updated_databases(
    files: DataFrame, changes: DataFrame, output_dir: str
) -> DataFrame:
    """Lazily write an updated copy of each site's single database; return its ``path``, ``size`` and ``issue``."""
    output_root = resolve_local_path(files.sparkSession, output_dir)

    def update_database(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        site_id, file_id, packaging, source_path = (scalar.as_py() for scalar in key)
        output_path = Path(output_root, f"site_id={site_id}", "recorder.db")
        issue = write_updated_copy(
            Path(source_path),
            output_path,
            (batch.filter(batch["action"].is_valid()) for batch in batches),
        )
        file_info = single_row_block(
            site_id=site_id, file_id=file_id, packaging=packaging, path=str(output_path)
        )
        yield pa.record_batch(
            {
                **file_info,
                "size": [output_path.stat().st_size],
                "issue": pa.array([issue], pa.string()),
            }
        )

    group_keys = ("site_id", "file_id", "packaging", "path")
    schema = "site_id bigint, file_id bigint, packaging string, path string, size bigint, issue string"
    files_with_changes = _repartition_by_file_count(
        files.select(*group_keys), files.count(), "site_id"
    ).join(changes, "site_id", "left")
    return files_with_changes.groupBy(*group_keys).applyInArrow(update_database, schema)
