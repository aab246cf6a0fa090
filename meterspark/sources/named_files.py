"""Write output files with custom names, such as one per series or household.

On a mounted file system, tasks write files directly under their final names, which avoids a second
rename for a fleet's millions of files. On other file systems, files go through Spark's writer and commit
protocol, using the session's Hadoop schemes and credentials, and are renamed afterwards. The output is identical.
"""

import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from meterspark.operators.relational import derive, aggregate_by
from meterspark.sources.storage import Folder
from meterspark.workspace import materialize, allocate_scratch_folder

Render = Callable[[pa.RecordBatch], pa.Array]

_RENAMING_THREADS, _RENAMES_AT_ONCE = 16, 4096


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme.startswith('s3') else scheme}:{quote(rest, safe='/:@=')}"
    )


@contextmanager
def _open_atomic_writer(files: fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    """Write a file atomically via a temporary path, so that a task can safely fail or run twice."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.pending-{uuid.uuid4().hex}"
    files.create_dir(folder)
    with files.open_output_stream(temp_path) as stream:
        yield stream
    files.move(temp_path, path)


def _stretches(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str], render: Render
) -> Iterator[tuple[dict, int, pa.Buffer]]:
    """Yield the key, row count and rendered bytes of each segment: a batch's consecutive rows of one file chunk."""
    for batch in batches:
        keys = batch.select(key_columns)
        offsets = sorted(
            {0}.union(
                *(
                    pc.run_end_encode(column).run_ends.to_pylist()
                    for column in keys.columns
                )
            )
        )
        contents = pc.binary_join(
            pa.ListArray.from_arrays(offsets, render(batch).cast(pa.binary())), b""
        )
        for index, key in enumerate(keys.take(offsets[:-1]).to_pylist()):
            yield key, offsets[index + 1] - offsets[index], contents[index].as_buffer()


def _concat_chunks(
    batches: Iterator[pa.RecordBatch], folder: str, scratch_folder: str
) -> Iterator[pa.RecordBatch]:
    (output_fs, output_root), (scratch_fs, scratch_root) = resolve_filesystem(
        folder
    ), resolve_filesystem(scratch_folder)
    for batch in batches:
        for file in batch.select(["path", "chunks"]).to_pylist():
            if file["chunks"] != [0]:
                with _open_atomic_writer(
                    output_fs, f"{output_root}/{file['path']}"
                ) as stream:
                    for chunk in file["chunks"]:
                        with scratch_fs.open_input_stream(
                            f"{scratch_root}/{file['path']}.{chunk}"
                        ) as chunk_stream:
                            shutil.copyfileobj(chunk_stream, stream)
        yield batch


def _commit_files(
    sorted_df: DataFrame,
    keys: Sequence[str],
    folder: Folder,
    build_path: Callable[[dict], str],
    render: Render,
) -> DataFrame:
    """Render the lines in parallel, write each file's segments with Spark's writer, and rename the part files.

    Spark's text writer copies arbitrary bytes, but appends a separator to each segment. A segment's last byte is
    therefore used as its separator, which takes one write for text files and at most 256 for binary files.
    """
    spark = sorted_df.sparkSession

    def render_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    dict(
                        key,
                        path=build_path(key),
                        line_count=num_rows,
                        lines=data[:-1].to_pybytes(),
                        ending=data[-1],
                    )
                    for key, num_rows, data in _stretches(
                        [batch], [*keys, "chunk"], render
                    )
                ]
            )

    schema = sorted_df.selectExpr(
        *keys, "chunk", "'' AS path", "0L AS line_count", "X'' AS lines", "0L AS ending"
    ).schema
    rendered = derive(
        sorted_df.mapInArrow(render_segments, schema.toNullable()),
        piece="monotonically_increasing_id()",
    )
    segments = materialize(rendered, "file-pieces", partition_by="ending")
    manifest = materialize(
        aggregate_by(
            segments, [*keys, "path"], line_count="sum(line_count)", file="min(piece)"
        ),
        "files",
    )

    staging_folder = Folder(spark, f"{folder.location}/unnamed-{uuid.uuid4().hex}")
    for last_byte in segments.selectExpr("collect_set(ending)").first()[0] or b"\n":
        by_file = (
            segments.filter(f"ending = {last_byte}")
            .join(manifest.select("path", "file"), "path")
            .repartition("file")
        )
        lines = by_file.sortWithinPartitions("file", "chunk", "piece").selectExpr(
            "file", "string(lines)"
        )
        writer = lines.write.partitionBy("file").options(
            maxRecordsPerFile=0, encoding="ISO-8859-1"
        )
        writer.text(
            f"{staging_folder.location}/{last_byte}",
            compression="none",
            lineSep=chr(last_byte),
        )
    part_files = spark.read.format("binaryFile").load(
        staging_folder.location, recursiveFileLookup=True
    )
    parts_with_id = part_files.selectExpr(
        "path AS part", r"bigint(regexp_extract(path, r'file=(\d+)/[^/]+$')) AS file"
    )
    renames = (
        parts_with_id.join(manifest, "file").select("part", "path").toLocalIterator()
    )
    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        for rename_batch in batched(renames, _RENAMES_AT_ONCE):
            list(pool.map(folder.move_in, *zip(*rename_batch, strict=True)))
    staging_folder.remove()
    return manifest.drop("file")


def write_named_files(
    sorted_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    build_path: Callable[[dict], str],
    render: Render,
    chunked: bool = False,
) -> DataFrame:
    """Write one file per key and return a manifest with each file's keys, ``path`` and ``line_count``.

    The files are only guaranteed to exist once the manifest has been evaluated.

    ``sorted_df`` must be partitioned and sorted by the keys and ``chunk``, and ``render`` returns each row's
    bytes. A file is either entirely in chunk 0 or, if ``chunked``, may be split across positive chunk numbers.
    Those chunks are written in parallel, and only their rendered bytes are then concatenated. All rows of a
    file must end in the same byte, which holds for lines of text and for the single row of a binary file.
    """
    destination = Folder(sorted_df.sparkSession, folder)
    if not destination.location.startswith("file:"):
        return _commit_files(sorted_df, keys, destination, build_path, render)
    folder = destination.location
    scratch_folder = Folder(
        sorted_df.sparkSession,
        allocate_scratch_folder(sorted_df.sparkSession, "file-chunks"),
    ).location

    def write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_location = resolve_filesystem(folder)
        scratch_location = resolve_filesystem(scratch_folder)
        manifest_rows = []
        for key, segments in groupby(
            _stretches(batches, [*keys, "chunk"], render), itemgetter(0)
        ):
            path, line_count = build_path(key), 0
            (filesystem, root), name = (
                (scratch_location, f"{path}.{key['chunk']}")
                if key["chunk"]
                else (output_location, path)
            )
            with _open_atomic_writer(filesystem, f"{root}/{name}") as stream:
                for _, num_rows, content in segments:
                    stream.write(content)
                    line_count += num_rows
            manifest_rows.append(key | {"path": path, "line_count": line_count})
        if manifest_rows:
            yield pa.RecordBatch.from_pylist(manifest_rows)

    manifest_schema = sorted_df.selectExpr(
        *keys, "chunk", "'' AS path", "0L AS line_count"
    ).schema.toNullable()
    manifest = sorted_df.mapInArrow(write_chunks, manifest_schema)
    if chunked:
        aggregations = {
            "chunks": "sort_array(collect_list(chunk))",
            "line_count": "sum(line_count)",
        }
        chunks_by_file = aggregate_by(manifest, [*keys, "path"], **aggregations)
        manifest = chunks_by_file.mapInArrow(
            lambda batches: _concat_chunks(batches, folder, scratch_folder),
            chunks_by_file.schema,
        )
    return manifest.select(*keys, "path", "line_count")
