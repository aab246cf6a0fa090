"""Read and write the standard exchange format: one headerless ``epoch,value`` file per series.

Files are stored at ``site_id=<site>/<channel>_<resolution>_resolution.csv``.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from decimal import Decimal
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from meterspark.functions.numbers import parse_number
from meterspark.functions.text import (
    map_values_to_expressions,
    split_lines,
    literal,
    string_literals,
)
from meterspark.functions.times import HOUR
from meterspark.operators.relational import derive, aggregate_by
from meterspark.operators.series import CHUNK_ROWS, TimeSeries
from meterspark.schemas import CHANNELS, RESOLUTIONS, SERIES_KEYS
from meterspark.sources.named_files import resolve_filesystem, write_named_files
from meterspark.sources.targets import Draft, Release

log = logging.getLogger(__name__)

SERIES_LAYOUT = "series_csv"
FILES_TABLE = "series_files"
MANIFEST_TABLE = "series_manifest"

_STANDARD_NAMES = {
    f"{channel}_{resolution}_resolution.csv": (channel, resolution)
    for channel in CHANNELS
    for resolution in RESOLUTIONS
}
HAS_STANDARD_NAME = f"file_name IN ({string_literals(_STANDARD_NAMES)})"

_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(("line_count", "empty_values"), pa.int64())
    | dict.fromkeys(("first_ts", "last_ts", "last_value", "value_total"), pa.float64())
)


def parse_series_files(files_df: DataFrame) -> DataFrame:
    """Parse uploaded files with standard names into one row per non-empty line. Invalid fields are null."""
    channel_expr, resolution_expr = (
        map_values_to_expressions(
            "file_name",
            {name: literal(series[index]) for name, series in _STANDARD_NAMES.items()},
        )
        for index in (0, 1)
    )
    series_files_df = derive(
        files_df.where(HAS_STANDARD_NAME),
        channel=channel_expr,
        resolution=resolution_expr,
    )
    ts_expr, value_expr = (
        parse_number(f"split_part(line, ',', {field})") for field in (1, 2)
    )
    return (
        series_files_df.selectExpr(
            "*", f"posexplode({split_lines('content')}) AS (index, line)"
        )
        .where("line != ''")
        .selectExpr(
            "file_id",
            "index + 1L AS line_no",
            *SERIES_KEYS,
            f"{ts_expr} AS ts",
            f"{value_expr} AS value",
        )
    )


def _escape_path_segment(text: str) -> str:
    return quote(text, safe="").replace(".", "%2E")


def _build_relative_path(series: dict) -> str:
    """Return a series' relative file path, percent-encoded to avoid name collisions and hidden files."""
    file_name = f"{_escape_path_segment(series['channel'])}_{_escape_path_segment(series['resolution']).replace('_', '%5F')}_resolution.csv"
    layout_prefix = (
        f"layout={_escape_path_segment(series['layout'])}/"
        if "layout" in series
        else ""
    )
    return (
        f"{layout_prefix}site_id={series['site_id']}/{re.sub('^_', '%5F', file_name)}"
    )


def _format_decimals(numbers: pa.Array) -> pa.Array:
    """Format each number as the shortest string that round-trips, without scientific notation."""
    strings = numbers.cast(pa.string()).fill_null("")
    is_scientific = pc.match_substring(strings, "e")
    fixed_point = [
        f"{Decimal(text):f}" for text in strings.filter(is_scientific).to_pylist()
    ]
    return pc.replace_with_mask(
        strings, is_scientific, pa.array(fixed_point, pa.string())
    )


def _render_lines(batch: pa.RecordBatch) -> pa.Array:
    return pc.binary_join_element_wise(
        _format_decimals(batch["ts"]), ",", _format_decimals(batch["value"]), "\n", ""
    )


def write_series_folder(
    draft: Draft,
    df: DataFrame,
    tiebreakers: Sequence[str],
    skew_predicate: str | None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return a lazy manifest that, when written, creates one file per series in a new folder.

    ``df`` has the series key, ``ts`` and ``value``; ``tiebreakers`` order rows with equal timestamps.
    If there is a ``layout`` column, each layout gets its own subfolder. Long series from skewed sites
    are sorted and formatted in parallel chunks.
    """
    keys = ("layout", *SERIES_KEYS) if "layout" in df.columns else SERIES_KEYS
    folder = draft.reserve(FILES_TABLE)
    log.info("Writing the series files to %s", folder)
    chunks_df = TimeSeries(
        df, keys, "ts", skew_predicate, block_width=HOUR
    ).with_chunks(chunk_rows)
    sorted_df = chunks_df.repartition(*keys, "chunk").sortWithinPartitions(
        *keys, "chunk", "ts", *tiebreakers
    )
    output_df = sorted_df.select(*keys, "chunk", "ts", "value")
    return derive(
        write_named_files(
            output_df,
            keys,
            folder,
            _build_relative_path,
            _render_lines,
            bool(skew_predicate),
        ),
        folder=literal(folder),
    )


def write_series(
    draft: Draft,
    df: DataFrame,
    tiebreakers: Sequence[str],
    skew_predicate: str | None,
    chunk_rows: int = CHUNK_ROWS,
) -> None:
    """Write series files to a draft with :func:`write_series_folder`, replacing all previous ones."""
    draft.write(
        MANIFEST_TABLE,
        write_series_folder(draft, df, tiebreakers, skew_predicate, chunk_rows),
    )


def read_back_series(release: Release) -> DataFrame:
    """Summarize all series files in a release with :func:`read_back_files`."""
    return read_back_files(release.read(MANIFEST_TABLE))


def read_back_files(manifest: DataFrame) -> DataFrame:
    """Read each file listed in a manifest and summarize its actual contents.

    On a mounted file system, tasks open the files directly by path, avoiding a file listing on the driver.
    """
    manifest = manifest.drop("line_count")
    folders = [row.folder for row in manifest.select("folder").distinct().collect()]
    if not all(folder.startswith("file:") for folder in folders):
        return _scan_folders(manifest, folders)
    paths_df = derive(manifest, path="concat(folder, '/', path)").drop("folder")
    partitioned_df = paths_df.repartition(
        manifest.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return partitioned_df.mapInArrow(
        _summarize_files,
        StructType([*paths_df.schema, *from_arrow_schema(_SUMMARY_SCHEMA)]),
    )


def _summarize_file(location: str) -> dict:
    """Compute a file's summary statistics block by block. Return an empty dict if it is missing or empty."""
    filesystem, path = resolve_filesystem(location)
    if not filesystem.get_file_info(path).size:
        return {}
    read_options = csv.ReadOptions(column_names=["ts", "value"], use_threads=False)
    convert_options = csv.ConvertOptions(
        column_types={"ts": pa.float64(), "value": pa.float64()}, null_values=[""]
    )
    summary = {"line_count": 0, "empty_values": 0}
    with filesystem.open_input_stream(path) as stream:
        for block in filter(
            len, csv.open_csv(stream, read_options, convert_options=convert_options)
        ):
            timestamps, values = block.columns
            summary["line_count"] += len(block)
            summary["empty_values"] += values.null_count
            summary.setdefault("first_ts", timestamps[0].as_py())
            summary.update(
                last_ts=timestamps[-1].as_py(), last_value=values[-1].as_py()
            )
            if len(non_null_values := values.drop_null().to_numpy()):
                # Sum sequentially so the floating-point total does not depend on block boundaries.
                summary["value_total"] = np.append(
                    summary.get("value_total", 0.0), non_null_values
                ).cumsum()[-1]
    return summary


def _summarize_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = pa.RecordBatch.from_pylist(
            list(map(_summarize_file, batch["path"].to_pylist())), _SUMMARY_SCHEMA
        )
        yield pa.record_batch(
            batch.columns + summaries.columns,
            batch.column_names + summaries.column_names,
        )


def _scan_folders(manifest: DataFrame, folders: list[str]) -> DataFrame:
    """Compute the file summaries with Spark's CSV reader, for file systems accessible only through the session."""
    reader = manifest.sparkSession.read.schema("ts double, value double").options(
        recursiveFileLookup=True, mode="FAILFAST"
    )
    path_depth = 4 if "layout" in manifest.columns else 3
    lines_df = reader.csv(folders).selectExpr(
        "*",
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
    )
    # Large files are read as multiple splits, and row order is preserved within each split.
    split_summaries_df = aggregate_by(
        lines_df,
        ["uri", "split"],
        line_count="count(*)",
        empty_values="count_if(value IS NULL)",
        first_ts="min_by(ts, place)",
        last_ts="max_by(ts, place)",
        last_value="max_by(value, place)",
        value_total="sum(value)",
    )
    file_summaries_df = aggregate_by(
        derive(
            split_summaries_df,
            ending=f"url_decode(substring_index(uri, '/', -{path_depth}))",
        ),
        ["ending"],
        line_count="sum(line_count)",
        empty_values="sum(empty_values)",
        first_ts="min_by(first_ts, split)",
        last_ts="max_by(last_ts, split)",
        last_value="max_by(last_value, split)",
        value_total="sum(value_total)",
    )
    paths_df = derive(manifest, path="concat(folder, '/', path)").drop("folder")
    keyed_manifest = derive(
        paths_df, ending=f"substring_index(path, '/', -{path_depth})"
    )
    return keyed_manifest.join(file_summaries_df, "ending", "left").drop("ending")
