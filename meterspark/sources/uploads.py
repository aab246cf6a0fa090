"""Read uploaded files as DataFrames with one row per file.

``Uploads`` maps each store, ``text`` or ``binary``, to its DataFrame.
"""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterspark.functions.text import literal
from meterspark.operators.relational import derive
from meterspark.sources.tables import read_table

Uploads = Mapping[str, DataFrame]

STORES = ("text", "binary")
SITE_ID_PATTERN = r"/site_id=(-?\d+)/"


def read_uploads(spark: SparkSession, data_dir: str, stores: Iterable[str]) -> Uploads:
    """Read the upload tables of the given stores."""
    return {
        store: read_table(spark, data_dir, f"{store}_exports")
        for store in dict.fromkeys(stores)
    }


def _scan_files(spark: SparkSession, pattern: str) -> DataFrame:
    try:
        return (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(pattern)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"No file matches {pattern}") from error


def _listing(files: DataFrame) -> DataFrame:
    # The low 21 bits of file_id allow for about two million files per millisecond.
    row_number_expr = "row_number() OVER (PARTITION BY modificationTime ORDER BY path)"
    return files.selectExpr("*", "_metadata.file_path AS uri").selectExpr(
        "path",
        "uri",
        "substring_index(path, '/', -1) AS file_name",
        f"shiftleft(unix_millis(modificationTime), 21) + {row_number_expr} AS file_id",
    )


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path``, ``uri``, ``file_name`` and ``file_id`` of matching non-empty files without reading them."""
    return _listing(_scan_files(spark, pattern))


def site_id_expr(site: int | str) -> str:
    """Build the SQL expression for a file's site id: a literal id, or a regex's first capture group in ``path``."""
    if isinstance(site, int):
        return f"{site}L"
    missing_site_error = "raise_error(concat('No site id in ', path))"
    return f"coalesce(try_cast(regexp_extract(path, {literal(site)}) AS BIGINT), {missing_site_error})"


def read_upload_files(
    spark: SparkSession,
    pattern: str,
    layout: str,
    store: str,
    site: int | str = SITE_ID_PATTERN,
) -> Uploads:
    """Read the files matching a path or glob pattern as uploads with the given layout and store.

    ``site`` is either the id of the household that all the files belong to, or a regular expression
    whose first capture group extracts the id from each path. File ids are unique and ordered by
    modification time, then by path.
    """
    files = _scan_files(spark, pattern)
    files_with_metadata = files.join(_listing(files), "path").selectExpr(
        "file_id",
        f"{site_id_expr(site)} AS site_id",
        f"{literal(layout)} AS layout",
        "file_name",
        "content",
    )
    tables = {
        "text": derive(files_with_metadata, content="make_valid_utf8(string(content))"),
        "binary": files_with_metadata,
    }
    return {
        name: table if name == store else table.filter("false")
        for name, table in tables.items()
    }
