"""Manage intermediate tables on storage shared by all cluster nodes.

Lineage is truncated by writing Parquet to shared storage, so results survive executor loss.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from meterspark.session import settings
from meterspark.sources.storage import Folder

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="meterspark-")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/meterspark/{label}-{uuid.uuid4().hex}"


def _remove_if_reachable(folder: Folder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def allocate_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up by the enclosing :func:`scratch_scope` or, if there is none, at process exit."""
    folder = new_folder(spark, f"scratch/{label}")
    scratch_paths = _scoped_scratch_paths.get()
    if scratch_paths is None:
        atexit.register(_remove_if_reachable, Folder(spark, folder))
    else:
        scratch_paths.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On successful exit, remove only the scratch folders allocated inside this block."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
    for folder in scratch_paths:
        Folder(spark, folder).remove()


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, so it is computed once and Spark has size statistics for it."""
    spark = rows.sparkSession
    folder = allocate_scratch_folder(spark, label)
    rows.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_clean_up(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and free the temporary disk space used to compute it.

    Intermediate tables are removed at the end. Each table's shuffle files are removed as soon as it is written.
    """
    folder = allocate_scratch_folder(spark, label)
    with scratch_scope(spark), settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df = build_df()
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
