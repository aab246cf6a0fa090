"""Helpers for processing a partition in bounded-size Arrow batches within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Small enough for the arrays derived from one slice of text to fit in the CPU cache.
SLICE_BYTES = 256 << 10

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless already configured. Does not affect results."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split values into lists at ``offsets``. uint64 is reinterpreted as int64, as Spark has no unsigned types."""
    return pa.ListArray.from_arrays(
        offsets, values.view(np.int64) if values.dtype == np.uint64 else values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert each row of a matrix to a list."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into a binary value, which Spark stores and transfers much faster than a numeric array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of texts into slices that exceed ``max_bytes`` by at most one text. Texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    return (
        slice(start, stop)
        for start, stop in pairwise(run_bounds(starts // max_bytes).tolist())
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], max_bytes)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and call ``func`` with each batch of complete groups and the group offsets within it.

    Intended for a very large number of groups, each of bounded size. The keys must be non-null integers.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            pending.append(batch)
            if any(pending[0][key][0] != batch[key][-1] for key in keys):
                combined = pa.concat_batches(pending)
                bounds = run_bounds(*(combined[key].to_numpy() for key in keys))[:-1]
                pending = [combined[bounds[-1] :]]
                yield from func(combined[: bounds[-1]], bounds)
        if pending:
            combined = pa.concat_batches(pending)
            yield from func(combined, np.array([0, len(combined)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
