"""Group postings by key when there are too many to shuffle as individual rows.

Postings are small fixed-size records. They are shuffled in packed form, one row per buffer and key partition
(``range``). A key with more than ``crowd`` postings in one buffer is a *hot key*, flagged as ``crowded``: one of its
postings goes to the key's own partition as a marker, and the rest are spread over all partitions. However skewed
the key, its partition thus receives a bounded number of its postings per buffer, as after a map-side combine.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterspark.llm.batches import map_groups, run_bounds
from meterspark.session import settings
from meterspark.workspace import materialize

BUFFER_POSTINGS, RANGE_POSTINGS = 80_000, 300_000

# Buffer contents depend on row order. These settings let Spark detect when a retried task sees a different order.
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def pack_records(records: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack the records between each pair of consecutive bounds into one binary value, without copying."""
    buffers = [
        None,
        pa.py_buffer(bounds * records.itemsize),
        pa.py_buffer(records.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_records(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Unpack the binary values produced by :func:`pack_records` into a single record array."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data[start:stop], dtype)


def _buffer_postings(
    parts: Iterable[np.ndarray], posting: np.dtype
) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part.view(np.uint8))
        if (count := count + len(part)) >= BUFFER_POSTINGS:
            yield np.concatenate(buffer).view(posting) if len(buffer) > 1 else part
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer).view(posting)


def _pack_postings(
    postings: np.ndarray, num_partitions: int, crowd: int
) -> pa.RecordBatch:
    keys = postings["key"].copy()
    buckets = 2 * (keys % num_partitions).astype(np.int64)
    sorted_keys = np.sort(keys)
    if len(
        hot_keys := sorted_keys[crowd:][sorted_keys[crowd:] == sorted_keys[:-crowd]]
    ):
        hot_idx = np.flatnonzero(pc.is_in(keys, pa.array(hot_keys)))
        marker_idx = hot_idx[np.unique(keys[hot_idx], return_index=True)[1]]
        original_buckets = buckets[marker_idx]
        buckets[hot_idx] = 2 * (hot_idx % num_partitions) + 1
        buckets[marker_idx] = original_buckets + 1
    composite_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    bounds = run_bounds(composite_keys >> 32)
    buckets = composite_keys[bounds[:-1]] >> 32
    packed = pack_records(postings.take(composite_keys & 0xFFFFFFFF), bounds)
    return pa.record_batch(
        {"range": buckets // 2, "crowded": buckets % 2 == 1, "postings": packed}
    )


def gather_postings(
    rows: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    reduce_fn: Callable[[np.ndarray, np.ndarray], Iterable[pa.RecordBatch]],
    *,
    posting: np.dtype,
    expected: int,
    crowd: int,
    schema: str,
) -> DataFrame:
    """Apply ``reduce_fn`` to each key partition's postings and hot-key mask, and materialize the result.

    ``map_fn`` converts a task's rows into arrays of dtype ``posting``, about ``expected`` records across all tasks,
    whose ``key`` field is an unsigned hash. A key's postings are either all marked as hot, or all passed to
    the same ``reduce_fn`` call.
    """
    num_partitions = expected // RANGE_POSTINGS + 1

    def map_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_postings(buffer, num_partitions, crowd)
            for buffer in _buffer_postings(map_fn(batches), posting)
        )

    def unpack_and_reduce(
        batch: pa.RecordBatch, _: np.ndarray
    ) -> Iterable[pa.RecordBatch]:
        postings = unpack_records(batch["postings"], posting)
        hot_keys = unpack_records(batch["postings"].filter(batch["crowded"]), posting)[
            "key"
        ]
        return reduce_fn(
            postings, pc.is_in(postings["key"], pa.array(hot_keys)).to_numpy(False)
        )

    packed_df = rows.mapInArrow(
        map_and_pack, "range bigint, crowded boolean, postings binary"
    )
    with settings(rows.sparkSession, _SHUFFLE_CHECKSUM_CONF):
        return materialize(
            map_groups(packed_df, ["range"], unpack_and_reduce, schema), "postings"
        )
