"""Decode binary files on the executors, for formats that Spark cannot read natively."""

import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 5_000
_MAX_BUFFERED_BLOCKS = 8

# Exceptions that zipfile raises for corrupt, truncated or encrypted archives.
CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)

Columns = Mapping[str, Sequence]


def single_row_block(**values: object) -> Columns:
    """Wrap a single row in the columnar block format that decoders yield."""
    return {name: [value] for name, value in values.items()}


def decode_all_or_nothing(decode: Callable[[], Iterator[Columns]]) -> Iterable[Columns]:
    """Return all blocks of a file, or raise before returning any, using bounded memory.

    Corruption may only surface at the very end of a file, so a file too large to buffer is decoded twice.
    """
    blocks = decode()
    buffered_blocks = list(islice(blocks, _MAX_BUFFERED_BLOCKS))
    if len(buffered_blocks) < _MAX_BUFFERED_BLOCKS:
        return buffered_blocks
    deque(blocks, maxlen=0)
    return decode()


def repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Repartition the files if there are fewer partitions than cores, since decoding costs far more than reading."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(num_cores, "file_id")
        if files.rdd.getNumPartitions() < num_cores
        else files
    )


def decode_files(
    files: DataFrame,
    decode: Callable[[dict], Iterable[Columns]],
    schema_ddl: str,
    batch_size: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Expand each file into the rows that ``decode`` yields for it, buffering about ``batch_size`` rows at a time.

    ``decode`` takes a file's row and yields blocks of equal-length columns matching ``schema_ddl``; omitted
    columns are null. All of the file's columns except ``content`` are repeated on each output row.
    """
    decoded_schema = StructType.fromDDL(schema_ddl)
    metadata_schema = files.drop("content").schema
    output_schema = StructType([*metadata_schema, *decoded_schema])
    arrow_schema = to_arrow_schema(decoded_schema)

    def build_batch(
        file_metadata: pa.RecordBatch, blocks: list[tuple[int, int, Columns]]
    ) -> pa.RecordBatch:
        file_indices, lengths, _ = zip(*blocks, strict=True)
        batch = file_metadata.take(np.repeat(file_indices, lengths))
        for field in arrow_schema:
            column_chunks = (
                block.get(field.name) or [None] * length for _, length, block in blocks
            )
            batch = batch.append_column(
                field, pa.array(list(chain.from_iterable(column_chunks)), field.type)
            )
        return batch

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_metadata = batch.select(metadata_schema.names)
            blocks = []
            buffered_rows = 0
            for file_index, file in enumerate(batch.to_pylist()):
                for block in decode(file):
                    length = len(next(iter(block.values())))
                    blocks.append((file_index, length, block))
                    buffered_rows += length
                    if buffered_rows >= batch_size:
                        yield build_batch(file_metadata, blocks)
                        blocks, buffered_rows = [], 0
            if buffered_rows:
                yield build_batch(file_metadata, blocks)

    return repartition_for_decoding(files).mapInArrow(decode_batches, output_schema)
