"""Helpers for operators that process Arrow batches in Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text processed at once. Working memory is proportional to this, or to a single text that exceeds it.
MAX_SLICE_BYTES = 1 << 20
ROW_CHUNK_SIZE = 256
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerSingleton[T]:
    """An object that is built lazily from broadcast arguments once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast((arguments, []))

    def get(self) -> T:
        arguments, cache = self._shared.value
        if not cache:
            cache.append(self._build(*arguments))
        return cache[0]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already configures a batch size.

    With Spark's default of 64 MB, the executor and every worker, busy or idle, would each hold buffers of that size.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 4 * MAX_SLICE_BYTES)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file on the driver. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    return (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    ).read_bytes()


def bounded_slices(sizes: pa.Array, limit: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets = np.concatenate(
        [[0], np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF over size-bounded slices. It must return one result per input text."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(pc.binary_length(texts)):
                yield func(texts[row_slice])

    return F.arrow_udf(map_slices, return_type)(text)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through a generator, for file formats that are written and read record by record.

    Rows are converted to dicts in small chunks, and buffered results are flushed once they reach ``MAX_SLICE_BYTES``.
    """
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, ROW_CHUNK_SIZE)
            for batch in batches
            for i in range(0, len(batch), ROW_CHUNK_SIZE)
        )
        buffer, buffer_size = [], 0
        for result in func(chain.from_iterable(chunk.to_pylist() for chunk in chunks)):
            buffer.append(result)
            buffer_size += sum(
                len(value) if isinstance(value, str | bytes) else 8
                for value in result.values()
            )
            if buffer_size >= MAX_SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_partition, schema_ddl)


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets (each text's start, then the total length). Nulls count as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of ``texts_to_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80
