"""Helpers for processing text with NumPy inside Spark tasks, in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

SLICE_BYTES = 4 * 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Tool = TypeVar("Tool")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a size.

    Each batch is copied several times off-heap, which costs hundreds of megabytes per task at Spark's default size.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES * 7 // 8)


def text_or_empty(text: Column | str = "text") -> Column:
    """Cast a column to string and replace nulls with empty strings. An all-null Parquet column may have any type."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def text_bytes(text: Column | str = "text") -> Column:
    """Convert a string column to valid UTF-8 bytes; nulls become empty bytes."""
    return make_valid_utf8(text_or_empty(text)).cast("binary")


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select each document's ``doc_id`` and its ``text`` as bytes, for processing in Python workers."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args: object
) -> Callable[[], Tool]:
    """Return a getter that lazily calls ``factory(*args)`` and caches the result for all tasks of a Python worker.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def release_memory() -> None:
    """Return a task's freed memory to the OS. The NumPy and Arrow allocators otherwise each retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str = "text",
    **extra_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of UTF-8 texts and any ``extra_cols``, returning one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_slices(map(pa.RecordBatch.from_struct_array, batches)):
            yield func(*batch.columns)

    configure_arrow_batch_size(SparkSession.active())
    inputs = struct(
        text_bytes(text).alias("text"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )
    # Catalyst would inline a deterministic UDF into every filter on its result, evaluating it twice.
    return arrow_udf(process_batches, result_type).asNondeterministic()(inputs)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``; an oversized text gets its own slice."""
    for batch in batches:
        for start, end in bounded_ranges(flatten(batch["text"])[1], max_bytes):
            yield batch[start:end]
    release_memory()


def bounded_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split the items delimited by ``offsets`` into ``(start, end)`` ranges of at most ``limit`` units, or one item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def flatten(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their start offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as an Arrow binary array delimited by ``offsets``, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)
