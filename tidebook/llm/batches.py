"""Helpers for processing Arrow batches in size-bounded slices within a Spark task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000

Batch = TypeVar("Batch")


def release_memory_after(results: Iterator[Batch]) -> Iterator[Batch]:
    """Yield a task's lazy `results`, then release unused Arrow memory to the operating system.

    Spark reuses Python workers across tasks, so they would otherwise hold their peak memory alongside the JVM. Arrow's
    default allocator retains much of the memory that is freed, so the task uses the system allocator instead.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield from results
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of a string array, about `slice_bytes` each. Strings are never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if stop > start
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column, with nulls replaced by empty strings.

    `func` is broadcast along with any model it is bound to, so the caller must limit the model's size.
    """
    broadcast_func = spark.sparkContext.broadcast(cloudpickle.dumps(func))

    def iter_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        unpickled_func = pickle.loads(broadcast_func.value)
        for texts in batches:
            yield from (
                unpickled_func(texts[row_slice].fill_null(""))
                for row_slice in iter_slices(texts)
            )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(iter_results(batches))

    return F.arrow_udf(apply, return_type)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to `df` with `mapInArrow`, slicing each batch by the byte size of its `text` column."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], slice_bytes)
        )
        return release_memory_after(map(func, sliced_batches))

    return df.mapInArrow(apply, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to Arrow-style offsets: the start of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, treating nulls as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array without copying `data`. The inverse of `strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
