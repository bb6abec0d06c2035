"""Arrow UDF utilities for the few operations that Spark's built-in functions cannot replace."""

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType

_SLICE_BYTES = 4 * 2**20


def slice_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch], n_bytes: int = _SLICE_BYTES
) -> Iterator[Batch]:
    """Slice batches to about ``n_bytes``, since UDFs need many times their input size in memory."""
    for batch in batches:
        n_rows = max(math.ceil(len(batch) * n_bytes / max(batch.nbytes, 1)), 1)
        for offset in range(0, len(batch), n_rows):
            yield batch.slice(offset, n_rows)


def to_bytes(batch: pa.RecordBatch) -> bytes:
    """Serialise a batch to Arrow IPC bytes, so Spark can store and move it without row conversion."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(values: pa.Array) -> Iterator[pa.RecordBatch]:
    """Deserialise values written by ``to_bytes`` and yield their record batches."""
    for value in values:
        yield from pa.ipc.open_stream(value.as_buffer())


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across tasks and would otherwise stay at their peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_arrays(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType,
    n_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply a vectorised function to a column, in Arrow batches of about ``n_bytes``."""

    def convert_arrays(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, slice_batches(batches, n_bytes))
        release_memory()

    return F.arrow_udf(convert_arrays, return_type)(values)


def map_strings(
    values: Column, func: Callable[[str], Any], return_type: DataType = StringType()
) -> Column:
    """Apply ``func`` to each non-null string."""
    arrow_type = to_arrow_type(return_type)

    def convert_batch(batch: pa.Array) -> pa.Array:
        converted = (
            None if value is None else func(value) for value in batch.to_pylist()
        )
        return pa.array(converted, arrow_type, size=len(batch))

    return map_arrays(values, convert_batch, return_type)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string as an array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
