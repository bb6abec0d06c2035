"""Helpers for applying vectorised functions to size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorsift.functions.arrow import slice_batches, release_memory
from sectorsift.llm.documents import temp_column_name

Columns = Mapping[str, Any]

_SLICE_BYTES = 2**20


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    n_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``input_col``."""
    make_batch = _make_batch_builder(schema)
    return_type = StructType.fromDDL(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(func, slice_batches(batches, n_bytes)):
            yield make_batch(columns).to_struct_array()
        release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    temp_col = temp_column_name(df)
    output_cols = {name: F.col(temp_col)[name] for name in return_type.names}
    return (
        df.withColumn(temp_col, udf(input_col)).withColumns(output_cols).drop(temp_col)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of small Arrow batches."""
    make_batch = _make_batch_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(make_batch, func(slice_batches(batches, _SLICE_BYTES)))
        release_memory()

    return df.mapInArrow(process_batches, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each small Arrow batch. It may return any number of rows."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    n_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Like ``map_slices``, but batches are sorted by ``key`` and never split a group.

    Groups must be bounded in size and keys must be non-null. Small groups are batched together.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(func, _rebatch_by_group(batches, key, n_bytes))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_batches, schema
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        if sum(part.nbytes for part in pending) >= n_bytes:
            next_group_start = pc.index(
                pc.equal(batch[key], pending[-1][key][-1]), False
            ).as_py()
            if next_group_start >= 0:
                yield pa.concat_batches([*pending, batch.slice(0, next_group_start)])
                pending, batch = [], batch.slice(next_group_start)
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
