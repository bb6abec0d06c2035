"""Intermediate tables in shared storage, which truncate lineage and survive executor loss.

Some session settings are overridden while a table is written, so concurrent operators should each
use their own session from ``newSession``.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sectorsift.session import settings
from sectorsift.sources import tables
from sectorsift.workspace import new_temp_path, temporary_folder

Store = Callable[[DataFrame], DataFrame]

_result_store: ContextVar[Store | None] = ContextVar("store_for_results", default=None)

_WRITE_CONF = {
    # The operators join plain tables, so AQE can split skewed join keys across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid a sort by using a shuffled hash join when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Python processes small slices anyway, so larger batches only waste JVM and Python memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A step's shuffle files are no longer needed once its result is materialised.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def _materialise_at(df: DataFrame, path: str) -> DataFrame:
    with settings(df.sparkSession, _WRITE_CONF):
        return tables.store(df, path, {"compression": "zstd"})


def materialise_result(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result for downstream use and return a DataFrame that reads it back."""
    store = _result_store.get()
    return (
        store(df)
        if store
        else _materialise_at(df, new_temp_path(df.sparkSession, purpose))
    )


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materialises DataFrames as temporary tables, deleted on exit."""
    with temporary_folder(spark, purpose) as folder:
        yield lambda df: _materialise_at(df, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Redirect ``materialise_result`` to temporary tables that are deleted on exit."""
    with scratch(spark, "results") as store:
        token = _result_store.set(store)
        try:
            yield
        finally:
            _result_store.reset(token)
