"""Append and upsert sink tables that apply each micro-batch exactly once."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.sources import filesystem
from sectorsift.sources.partitioned import PartitionedTable
from sectorsift.sources.tables import ENTITY_BLOOM_FILTER_OPTIONS


class AppendTable:
    """A table with one partition per micro-batch, which makes retrying a batch idempotent."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        table_schema = f"{schema}, delivery long"
        self._table = PartitionedTable(
            spark, folder, table_schema, ["delivery"], ENTITY_BLOOM_FILTER_OPTIONS
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting its partition if it already exists."""
        self._table.replace(df.withColumn("delivery", F.lit(batch_id)))

    def revise(self, df: DataFrame, batch_ids: Iterable[int]) -> None:
        """Overwrite the ``batch_ids`` partitions with ``df``, which needs a ``delivery`` column."""
        self._table.replace(df, also=[(batch_id,) for batch_id in batch_ids])

    def read(self) -> DataFrame:
        """Return all rows, with their batch ID in the ``delivery`` column."""
        return self._table.read()

    def read_between(self, start_id: int, end_id: int | None = None) -> DataFrame:
        """Return the rows of batches ``start_id`` to ``end_id`` inclusive (default: the latest)."""
        df = self.read().filter(F.col("delivery") >= start_id)
        return (df if end_id is None else df.filter(F.col("delivery") <= end_id)).drop(
            "delivery"
        )


class UpsertTable:
    """A keyed, merge-on-read table that accepts upserts in micro-batches.

    Rewriting a large table for every small batch would cause heavy write amplification. Instead,
    changes are appended, readers merge them with the latest snapshot, and a new snapshot is written
    only every ``compact_every`` batches. Incomplete snapshots are ignored, so a failure at any
    point leaves the table consistent. Superseded files are retained because readers may still be
    using them.

    Args:
        merge_fn: Reduces rows to one per key. Applying it to subsets and then to their union must
            equal applying it to all rows, so that the result is independent of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = 32,
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge_fn
        self._compact_every = compact_every
        self._changes = AppendTable(spark, f"{folder}/changes", schema)
        self._snapshots = f"{folder}/snapshots"

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge one batch into the table, compacting when due."""
        self._changes.append(self._merge(df), batch_id)
        snapshot_batch_id, _ = self._last_snapshot()
        if batch_id - snapshot_batch_id >= self._compact_every:
            self.read().write.parquet(
                f"{self._snapshots}/{batch_id}-{uuid.uuid4().hex}"
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot_batch_id, snapshot_path = self._last_snapshot()
        df = self._changes.read_between(snapshot_batch_id + 1)
        if snapshot_path:
            df = df.unionByName(
                self._spark.read.schema(self._schema).parquet(snapshot_path)
            )
        return self._merge(df)

    def _last_snapshot(self) -> tuple[int, str | None]:
        """Return the batch ID and path of the latest complete snapshot, or ``(-1, None)``."""
        if filesystem.exists(self._spark, self._snapshots):
            _, names = filesystem.list_folder(self._spark, self._snapshots)
            snapshots = (
                (int(name.partition("-")[0]), f"{self._snapshots}/{name}")
                for name in names
            )
            for batch_id, path in sorted(snapshots, reverse=True):
                if filesystem.exists(self._spark, f"{path}/_SUCCESS"):
                    return batch_id, path
        return -1, None
