"""Partitioned Parquet tables that use dynamic partition overwrite for idempotent reruns."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sectorsift.concurrency import run_concurrently
from sectorsift.sources import filesystem
from sectorsift.sources.tables import empty_dataframe

_SAFE_PARTITION_VALUE = re.compile(r"[A-Za-z0-9._-]+")


class PartitionedTable:
    """A Parquet table with Hive-style partitioning on the ``partition_by`` columns.

    Methods identify a partition by a tuple of values for the leading partition columns. Values must
    be numbers or path-safe strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        write_options: Mapping[str, str] | None = None,
    ):
        self.schema = schema
        self._spark = spark
        self._path = path
        self._partition_by = partition_by
        self._write_options = {
            **(write_options or {}),
            "partitionOverwriteMode": "dynamic",
        }
        self._columns = [f"`{name}`" for name in StructType.fromDDL(schema).names]

    def read(self, partitions: Iterable[tuple] = ((),)) -> DataFrame:
        """Read the whole table, or only the given ``partitions`` without listing the others.

        A missing table or partition is treated as empty.
        """
        paths = map(self._folder, partitions)
        existing_paths = [
            path for path in paths if filesystem.exists(self._spark, path)
        ]
        if not existing_paths:
            return empty_dataframe(self._spark, self.schema)
        reader = self._spark.read.schema(self.schema).option("basePath", self._path)
        return reader.parquet(*existing_paths).selectExpr(self._columns)

    def replace(self, df: DataFrame, also: Iterable[tuple] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched.

        Args:
            df: The replacement data. It may be derived from this table.
            also: Additional partitions to clear if ``df`` has no rows for them.
        """
        also = list(also)
        old_files = self._files_in(also)
        writer = df.selectExpr(self._columns).write.partitionBy(*self._partition_by)
        writer.options(**self._write_options).mode("overwrite").parquet(self._path)
        if old_files:
            self._overwrite_with_nothing(old_files & self._files_in(also))

    def clear(self, partitions: Iterable[tuple]) -> None:
        """Truncate the given partitions."""
        self._overwrite_with_nothing(self._files_in(list(partitions)))

    def _folder(self, partition: tuple) -> str:
        if unsafe_values := [
            value
            for value in partition
            if not _SAFE_PARTITION_VALUE.fullmatch(str(value))
        ]:
            raise ValueError(
                f"Use only letters, digits, '.', '_' and '-' in {unsafe_values[0]!r}"
            )
        segments = (
            f"{column}={value}" for column, value in zip(self._partition_by, partition)
        )
        return "/".join([self._path, *segments])

    def _files_in(self, partitions: Sequence[tuple]) -> set[str]:
        if not partitions or not filesystem.exists(self._spark, self._path):
            return set()
        return set(self.read(partitions).inputFiles())

    def _overwrite_with_nothing(self, files: set[str]) -> None:
        empty_df = empty_dataframe(self._spark, self.schema).drop(*self._partition_by)
        partition_paths = {unquote(file).rpartition("/")[0] for file in files}
        writes = [
            partial(empty_df.write.parquet, path, mode="overwrite")
            for path in partition_paths
        ]
        run_concurrently(self._spark, writes)
