"""Sharded storage for corpora and harvests, with one ``batch_id=<n>`` partition (shard) per batch.

All functions operate on a directory's current version (see ``versions``). If a rewrite was
interrupted (see ``rewrites``), readers see its result and the next writer finishes applying it.
"""

import hashlib
import itertools
import logging
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from sectorsift.operators.duplicates import drop_entities, filter_by_entities
from sectorsift.sources import buckets, filesystem, rewrites, versions
from sectorsift.sources.partitioned import PartitionedTable
from sectorsift.sources.tables import ENTITY_BLOOM_FILTER_OPTIONS, empty_dataframe
from sectorsift.workspace import materialise

_log = logging.getLogger(__name__)

_SHARD_PREFIX = "batch_id="
_SHARDS_PER_REWRITE = 1024

# Spark treats paths as glob patterns, so these characters must be escaped in file names.
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


def _current_version_path(spark: SparkSession, folder: str) -> str:
    return versions.get_current_version(spark, folder).path


def list_batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Return the sorted batch IDs of the shards in ``folder`` without reading their data."""
    folder = _current_version_path(spark, folder)
    names = filesystem.names_in(spark, folder)
    rewrite = rewrites.get_pending_rewrite(spark, folder)
    existing_ids = {
        int(n.removeprefix(_SHARD_PREFIX)) for n in names if n.startswith(_SHARD_PREFIX)
    }
    return sorted(existing_ids.union(rewrite.batches if rewrite else ()))


def list_unsharded_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the top-level ``*.parquet`` files in ``folder``."""
    names = (
        name for name in filesystem.names_in(spark, folder) if name.endswith(".parquet")
    )
    return [name for name in names if filesystem.is_file(spark, f"{folder}/{name}")]


def get_shard_table(
    spark: SparkSession,
    folder: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> PartitionedTable:
    """Return the shards in ``folder`` as a table partitioned by ``batch_id``."""
    options = {**ENTITY_BLOOM_FILTER_OPTIONS, **(options or {})}
    return PartitionedTable(
        spark, _current_version_path(spark, folder), schema, ["batch_id"], options
    )


def _build_reader(spark: SparkSession, schema: str | None) -> DataFrameReader:
    return (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )


def read_files(
    spark: SparkSession,
    folder: str,
    file_names: Iterable[str],
    schema: str | None = None,
) -> DataFrame:
    """Read the named Parquet files, matching columns by name and filling missing ones with null.

    If no ``schema`` is given, the schemas of all files are merged.
    """
    if escaped_names := [_GLOB_CHARACTER.sub(r"\\\g<0>", name) for name in file_names]:
        return _build_reader(spark, schema).parquet(
            *(f"{folder}/{name}" for name in escaped_names)
        )
    if schema is None:
        raise FileNotFoundError(f"The shard folder holds no Parquet files: {folder}")
    return empty_dataframe(spark, schema)


def read_unsharded_files(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read only the top-level ``*.parquet`` files in ``folder``."""
    filesystem.require_exists(spark, folder, "shard folder")
    return read_files(spark, folder, list_unsharded_files(spark, folder), schema)


def read_shards(
    spark: SparkSession,
    folder: str,
    schema: str | None = None,
    *,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read a corpus from a single file or a directory of shards, buckets or unsharded files.

    Args:
        skip_damaged: Skip unreadable data in corrupt shard files instead of failing.

    Raises:
        ValueError: If the directory has both shards and unsharded files, which is ambiguous.
    """
    filesystem.require_exists(spark, folder, "shard folder")
    if filesystem.is_file(spark, folder):
        return _build_reader(spark, schema).parquet(folder)
    if schema is None and buckets.is_bucketed_table(spark, folder):
        return buckets.read_bucketed_table(spark, folder)
    folder = _current_version_path(spark, folder)
    if not (batch_ids := list_batch_ids(spark, folder)):
        return read_unsharded_files(spark, folder, schema)
    require_no_unsharded_files(spark, folder)
    rewrite = rewrites.get_pending_rewrite(spark, folder)
    if rewrite and set(batch_ids) == set(rewrite.batches):
        return _build_reader(spark, schema).parquet(rewrite.path)
    reader = _build_reader(spark, schema).option("ignoreCorruptFiles", skip_damaged)
    df = _read_batches(reader, folder, ["*"])
    if not rewrite:
        return df
    rewritten_df = _build_reader(spark, schema and df.schema.toDDL()).parquet(
        rewrite.path
    )
    unchanged_df = df.filter(~F.col("batch_id").isin(rewrite.batches))
    return unchanged_df.unionByName(rewritten_df, allowMissingColumns=True)


def _read_batches(
    reader: DataFrameReader, folder: str, batch_ids: Iterable[int | str]
) -> DataFrame:
    paths = (f"{folder}/{_SHARD_PREFIX}{batch_id}" for batch_id in batch_ids)
    df = reader.option("basePath", folder).parquet(*paths)
    return df.withColumn("batch_id", F.col("batch_id").cast("long"))


def require_no_unsharded_files(spark: SparkSession, folder: str) -> None:
    """Raise ``ValueError`` if ``folder`` contains Parquet files outside any shard."""
    if unsharded_files := list_unsharded_files(
        spark, _current_version_path(spark, folder)
    ):
        raise ValueError(
            f"{folder} is meant for shards, but holds the loose file {unsharded_files[0]}"
        )


def repartition_by_batch(df: DataFrame) -> DataFrame:
    """Rebalance by ``batch_id``, splitting large batches, to limit the file count per shard."""
    return df.hint("rebalance", "batch_id")


def write_shards(
    df: DataFrame,
    folder: str,
    replacing: Iterable[int] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the shards present in ``df`` and truncate any other shards in ``replacing``.

    Does not shuffle; call ``repartition_by_batch`` first if ``df`` is not partitioned by batch.
    """
    require_no_unsharded_files(df.sparkSession, folder)
    apply_pending_rewrite(df.sparkSession, folder)
    _overwrite_shards(df, folder, replacing, options)


def _overwrite_shards(
    df: DataFrame,
    folder: str,
    batch_ids: Iterable[int],
    options: Mapping[str, str] | None = None,
) -> None:
    table = get_shard_table(df.sparkSession, folder, df.schema.toDDL(), options)
    table.replace(df, also=[(batch_id,) for batch_id in batch_ids])


def apply_pending_rewrite(spark: SparkSession, folder: str) -> None:
    """Apply the pending rewrite, if any, to its shards and mark it complete."""
    if rewrite := rewrites.get_pending_rewrite(
        spark, _current_version_path(spark, folder)
    ):
        _overwrite_shards(spark.read.parquet(rewrite.path), folder, rewrite.batches)
        rewrites.close(spark, rewrite)


def back_up(corpus_df: DataFrame, backup_path: str) -> None:
    """Atomically copy a stored corpus to ``backup_path``.

    Does nothing if a backup of the same input files already exists, so reruns are idempotent.

    Raises:
        FileExistsError: If ``backup_path`` contains any other data, which is never overwritten.
    """
    spark = corpus_df.sparkSession
    input_files = "\n".join(sorted(corpus_df.inputFiles()))
    metadata = {"copy_of": hashlib.sha256(input_files.encode()).hexdigest()}
    if (
        current_version := versions.get_current_version(spark, backup_path)
    ).note == metadata:
        return
    if not versions.is_unused(spark, backup_path):
        raise FileExistsError(f"The backup exists already: {backup_path}")
    with versions.replacing(spark, current_version, **metadata) as path:
        corpus_df.write.partitionBy("batch_id").parquet(path)


def rewrite_shards(
    spark: SparkSession,
    folder: str,
    batch_ids: Iterable[int],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to the given shards in place. Other shards are neither read nor written.

    Shards are rewritten in atomic chunks, so a crash loses no data. This requires writing each
    chunk twice, first to the journal. Concurrent writers to a directory are not supported.
    """
    require_no_unsharded_files(spark, folder)
    folder = _current_version_path(spark, folder)
    apply_pending_rewrite(spark, folder)
    for chunk in itertools.batched(batch_ids, _SHARDS_PER_REWRITE):
        df = _read_batches(_build_reader(spark, None), folder, chunk)
        with rewrites.saved(transform(df), folder, chunk):
            apply_pending_rewrite(spark, folder)


def superseded(spark: SparkSession, folder: str) -> list[str]:
    """List the old versions and orphaned paths that can be deleted once no job uses ``folder``."""
    return versions.superseded(spark, folder) + rewrites.list_orphaned_paths(
        spark, _current_version_path(spark, folder)
    )


def delete_entities(spark: SparkSession, folder: str, entities_df: DataFrame) -> int:
    """Delete companies from a stored corpus and return the number of deleted rows.

    Only shards with matching rows are rewritten. For a short ID list, Parquet Bloom filters
    identify those shards. A failed run can be retried, and then counts only the rows still visible
    to readers. Rows in backups and ``superseded`` paths are not deleted.
    """
    entities_df = materialise(entities_df.select("entity_id").distinct())
    corpus_df = read_shards(spark, folder, "row_no long, entity_id long, batch_id long")
    shard_counts_df = materialise(
        filter_by_entities(corpus_df, entities_df).groupBy("batch_id").count()
    )
    batch_ids = (row.batch_id for row in shard_counts_df.toLocalIterator())
    rewrite_shards(spark, folder, batch_ids, lambda df: drop_entities(df, entities_df))
    n_deleted, n_shards = shard_counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    _log.info("Deleted %d rows from %d shards of %s", n_deleted, n_shards, folder)
    return n_deleted
