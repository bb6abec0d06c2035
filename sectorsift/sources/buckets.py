"""Tables bucketed by company, so that joins on the company ID do not shuffle their text.

Rows are bucketed by company ID and a persisted salt. This distributes skewed companies across all
buckets, and ``salted_join`` replicates the matching lookup row to each bucket.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sectorsift.operators.lookups import STORED_SALT_COLUMN, compute_salt
from sectorsift.session import get_target_parallelism
from sectorsift.sources import filesystem

_BUCKET_KEYS = ("entity_id", STORED_SALT_COLUMN)

# Spark stores bucketing metadata in the session catalogue. This file lets any session restore it.
_LAYOUT_FILE = "_buckets.json"


def write_bucketed_table(
    df: DataFrame, folder: str, n_buckets: int | None = None
) -> None:
    """Write ``df`` to a new directory as a bucketed table with one sorted file per bucket.

    Requires ``row_no`` and ``entity_id`` columns. Input read from a bucketed table with the same
    number of buckets is not shuffled.
    """
    spark = df.sparkSession
    filesystem.require_not_exists(spark, folder, "table")
    n_buckets = n_buckets or get_target_parallelism(spark)
    if STORED_SALT_COLUMN not in df.columns:
        df = df.withColumn(STORED_SALT_COLUMN, compute_salt("row_no", n_buckets))
    writer = (
        df.repartition(n_buckets, *_BUCKET_KEYS)
        .write.bucketBy(n_buckets, *_BUCKET_KEYS)
        .sortBy(*_BUCKET_KEYS)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=filesystem.qualify_path(spark, folder)
        )
    layout = {"schema": df.schema.toNullable().toDDL(), "n_buckets": n_buckets}
    filesystem.write_text(spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(layout))


def is_bucketed_table(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a complete table written by ``write_bucketed_table``."""
    return filesystem.exists(spark, f"{folder}/{_LAYOUT_FILE}")


def get_bucket_count(spark: SparkSession, folder: str) -> int:
    """Return the number of buckets in a stored table."""
    return _read_layout(spark, folder)["n_buckets"]


def read_bucketed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table written by ``write_bucketed_table``. Bucketed joins require the salt column."""
    layout = _read_layout(spark, folder)
    bucket_keys = ", ".join(_BUCKET_KEYS)
    location = (
        filesystem.qualify_path(spark, folder).replace("\\", r"\\").replace("'", r"\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['schema']}) USING parquet CLUSTERED BY ({bucket_keys}) "
            f"SORTED BY ({bucket_keys}) INTO {layout['n_buckets']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def _read_layout(spark: SparkSession, folder: str) -> dict:
    filesystem.require_exists(
        spark, f"{folder}/{_LAYOUT_FILE}", "layout of a table stored by company"
    )
    return json.loads(filesystem.read_text(spark, f"{folder}/{_LAYOUT_FILE}"))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"by_company_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
