"""Readers for training corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sectorsift.sources.tables import repartition_if_small, table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if small, so expensive per-row work uses all cores."""
    return repartition_if_small(load(spark, data_dir, name), table_path(data_dir, name))
