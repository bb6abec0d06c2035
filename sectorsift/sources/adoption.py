"""Ingest files from external tools that use different column names and have no row numbers.

Jobs need an explicit row order. Rows are ordered by a natural sort of the file names, so that
``part_2`` precedes ``part_10``, and then by their position within each file.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.operators.lookups import lookup_join
from sectorsift.sources import shards
from sectorsift.sources.csv_lists import read_csv_list

_ROWS_PER_TASK = 2**33


def import_shards(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    column_mapping: Mapping[str, str],
) -> None:
    """Import the Parquet files directly under ``source_dir`` as a corpus, without modifying them.

    Each file becomes a shard, and ``row_no`` is a zero-based index across all files.

    Args:
        column_mapping: Maps source columns to ``entity_id``, ``code`` and ``text`` or ``html``.

    Raises:
        FileNotFoundError: If ``source_dir`` does not exist or contains no Parquet files.
        FileExistsError: If ``output_dir`` already has shards, which would mix with the new ones.
        ValueError: If a file lacks the entity ID or text column. The code column is optional.
    """
    if shards.list_batch_ids(spark, output_dir):
        raise FileExistsError(f"The output folder holds a corpus already: {output_dir}")
    files = shards.list_unsharded_files(spark, source_dir)
    source_df = shards.read_unsharded_files(spark, source_dir)
    indexed_df = _with_file_position(
        source_df, F.col("_metadata.row_index")
    ).withColumnsRenamed(dict(column_mapping))
    required_cols = [
        "entity_id",
        "html" if "html" in (*indexed_df.columns, *column_mapping.values()) else "text",
    ]
    _require_columns(indexed_df, required_cols, f"The files in {source_dir}")

    # A column missing from a file reads as null, so only check files with an all-null column.
    min_non_null_count = F.least(*map(F.count, required_cols)).alias("filled")
    file_stats = (
        indexed_df.groupBy("_file")
        .agg(F.count("*").alias("size"), min_non_null_count)
        .collect()
    )
    for file in (row["_file"] for row in file_stats if not row.filled):
        file_df = shards.read_files(spark, source_dir, [file]).withColumnsRenamed(
            dict(column_mapping)
        )
        _require_columns(file_df, required_cols, f"The rows of {source_dir}/{file}")

    corpus_df = _assign_batch_and_row_numbers(
        indexed_df, files, {row["_file"]: row["size"] for row in file_stats}
    )
    column_types = {"entity_id": "long", "code": "string"}
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in column_types.items()
        if name in corpus_df.columns
    }
    shards.write_shards(corpus_df.withColumns(casts), output_dir)


def import_url_list(
    spark: SparkSession, path: str, id_column: str, url_column: str
) -> DataFrame:
    """Read a CSV URL list without line numbers and return ``line_no``, ``entity_id`` and ``url``."""
    urls_df = read_csv_list(spark, path, f"`{id_column}` long, `{url_column}` string")
    # A CSV list is never split across tasks, so the generated IDs increase in line order.
    indexed_df = _with_file_position(
        urls_df, F.monotonically_increasing_id() % _ROWS_PER_TASK
    )
    files = [unquote(file.rpartition("/")[2]) for file in urls_df.inputFiles()]
    numbered_df = _assign_batch_and_row_numbers(
        indexed_df, files, dict.fromkeys(files, _ROWS_PER_TASK)
    )
    return numbered_df.select("row_no", id_column, url_column).toDF(
        "line_no", "entity_id", "url"
    )


def _require_columns(
    df: DataFrame, required_cols: Sequence[str], source_description: str
) -> None:
    if missing := [name for name in required_cols if name not in df.columns]:
        raise ValueError(
            f"{source_description} have no column for {' or '.join(missing)}"
        )


def _with_file_position(df: DataFrame, row_index: Column) -> DataFrame:
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return df.withColumns({"_file": name, "row_no": row_index})


def _natural_sort_key(name: str) -> tuple[list, str]:
    tokens = re.findall(r"([0-9]+)|(.)", name, re.DOTALL)
    return [
        ("0", int(digits)) if digits else (char, 0) for digits, char in tokens
    ], name


def _assign_batch_and_row_numbers(
    df: DataFrame, files: Iterable[str], row_counts: Mapping[str, int]
) -> DataFrame:
    """Assign a ``batch_id`` per file and offset ``row_no`` by the row counts of preceding files."""
    sorted_files = sorted(files, key=_natural_sort_key)
    offsets = [0]
    for file in sorted_files:
        offsets.append(offsets[-1] + row_counts.get(file, 0))
    table = pa.table(
        {
            "_file": sorted_files,
            "batch_id": range(len(sorted_files)),
            "_before": offsets[:-1],
        }
    )
    offsets_df = df.sparkSession.createDataFrame(
        table, "_file string, batch_id long, _before long"
    )
    joined_df = lookup_join(df.drop("batch_id"), offsets_df, ["_file"])
    return joined_df.withColumn("row_no", F.expr("_before + row_no")).drop(
        "_file", "_before"
    )
