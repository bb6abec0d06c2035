"""Schemas and I/O for a data directory's standard tables, each stored as ``<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sectorsift.sources import filesystem

SCHEMAS = {
    "company_urls": "line_no long, entity_id long, url string",
    "fetches": "fetch_id long, url string, fetched_at timestamp, status int, html string",
    "harvest": "row_no long, entity_id long, batch_id long, html string",
    "company_codes": "entity_id long, code string, recorded_at timestamp",
    "corpus": "row_no long, entity_id long, batch_id long, text string, code string",
    "id_lists": "entity_id long, list_name string",
    "predictions": (
        "prediction_id long, run_id long, entity_id long, split string, code string, "
        "predicted string, scores array<float>"
    ),
    "language_samples": "sample_id long, lang string, text string",
    "term_lists": "list_name string, pos int, term string",
    "lexicon": "form string, lemma string",
    "word_vectors": "token string, vector array<float>",
    "cascade_model": "kind string, node string, target string, term string, weight double",
}

# Parquet options for rows with long weight arrays. Small row groups prevent readers from decoding
# thousands of arrays at once, and the cardinality is too high for dictionary encoding.
LONG_ARRAY_OPTIONS = {
    "parquet.block.row.count.limit": "256",
    "parquet.enable.dictionary": "false",
}

# Parquet options for text output that is many times larger than its source corpus.
LARGE_TEXT_OPTIONS = {"compression": "zstd"}

# Parquet options that add an adaptively sized Bloom filter on entity_id to each row group. The
# false positive rate is low enough to skip most row groups even when looking up a thousand IDs.
ENTITY_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#entity_id": "true",
    "parquet.bloom.filter.fpp#entity_id": "0.00001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#entity_id": "11",
}

# Below this many bytes per core, there may be too few files and row groups to use every core.
_REPARTITION_THRESHOLD_BYTES = 16 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the standard table ``name``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_small(rows: DataFrame, path: str) -> DataFrame:
    """Repartition ``rows`` across all cores by the first column if the input at ``path`` is small.

    Intended for expensive per-row work. Large tables already have enough input splits and are not
    shuffled.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if filesystem.is_smaller_than(spark, path, n_cores * _REPARTITION_THRESHOLD_BYTES):
        return rows.repartition(n_cores, rows.columns[0])
    return rows


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table and apply ``repartition_if_small``."""
    return repartition_if_small(load(spark, data_dir, name), table_path(data_dir, name))


def store(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_once(rows: DataFrame, path: str) -> DataFrame:
    """Like ``store``, but atomic and idempotent: the write is skipped if ``path`` exists."""
    spark = rows.sparkSession
    if not filesystem.exists(spark, path):
        with filesystem.drafting(spark, path) as staging_path:
            rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimiser recognises as an empty relation."""
    return (
        spark.range(0)
        .selectExpr(f"inline(cast(null as array<struct<{schema}>>))")
        .limit(0)
    )
