"""Queries that replay a table through a streaming job and return its output table.

The job stops after each input batch and resumes from its checkpoint for the next.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sectorsift.models.cascade import Cascade
from sectorsift.plans.cleaning import PLAIN_WORDS
from sectorsift.sources.resources import Resources
from sectorsift.sources.tables import load, load_repartitioned
from sectorsift.streaming.corpus import (
    ClassificationStream,
    CleaningStream,
    DeduplicationStream,
)
from sectorsift.streaming.crawl import CoverageStream, HarvestStream, SnapshotStream
from sectorsift.streaming.inbox import replay
from sectorsift.workspace import new_temp_path


def _replay_to_stream(
    df: DataFrame,
    process_available: Callable[[str], None],
    file_format: str = "parquet",
) -> None:
    input_dir = new_temp_path(df.sparkSession, "inbox")
    for _ in replay(df, input_dir, file_format=file_format):
        process_available(input_dir)


def stream_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each company's page as batches of the URL list arrive."""
    fetches_df = load_repartitioned(spark, data_dir, "fetches")
    detector = Resources(spark, data_dir).language_detector
    job = HarvestStream(new_temp_path(spark, "harvest-stream"), fetches_df, detector)
    _replay_to_stream(load(spark, data_dir, "company_urls"), job.catch_up, "csv")
    return job.companies.read()


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest response for each URL, handling late and duplicate fetches."""
    job = SnapshotStream(spark, new_temp_path(spark, "snapshot-stream"))
    _replay_to_stream(load(spark, data_dir, "fetches"), job.catch_up)
    return job.table.read().select("url", "fetch_id", "fetched_at", "status", "html")


def stream_fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the hourly percentage of fetches that returned a page."""
    job = CoverageStream(spark, new_temp_path(spark, "coverage-stream"))
    _replay_to_stream(load(spark, data_dir, "fetches"), job.catch_up)
    return job.table.read().withColumnRenamed("n_rows", "n_fetches")


def stream_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise incoming text to plain words, remove stop words and write the usable rows."""
    steps = replace(PLAIN_WORDS, remove_stopwords=True)
    job = CleaningStream(
        new_temp_path(spark, "cleaning-stream"), steps, Resources(spark, data_dir)
    )
    _replay_to_stream(load_repartitioned(spark, data_dir, "corpus"), job.catch_up)
    return job.table.read().select("row_no", "entity_id", "code", "text")


def stream_dedup_drop_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove companies from the streamed corpus as soon as a duplicate of their page arrives."""
    job = DeduplicationStream(spark, new_temp_path(spark, "deduplication-stream"))
    _replay_to_stream(load(spark, data_dir, "corpus"), job.catch_up)
    return job.read().select("row_no", "entity_id", "code")


def stream_cascade_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a code for each harvested page as its shard arrives."""
    model = Cascade.from_weights(load(spark, data_dir, "cascade_model"))
    job = ClassificationStream(
        spark, new_temp_path(spark, "classification-stream"), model
    )
    _replay_to_stream(load_repartitioned(spark, data_dir, "harvest"), job.catch_up)
    return job.table.read().drop("delivery")
