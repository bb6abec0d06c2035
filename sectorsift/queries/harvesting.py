"""Queries on URL lists, fetches and harvested pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.functions import markup
from sectorsift.operators import pages
from sectorsift.operators.language import DUTCH
from sectorsift.plans.fetch_queue import find_unfetched_urls, read_queue, write_queue
from sectorsift.plans.harvest import (
    HarvestSettings,
    choose_pages,
    read_harvest,
    run_harvest,
)
from sectorsift.plans.publishing import audit_table, publish_batches
from sectorsift.sources.csv_lists import read_url_list, write_csv_list
from sectorsift.sources.resources import Resources
from sectorsift.sources.tables import load, load_repartitioned
from sectorsift.workspace import new_temp_path


def export_url_list(spark: SparkSession, data_dir: str) -> str:
    """Write the URL list as CSV input for the harvest job and return its path."""
    path = new_temp_path(spark, "url-list")
    write_csv_list(load(spark, data_dir, "company_urls"), path)
    return path


def url_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the URL list through CSV, preserving quotes, newlines and surrounding spaces."""
    return read_url_list(spark, export_url_list(spark, data_dir))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each URL list row to a batch of 10,000 and a position within that batch."""
    return pages.assign_batches(load(spark, data_dir, "company_urls").drop("url"))


def page_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response for each URL, with HTML only for successful fetches."""
    snapshot_df = pages.latest_pages(load(spark, data_dir, "fetches"))
    return snapshot_df.select("url", "fetch_id", "status", "html")


def homepage_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest home page for each listed URL by its origin."""
    urls_df = pages.with_origin(load(spark, data_dir, "company_urls"))
    return pages.look_up_pages(urls_df, page_snapshot(spark, data_dir), "origin")


def _bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetches with a response body. Deduplication is deferred until the HTML is dropped."""
    return load_repartitioned(spark, data_dir, "fetches").filter(
        F.col("html").isNotNull()
    )


def _load_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    text = markup.page_text(F.col("html")).alias("text")
    return _bodies(spark, data_dir).select("fetch_id", text)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all readable text from each response body."""
    return _load_page_texts(spark, data_dir).distinct()


def alternate_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the Dutch alternate link from each response body."""
    href = markup.alternate_link(F.col("html")).alias("href")
    return _bodies(spark, data_dir).select("fetch_id", href).distinct()


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each response body and flag those accepted as Dutch."""
    detector = Resources(spark, data_dir).language_detector
    detected_df = detector.detect(_load_page_texts(spark, data_dir)).distinct()
    return detected_df.withColumn(
        "accepted", F.coalesce(F.col("lang").isin(*DUTCH), F.lit(False))
    )


def site_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected page for each listed URL, or the reason none was selected."""
    return choose_pages(
        load(spark, data_dir, "company_urls"),
        pages.FetchLog(load_repartitioned(spark, data_dir, "fetches")),
        Resources(spark, data_dir).language_detector,
    ).select("line_no", "entity_id", "outcome", "page_url")


def fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the home pages and Dutch versions that the crawler has not yet requested."""
    unfetched_df = find_unfetched_urls(
        load(spark, data_dir, "company_urls"),
        load_repartitioned(spark, data_dir, "fetches"),
        Resources(spark, data_dir).language_detector,
    )
    queue_dir = new_temp_path(spark, "fetch-queue")
    write_queue(unfetched_df, queue_dir)
    return read_queue(spark, queue_dir)


def merge_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each company's last harvested page to all of its rows within a batch."""
    return pages.propagate_last_page(load(spark, data_dir, "harvest"))


def harvest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the harvest job on the full URL list and read back its output shards."""
    settings = HarvestSettings(
        export_url_list(spark, data_dir), new_temp_path(spark, "harvest")
    )
    detector = Resources(spark, data_dir).language_detector
    run_harvest(settings, load_repartitioned(spark, data_dir, "fetches"), detector)
    return read_harvest(spark, settings.output).drop("written_by")


def harvest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and upload the harvested batches, then return the audit of coverage and writes."""
    output_dir = new_temp_path(spark, "harvest")
    publish_batches(
        load(spark, data_dir, "harvest"), output_dir, new_temp_path(spark, "bucket")
    )
    return audit_table(spark, output_dir).read().drop("store_seconds")
