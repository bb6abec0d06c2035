"""Streaming jobs for crawl data: incoming URL lists and fetch results.

Each job stores its tables and checkpoint in one folder. ``catch_up`` processes all new files in
the inbox and returns; call it again, from any process, to resume from the checkpoint.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.concurrency import run_concurrently
from sectorsift.operators import pages
from sectorsift.operators.language import LanguageDetector
from sectorsift.operators.lookups import lookup_join
from sectorsift.sources.tables import SCHEMAS
from sectorsift.streaming.inbox import process_available_batches, read_file_stream
from sectorsift.streaming.tables import AppendTable, UpsertTable
from sectorsift.workspace import materialise

_COVERAGE_COLUMNS = "n_rows long, n_pages long, scraped_pct double"


class HarvestStream:
    """Keeps each company's page up to date as CSV lists of URLs arrive.

    Attributes:
        companies: Per company, ``n_lines`` and the page from the highest-numbered line that has one.
        coverage: Per micro-batch, the percentage of lines that resolved to a page.
    """

    def __init__(self, folder: str, fetches: DataFrame, detector: LanguageDetector):
        self._spark = fetches.sparkSession
        self._folder = folder
        schema = "entity_id long, n_lines long, line_no long, html string"
        self.companies = UpsertTable(
            self._spark, f"{folder}/companies", schema, _merge_companies
        )
        self.coverage = AppendTable(
            self._spark, f"{folder}/coverage", _COVERAGE_COLUMNS
        )
        self._fetches, self._detector = fetches, detector

    @cached_property
    def _log(self) -> pages.FetchLog:
        return pages.FetchLog(self._fetches)

    @cached_property
    def _sites(self) -> DataFrame:
        """The selected page per site, computed once for all batches because the fetches are static."""
        return materialise(pages.select_site_pages(self._log, self._detector))

    def catch_up(self, inbox: str) -> None:
        """Process all new URL lists in ``inbox``."""
        stream_df = read_file_stream(self._spark, inbox, SCHEMAS["company_urls"], "csv")
        process_available_batches(stream_df, f"{self._folder}/progress", self._receive)

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        # Filter to this batch's origins first to avoid shuffling every site for a small batch.
        origins = pages.with_origin(batch_df).select("origin").distinct()
        sites = lookup_join(
            self._sites, origins, ["origin"], "left_semi", row_id="origin"
        )
        outcomes_df = materialise(pages.attach_site_outcomes(batch_df, sites))
        pages_df = self._log.with_pages(outcomes_df)
        run_concurrently(
            self._spark,
            [
                lambda: self.companies.upsert(
                    pages_df.withColumn("n_lines", F.lit(1)), batch_id
                ),
                lambda: self.coverage.append(
                    pages.coverage(outcomes_df, [], "page_url"), batch_id
                ),
            ],
        )


def _merge_companies(rows: DataFrame) -> DataFrame:
    merged_df = rows.groupBy("entity_id").agg(
        F.sum("n_lines").alias("n_lines"),
        pages.last_page("html", "line_no").alias("last"),
    )
    return merged_df.select("entity_id", "n_lines", "last.*")


class SnapshotStream:
    """Upserts the latest response for each URL into ``table`` as fetches arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.table = UpsertTable(
            spark, f"{folder}/pages", SCHEMAS["fetches"], pages.latest_pages
        )

    def catch_up(self, inbox: str) -> None:
        """Process all new fetches in ``inbox``."""
        fetches = read_file_stream(self._spark, inbox, SCHEMAS["fetches"])
        process_available_batches(
            fetches, f"{self._folder}/progress", self.table.upsert
        )


class CoverageStream:
    """Maintains ``table``, the percentage of fetches that returned a page in each UTC hour.

    Each fetch is counted once, in its event-time hour, even if it arrives late or repeatedly. That
    rules out a watermark, so the streaming state holds every fetch ID, but no page content.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        schema = f"hour_start timestamp, {_COVERAGE_COLUMNS}"
        self.table = UpsertTable(spark, f"{folder}/hours", schema, _get_latest_counts)

    def catch_up(self, inbox: str) -> None:
        """Process all new fetches in ``inbox``."""
        fetches = read_file_stream(self._spark, inbox, SCHEMAS["fetches"]).select(
            "fetch_id",
            F.window("fetched_at", "1 hour")["start"].alias("hour_start"),
            F.when(pages.html_if_successful().isNotNull(), True).alias("page"),
        )
        counts = pages.coverage(
            fetches.dropDuplicates(["fetch_id"]), ["hour_start"], "page"
        )
        process_available_batches(
            counts, f"{self._folder}/progress", self.table.upsert, "update"
        )


def _get_latest_counts(rows: DataFrame) -> DataFrame:
    """Return the maximum counts per hour, which are the latest because counts never decrease."""
    counts = F.max(F.struct("n_rows", "n_pages", "scraped_pct")).alias("counts")
    return rows.groupBy("hour_start").agg(counts).select("hour_start", "counts.*")
