"""The queue of URLs that the crawler still has to fetch for a harvest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.functions.urls import origin
from sectorsift.operators.language import DUTCH, LanguageDetector
from sectorsift.operators.pages import FetchLog
from sectorsift.plans.harvest import choose_pages
from sectorsift.sources import versions


def find_unfetched_urls(
    lines_df: DataFrame,
    fetches_df: DataFrame,
    detector: LanguageDetector,
    languages: tuple[str, ...] = DUTCH,
) -> DataFrame:
    """Return each ``url`` required by the URL list that has never been requested.

    ``kind`` is ``home`` for any line's home page, and otherwise ``alternate``: a language version
    that a foreign-language home page declares with an absolute URL. ``n_lines``, ``n_entities`` and
    ``first_line_no`` summarise the lines that need it. Failed requests are not queued again.
    """
    fetch_log = FetchLog(fetches_df)
    href = F.col("href")
    needs_alternate = (F.col("outcome") == "alternate_failed") & origin(
        href
    ).isNotNull()
    urls = F.posexplode(F.array("origin", F.when(needs_alternate, href))).alias(
        "hops", "url"
    )
    required_df = choose_pages(lines_df, fetch_log, detector, languages).select(
        "line_no", "entity_id", urls
    )
    by_url = required_df.filter(F.col("url").isNotNull()).groupBy("url")
    return by_url.agg(
        F.when(F.min("hops") == 0, "home").otherwise("alternate").alias("kind"),
        F.count("*").alias("n_lines"),
        F.count_distinct("entity_id").alias("n_entities"),
        F.min("line_no").alias("first_line_no"),
    ).join(fetch_log.latest, "url", "left_anti")


def write_queue(queue_df: DataFrame, folder: str) -> str:
    """Write a new queue version to ``folder`` and return its path. Safe with concurrent readers."""
    spark = queue_df.sparkSession
    with versions.replacing(spark, versions.get_current_version(spark, folder)) as path:
        queue_df.write.parquet(path)
    return path


def read_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of the queue."""
    return spark.read.parquet(versions.get_current_version(spark, folder).path)
