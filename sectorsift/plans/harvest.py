"""Harvest job: turn a list of company URLs into stored shards of Dutch home pages.

Pages come from a crawler's fetch log; this job makes no requests itself.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.operators import pages
from sectorsift.operators.language import DUTCH, LanguageDetector
from sectorsift.plans.publishing import (
    BATCHES_PER_COMMIT,
    completed_batches,
    publish_batches,
    shard_folder,
)
from sectorsift.session import get_target_parallelism
from sectorsift.sources import filesystem
from sectorsift.sources.csv_lists import read_url_list
from sectorsift.sources.shards import repartition_by_batch, read_shards, write_shards
from sectorsift.sources.tables import empty_dataframe
from sectorsift.workspace import materialise, temporary_folder

SHARD_SCHEMA = (
    "line_no long, entity_id long, html string, written_by int, batch_id long"
)


@dataclass(frozen=True)
class HarvestSettings:
    """Configuration for a harvest run.

    Attributes:
        url_list: A CSV file or folder with the columns line_no, entity_id and url.
        output: Output folder for the shards and the audit table.
        bucket: Optional second folder to upload them to.
        batch_size: Lines per shard. Must be the same for all runs that share an output folder.
        last_completed_batch: Batches up to and including this one are skipped.
        resume: Skip batches that the audit table records as complete.
        last_batch: Batches after this one are left for a later run.
        languages: Accepted languages. The first is the one requested from foreign-language sites.
        upload_timeout: Timeout in seconds for uploading one batch to the bucket.
        batches_per_commit: Number of batches written and audited in each commit.
    """

    url_list: str
    output: str
    bucket: str | None = None
    batch_size: int = pages.BATCH_SIZE
    last_completed_batch: int = -1
    resume: bool = False
    last_batch: int | None = None
    languages: tuple[str, ...] = DUTCH
    upload_timeout: float | None = None
    batches_per_commit: int = BATCHES_PER_COMMIT


def choose_pages(
    lines: DataFrame,
    fetch_log: pages.FetchLog,
    detector: LanguageDetector,
    languages: tuple[str, ...] = DUTCH,
) -> DataFrame:
    """Replace each line's ``url`` with its ``outcome`` and the selected page's URL and fetch ID."""
    site_pages = pages.select_site_pages(
        fetch_log, detector, pages.with_origin(lines), languages
    )
    return pages.attach_site_outcomes(lines, site_pages)


def run_harvest(
    settings: HarvestSettings, fetches: DataFrame, detector: LanguageDetector
) -> None:
    """Write a shard and an audit row for every pending batch, overwriting any existing ones.

    Raises:
        OSError: Before processing, if the URL list is missing or a folder is not writable; after
            processing, if a batch could not be stored or uploaded.
        ValueError: If the output folder was written with a different batch size.
    """
    spark = fetches.sparkSession
    urls = read_url_list(spark, settings.url_list)
    for folder in filter(None, [settings.output, settings.bucket]):
        filesystem.require_writable(spark, folder)
    run_no = _register_run(spark, settings)

    # A multiline CSV file is read by a single task, so repartition it first.
    urls = materialise(urls.repartition(get_target_parallelism(spark), "line_no"))
    lines = pages.assign_batches(urls, settings.batch_size).drop("place")
    batch_id = F.col("batch_id")
    lines = lines.filter(batch_id > settings.last_completed_batch)
    if settings.last_batch is not None:
        lines = lines.filter(batch_id <= settings.last_batch)
    if settings.resume:
        lines = lines.join(
            completed_batches(spark, settings.output), "batch_id", "left_anti"
        )
    lines = materialise(lines)
    if lines.isEmpty():
        return

    # Reference pages by fetch ID until the final join to avoid shuffling HTML before then.
    fetch_log = pages.FetchLog(fetches)
    selected = choose_pages(lines, fetch_log, detector, settings.languages)
    selected = materialise(
        selected.select("line_no", "entity_id", batch_id, "fetch_id")
    )
    propagated = materialise(pages.propagate_last_page(selected, "fetch_id", "line_no"))
    harvested = fetch_log.with_pages(propagated).select(
        "line_no", "entity_id", "html", F.lit(run_no).alias("written_by"), batch_id
    )
    counts = pages.coverage(propagated, ["batch_id"], "fetch_id")
    with temporary_folder(spark, "harvest") as staging_path:
        # Stage the pages partitioned by batch to avoid recomputing the join for every commit.
        if counts.count() > settings.batches_per_commit:
            write_shards(repartition_by_batch(harvested), staging_path)
            harvested = read_shards(spark, staging_path, SHARD_SCHEMA)
        first_error = publish_batches(
            harvested,
            settings.output,
            settings.bucket,
            upload_timeout=settings.upload_timeout,
            batches_per_commit=settings.batches_per_commit,
            counts=counts,
        )
    if first_error:
        raise OSError(first_error)


def _register_run(spark: SparkSession, settings: HarvestSettings) -> int:
    """Validate the batch size against earlier runs, then record this run and return its number."""
    path = f"{settings.output}/harvest.json"
    state = {"batch_size": settings.batch_size, "runs": 0}
    if filesystem.exists(spark, path):
        state = json.loads(filesystem.read_text(spark, path))
    if state["batch_size"] != settings.batch_size:
        raise ValueError(
            f"{settings.output} was harvested with batch size {state['batch_size']}; "
            f"going on with {settings.batch_size} would lose or double lines"
        )
    state["runs"] += 1
    filesystem.write_text(spark, path, json.dumps(state))
    return state["runs"]


def read_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the harvested rows. ``written_by`` is the 1-based number of the run that wrote each."""
    shards_path = shard_folder(folder)
    if not filesystem.exists(spark, shards_path):
        df = empty_dataframe(spark, SHARD_SCHEMA)
    else:
        df = read_shards(spark, shards_path, SHARD_SCHEMA)
    return df.select("line_no", "entity_id", "batch_id", "html", "written_by")
