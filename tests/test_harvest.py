"""Tests for page selection, the harvest job and its audit table."""

import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sectorsift.operators import language
from sectorsift.operators.language import LanguageDetector
from sectorsift.operators.pages import FetchLog, coverage
from sectorsift.plans import publishing
from sectorsift.plans.fetch_queue import read_queue, write_queue
from sectorsift.plans.harvest import HarvestSettings, read_harvest, run_harvest
from sectorsift.plans.publishing import (
    audit_table,
    completed_batches,
    publish_batches,
    shard_folder,
)
from sectorsift.queries import harvesting
from sectorsift.sources import filesystem
from sectorsift.sources.resources import Resources
from sectorsift.sources.shards import read_shards, list_batch_ids, write_shards
from sectorsift.sources.tables import load
from tests.brute_force import Page, load_reference_dataset
from tests.support import (
    as_tuples,
    assert_rows_equal,
    get_parquet_mtimes,
    sum_plan_metric,
    run_sql,
)


def test_page_text(spark, data_dir):
    expected = [
        (n, Page(html).text)
        for n, html in load_reference_dataset(data_dir).bodies.items()
    ]
    assert_rows_equal(harvesting.page_text(spark, data_dir), expected)


def test_alternate_link(spark, data_dir):
    expected = [
        (n, Page(html).dutch_link)
        for n, html in load_reference_dataset(data_dir).bodies.items()
    ]
    assert_rows_equal(harvesting.alternate_link(spark, data_dir), expected)


def _expected_languages(data_dir: str) -> list[tuple]:
    reference = load_reference_dataset(data_dir)
    languages = {
        fetch_id: reference.language(html)
        for fetch_id, html in reference.bodies.items()
    }
    return [
        (fetch_id, lang, lang in ("nl", "af")) for fetch_id, lang in languages.items()
    ]


def test_detect_language(spark, data_dir):
    assert_rows_equal(
        harvesting.detect_language(spark, data_dir), _expected_languages(data_dir)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_detect_language_with_profiles_too_large_to_broadcast(spark, awkward_dir):
    assert_rows_equal(
        harvesting.detect_language(spark, awkward_dir), _expected_languages(awkward_dir)
    )


def test_detect_language_with_languages_scored_in_batches(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(language, "_LANGUAGES_AT_A_TIME", 1)
    assert_rows_equal(
        harvesting.detect_language(spark, awkward_dir), _expected_languages(awkward_dir)
    )


def test_no_language_is_detected_without_samples(spark):
    detector = LanguageDetector(spark.sql("SELECT 'nl' AS lang, '123' AS text"))
    assert_rows_equal(detector.detect(spark.sql("SELECT 'brood' AS text")), [(None,)])


@pytest.mark.slow_job
def test_site_outcomes(spark, data_dir):
    reference = load_reference_dataset(data_dir)
    expected = [
        (r["line_no"], r["entity_id"], *reference.outcome(r["url"]))
        for r in reference.lines
    ]
    assert_rows_equal(harvesting.site_outcomes(spark, data_dir), expected)


def test_edge_case_urls_cover_every_outcome(awkward_dir):
    reference = load_reference_dataset(awkward_dir)
    assert len({reference.outcome(line["url"])[0] for line in reference.lines}) == 7


def test_harvest_pages(spark, sample_dir):
    assert_rows_equal(
        harvesting.harvest_pages(spark, sample_dir),
        load_reference_dataset(sample_dir).harvest(10_000),
    )


def test_fetch_queue(spark, data_dir):
    reference = load_reference_dataset(data_dir)
    requests_by_url = defaultdict(list)
    for line in reference.lines:
        if (outcome := reference.outcome(line["url"])[0]) != "bad_url":
            scheme, host = re.match("(.*?)://([^/?#]*)", line["url"]).groups()
            requests_by_url[origin := f"{scheme.lower()}://{host}/"].append(
                ("home", line)
            )
        if outcome == "alternate_failed":
            if (
                reference.outcome(href := Page(reference.pages[origin]).dutch_link)[0]
                != "bad_url"
            ):
                requests_by_url[href].append(("alternate", line))
    expected = []
    for url in requests_by_url.keys() - reference.pages.keys():
        kinds, lines = zip(*requests_by_url[url])
        n_entities = len({line["entity_id"] for line in lines})
        expected.append((url, max(kinds), len(lines), n_entities, lines[0]["line_no"]))
    assert_rows_equal(harvesting.fetch_queue(spark, data_dir), expected)


def test_replacing_queue_does_not_affect_existing_reader(spark, tmp_path):
    write_queue(spark.range(3), str(tmp_path))
    old_queue = read_queue(spark, str(tmp_path))
    write_queue(spark.range(0), str(tmp_path))
    assert (old_queue.count(), read_queue(spark, str(tmp_path)).count()) == (3, 0)


@pytest.fixture(scope="module")
def harvest(spark, awkward_dir):
    """Return a function that runs the harvest on the edge-case fetch log."""
    fetches = load(spark, awkward_dir, "fetches")
    detector = Resources(spark, awkward_dir).language_detector
    return lambda settings: run_harvest(settings, fetches, detector)


@pytest.fixture
def small_batches(spark, awkward_dir, tmp_path) -> HarvestSettings:
    url_list = harvesting.export_url_list(spark, awkward_dir)
    return HarvestSettings(
        url_list, f"{tmp_path}/out", f"{tmp_path}/bucket", batch_size=16
    )


def test_resumed_harvest_matches_uninterrupted_run(
    spark, awkward_dir, harvest, small_batches
):
    output = small_batches.output
    shard_dir = shard_folder(small_batches.output)
    harvest(replace(small_batches, last_batch=1))
    mtimes_before = get_parquet_mtimes(shard_dir)
    write_shards(
        read_harvest(spark, output).limit(3).withColumn("batch_id", F.lit(2)), shard_dir
    )

    with pytest.raises(ValueError, match="batch size 16"):
        harvest(replace(small_batches, last_completed_batch=1, batch_size=17))
    harvest(replace(small_batches, last_completed_batch=1))
    harvest(replace(small_batches, resume=True))

    expected = [
        (*row, 1 if row[2] < 2 else 2)
        for row in load_reference_dataset(awkward_dir).harvest(16)
    ]
    assert mtimes_before.items() <= get_parquet_mtimes(shard_dir).items()
    for folder in (output, small_batches.bucket):
        assert_rows_equal(read_harvest(spark, folder), expected)
        audit = (
            audit_table(spark, folder).read().select("batch_id", "n_pages", "uploaded")
        )
        page_batch_ids = [row[2] for row in expected if row[3] is not None]
        assert_rows_equal(
            audit, [(batch, page_batch_ids.count(batch), True) for batch in range(4)]
        )


def test_crashed_harvest_resumes_from_audit_table(
    spark, awkward_dir, small_batches, monkeypatch
):
    settings = replace(small_batches, batches_per_commit=2)
    shard_dir = shard_folder(settings.output)
    fetches = load(spark, awkward_dir, "fetches")
    rows_read = spark.sparkContext.accumulator(0)
    detector = Resources(spark, awkward_dir).language_detector
    reads_before_commit = []

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def write_and_crash(df, folder):
        reads_before_commit.append(rows_read.value)
        write_shards(df, folder)
        if 2 in list_batch_ids(spark, shard_dir):
            raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(publishing, "write_shards", write_and_crash)
        run_harvest(
            settings, fetches.mapInArrow(count_rows_read, fetches.schema), detector
        )
    # Expect exactly four scans: narrow columns, home pages, alternates and selected pages.
    assert {*reads_before_commit, rows_read.value} == {4 * fetches.count()}
    mtimes_before = get_parquet_mtimes(f"{shard_dir}/batch_id=0") | get_parquet_mtimes(
        f"{shard_dir}/batch_id=1"
    )

    run_harvest(replace(settings, resume=True), fetches, detector)
    expected = [
        (*row, 1 if row[2] < 2 else 2)
        for row in load_reference_dataset(awkward_dir).harvest(16)
    ]
    assert (
        mtimes_before and mtimes_before.items() <= get_parquet_mtimes(shard_dir).items()
    )
    for folder in (settings.output, settings.bucket):
        assert_rows_equal(read_harvest(spark, folder), expected)


@pytest.fixture
def cluttered_log(spark, awkward_dir):
    """Return the edge-case fetch log plus 20 MB of synthetic pages that are not in the URL list."""
    unrelated_df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, -1, 1) * (100000 + id) AS fetch_id",
        "'https://elsewhere.example/' || id AS url",
        "timestamp'2020-01-01' AS fetched_at",
        "200 AS status",
        "repeat('x', 5000) AS html",
    )
    return load(spark, awkward_dir, "fetches").unionByName(unrelated_df)


def test_unrelated_pages_are_neither_checkpointed_nor_shuffled(
    spark, awkward_dir, cluttered_log, small_batches, monkeypatch
):
    dataframe_cls = type(cluttered_log)
    original_with_pages = FetchLog.with_pages
    shuffle_bytes = []
    original_checkpoint = dataframe_cls.checkpoint

    def assert_no_html_and_checkpoint(df):
        plan = df._jdf.queryExecution().explainString(explain_mode)
        assert "html" not in df.columns and not re.search(
            r"\) Exchange\nInput .*html#", plan
        )
        return original_checkpoint(df)

    def spy_with_pages(fetch_log, lines):
        shuffle_bytes.append(
            sum_plan_metric(
                original_with_pages(fetch_log, lines), "Exchange", "dataSize"
            )
        )
        return original_with_pages(fetch_log, lines)

    explain_mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    monkeypatch.setattr(dataframe_cls, "checkpoint", assert_no_html_and_checkpoint)
    monkeypatch.setattr(FetchLog, "with_pages", spy_with_pages)
    run_harvest(
        small_batches, cluttered_log, Resources(spark, awkward_dir).language_detector
    )
    harvest_df = read_harvest(spark, small_batches.output).drop("written_by")
    assert_rows_equal(harvest_df, load_reference_dataset(awkward_dir).harvest(16))
    assert 0 < sum(shuffle_bytes) < 100_000


def test_harvest_fails_fast_on_missing_url_list_or_unwritable_folder(
    harvest, small_batches, tmp_path
):
    with pytest.raises(FileNotFoundError, match="list does not exist"):
        harvest(replace(small_batches, url_list=f"{tmp_path}/missing"))
    (tmp_path / "file").touch()
    for field in ("output", "bucket"):
        with pytest.raises(OSError, match="Cannot write"):
            harvest(replace(small_batches, **{field: f"{tmp_path}/file/below"}))
    assert not get_parquet_mtimes(tmp_path)


@pytest.mark.slow_job
def test_harvest_audit(spark, data_dir):
    audit = harvesting.harvest_audit(spark, data_dir)
    expected_sql = """
        SELECT batch_id, count(*), count(html), 100 * count(html) / count(*), true, true, NULL, true
        FROM harvest GROUP BY batch_id
    """
    actual_df = audit.withColumn("upload_seconds", F.col("upload_seconds") >= 0)
    assert_rows_equal(actual_df, as_tuples(run_sql(data_dir, expected_sql)))


def test_batch_failure_is_isolated_and_recovered_on_rerun(spark, awkward_dir, tmp_path):
    pages = load(spark, awkward_dir, "harvest")
    folder = f"{tmp_path}/a"
    bucket = f"{tmp_path}/b"
    injected_error = F.when(F.col("batch_id") == 1, F.raise_error("disk trouble"))
    failing_column = injected_error.otherwise(F.col("row_no"))
    publish_batches(pages.withColumn("row_no", failing_column), folder, bucket)

    def read_batch_statuses():
        has_error = F.col("error").contains("disk trouble")
        upload_failed = F.col("upload_seconds") == -1
        audit = audit_table(spark, folder).read()
        return audit.select("batch_id", "stored", "uploaded", has_error, upload_failed)

    success = (True, True, None, False)
    assert_rows_equal(
        read_batch_statuses(),
        [(0, *success), (1, False, False, True, True), (2, *success)],
    )
    assert list_batch_ids(spark, shard_folder(bucket)) == [0, 2]
    assert_rows_equal(completed_batches(spark, folder), [(0,), (2,)])

    publish_batches(pages, folder, bucket)
    assert_rows_equal(read_batch_statuses(), [(batch, *success) for batch in range(3)])
    assert completed_batches(spark, folder).count() == 3
    assert completed_batches(spark, f"{tmp_path}/unused").isEmpty()
    assert_rows_equal(
        read_shards(spark, shard_folder(bucket)).select(pages.columns), as_tuples(pages)
    )


def test_multiple_batch_failures_do_not_affect_other_batches(spark, tmp_path):
    failing_ids = [3, 17, 29, 41, 58]
    html = F.when(
        F.col("id").isin(failing_ids), F.raise_error("disk trouble")
    ).otherwise("page")
    pages = spark.range(64, numPartitions=1).select("id", html).toDF("batch_id", "html")
    counts = coverage(pages, ["batch_id"], "batch_id")
    assert "Batch 3 failed" in publish_batches(pages, str(tmp_path), counts=counts)

    successful_ids = [batch for batch in range(64) if batch not in failing_ids]
    assert list_batch_ids(spark, shard_folder(str(tmp_path))) == successful_ids
    assert_rows_equal(completed_batches(spark, str(tmp_path)), zip(successful_ids))


def _make_batches(spark, n_batches: int):
    return spark.range(n_batches, numPartitions=1).selectExpr(
        "id AS batch_id", "hex(id) AS html"
    )


def test_job_and_listing_counts_do_not_grow_with_batches_per_group(
    spark, tmp_path, monkeypatch
):
    sc = spark.sparkContext
    original_names_in = filesystem.names_in
    listings = []
    monkeypatch.setattr(
        filesystem,
        "names_in",
        lambda *args: listings.append(args) or original_names_in(*args),
    )

    def count_jobs_and_listings(n_batches: int) -> tuple[int, int]:
        listings.clear()
        folder = f"{tmp_path}/{n_batches}"
        sc.setLocalProperty("spark.jobGroup.id", folder)
        try:
            publish_batches(_make_batches(spark, n_batches), folder, f"{folder}-bucket")
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(folder)), len(listings)

    (baseline_jobs, baseline_listings), (n_jobs, n_listings) = count_jobs_and_listings(
        3
    ), count_jobs_and_listings(30)
    assert n_jobs <= baseline_jobs + 1 and n_listings == baseline_listings
