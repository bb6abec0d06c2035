"""Tests that streaming jobs match batch results, even after a failure during a micro-batch."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sectorsift.operators import duplicates
from sectorsift.queries import duplicates_sql, streams, streams_sql
from sectorsift.session import settings
from sectorsift.sources.tables import SCHEMAS, load
from sectorsift.streaming.corpus import DeduplicationStream
from sectorsift.streaming.crawl import CoverageStream
from sectorsift.streaming.inbox import (
    BATCH_BYTES_KEY,
    process_available_batches,
    replay,
    read_file_stream,
)
from sectorsift.streaming.tables import AppendTable, UpsertTable
from tests.brute_force import Page, normalise, load_reference_dataset
from tests.support import as_tuples, assert_rows_equal, read_rows, run_sql, write_rows


@pytest.mark.slow_job
def test_stream_harvest(spark, data_dir):
    reference = load_reference_dataset(data_dir)
    line_counts = Counter(line["entity_id"] for line in reference.lines)
    expected = [
        (entity_id, line_counts[entity_id], *page)
        for entity_id, page in reference.company_pages().items()
    ]
    assert_rows_equal(streams.stream_harvest(spark, data_dir), expected)


@pytest.mark.slow_job
def test_stream_cascade_predict(spark, data_dir):
    def predict(html):
        return (
            None
            if html is None
            else load_reference_dataset(data_dir).predict(normalise(Page(html).content))
        )

    rows = read_rows(data_dir, "harvest")
    expected = [(row["row_no"], row["entity_id"], predict(row["html"])) for row in rows]
    assert_rows_equal(streams.stream_cascade_predict(spark, data_dir), expected)


def _replay_with_crash(source_df, create_job, input_dir: str, monkeypatch):
    """Replay a table in two batches, failing once between a write and its checkpoint commit."""
    original_append = AppendTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise RuntimeError("power cut")

    for batch_id in replay(source_df, input_dir, 2):
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(AppendTable, "append", append_and_crash)
                create_job().catch_up(input_dir)
        create_job().catch_up(input_dir)
    return create_job()


def test_coverage_does_not_double_count_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = _replay_with_crash(
        load(spark, awkward_dir, "fetches"),
        lambda: CoverageStream(spark, f"{tmp_path}/job"),
        f"{tmp_path}/inbox",
        monkeypatch,
    )
    assert_rows_equal(
        job.table.read(), as_tuples(run_sql(awkward_dir, streams_sql.HOURLY_COVERAGE))
    )


def test_retried_batch_rows_are_not_treated_as_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = _replay_with_crash(
        load(spark, awkward_dir, "corpus"),
        lambda: DeduplicationStream(spark, f"{tmp_path}/job"),
        f"{tmp_path}/inbox",
        monkeypatch,
    )
    expected = as_tuples(run_sql(awkward_dir, duplicates_sql.UNSHARED_ROWS))
    assert_rows_equal(job.read().select("row_no", "entity_id", "code"), expected)


def test_entity_is_deleted_when_duplicate_page_arrives(spark, tmp_path, monkeypatch):
    job = DeduplicationStream(spark, f"{tmp_path}/job")
    original_revise = AppendTable.revise

    def delete_files_and_crash(table, df, batch_ids):
        original_revise(table, df.limit(0), batch_ids)
        raise RuntimeError("power cut")

    batches = [
        ([(1, "a"), (1, "b"), (2, None)], [1, 1, 2]),
        ([(3, "a"), (4, None)], [2, 4]),
        ([(1, "c"), (5, "b"), (6, "d")], [2, 4, 6]),
    ]
    for batch_id, (rows, expected_ids) in enumerate(batches):
        folder = tmp_path / "inbox" / str(batch_id)
        folder.mkdir(parents=True)
        numbered_rows = enumerate(rows, 10 * batch_id)
        write_rows(
            folder,
            "corpus",
            [(n, entity_id, 0, text, None) for n, (entity_id, text) in numbered_rows],
        )
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(AppendTable, "revise", delete_files_and_crash)
                job.catch_up(f"{tmp_path}/inbox")
        job.catch_up(f"{tmp_path}/inbox")
        stored_df = spark.read.parquet(f"{tmp_path}/job/corpus")
        assert sorted(row.entity_id for row in stored_df.collect()) == expected_ids


def test_batch_receives_only_matching_fingerprints(spark, tmp_path, monkeypatch):
    job = DeduplicationStream(spark, f"{tmp_path}/job")
    batch_sizes = []
    original_receive = DeduplicationStream._receive

    def spy_receive(stream, batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        original_receive(stream, batch_df, batch_id)

    monkeypatch.setattr(DeduplicationStream, "_receive", spy_receive)
    monkeypatch.setattr(duplicates, "_MOST_PUSHED_IDS", 1)
    for batch_id, entity_ids in enumerate([range(500), [507, 1007]]):
        (folder := tmp_path / "inbox" / str(batch_id)).mkdir(parents=True)
        write_rows(
            folder, "corpus", [(n, n, 0, f"page {n % 500}", None) for n in entity_ids]
        )
        job.catch_up(f"{tmp_path}/inbox")
    assert batch_sizes == [500 + 500, 2 + 1]
    assert {row.entity_id for row in job.read().collect()} == set(range(500)) - {7}


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for batch_id in range(3):
        (tmp_path / "inbox" / str(batch_id)).mkdir(parents=True)
        write_rows(tmp_path / "inbox" / str(batch_id), "id_lists", [(batch_id, "bad")])
    batch_sizes = []
    with settings(spark, {BATCH_BYTES_KEY: "1"}):
        stream_df = read_file_stream(spark, f"{tmp_path}/inbox", SCHEMAS["id_lists"])
    process_available_batches(
        stream_df, f"{tmp_path}/progress", lambda df, _: batch_sizes.append(df.count())
    )
    assert batch_sizes == [1, 1, 1]


def test_streams_use_rocksdb_state_store_in_any_session(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/inbox")
    providers = []

    def record_provider(batch_df, _):
        providers.append(
            batch_df.sparkSession.conf.get(
                "spark.sql.streaming.stateStore.providerClass"
            )
        )
        assert batch_df.count() == 10

    process_available_batches(
        read_file_stream(spark, f"{tmp_path}/inbox", "id long").distinct(),
        f"{tmp_path}/job",
        record_provider,
    )
    assert [provider.rpartition(".")[2] for provider in providers] == [
        "RocksDBStateStoreProvider"
    ]


def test_upsert_is_idempotent_across_compactions(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = UpsertTable(
        spark, str(tmp_path), "key long, n long", sum_by_key, compact_every=2
    )
    (tmp_path / "snapshots" / "1-unfinished").mkdir(parents=True)
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(
            spark.range(batch_id + 1).selectExpr("id AS key", "1L AS n"), batch_id
        )
        assert_rows_equal(
            table.read(), [(key, batch_id + 1 - key) for key in range(batch_id + 1)]
        )
    success_markers = tmp_path.glob("snapshots/*/_SUCCESS")
    assert sorted(
        marker.parent.name.partition("-")[0] for marker in success_markers
    ) == ["1", "3"]
