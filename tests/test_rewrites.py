"""Tests that a crash at any stage of an in-place shard rewrite causes no data loss."""

import shutil
from pathlib import Path

import pytest

from sectorsift.sources import rewrites, shards
from sectorsift.sources.ledger import Ledger
from sectorsift.sources.partitioned import PartitionedTable
from tests.support import assert_rows_equal, get_parquet_mtimes

SCHEMA = "row_no long, entity_id long, batch_id long"
ROWS = [(1, 10, 0), (2, 11, 0), (3, 11, 1), (4, 11, 1), (5, 12, 2)]
ROWS_WITHOUT_ENTITY_11 = [(1, 10, 0), (5, 12, 2)]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    shards.write_shards(spark.createDataFrame(ROWS, SCHEMA), str(tmp_path))
    return str(tmp_path)


def _delete(spark, folder: str, *entity_ids: int) -> int:
    ids_df = spark.range(20).toDF("entity_id")
    return shards.delete_entities(
        spark, folder, ids_df.filter(ids_df.entity_id.isin(*entity_ids))
    )


def _simulate_crash(*_, **__):
    raise RuntimeError("power cut")


def _crash_after_shard_deletion(
    spark, folder: str, monkeypatch, *entity_ids: int
) -> None:
    """Fail a deletion after the old shards are removed but before the new ones are in place."""

    def delete_partitions_and_crash(table, rows, also):
        for (batch_id,) in also:
            shutil.rmtree(Path(folder, f"batch_id={batch_id}"))
        _simulate_crash()

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(PartitionedTable, "replace", delete_partitions_and_crash)
        _delete(spark, folder, *entity_ids)


def test_successful_deletion_cleans_up_staged_files(spark, folder):
    assert _delete(spark, folder, 11) == 3
    assert not get_parquet_mtimes(f"{folder}/_rewrites") and not shards.superseded(
        spark, folder
    )
    assert_rows_equal(spark.read.parquet(folder), ROWS_WITHOUT_ENTITY_11)


def test_crash_before_ledger_entry_leaves_data_unchanged(spark, folder, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Ledger, "add", _simulate_crash)
        _delete(spark, folder, 11)
    assert_rows_equal(shards.read_shards(spark, folder), ROWS)
    assert _delete(spark, folder, 11) == 3


def test_crash_during_partition_replacement_loses_no_rows(spark, folder, monkeypatch):
    original_mtimes = get_parquet_mtimes(f"{folder}/batch_id=2")
    _crash_after_shard_deletion(spark, folder, monkeypatch, 11)
    for schema in (None, SCHEMA, "row_no long, entity_id long"):
        assert_rows_equal(
            shards.read_shards(spark, folder, schema), ROWS_WITHOUT_ENTITY_11
        )
    assert shards.list_batch_ids(spark, folder) == [0, 1, 2]
    assert not shards.superseded(spark, folder)

    assert _delete(spark, folder, 11) == 0
    assert_rows_equal(spark.read.parquet(folder), ROWS_WITHOUT_ENTITY_11)
    assert get_parquet_mtimes(f"{folder}/batch_id=2") == original_mtimes
    assert len(shards.superseded(spark, folder)) == 1


def test_pending_rewrite_does_not_overwrite_later_write(spark, folder, monkeypatch):
    _crash_after_shard_deletion(spark, folder, monkeypatch, 11, 12)
    assert_rows_equal(shards.read_shards(spark, folder), [(1, 10, 0)])
    shards.write_shards(spark.createDataFrame([(6, 13, 1)], SCHEMA), folder)
    assert_rows_equal(shards.read_shards(spark, folder), [(1, 10, 0), (6, 13, 1)])
    assert rewrites.get_pending_rewrite(spark, folder) is None


def test_apply_pending_rewrite_does_not_reapply_changes(spark, folder, monkeypatch):
    def renumber(df):
        return df.withColumn("row_no", df.row_no + 100)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(rewrites, "close", _simulate_crash)
        shards.rewrite_shards(spark, folder, [2], renumber)
    with pytest.raises(FileExistsError), rewrites.saved(spark.range(0), folder, [0]):
        pytest.fail("a second rewrite began")
    shards.apply_pending_rewrite(spark, folder)
    assert_rows_equal(spark.read.parquet(folder), [*ROWS[:-1], (105, 12, 2)])
