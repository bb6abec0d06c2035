"""Tests for reconciling a bucket with its harvest folder. All pages and corruption are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sectorsift.cli import main
from sectorsift.plans.harvest import read_harvest
from sectorsift.plans.mirroring import reconcile_bucket, mend_bucket
from sectorsift.plans.publishing import (
    publish_batches,
    shard_folder,
)
from sectorsift.sources.shards import write_shards
from tests.support import as_tuples, assert_rows_equal, get_parquet_mtimes


def _make_pages(spark, n_batches: int):
    return spark.range(3 * n_batches, numPartitions=1).selectExpr(
        "id AS line_no",
        "id % 2 AS entity_id",
        "id div 3 AS batch_id",
        "if(id % 3 > 0, 'page ' || id, NULL) AS html",
        "1 AS written_by",
    )


def _get_shard_mtimes(folder: str, batch_id: int) -> dict[str, int]:
    return get_parquet_mtimes(f"{shard_folder(folder)}/batch_id={batch_id}")


def test_reuploads_only_missing_or_corrupt_shards(spark, tmp_path):
    pages = _make_pages(spark, 6)
    folder = f"{tmp_path}/own"
    bucket = f"{tmp_path}/bucket"
    publish_batches(pages, folder, bucket)
    Path(*_get_shard_mtimes(bucket, 1)).unlink()
    for shard_path in (*_get_shard_mtimes(bucket, 2), *_get_shard_mtimes(folder, 5)):
        Path(shard_path).write_bytes(Path(shard_path).read_bytes()[:-20])
    modified_df = pages.filter("batch_id = 3").withColumn("html", F.upper("html"))
    write_shards(
        modified_df.union(pages.union(pages).filter("batch_id = 4")),
        shard_folder(bucket),
    )
    mtimes_before = (
        _get_shard_mtimes(bucket, 0)
        | _get_shard_mtimes(bucket, 5)
        | get_parquet_mtimes(shard_folder(folder))
    )

    expected = [
        (0, 3, 3, "intact", False, None),
        (1, 3, 0, "missing", True, None),
        (2, 3, 0, "missing", True, None),
        (3, 3, 3, "different", True, None),
        (4, 3, 6, "different", True, None),
        (5, 3, 3, "source_changed", False, None),
    ]
    assert_rows_equal(mend_bucket(spark, folder, bucket), expected)
    assert_rows_equal(read_harvest(spark, bucket), as_tuples(pages))
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    with pytest.raises(OSError, match="Batch 5 .* source_changed"):
        main(["mend-bucket", "--source", folder, "--bucket", bucket])


def test_empty_harvest_needs_no_repair_and_missing_harvest_raises(spark, tmp_path):
    assert mend_bucket(spark, str(tmp_path), f"{tmp_path}/bucket").isEmpty()
    with pytest.raises(FileNotFoundError, match="nowhere"):
        reconcile_bucket(spark, f"{tmp_path}/nowhere", f"{tmp_path}/bucket")
