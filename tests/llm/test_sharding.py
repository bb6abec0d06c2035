"""Tests for sharding, checked against the published jump consistent hash algorithm."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from sectorsift.llm import queries
from sectorsift.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    shard_for_key,
    write_shards,
)
from tests.llm.support import corpus, edge_case_docs, load_sample_docs, table
from tests.support import assert_rows_equal, executed_plan


def jump_consistent_hash(key: int, n_shards: int) -> int:
    next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [1, 16, 1000, 2**31 - 1])
def test_jump_hash(spark, n_shards):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard = jump_hash(F.col("key"), n_shards)
    result_df = table(spark, zip([*keys, None]), "key long").select("key", shard)
    assert_rows_equal(
        result_df,
        [(None, None), *((key, jump_consistent_hash(key, n_shards)) for key in keys)],
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="positive"):
        shard_for_key("doc_id", 0)


def test_adding_shards_reassigns_rows_only_to_new_shards(spark):
    reassigned_rows = find_reassigned_rows(
        spark.range(20_000).toDF("doc_id"), 16, 20
    ).collect()
    shard_counts = Counter(row.new_shard for row in reassigned_rows)
    assert sorted(shard_counts) == [16, 17, 18, 19] and all(
        900 < n < 1100 for n in shard_counts.values()
    )


@pytest.mark.parametrize("key", ["doc_id", "text"])
def test_edge_case_rows_get_contiguous_slots(spark, key):
    docs_df = corpus(
        spark, edge_case_docs() + [(doc_id, "the same") for doc_id in range(200)]
    )
    rows = assign_shards(docs_df, 3, key).collect()
    assert_contiguous_slots(rows)
    assert len(rows) == 211
    assert {(row.draw, row.group_size, row["a.b"]) for row in rows} == {("extra",) * 3}
    assert len({(row[key], row.shard) for row in rows}) == len(
        {row[key] for row in rows}
    )
    assert assign_shards(docs_df.limit(0), 3, key).collect() == []


def test_slots_for_duplicate_ids_are_independent_of_input_order(spark):
    docs = [(7, f"text {n}") for n in range(20)]
    forward_rows, reversed_rows = (
        assign_shards(corpus(spark, rows), 3).collect() for rows in (docs, docs[::-1])
    )
    assert sorted(forward_rows) == sorted(reversed_rows)


def test_writes_each_row_to_its_assigned_shard(spark, tmp_path):
    write_shards(spark.range(100).toDF("doc_id"), str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        written_df.filter(F.col("shard") == shard_for_key("doc_id", 4)).count() == 100
    )


def test_query_shards_by_key_without_python_udfs(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    expected = []
    for doc_id, text in load_sample_docs(sample_dir):
        text_bytes = (text or "").encode()
        key = xxhash.xxh64_intdigest(str(doc_id).encode(), seed=42)
        shards = jump_consistent_hash(key, 16), jump_consistent_hash(key, 17)
        expected.append(
            (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes), "key", *shards)
        )
    assert_rows_equal(result_df.drop("slot"), expected)
    assert_contiguous_slots(result_df.collect())
    assert not any(
        name in executed_plan(result_df)
        for name in ("Python", "Arrow", "SinglePartition")
    )
