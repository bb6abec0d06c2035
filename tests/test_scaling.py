"""Tests for cluster scalability: balanced tasks, few shuffles and pruned scans."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.operators import duplicates
from sectorsift.operators.bloom import apply_bloom_filter
from sectorsift.operators.labels import attach_codes
from sectorsift.operators.lookups import (
    BROADCAST_SETTING,
    skew_join,
    lookup_join,
    salted_join,
)
from sectorsift.operators.ranking import number_rows
from sectorsift.operators.tfidf import fit_vocabulary, term_weights
from sectorsift.plans.cleaning import PLAIN_WORDS, clean
from sectorsift.queries import evaluation, harvesting, labels
from sectorsift.session import settings
from sectorsift.sources.buckets import write_bucketed_table
from sectorsift.sources.resources import Resources
from sectorsift.sources.shards import read_shards, write_shards
from sectorsift.sources.tables import load
from sectorsift.workspace import materialise, new_temp_path, temporary_folder
from tests.support import executed_plan, sum_plan_metric

N_ROWS = 60_000


@pytest.fixture
def skewed(spark, without_broadcasts):
    """Yield a DataFrame with a third of its rows on one key, with partition coalescing disabled."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_no = F.col("id") * F.col("id")
        yield spark.range(N_ROWS).select(row_no.alias("row_no"), key.alias("key"))


def _largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    assert len(partition_ids) == N_ROWS
    return partition_ids.value_counts(normalize=True).max()


def test_salted_and_skew_joins_spread_hot_key_across_tasks(skewed):
    key_counts = skewed.groupBy("key").count()
    assert _largest_task_share(skewed.join(key_counts, "key")) > 1 / 3
    assert _largest_task_share(salted_join(skewed, key_counts, ["key"])) < 0.2
    assert (
        _largest_task_share(skew_join(skewed, key_counts, ["key"]).where("count > 0"))
        < 0.2
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "query", [harvesting.homepage_lookup, harvesting.merge_by_entity]
)
def test_pages_are_shuffled_only_for_aggregation(spark, awkward_dir, query):
    assert _count_shuffles(query(spark, awkward_dir)) == 2


def test_consecutive_salted_joins_shuffle_left_side_once(skewed, capsys):
    key_counts = skewed.groupBy("key").count()
    joined_df = salted_join(
        skewed.withColumn("page", F.hex("row_no")), key_counts, ["key"], "left_semi"
    )
    salted_join(joined_df, key_counts, ["key"]).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*page#", plan)) == 1


def test_bucketed_corpus_is_joined_without_shuffle(spark, skewed, tmp_path, capsys):
    corpus = skewed.selectExpr("row_no", "key AS entity_id", "hex(key) AS text")
    folder = f"{tmp_path}/it's here"
    excluded_ids = spark.sql("SELECT -1L AS entity_id")
    register = spark.range(100).selectExpr(
        "id AS entity_id", "'47110' code", "now() recorded_at"
    )
    write_bucketed_table(corpus, folder)
    labelled_df = attach_codes(
        duplicates.drop_entities(read_shards(spark, folder), excluded_ids), register
    )
    labelled_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and not re.search(
        r"\) Exchange\nInput .*text#", plan
    )
    assert _largest_task_share(labelled_df) < 0.2 and not spark.catalog.listTables()


@pytest.mark.parametrize(
    ("limit", "most_rows"), [(2**20, 2200), (2**12, 4000), (0, N_ROWS)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size_limit(spark, limit, most_rows):
    df = spark.range(2 * N_ROWS)
    keys_df = spark.range(0, N_ROWS, 30)
    with settings(spark, {BROADCAST_SETTING: str(limit)}):
        matched_ids = {
            row.id for row in apply_bloom_filter(df, keys_df, "id").collect()
        }
        assert apply_bloom_filter(df, keys_df.limit(0), "id").isEmpty()
    assert matched_ids >= set(range(0, N_ROWS, 30)) and len(matched_ids) <= most_rows


@pytest.mark.parametrize("n_companies", [2, 30])
def test_selective_entity_filter_skips_most_shards(spark, tmp_path, n_companies):
    columns = "id AS row_no", "xxhash64(id) AS entity_id", "id div 2000 AS batch_id"
    corpus = spark.range(40_000, numPartitions=4).selectExpr(*columns)
    folder = str(tmp_path)
    write_shards(corpus, folder)
    matched_df = duplicates.filter_by_entities(
        read_shards(spark, folder), corpus.limit(n_companies)
    )
    assert (
        sum_plan_metric(matched_df, "Scan", "numOutputRows") == 2000
        and matched_df.count() == n_companies
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 2**20


def test_number_rows_is_exact_and_balanced_for_hot_key(skewed):
    numbered_df = number_rows(skewed, "row_no", ["key"])
    assert _largest_task_share(numbered_df) < 0.2
    hot_key_rows = numbered_df.where("key = 0").orderBy("row_no").toPandas()
    assert hot_key_rows["member_no"].tolist() == list(range(1, N_ROWS // 3 + 1))


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("100000", True), ("10000", False)]
)
def test_lookup_is_broadcast_only_within_the_limit(spark, skewed, limit, is_broadcast):
    lookup_df = spark.range(20).select(
        F.col("id").alias("key"), F.lit("x" * 1000).alias("page")
    )
    with settings(spark, {BROADCAST_SETTING: limit}):
        joined_df = lookup_join(skewed, lookup_df, ["key"], "inner").drop("page")
    assert ("BroadcastExchange" in executed_plan(joined_df)) == is_broadcast


def _count_shuffles(df: DataFrame) -> int:
    return executed_plan(df).count("ShuffleQueryStage")


def test_cleaning_runs_in_a_single_jvm_pass(spark, awkward_dir):
    cleaned_df = clean(
        load(spark, awkward_dir, "corpus"), PLAIN_WORDS, Resources(spark, awkward_dir)
    )
    plan = executed_plan(cleaned_df)
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("lower(") == 1
    assert "PushedFilters: [IsNotNull(code)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        harvesting.assign_batches,
        labels.attach_labels,
        labels.class_distribution,
        labels.hierarchy_targets,
        evaluation.confusion_matrix,
        evaluation.kendall_tau,
    ],
)
def test_queries_prune_wide_columns_and_avoid_cross_joins(spark, awkward_dir, query):
    plan = executed_plan(query(spark, awkward_dir))
    assert not re.search(r"ReadSchema: \S*\b(text|html|url|scores):", plan)
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


def test_intermediate_results_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_temp_path(spark, "trial").startswith(checkpoint_dir)
    checkpoint_file = (
        materialise(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
    )
    assert checkpoint_dir in checkpoint_file.get()


def test_temporary_folder_cleanup_preserves_siblings(spark):
    sibling_path = new_temp_path(spark, "trial")
    spark.range(1).write.parquet(sibling_path)
    with temporary_folder(spark, "trial") as folder:
        spark.range(1).write.parquet(f"{folder}/table")
    assert Path(sibling_path).exists() and not Path(folder).exists()
