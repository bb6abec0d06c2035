"""Tests for each stage of the corpus pipeline. All texts are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sectorsift.llm import bpe
from sectorsift.llm.vocabulary import load_standard_vocabulary
from sectorsift.sources.tables import table_path
from tests.llm.support import corpus, edge_case_docs, random_text, sha256, table
from tests.support import assert_rows_equal

STAGES = dict(corpus_pipeline.STAGES)
QUESTION = random_text(-3, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_dir) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    benchmark_df = table(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(table_path(path, "benchmark"))
    return path


def test_pipeline_applies_every_stage(spark, folder):
    original = random_text(1, 200)
    excerpt = " ".join(random_text(1, 200).split()[50:110])
    texts = {
        1: f"Home | About\n{original}.",
        2: f"{original} too.",
        3: "Too short.",
        4: f"{random_text(4, 50)} {excerpt} {random_text(5, 50)}.",
        5: f"{random_text(6, 50)} {QUESTION}.",
        6: f"{original[original.index(excerpt) :]}.",
        7: None,
    }
    corpus(spark, texts.items()).write.parquet(table_path(folder, "documents"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, folder), load_standard_vocabulary(spark)
    )
    assert [
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["tokens"]
    expected = [
        (1, f"{original}.".encode()),
        (4, f"{random_text(4, 50)} {random_text(5, 50)}.".encode()),
    ]
    assert_rows_equal(
        decoded_df.filter("n_tokens = size(token_ids)").select("doc_id", "decoded"),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [9004]),
        ("near_dedup", [9001, 9002, 9003, 9004, 9005, *[None] * 3]),
        (
            "substring_dedup",
            [9001, 9002, 9003, 9004, 9005, 9005, 9006, 9007, 9007, *[None] * 3],
        ),
        (
            "decontamination",
            [9001, 9002, 9003, 9004, 9005, 9005, 9006, 9007, *[None] * 3],
        ),
    ],
)
def test_stage_preserves_columns_of_edge_case_rows(spark, folder, name, kept):
    docs_df = corpus(spark, [*edge_case_docs(), (None, None)])
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    result_df = STAGES[name](spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    actual_df = result_df.select(
        "doc_id", "kept", "n_words", F.expr("n_chars <=> length(text)")
    )
    assert_rows_equal(actual_df, [(doc_id, "extra", "extra", True) for doc_id in kept])


def test_encodes_all_edge_case_rows(spark, folder):
    encoded_df = STAGES["bpe_encoding"](spark, corpus(spark, edge_case_docs()), folder)
    expected = [
        (doc_id, bool(text), sha256(text or "")) for doc_id, text in edge_case_docs()
    ]
    assert_rows_equal(
        encoded_df.selectExpr("doc_id", "n_tokens > 0", "decoded_sha256"), expected
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, folder, name):
    assert STAGES[name](spark, corpus(spark, []), folder).collect() == []
