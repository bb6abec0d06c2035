"""End-to-end CLI tests, from a URL list to predicted codes."""

import pytest
from pyspark.errors import AnalysisException

from sectorsift.cli import main
from sectorsift.queries.harvesting import export_url_list
from sectorsift.sources.shards import read_shards
from tests.support import read_rows


def test_query_writes_result_without_overwriting_existing_output(
    spark, awkward_dir, tmp_path
):
    command = (
        f"query labels.median_class_size --data {awkward_dir} --output {tmp_path}/sizes"
    )
    main(command.split())
    with pytest.raises(AnalysisException, match="already exists"):
        main(command.split())
    assert spark.read.parquet(f"{tmp_path}/sizes").count() == 2


def test_each_job_consumes_upstream_output(spark, awkward_dir, tmp_path, capsys):
    def run_cli(command: str) -> None:
        main([*command.split(), "--data", awkward_dir])

    url_list = export_url_list(spark, awkward_dir)
    models_dir = f"{tmp_path}/results/models"
    run_cli(
        f"harvest --url-list {url_list} --output {tmp_path}/harvest --batch-size 40"
    )
    run_cli(
        f"clean --corpus {tmp_path}/harvest/shards --output {tmp_path}/corpus "
        "--attach-codes --extract-html --drop-unlabelled --drop-short --no-ngrams"
    )
    corpus = read_shards(spark, f"{tmp_path}/corpus").collect()
    assert corpus and all(
        row.code is not None and "<" not in row.text for row in corpus
    )

    run_cli(
        f"experiment --corpus {tmp_path}/corpus --results {tmp_path}/results --seed 1"
    )
    assert "segment_accuracy" in capsys.readouterr().out

    classify_command = f"classify-sites --url-list {url_list} --output {tmp_path}/codes --models {models_dir}"
    with pytest.raises(FileNotFoundError, match="no model"):
        run_cli(f"{classify_command} --run-id unknown")
    run_cli(
        f"{classify_command} --run-id corpus-cap6660-seed1-tfidf50000-weighted-iter1000"
    )
    predictions = spark.read.parquet(f"{tmp_path}/codes").collect()
    expected_ids = {row["entity_id"] for row in read_rows(awkward_dir, "company_urls")}
    assert sorted(row.entity_id for row in predictions) == sorted(expected_ids)
    assert any(row.predicted for row in predictions)


def test_relabels_and_trains_on_stored_corpus(spark, awkward_dir, tmp_path, capsys):
    def run_cli(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out

    source_dir = f"{tmp_path}/old"
    relabelled_dir = f"{tmp_path}/new"
    run_cli(
        f"store-by-company --corpus {awkward_dir}/corpus.parquet --output {source_dir} --buckets 3"
    )
    run_cli(
        f"relabel --data {awkward_dir} --source {source_dir} --output {relabelled_dir}"
    )
    assert read_shards(spark, relabelled_dir).count() == len(
        read_rows(awkward_dir, "corpus")
    )
    assert "objective" in run_cli(
        f"train --corpus {relabelled_dir} --models {tmp_path}/models --run-id new"
    )
    assert run_cli(f"superseded --source {relabelled_dir}") == ""
