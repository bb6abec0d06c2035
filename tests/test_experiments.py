"""Tests for hierarchical experiments, parameter sweeps and the flat classifier."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.ml.functions import array_to_vector

from sectorsift.models.flat import FlatClassifier, Network
from sectorsift.operators.labels import build_label_dictionary
from sectorsift.plans.flat import FlatExperiment, run_flat_experiment
from sectorsift.queries import modelling
from sectorsift.queries.cleaning_sql import VARIANT_FINGERPRINTS
from sectorsift.sources.resources import Resources
from sectorsift.sources.tables import load, table_path
from tests import brute_force
from tests.brute_force import is_usable_code, pad_code, pad_numeric_code
from tests.exact_fit import assert_near_optimal, embeddings
from tests.support import assert_rows_equal, read_rows, run_sql


def _corpus(data_dir: str) -> dict[int, dict]:
    return {row["row_no"]: row for row in read_rows(data_dir, "corpus")}


def _check_run(
    rows, data_dir: str, cap: float, weighted: bool = True, dense: bool = False
):
    """Check a run's sample and split, and compare predictions with exact fits on its training rows."""
    corpus = _corpus(data_dir)
    usable_codes = {
        n: pad_code(row["code"])
        for n, row in corpus.items()
        if is_usable_code(row["code"])
    }
    assert sorted((row.row_no, row.code) for row in rows) == sorted(
        usable_codes.items()
    )

    sample = [row for row in rows if row.split != "unused"]
    root_sizes = Counter(code[0] for code in usable_codes.values())
    assert Counter(row.code[0] for row in sample) == {
        r: min(n, cap) for r, n in root_sizes.items()
    }
    assert sum(row.split == "test" for row in sample) == math.ceil(len(sample) / 5)
    assert all((row.predicted is not None) == (row.split == "test") for row in rows)

    if dense:
        features = {
            n: dict(enumerate(mean)) for n, (_, mean) in embeddings(data_dir).items()
        }
    else:
        idfs = brute_force.compute_idfs([corpus[row.row_no]["text"] for row in sample])
        features = {
            n: brute_force.tfidf(row["text"], idfs) for n, row in corpus.items()
        }
    train_examples = [
        (features[row.row_no], row.code) for row in sample if row.split == "train"
    ]
    predictions = [
        (features[row.row_no], row.predicted) for row in sample if row.split == "test"
    ]
    assert_near_optimal(train_examples, predictions, weighted)


def test_hierarchical_experiment(spark, sample_dir):
    _check_run(
        modelling.hierarchical_experiment(spark, sample_dir).collect(), sample_dir, 6660
    )


def test_embedding_experiment(spark, sample_dir):
    rows = modelling.run_embedding_experiment(spark, sample_dir).collect()
    _check_run(rows, sample_dir, math.inf, dense=True)


@pytest.mark.slow_job
def test_experiment_sweep(spark, data_dir):
    root_sizes = defaultdict(Counter)
    for row in run_sql(data_dir, VARIANT_FINGERPRINTS).to_pylist():
        if is_usable_code(row["code"]):
            root_sizes[row["variant_id"]][pad_code(row["code"])[0]] += 1
    runs = defaultdict(list)
    for row in sorted(modelling.run_experiment_sweep(spark, data_dir).collect()):
        runs[row[:4]].append(row)

    assert len(runs) == 38
    for (variant_id, cap, weighted, _), rows in runs.items():
        sizes = [min(size, cap) for size in root_sizes[variant_id].values()]
        n_test = math.ceil(sum(sizes) / 5)
        assert [row[4:7] for row in rows] == [
            (d, sum(sizes) - n_test, n_test) for d in range(1, 6)
        ]
        accuracies = [row.accuracy for row in rows]
        assert accuracies == sorted(accuracies, reverse=True)
        if weighted and rows[0].n_train >= 500:
            assert accuracies[0] > max(sizes) / sum(sizes)


def _check_flat_predictions(rows, corpus: dict[int, dict]) -> None:
    """Check that predictions are known codes, agree on equal texts, and beat the majority baseline."""
    true_codes = {
        n: pad_numeric_code(row["code"])
        for n, row in corpus.items()
        if row["code"] is not None
    }
    predictions_by_text = defaultdict(set)
    for row in rows:
        predictions_by_text[corpus[row.row_no]["text"]].add(row.predicted)
    assert all(len(predictions) == 1 for predictions in predictions_by_text.values())
    assert {row.predicted for row in rows} <= set(true_codes.values())

    root_pairs = [
        (true_codes[row.row_no][:1], row.predicted[:1])
        for row in rows
        if row.row_no in true_codes
    ]
    majority_baseline = max(Counter(root for root, _ in root_pairs).values()) / len(
        root_pairs
    )
    assert (
        sum(root == predicted for root, predicted in root_pairs) / len(root_pairs)
        >= majority_baseline + 0.1
    )


def test_flat_experiment(spark, sample_dir):
    corpus = _corpus(sample_dir)
    rows = modelling.flat_experiment(spark, sample_dir).collect()
    true_codes = {
        n: pad_numeric_code(r["code"])
        for n, r in corpus.items()
        if r["code"] is not None
    }
    assert sorted((row.row_no, row.code) for row in rows) == sorted(true_codes.items())
    held_out = [row for row in rows if row.split in ("validation", "test")]
    assert len(held_out) == math.ceil(3 * len(rows) / 10)
    assert len(held_out) == sum(row.predicted is not None for row in rows)
    _check_flat_predictions(held_out, corpus)


def test_flat_training_log(spark, sample_dir):
    class_sizes = Counter(
        row["code"] for row in _corpus(sample_dir).values() if row["code"] is not None
    )
    entropy = (
        -sum(n * math.log(n / class_sizes.total()) for n in class_sizes.values())
        / class_sizes.total()
    )
    n_train = class_sizes.total() - math.ceil(3 * class_sizes.total() / 10)
    (log,) = modelling.flat_training_log(spark, sample_dir).collect()
    assert log[:4] == (
        n_train - (n_train % 8 == 1),
        len(class_sizes),
        27,
        [0, 10, 20, 27],
    )
    assert 0 <= log.losses[-1] < min(log.losses[0], entropy)


def test_logged_loss_equals_mean_row_loss(spark):
    df = (
        spark.range(9, numPartitions=2)
        .filter("id != 7")
        .selectExpr(
            "id AS row_no", "string(id % 3) AS code", "array(sqrt(id)) AS embedding"
        )
    )
    model = FlatClassifier.fit(df, build_label_dictionary(df), Network(2, 2, 2), seed=1)
    scaler, perceptron = model.scaler, model.network
    scaled = scaler.transform(
        df.withColumn("_vector", array_to_vector("embedding"))
    ).collect()
    losses = [
        -math.log(perceptron.predictProbability(r["_scaled"])[int(r.code)])
        for r in scaled
    ]
    assert model.losses[-1] == pytest.approx(sum(losses) / len(losses))


@pytest.mark.slow_job
def test_flat_predict(spark, data_dir):
    corpus = _corpus(data_dir)
    rows = modelling.flat_predict(spark, data_dir).collect()
    assert sorted(row.row_no for row in rows) == sorted(corpus)
    classes = sorted({row["code"] for row in corpus.values()} - {None})
    assert all(row.predicted == pad_numeric_code(classes[row.label_id]) for row in rows)
    _check_flat_predictions(rows, corpus)


def test_flat_classifier_with_a_single_class(spark):
    df = spark.sql(
        "SELECT id AS row_no, '1110' AS code, array(0D) AS embedding FROM range(2)"
    )
    model = FlatClassifier.fit(df, build_label_dictionary(df), Network(), seed=1)
    assert_rows_equal(
        model.predict(df).select("label_id", "predicted"), [(0, "01110")] * 2
    )


def test_capped_flat_experiment_reports_both_held_out_splits(
    spark, awkward_dir, tmp_path
):
    corpus_path = table_path(awkward_dir, "corpus")
    resources = Resources(spark, awkward_dir)
    settings = FlatExperiment(
        corpus_path, str(tmp_path), str(tmp_path), median_multiplier=3
    )
    for field in ("model_folder", "log_folder"):
        with pytest.raises(FileNotFoundError, match=field.replace("_", " ")):
            run_flat_experiment(
                replace(settings, **{field: f"{tmp_path}/no"}), resources
            )

    rows = run_flat_experiment(settings, resources, Network(4, 1, 2)).collect()
    assert sum(row.code == "47110" for row in rows) == 3
    metrics_df = spark.read.parquet(f"{tmp_path}/metrics").select("split", "depth")
    assert_rows_equal(
        metrics_df,
        [(s, depth) for s in ("validation", "test") for depth in range(1, 6)],
    )
