"""Tests for flat classifier checkpoints: crash recovery and best-epoch selection."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from sectorsift.models.checkpoints import (
    Checkpoint,
    CheckpointFolder,
    select_best_checkpoint,
    training_losses,
)
from sectorsift.models.flat import FlatClassifier, Network
from sectorsift.operators.labels import build_label_dictionary
from sectorsift.plans.flat import (
    FlatExperiment,
    compare_epochs,
    read_training_log,
    run_flat_experiment,
)
from sectorsift.sources import filesystem
from sectorsift.sources.resources import Resources
from sectorsift.sources.tables import table_path
from tests.support import as_tuples, assert_rows_equal, get_parquet_mtimes, write_rows

NETWORK = Network(hidden_units=4, epochs=3, steps_per_epoch=2)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.sql("""
        SELECT id AS row_no, string(id % 3) AS code, id AS text_hash,
               array(id % 3 + sin(id), cos(id)) AS embedding,
               array('train', 'train', 'validation', 'test')[id % 4] AS split
        FROM range(0, 60, 1, 2)
    """)


def _make_subfolder(parent: Path, name: str) -> str:
    (parent / name).mkdir()
    return str(parent / name)


def test_resumed_training_matches_uninterrupted_run(spark, rows, tmp_path, monkeypatch):
    dictionary = build_label_dictionary(rows)
    original_save = FlatClassifier.save
    baseline, interrupted = (
        CheckpointFolder(spark, _make_subfolder(tmp_path, name))
        for name in ("whole", "broken")
    )
    expected = baseline.train(rows, dictionary, NETWORK, seed=1)

    def crash_in_second_save(classifier, folder):
        original_save(classifier, folder)
        if interrupted.complete():
            raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(FlatClassifier, "save", crash_in_second_save)
        interrupted.train(rows, dictionary, NETWORK, seed=1)
    (first_checkpoint,), mtimes_before = interrupted.complete(), get_parquet_mtimes(
        tmp_path
    )

    with pytest.raises(ValueError, match="other train rows"):
        interrupted.train(rows.filter("row_no > 0"), dictionary, NETWORK, seed=1)
    with pytest.raises(ValueError, match="other labels"):
        interrupted.train(rows, dictionary.filter("label_id > 0"), NETWORK, seed=1)
    train_val_df = rows.filter("split != 'test'").repartition(3)
    resumed = interrupted.train(train_val_df, dictionary, NETWORK, seed=1)

    assert (
        resumed[0] == first_checkpoint
        and mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    )
    assert training_losses(resumed) == pytest.approx(training_losses(expected))
    assert len(training_losses(resumed)) == 1 + NETWORK.epochs * NETWORK.steps_per_epoch
    assert resumed[-1].validation_loss == pytest.approx(expected[-1].validation_loss)


def test_selects_earliest_epoch_when_best_losses_tie():
    def get_best_epoch(losses: list) -> int:
        return select_best_checkpoint(
            [Checkpoint(n, "", [], loss) for n, loss in enumerate(losses, 1)]
        ).epoch

    assert (get_best_epoch([0.9, 0.5, 0.5, 0.7]), get_best_epoch([None, None])) == (
        2,
        2,
    )


def test_experiment_log_and_epoch_comparison_are_consistent(
    spark, awkward_dir, tmp_path
):
    corpus_path = table_path(awkward_dir, "corpus")
    resources = Resources(spark, awkward_dir)
    comparison, baseline = (
        FlatExperiment(corpus_path, *[_make_subfolder(tmp_path, name)] * 2)
        for name in ("one", "other")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint folder"):
        compare_epochs(
            replace(comparison, checkpoint_folder=f"{tmp_path}/no"), resources
        )
    network = replace(NETWORK, epochs=2)
    comparison_df = compare_epochs(comparison, resources, network).checkpoint()
    predictions = run_flat_experiment(baseline, resources, network)
    assert_rows_equal(comparison_df.select(predictions.columns), as_tuples(predictions))
    logs = [
        read_training_log(spark, settings.log_folder)
        for settings in (comparison, baseline)
    ]
    assert_rows_equal(logs[0], as_tuples(logs[1]))

    assert comparison_df.filter(
        "(split = 'validation') != (losses IS NOT NULL)"
    ).isEmpty()
    mean_losses = np.mean(
        [row.losses for row in comparison_df.dropna(subset="losses").collect()], axis=0
    )
    assert mean_losses == pytest.approx(
        [c.validation_loss for c in comparison.checkpoints(spark).complete()]
    )
    assert_rows_equal(
        comparison_df.select("best_epoch").distinct(), [(mean_losses.argmin() + 1,)]
    )


def test_experiment_resumes_after_output_write_failures(
    spark, awkward_dir, tmp_path, monkeypatch
):
    folders = (_make_subfolder(tmp_path, name) for name in ("model", "log"))
    settings = FlatExperiment(table_path(awkward_dir, "corpus"), *folders)
    resources = Resources(spark, awkward_dir)
    network = replace(NETWORK, epochs=1)
    original_move = filesystem.move
    crash_points = ["network", "predictions"]

    def crash_once_per_output(spark, source, destination):
        if crash_points and Path(destination).name == crash_points[0]:
            raise RuntimeError(f"power cut in {crash_points.pop(0)}")
        original_move(spark, source, destination)

    monkeypatch.setattr(filesystem, "move", crash_once_per_output)
    for output in list(crash_points):
        with pytest.raises(RuntimeError, match=output):
            run_flat_experiment(settings, resources, network)
        assert FlatClassifier.is_saved(spark, settings.model_folder) == (
            output != "network"
        )
    mtimes_before = get_parquet_mtimes(tmp_path)

    with pytest.raises(ValueError, match="other checkpoints"):
        mismatched_settings = replace(
            settings, checkpoint_folder=_make_subfolder(tmp_path, "another")
        )
        run_flat_experiment(mismatched_settings, resources, network)
    predictions = run_flat_experiment(settings, resources, network)
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert_rows_equal(
        predictions.dropna().select("split").distinct(), [("validation",), ("test",)]
    )
    assert not spark.read.parquet(f"{settings.log_folder}/metrics").isEmpty()
    with pytest.raises(FileExistsError, match="flat model"):
        run_flat_experiment(settings, resources, network)


def test_empty_training_set_yields_null_predictions(spark, awkward_dir, tmp_path):
    write_rows(
        tmp_path, "corpus", [(1, 1, 0, "brood", "1110"), (2, 2, 0, "kaas", None)]
    )
    settings = FlatExperiment(
        table_path(str(tmp_path), "corpus"), *[_make_subfolder(tmp_path, "run")] * 2
    )
    comparison_df = compare_epochs(settings, Resources(spark, awkward_dir))
    assert_rows_equal(comparison_df.drop("split"), [(1, "01110", None, None, None)])
