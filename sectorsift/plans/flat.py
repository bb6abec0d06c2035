"""Flat classifier jobs: training, evaluation, batch scoring and transformer dataset export."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.concurrency import run_concurrently
from sectorsift.functions import codes
from sectorsift.models.checkpoints import (
    CheckpointFolder,
    select_best_checkpoint,
    training_losses,
)
from sectorsift.models.flat import PARTS, FlatClassifier, Network
from sectorsift.operators import labels, metrics, sampling, subwords
from sectorsift.operators.embeddings import Embedder
from sectorsift.sources import filesystem
from sectorsift.sources.ledger import begin_attempt, has_attempts
from sectorsift.sources.resources import Resources
from sectorsift.sources.shards import read_shards
from sectorsift.sources.tables import store, store_once
from sectorsift.workspace import materialise

SEED = 36

_INPUT_SCHEMA = "row_no long, code string, text string"
_LOG_SCHEMA = "step int, loss double"
_STEPS_PER_LOG_ENTRY = 10

# Each embedding takes 2.4 KB regardless of text length, so file size is a poor proxy for task size.
_ROWS_PER_TASK = 50_000

_TRAINING_LOGS = ("training", "losses")
_EXPERIMENT_LOGS = (*_TRAINING_LOGS, "predictions", "metrics")
# The log subfolder that records which training run produced the model and the logs.
_ORIGIN = "_origin"


@dataclass(frozen=True)
class FlatExperiment:
    """Settings for a flat classifier experiment.

    Attributes:
        corpus: The folder of Parquet shards to train on.
        model_folder: An existing folder for the model, which must not already contain one.
        log_folder: An existing folder for the training log, predictions and metrics.
        seed: The random seed for sampling and splitting.
        median_multiplier: Cap the rows per code at this multiple of the median class size.
        checkpoint_folder: An existing folder for the checkpoints; defaults to the model folder.
    """

    corpus: str
    model_folder: str
    log_folder: str
    seed: int = SEED
    median_multiplier: int | None = None
    checkpoint_folder: str | None = None

    def checkpoints(self, spark: SparkSession) -> CheckpointFolder:
        """Return this experiment's checkpoint folder."""
        return CheckpointFolder(spark, self.checkpoint_folder or self.model_folder)


def train_flat(
    settings: FlatExperiment, resources: Resources, network_config: Network = Network()
) -> DataFrame:
    """Fit the classifier on 70% of the labelled rows, then save its best epoch and training logs.

    A checkpoint is saved after every epoch. An interrupted run resumes from the last complete
    checkpoint, or writes its remaining outputs. The saved model is the checkpoint that performs
    best on the validation set. To train a completed run for more epochs, reuse its checkpoint
    folder with new model and log folders.

    The log folder receives ``training``, with row and label counts, and ``losses`` for step 0,
    every tenth step and the final step. No model is saved if the training set is empty.

    Returns:
        The labelled rows, with their ``split`` and ``embedding``.
    """
    return _train(settings, resources, network_config, _TRAINING_LOGS)


def _train(
    settings: FlatExperiment,
    resources: Resources,
    network_config: Network,
    required_logs: Sequence[str],
) -> DataFrame:
    """Train as in ``train_flat``, treating the job as complete once all ``required_logs`` exist."""
    spark = resources.spark
    log_folder = settings.log_folder
    filesystem.require_exists(spark, settings.model_folder, "model folder")
    filesystem.require_exists(spark, log_folder, "log folder")
    checkpoint_folder = settings.checkpoints(spark)
    _require_unfinished(spark, settings, required_logs)

    labelled_df = _load_labelled_rows(spark, settings)
    split_sizes = sampling.train_validation_test_sizes(n_rows := labelled_df.count())
    split_df = _repartition_evenly(
        sampling.split_rows(labelled_df, split_sizes, settings.seed), n_rows
    )
    hashed_df = split_df.withColumn("text_hash", F.xxhash64("text"))
    embedded_df = materialise(resources.embedder.embed(hashed_df))
    labels_df, checkpoints = labels.build_label_dictionary(labelled_df), []
    if split_sizes["train"]:
        checkpoints = checkpoint_folder.train(
            embedded_df, labels_df, network_config, settings.seed
        )

    provenance = {
        "checkpoints": [checkpoint.name for checkpoint in checkpoints],
        "model folder": filesystem.qualify_path(spark, settings.model_folder),
        "split sizes": dict(split_sizes),
    }
    begin_attempt(spark, f"{log_folder}/{_ORIGIN}", provenance)
    if checkpoints:
        checkpoint_folder.export(
            select_best_checkpoint(checkpoints), settings.model_folder
        )

    losses = training_losses(checkpoints)
    steps = [
        n
        for n in range(len(losses))
        if n % _STEPS_PER_LOG_ENTRY == 0 or n == len(losses) - 1
    ]
    loss_table = pa.table({"step": steps, "loss": [losses[step] for step in steps]})
    n_train = F.lit(split_sizes["train"]).cast("long").alias("n_train")
    logs = {
        "losses": spark.createDataFrame(loss_table, _LOG_SCHEMA).coalesce(1),
        "training": labels_df.agg(n_train, F.count("*").cast("int").alias("n_labels")),
    }
    write_tasks = [
        partial(store_once, log_df, f"{log_folder}/{name}")
        for name, log_df in logs.items()
    ]
    run_concurrently(spark, write_tasks)
    return embedded_df


def _repartition_evenly(df: DataFrame, n_rows: int) -> DataFrame:
    """Create the same number of bounded-size partitions per core, regardless of file layout."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(math.ceil(n_rows / (n_cores * _ROWS_PER_TASK)), 1)
    return df.repartition(n_cores * tasks_per_core, "row_no")


def _require_unfinished(
    spark: SparkSession, settings: FlatExperiment, logs: Sequence[str]
) -> None:
    """Raise if model or log output already exists, unless it comes from an interrupted job."""
    paths = [f"{settings.log_folder}/{name}" for name in logs]
    is_finished = all(filesystem.exists(spark, path) for path in paths)
    if is_finished or not has_attempts(spark, f"{settings.log_folder}/{_ORIGIN}"):
        for part in PARTS:
            filesystem.require_not_exists(
                spark, f"{settings.model_folder}/{part}", "flat model"
            )
        for path in paths:
            filesystem.require_not_exists(spark, path, "training log")


def read_training_log(spark: SparkSession, log_folder: str) -> DataFrame:
    """Read the ``train_flat`` logs as a single row, with the steps and losses as arrays."""
    losses_df = spark.read.schema(_LOG_SCHEMA).parquet(f"{log_folder}/losses")
    history = losses_df.agg(
        F.sort_array(F.collect_list(F.struct("step", "loss")))
    ).scalar()
    log_df = spark.read.parquet(f"{log_folder}/training").withColumn("history", history)
    return log_df.select(
        "n_train",
        "n_labels",
        F.coalesce(F.array_max("history.step"), F.lit(0)).alias("n_steps"),
        F.col("history.step").alias("logged_steps"),
        F.col("history.loss").alias("losses"),
    )


def run_flat_experiment(
    settings: FlatExperiment, resources: Resources, network_config: Network = Network()
) -> DataFrame:
    """Run ``train_flat`` and evaluate the saved model on the validation and test sets separately.

    Also writes ``predictions``, and ``metrics`` by split and depth, to the log folder.

    Returns:
        Each row's repaired ``code``, its ``split`` and, if it was held out, the ``predicted`` code.
    """
    embedded_df = _train(settings, resources, network_config, _EXPERIMENT_LOGS)
    scored_df = _predict_held_out(embedded_df, settings.model_folder)
    predictions_df = store_once(scored_df, f"{settings.log_folder}/predictions")
    counts_df = metrics.count_answers(predictions_df, ["split"])
    store_once(
        metrics.depth_metrics(counts_df, ["split"]), f"{settings.log_folder}/metrics"
    )
    return predictions_df


def compare_epochs(
    settings: FlatExperiment, resources: Resources, network_config: Network = Network()
) -> DataFrame:
    """Run ``train_flat`` and report per-row validation losses to explain the choice of best epoch.

    Returns:
        The rows of ``run_flat_experiment`` with the ``best_epoch`` and, for validation rows, the
        ``losses`` for each reloaded checkpoint. Both are null if the training set is empty.
    """
    embedded_df = train_flat(settings, resources, network_config)
    checkpoint_folder = settings.checkpoints(resources.spark)
    checkpoints = checkpoint_folder.complete()[: network_config.epochs]
    evaluated_df = embedded_df.limit(0)
    best_epoch = None
    if checkpoints:
        classifiers = run_concurrently(
            resources.spark, [partial(checkpoint_folder.load, c) for c in checkpoints]
        )
        validation_df = embedded_df.filter(F.col("split") == "validation")
        evaluated_df = labels.encode_labels(validation_df, classifiers[0].dictionary)
        for checkpoint, classifier in zip(checkpoints, classifiers):
            evaluated_df = classifier.with_loss(
                evaluated_df, f"loss_{checkpoint.epoch}"
            )
        best_epoch = select_best_checkpoint(checkpoints).epoch

    epoch_losses = F.array(*(f"loss_{c.epoch}" for c in checkpoints)).cast(
        "array<double>"
    )
    losses_df = evaluated_df.select("row_no", epoch_losses.alias("losses"))
    predictions_df = _predict_held_out(embedded_df, settings.model_folder).join(
        losses_df, "row_no", "left"
    )
    best_epoch_col = F.lit(best_epoch).cast("int").alias("best_epoch")
    return predictions_df.select(
        "row_no", "code", "split", "losses", best_epoch_col, "predicted"
    )


def _predict_held_out(embedded_df: DataFrame, model_folder: str) -> DataFrame:
    spark = embedded_df.sparkSession
    predictions_df = embedded_df.withColumn("predicted", F.lit(None).cast("string"))
    if FlatClassifier.is_saved(spark, model_folder):
        is_held_out = F.col("split").isin("validation", "test")
        scored_df = FlatClassifier.load(spark, model_folder).predict(
            embedded_df.filter(is_held_out)
        )
        predictions_df = scored_df.unionByName(
            predictions_df.filter(~is_held_out), allowMissingColumns=True
        )
    code = codes.repair_digits(F.col("code")).alias("code")
    return predictions_df.select("row_no", code, "split", "predicted")


def _load_labelled_rows(spark: SparkSession, settings: FlatExperiment) -> DataFrame:
    corpus_df = read_shards(spark, settings.corpus, _INPUT_SCHEMA)
    df = labels.labelled(corpus_df).select("row_no", "code", "text")
    if not settings.median_multiplier:
        return df
    max_class_size = labels.median_cap(df, "code", settings.median_multiplier)
    return (
        sampling.cap_groups(df, "code", max_class_size, settings.seed)
        .filter("kept")
        .select(df.columns)
    )


def train_and_score(
    corpus: DataFrame,
    embedder: Embedder,
    model_folder: str,
    network_config: Network = Network(),
) -> DataFrame:
    """Train a classifier on all labelled rows, save it and score every row with the saved model.

    ``text`` is replaced by ``label_id`` and ``predicted``, which are null if no row has a label.
    """
    embedded_df = materialise(
        embedder.embed(_repartition_evenly(corpus, corpus.count()))
    )
    labels_df = labels.build_label_dictionary(corpus)
    if labels_df.isEmpty():
        null_cols = {
            "label_id": F.lit(None).cast("int"),
            "predicted": F.lit(None).cast("string"),
        }
        return embedded_df.drop("embedding").withColumns(null_cols)
    FlatClassifier.fit(
        labels.labelled(embedded_df), labels_df, network_config, SEED
    ).save(model_folder)
    return FlatClassifier.load(corpus.sparkSession, model_folder).predict(embedded_df)


def export_subwords(
    corpus: DataFrame,
    folder: str,
    tokenizer_file: str,
    pad_id: int,
    *,
    split: bool = False,
) -> DataFrame:
    """Write the labelled rows as a transformer training set and return the stored examples.

    Writes ``examples`` (input ids, attention masks and label ids) and ``labels`` to ``folder``.
    If ``split`` is set, rows are split as in a flat experiment and each split is padded separately.
    """
    df = labels.labelled(corpus).select("row_no", "code", "text")
    labels_df = store(labels.build_label_dictionary(df), f"{folder}/labels")
    if split:
        df = sampling.split_rows(
            df, sampling.train_validation_test_sizes(df.count()), SEED
        )
    encoded_df = subwords.encode_texts(df, tokenizer_file)
    padded_df = subwords.pad_sequences(encoded_df, pad_id, "split" if split else None)
    return store(
        labels.encode_labels(padded_df, labels_df).drop("code"), f"{folder}/examples"
    )
