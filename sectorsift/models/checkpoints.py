"""Per-epoch checkpoints of the flat classifier, so that training can resume after a crash."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.concurrency import run_concurrently
from sectorsift.models.flat import PARTS, FlatClassifier, Network
from sectorsift.operators.labels import encode_labels
from sectorsift.sources import filesystem
from sectorsift.sources.ledger import Ledger, begin_attempt, rows_checksum
from sectorsift.workspace import materialise


@dataclass(frozen=True)
class Checkpoint:
    """Metadata for the classifier saved after an epoch.

    Attributes:
        epoch: The 1-based epoch number.
        name: The subfolder that holds the classifier and its label dictionary.
        training_losses: The mean training loss before the epoch and after each step.
        validation_loss: The mean validation loss, or None if there are no validation rows.
    """

    epoch: int
    name: str
    training_losses: list[float]
    validation_loss: float | None


def select_best_checkpoint(checkpoints: Sequence[Checkpoint]) -> Checkpoint:
    """Return the earliest checkpoint with the lowest validation loss, or the last if none has one."""
    evaluated = [ckpt for ckpt in checkpoints if ckpt.validation_loss is not None]
    return min(
        evaluated, key=lambda ckpt: ckpt.validation_loss, default=checkpoints[-1]
    )


def training_losses(checkpoints: Sequence[Checkpoint]) -> list[float]:
    """Return the initial training loss followed by the loss after each step of every epoch."""
    return [
        loss for ckpt in checkpoints for loss in ckpt.training_losses[ckpt.epoch > 1 :]
    ]


class CheckpointFolder:
    """The checkpoints of one training run. Each is valid only once committed to the ledger."""

    def __init__(self, spark: SparkSession, folder: str):
        filesystem.require_exists(spark, folder, "checkpoint folder")
        self._spark, self._folder = spark, folder
        self._ledger = Ledger(spark, f"{folder}/epochs")

    def complete(self) -> list[Checkpoint]:
        """Return the committed checkpoints in epoch order."""
        return [
            Checkpoint(**self._ledger.read(n + 1)) for n in range(len(self._ledger))
        ]

    def load(self, checkpoint: Checkpoint) -> FlatClassifier:
        """Load the classifier from a checkpoint."""
        return FlatClassifier.load(self._spark, self._path(checkpoint.name))

    def export(self, checkpoint: Checkpoint, model_folder: str) -> None:
        """Copy a checkpoint's classifier to the model folder, skipping parts that already exist."""
        for part in PARTS:
            if not filesystem.exists(
                self._spark, destination := f"{model_folder}/{part}"
            ):
                filesystem.copy(
                    self._spark, f"{self._path(checkpoint.name)}/{part}", destination
                )

    def train(
        self, df: DataFrame, dictionary: DataFrame, config: Network, seed: int
    ) -> list[Checkpoint]:
        """Train any epochs without a committed checkpoint, and return one checkpoint per epoch.

        Args:
            df: Rows of ``row_no``, ``code``, ``text_hash``, ``embedding`` and ``split``. The model
                is fitted on ``train`` and evaluated on ``validation``; other splits are ignored.

        Raises:
            ValueError: If existing checkpoints used different rows, labels or settings. Only the
                number of epochs may change.
        """
        begin_attempt(
            self._spark,
            self._folder,
            _build_training_signature(df, dictionary, config, seed),
        )
        completed = self.complete()
        if len(completed) >= config.epochs:
            return completed[: config.epochs]

        resume_from = self.load(completed[-1]) if completed else None
        train_df = df.filter(F.col("split") == "train")
        encoded_df = encode_labels(
            df.filter(F.col("split") == "validation"), dictionary
        )
        validation_df = materialise(encoded_df.select("label_id", "embedding"))
        classifiers = FlatClassifier.train(
            train_df, dictionary, config, seed, resume_from
        )
        epoch_classifiers = zip(
            range(len(completed) + 1, config.epochs + 1), classifiers
        )
        return completed + [
            self._save(*pair, validation_df) for pair in epoch_classifiers
        ]

    def _save(
        self, epoch: int, classifier: FlatClassifier, validation_df: DataFrame
    ) -> Checkpoint:
        name = f"{epoch}-{uuid.uuid4().hex}"
        loss_df = classifier.with_loss(validation_df)
        tasks = [
            loss_df.agg(F.avg("loss")).first,
            partial(classifier.save, self._path(name)),
        ]
        (loss,), _ = run_concurrently(self._spark, tasks)
        checkpoint = Checkpoint(epoch, name, classifier.losses, loss)
        self._ledger.add(epoch, asdict(checkpoint))
        return checkpoint

    def _path(self, name: str) -> str:
        return f"{self._folder}/epochs/{name}"


def _build_training_signature(
    df: DataFrame, dictionary: DataFrame, config: Network, seed: int
) -> dict:
    """Return the checksums and hyperparameters that must match for training to resume."""
    train_validation_df = df.filter(F.col("split").isin("train", "validation"))
    by_split = train_validation_df.groupBy(F.concat("split", F.lit(" rows")))
    checksums = by_split.agg(rows_checksum("row_no", "code", "text_hash")).union(
        dictionary.agg(F.lit("labels"), rows_checksum("code", "label_id"))
    )
    hyperparameters = {
        name: value for name, value in asdict(config).items() if name != "epochs"
    }
    return dict(checksums.collect()) | hyperparameters | {"seed": seed}
