"""Flat classifier: a multilayer perceptron with one hidden layer that predicts the full code."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.concurrency import run_concurrently
from sectorsift.functions import codes
from sectorsift.models.perceptron import mean_loss, minimise, row_loss, scaled_blocks
from sectorsift.operators.labels import decode_labels, encode_labels
from sectorsift.sources import filesystem

DICTIONARY_SCHEMA = "code string, label_id int"

# The subfolders of a saved classifier.
PARTS = ("scaler", "labels", "network")


@dataclass(frozen=True)
class Network:
    """Hyperparameters for network size and training length.

    Attributes:
        hidden_units: The width of the hidden layer.
        epochs: The number of epochs. The model can be checkpointed and evaluated after each.
        steps_per_epoch: The maximum number of full-batch weight updates per epoch.
    """

    hidden_units: int = 32
    epochs: int = 3
    steps_per_epoch: int = 9

    def __post_init__(self):
        if min(self.hidden_units, self.epochs, self.steps_per_epoch) < 1:
            raise ValueError(f"All sizes must be at least 1 in {self}")


@dataclass(frozen=True)
class FlatClassifier:
    """A neural network over standardised document embeddings, with its label dictionary.

    Attributes:
        losses: The mean training loss before the epoch just trained and after each of its steps.
    """

    scaler: StandardScalerModel
    network: MultilayerPerceptronClassificationModel
    dictionary: DataFrame
    losses: list[float] = field(default_factory=list)

    @classmethod
    def fit(
        cls, examples: DataFrame, dictionary: DataFrame, config: Network, seed: int
    ) -> "FlatClassifier":
        """Train for all epochs without checkpointing."""
        classifiers = cls.train(examples, dictionary, config, seed)
        return [next(classifiers) for _ in range(config.epochs)][-1]

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        dictionary: DataFrame,
        config: Network,
        seed: int,
        resume_from: "FlatClassifier | None" = None,
    ) -> Iterator["FlatClassifier"]:
        """Train indefinitely, yielding the classifier after each epoch.

        Only the weights carry over between epochs, so passing a reloaded classifier as
        ``resume_from`` gives the same result as uninterrupted training.

        Args:
            examples: Rows of ``row_no``, ``code`` and ``embedding``, which are read several times.
        """
        size_row = examples.select(F.array_size("embedding")).first()
        if size_row is None:
            raise ValueError("There are no labelled rows to train on")
        encoded_df = _with_vector(encode_labels(examples, dictionary))
        # Averaged word vectors have low variance and are hard to separate without standardisation.
        scaler_estimator = StandardScaler(
            withMean=True, inputCol="_vector", outputCol="_scaled"
        )
        scaler = resume_from.scaler if resume_from else scaler_estimator.fit(encoded_df)
        layers = [size_row[0], config.hidden_units, dictionary.count()]
        objective = partial(mean_loss, scaled_blocks(encoded_df, scaler), layers)
        # With maxIter=0, MLlib only initialises the weights or wraps the given ones in a model.
        zeros = array_to_vector(F.array_repeat(F.lit(0.0), layers[0])).alias("_scaled")
        dummy_df = (
            examples.sparkSession.range(1, numPartitions=1)
            .toDF("label_id")
            .select("*", zeros)
        )
        perceptron = MultilayerPerceptronClassifier(
            layers=layers,
            maxIter=0,
            seed=seed,
            featuresCol="_scaled",
            labelCol="label_id",
            predictionCol="_best",
            probabilityCol="",
            rawPredictionCol="_scores",
        )
        weights = (
            resume_from.network if resume_from else perceptron.fit(dummy_df)
        ).weights.toArray()
        while True:
            weights, losses = minimise(objective, weights, config.steps_per_epoch)
            network = perceptron.setInitialWeights(Vectors.dense(weights)).fit(dummy_df)
            yield cls(scaler, network, dictionary, losses)

    def save(self, folder: str) -> None:
        """Save the classifier to ``folder``, which must not already contain a model."""
        writers = self.scaler.save, self.dictionary.write.parquet, self.network.save
        writes = [
            partial(write, f"{folder}/{part}") for write, part in zip(writers, PARTS)
        ]
        run_concurrently(self.dictionary.sparkSession, writes)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a saved model."""
        return filesystem.exists(spark, f"{folder}/network")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FlatClassifier":
        """Load a classifier written by ``save``."""
        filesystem.require_exists(spark, f"{folder}/network", "flat model")
        reads = [
            partial(StandardScalerModel.load, f"{folder}/scaler"),
            partial(MultilayerPerceptronClassificationModel.load, f"{folder}/network"),
            partial(spark.read.schema(DICTIONARY_SCHEMA).parquet, f"{folder}/labels"),
        ]
        return cls(*run_concurrently(spark, reads))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``embedding`` with the top ``label_id`` and its repaired code, ``predicted``."""
        passthrough_cols = [name for name in df.columns if name != "embedding"]
        predictions_df = self._scored(df).select(
            *passthrough_cols, F.col("_best").cast("int").alias("label_id")
        )
        decoded_df = decode_labels(predictions_df, self.dictionary, "predicted")
        return decoded_df.withColumn(
            "predicted", codes.repair_digits(F.col("predicted"))
        )

    def with_loss(self, df: DataFrame, output_col: str = "loss") -> DataFrame:
        """Add the cross-entropy loss for ``label_id``, which stays finite for tiny probabilities."""
        layers = self.network.getLayers()
        weights = self.network.weights.toArray()
        return df.withColumn(output_col, row_loss(self.scaler, layers, weights))

    def _scored(self, df: DataFrame) -> DataFrame:
        return self.network.transform(self.scaler.transform(_with_vector(df)))


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_vector", array_to_vector("embedding"))
