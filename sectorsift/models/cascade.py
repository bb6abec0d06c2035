"""Three-level hierarchical classifier with one linear model per node, applied top-down."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from sectorsift.functions import codes, vectors
from sectorsift.models.softmax import log_softmax
from sectorsift.operators.lookups import SideTable, lookup_join
from sectorsift.operators.tfidf import TfidfVectoriser
from sectorsift.workspace import materialise

NODE_SCHEMA = (
    "level int, node string, target string, intercept double, "
    "indices array<int>, coefficients array<double>, iterations int, converged boolean"
)
VOCABULARY_SCHEMA = "term string, feature int, idf double"

# Model size grows with the corpus, and the driver holds several copies of a broadcast model.
_MAX_BROADCAST_FRACTION = 1 / 8


@dataclass(frozen=True)
class Cascade:
    """A hierarchical classifier stored as two DataFrames.

    Attributes:
        nodes: One row per node and target, following ``NODE_SCHEMA``. A node with a null level
            applies at any level where its prefix matches. ``converged`` is null for imported
            models.
        vocabulary: The mapping from terms to feature indices, following ``VOCABULARY_SCHEMA``.
            Empty for models trained on embeddings.
        broadcast_share: This model's fraction of the broadcast limit when several are in use.
            Capped at 1/8; larger models are applied by shuffling rows by node instead.
    """

    nodes: DataFrame
    vocabulary: DataFrame
    broadcast_share: float = 1.0

    @classmethod
    def from_weights(cls, weights: DataFrame) -> "Cascade":
        """Import a model from rows of ``kind``, ``node``, ``target``, ``term`` and ``weight``.

        ``kind`` is ``idf``, ``intercept`` or ``coef``; fields that do not apply to it are empty.
        """
        kind = F.col("kind")

        def aggregate_weight(kind_name: str) -> Column:
            return F.max(F.when(kind == kind_name, F.col("weight"))).alias(kind_name)

        # Feature indices only need to be unique and small, so each partition assigns its own.
        n_partitions = weights.sparkSession.sparkContext.defaultParallelism
        by_term = weights.where(kind.isin("idf", "coef")).repartition(
            n_partitions, "term"
        )
        terms = (
            by_term.groupBy("term")
            .agg(aggregate_weight("idf"))
            .sortWithinPartitions("term")
        )
        local_index = F.monotonically_increasing_id().bitwiseAND(2**31 - 1).cast("int")
        feature_index = local_index * n_partitions + F.spark_partition_id()
        vocabulary = materialise(
            terms.select("term", feature_index.alias("feature"), "idf")
        )

        entries = F.collect_list(F.when(kind == "coef", F.struct("feature", "weight")))
        nodes = (
            weights.where(kind.isin("intercept", "coef"))
            .join(vocabulary, "term", "left")
            .groupBy("node", "target")
            .agg(aggregate_weight("intercept"), F.sort_array(entries).alias("entries"))
            .select(
                F.lit(None).cast("int").alias("level"),
                "node",
                "target",
                "intercept",
                F.col("entries.feature").alias("indices"),
                F.col("entries.weight").alias("coefficients"),
                F.lit(None).cast("int").alias("iterations"),
                F.lit(None).cast("boolean").alias("converged"),
            )
        )
        return cls(materialise(nodes), vocabulary)

    def to_weights(self) -> DataFrame:
        """Export a TF-IDF model in the format that ``from_weights`` reads."""
        entries = F.inline(F.arrays_zip("indices", "coefficients")).alias(
            "feature", "coef"
        )
        coefficients = self.nodes.select("node", "target", entries)
        sources = {
            "idf": self.vocabulary,
            "intercept": self.nodes,
            "coef": lookup_join(
                coefficients, self.vocabulary, ["feature"], "inner", row_id="node"
            ),
        }

        def select_weights(kind: str) -> DataFrame:
            source = sources[kind].where(F.col(kind).isNotNull())
            fields = (
                (F.col(name) if name in source.columns else F.lit("")).alias(name)
                for name in ("node", "target", "term")
            )
            return source.select(
                F.lit(kind).alias("kind"), *fields, F.col(kind).alias("weight")
            )

        return (
            select_weights("idf")
            .union(select_weights("intercept"))
            .union(select_weights("coef"))
        )

    def on_vocabulary(self, vocabulary: DataFrame) -> "Cascade":
        """Remap feature indices to another vocabulary, dropping out-of-vocabulary coefficients."""
        new_indices = vocabulary.select("term", F.col("feature").alias("number"))
        index_mapping = self.vocabulary.join(new_indices, "term").select(
            "feature", "number"
        )
        group_cols = self.nodes.drop("indices", "coefficients").columns
        entries = F.inline_outer(F.arrays_zip("indices", "coefficients")).alias(
            "feature", "coef"
        )
        coefficients = self.nodes.select(*group_cols, entries).join(
            index_mapping, "feature", "left"
        )
        mapped_entry = F.when(F.col("number").isNotNull(), F.struct("number", "coef"))
        sorted_entries = F.sort_array(F.collect_list(mapped_entry))
        nodes = coefficients.groupBy(group_cols).agg(
            sorted_entries["number"].alias("indices"),
            sorted_entries["coef"].alias("coefficients"),
        )
        return Cascade(nodes.select(self.nodes.columns), vocabulary)

    @cached_property
    def _models(self) -> SideTable:
        fitted = self.nodes.where(F.col("intercept").isNotNull())
        return SideTable(
            fitted, "node", min(self.broadcast_share, _MAX_BROADCAST_FRACTION)
        )

    @cached_property
    def _vectoriser(self) -> TfidfVectoriser:
        return TfidfVectoriser(self.vocabulary)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the ``predicted`` code.

        Each level appends its highest-scoring target, breaking ties by the smallest target. If the
        current prefix has no model, it appends placeholders instead.
        """
        return self._with_prediction(df, drop=["features"])

    def _with_prediction(self, df: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
        # A model too large to broadcast is applied one level at a time, with rows grouped by node.
        is_broadcast = self._models.is_broadcast
        df = df.withColumn("predicted", F.lit(""))
        for levels in (
            [codes.LEVELS] if is_broadcast else [[level] for level in codes.LEVELS]
        ):
            df = self._models.with_column(
                df,
                "predicted",
                partial(_predict_top_down, levels=levels),
                StringType(),
                F.struct("predicted", "features"),
                keys="predicted",
                drop=drop if codes.LEVELS[-1] in levels else (),
            )
        return df

    def classify(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with the code ``predicted`` from its TF-IDF features."""
        return self.predict(self._vectoriser.transform(documents))

    def assess(self, documents: DataFrame) -> DataFrame:
        """Like ``classify``, but also add ``code_probability`` and ``predicted_probability``.

        Each is the product of the probabilities along that code's path. A node without a model
        contributes 1.0, and a target that is not among its node's classes makes the product null.
        """
        df = self._with_prediction(self._vectoriser.transform(documents))
        for name in ("code", "predicted"):
            nodes = F.array(*(codes.node(F.col(name), level) for level in codes.LEVELS))
            targets = F.array(
                *(codes.target(F.col(name), level) for level in codes.LEVELS)
            )
            path = F.struct(nodes.alias("nodes"), targets.alias("targets"), "features")
            df = self._models.with_column(
                df,
                f"{name}_probability",
                _path_probabilities,
                DoubleType(),
                path,
                keys=nodes,
            )
        return df.drop("features")

    def probabilities(self, df: DataFrame, level: int) -> DataFrame:
        """Replace ``features`` with the ``probability`` of ``target`` under the ``node`` model.

        The result is null if the node has no model or the target is not among its classes.
        """
        return self._models.with_column(
            df,
            "probability",
            partial(_target_probabilities, level=level),
            DoubleType(),
            F.struct("node", "target", "features"),
            keys="node",
            drop=["features"],
        )


def _score_by_node(
    models: pa.Table, level: int, nodes: pa.Array, features: pa.StructArray
) -> Iterator[tuple[np.ndarray, list[str], np.ndarray]]:
    """Yield the row indices, sorted targets and scores for each of ``nodes`` that has a model."""
    metadata = models.select(["level", "node", "target", "intercept"]).to_pandas()
    metadata = metadata[metadata["level"].fillna(level) == level].sort_values("target")
    rows_by_node = nodes.to_pandas().to_frame("node").groupby("node").indices
    for node, targets in metadata.groupby("node"):
        if node not in rows_by_node:
            continue
        row_indices = rows_by_node[node]
        parent_indices, feature_indices, values = vectors.from_arrow(
            features.take(row_indices)
        )
        scores = np.tile(targets["intercept"].to_numpy(), (len(row_indices), 1))
        n_features = feature_indices.max(initial=0) + 1
        for target_index, model_index in enumerate(targets.index):
            coef_indices = models["indices"][model_index].values.to_numpy()
            coefficients = np.bincount(
                coef_indices,
                models["coefficients"][model_index].values.to_numpy(),
                n_features,
            )
            # Sum in a fixed order so that identical texts, and tied targets, get identical scores.
            scores[:, target_index] += np.bincount(
                parent_indices, coefficients[feature_indices] * values, len(row_indices)
            )
        yield row_indices, targets["target"].tolist(), scores


def _predict_top_down(
    models: pa.Table, batch: pa.StructArray, levels: Sequence[int]
) -> pa.Array:
    prefixes, features = batch.flatten()
    for level in levels:
        predictions = np.full(
            len(batch), codes.PLACEHOLDER * codes.LEVEL_WIDTHS[level], object
        )
        for row_indices, targets, scores in _score_by_node(
            models, level, prefixes, features
        ):
            predictions[row_indices] = np.array(targets, object)[scores.argmax(axis=1)]
        prefixes = pc.binary_join_element_wise(
            prefixes, pa.array(predictions, pa.string()), ""
        )
    return prefixes


def _compute_probabilities(
    models: pa.Table,
    level: int,
    nodes: pa.Array,
    row_targets: pa.Array,
    features: pa.StructArray,
    without_model: float = np.nan,
) -> np.ndarray:
    probabilities = np.full(len(nodes), without_model)
    for row_indices, targets, scores in _score_by_node(models, level, nodes, features):
        target_indices = (
            pc.index_in(row_targets.take(row_indices), pa.array(targets))
            .fill_null(-1)
            .to_numpy()
        )
        target_probs = np.exp(log_softmax(scores))[
            np.arange(len(row_indices)), target_indices
        ]
        probabilities[row_indices] = np.where(target_indices >= 0, target_probs, np.nan)
    return probabilities


def _target_probabilities(
    models: pa.Table, batch: pa.StructArray, level: int
) -> pa.Array:
    return pa.array(
        _compute_probabilities(models, level, *batch.flatten()), from_pandas=True
    )


def _path_probabilities(models: pa.Table, batch: pa.StructArray) -> pa.Array:
    nodes, targets, features = batch.flatten()
    product = np.ones(len(batch))
    for level_index, level in enumerate(codes.LEVELS):
        nodes_and_targets = pc.list_element(nodes, level_index), pc.list_element(
            targets, level_index
        )
        product *= _compute_probabilities(
            models, level, *nodes_and_targets, features, without_model=1.0
        )
    return pa.array(product, from_pandas=True)
