"""Dense document features from a table of word vectors."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from sectorsift.functions import vectors
from sectorsift.functions.text import words
from sectorsift.operators.lookups import SideTable

DIMENSIONS = 300

_MEAN_SCHEMA = (
    StructType().add("n_known", IntegerType()).add("embedding", ArrayType(DoubleType()))
)


class Embedder:
    """Embeds a text as the mean of its L2-normalised word vectors.

    ``word_vectors`` has one ``vector`` per ``token``. Words are matched exactly, and a vector
    is used only if it has ``dimensions`` finite values that are not all zero.
    """

    def __init__(self, word_vectors: DataFrame, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        complete_vectors = word_vectors.filter(F.array_size("vector") == dimensions)
        self._vectors = SideTable(complete_vectors.select("token", "vector"), "token")

    def embed(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with its in-vocabulary word count ``n_known`` and mean ``embedding``.

        The embedding is a zero vector if no words match.
        """
        average_fn = partial(_average_word_vectors, dimensions=self.dimensions)
        tokens = words(F.col("text"))
        averaged = self._vectors.with_column(
            documents, "_mean", average_fn, _MEAN_SCHEMA, tokens
        )
        return averaged.select("*", "_mean.*").drop("text", "_mean")

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with its embedding, as a ``features`` column for a linear model."""
        embedded = self.embed(documents)
        features = vectors.from_dense(F.col("embedding"))
        return embedded.withColumn("features", features).drop(*_MEAN_SCHEMA.names)


def _average_word_vectors(
    table: pa.Table, documents: pa.ListArray, dimensions: int
) -> pa.Array:
    doc_ids, term_ids, counts = vectors.count_vocabulary_terms(
        documents, table["token"]
    )
    unique_term_ids, term_ids = np.unique(term_ids, return_inverse=True)
    flat_values = pc.list_flatten(table["vector"].take(unique_term_ids)).to_numpy()
    matrix = flat_values.astype(np.float64).reshape(-1, dimensions)
    norms = np.linalg.norm(matrix, axis=1)

    has_valid_norm = (np.isfinite(norms) & (norms > 0))[term_ids]
    doc_ids = doc_ids[has_valid_norm]
    term_ids = term_ids[has_valid_norm]
    counts = counts[has_valid_norm]
    n_known = np.bincount(doc_ids, counts, len(documents)).astype(np.int32)
    weights = counts / (norms[term_ids] * n_known[doc_ids])

    means = np.zeros((len(documents), dimensions))
    offsets = doc_ids.searchsorted(np.arange(len(documents) + 1))
    for mean, start, end in zip(means, offsets, offsets[1:]):
        mean += weights[start:end] @ matrix[term_ids[start:end]]
    embeddings = pa.FixedSizeListArray.from_arrays(means.ravel(), dimensions)
    return pa.StructArray.from_arrays(
        [n_known, embeddings.cast(pa.list_(pa.float64()))], _MEAN_SCHEMA.names
    )
