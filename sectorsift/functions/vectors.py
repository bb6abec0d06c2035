"""Sparse feature vectors for model input, stored as parallel ``indices`` and ``values`` arrays.

Plain arrays are used rather than MLlib's vector type, because Arrow can transfer them in bulk.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

SPARSE_VECTOR = (
    StructType()
    .add("indices", ArrayType(IntegerType()))
    .add("values", ArrayType(DoubleType()))
)


def from_dense(values: Column) -> Column:
    """Convert a non-empty dense array to a sparse vector that stores every feature explicitly."""
    indices = F.sequence(F.lit(0), F.array_size(values) - 1)
    return F.struct(indices.alias("indices"), values.alias("values")).cast(
        SPARSE_VECTOR
    )


def count_vocabulary_terms(
    documents: pa.ListArray, vocabulary: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the occurrences of each ``vocabulary`` term in each tokenised document.

    Returns parallel arrays of document index, term index and count, sorted in that order.
    """
    term_indices = pc.index_in(documents.flatten(), vocabulary).fill_null(-1).to_numpy()
    return count_index_pairs(
        pc.list_parent_indices(documents).to_numpy(), term_indices, len(vocabulary)
    )


def count_index_pairs(
    row_indices: np.ndarray, col_indices: np.ndarray, n_cols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, column) index pairs and their counts, skipping column -1."""
    stride = max(n_cols, 1)
    flat_indices, counts = np.unique(
        (row_indices * stride + col_indices)[col_indices >= 0], return_counts=True
    )
    return *np.divmod(flat_indices, stride), counts


def to_arrow(
    n_vectors: int, row_indices: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Build sparse vectors from coordinate (COO) entries, which must be sorted by row index."""
    offsets = pa.array(row_indices.searchsorted(np.arange(n_vectors + 1)), pa.int32())
    fields = [
        pa.ListArray.from_arrays(offsets, pa.array(indices, pa.int32())),
        pa.ListArray.from_arrays(offsets, pa.array(values, pa.float64())),
    ]
    return pa.StructArray.from_arrays(fields, SPARSE_VECTOR.names)


def from_arrow(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries of ``vectors`` as parallel arrays of row index, feature index and value."""
    indices, values = vectors.flatten()
    row_indices = pc.list_parent_indices(indices).to_numpy()
    return row_indices, indices.flatten().to_numpy(), values.flatten().to_numpy()
