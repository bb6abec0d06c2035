"""TF-IDF features over a bounded vocabulary.

A term that occurs tf times in a document has weight (1 + ln tf) * idf, and each document is
L2-normalised. A vocabulary is a table of ``term``, its ``feature`` index and its ``idf``.

N-gram text has four terms per character of the original page, so no row or object is created per
occurrence: Spark identifies the word characters, and tasks split and count whole Arrow batches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from sectorsift.functions import vectors
from sectorsift.functions.arrow import slice_batches, release_memory
from sectorsift.functions.text import prepare_term_text, terms
from sectorsift.operators.lookups import SideTable
from sectorsift.session import get_target_parallelism
from sectorsift.workspace import materialise

VOCABULARY_SIZE = 50_000

# Row limit for the single task in which a top-k query merges the top k rows of every partition.
_MAX_MERGED_TERMS = 20_000_000

# Approximate number of partial counts a task buffers before merging and emitting them.
_MAX_BUFFERED_COUNTS = 1_000_000
_COUNT_COLUMNS = ["total_count", "doc_count"]

# Translation table that maps the separator bytes in ``prepare_term_text`` output to spaces.
_SEPARATORS_TO_SPACES = bytes(
    n if n > 0x7F or chr(n).isalnum() or chr(n) == "_" else 0x20 for n in range(256)
)

_TERM_WEIGHTS_TYPE = ArrayType(
    StructType().add("term", StringType()).add("weight", DoubleType())
)


def term_counts(documents: DataFrame) -> DataFrame:
    """Return each term's corpus frequency (``total_count``) and document frequency (``doc_count``).

    Tasks emit partial counts in bounded batches. Aggregating those before the shuffle would make
    a task sort and spill once its distinct terms no longer fit in memory.
    """
    prepared_df = documents.select(prepare_term_text(F.col("text")).alias("source"))
    partial_df = prepared_df.mapInArrow(
        _count_terms, "term string, total_count long, doc_count long"
    )
    return (
        partial_df.repartition("term")
        .groupBy("term")
        .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
    )


def _split_terms(prepared_texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split ``prepare_term_text`` output into parallel arrays of document index and term."""
    copied = pa.concat_arrays([prepared_texts.fill_null("")])
    _, offsets, data = copied.buffers()
    translated_data = pa.py_buffer(data.to_pybytes().translate(_SEPARATORS_TO_SPACES))
    texts = pa.Array.from_buffers(
        copied.type, len(copied), [None, offsets, translated_data]
    )
    tokens = pc.ascii_split_whitespace(texts)
    is_term = pc.greater(pc.utf8_length(tokens.flatten()), 1)
    return pc.list_parent_indices(tokens).filter(
        is_term
    ).to_numpy(), tokens.flatten().filter(is_term)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in slice_batches(batches):
        doc_indices, batch_terms = _split_terms(batch["source"])
        encoded = batch_terms.dictionary_encode()
        term_indices, n_terms = encoded.indices.to_numpy(), len(encoded.dictionary)
        distinct_per_doc = vectors.count_index_pairs(
            doc_indices, term_indices, n_terms
        )[1]
        counts = (
            np.bincount(indices, minlength=n_terms)
            for indices in (term_indices, distinct_per_doc)
        )
        buffer.append(
            pa.record_batch([encoded.dictionary, *counts], ["term", *_COUNT_COLUMNS])
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield from _merge_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_counts(buffer)
    release_memory()


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    by_term = pa.Table.from_batches(counts).group_by("term", use_threads=False)
    totals = by_term.aggregate([(name, "sum") for name in _COUNT_COLUMNS])
    return totals.rename_columns(
        {f"{name}_sum": name for name in _COUNT_COLUMNS}
    ).to_batches()


def top_terms(documents: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return ``term_counts`` for the most frequent terms, with a zero-based ``feature`` index."""
    counts_df = term_counts(documents)
    if size * get_target_parallelism(documents.sparkSession) > _MAX_MERGED_TERMS:
        counts_df = _prune_rare_terms(materialise(counts_df), size)
    sort_order = [F.desc("total_count"), F.asc("term")]
    top_df = counts_df.orderBy(*sort_order).limit(size)
    return top_df.withColumn(
        "feature", F.row_number().over(Window.orderBy(*sort_order)) - 1
    )


def _prune_rare_terms(counts: DataFrame, size: int) -> DataFrame:
    """Keep the ``size`` most frequent terms and any ties, using a histogram to find the cutoff."""
    histogram_df = counts.groupBy("total_count").count()
    n_more_frequent = F.sum("count").over(
        Window.orderBy(F.desc("total_count"))
    ) - F.col("count")
    top_bins_df = histogram_df.withColumn("ahead", n_more_frequent).filter(
        F.col("ahead") < size
    )
    min_count = top_bins_df.agg(F.min("total_count")).first()[0] or 0
    return counts.filter(F.col("total_count") >= min_count)


def fit_vocabulary(
    documents: DataFrame, size: int = VOCABULARY_SIZE, n_documents: int | None = None
) -> DataFrame:
    """Return ``top_terms`` with their smoothed ``idf``, materialised.

    ``n_documents`` defaults to the row count of ``documents``, including rows with null text.
    """
    n_documents = documents.count() if n_documents is None else n_documents
    idf = F.log((1 + n_documents) / (1 + F.col("doc_count"))) + 1
    return materialise(top_terms(documents, size).withColumn("idf", idf))


def term_weights(
    documents: DataFrame, vocabulary: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``row_no``, ``extra_cols``, ``term`` and ``weight`` per document and vocabulary term.

    Weights are computed per document before exploding, which avoids a shuffle.
    """
    idf_lookup = SideTable(vocabulary.select("term", "idf"), "term")
    df = documents.select("row_no", *extra_cols, "text")
    text = F.col("text")
    weighted_df = idf_lookup.with_column(
        df,
        "weights",
        _compute_term_weight_pairs,
        _TERM_WEIGHTS_TYPE,
        prepare_term_text(text),
        keys=terms(text),
    )
    # With plain ``inline``, Spark would evaluate the UDF a second time to filter out empty arrays.
    exploded_df = weighted_df.select("row_no", *extra_cols, F.inline_outer("weights"))
    return exploded_df.filter(F.col("term").isNotNull())


def top_terms_by_group(
    weights_df: DataFrame, group_col: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` terms in each group, ranked by total weight (``score``)."""
    scores_df = weights_df.groupBy(group_col, "term").agg(
        F.sum("weight").alias("score")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    rank_window = Window.partitionBy(group_col).orderBy(
        F.round("score", 9).desc(), "term"
    )
    term_rank = F.row_number().over(rank_window).alias("term_rank")
    ranked_df = scores_df.select(group_col, term_rank, "term", "score")
    return ranked_df.filter(F.col("term_rank") <= count)


class TfidfVectoriser:
    """Computes the ``term_weights`` of each document as one sparse vector, without a shuffle."""

    def __init__(self, vocabulary: DataFrame):
        idf_df = vocabulary.filter(F.col("idf").isNotNull())
        self._vocabulary = SideTable(idf_df.select("term", "feature", "idf"), "term")

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``features``, which is empty if no term is in the vocabulary."""
        prepared_text = prepare_term_text(F.col("text"))
        lookup_keys = terms(F.col("text"))
        return self._vocabulary.with_column(
            documents,
            "features",
            _compute_tfidf_vectors,
            vectors.SPARSE_VECTOR,
            prepared_text,
            keys=lookup_keys,
        ).drop("text")


def _compute_tfidf(
    vocabulary: pa.Table, documents: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of document index, vocabulary index and L2-normalised weight."""
    doc_indices, batch_terms = _split_terms(documents)
    term_indices = pc.index_in(batch_terms, vocabulary["term"]).fill_null(-1).to_numpy()
    doc_indices, vocab_indices, counts = vectors.count_index_pairs(
        doc_indices, term_indices, len(vocabulary)
    )
    weights = (1 + np.log(counts)) * vocabulary["idf"].to_numpy()[vocab_indices]
    norms = np.sqrt(np.bincount(doc_indices, weights * weights))
    return (
        doc_indices,
        vocab_indices,
        weights / np.where(norms > 0, norms, 1)[doc_indices],
    )


def _compute_tfidf_vectors(vocabulary: pa.Table, documents: pa.Array) -> pa.Array:
    doc_indices, vocab_indices, weights = _compute_tfidf(vocabulary, documents)
    feature_indices = vocabulary["feature"].to_numpy()[vocab_indices]
    return vectors.to_arrow(len(documents), doc_indices, feature_indices, weights)


def _compute_term_weight_pairs(vocabulary: pa.Table, documents: pa.Array) -> pa.Array:
    doc_indices, vocab_indices, weights = _compute_tfidf(vocabulary, documents)
    matched_terms = vocabulary["term"].combine_chunks().take(vocab_indices)
    offsets = pa.array(
        doc_indices.searchsorted(np.arange(len(documents) + 1)), pa.int32()
    )
    pairs = pa.StructArray.from_arrays(
        [matched_terms, weights], _TERM_WEIGHTS_TYPE.elementType.names
    )
    return pa.ListArray.from_arrays(offsets, pairs)
