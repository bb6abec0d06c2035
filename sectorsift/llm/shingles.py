"""Bottom-k sketches and exact Jaccard comparison of word shingle sets."""

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sectorsift.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from sectorsift.llm.batches import Columns, map_groups, map_slices
from sectorsift.llm.words import Words

_VALUES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. Shingles ignore ASCII case, and a shorter text
            forms a single shingle.
        percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"Not a usable similarity: {self}")


def sketch(df: DataFrame, similarity: SimilarityConfig, size: int | None) -> DataFrame:
    """Replace ``text`` with its ``n_shingles``, a ``digest`` of its words, and its ``sketch``.

    The sketch holds the ``size`` smallest distinct shingle hashes in ascending order, or all of
    them if ``size`` is None.
    """
    passthrough = df.drop("text").schema

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], lower=True)
        starts, lengths, counts = _compute_shingle_spans(words, similarity)
        hashes = words.fingerprints(starts, lengths).view(np.int64)
        hash_sets = [
            _sorted_unique(part) for part in np.split(hashes, np.cumsum(counts)[:-1])
        ]
        sketches = [values[:size] for values in hash_sets]
        row_indices = lengths_to_parent_indices(counts)
        repeats = words.repeats(starts, lengths, row_indices)
        n_repeats, n_distinct_repeats = (
            np.bincount(row_indices[idx], minlength=len(batch)) for idx in repeats
        )
        normalised = pc.binary_join(
            to_list_array(words.strings, words.offsets), b" "
        ).to_pylist()
        return {name: batch[name] for name in passthrough.names} | {
            "n_shingles": counts - n_repeats + n_distinct_repeats,
            "digest": [hashlib.sha256(text).digest() for text in normalised],
            "sketch": to_list_array(
                np.concatenate(sketches), lengths_to_offsets(list(map(len, sketches)))
            ),
        }

    schema = (
        f"{passthrough.toDDL()}, n_shingles long, digest binary, sketch array<long>"
    )
    return map_slices(df, sketch_batch, schema)


def explode_shingles(df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode ``text`` into one row per distinct, unhashed ``shingle``."""
    passthrough = df.drop("text").schema

    def explode_batch(batch: pa.RecordBatch) -> Columns:
        row_indices, shingle_ids, dictionary = _build_shingle_matrix(
            batch["text"], similarity
        )
        passthrough_cols = {
            name: batch[name].take(row_indices) for name in passthrough.names
        }
        return passthrough_cols | {"shingle": dictionary.take(shingle_ids)}

    return map_slices(df, explode_batch, f"{passthrough.toDDL()}, shingle binary")


def link_within_tiles(members_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster the texts in each bounded-size ``tile`` by comparing their full shingle sets.

    The input needs ``tile``, ``centre``, ``set_no``, ``doc_id`` and ``text``. In the output,
    ``leader`` is the id of the root of the row's connected component within its tile, so a tile of
    duplicates produces a star graph rather than all pairs. ``with_centre`` indicates whether the
    component also contains the set ``centre``.
    """

    def link_batch(batch: pa.RecordBatch) -> Columns:
        roots = np.concatenate(list(_iter_tile_roots(batch, similarity)))
        is_centre = np.asarray(pc.equal(batch["set_no"], batch["centre"]))
        return {name: batch[name] for name in ("centre", "set_no", "doc_id")} | {
            "leader": batch["doc_id"].take(roots),
            "with_centre": np.isin(roots, roots[is_centre]),
        }

    input_df = members_df.select("tile", "centre", "set_no", "doc_id", "text")
    schema = "centre long, set_no long, doc_id long, leader long, with_centre boolean"
    return map_groups(input_df, "tile", link_batch, schema)


def count_intersections(
    rows: np.ndarray, values: np.ndarray, n_rows: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Count the values shared by each pair of distinct rows, or sum their ``weights``."""
    _, first_indices, inverse, counts = np.unique_all(values)
    is_shared = counts > 1
    rows = rows[is_shared[inverse]]
    columns = lengths_to_offsets(is_shared)[inverse[is_shared[inverse]]]
    first_indices = first_indices[is_shared]
    overlaps = np.zeros((n_rows, n_rows))
    for start in range(0, len(first_indices), _VALUES_PER_PRODUCT):
        chunk = first_indices[start : start + _VALUES_PER_PRODUCT]
        in_chunk = (columns >= start) & (columns < start + len(chunk))
        incidence = np.zeros(
            (n_rows, len(chunk)), np.float32 if weights is None else np.float64
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (
            incidence if weights is None else incidence * weights[chunk]
        ) @ incidence.T
    return overlaps


def find_component_roots(
    overlaps: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the smallest index in each set's connected component of the similarity graph."""
    adjacency = 100 * overlaps >= similarity.percent * (
        sizes[:, None] + sizes - overlaps
    )
    roots = np.arange(len(sizes), dtype=np.int32)
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return roots


def _compute_shingle_spans(
    words: Words, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's start index and length in words, and the shingle count per text."""
    lengths = np.minimum(words.counts, similarity.shingle_words)
    counts = words.counts - lengths + (lengths > 0)
    return concat_ranges(words.offsets[:-1], counts), np.repeat(lengths, counts), counts


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def _build_shingle_matrix(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row indices and ids of each text's distinct shingles, and their dictionary."""
    words = Words(texts, lower=True)
    starts, lengths, counts = _compute_shingle_spans(words, similarity)
    encoded = pc.binary_join(words.sequences(starts, lengths), b" ").dictionary_encode()
    cells = _sorted_unique(
        lengths_to_parent_indices(counts) << 32 | encoded.indices.to_numpy()
    )
    return *np.divmod(cells, 2**32), encoded.dictionary


def _iter_tile_roots(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield, per tile, the batch index of each row's connected component root."""
    rows, shingle_ids, _ = _build_shingle_matrix(batch["text"], similarity)
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1))

    for start, end in itertools.pairwise(run_offsets(batch["tile"].to_numpy())):
        tile = slice(offsets[start], offsets[end])
        sizes = np.diff(offsets[start : end + 1])
        overlaps = count_intersections(
            rows[tile] - start, shingle_ids[tile], len(sizes)
        )
        yield start + find_component_roots(overlaps, sizes, similarity)
