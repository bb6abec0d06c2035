"""Exact counts of all frequent word id n-grams, using quotient filters merged across partitions.

Each task counts its n-grams and splits the sorted counts into filters by key prefix. The filters
for each key range are then shuffled together and merged. Keys are evenly distributed and an n-gram
takes one entry per filter regardless of its frequency, which avoids skew.

Each range holds a bounded number of keys, so a large corpus needs many ranges. Splitting into all
of them at once would produce filters with only one or two keys. Partitioning therefore runs in
rounds, each of which merges its input filters and splits them on a few more prefix bits.

An n-gram is counted only if its (n-1)-gram prefix and suffix may be frequent. Tasks check this
against the merged (n-1)-gram filter, or a bitmap approximation if that is too large to broadcast.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.llm.arrays import to_list_array, run_offsets
from sectorsift.llm.batches import Columns, map_slices, map_partitions
from sectorsift.llm.quotient_filter import (
    QuotientBitmap,
    NgramCodec,
    QuotientFilter,
    merge,
    count_by_key,
)
from sectorsift.llm.scratch import Store

ID_TYPE = np.dtype("<u4")

_FILTER_SCHEMA = "address long, n_occurrences long, filter binary"
_RANGES_PER_TASK = 4
_WORD_BYTES = 8


@dataclass(frozen=True)
class CountingConfig:
    """Performance settings for n-gram counting. None of them affects the resulting counts.

    Attributes:
        keys_at_a_time: Approximate number of n-grams a task counts or merges in memory.
        bits_per_round: Each round splits counts into at most ``2**bits_per_round`` filters.
        pruning_bytes: Maximum size of the frequent n-gram filter that is broadcast to prune longer
            n-grams with a rare prefix or suffix. A larger filter is reduced to a bitmap that fits.
    """

    keys_at_a_time: int = 2**21
    bits_per_round: int = 8
    pruning_bytes: int = 32 * 2**20


@dataclass(frozen=True)
class _MergeRound:
    """A merge round in which the top ``settled_bits`` of ``address_bits`` come from the key."""

    packing: NgramCodec
    settled_bits: int
    address_bits: int

    def deal(self, keys: np.ndarray, counts: np.ndarray, source_id: int) -> Columns:
        """Split counts into filters by key prefix. ``source_id`` fills the other address bits."""
        prefixes = (keys[0] >> self.packing.leading_bits - self.settled_bits).astype(
            np.int64
        )
        offsets = run_offsets(prefixes)
        free_bits = self.address_bits - self.settled_bits
        buckets = [slice(*bounds) for bounds in itertools.pairwise(offsets)]
        return {
            "address": prefixes[offsets[:-1]] << free_bits | source_id % 2**free_bits,
            "n_occurrences": [counts[bucket].sum() for bucket in buckets],
            "filter": [
                QuotientFilter.of(keys[:, bucket], counts[bucket]).to_bytes()
                for bucket in buckets
            ],
        }


@dataclass(frozen=True)
class _BroadcastFilter:
    """A broadcast filter of the frequent n-grams of one length, with its ``decode`` function."""

    shared: Broadcast
    decode: Callable[..., QuotientFilter | QuotientBitmap]


def find_frequent_ngrams(
    sequences: DataFrame,
    max_word_id: int,
    max_words: int,
    min_count: int,
    config: CountingConfig,
    store: Store,
) -> Iterator[DataFrame]:
    """Yield counts of n-grams seen at least ``min_count`` times, one DataFrame per length from 2.

    The ``ids`` column of ``sequences`` holds word ids encoded as ``ID_TYPE`` bytes. Each sequence
    starts with 0, a separator that n-grams never cross.
    """
    n_ids = (sequences.agg(F.sum(F.length("ids"))).first()[0] or 0) // ID_TYPE.itemsize
    max_ngrams, pruning_filter = n_ids, None
    for n_words in range(2, max_words + 1):
        codec = NgramCodec(n_words, max(max_word_id.bit_length(), 1))
        filters = store(
            _count(sequences, codec, pruning_filter, max_ngrams, min_count, config)
        )
        if pruning_filter is not None:
            pruning_filter.shared.destroy()
        yield _decode_ngram_counts(filters, codec)

        n_bytes, n_frequent = filters.agg(
            F.sum(F.length("filter")), F.sum("n_occurrences")
        ).first()
        if not n_frequent or n_words == max_words:
            return
        max_ngrams, pruning_filter = n_ids, None
        if n_bytes <= config.pruning_bytes:
            max_ngrams = n_frequent
            pruning_filter = _broadcast_full_filter(filters)
        elif config.pruning_bytes >= _WORD_BYTES:
            pruning_filter = _broadcast_bitmap(filters, codec, config.pruning_bytes)


def _broadcast_full_filter(filters: DataFrame) -> _BroadcastFilter:
    payload = QuotientFilter.of(
        *merge(row.filter for row in filters.collect())
    ).to_bytes()
    return _BroadcastFilter(
        filters.sparkSession.sparkContext.broadcast(payload), QuotientFilter.from_bytes
    )


def _broadcast_bitmap(
    filters: DataFrame, codec: NgramCodec, max_bytes: int
) -> _BroadcastFilter:
    """Reduce the filters to a bitmap of at most ``max_bytes``, then collect and broadcast it."""
    quotient_bits = min((8 * max_bytes).bit_length() - 1, codec.leading_bits)
    remainder_bits = codec.leading_bits - quotient_bits

    def compute_masks(batch: pa.RecordBatch) -> Columns:
        keys, _ = merge(batch["filter"].to_pylist())
        indices, masks = QuotientBitmap.locate(keys, remainder_bits)
        return {"place": indices, "mask": masks.view(np.int64)}

    masks_df = map_slices(
        filters.select("filter"), compute_masks, "place long, mask long"
    )
    indices, masks = masks_df.groupBy("place").agg(F.bit_or("mask")).toArrow().columns
    bitmap = np.zeros(max(2**quotient_bits // (8 * _WORD_BYTES), 1), np.uint64)
    bitmap[indices.to_numpy()] = masks.to_numpy().view(np.uint64)
    bitmap_broadcast = filters.sparkSession.sparkContext.broadcast(bitmap)
    return _BroadcastFilter(bitmap_broadcast, partial(QuotientBitmap, remainder_bits))


def _count(
    sequences: DataFrame,
    codec: NgramCodec,
    pruning_filter: _BroadcastFilter | None,
    max_ngrams: int,
    min_count: int,
    config: CountingConfig,
) -> DataFrame:
    """Return a filter of frequent n-gram counts per key range. ``max_ngrams`` sizes the ranges."""
    parallelism = sequences.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(max_ngrams // config.keys_at_a_time, parallelism)
    n_partitions = max(n_ranges // _RANGES_PER_TASK, parallelism)
    address_bits = min(n_ranges.bit_length(), codec.leading_bits)
    first_round = _MergeRound(
        codec, min(config.bits_per_round, address_bits), address_bits
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decoded_filter = pruning_filter and pruning_filter.decode(
            pruning_filter.shared.value
        )
        candidates = (
            _generate_candidate_keys(batch["ids"], codec, decoded_filter)
            for batch in batches
        )
        for keys in _rebatch_keys(candidates, config.keys_at_a_time):
            yield first_round.deal(*count_by_key(keys), TaskContext.get().partitionId())

    filters = map_partitions(sequences, count_partition, _FILTER_SCHEMA)
    merge_round = first_round
    while merge_round.settled_bits < address_bits:
        merge_round = replace(
            merge_round,
            settled_bits=min(
                merge_round.settled_bits + config.bits_per_round, address_bits
            ),
        )
        filters = _merge_by_address(filters, n_partitions, merge_round, 1)
    return _merge_by_address(filters, n_partitions, merge_round, min_count)


def _generate_candidate_keys(
    sequences: pa.Array,
    codec: NgramCodec,
    pruning_filter: QuotientFilter | QuotientBitmap | None,
) -> np.ndarray:
    """Return keys of n-grams that contain no separator and whose prefix and suffix pass pruning."""
    padding = bytes(codec.n_words * ID_TYPE.itemsize)
    ids = np.frombuffer(b"".join([*sequences.to_pylist(), padding]), ID_TYPE)
    columns = np.lib.stride_tricks.sliding_window_view(ids, codec.n_words).T
    starts = np.flatnonzero(
        np.logical_and.reduce([column > 0 for column in columns[:-1]])
    )
    if pruning_filter is not None:
        prefix_ids = [column[starts] for column in columns[:-1]]
        starts = starts[
            pruning_filter.contains(
                replace(codec, n_words=len(prefix_ids)).pack(prefix_ids)
            )
        ]
    starts = starts[:-1][np.diff(starts) == 1]
    return codec.pack([column[starts] for column in columns])


def _rebatch_keys(
    key_arrays: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate key arrays into batches of roughly ``batch_size`` keys."""
    buffer, n_buffered = [], 0
    for keys in key_arrays:
        buffer.append(keys)
        if (n_buffered := n_buffered + keys.shape[1]) >= batch_size:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def _merge_by_address(
    filters: DataFrame, n_partitions: int, next_round: _MergeRound, min_count: int
) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for address, group in itertools.groupby(rows, lambda row: row["address"]):
            keys, counts = merge(row["filter"] for row in group)
            is_frequent = counts >= min_count
            yield next_round.deal(keys[:, is_frequent], counts[is_frequent], address)

    partitioned_df = filters.repartitionById(
        n_partitions, (F.col("address") % n_partitions).cast("int")
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("address"), merge_partition, _FILTER_SCHEMA
    )


def _decode_ngram_counts(filters: DataFrame, codec: NgramCodec) -> DataFrame:
    def decode_batch(batch: pa.RecordBatch) -> Columns:
        keys, counts = merge(batch["filter"].to_pylist())
        offsets = codec.n_words * np.arange(len(counts) + 1)
        return {
            "word_ids": to_list_array(codec.unpack(keys).T.ravel(), offsets),
            "count": counts,
        }

    return map_slices(
        filters.select("filter"), decode_batch, "word_ids array<long>, count long"
    )
