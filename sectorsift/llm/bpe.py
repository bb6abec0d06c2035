"""Byte-level BPE that encodes each distinct word in a corpus only once.

1. Documents are split into words one block at a time. Each block records a *layout*, which maps
   positions to words, and hash-partitions its distinct words into buckets.
2. Each bucket encodes every word once, regardless of how many blocks request it.
3. The token ids are shuffled back, joined to the layouts and reassembled by position.

One row per word would shuffle ten times the corpus size and cause skew on frequent words. Instead,
each word is shuffled once per block, and rows are compressed packets of integer lists.
"""

import hashlib
import itertools
import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.functions.arrow import slice_batches, release_memory
from sectorsift.llm.arrays import (
    to_list_array,
    to_binary_array,
    bytes_of,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from sectorsift.llm.batches import Columns, map_partitions
from sectorsift.llm.splitting import split_words
from sectorsift.llm.vocabulary import Vocabulary
from sectorsift.session import get_target_parallelism

# Layout packets set doc_ids. Requests (words) and responses (token ids) set bucket.
_PACKET_SCHEMA = "block binary, bucket int, doc_ids array<long>, lists binary"
_ID_LIST_TYPE = pa.list_(pa.int32())
_MIN_BUCKETS = 256
_RESPONSES_PER_BATCH = 16
_WORD_BYTES = 2**19


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = 32 * 2**20,
    task_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Return the ``doc_id`` and ``token_ids`` of each document, without special tokens.

    Null or empty text produces no tokens. Document ids are passed through, so they may be null or
    duplicated. ``block_bytes`` limits how much text a task processes at a time, although a longer
    document is still encoded in full. Empty input returns an empty DataFrame.

    The total text size is computed first to allocate one task and one bucket per ``task_bytes``.
    This keeps each task's input size and word cache from growing with the corpus.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = max(
        get_target_parallelism(docs.sparkSession), math.ceil(total_bytes / task_bytes)
    )
    n_buckets = max(n_tasks, _MIN_BUCKETS)

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_index, block in enumerate(_iter_blocks(batches, block_bytes)):
            yield _explode_block(block, block_index, vocabulary.pattern, n_buckets)
            release_memory()

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        requests = (
            packet for packet in _iter_rows(batches) if packet["bucket"] is not None
        )
        return _encode_buckets(requests, vocabulary)

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_packets = (
            row for row in _iter_rows(batches) if row["address"] == row["block"]
        )
        yield from _reassemble_block(block_packets, n_buckets)
        release_memory()

    # Sort so that a retried task produces the same blocks regardless of input row order.
    df = docs.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    shuffle_key = F.coalesce(F.col("bucket").cast("string").cast("binary"), "block")
    packets = map_partitions(df, explode_blocks, _PACKET_SCHEMA).withColumn(
        "address", shuffle_key
    )
    packets = packets.repartition(n_tasks, "address")
    responses = map_partitions(
        packets.sortWithinPartitions("bucket"), encode_requests, _PACKET_SCHEMA
    )
    responses = responses.withColumn("address", F.col("block")).repartition(
        n_tasks, "address"
    )
    # Responses are co-partitioned with the layouts. Both branches reuse one shuffle. Filtering by
    # packet type would turn it into two, so each branch skips irrelevant packets in its UDF.
    blocks = packets.union(responses).groupBy("address")
    return blocks.applyInArrow(reassemble, "doc_id long, token_ids array<int>")


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column with a map-side token lookup.

    The result is null if the list is null or contains a null or unknown id.
    """
    token_bytes = vocabulary.token_bytes

    def decode_slice(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        lookup = token_bytes.value
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(lookup)))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(
            to_list_array(lookup.take(pc.if_else(is_known, ids, None)), offsets), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decode_slice(chunk) for chunk in slice_batches([id_lists])]
        )

    return df.withColumn("decoded", decode_batch("token_ids"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _pack(lengths: np.ndarray, values: np.ndarray) -> bytes:
    """Compress lists of 32-bit integers using byte shuffling followed by zstd."""
    ints = np.concatenate([lengths, values], dtype="<i4", casting="unsafe")
    header = np.array([len(lengths), len(ints)], "<i8").tobytes()
    byte_planes = ints.view(np.uint8).reshape(-1, 4).T.tobytes()
    return header + pa.Codec("zstd", compression_level=6).compress(
        byte_planes, asbytes=True
    )


def _unpack(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    n_lists, n_ints = np.frombuffer(payload, "<i8", 2)
    byte_planes = np.frombuffer(
        pa.decompress(payload[16:], 4 * n_ints, "zstd"), np.uint8
    )
    ints = byte_planes.reshape(4, -1).T.copy().view("<i4").ravel()
    return ints[:n_lists], ints[n_lists:]


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    def read_block(first_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        remaining_bytes = n_bytes
        for batch in itertools.chain([first_batch], batches):
            yield batch
            if (remaining_bytes := remaining_bytes - batch.nbytes) <= 0:
                return

    return map(read_block, batches)


def _explode_block(
    batches: Iterator[pa.RecordBatch], block_index: int, pattern: str, n_buckets: int
) -> Columns:
    doc_ids, n_words, chunks = [], [], []
    for batch in batches:
        words = split_words(batch["text"], pattern)
        doc_ids.append(batch["doc_id"].to_pylist())
        n_words.append(words.value_lengths().to_numpy())
        chunks.append(words.flatten().dictionary_encode())
    chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
    dictionary = chunks[0].dictionary
    word_indices = [chunk.indices.to_numpy() for chunk in chunks]

    # A slot encodes a word's bucket and rank. Frequent words get low slots, which compress better.
    word_arrays = (
        part.to_numpy(zero_copy_only=False)
        for part in slice_batches([dictionary], _WORD_BYTES)
    )
    hashes = map(zlib.crc32, itertools.chain.from_iterable(word_arrays))
    buckets = np.fromiter(hashes, np.int64, len(dictionary)) % n_buckets
    counts = sum(
        np.bincount(indices, minlength=len(dictionary)) for indices in word_indices
    )
    order = np.lexsort([-counts, buckets])
    bounds = run_offsets(buckets[order])
    slots = buckets.copy()
    slots[order] += n_buckets * concat_ranges(0, np.diff(bounds))

    layouts = [
        _pack(lengths, slots[indices])
        for lengths, indices in zip(n_words, word_indices)
    ]
    by_bucket = (
        dictionary.take(order[start:end]) for start, end in itertools.pairwise(bounds)
    )
    requests = [
        _pack(np.diff(offsets), data) for data, offsets in map(bytes_of, by_bucket)
    ]
    id_prefix = f"{TaskContext.get().partitionId()} {block_index}".encode()
    block_id = hashlib.blake2b(
        b"".join([id_prefix, *requests]), digest_size=16
    ).digest()
    return {
        "block": [block_id] * (len(layouts) + len(requests)),
        "bucket": [None] * len(layouts) + buckets[order[bounds[:-1]]].tolist(),
        "doc_ids": doc_ids + [None] * len(requests),
        "lists": layouts + requests,
    }


def _encode_buckets(
    packets: Iterator[dict], vocabulary: Vocabulary
) -> Iterator[Columns]:
    """Encode the requested words as token ids, holding one bucket in memory at a time."""
    for _, group in itertools.groupby(packets, lambda packet: packet["bucket"]):
        requests, word_arrays = [], []
        for packet in group:
            lengths, data = _unpack(packet.pop("lists"))
            word_arrays.append(
                to_binary_array(data.astype(np.uint8), lengths_to_offsets(lengths))
            )
            requests.append(packet)
        chunks = pa.chunked_array(word_arrays).dictionary_encode().chunks
        word_batches = slice_batches([chunks[0].dictionary], _WORD_BYTES)
        ids_by_word = pa.concat_arrays(
            [vocabulary.encode_words(words) for words in word_batches]
        )
        for batch in itertools.batched(
            zip(requests, chunks, strict=True), _RESPONSES_PER_BATCH
        ):
            encoded = (ids_by_word.take(chunk.indices) for _, chunk in batch)
            payloads = [
                _pack(ids.value_lengths().to_numpy(), ids.values.to_numpy())
                for ids in encoded
            ]
            metadata = {
                name: [packet[name] for packet, _ in batch] for name in requests[0]
            }
            yield metadata | {"lists": payloads}


def _reassemble_block(
    packets: Iterator[dict], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    layouts = []
    responses = {}
    bucket_sizes = np.zeros(n_buckets, np.int64)
    for packet in packets:
        if packet["bucket"] is None:
            layouts.append(packet)
        else:
            lengths, ids = _unpack(packet["lists"])
            responses[packet["bucket"]] = to_list_array(
                ids, lengths_to_offsets(lengths)
            )
            bucket_sizes[packet["bucket"]] = len(lengths)
    by_bucket = pa.chunked_array(
        [responses[bucket] for bucket in sorted(responses)], _ID_LIST_TYPE
    )
    ids_by_word = by_bucket.combine_chunks()
    bucket_offsets = lengths_to_offsets(bucket_sizes)

    for layout in layouts:
        n_words, slots = _unpack(layout["lists"])
        ranks, buckets = np.divmod(slots, n_buckets)
        word_indices = bucket_offsets[buckets] + ranks
        if (word_indices >= bucket_offsets[buckets + 1]).any():
            raise RuntimeError(
                "Words went unanswered: the input changed while it was encoded"
            )
        encoded = ids_by_word.take(word_indices)
        token_ids = to_list_array(
            encoded.values, encoded.offsets.to_numpy()[lengths_to_offsets(n_words)]
        )
        doc_ids = pa.array(layout["doc_ids"], pa.int64())
        yield pa.record_batch({"doc_id": doc_ids, "token_ids": token_ids})
