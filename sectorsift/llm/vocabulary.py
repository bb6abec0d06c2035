"""A byte-level BPE vocabulary and word encoder."""

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from sectorsift.llm.arrays import to_list_array, bytes_of, lengths_to_offsets
from sectorsift.sources.filesystem import prefer_local, read_text

# The pre-tokenisation pattern that the public 50k vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum word length in bytes for vectorised merging, whose cost is quadratic in the length.
_SHORT_WORD_LENGTH = 32
_NO_RANK = 2**31 - 1


class Vocabulary:
    """A vocabulary loaded from a rank file with one base64-encoded token and its rank per line.

    Only the Spark driver needs access to the file. The vocabulary is broadcast, since its size is
    fixed by the model and does not depend on the corpus.

    Attributes:
        pattern: A regex without capturing groups. Each match is encoded separately.
        ranks: A broadcast mapping from token to rank, which is also its id.
        token_bytes: A broadcast lookup table from token id to bytes.
        merges: A broadcast table of mergeable id pairs and the ranks of the merged tokens.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        entries = map(str.split, read_text(spark, path).strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                f"A byte-level vocabulary needs a token for every byte: {path}"
            )
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.pattern = pattern
        self.ranks = spark.sparkContext.broadcast(ranks)
        self.token_bytes = spark.sparkContext.broadcast(pa.array(tokens, pa.binary()))
        self.merges = spark.sparkContext.broadcast(_build_merge_table(ranks))
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode a batch of words to token ids, equivalent to calling ``encode_word`` on each."""
        data, offsets = bytes_of(words)
        word_bytes = words.to_numpy(zero_copy_only=False)
        ranks = self.ranks.value
        word_ranks = np.array(
            [ranks.get(word, _NO_RANK) for word in word_bytes], np.int64
        )
        lengths = np.diff(offsets)
        is_token = word_ranks != _NO_RANK
        is_short = ~is_token & (lengths > 0) & (lengths <= _SHORT_WORD_LENGTH)
        fallback_indices = np.flatnonzero(~is_token & ~is_short)
        fallback_ids = [
            encode_word(word, ranks) for word in word_bytes[fallback_indices]
        ]

        word_indices = [fallback_indices]
        chunks = [pa.array(fallback_ids, pa.list_(pa.int32()))]
        exact_matches = np.flatnonzero(is_token), word_ranks[is_token, None]
        for indices, ids in [
            exact_matches,
            *self._merge_together(data, offsets, lengths * is_short),
        ]:
            word_indices.append(indices)
            n_tokens = np.full(len(ids), ids.shape[1])
            chunks.append(
                to_list_array(
                    ids.astype(np.int32).ravel(), lengths_to_offsets(n_tokens)
                )
            )
        return pa.concat_arrays(chunks).take(np.concatenate(word_indices).argsort())

    def _merge_together(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorised BPE merges, yielding word indices and token ids by final token count.

        Each iteration applies one merge to all the longest sequences, which are then batched with
        the words that are one token shorter.
        """
        pairs, pair_ranks = self.merges.value
        max_length = lengths.max(initial=0)
        word_indices = np.empty(0, np.int64)
        ids = np.empty((0, max_length), np.int64)
        for length in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            positions = np.arange(length)
            word_indices = np.append(word_indices, new_indices)
            ids = np.vstack(
                [ids, self._byte_ids[data[offsets[new_indices, None] + positions]]]
            )
            ranks = np.full(ids.shape, _NO_RANK)
            keys = ids[:, :-1] << 32 | ids[:, 1:]
            ranks[:, :-1] = pair_ranks[pairs.get_indexer(keys.ravel())].reshape(
                keys.shape
            )
            merge_positions = ranks.argmin(axis=1, keepdims=True)
            merged_ids = np.take_along_axis(ranks, merge_positions, 1)
            is_done = merged_ids[:, 0] == _NO_RANK
            yield word_indices[is_done], ids[is_done]
            np.put_along_axis(ids, merge_positions, merged_ids, 1)
            ids = np.where(positions[:-1] <= merge_positions, ids[:, :-1], ids[:, 1:])
            word_indices = word_indices[~is_done]
            ids = ids[~is_done]


def _build_merge_table(ranks: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return all mergeable id pairs and their ranks, with a trailing sentinel for other pairs."""
    merges = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    return pd.Index(list(merges), dtype=np.int64), np.array(
        [*merges.values(), _NO_RANK]
    )


def load_standard_vocabulary(
    spark: SparkSession, directory: str | None = None
) -> Vocabulary:
    """Load the 50k byte-level vocabulary from ``directory``, by default ``$TOKENIZER_DIR``."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return Vocabulary(spark, prefer_local(f"{directory}/byte_bpe_50k.tiktoken"))


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    A min-heap of candidate merges keeps this fast even for a word of a million bytes.
    """
    if word in ranks:
        return [ranks[word]]
    length, get_rank = len(word), ranks.get
    # Linked list indexed by start offset: each token's end (0 once merged) and the previous start.
    ends = list(range(1, length + 1))
    prev_starts = list(range(-1, length))
    pairs = ((get_rank(word[i : i + 2]), i, i + 2) for i in range(length - 1))
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < length and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
