"""Counting quotient filters (Pandey et al., 2017) for exact n-gram counting.

The word ids of an n-gram are packed into a key, then permuted for a uniform distribution. A key's
leading bits (the quotient) select a slot and are not stored. The slot holds all remaining bits, so
keys never collide and the n-grams can be decoded. Keys are read in order, so merging is cheap.

Keys are the columns of a matrix of 64-bit limbs, most significant limb first.
"""

import functools
import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from sectorsift.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)

# SplitMix64 multipliers. They are odd, so they are invertible modulo any power of two.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_MAX_LOAD = 0.95


@dataclass(frozen=True)
class NgramCodec:
    """A one-to-one map between keys and n-grams of ``n_words`` ids with ``id_bits`` each."""

    n_words: int
    id_bits: int

    @property
    def leading_bits(self) -> int:
        """Return the number of bits used in the leading limb."""
        return self._ids_per_limb[0] * self.id_bits

    def pack(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Encode n-grams as keys, given one array of word ids per n-gram position."""
        keys = np.zeros((len(self._ids_per_limb), len(ngrams[0])), np.uint64)
        for limb, ids in zip(lengths_to_parent_indices(self._ids_per_limb), ngrams):
            keys[limb] = keys[limb] << self.id_bits | ids.astype(np.uint64)
        keys[0] = self._permute(keys[0] ^ self._mix(keys[1:]), _MULTIPLIERS)
        return keys

    def unpack(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into word ids; the inverse of ``pack``."""
        inverses = [pow(multiplier, -1, 2**64) for multiplier in reversed(_MULTIPLIERS)]
        limbs = [self._permute(keys[0], inverses) ^ self._mix(keys[1:]), *keys[1:]]
        shifted = [
            limb >> self.id_bits * position
            for limb, n_ids in zip(limbs, self._ids_per_limb)
            for position in reversed(range(n_ids))
        ]
        return (np.array(shifted) & (2**self.id_bits - 1)).astype(np.int64)

    @property
    def _ids_per_limb(self) -> list[int]:
        return list(
            map(len, itertools.batched(range(self.n_words), 64 // self.id_bits))
        )

    def _mix(self, trailing_limbs: np.ndarray) -> np.ndarray | int:
        """Hash the trailing limbs into a mask to XOR reversibly with the leading limb."""
        mixed = functools.reduce(lambda acc, limb: mix64(limb ^ acc), trailing_limbs, 0)
        return mixed & (2**self.leading_bits - 1)

    def _permute(self, values: np.ndarray, multipliers: Iterable[int]) -> np.ndarray:
        # An xorshift by at least half the bit width is its own inverse.
        shift = (self.leading_bits + 1) // 2
        for multiplier in multipliers:
            values = (values ^ values >> shift) * multiplier & (
                2**self.leading_bits - 1
            )
        return values ^ values >> shift


def count_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed ``counts``, which default to 1 each."""
    order = np.argsort(keys[0])
    sorted_keys = keys.take(order, axis=1)
    runs = run_offsets(*sorted_keys)
    if len(runs) > len(run_offsets(sorted_keys[0])):
        # Sort on all limbs only in the rare case that distinct keys share a leading limb.
        order = np.lexsort(keys[::-1])
        sorted_keys = keys.take(order, axis=1)
        runs = run_offsets(*sorted_keys)
    sums = np.diff(runs) if counts is None else segment_sums(counts[order], runs)
    return sorted_keys.take(runs[:-1], axis=1), sums


@dataclass(frozen=True)
class QuotientFilter:
    """A counting quotient filter that stores exact counts in a few bytes per key.

    Remainders with the same quotient form a run, which starts at that quotient's home slot or the
    next free slot. A count above 1 is encoded as digits in the slots after its remainder.

    Attributes:
        first_quotient: The quotient that maps to slot 0.
        remainder_bits: Number of stored bits of the leading limb.
        limb_bytes: Byte width of each limb within a slot.
        occupieds: Whether each slot is the home slot of any key.
        run_ends: Whether each slot is the last of its run.
        digits: Whether each slot holds a counter digit.
        slots: A byte matrix with one row per slot.
    """

    first_quotient: int
    remainder_bits: int
    limb_bytes: Sequence[int]
    occupieds: np.ndarray
    run_ends: np.ndarray
    digits: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "QuotientFilter":
        """Build a filter sized to fit a non-empty ``count_by_key`` result."""
        min_key = int(keys[0, 0])
        max_key = int(keys[0, -1])
        spacing = (
            _MAX_LOAD
            * (max_key - min_key)
            / (len(counts) + np.count_nonzero(counts > 1))
        )
        bits = max(int(spacing).bit_length() - 1, 0)
        home_slots = ((keys[0] >> bits) - (min_key >> bits)).astype(np.int64)
        remainders = [keys[0] & (2**bits - 1), *keys[1:]]
        limb_bytes = [
            max(int(limb.max()).bit_length() + 7, 8) // 8 for limb in remainders
        ]

        digit_bytes = min(sum(limb_bytes), 8)
        extra_counts = (counts - 1).astype(np.uint64)
        n_digits = -(-np.frexp(extra_counts)[1] // (8 * digit_bytes))
        dense_offsets = lengths_to_offsets(n_digits + 1)[:-1]
        positions = dense_offsets + np.maximum.accumulate(home_slots - dense_offsets)
        digit_positions = concat_ranges(positions + 1, n_digits)
        shifts = (8 * digit_bytes * concat_ranges(0, n_digits)).astype(np.uint64)

        slots = np.zeros((positions[-1] + n_digits[-1] + 1, sum(limb_bytes)), np.uint8)
        slots[positions] = np.hstack(list(map(_to_bytes, remainders, limb_bytes)))
        slots[digit_positions, :digit_bytes] = _to_bytes(
            extra_counts.repeat(n_digits) >> shifts, digit_bytes
        )
        occupieds, run_ends, digits = np.zeros((3, len(slots)), bool)
        occupieds[home_slots] = digits[digit_positions] = True
        run_ends[(positions + n_digits)[run_offsets(home_slots)[1:] - 1]] = True
        return cls(
            min_key >> bits, bits, limb_bytes, occupieds, run_ends, digits, slots
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys and their counts."""
        home_slots, starts, ends = self._runs()
        used_slots = concat_ranges(starts, ends - starts)
        is_digit = self.digits[used_slots]
        positions = used_slots[~is_digit]
        digit_positions = used_slots[is_digit]
        keys = self._remainders(positions)
        quotients = (
            home_slots.repeat(ends - starts)[~is_digit].astype(np.uint64)
            + self.first_quotient
        )
        keys[0] |= quotients << self.remainder_bits

        encoded = self.slots[digit_positions, :8]
        offsets = np.append(
            digit_positions.searchsorted(positions), len(digit_positions)
        )
        shifts = 8 * encoded.shape[1] * concat_ranges(0, np.diff(offsets))
        return keys, 1 + segment_sums(
            _from_bytes(encoded).astype(np.int64) << shifts, offsets
        )

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership by scanning the run of its quotient."""
        # Quotients below first_quotient underflow, so they also fail the bounds check.
        home_slots = (keys[0] >> self.remainder_bits) - self.first_quotient
        candidates = np.flatnonzero(home_slots < len(self.slots))
        candidates = candidates[self.occupieds[home_slots[candidates]]]
        ranks, starts, ends = self._directory
        runs = ranks[home_slots[candidates]]
        sizes = ends[runs] - starts[runs]
        candidates = candidates.repeat(sizes)
        positions = concat_ranges(starts[runs], sizes)

        remainders = [keys[0] & (2**self.remainder_bits - 1), *keys[1:]]
        low_byte_matches = (
            self.slots[positions, 0] == remainders[0].astype(np.uint8)[candidates]
        )
        candidates = candidates[low_byte_matches]
        positions = positions[low_byte_matches]
        matches = ~self.digits[positions]
        for query_limb, stored_limb in zip(remainders, self._remainders(positions)):
            matches &= stored_limb == query_limb[candidates]
        return np.bincount(candidates[matches], minlength=keys.shape[1]) > 0

    def to_bytes(self) -> bytes:
        """Serialise the filter for a shuffle."""
        header = [
            len(self.limb_bytes),
            len(self.slots),
            self.first_quotient,
            self.remainder_bits,
        ]
        flags = np.packbits([self.occupieds, self.run_ends, self.digits])
        return b"".join(
            [np.array(header, "<u8"), bytes(self.limb_bytes), self.slots, flags]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialise a filter written by ``to_bytes``."""
        header = np.frombuffer(data, "<u8", 4)
        n_limbs, n_slots, first_quotient, bits = header.tolist()
        widths, body = np.split(
            np.frombuffer(data, np.uint8, offset=header.nbytes), [n_limbs]
        )
        slots, packed_flags = np.split(body, [n_slots * int(widths.sum())])
        flags = np.unpackbits(packed_flags, count=3 * n_slots).view(bool).reshape(3, -1)
        return cls(
            first_quotient, bits, widths.tolist(), *flags, slots.reshape(n_slots, -1)
        )

    def _remainders(self, positions: np.ndarray) -> np.ndarray:
        limbs = np.hsplit(self.slots[positions], np.cumsum(self.limb_bytes)[:-1])
        return np.array(list(map(_from_bytes, limbs)))

    def _runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's home slot, start and end, pairing home slots and run ends by rank."""
        home_slots = np.flatnonzero(self.occupieds)
        ends = np.flatnonzero(self.run_ends) + 1
        return home_slots, np.maximum(home_slots, np.append(0, ends[:-1])), ends

    @functools.cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The run index of each occupied home slot, and the start and end of each run."""
        return np.cumsum(self.occupieds, dtype=np.int32) - 1, *self._runs()[1:]


@dataclass(frozen=True)
class QuotientBitmap:
    """An approximate membership filter with one bit per quotient and no remainders or counts.

    Its size is independent of the number of keys. ``contains`` has no false negatives, and its
    false positive rate is the fraction of bits that are set.
    """

    remainder_bits: int
    words: np.ndarray

    @staticmethod
    def locate(keys: np.ndarray, remainder_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's index into the 64-bit ``words`` and its bit mask."""
        quotients = keys[0] >> remainder_bits
        return (quotients >> 6).astype(np.int64), np.uint64(1) << (quotients & 63)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, allowing false positives."""
        word_indices, masks = self.locate(keys, self.remainder_bits)
        return self.words[word_indices] & masks > 0


def merge(filters: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more serialised filters into sorted distinct keys and their total counts."""
    keys, counts = zip(*(QuotientFilter.from_bytes(data).items() for data in filters))
    return count_by_key(np.hstack(keys), np.concatenate(counts))


def _to_bytes(values: np.ndarray, n_bytes: int) -> np.ndarray:
    return (
        np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :n_bytes]
    )


def _from_bytes(rows: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(rows), 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    return padded.view("<u8").ravel()
